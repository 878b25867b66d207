"""Turn raw documents into training sequences: filter, deduplicate, decontaminate, redact and pack.

Each stage takes the session, the previous stage's output and the source data directory. Its result is written to
Parquet and read back, so no stage is recomputed and each can be inspected. All stages but the last preserve their input
columns, including any extra ones, and every stage returns an empty DataFrame for empty input.

    spark-submit corpus_pipeline.py /data/corpus /results/corpus
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from cohortlift.llm import (
    decontamination,
    near_duplicates,
    packing,
    personal_data,
    quality,
)
from cohortlift.session import build_session, resolve_output_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and outlier texts, including null and empty ones.

    Outlier thresholds come from the distinct texts with the same language and source. Rows with duplicate IDs are
    evaluated independently. Very long texts are scored in full and never dropped for their length.
    """
    return quality.drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, using a similarity threshold of 0.8 on five-word shingles.

    Rows with a null ID are dropped. Among rows with the same ID, only the one whose text sorts last can be kept. Texts
    with no words are not treated as duplicates of each other, and very long texts are compared on all their shingles.
    """
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item with up to 20% of its words edited.

    Null and empty texts are kept, duplicate rows are kept or dropped together, and very long texts are scanned in full.
    """
    return decontamination.drop_contaminated(
        docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and credentials with their entity type, and recompute ``n_chars``.

    All rows are kept, including duplicates and null texts. Very long texts are redacted in full.
    """
    return personal_data.redact_documents(
        docs,
        personal_data.fit_span_model(personal_data.generate_synthetic_texts(spark)),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every document a position in a 2048-token sequence.

    A null or empty text becomes one EOS token, duplicate rows are each packed, and very long texts span many sequences.
    """
    return packing.build_sequence_layout(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the output of the final stage.

    Each stage writes to a subdirectory named after it, which must not already exist. If ``output_dir`` is omitted,
    output goes to a new directory under ``spark.checkpoint.dir``.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare a text corpus for training.")
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder that gets a subfolder per stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
