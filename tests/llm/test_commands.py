"""Test that each module runs as a standalone Parquet-to-Parquet job on executors without this package installed."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import array, col, length, lit

from cohortlift.llm import (
    decontamination,
    fingerprints,
    language_model,
    manifest,
    near_duplicates,
    packing,
    personal_data,
    quality,
    repeated_passages,
    toxicity,
    url_filter,
    vector_codes,
    web_archives,
)
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    PAGES_SCHEMA,
    generate_text,
    table,
)

# Broadcast variables can only be resolved inside a Spark worker, so stub them with their IDs.
LOAD_WITHOUT_PACKAGE_SCRIPT = """
import pickle, sys
from pyspark.core import broadcast
sys.modules["cohortlift"], broadcast._from_id = None, int
pickle.load(sys.stdin.buffer)
"""


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    """Write the job inputs, with four documents: a text, its duplicate, a benchmark item and a too-short text."""
    input_dir = tmp_path_factory.mktemp("inputs")
    documents_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        enumerate(
            [generate_text(1, 90), generate_text(1, 90), generate_text(2, 90), "short"]
        ),
    ).coalesce(1)
    pages_df = table(spark, PAGES_SCHEMA, [(1, "http://a.test/", "<p>")])
    documents_df.withColumn("n_chars", length("text")).write.parquet(
        f"{input_dir}/documents"
    )
    documents_df.select("doc_id", lit(0).alias("grade")).write.parquet(
        f"{input_dir}/grades"
    )
    table(spark, BENCHMARK_SCHEMA, [(1, generate_text(2, 90))]).write.parquet(
        f"{input_dir}/benchmark"
    )
    pages_df.withColumn("blocked", lit(False)).write.parquet(f"{input_dir}/pages")
    embeddings_df = documents_df.select(
        col("doc_id").alias("vec_id"), array(col("doc_id") / 9).alias("embedding")
    )
    embeddings_df.write.parquet(f"{input_dir}/embeddings")
    web_archives.write_archives(pages_df, f"{input_dir}/archives")
    return input_dir


@pytest.mark.parametrize(
    ("job", "reads", "writes", "rows"),
    [
        (quality, ["documents"], "", 3),
        (near_duplicates, ["documents"], "", 3),
        (decontamination, ["documents", "benchmark"], "", 3),
        (personal_data, ["documents"], "", 4),
        (repeated_passages, ["documents"], "", 4),
        (toxicity, ["documents", "grades"], "", 4),
        (language_model, ["documents", "documents"], "", 4),
        (packing, ["documents"], "", 1),
        (url_filter, ["pages", "pages"], "verdicts", 1),
        (web_archives, ["archives"], "", 1),
        (fingerprints, ["documents"], "", 4),
        (manifest, ["documents"], "leaves", 4),
        (vector_codes, ["embeddings"], "", 4),
    ],
)
def test_job_writes_output(
    spark, inputs, tmp_path, monkeypatch, job, reads, writes, rows
):
    def spy_map_in_arrow(df, func, schema):
        captured_udfs.append(func)
        return original_map_in_arrow(df, func, schema)

    df_class = type(spark.range(0))
    captured_udfs = []
    original_map_in_arrow = df_class.mapInArrow
    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    job.main(*(f"{inputs}/{name}" for name in reads), f"{tmp_path}/result")
    assert spark.read.parquet(f"{tmp_path}/result/{writes}").count() == rows
    subprocess.run(
        [sys.executable, "-c", LOAD_WITHOUT_PACKAGE_SCRIPT],
        input=cloudpickle.dumps(captured_udfs),
        check=True,
    )
