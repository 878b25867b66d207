"""End-to-end pipeline tests on a corpus with one injected case per stage. The e-mail address is fictitious."""

from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.builders import values
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.llm.test_packing import encode

BENCHMARK_ITEM = generate_text(1000, 30)


@pytest.fixture
def folder(spark, tmp_path):
    table(spark, BENCHMARK_SCHEMA, [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def create_documents_df(spark, rows):
    return with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows).withColumn(
            "n_chars", length("text").cast("long")
        )
    )


def test_each_stage_processes_previous_stage_output(spark, folder):
    clean = {doc_id: generate_text(doc_id, 300) for doc_id in range(1, 61)}
    # Low-quality document 0 has the lowest id in its duplicate group, so deduplicating first would drop the clean copy.
    low_quality = {0: clean[1].upper(), **dict(enumerate(EDGE_CASE_TEXTS, start=70))}
    duplicates = {80: clean[2], 81: apply_random_edits(clean[3], 2, 0)}
    contaminated = {
        90: f"{generate_text(90, 200)} {apply_random_edits(BENCHMARK_ITEM, 3, 0)}"
    }
    with_pii = {91: f"{generate_text(91, 300)} jo@mail.test"}
    documents = create_documents_df(
        spark, (clean | low_quality | duplicates | contaminated | with_pii).items()
    )
    documents.write.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder, f"{folder}/stages")

    redacted = clean | {91: f"{generate_text(91, 300)} <EMAIL>"}
    expected = [
        clean | duplicates | contaminated | with_pii,
        clean | contaminated | with_pii,
        clean | with_pii,
        redacted,
    ]
    for (name, _), texts in zip(corpus_pipeline.STAGES[:-1], expected, strict=True):
        stage_df = spark.read.parquet(f"{folder}/stages/{name}")
        assert stage_df.dtypes == documents.dtypes
        assert values(stage_df, "doc_id", "text") == sorted(texts.items())
    assert values(packed, "doc_id", "length") == list(
        zip(redacted, map(len, encode(redacted.values())), strict=True)
    )


def test_empty_corpus_passes_through_every_stage(spark, folder):
    create_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [None, 3, 3]),
        ("near_duplicates", [1, 2, 3]),
        *(
            (name, [None, 1, 2, 3, 3])
            for name in ("decontamination", "personal_data", "packing")
        ),
    ],
)
def test_stage_handles_nulls_and_duplicate_rows(spark, folder, name, kept):
    rows = [
        (None, generate_text(1, 100)),
        (1, None),
        (2, ""),
        (3, generate_text(3, 100)),
        (3, generate_text(3, 100)),
    ]
    result = dict(corpus_pipeline.STAGES)[name](
        spark, create_documents_df(spark, rows), folder
    )
    assert Counter(row.doc_id for row in result.collect()) == Counter(kept)


def test_stages_process_long_texts_without_truncation(spark, folder):
    long_texts = {doc_id: generate_text(doc_id, 120_000) for doc_id in range(1, 5)}
    texts = {
        1: long_texts[1],
        2: f"{long_texts[2]} {'again and ' * 40_000}",
        3: f"{long_texts[3]} {BENCHMARK_ITEM}",
        4: f"{long_texts[4]} jo@mail.test",
        5: apply_random_edits(long_texts[1], 20, 0),
        6: f"{long_texts[1]} {generate_text(6, 60_000)}",
    }
    create_documents_df(spark, texts.items()).write.parquet(
        f"{folder}/documents.parquet"
    )
    packed = corpus_pipeline.run(spark, folder, f"{folder}/stages")
    ids_by_stage = [
        values(spark.read.parquet(f"{folder}/stages/{name}"), "doc_id")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert ids_by_stage == [[1, 3, 4, 5, 6], [1, 3, 4, 6], [1, 4, 6], [1, 4, 6]]
    lengths = map(len, encode([texts[1], f"{long_texts[4]} <EMAIL>", texts[6]]))
    assert values(packed.groupBy("doc_id").sum("length")) == list(
        zip([1, 4, 6], lengths, strict=True)
    )
