"""Test benchmark contamination detection against a dynamic-programming edit distance reference."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlift.llm import decontamination
from cohortlift.llm.decontamination import (
    SegmentIndex,
    benchmark_contamination,
    drop_contaminated,
    edit_distance_within,
    find_contamination,
)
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


def min_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90),
    st.lists(st.integers(0, 3), max_size=90),
)
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    assert edit_distance_within(pattern, text) == min_edit_distance(pattern, text)


@pytest.mark.parametrize("block_bytes", [10**6, 400])
def test_segment_index_finds_all_matches_within_max_edit_distance(spark, block_bytes):
    items = [
        generate_text(seed, length)
        for seed, length in enumerate([5, 9, 14, 25, 40, 70, 4, 1])
    ]
    items.append("la la la la la la")
    texts = [
        f"{generate_text(100 + n_edits, n_edits * 5)} {apply_random_edits(item, n_edits, n_edits)} {generate_text(200, n_edits % 2 * 9)}"
        for item in items
        for n_edits in range(0, len(item.split()) // 3 + 2)
    ]
    # An item split across two adjacent documents must not match either one.
    texts += [
        " ".join(items[4].split()[:20]),
        " ".join(items[4].split()[20:]),
        "la " * 50,
    ]
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(map(str.split, items))
        if (distance := min_edit_distance(item, text.split())) <= len(item) // 5
    ]
    documents_df = table(spark, DOCUMENTS_SCHEMA, enumerate(texts))
    benchmark_df = table(spark, BENCHMARK_SCHEMA, enumerate(items))
    matches_df = find_contamination(
        documents_df.coalesce(2), benchmark_df, block_bytes=block_bytes
    )
    assert values(matches_df, "doc_id", "item_id", "distance") == expected
    assert 0 < len(expected) < len(texts)


def test_ignores_case_and_punctuation_and_keeps_clean_edge_case_rows(spark):
    item = "Où est la grande gare, s'il vous plaît?"
    contaminated_rows = [
        (1, "OÙ EST — la\n«grande» gare s il vous plai\u0302t"),
        (None, item),
        (2, f"{generate_text(0, 300_000)} {item}"),
    ]
    clean_rows = [
        (1, "shares an id with a leak"),
        (3, "yes or no"),
        (3, "yes or no"),
        *enumerate(EDGE_CASE_TEXTS, start=10),
    ]
    documents_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, contaminated_rows + clean_rows)
    )
    items = [
        (None, item),
        (None, item),
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "yes or maybe"),
    ]
    clean_df = drop_contaminated(
        documents_df, with_conflicting_columns(table(spark, BENCHMARK_SCHEMA, items))
    )
    assert clean_df.dtypes == documents_df.dtypes
    assert values(clean_df, "doc_id", "text") == clean_rows


def test_short_item_requires_exact_match_and_reports_word_count(spark):
    documents_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        enumerate(["So, who wrote the Aeneid?", "Who wrote the Iliad?"]),
    )
    matches_df = find_contamination(
        documents_df, table(spark, BENCHMARK_SCHEMA, [(7, "Who wrote the Aeneid")])
    )
    assert values(matches_df, "doc_id", "item_id", "item_words", "distance") == [
        (0, 7, 4, 0)
    ]


def test_prefix_shared_by_many_items_triggers_few_alignments(monkeypatch):
    prefix = "which one of the following statements is the most accurate"
    items = [f"{prefix} {generate_text(i, 15)}" for i in range(4000)]
    texts = [
        f"{generate_text(5000 + i, 20)} {prefix} {generate_text(6000 + i, 40)}"
        for i in range(50)
    ]
    alignments = []

    def spy_edit_distance(pattern, text):
        alignments.append(pattern)
        return edit_distance_within(pattern, text)

    monkeypatch.setattr(decontamination, "edit_distance_within", spy_edit_distance)
    contaminated_text = apply_random_edits(items[77], 4, 0)
    matches = SegmentIndex(pa.array(items), 20).search(
        pa.array([*texts, contaminated_text])
    )
    assert matches == {
        (50, 77): min_edit_distance(items[77].split(), contaminated_text.split())
    }
    assert len(alignments) < 20


def test_empty_documents_or_benchmark_returns_no_matches(spark):
    rows = [(1, generate_text(0, 30))]
    assert find_contamination(
        table(spark, DOCUMENTS_SCHEMA, rows), table(spark, BENCHMARK_SCHEMA, [])
    ).isEmpty()
    assert find_contamination(
        table(spark, DOCUMENTS_SCHEMA, []), table(spark, BENCHMARK_SCHEMA, rows)
    ).isEmpty()


def test_query_flags_documents_with_benchmark_ngram_overlap(spark, data_root):
    def extract_ngrams(text):
        words = re.findall(r"\w+", (text or "").lower())
        return {tuple(words[start : start + 10]) for start in range(len(words) - 9)}

    data_dir = f"{data_root}/sf0.01"
    benchmark_ngrams = set().union(
        *map(
            extract_ngrams,
            values(spark.read.parquet(f"{data_dir}/benchmark.parquet"), "text"),
        )
    )
    documents = values(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (doc_id, not benchmark_ngrams.isdisjoint(extract_ngrams(text)))
        for doc_id, text in documents
    ]
    assert (
        values(benchmark_contamination(spark, data_dir), "doc_id", "contaminated")
        == expected
    )
