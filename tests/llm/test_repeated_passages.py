"""Test suffix arrays against a naive sort, and passage removal against a brute-force sliding-window count."""

import hashlib
import random
import re
from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlift.llm.repeated_passages import (
    documents_without_repeats,
    build_plcp_array,
    remove_repeats,
    build_suffix_array,
)
from tests.builders import values
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)


def brute_force_remove_passages(texts, window):
    """Return the number of removed spans and the remaining bytes for each text."""
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        content[start : start + window]
        for content in contents
        for start in range(len(content) - window + 1)
    )
    results = []
    for content in contents:
        removed_mask = np.zeros(len(content), bool)
        for start in range(len(content) - window + 1):
            if window_counts[content[start : start + window]] > 1:
                removed_mask[start : start + window] = True
        n_spans = sum(is_removed for is_removed, _ in groupby(removed_mask.tolist()))
        results.append(
            (n_spans, np.frombuffer(content, np.uint8)[~removed_mask].tobytes())
        )
    return results


@settings(deadline=None, derandomize=True, max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 6))
def test_suffix_and_plcp_arrays_match_naive_reference(pattern, repeats):
    symbols = [*pattern * repeats, 0]
    suffix_array = build_suffix_array(np.array(symbols, np.uint16))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    lcp_lengths = [
        len(commonprefix([symbols[left:], symbols[right:]]))
        for left, right in pairwise(suffix_array)
    ]
    assert build_plcp_array(np.array(symbols), suffix_array)[suffix_array].tolist() == [
        0,
        *lcp_lengths,
    ]


@pytest.mark.parametrize(("window", "fragments_per_anchor"), [(13, 4096), (40, 2)])
def test_removed_passages_match_brute_force(spark, window, fragments_per_anchor):
    rng = random.Random(window)
    parts = ["a", "b", "é", "😀", *(generate_text(seed, 4) for seed in range(8))]
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 900,
        *("".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(200)),
    ]
    cleaned = remove_repeats(
        table(spark, DOCUMENTS_SCHEMA, enumerate(texts)), window, fragments_per_anchor
    )
    actual = [
        (len(removed), kept)
        for _, removed, kept in values(cleaned, "doc_id", "removed", "kept")
    ]
    assert actual == brute_force_remove_passages(texts, window)


def test_query_removes_200_byte_repeats_but_not_shorter_or_boundary_spanning_matches(
    spark, tmp_path
):
    at_threshold, too_short, split_text, repeated = (
        generate_text(seed, 60)[:length]
        for seed, length in enumerate([200, 199, 240, 210])
    )
    texts = [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{too_short}>",
        f"[{too_short}]",
        split_text[:120],
        split_text[120:],
        split_text,
        *EDGE_CASE_TEXTS,
    ]
    texts += ["x" * 200, "y" * 201, f"{repeated}é{generate_text(9, 60_000)}©{repeated}"]
    documents = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, enumerate(texts))
    )
    documents.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    sizes = [len((text or "").encode()) for text in texts]
    expected = [
        (doc_id, size, size - len(kept), n_spans, hashlib.sha256(kept).hexdigest())
        for doc_id, (size, (n_spans, kept)) in enumerate(
            zip(sizes, brute_force_remove_passages(texts, 200), strict=True)
        )
    ]
    assert [n_removed for _, _, n_removed, _, _ in expected if n_removed] == [
        200,
        200,
        201,
        420,
    ]
    assert values(documents_without_repeats(spark, str(tmp_path))) == expected


def test_texts_are_shuffled_only_once(spark, data_root):
    cleaned = documents_without_repeats(spark, f"{data_root}/sf0.001")
    assert any(row.n_removed for row in cleaned.collect())
    assert re.search(
        r"ReusedExchange \[[^\]]*text#",
        cleaned._jdf.queryExecution().executedPlan().toString(),
    )


def test_duplicate_rows_count_as_repeats_but_shared_ids_do_not(spark):
    duplicate_text, text_a, text_b = (generate_text(seed, 60) for seed in range(3))
    cleaned = remove_repeats(
        table(
            spark,
            DOCUMENTS_SCHEMA,
            [(1, duplicate_text), (1, duplicate_text), (None, text_a), (None, text_b)],
        )
    )
    assert Counter(values(cleaned, "doc_id", "kept")) == {
        (1, b""): 2,
        (None, text_a.encode()): 1,
        (None, text_b.encode()): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(table(spark, DOCUMENTS_SCHEMA, [])).isEmpty()
