"""Tests that keyed table lookups return all rows for the requested keys while scanning few others."""

from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit, nullif

from cohortlift.sources.keyed import (
    MAX_RANGES,
    MAX_SLOTS,
    PAGE_ROWS,
    compute_covering_ranges,
    near_keys,
    write_keyed,
)
from tests.builders import values

NUM_ROWS = 200_000


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Return a keyed table with two rows per key, in different partitions. Key 0 is stored as null."""
    path = f"{tmp_path_factory.mktemp('keyed')}/table"
    key = nullif(expr("id DIV 2"), lit(0)).cast("string")
    write_keyed(
        spark.range(NUM_ROWS).withColumns({"key": key, "half": col("id") % 2}),
        path,
        "key",
        ["half"],
    )
    return spark.read.parquet(path)


@given(st.lists(st.integers(0, 40), min_size=1, max_size=9), st.integers(1, 5))
def test_covering_ranges_are_complete_and_minimal(numbers, max_ranges):
    ranges = compute_covering_ranges(numbers, max_ranges)
    sorted_numbers = sorted(set(numbers))
    covered = {number for first, last in ranges for number in range(first, last + 1)}
    assert len(ranges) <= max_ranges and covered >= set(numbers)
    candidate_splits = combinations(
        range(1, len(sorted_numbers)), min(max_ranges, len(sorted_numbers)) - 1
    )
    max_skipped = max(
        sum(sorted_numbers[i] - sorted_numbers[i - 1] - 1 for i in splits)
        for splits in candidate_splits
    )
    assert len(covered) == sorted_numbers[-1] - sorted_numbers[0] + 1 - max_skipped


@pytest.mark.parametrize("count", [0, 1, 3, 4 * MAX_RANGES, 2 * MAX_SLOTS])
def test_lookup_finds_all_rows_and_reads_about_one_page_per_key_per_file(
    spark, stored, meter, count
):
    key_predicate = near_keys(
        spark.range(count).select(nullif("id", lit(0)).alias("key")), "key"
    )
    with meter() as metrics:
        actual_ids = values(stored.filter(key_predicate), "id")
    assert set(actual_ids) >= set(range(2 * count))
    assert metrics["read"] <= 3 * count * PAGE_ROWS
