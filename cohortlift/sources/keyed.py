"""Parquet tables that use page-level data skipping to look up a few keys without a full scan.

Each row is stored with its *hash slot*, a short hash of its key, and each file is sorted by slot and split into small
pages. Parquet's page index holds the min and max of each page, so a filter on a few slot ranges decodes only the
matching pages. Unlike partitioning by key hash, this creates no extra files and does not affect full scans.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod

from cohortlift.operators.joins import key_hash

SLOT, SLOTS = "key_slot", 2**20
PAGE_ROWS = 2000
# Each range adds two comparisons per scanned row.
MAX_RANGES = 64
# Slots are randomly distributed, so beyond this many their covering ranges would span most of the table.
MAX_SLOTS = 8 * MAX_RANGES


def write_keyed(
    df: DataFrame, path: str, key: str, partition_by: Sequence[str] = ()
) -> None:
    """Write a new table with an added ``SLOT`` column. Large partitions are split across multiple tasks and files."""
    slotted_df = df.withColumn(SLOT, _hash_slot(key)).hint("rebalance", *partition_by)
    writer = slotted_df.sortWithinPartitions(*partition_by, SLOT).write.option(
        "parquet.page.row.count.limit", PAGE_ROWS
    )
    writer.parquet(path, partitionBy=list(partition_by))


def near_keys(wanted: DataFrame, key: str) -> Column:
    """Build a data-skipping predicate for a keyed table that matches every key in ``wanted``, including null.

    The predicate allows false positives, so a join is still needed for exact matching. It is always true when the keys
    hash to more than ``MAX_SLOTS`` slots.
    """
    slots = [
        slot
        for (slot,) in wanted.select(_hash_slot(key)).distinct().take(MAX_SLOTS + 1)
    ]
    if len(slots) > MAX_SLOTS:
        return lit(True)
    return reduce(
        or_,
        (
            col(SLOT).between(*bounds)
            for bounds in compute_covering_ranges(slots, MAX_RANGES)
        ),
        lit(False),
    )


def compute_covering_ranges(
    values: Sequence[int], max_ranges: int
) -> list[tuple[int, int]]:
    """Return at most ``max_ranges`` inclusive ranges that cover all ``values`` and as few other integers as possible."""
    sorted_values = sorted(set(values))
    gaps = [(low, high) for low, high in pairwise(sorted_values) if high - low > 1]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    )
    bounds = [
        *sorted_values[:1],
        *(bound for gap in widest_gaps for bound in gap),
        *sorted_values[-1:],
    ]
    return list(zip(bounds[::2], bounds[1::2], strict=True))


def _hash_slot(key: str) -> Column:
    return pmod(key_hash([key]), lit(SLOTS)).cast("int")
