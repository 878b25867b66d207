"""Approximate semi-join using a Bloom filter, which drops non-matching rows in the scan stage, before any shuffle.

This is a split-block Bloom filter (Putze, Sanders and Singler, 2007) stored as a DataFrame. A key's hash selects a row
(block) and one bit in each of that row's eight 64-bit columns. Building the filter is a ``bit_or`` aggregation, and
probing it is a broadcast join on a dense integer key. It uses about two bytes per key, regardless of key length.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from cohortlift.operators.joins import key_hash
from cohortlift.session import materialize

log = logging.getLogger(__name__)

FILTER_LIMIT_BYTES = 256 * 1024 * 1024
# The false positive rate is under 0.5% at BITS_PER_KEY and over 50% at USELESS_BITS_PER_KEY.
BITS_PER_KEY, USELESS_BITS_PER_KEY = 12, 3
_NUM_WORDS = 8
# A block's size in a broadcast hash table includes its words, its index, and the row and hash entry overhead.
_BLOCK_BITS = 64 * _NUM_WORDS
_BLOCK_BYTES = 8 * _NUM_WORDS + 32
_BIT_POSITIONS = {
    f"filter_word_{word}": f"int(shiftright(filter_hash, {6 * word}) & 63)"
    for word in range(_NUM_WORDS)
}


@dataclass(frozen=True, eq=False)
class BloomFilter:
    """A probabilistic set of keys that allows false positives but no false negatives.

    Attributes:
        keys: The key columns. Their values are compared as strings.
        hashes: The materialized, distinct key hashes.
        blocks: The number of blocks, or 0 if there are too many keys for the filter to be effective.
    """

    keys: Sequence[str]
    hashes: DataFrame
    blocks: int

    @classmethod
    def of(cls, wanted: DataFrame, limit_bytes: int = FILTER_LIMIT_BYTES) -> Self:
        """Build a filter from ``wanted``, using all its columns as the key. Rows containing a null are skipped.

        The filter is sized for the distinct key count and capped at ``limit_bytes``. Capping raises the false positive
        rate, and a filter that would drop too few rows is disabled.
        """
        hashes = materialize(
            wanted.dropna()
            .select(key_hash(wanted.columns).alias("filter_hash"))
            .distinct()
        )
        n_keys = hashes.count()
        n_blocks = min(
            n_keys * BITS_PER_KEY // _BLOCK_BITS + 1, limit_bytes // _BLOCK_BYTES
        )
        if n_blocks * _BLOCK_BITS < n_keys * USELESS_BITS_PER_KEY:
            log.info(
                "%d keys are too many for a filter of %d bytes; all rows will be shuffled",
                n_keys,
                limit_bytes,
            )
            n_blocks = 0
        return cls(wanted.columns, hashes, n_blocks)

    def prune(self, df: DataFrame, unless: Column | None = None) -> DataFrame:
        """Drop rows whose key is definitely not in the set. Rows that satisfy ``unless`` are always kept."""
        if not self.blocks:
            return df
        block_id = expr(
            f"shiftright(shiftrightunsigned(xxhash64(filter_hash), 32) * {self.blocks}, 32)"
        )
        words = [
            expr(f"bit_or(shiftleft(1L, {bit}))").alias(word)
            for word, bit in _BIT_POSITIONS.items()
        ]
        might_contain = expr(
            " AND ".join(
                f"getbit({word}, {bit}) = 1" for word, bit in _BIT_POSITIONS.items()
            )
        )
        return (
            df.withColumn("filter_hash", key_hash(self.keys))
            .withColumn("filter_block", block_id)
            .join(
                broadcast(
                    self.hashes.groupBy(block_id.alias("filter_block")).agg(*words)
                ),
                "filter_block",
                "left",
            )
            .filter(might_contain if unless is None else unless | might_contain)
            .drop("filter_hash", "filter_block", *_BIT_POSITIONS)
        )
