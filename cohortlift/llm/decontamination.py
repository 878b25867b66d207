"""Find documents that contain a benchmark item, verbatim or with a few words inserted, deleted or replaced.

An item may differ from a passage by its error budget of ``k`` word edits. If it is split into ``k + 1`` segments, at
least one must match exactly (the pigeonhole principle), so exact segment lookup has no false negatives. Around each
hit, the bit-parallel algorithm of Myers (1999) computes the true edit distance.

Items often share a segment, such as the stem of a question, so one passage can hit thousands of them. But every item
word missing from the passage costs an edit, so word bitmasks give a lower bound on the distance for all hits at once.
Only the few candidates still within their budget are verified with Myers' algorithm.

The corpus is never shuffled: the items are broadcast, in blocks of a target size, to the tasks that scan it.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from cohortlift.llm.batches import (
    extend_hashes,
    map_batches,
    concat_ranges,
    split_terms,
    slice_batches,
)
from cohortlift.operators.joins import broadcast_if_small
from cohortlift.session import build_session, materialize

BLOCK_BYTES = 8 * 1024 * 1024
_FILTER_BITS = 22
_MASK_WORDS = 16
# Approximate chunk sizes for processing hits and words, to bound a task's memory use.
_HITS_AT_ONCE, _WORDS_AT_ONCE = 65_536, 1_000_000


def edit_distance_within(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of a text.

    Each column of the dynamic programming matrix is stored as two bit vectors, marking the +1 and -1 vertical deltas.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << (len(pattern) - 1)
    vert_pos, vert_neg = full_mask, 0
    distance = min_distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_bit) - bool(horiz_neg & last_bit)
        min_distance = min(min_distance, distance)
        vert_pos = ((horiz_neg << 1) | ~(diag_zero | (horiz_pos << 1))) & full_mask
        vert_neg = (horiz_pos << 1) & diag_zero & full_mask
    return min_distance


def _chunk_by_size(sizes: np.ndarray, limit: int) -> list[np.ndarray]:
    """Split the indices of ``sizes`` into consecutive chunks whose sizes each sum to about ``limit``."""
    return np.split(
        np.arange(len(sizes)), np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    )


def _build_word_masks(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Build a bitmask for each span of words, as a row of 64-bit integers in which each word's hash sets one bit."""
    masks = np.zeros(len(starts) * _MASK_WORDS, np.uint64)
    for chunk in _chunk_by_size(lengths, _WORDS_AT_ONCE):
        bits = hashes[concat_ranges(starts[chunk], lengths[chunk])] % (64 * _MASK_WORDS)
        mask_idx = np.repeat(chunk, lengths[chunk]) * _MASK_WORDS + (bits // 64).view(
            np.int64
        )
        np.bitwise_or.at(masks, mask_idx, np.uint64(1) << bits % 64)
    return masks.reshape(-1, _MASK_WORDS)


class SegmentIndex:
    """An index of the segments of a block of benchmark items, sorted by hash."""

    def __init__(self, texts: pa.Array, error_percent: int):
        words = split_terms(texts)
        self.words = words.hashes()
        self.starts = words.bounds[:-1]
        self.lengths = np.diff(words.bounds)
        self.budgets = self.lengths * error_percent // 100
        self.masks = _build_word_masks(self.words, self.starts, self.lengths)

        counts = np.minimum(self.budgets + 1, self.lengths)
        items = np.repeat(np.arange(len(texts)), counts)
        segment_idx = concat_ranges(np.zeros_like(counts), counts)
        offsets, ends = (
            self.lengths[items] * idx // counts[items]
            for idx in (segment_idx, segment_idx + 1)
        )
        self.piece_lengths = set((ends - offsets).tolist())
        hashes = np.zeros(len(items), np.uint64)
        for length in self.piece_lengths:
            starts = (self.starts[items] + offsets)[
                has_length := ends - offsets == length
            ]
            hashes[has_length] = reduce(
                extend_hashes, (self.words[starts + step] for step in range(length))
            )
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.items = items[order]
        self.offsets = offsets[order]
        # A prefilter on the top bits of each segment hash rejects nearly all text positions in one array lookup.
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def search(self, texts: pa.Array) -> dict[tuple[int, int], int]:
        """Return the edit distance of every (text, item) pair that is within the item's error budget."""
        words = split_terms(texts)
        hashes, distances = words.hashes(), {}
        for positions, segments in self._hits(hashes):
            for row, item, start, end in self._passages(
                hashes, words.bounds, positions, segments
            ).tolist():
                if (
                    min_distance := distances.get((row, item), self.budgets[item] + 1)
                ) > 0:
                    pattern = self.words[self.starts[item] :][
                        : self.lengths[item]
                    ].tolist()
                    if (
                        distance := edit_distance_within(
                            pattern, hashes[start:end].tolist()
                        )
                    ) < min_distance:
                        distances[row, item] = distance
        return distances

    def _hits(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of exact segment matches, as word start positions and the corresponding segment indices."""
        ngrams = hashes
        for length in range(1, max(self.piece_lengths, default=0) + 1):
            if length > 1:
                ngrams = extend_hashes(ngrams[:-1], hashes[length - 1 :])
            if length in self.piece_lengths:
                positions = np.flatnonzero(
                    self.filter[(ngrams >> np.uint64(64 - _FILTER_BITS)).view(np.int64)]
                )
                first_hit = np.searchsorted(self.hashes, ngrams[positions])
                hit_counts = (
                    np.searchsorted(self.hashes, ngrams[positions], "right") - first_hit
                )
                for chunk in _chunk_by_size(hit_counts, _HITS_AT_ONCE):
                    yield np.repeat(positions[chunk], hit_counts[chunk]), concat_ranges(
                        first_hit[chunk], hit_counts[chunk]
                    )

    def _passages(
        self,
        hashes: np.ndarray,
        bounds: np.ndarray,
        positions: np.ndarray,
        segments: np.ndarray,
    ) -> np.ndarray:
        """Return distinct (row, item, start, end) candidates around hits whose missing word count is within budget."""
        rows = np.searchsorted(bounds, positions, "right") - 1
        items = self.items[segments]
        aligned_starts = positions - self.offsets[segments]
        budgets = self.budgets[items]
        starts = np.maximum(aligned_starts - budgets, bounds[rows])
        ends = np.minimum(
            aligned_starts + self.lengths[items] + budgets, bounds[rows + 1]
        )
        _, unique_idx, inverse_idx = np.unique(
            starts << 32 | ends, return_index=True, return_inverse=True
        )
        missing_masks = ~_build_word_masks(
            hashes, starts[unique_idx], (ends - starts)[unique_idx]
        )
        missing_counts = np.bitwise_count(
            self.masks[items] & missing_masks[inverse_idx]
        ).sum(axis=1)
        return np.unique(
            np.c_[rows, items, starts, ends][missing_counts <= budgets], axis=0
        )


def _search_partition(
    block: Broadcast, error_percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    item_ids, texts = (column.combine_chunks() for column in block.value.columns)
    index = SegmentIndex(texts, error_percent)
    for batch in slice_batches(batches):
        if distances := index.search(batch["text"]):
            rows, items = np.array(list(distances)).T
            matches = (
                batch.select(["doc_id", "text_hash"])
                .take(rows)
                .append_column("item_id", item_ids.take(items))
            )
            matches = matches.append_column(
                "item_words", pa.array(index.lengths[items], pa.int32())
            )
            yield matches.append_column(
                "distance", pa.array(distances.values(), pa.int32())
            )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 20,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document and matching item: ``doc_id``, ``text_hash``, ``item_id``, ``item_words``, ``distance``.

    ``distance`` is the minimum word edit distance, ignoring case and punctuation. An item's error budget is
    ``error_percent`` of its word count, rounded down, so a very short item must match exactly; callers can use
    ``item_words`` to discount it as a common phrase. Null or empty text on either side matches nothing, and long texts
    are not truncated. Null IDs are preserved, and duplicate document rows produce duplicate matches. Other columns are
    ignored. The corpus is scanned once per ``block_bytes`` of benchmark text, with only one block in memory at a time.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be from 0 to 99")
    texts = documents.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )
    items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .filter(col("text") != "")
        .distinct()
    )
    num_blocks = math.ceil(
        (items.agg(F.sum(octet_length("text") + 16)).first()[0] or 1) / block_bytes
    )
    match_dfs = []
    schema = "doc_id long, text_hash long, item_id long, item_words int, distance int"
    for block_id in range(num_blocks):
        block = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        ).toArrow()
        broadcast_block = texts.sparkSession.sparkContext.broadcast(block)
        match_dfs.append(
            materialize(
                map_batches(
                    texts,
                    partial(_search_partition, broadcast_block, error_percent),
                    schema,
                )
            )
        )
        broadcast_block.unpersist()
    return reduce(DataFrame.unionByName, match_dfs)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, keeping all columns. Rows sharing an ID are checked separately."""
    contaminated = (
        find_contamination(documents, benchmark)
        .select(col("doc_id").alias("id"), "text_hash")
        .distinct()
    )
    contaminated = broadcast_if_small(contaminated)
    join_condition = documents["doc_id"].eqNullSafe(contaminated["id"]) & (
        xxhash64(documents["text"]) == contaminated["text_hash"]
    )
    return documents.join(contaminated, join_condition, "left_anti")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, match count, and closest item with its distance and word count."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    matches = find_contamination(
        documents, spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
    per_document = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"),
        F.min(struct("distance", "item_id", "item_words")).alias("closest"),
    )
    return (
        documents.select("doc_id")
        .join(per_document, "doc_id", "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            col("closest.item_id").alias("closest_item"),
            col("closest.distance").alias("distance"),
            col("closest.item_words").alias("item_words"),
        )
    )


def main(documents_path: str, benchmark_path: str, output_path: str) -> None:
    """Write the documents that contain no benchmark item to a new Parquet table."""
    spark = build_session()
    documents = spark.read.parquet(documents_path)
    benchmark = spark.read.parquet(benchmark_path)
    drop_contaminated(documents, benchmark).write.parquet(output_path)


if __name__ == "__main__":
    main(*sys.argv[1:])
