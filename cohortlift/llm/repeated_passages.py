"""Remove every substring that occurs more than once in the corpus, using suffix arrays.

This implements the exact-substring deduplication of Lee et al. (2022) without building a global suffix array:

1. Assign each window of ``window`` bytes an *anchor* (a minimizer): the minimum hash of its 32-byte n-grams. Equal
   windows have equal anchors, so a window whose anchor occurs only once cannot be a duplicate. Consecutive windows with
   the same anchor form a *fragment*.
2. Shard the fragments of repeated anchors by anchor. For each shard, build a suffix array with SA-IS (Nong, Zhang and
   Chan, 2009) and a permuted longest common prefix (PLCP) array (Kärkkäinen, Manzini and Puglisi, 2009). Adjacent
   suffixes whose common prefix covers a whole window are duplicates.
3. Salt hot anchors across several shards. Those shards also emit a digest of each distinct window, which is used to
   detect duplicates across shards.
4. Join the duplicate spans back to their documents and remove them.
"""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from cohortlift.llm.batches import (
    GOLDEN_RATIO_64,
    extend_hashes,
    concat_ranges,
    get_text_buffer,
    slice_batches,
    rebatch_by_key,
)
from cohortlift.llm.expressions import bind_once
from cohortlift.operators.joins import skew_aware_join, mark_hot_keys
from cohortlift.session import build_session

WINDOW_BYTES, ANCHOR_BYTES = 200, 32
FRAGMENTS_PER_ANCHOR = 4096
# Maximum windows per fragment. The anchor never changes in periodic text, so fragments would otherwise be unbounded.
_FRAGMENT_WINDOWS = 256
# Both sizes are chosen so that a task's working arrays fit in the CPU cache.
_SCAN_BYTES, _SHARD_BYTES = 1 << 15, 1 << 19
_MIN_LOOKAHEAD = 1024
# Composite key identifying an input row. Its columns are never null, so it is safe to use as a join key.
_ROW = ["row_id", "row_hash", "has_id"]
_ROW_TYPES = "row_id long, row_hash int, has_id boolean"


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array in linear time with SA-IS.

    ``symbols`` must hold small non-negative integers and end with a unique 0 sentinel.
    """
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    # A suffix is S-type if it sorts before the next suffix, and L-type otherwise. The first symbol change decides this.
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    is_s_type = np.r_[
        np.repeat(
            symbols[run_ends] < symbols[run_ends + 1], np.diff(run_ends, prepend=-1)
        ),
        True,
    ]
    is_lms = np.r_[False, is_s_type[1:] & ~is_s_type[:-1]]
    lms_positions = np.flatnonzero(is_lms)

    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    initial_order = _induced_sort(
        symbols,
        is_s_type,
        lms_positions[np.argsort(symbols[lms_positions], kind="stable")],
    )
    sorted_lms = initial_order[is_lms[initial_order]]
    lms_indices = (np.cumsum(is_lms, dtype=np.int32) - 1)[sorted_lms]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_indices] + 1
    is_equal = lengths[1:] == lengths[:-1]
    pending, offset = np.flatnonzero(is_equal), 0
    while len(pending):
        is_equal[pending] = (
            symbols[sorted_lms[pending] + offset]
            == symbols[sorted_lms[pending + 1] + offset]
        )
        offset += 1
        pending = pending[is_equal[pending] & (lengths[pending] > offset)]

    # Break ties between equal LMS substrings by recursing on the reduced string of their ranks.
    if is_equal.any():
        reduced_string = np.empty(
            len(lms_positions), np.min_scalar_type(np.count_nonzero(~is_equal))
        )
        reduced_string[lms_indices] = np.r_[0, np.cumsum(~is_equal)]
        sorted_lms = lms_positions[build_suffix_array(reduced_string)]
    return _induced_sort(symbols, is_s_type, sorted_lms)


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Place the LMS suffixes at their bucket ends, then induce L-type suffixes forwards and S-type suffixes backwards.

    Each pass only writes ahead of its cursor, so it can process all suffixes up to the next unfilled slot in one
    vectorized step.
    """
    counts = np.bincount(symbols)
    bucket_ends = np.cumsum(counts)
    s_counts = np.bincount(symbols[is_s_type], minlength=len(counts))
    is_s_slot = np.arange(len(symbols)) >= np.repeat(bucket_ends - s_counts, counts)
    # A slot that stays empty is read as suffix 0, which has no predecessor to induce.
    order = np.zeros(len(symbols), np.intp)
    lms_ends = np.cumsum(np.bincount(symbols[lms_positions], minlength=len(counts)))
    order[
        (bucket_ends - lms_ends)[symbols[lms_positions]] + np.arange(len(lms_positions))
    ] = lms_positions

    for is_s_pass, slots, heads in (
        (False, order, bucket_ends - counts),
        (True, order[::-1], len(order) - bucket_ends),
    ):
        order[1:][is_s_slot[1:] == is_s_pass] = -1
        # The bucket of each suffix's predecessor, or 0 if this pass does not place the predecessor.
        predecessor_buckets = np.roll(symbols * (is_s_type == is_s_pass), 1)
        cursor, lookahead = 0, _MIN_LOOKAHEAD
        while cursor < len(order):
            suffixes = slots[cursor : cursor + lookahead]
            suffixes = suffixes[: (suffixes < 0).argmax() or lookahead]
            cursor = cursor + len(suffixes)
            lookahead = 2 * len(suffixes) + _MIN_LOOKAHEAD
            buckets = predecessor_buckets[suffixes]
            by_bucket = buckets.argsort(kind="stable")[
                len(buckets) - np.count_nonzero(buckets) :
            ]
            buckets = buckets[by_bucket].astype(np.intp)
            targets = (
                heads[buckets] + np.arange(len(buckets)) - buckets.searchsorted(buckets)
            )
            slots[targets] = suffixes[by_bucket] - 1
            heads[buckets] = targets + 1
    return order


def build_plcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each suffix and its predecessor in the suffix array ``order``, in text order.

    When both suffixes are preceded by the same symbol, the length is one less than at the previous text position. Only
    the remaining (irreducible) positions need comparing, and their lengths sum to O(n log n).
    """
    predecessors = np.empty_like(order)
    predecessors[order] = np.roll(order, 1)
    ends = np.arange(len(order), dtype=np.int32)
    starts = np.flatnonzero(np.roll(symbols, 1) != symbols[predecessors - 1])
    suffix_pos = starts
    predecessor_pos = predecessors[starts]
    while len(starts):
        ends[starts] = suffix_pos
        matches = np.flatnonzero(symbols[suffix_pos] == symbols[predecessor_pos])
        starts = starts[matches]
        suffix_pos = suffix_pos[matches] + 1
        predecessor_pos = predecessor_pos[matches] + 1
    return np.maximum.accumulate(ends) - np.arange(len(order), dtype=np.int32)


def _anchor_partition(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each text into fragments and yield their anchors and byte ranges.

    ``weight`` is 2 if the anchor recurs within the fragment, which may then contain its own duplicates, and otherwise 1.
    """
    gram_size = min(ANCHOR_BYTES, 1 << (window.bit_length() - 1))
    grams_per_window = window - gram_size + 1
    for batch in slice_batches(batches):
        content, bounds = get_text_buffer(batch["text"])
        # Scan the concatenated texts for where the anchor changes, its new value, and where its n-gram recurs.
        changes = []
        anchors = []
        recurrences = []
        prev_anchor = np.zeros(1, np.uint64)
        for chunk_start in range(0, len(content) - window + 1, _SCAN_BYTES):
            chunk = content[chunk_start : chunk_start + _SCAN_BYTES + window - 1]
            hashes = np.ndarray(len(chunk) - 7, "<u8", chunk, strides=1).copy()
            width = 8
            while width < gram_size:
                hashes = (
                    extend_hashes(hashes[:-width], hashes[width:]) * GOLDEN_RATIO_64
                )
                width = 2 * width
            min_hashes, width = hashes, 1
            while (step := min(width, grams_per_window - width)) > 0:
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
                width = width + step
            changed = np.r_[
                chunk_start == 0 or min_hashes[0] != prev_anchor,
                min_hashes[1:] != min_hashes[:-1],
            ]
            changes.append(chunk_start + np.flatnonzero(changed))
            anchors.append(min_hashes[changed])
            recurrences.append(
                chunk_start
                + np.flatnonzero(
                    (hashes[grams_per_window - 1 :] == min_hashes) & ~changed
                )
            )
            prev_anchor = min_hashes[-1]
        if not changes:
            continue

        changes, anchors, recurrences = map(
            np.concatenate, (changes, anchors, recurrences)
        )
        splits = np.sort(np.r_[changes, bounds])
        rows = np.minimum(np.searchsorted(bounds, splits[:-1], "right"), len(batch)) - 1
        ends = np.minimum(splits[1:], bounds[rows + 1] - window + 1)
        n_parts = np.maximum(-((splits[:-1] - ends) // _FRAGMENT_WINDOWS), 0)
        starts = np.repeat(splits[:-1], n_parts) + _FRAGMENT_WINDOWS * concat_ranges(
            np.zeros_like(n_parts), n_parts
        )
        rows, ends = np.repeat(rows, n_parts), np.minimum(
            np.repeat(ends, n_parts), starts + _FRAGMENT_WINDOWS
        )
        has_recurrence = np.searchsorted(recurrences, ends) > np.searchsorted(
            recurrences, starts, "right"
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(rows) for name in _ROW},
                "anchor": anchors[np.searchsorted(changes, starts, "right") - 1].view(
                    np.int64
                ),
                "start": (starts - bounds[rows]).astype(np.int32),
                "end": (ends - bounds[rows] + window - 1).astype(np.int32),
                "weight": has_recurrence.astype(np.int32) + 1,
            }
        )


def _group_equal_windows(
    fragments: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fragment index, offset and equivalence class of each window, in order. Equal windows share a class."""
    content, bounds = get_text_buffer(fragments)
    symbols = np.r_[content.astype(np.uint16) + 1, np.uint16(0)]
    order = build_suffix_array(symbols)
    class_ids = np.empty(len(order), np.int32)
    class_ids[order] = np.cumsum(
        build_plcp_array(symbols, order)[order] < window, dtype=np.int32
    )
    counts = np.diff(bounds) - window + 1
    fragment_ids = np.repeat(np.arange(len(fragments)), counts)
    positions = concat_ranges(bounds[:-1], counts)
    return fragment_ids, positions - bounds[fragment_ids], class_ids[positions]


def _search_shards(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's duplicate spans, plus a digest of each distinct window of a salted anchor.

    The input fragments must be sorted by ``group``.
    """
    for batch in rebatch_by_key(batches, "group"):
        # Identical fragments are added to the suffix array once and weighted by their count.
        _, first_rows = np.unique(
            batch["fragment"].dictionary_encode().indices.to_numpy(), return_index=True
        )
        unique_bytes = np.zeros(len(batch), np.int64)
        unique_bytes[first_rows] = pc.binary_length(batch["fragment"]).to_numpy()[
            first_rows
        ]
        _, group_starts = np.unique(batch["group"].to_numpy(), return_index=True)
        shard_starts = group_starts[
            np.diff(np.cumsum(unique_bytes)[group_starts] // _SHARD_BYTES, prepend=-1)
            > 0
        ]

        for shard_start, shard_end in pairwise([*shard_starts, len(batch)]):
            shard = batch.slice(shard_start, shard_end - shard_start)
            encoded = shard["fragment"].dictionary_encode()
            starts = shard["start"].to_numpy()
            codes = encoded.indices.to_numpy()
            fragment_ids, offsets, class_ids = _group_equal_windows(
                encoded.dictionary, window
            )
            is_duplicate = (
                np.bincount(class_ids, np.bincount(codes)[fragment_ids]) > 1
            )[class_ids]

            extends_span = np.r_[
                False, is_duplicate[:-1] & is_duplicate[1:] & (offsets[1:] > 0)
            ]
            is_span_start = is_duplicate & ~extends_span
            is_span_end = is_duplicate & ~np.roll(extends_span, -1)
            span_counts = np.bincount(
                fragment_ids[is_span_start], minlength=len(encoded.dictionary)
            )
            rows = np.repeat(np.arange(len(shard)), span_counts[codes])
            span_ids = concat_ranges(
                (np.cumsum(span_counts) - span_counts)[codes], span_counts[codes]
            )
            yield pa.record_batch(
                {
                    **{name: shard[name].take(rows) for name in _ROW},
                    "start": starts[rows] + offsets[is_span_start][span_ids],
                    "end": starts[rows] + offsets[is_span_end][span_ids] + window,
                    "digest": pa.nulls(len(rows), pa.binary()),
                }
            )

            if len(
                salted_rows := np.flatnonzero(
                    shard["split"].to_numpy(zero_copy_only=False)
                )
            ):
                row_by_fragment = np.full(len(encoded.dictionary), -1)
                row_by_fragment[codes[salted_rows]] = salted_rows
                _, distinct_windows = np.unique(class_ids, return_index=True)
                distinct_windows = distinct_windows[
                    row_by_fragment[fragment_ids[distinct_windows]] >= 0
                ]
                rows, texts = (
                    row_by_fragment[fragment_ids[distinct_windows]],
                    encoded.dictionary.to_pylist(),
                )
                locations = zip(
                    fragment_ids[distinct_windows].tolist(),
                    offsets[distinct_windows].tolist(),
                    strict=True,
                )
                digests = [
                    xxhash.xxh3_128_digest(texts[i][offset : offset + window])
                    for i, offset in locations
                ]
                yield pa.record_batch(
                    {
                        **{name: shard[name].take(rows) for name in _ROW},
                        "start": starts[rows] + offsets[distinct_windows],
                        "end": starts[rows] + offsets[distinct_windows] + window,
                        "digest": pa.array(digests, pa.binary()),
                    }
                )


def _remove_spans_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge each text's overlapping or adjacent spans and remove them from the text."""
    for batch in slice_batches(batches):
        content, bounds = get_text_buffer(batch["text"])
        spans, rows = (
            batch["spans"].flatten(),
            pc.list_parent_indices(batch["spans"]).to_numpy(),
        )
        starts, ends = (
            bounds[rows] + spans.field(name).to_numpy() for name in ("start", "end")
        )
        order = np.argsort(starts)
        starts = starts[order]
        ends = np.maximum.accumulate(ends[order])
        is_span_start = (starts > np.roll(ends, 1)) | (np.diff(rows, prepend=-1) > 0)
        rows, starts, ends = (
            rows[is_span_start],
            starts[is_span_start],
            ends[np.roll(is_span_start, -1)],
        )

        segment_bounds = np.r_[0, np.column_stack([starts, ends]).ravel(), len(content)]
        kept_bytes = content[
            np.repeat(
                np.arange(len(segment_bounds) - 1) % 2 == 0, np.diff(segment_bounds)
            )
        ]
        span_bounds = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)
        kept_bounds = bounds - np.r_[0, np.cumsum(ends - starts)][span_bounds]
        kept_bytes = pa.Array.from_buffers(
            pa.large_binary(),
            len(batch),
            [None, *map(pa.py_buffer, (kept_bounds, kept_bytes))],
        )
        removed_spans = pa.StructArray.from_arrays(
            [starts - bounds[rows], ends - bounds[rows]], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(bounds),
                "removed": pa.ListArray.from_arrays(span_bounds, removed_spans),
                "kept": kept_bytes.cast(pa.binary()),
            }
        )


def remove_repeats(
    documents: DataFrame,
    window: int = WINDOW_BYTES,
    fragments_per_anchor: int = FRAGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove duplicate substrings of at least ``window`` bytes from each document.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the ``removed`` UTF-8 byte spans and the ``kept`` bytes.

    A byte is removed if any window covering it also occurs elsewhere in the input, in the same text or another. All
    occurrences are removed, including the first, and a span boundary may split a multi-byte character. Null text is
    treated as empty, null IDs are preserved, and duplicate rows count as duplicate text. Other columns are ignored,
    empty input gives empty output, and long texts are not truncated. ``fragments_per_anchor`` only affects partitioning.
    """
    if window < 8:
        raise ValueError("The window must be at least 8 bytes")
    texts = documents.select(
        coalesce(col("doc_id").cast("long"), lit(0)).alias("row_id"),
        F.hash("doc_id", "text").alias("row_hash"),
        col("doc_id").isNotNull().alias("has_id"),
        coalesce("text", lit("")).cast("binary").alias("text"),
    )
    anchored = texts.mapInArrow(
        partial(_anchor_partition, window),
        f"{_ROW_TYPES}, anchor long, start int, end int, weight int",
    )
    repeated_anchors = (
        anchored.groupBy("anchor")
        .agg(F.sum("weight").alias("weight"))
        .filter(col("weight") > 1)
        .select("anchor", ceil(col("weight") / fragments_per_anchor).alias("parts"))
    )
    salt = pmod(xxhash64(*_ROW, "start"), col("parts"))
    span = struct(
        xxhash64("anchor", salt).alias("group"),
        (col("parts") > 1).alias("split"),
        "start",
        "end",
    )
    candidates = skew_aware_join(
        mark_hot_keys(anchored, "anchor"), repeated_anchors, ["anchor"], "inner"
    )
    candidate_spans = candidates.groupBy(*_ROW).agg(collect_set(span).alias("cuts"))

    def extract_fragment(text: Column, span: Column) -> Column:
        return span.withField(
            "fragment", substring(text, span.start + 1, span.end - span.start)
        ).dropFields("end")

    # The texts are joined to the candidate spans, then to the duplicate spans. In one plan, both joins reuse a shuffle.
    fragments = bind_once(
        col("text"),
        lambda text: transform("cuts", lambda span: extract_fragment(text, span)),
    )
    shard_results = (
        texts.join(candidate_spans.hint("merge"), _ROW)
        .select(*_ROW, inline(fragments))
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(
            partial(_search_shards, window),
            f"{_ROW_TYPES}, start long, end long, digest binary",
        )
    )

    # Each shard emits a digest once, however often the window occurs. Spans without a digest are confirmed duplicates.
    is_duplicate = col("digest").isNull()
    shard_count = count("*").over(
        Window.partitionBy(when(is_duplicate, col("row_hash")), "digest")
    )
    duplicate_spans = (
        shard_results.withColumn("shards", shard_count)
        .filter(is_duplicate | (col("shards") > 1))
        .groupBy(*_ROW)
        .agg(collect_set(struct("start", "end")).alias("spans"))
    )
    return (
        texts.join(duplicate_spans.hint("merge"), _ROW, "left")
        .select(when(col("has_id"), col("row_id")).alias("doc_id"), "text", "spans")
        .mapInArrow(
            _remove_spans_partition,
            "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
        )
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and span counts for duplicate 200-byte substrings, and a digest of the remainder."""
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def main(documents_path: str, output_path: str) -> None:
    """Write every document's remaining bytes and removed spans to a new Parquet table."""
    documents = build_session().read.parquet(documents_path)
    remove_repeats(documents).write.parquet(output_path)


if __name__ == "__main__":
    main(*sys.argv[1:])
