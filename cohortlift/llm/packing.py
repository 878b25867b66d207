"""Pack tokenised documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

The bin packing follows the linear grouping scheme of Fernandez de la Vega and Lueker (1981):

1. Large pieces are divided by length into groups of equal cardinality and rounded up to their group's maximum length.
2. With few distinct sizes left, a linear programme determines how often to use each configuration of sizes.
3. The actual pieces replace the rounded ones, which frees some space.
4. Small pieces, and the few left over from rounding the fractional solution, are placed by best-fit decreasing.

Pieces of equal length are interchangeable, so the plan is built from the length histogram and its size depends only on
the capacity. Spark ranks the pieces of each length, then joins them to the plan to assign a sequence and an offset.
"""

import os
import sys
from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    floor,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer, pre_tokenizers

from cohortlift.llm.batches import (
    map_batches,
    concat_ranges,
    get_text_buffer,
    slice_batches,
)
from cohortlift.session import build_session, materialize

CAPACITY, END_ID = 2048, 0
TOKENIZER_FILE = "byte_bpe_50k.json"
# Pairs of (number of groups, fraction of the capacity up to which a piece is small). When short pieces are common they
# fill every gap, so rounding should be minimal; when they are scarce, more sizes must be optimised together.
GROUPINGS = ((512, 1 / 3), (256, 1 / 8))
_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL = 256
_TOLERANCE = 1e-7

# Lookup tables for bytes that are, or can start, a UTF-8 whitespace character, and for visible ASCII characters.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_VISIBLE_ASCII = np.isin(np.arange(256), range(0x21, 0x7F))


class _CachingWordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, caching the token ids of each distinct word.

    Such a tokenizer never merges across the whitespace before or after a word, so splitting there gives the same ids
    as encoding the full text.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.token_bytes = np.array(
            [len(tokenizer.id_to_token(i)) for i in range(tokenizer.get_vocab_size())]
        )
        self.words = pa.array([], pa.large_string())
        self.ids = np.empty(0, "<u4")
        self.bounds = np.zeros(1, np.int64)

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        return (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                _IS_VISIBLE_ASCII[list(t.content.encode())].all()
                and not (t.lstrip or t.rstrip)
                for t in added_tokens
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        content, text_offsets = get_text_buffer(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        spaces = (
            np.flatnonzero((content[1:-1] == ord(" ")) | (content[1:-1] == ord("\n")))
            + 1
        )
        is_boundary[spaces] = _IS_VISIBLE_ASCII[content[spaces - 1]] | (
            (content[spaces] == ord(" ")) & ~_MAY_BE_SPACE[content[spaces + 1]]
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(content)
        )
        words = words.dictionary_encode()
        cache_indices = self._look_up(words.dictionary)[words.indices.to_numpy()]
        token_counts = np.diff(self.bounds)[cache_indices]
        ids = self.ids[concat_ranges(self.bounds[cache_indices], token_counts)]
        return (
            ids,
            np.r_[0, np.cumsum(token_counts)][
                np.searchsorted(word_offsets, text_offsets)
            ],
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any missing words."""
        if len(self.words) > _WORD_CACHE_SIZE:
            # Evict the newest entries, since the words seen first include the most frequent ones.
            n_retained = _WORD_CACHE_SIZE // 2
            self.words, self.bounds = (
                self.words[:n_retained],
                self.bounds[: n_retained + 1],
            )
            self.ids = self.ids[: self.bounds[-1]]
        positions = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))

        word_list = new_words.to_numpy(zero_copy_only=False).tolist()
        chunks = (
            [word_list[start : start + _WORDS_PER_CALL]]
            for start in range(0, len(word_list), _WORDS_PER_CALL)
        )
        encode = partial(
            self.tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.fromiter(
            chain.from_iterable(encode(chunk)[0].ids for chunk in chunks), "<u4"
        )
        ends = np.searchsorted(
            np.cumsum(self.token_bytes[ids]),
            np.cumsum(pc.binary_length(new_words).to_numpy()),
            "right",
        )
        self.words, self.bounds = (
            pa.concat_arrays([self.words, new_words]),
            np.r_[self.bounds, len(self.ids) + ends],
        )
        self.ids = np.r_[self.ids, ids]
        return cache_indices


def _encode_full_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts.to_pylist()
    ]
    return np.fromiter(chain.from_iterable(ids), "<u4"), np.cumsum([0, *map(len, ids)])


def _split_partition(
    definition: str, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encode = None
    for batch in slice_batches(batches):
        if encode is None:
            tokenizer = Tokenizer.from_str(definition)
            use_word_cache = _CachingWordEncoder.suits(tokenizer)
            encode = (
                _CachingWordEncoder(tokenizer).encode
                if use_word_cache
                else partial(_encode_full_texts, tokenizer)
            )
        ids, text_offsets = encode(batch["text"])
        ids = np.insert(ids, text_offsets[1:], END_ID)
        doc_lengths = np.diff(text_offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        rows = np.repeat(np.arange(len(batch)), piece_counts)
        piece_index = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        end = doc_lengths[rows] - (piece_counts[rows] - 1 - piece_index) * capacity
        start = np.maximum(end - capacity, 0)
        byte_offsets = pa.py_buffer(np.r_[0, np.cumsum(end - start)] * ids.itemsize)
        binary_ids = pa.Array.from_buffers(
            pa.large_binary(), len(rows), [None, byte_offsets, pa.py_buffer(ids)]
        )
        yield pa.record_batch(
            [
                batch["doc_id"].take(rows),
                piece_index.astype(np.int32),
                start,
                end - start,
                binary_ids.cast(pa.binary()),
            ],
            names=["doc_id", "piece", "start", "length", "ids"],
        )


def split_into_pieces(
    documents: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenise each text, append ``END_ID``, and split it into pieces of which only the first may be under capacity.

    Each piece has ``doc_id``, its index ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit integers). A
    null or empty text yields one piece containing only ``END_ID``, and very long texts are tokenised in full without
    truncation. Null document ids are preserved, duplicate rows each yield their own pieces, and other columns are
    ignored. The tokenizer defaults to ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``; only the driver needs the file.
    """
    tokenizer = Tokenizer.from_file(
        tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return map_batches(
        documents.select(col("doc_id").cast("long"), "text"),
        partial(_split_partition, tokenizer.to_str(), capacity),
        "doc_id long, piece int, start long, length long, ids binary",
    )


class Placement(NamedTuple):
    """Assigns ``pieces`` equal-length pieces, from ``first_rank``, to consecutive sequences, ``per_sequence`` each."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    first_offset: int
    per_sequence: int


def _build_linear_groups(
    histogram: Mapping[int, int], n_groups: int
) -> dict[int, deque[list[int]]]:
    """Map each rounded size to its ``[length, count]`` members, longest first. Groups that round equally are merged."""
    cardinality = -(-sum(histogram.values()) // n_groups)
    members, free_slots, rounded_size = {}, 0, 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if free_slots == 0:
                free_slots, rounded_size = cardinality, length
            n_assigned = min(free_slots, count)
            members.setdefault(rounded_size, deque()).append([length, n_assigned])
            free_slots = free_slots - n_assigned
            count = count - n_assigned
    return members


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve an unbounded knapsack and return one column per size: the highest-value configuration that includes it."""
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    for start in range(sizes.min(), capacity - sizes.min() + 1, sizes.min()):
        capacities = np.arange(start, min(start + sizes.min(), capacity + 1))
        remaining = capacities[:, None] - sizes
        candidate_values = np.where(
            (remaining >= 0) & (prices > 0),
            best_value[np.maximum(remaining, 0)] + prices,
            0,
        )
        best_value[capacities] = candidate_values.max(axis=1)
        best_item[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )
    configurations = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(active := np.flatnonzero(best_item[free_space] >= 0)):
        items = best_item[free_space[active]]
        configurations[items, active] += 1
        free_space[active] -= sizes[items]
    return configurations


def optimise_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return configurations as columns, and the fractional count of each, meeting the demand with the fewest sequences.

    Uses the simplex method with the column generation of Gilmore and Gomory (1961), stopping when no configuration has
    a dual value above one sequence. The demand is perturbed by unequal amounts while solving, to avoid degenerate
    pivots and prevent cycling.
    """
    basis = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(basis))
    solution = inverse @ (
        demand * (1 + _TOLERANCE * np.random.default_rng(0).random(len(sizes)))
    )
    while True:
        candidates = _solve_knapsack(sizes, inverse.sum(axis=0), capacity)
        if (inverse.sum(axis=0) @ candidates).max() <= 1 + _TOLERANCE:
            return basis.astype(int), np.maximum(inverse @ demand, 0)
        for _ in sizes:
            candidate_values = inverse.sum(axis=0) @ candidates
            if candidate_values.max() <= 1 + _TOLERANCE:
                break
            entering = candidates[:, candidate_values.argmax()]
            direction = inverse @ entering
            ratios = np.divide(
                solution,
                direction,
                out=np.full(len(sizes), np.inf),
                where=direction > _TOLERANCE,
            )
            leaving = ratios.argmin()
            pivot_row = inverse[leaving] / direction[leaving]
            inverse -= np.outer(direction, pivot_row)
            solution = np.maximum(solution - ratios[leaving] * direction, 0)
            basis[:, leaving], inverse[leaving], solution[leaving] = (
                entering,
                pivot_row,
                ratios[leaving],
            )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, n_groups: int, small_fraction: float
) -> list[Placement]:
    """Build a packing plan from a length histogram. Pieces up to ``small_fraction`` of the capacity count as small."""
    plan = []
    placed_counts = Counter()
    n_sequences = 0
    # Runs of consecutive sequences with equal free space, as (free space, first sequence, count), fullest first.
    open_runs: list[tuple[int, int, int]] = []

    def add_placement(
        length: int,
        first_sequence: int,
        count: int,
        free_space: int,
        per_sequence: int = 1,
    ) -> None:
        plan.append(
            Placement(
                length,
                placed_counts[length],
                count * per_sequence,
                first_sequence,
                capacity - free_space,
                per_sequence,
            )
        )
        placed_counts[length] += count * per_sequence

    large_counts = {
        length: count
        for length, count in histogram.items()
        if small_fraction * capacity < length < capacity
    }
    if size_groups := _build_linear_groups(large_counts, n_groups):
        sizes = np.array(list(size_groups))
        demand = np.array(
            [sum(count for _, count in group) for group in size_groups.values()]
        )
        configurations, solution = optimise_configurations(sizes, demand, capacity)
        for configuration, count in zip(
            configurations.T, (solution + _TOLERANCE).astype(int).tolist(), strict=True
        ):
            runs = [(capacity, n_sequences, count)] if count else []
            n_sequences += count
            for size in np.repeat(sizes, configuration).tolist():
                queue, next_runs = size_groups[size], []
                for free_space, first_sequence, n_unfilled in runs:
                    while n_unfilled and queue:
                        length, n_filled = queue[0][0], min(n_unfilled, queue[0][1])
                        add_placement(length, first_sequence, n_filled, free_space)
                        next_runs.append(
                            (free_space - length, first_sequence, n_filled)
                        )
                        first_sequence, n_unfilled, queue[0][1] = (
                            first_sequence + n_filled,
                            n_unfilled - n_filled,
                            queue[0][1] - n_filled,
                        )
                        if queue[0][1] == 0:
                            queue.popleft()
                    if n_unfilled:
                        next_runs.append((free_space, first_sequence, n_unfilled))
                runs = next_runs
            open_runs += runs

    open_runs.sort()
    for length in sorted(histogram, reverse=True):
        while remaining := histogram[length] - placed_counts[length]:
            best_fit_index = bisect_left(open_runs, (length,))
            if best_fit_index < len(open_runs):
                free_space, first_sequence, count = open_runs.pop(best_fit_index)
            else:
                free_space, first_sequence, count = (
                    capacity,
                    n_sequences,
                    -(-remaining // (capacity // length)),
                )
                n_sequences += count
            per_sequence = min(free_space // length, remaining)
            n_filled = min(count, remaining // per_sequence)
            add_placement(length, first_sequence, n_filled, free_space, per_sequence)
            insort(
                open_runs,
                (free_space - per_sequence * length, first_sequence, n_filled),
            )
            if n_filled < count:
                insort(
                    open_runs, (free_space, first_sequence + n_filled, count - n_filled)
                )
    return plan


def select_best_plan(
    histogram: Mapping[int, int],
    capacity: int,
    groupings: Sequence[tuple[int, float]] = GROUPINGS,
) -> list[Placement]:
    """Build a plan for each grouping and return the one with the fewest sequences, preferring the first on ties."""
    plans = (
        plan_sequences(histogram, capacity, n_groups, small_fraction)
        for n_groups, small_fraction in groupings
    )
    return min(
        plans,
        key=lambda plan: sum(
            run.pieces // run.per_sequence for run in plan if run.first_offset == 0
        ),
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    groupings: Sequence[tuple[int, float]] = GROUPINGS,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence. Sequences are contiguous from 0.

    The input needs ``doc_id``, ``piece`` and a ``length`` from 1 to the capacity. Other columns are preserved, but any
    existing ``sequence_id`` or ``offset`` is replaced. Pieces of equal length are ordered by document and piece, and
    duplicate rows are placed separately. Empty input gives an empty result.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    # Most pieces of long documents have the same length, so salt the key to rank each length in parallel.
    salt = pmod(
        xxhash64("doc_id", "piece"),
        lit(int(spark.conf.get("spark.sql.shuffle.partitions"))),
    )
    salted = materialize(
        pieces.select(struct("*").alias("row"), "length", salt.alias("slice"))
    )
    histogram = dict(salted.groupBy("length").count().limit(capacity + 1).collect())
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")

    # Each length adds a few runs, each filled a few times, so plan size is bounded by the capacity, not the corpus size.
    placements = select_best_plan(histogram, capacity, groupings)
    columns = np.array(placements, np.int64).reshape(-1, len(Placement._fields)).T
    plan = spark.createDataFrame(
        pa.table(list(columns), names=Placement._fields)
    ).withColumnRenamed("length", "size")

    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - col("count")
    slice_starts = (
        salted.groupBy("length", "slice")
        .count()
        .select("length", "slice", preceding_count.alias("earlier"))
    )
    rank_in_slice = row_number().over(
        Window.partitionBy("length", "slice").orderBy("row.doc_id", "row.piece", "row")
    )
    ranked = salted.join(slice_starts, ["length", "slice"]).withColumn(
        "rank", col("earlier") + rank_in_slice - 1
    )

    relative_rank = col("rank") - col("first_rank")
    join_condition = (
        (col("length") == col("size"))
        & (relative_rank >= 0)
        & (relative_rank < col("pieces"))
    )
    return ranked.join(broadcast(plan), join_condition).select(
        "row.*",
        (col("first_sequence") + floor(relative_rank / col("per_sequence"))).alias(
            "sequence_id"
        ),
        (
            col("first_offset") + relative_rank % col("per_sequence") * col("length")
        ).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id``, with its concatenated ``ids`` and its pieces' start ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.offset").alias("offsets"),
        )
    )


def build_sequence_layout(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each piece's placement, replacing its ids with an ``ids_crc32`` checksum to avoid shuffling tokens."""
    pieces = split_into_pieces(documents, tokenizer_path)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into sequences of 2048 tokens and return the placement of every piece."""
    return build_sequence_layout(spark.read.parquet(f"{data_dir}/documents.parquet"))


def main(
    documents_path: str, output_path: str, tokenizer_path: str | None = None
) -> None:
    """Write the training sequences, with their token ids, to a new Parquet table."""
    pieces = split_into_pieces(
        build_session().read.parquet(documents_path), tokenizer_path
    )
    assemble_sequences(pack_pieces(pieces)).write.parquet(output_path)


if __name__ == "__main__":
    main(*sys.argv[1:])
