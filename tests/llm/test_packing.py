"""Test sequence packing with tokenizer round trips and against known optimal sequence counts."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when
from tokenizers import Tokenizer

from cohortlift.llm.packing import (
    GROUPINGS,
    TOKENIZER_FILE,
    assemble_sequences,
    select_best_plan,
    split_into_pieces,
    optimise_configurations,
    pack_pieces,
    packed_sequences,
    build_sequence_layout,
)
from tests.builders import values
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)


def encode(texts, tokenizer_file=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def count_gapless_sequences(placements, capacity):
    """Count the sequences in (sequence, offset, length) tuples, asserting each is contiguous from 0 and within capacity."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def count_planned_sequences(lengths, capacity, groupings=GROUPINGS):
    placements, ranks = [], []
    for run in select_best_plan(Counter(lengths), capacity, groupings):
        for piece_index in range(run.pieces):
            sequence, slot = divmod(piece_index, run.per_sequence)
            placements.append(
                (
                    run.first_sequence + sequence,
                    run.first_offset + slot * run.length,
                    run.length,
                )
            )
            ranks.append((run.length, run.first_rank + piece_index))
    assert sorted(ranks) == sorted(
        (length, rank)
        for length, count in Counter(lengths).items()
        for rank in range(count)
    )
    return count_gapless_sequences(placements, capacity)


@pytest.mark.parametrize(("shortest", "longest"), [(1, 2048), (1, 300), (400, 1200)])
def test_plan_assigns_every_piece_with_low_padding(shortest, longest):
    lengths = random.Random(0).choices(range(shortest, longest + 1), k=20_000)
    baseline_count = count_planned_sequences(lengths, 2048)
    assert baseline_count <= 1.01 * sum(lengths) / 2048
    # Coarse rounding adds at most as many sequences as there are pieces in one group.
    assert (
        count_planned_sequences(lengths, 2048, [(40, 1 / 8)])
        <= baseline_count + len(lengths) / 40
    )


def test_plan_is_optimal_where_best_fit_decreasing_is_not():
    # Best-fit decreasing needs 1100 sequences for these lengths.
    assert (
        count_planned_sequences([51] * 600 + [27] * 600 + [26] * 600 + [23] * 1200, 100)
        == 900
    )


def test_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**12 // length for length in range(1, 2049)}
    plan = select_best_plan(histogram, 2048)
    assert sum(run.pieces for run in plan) == sum(histogram.values())
    assert len(plan) < 20 * 2048


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_packed_sequences_round_trip_all_tokens(spark, name):
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        "\r",
        "\u00a0",
        "\u3000",
        "\x1c",
        "'s",
        "'",
        "word",
        "é",
        "星",
        "😀",
        "12",
        "!",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 90))) for _ in range(600)),
    ]
    documents = table(spark, DOCUMENTS_SCHEMA, enumerate(texts)).coalesce(2)
    packed = pack_pieces(
        split_into_pieces(
            documents, os.path.join(os.environ["TOKENIZER_DIR"], name), 32
        ),
        32,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed).collect()
    }
    restored = defaultdict(list)
    for doc_id, _, sequence, offset, length in values(
        packed, "doc_id", "piece", "sequence_id", "offset", "length"
    ):
        restored[doc_id] += sequences[sequence][offset : offset + length]
    assert list(restored.values()) == encode(texts, name)


def test_query_splits_only_long_documents_with_remainder_in_first_piece(
    spark, tmp_path
):
    texts = [
        *(" a" * count for count in (2046, 2047, 2048, 4095)),
        generate_text(0, 60_000),
        *EDGE_CASE_TEXTS,
    ]
    with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, enumerate(texts))
    ).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, ids in enumerate(encode(texts)):
        for piece, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    end - start,
                    zlib.crc32(np.array(ids[start:end], "<u4").tobytes()),
                )
            )
    actual = values(packed_sequences(spark, str(tmp_path)))
    assert [row[:5] for row in actual] == expected
    assert [length for _, _, _, length, _ in expected[:6]] == [
        2047,
        2048,
        1,
        2048,
        2048,
        2048,
    ]
    n_sequences = count_gapless_sequences(
        [(sequence, offset, length) for _, _, _, length, _, sequence, offset in actual],
        2048,
    )
    assert n_sequences == -(-sum(row[3] for row in expected) // 2048)


def test_equal_length_pieces_and_duplicate_rows_get_distinct_placements(spark):
    pieces = spark.range(9000).select(
        when(col("id") % 3 > 0, col("id") % 4000).alias("doc_id"),
        lit(0).alias("piece"),
        lit(10).alias("length"),
    )
    packed = pack_pieces(with_conflicting_columns(pieces), capacity=100)
    placements = values(packed, "sequence_id", "offset", "length")
    assert (len(placements), count_gapless_sequences(placements, 100)) == (9000, 900)
    with pytest.raises(ValueError, match="length from 1 to 9"):
        pack_pieces(pieces, capacity=9)


def test_empty_input_returns_empty_layout(spark):
    assert build_sequence_layout(table(spark, DOCUMENTS_SCHEMA, [])).isEmpty()


def optimal_sequence_count(lengths, capacity):
    """Return the minimum sequence count, using dynamic programming over all subsets of the pieces."""
    best = [(1, 0)]
    for subset in range(1, 2 ** len(lengths)):
        transitions = (
            (*best[subset ^ 1 << piece], length)
            for piece, length in enumerate(lengths)
            if subset >> piece & 1
        )
        best.append(
            min(
                (n, used + size) if used + size <= capacity else (n + 1, size)
                for n, used, size in transitions
            )
        )
    return best[-1][0]


def test_plans_are_within_one_sequence_of_optimum():
    rng = random.Random(0)
    cases = [[rng.randint(10, 70) for _ in range(11)] for _ in range(60)]
    gap_counts = Counter(
        count_planned_sequences(lengths, 100) - optimal_sequence_count(lengths, 100)
        for lengths in cases
    )
    assert set(gap_counts) <= {0, 1} and gap_counts[0] >= 55


@pytest.mark.parametrize("seed", range(5))
def test_column_generation_stops_only_when_no_configuration_has_negative_reduced_cost(
    seed,
):
    sizes = np.array(sorted(random.Random(seed).sample(range(21, 80), 9), reverse=True))
    configurations, usage_counts = optimise_configurations(
        sizes, demand := np.full(9, 1000), 100
    )
    assert configurations @ usage_counts == pytest.approx(demand)
    candidates = np.array(list(product(*(range(100 // size + 1) for size in sizes))))
    dual_prices = np.linalg.solve(configurations.T, np.ones(9))
    assert (candidates[candidates @ sizes <= 100] @ dual_prices).max() <= 1 + 1e-6
