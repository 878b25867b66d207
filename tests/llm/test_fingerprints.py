"""Test that weighted MinHash fingerprints estimate generalised Jaccard similarity and depend only on their text."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cohortlift.llm.fingerprints import (
    SAMPLE_BYTES,
    NUM_SAMPLES,
    fingerprint_similarity,
    compute_weighted_minhash,
    with_fingerprints,
)
from tests.builders import values
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    table,
    with_conflicting_columns,
    words_of,
)


def generalised_jaccard(left, right):
    left = Counter(words_of(left))
    right = Counter(words_of(right))
    return (left & right).total() / (left | right).total()


def collision_rate(left, right, n_samples):
    left_signature, right_signature = compute_weighted_minhash(
        pa.array([left, right]), n_samples
    )
    return (left_signature == right_signature).mean()


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ("a", "a a"),
        ("a " * 1000, "a " * 900),
        ("a a a b", "a b b b"),
        ("a " * 50 + "b c d", "b c d"),
        (generate_text(1, 300), f"{generate_text(1, 300)} " * 10),
        (generate_text(2, 400), apply_random_edits(generate_text(2, 400), 60, 1)),
        (generate_text(3, 3000), generate_text(4, 3000)),
    ],
    ids=range(7),
)
def test_collision_rate_matches_generalised_jaccard_similarity(one, other):
    n_samples = 4000
    jaccard = generalised_jaccard(one, other)
    assert abs(collision_rate(one, other, n_samples) - jaccard) < 4 * math.sqrt(
        jaccard * (1 - jaccard) / n_samples
    )


def test_samples_are_unbiased_and_independent():
    rng = random.Random(0)
    vocabularies = [
        [f"w{pair_idx}x{word_idx}" for word_idx in range(30)] for pair_idx in range(600)
    ]
    texts = [
        " ".join(rng.choices(vocab, range(1, 31), k=80))
        for vocab in vocabularies
        for _ in range(2)
    ]
    signatures = compute_weighted_minhash(pa.array(texts))
    jaccard = np.array(
        [
            generalised_jaccard(*pair)
            for pair in zip(texts[::2], texts[1::2], strict=True)
        ]
    )
    z_scores = ((signatures[::2] == signatures[1::2]).mean(axis=1) - jaccard) / np.sqrt(
        jaccard * (1 - jaccard) / NUM_SAMPLES
    )
    assert abs(z_scores.mean()) < 0.15
    assert 0.9 < z_scores.std() < 1.1


def test_fingerprint_is_independent_of_other_rows_and_partitioning(spark):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed % 20, 200) for seed in range(40))]
    expected = [
        bytes(compute_weighted_minhash(pa.array([text], pa.string()))[0])
        for text in texts
    ]
    for n_partitions in (1, 7):
        result_df = with_fingerprints(
            table(spark, DOCUMENTS_SCHEMA, enumerate(texts)).repartition(n_partitions)
        )
        assert values(result_df, "doc_id", "fingerprint") == list(enumerate(expected))


def test_similarity_of_equal_blank_disjoint_and_overlapping_texts(spark):
    pairs = [
        ("A b\tb", "b a b"),
        (None, " \n"),
        ("", "word"),
        ("a b", "c d"),
        ("a a b", "a b c"),
    ]
    schema = pa.schema({"doc_id": pa.int64(), "old": pa.string(), "new": pa.string()})
    pairs_df = table(
        spark, schema, [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    )
    fingerprints_df = with_fingerprints(
        with_fingerprints(pairs_df, "old", "before"), "new", "after"
    )
    similarities = [
        similarity
        for _, similarity in values(
            fingerprints_df.select("doc_id", fingerprint_similarity("before", "after"))
        )
    ]
    assert similarities == [1, 1, 0, 0, collision_rate(*pairs[-1], NUM_SAMPLES)]
    length_mismatch_df = with_fingerprints(fingerprints_df, "new", "after", samples=16)
    assert values(
        length_mismatch_df.select(
            fingerprint_similarity("before", "after").alias("share")
        ).distinct(),
        "share",
    ) == [None]


def test_start_and_end_of_long_text_are_weighted_equally(spark):
    first_half, second_half = (
        " ".join(f"{prefix}{i}" for i in range(400_000)) for prefix in ("early", "late")
    )
    documents_df = table(
        spark, DOCUMENTS_SCHEMA, enumerate([first_half, f"{first_half} {second_half}"])
    )
    left, right = (
        np.frombuffer(fingerprint, "u2")
        for fingerprint in values(with_fingerprints(documents_df), "fingerprint")
    )
    assert (left == right).mean() == pytest.approx(0.5, abs=0.15)


def test_handles_duplicates_null_ids_extra_columns_and_empty_input(spark):
    documents_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, [(1, "a"), (1, "a"), (None, None)])
    )
    result_df = with_fingerprints(with_fingerprints(documents_df, samples=4))
    assert result_df.columns == [*documents_df.columns, "fingerprint"]
    blank, first, second = values(result_df, "fingerprint")
    assert blank == bytes(NUM_SAMPLES * SAMPLE_BYTES) != first == second
    assert with_fingerprints(documents_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="at least one sample"):
        with_fingerprints(documents_df, samples=0)
