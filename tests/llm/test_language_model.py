"""Test language model scores against a per-token softmax reference and on held-out texts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from cohortlift.llm.language_model import (
    END,
    Parameters,
    compute_nce_gradient,
    language_model_scores,
    score_documents,
    train_language_model,
)
from tests.builders import values
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
    words_of,
)


def generate_cyclic_text(seed, length=400):
    """Generate text that cycles through 20 words, so each is equally frequent and determined by the previous one."""
    start = random.Random(seed).randrange(20)
    return " ".join(f"w{(start + i) % 20}" for i in range(length))


def expected_frequency_score(text, counts):
    tokens = [*words_of(text), END]
    smoothed_total = counts.total() + len(counts) + 1
    log_prob = sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens)
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        pytest.approx(log_prob, rel=1e-9),
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        table(
            spark,
            DOCUMENTS_SCHEMA,
            [(seed, generate_cyclic_text(seed)) for seed in range(1000)],
        ),
        epochs=2,
    )


def test_gradient_matches_finite_differences():
    rng, vocab_size = np.random.default_rng(0), 6
    flat_params = rng.normal(0, 0.3, sum(map(math.prod, Parameters.shapes(vocab_size))))
    trigrams = rng.integers(vocab_size, size=(3, 9))
    weights = rng.random(9)
    noise_samples = rng.integers(vocab_size, size=(3, 4))

    def log_likelihood(param_vector):
        params = Parameters.of(param_vector, vocab_size)
        predicted = sum(
            params.contexts[trigrams[pos]] @ params.positions[pos] for pos in range(2)
        )
        logits = predicted @ params.targets.T + params.biases - math.log(4)
        noise_logits = np.take_along_axis(
            logits, noise_samples.repeat(3, axis=0), axis=1
        )
        losses = np.logaddexp(0, -logits[np.arange(9), trigrams[2]]) + np.logaddexp(
            0, noise_logits
        ).sum(axis=1)
        return -weights @ losses

    numerical_gradient = [
        (log_likelihood(flat_params + step) - log_likelihood(flat_params - step)) / 2e-6
        for step in 1e-6 * np.eye(len(flat_params))
    ]
    assert compute_nce_gradient(
        flat_params, vocab_size, trigrams, weights, noise_samples
    ) == pytest.approx(numerical_gradient, abs=1e-6)


def test_scores_match_full_softmax(spark, model):
    network = model.network
    text = "w3 w4 W5 unseen w9 w9"
    params = Parameters.of(network.flat, len(network.frequencies))
    vocab = network.head_tokens.to_pylist()
    token_ids = [
        vocab.index(token if token in vocab else None)
        for token in [END, END, *words_of(text), END]
    ]
    expected = 0.0
    for prev2_id, prev1_id, target_id in zip(
        token_ids, token_ids[1:], token_ids[2:], strict=False
    ):
        predicted = (
            params.contexts[prev2_id] @ params.positions[0]
            + params.contexts[prev1_id] @ params.positions[1]
        )
        weights = network.frequencies * np.exp(
            params.targets @ predicted + params.biases
        )
        expected += math.log10(weights[target_id] / weights.sum())
    assert values(
        score_documents(table(spark, DOCUMENTS_SCHEMA, [(1, text)]), model), "score"
    ) == [pytest.approx(expected, rel=1e-4)]


def test_network_beats_unigram_baseline_on_unseen_but_not_shuffled_text(spark, model):
    words = generate_cyclic_text(-1, 333).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    scores = values(
        score_documents(table(spark, DOCUMENTS_SCHEMA, rows), model),
        "doc_id",
        "base_score",
        "score",
    )
    (_, base_score, ordered_score), (_, shuffled_base_score, shuffled_score) = scores
    assert base_score == pytest.approx(shuffled_base_score)
    assert shuffled_score < base_score < 2 * ordered_score


def test_tail_tokens_are_counted_like_head_tokens(spark):
    texts = [
        *(generate_text(seed, 80) for seed in range(40)),
        "z" * 5000,
        *EDGE_CASE_TEXTS,
    ]
    counts = Counter(token for text in texts for token in [*words_of(text), END])
    small_head_model = train_language_model(
        table(spark, DOCUMENTS_SCHEMA, enumerate(texts)), head_tokens=30
    )
    rows = [
        (None, texts[0]),
        (None, texts[0]),
        (1, "z" * 5000 + " " + "z" * 5001),
        (1, generate_text(99, 80)),
    ]
    actual = values(
        score_documents(table(spark, DOCUMENTS_SCHEMA, rows), small_head_model),
        "doc_id",
        "n_tokens",
        "n_known",
        "base_score",
    )
    assert actual == [
        (doc_id, *expected_frequency_score(text, counts)) for doc_id, text in rows
    ]


def test_rare_words_use_hash_class_as_target_and_context(spark):
    words = [f"w{i:05}" for i in range(9000)]
    large_model = train_language_model(
        table(
            spark, DOCUMENTS_SCHEMA, [(doc_id, " ".join(words)) for doc_id in range(60)]
        ),
        epochs=2,
    )
    rare_words = words[8500:8700]
    rows = [(1, " ".join(rare_words)), (2, " ".join(reversed(rare_words)))]
    (_, ordered_score), (_, reversed_score) = values(
        score_documents(table(spark, DOCUMENTS_SCHEMA, rows), large_model),
        "doc_id",
        "score",
    )
    assert ordered_score > reversed_score + 1

    network = large_model.network
    class_by_word = {
        word: 1 + zlib.crc32(word.encode()) % network.classes for word in words[8190:]
    }
    class_sizes = np.bincount(
        list(class_by_word.values()), minlength=network.classes + 1
    )[1:]
    smoothed_counts = network.frequencies[1 : network.classes + 1] * (
        large_model.n_tokens + large_model.n_distinct + 1
    )
    assert smoothed_counts == pytest.approx(61 * class_sizes + 1 / network.classes)
    params = Parameters.of(network.flat, len(network.frequencies), network.classes)
    expected = 0.0
    token_ids = [0, 0, *map(class_by_word.get, rare_words), 0]
    for prev2_id, prev1_id, target_id in zip(
        token_ids, token_ids[1:], token_ids[2:], strict=False
    ):
        predicted = (
            params.contexts[prev2_id] @ params.positions[0]
            + params.contexts[prev1_id] @ params.positions[1]
        )
        weights = network.frequencies * np.exp(
            params.targets @ predicted + params.biases
        )
        expected += math.log10(
            weights[target_id]
            / weights.sum()
            * (61 / smoothed_counts[target_id - 1] if target_id else 1)
        )
    assert ordered_score == pytest.approx(expected, rel=1e-4)


def test_query_excludes_held_out_documents_from_training(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS * 4,
        *(generate_text(seed, 50) for seed in range(30)),
        generate_text(0, 200_000),
    ]
    with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, enumerate(texts))
    ).write.parquet(f"{tmp_path}/documents.parquet")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in range(len(texts))
    ]
    train_texts = (
        text
        for text, is_held_out in zip(texts, held_out, strict=True)
        if not is_held_out
    )
    counts = Counter(token for text in train_texts for token in [*words_of(text), END])
    scores_df = language_model_scores(spark, str(tmp_path))
    actual = values(
        scores_df,
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    assert [row[:-1] for row in actual] == [
        (
            doc_id,
            held_out[doc_id],
            counts.total(),
            *expected_frequency_score(text, counts),
        )
        for doc_id, text in enumerate(texts)
    ]
    assert any(held_out)
    assert all(-math.inf < row[-1] < 0 for row in actual)


def test_scores_are_independent_of_row_order_and_partitioning(spark):
    documents_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (seed, f"{generate_cyclic_text(seed)} {generate_text(seed, 50)}")
            for seed in range(400)
        ],
    )
    train_dfs = documents_df.coalesce(1), documents_df.orderBy("text").repartition(16)
    models = [train_language_model(df, shard_tokens=16_000) for df in train_dfs]
    coalesced_scores, repartitioned_scores = (
        np.array(
            values(score_documents(documents_df, lm), "doc_id", "base_score", "score")
        )
        for lm in models
    )
    assert repartitioned_scores == pytest.approx(coalesced_scores, rel=1e-6)
    assert (coalesced_scores[:, 2] > coalesced_scores[:, 1]).all()


def test_model_beats_unigram_baseline_on_held_out_sample_data(spark, data_root):
    held_out_df = language_model_scores(spark, f"{data_root}/sf0.1").filter("held_out")
    assert (
        held_out_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        >= 0.2
    )


def test_model_trained_on_empty_input_has_no_known_tokens(spark):
    empty_df = table(spark, DOCUMENTS_SCHEMA, [])
    empty_model = train_language_model(empty_df)
    scores_df = score_documents(
        table(spark, DOCUMENTS_SCHEMA, [(1, "a b")]), empty_model
    )
    assert values(scores_df) == [(1, 3, 0, 0.0, pytest.approx(0.0, abs=1e-6))]
    assert score_documents(empty_df, empty_model).isEmpty()
