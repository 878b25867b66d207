"""Score documents with a log-bilinear language model trained by noise-contrastive estimation (Mnih and Teh, 2012).

The embeddings of the two previous tokens are multiplied by position-specific matrices and summed into a predicted
vector. A token's score is the dot product of its embedding with that vector, plus a bias initialised to its log
frequency. Training avoids normalisation by learning to distinguish the observed token from noise tokens sampled by
frequency. The corpus is hash-partitioned into shards, which are processed in a few synchronous rounds: all shards in a
round start from the same parameters, and Spark averages the results for the next round. Each shard is aggregated into
sorted trigrams weighted by count, so the model does not depend on the input's row order or partitioning.

Scoring is exactly normalised. A score is a sum of one term per context token, so the normalisers for all pairs of
context tokens reduce to a single product of two exponentiated matrices, computed in batches once per model.

The most frequent tokens have their own embeddings: about 8000 as targets and 2000 as context. All others are hashed
into *classes*, whose number grows with the vocabulary, and share their class's embeddings. A class's probability is
split among its tokens in proportion to their add-one smoothed counts. These counts cover the whole training corpus and
stay in a Spark DataFrame.
"""

import math
import sys
import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    crc32,
    explode,
    lit,
    log10,
    octet_length,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from cohortlift.llm.batches import (
    TokenizedTexts,
    map_batches,
    split_words,
    slice_batches,
)
from cohortlift.operators.joins import skew_aware_join, mark_hot_keys
from cohortlift.session import build_session, materialize

# Words are never empty, so the empty string can serve as the end-of-text token.
END = ""
# Symbol ids are ordered: end-of-text, then classes, then words by descending count.
_END_SYMBOL, _FIRST_CLASS = 0, 1
TARGET_WORDS = 8190
CONTEXT_WORDS = 2046
DIMENSIONS = 16
# Counts for this many of the most frequent tokens (the head) are sent to every task, so hot tokens are never join keys.
HEAD_TOKENS, HEAD_TOKEN_BYTES = 500_000, 64
SHARD_TOKENS, ROUNDS = 2_000_000, 4
_STEP_TOKENS, _BATCH_ROWS = 16_384, 4096
_NOISE_GROUPS = 128
_NOISE_TOKENS = 16
_LEARNING_RATE = 0.1
_PARAMETER_SLICES = 256


class Parameters(NamedTuple):
    """Views into the flat parameter vector that is exchanged between tasks."""

    contexts: np.ndarray
    positions: np.ndarray
    targets: np.ndarray
    biases: np.ndarray

    @staticmethod
    def shapes(symbols: int, classes: int = 1) -> list[tuple[int, ...]]:
        num_contexts = min(symbols, _FIRST_CLASS + classes + CONTEXT_WORDS)
        return [
            (num_contexts, DIMENSIONS),
            (2, DIMENSIONS, DIMENSIONS),
            (symbols, DIMENSIONS),
            (symbols,),
        ]

    @classmethod
    def of(cls, flat: np.ndarray, symbols: int, classes: int = 1) -> "Parameters":
        shapes = cls.shapes(symbols, classes)
        parts = np.split(flat, np.cumsum([math.prod(shape) for shape in shapes])[:-1])
        return cls(
            *(part.reshape(shape) for part, shape in zip(parts, shapes, strict=True))
        )


class Network(NamedTuple):
    """Model state sent to each task: head tokens and counts, symbol frequencies, parameters and number of classes."""

    head_tokens: pa.Array
    head_counts: np.ndarray
    frequencies: np.ndarray
    flat: np.ndarray
    classes: int


class LanguageModel(NamedTuple):
    """A network with the ``count`` of every training ``token``, plus the total and distinct token counts."""

    network: Network
    counts: DataFrame
    n_tokens: int
    n_distinct: int


def _tokenise(texts: pa.Array) -> TokenizedTexts:
    words = split_words(texts)
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([END], words.vocabulary.type)]
    )
    codes = np.insert(words.codes, words.bounds[1:], vocabulary.index(END).as_py())
    return TokenizedTexts(
        vocabulary, codes, words.bounds + np.arange(len(words.bounds))
    )


def _class_symbols(words: pa.Array, classes: int) -> np.ndarray:
    """Return each word's class symbol, using CRC32 so that Spark can compute the same hash."""
    hashes = map(
        zlib.crc32, words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    return (_FIRST_CLASS + np.fromiter(hashes, np.int64, len(words)) % classes).astype(
        np.int32
    )


def _encode_trigrams(
    tokens: TokenizedTexts, network: Network
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's head index (or its class symbol if it is not in the head) and its trigram.

    The trigrams are three rows of symbols, for positions t-2, t-1 and t. The context at the start of a text is padded
    with end-of-text symbols.
    """
    class_ids = _class_symbols(tokens.vocabulary, network.classes)
    # Building the hash table on the batch vocabulary and probing it with the head is cheaper than the reverse.
    vocab_indices = (
        pc.index_in(network.head_tokens, tokens.vocabulary).fill_null(-1).to_numpy()
    )
    head_ids = class_ids.copy()
    head_ids[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(vocab_indices >= 0)
    context_ids = np.where(
        head_ids < _FIRST_CLASS + network.classes + CONTEXT_WORDS, head_ids, class_ids
    )
    target_ids = np.where(head_ids < len(network.frequencies), head_ids, class_ids)
    prev1 = np.roll(context_ids[tokens.codes], 1)
    prev2 = np.where(prev1 == _END_SYMBOL, _END_SYMBOL, np.roll(prev1, 1))
    return head_ids[tokens.codes], np.stack([prev2, prev1, target_ids[tokens.codes]])


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        tokens = _tokenise(batch["text"])
        counts = np.bincount(tokens.codes, minlength=len(tokens.vocabulary))
        yield pa.record_batch({"token": tokens.vocabulary, "count": counts}).filter(
            counts > 0
        )


def _count_trigrams(
    network: Network, batches: Iterator[pa.RecordBatch]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's distinct trigrams as sorted integer codes, with counts. Duplicate rows use no extra memory."""
    symbols = len(network.frequencies)
    codes = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    for batch in slice_batches(batches):
        _, trigrams = _encode_trigrams(_tokenise(batch["text"]), network)
        new_codes, new_counts = np.unique(
            np.ravel_multi_index(trigrams, [symbols] * 3), return_counts=True
        )
        order = np.argsort(codes := np.r_[codes, new_codes], kind="stable")
        run_starts = np.flatnonzero(np.diff(codes[order], prepend=-1))
        codes = codes[order[run_starts]]
        counts = np.add.reduceat(np.r_[counts, new_counts][order], run_starts)
    return codes, counts


def compute_nce_gradient(
    flat: np.ndarray,
    symbols: int,
    trigrams: np.ndarray,
    weights: np.ndarray,
    noise: np.ndarray,
    classes: int = 1,
) -> np.ndarray:
    """Compute the gradient of the weighted log-likelihood of distinguishing observed tokens from noise tokens.

    The trigrams are split into equal-sized consecutive groups, each sharing one row of ``noise``. Biases are relative
    to the log frequencies, and the frequencies are also the noise distribution, so they cancel in the log-odds.
    """
    flat_gradient = np.zeros_like(flat)
    params = Parameters.of(flat, symbols, classes)
    gradient = Parameters.of(flat_gradient, symbols, classes)
    contexts = params.contexts.take(trigrams[:2], axis=0)
    tokens = trigrams[2]
    predicted = contexts[0] @ params.positions[0] + contexts[1] @ params.positions[1]
    pos_emb = params.targets.take(tokens, axis=0)
    neg_emb = params.targets.take(noise, axis=0)
    grouped = predicted.reshape(len(noise), -1, DIMENSIONS)
    bias = params.biases - math.log(noise.shape[1])
    pos_error = (
        weights
        / 2
        * (1 - np.tanh((np.einsum("ij,ij->i", predicted, pos_emb) + bias[tokens]) / 2))
    )
    neg_error = (
        weights.reshape(len(noise), 1, -1)
        / 2
        * (1 + np.tanh((neg_emb @ grouped.mT + bias[noise, None]) / 2))
    )
    grad_predicted = pos_error[:, None] * pos_emb - (neg_error.mT @ neg_emb).reshape(
        predicted.shape
    )

    def scatter_add(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
        np.add.at(
            table.ravel(),
            (rows.reshape(-1, 1) * DIMENSIONS + np.arange(DIMENSIONS)).ravel(),
            values.ravel(),
        )

    scatter_add(gradient.targets, tokens, pos_error[:, None] * predicted)
    scatter_add(gradient.targets, noise, -(neg_error @ grouped))
    np.add.at(
        gradient.biases,
        np.r_[tokens, noise.ravel()],
        np.r_[pos_error, -neg_error.sum(axis=2).ravel()],
    )
    for position in range(2):
        gradient.positions[position] = contexts[position].T @ grad_predicted
        scatter_add(
            gradient.contexts,
            trigrams[position],
            grad_predicted @ params.positions[position].T,
        )
    return flat_gradient


def _train_shard(
    network: Network, squares: np.ndarray, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run one AdaGrad pass. Yield slices of the parameters and squared-gradient sums, with the shard's token count."""
    rng = np.random.default_rng(seed)
    symbols = len(network.frequencies)
    codes, counts = _count_trigrams(network, batches)
    if len(codes) == 0:
        return
    # An unpickled array has a copy of its dtype, which keeps np.add.at off its fast path. The view restores it.
    flat = network.flat.view(np.float32).copy()
    squares = squares.copy()
    noise_cdf = np.cumsum(network.frequencies)[:-1]
    strata = np.arange(_NOISE_TOKENS * _NOISE_GROUPS).reshape(
        _NOISE_TOKENS, _NOISE_GROUPS
    )
    # Split frequent trigrams into several weighted copies so that every step and group sees a similar distribution.
    num_copies = np.sqrt(counts).astype(int)
    steps = math.ceil(max(num_copies.sum() / _BATCH_ROWS, counts.sum() / _STEP_TOKENS))
    padding = (0, -num_copies.sum() % (steps * _NOISE_GROUPS))
    batched_columns = (
        np.pad(np.repeat(column, num_copies), padding)
        .reshape(-1, _NOISE_GROUPS, steps)
        .T.reshape(steps, -1)
        for column in (codes, (counts / num_copies).astype(np.float32))
    )
    for step_codes, weights in zip(*batched_columns, strict=True):
        # Stratified sampling (one draw per equal-probability stratum) has far lower variance than independent draws.
        draws = np.searchsorted(
            noise_cdf, (strata + rng.random(strata.shape)) / strata.size
        )
        trigrams = np.stack(np.unravel_index(step_codes, [symbols] * 3))
        noise = rng.permuted(draws, axis=1).T
        gradient = compute_nce_gradient(
            flat, symbols, trigrams, weights, noise, network.classes
        )
        squares += gradient * gradient
        flat += _LEARNING_RATE * gradient / np.sqrt(squares)
    values = pa.array(
        map(bytes, np.array_split(np.r_[flat, squares], _PARAMETER_SLICES)), pa.binary()
    )
    token_counts = np.full(len(values), counts.sum())
    yield pa.record_batch(
        {"slice": np.arange(len(values)), "tokens": token_counts, "values": values}
    )


def _average_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums, weights = {}, {}
    for batch in batches:
        for slice_id, n_tokens, values in zip(
            *(column.to_pylist() for column in batch.columns), strict=True
        ):
            sums[slice_id] = sums.get(slice_id, 0) + n_tokens * np.frombuffer(
                values, np.float32
            ).astype(np.float64)
            weights[slice_id] = weights.get(slice_id, 0) + n_tokens
    if sums:
        means = [
            bytes((sums[slice_id] / weights[slice_id]).astype(np.float32))
            for slice_id in sums
        ]
        yield pa.record_batch({"slice": list(sums), "values": means})


def _train(
    network: Network, documents: DataFrame, num_shards: int, epochs: int
) -> Network:
    """Train in rounds. Each scans the corpus but shuffles only its own shards, so an epoch shuffles every text once."""
    rounds = min(num_shards, ROUNDS)
    tasks = math.ceil(num_shards / rounds)
    # Hashing doc_id, when present, spreads duplicate texts across shards.
    shard = pmod(
        xxhash64(*sorted({"doc_id", "text"} & set(documents.columns))),
        lit(rounds * tasks),
    ).cast("int")
    squares = np.ones_like(network.flat)
    for round_index in range(epochs * rounds):
        assigned_df = documents.select(
            "text", (shard - round_index % rounds * tasks).alias("task")
        )
        texts = (
            assigned_df.filter(col("task").between(0, tasks - 1))
            .repartitionById(tasks, "task")
            .select("text")
        )
        train_fn = partial(_train_shard, network, squares, round_index)
        trained = map_batches(texts, train_fn, "slice long, tokens long, values binary")
        slices = map_batches(
            trained.repartition("slice"),
            _average_partition,
            "slice long, values binary",
        ).collect()
        flat, squares = np.frombuffer(
            b"".join(values for _, values in sorted(slices)), np.float32
        ).reshape(2, -1)
        network = network._replace(flat=flat)
    return network


def train_language_model(
    documents: DataFrame,
    epochs: int = 1,
    head_tokens: int = HEAD_TOKENS,
    shard_tokens: int = SHARD_TOKENS,
) -> LanguageModel:
    """Count and train on the tokens of every row: its words with A-Z lower-cased, followed by one end-of-text token.

    Null texts are treated as empty, and rows are not deduplicated. With empty input, every token is unknown and has
    probability 1.
    """
    counts = map_batches(
        documents.select("text"), _count_partition, "token string, count long"
    )
    counts = materialize(counts.groupBy("token").agg(F.sum("count").alias("count")))
    totals = counts.agg(
        F.sum("count"), F.count("*"), F.sum(when(col("token") == END, col("count")))
    ).first()
    n_tokens, n_distinct, n_ends = (total or 0 for total in totals)

    # There are at most sqrt(2 * n_tokens) distinct counts. Their histogram gives the minimum count that still fits in
    # the head, avoiding a top-k sort that would fetch half a million rows from every partition.
    words = counts.filter(octet_length("token").between(1, HEAD_TOKEN_BYTES))
    min_count, cumulative_tokens = n_tokens + 1, 0
    for count, tokens in sorted(
        words.groupBy("count").agg(F.count("*").alias("tokens")).collect(), reverse=True
    ):
        if (cumulative_tokens := cumulative_tokens + tokens) <= head_tokens:
            min_count = count
    head = words.filter(col("count") >= min_count).toArrow()
    head = head.sort_by([("count", "descending"), ("token", "ascending")])
    # Computing the normalisers is cubic in the number of symbols, so a cube root keeps it linear in vocabulary size.
    classes = 1 + int(4 * math.cbrt(max(n_distinct - 1 - CONTEXT_WORDS, 0)))
    first_word = _FIRST_CLASS + classes
    tokens = pa.concat_arrays(
        [pa.array([END, *[None] * classes], pa.string()), *head["token"].chunks]
    )
    head_counts = np.r_[n_ends, [0] * classes, head["count"].to_numpy()]

    # A class's mass is that of its non-target words, plus an equal share of one pseudocount for unknown words.
    mass = head_counts[: first_word + TARGET_WORDS] + 1.0
    mass[_FIRST_CLASS:first_word] = 1 / classes
    class_masses = (
        counts.filter(col("token") != END)
        .groupBy(_FIRST_CLASS + crc32("token") % classes)
        .agg(F.sum(col("count") + 1))
    )
    for symbol, class_mass in class_masses.collect():
        mass[symbol] += class_mass
    mass -= np.bincount(
        _class_symbols(tokens[first_word : len(mass)], classes),
        mass[first_word:],
        len(mass),
    )
    flat = np.zeros(
        sum(map(math.prod, Parameters.shapes(len(mass), classes))), np.float32
    )
    initial_params = Parameters.of(flat, len(mass), classes)
    initial_params.contexts[:] = np.random.default_rng(0).normal(
        0, 0.1, initial_params.contexts.shape
    )
    initial_params.positions[:] = np.eye(DIMENSIONS)

    network = Network(tokens, head_counts, mass / mass.sum(), flat, classes)
    if n_tokens:
        # Training needs only the words that have their own embeddings, which are a small subset of the head.
        trimmed = network._replace(
            head_tokens=tokens.take(np.arange(len(mass))), head_counts=head_counts[:0]
        )
        network = network._replace(
            flat=_train(
                trimmed, documents, math.ceil(n_tokens / shard_tokens), epochs
            ).flat
        )
    return LanguageModel(network, counts, n_tokens, n_distinct)


def compute_log_normalisers(network: Network, batch_size: int = 512) -> np.ndarray:
    """Compute ``log(sum(frequency * exp(score)))`` over all target symbols for every pair of context symbols."""
    params = Parameters.of(network.flat, len(network.frequencies), network.classes)
    prev2, prev1 = (params.contexts @ position for position in params.positions)
    priors = (network.frequencies * np.exp(params.biases)).astype(np.float32)
    sums = np.zeros((len(prev2), len(prev1)), np.float32)
    for offset in range(0, len(priors), batch_size):
        targets = params.targets[offset : offset + batch_size].T
        sums += (
            np.exp(prev2 @ targets) * priors[offset : offset + batch_size]
        ) @ np.exp(prev1 @ targets).T
    return np.log(sums)


def _score_partition(
    network: Network, normalisers: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's log10 probability gain over the unigram baseline, head token totals and tail tokens."""
    params = Parameters.of(network.flat, len(network.frequencies), network.classes)
    projections = params.contexts @ params.positions
    log_counts = np.log10(network.head_counts + 1)
    for batch in slice_batches(batches):
        tokens = _tokenise(batch["text"])
        head_ids, trigrams = _encode_trigrams(tokens, network)
        starts = tokens.bounds[:-1]
        gains = np.empty(len(head_ids))
        for offset in range(0, len(head_ids), _BATCH_ROWS):
            prev2, prev1, target = trigrams[:, offset : offset + _BATCH_ROWS]
            predicted = projections[0].take(prev2, axis=0) + projections[1].take(
                prev1, axis=0
            )
            scores = (
                np.einsum("ij,ij->i", predicted, params.targets.take(target, axis=0))
                + params.biases[target]
            )
            gains[offset : offset + _BATCH_ROWS] = scores - normalisers[prev2, prev1]
        tail_indices = np.flatnonzero(
            (head_ids >= _FIRST_CLASS) & (head_ids < _FIRST_CLASS + network.classes)
        )
        tail_bounds = np.searchsorted(tail_indices, tokens.bounds).astype(np.int32)
        yield pa.record_batch(
            {
                "row": batch["row"],
                "n_tokens": np.diff(tokens.bounds),
                "head_known": np.add.reduceat(
                    network.head_counts[head_ids] > 0, starts, dtype=np.int64
                ),
                "head_log_counts": np.add.reduceat(log_counts[head_ids], starts),
                "gain": np.add.reduceat(gains, starts) / math.log(10),
                "tail": pa.ListArray.from_arrays(
                    tail_bounds, tokens.vocabulary.take(tokens.codes[tail_indices])
                ),
            }
        )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each input row.

    Both scores are log10 probabilities of the whole text: ``base_score`` uses add-one smoothed unigram frequencies and
    ``score`` uses the network. Null texts are treated as empty and contain only the end-of-text token. Null ids are
    preserved, duplicate rows get equal scores, other columns are ignored, and empty input gives empty output. Long
    texts are scored in full, a few thousand tokens at a time.
    """
    row_key = struct(
        col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("text_hash")
    )
    scored = materialize(
        map_batches(
            documents.select(row_key.alias("row"), "text"),
            partial(
                _score_partition, model.network, compute_log_normalisers(model.network)
            ),
            "row struct<doc_id: long, text_hash: int>, n_tokens long, head_known long, head_log_counts double, "
            "gain double, tail array<string>",
        )
    )
    # A token outside the head can still be a hot key if it is very long or was rare in the training data.
    tail_tokens = mark_hot_keys(
        scored.select("row", explode("tail").alias("token")), "token"
    )
    # Use means rather than sums so that duplicate rows do not affect the result.
    tail_stats = (
        skew_aware_join(tail_tokens, model.counts, ["token"])
        .groupBy("row")
        .agg(
            (F.count("count") / F.count("*")).alias("known_share"),
            avg(log10(coalesce("count", lit(0)) + 1)).alias("mean_log_count"),
        )
    )
    n_known = col("head_known") + F.round(
        col("n_tail") * coalesce("known_share", lit(0))
    ).cast("long")
    log_counts = col("head_log_counts") + col("n_tail") * coalesce(
        "mean_log_count", lit(0)
    )
    base_score = log_counts - col("n_tokens") * math.log10(
        model.n_tokens + model.n_distinct + 1
    )
    document_stats = scored.withColumn("n_tail", size("tail")).drop("tail")
    return document_stats.join(tail_stats, "row", "left").select(
        "row.doc_id",
        "n_tokens",
        n_known.alias("n_known"),
        base_score.alias("base_score"),
        (base_score + col("gain")).alias("score"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model trained on about 6/7 of them, and flag the rest as ``held_out``."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = train_language_model(documents.filter(~held_out))
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def main(documents_path: str, training_path: str, output_path: str) -> None:
    """Train on one table of documents, and write the scores of another to a new Parquet table."""
    spark = build_session()
    model = train_language_model(spark.read.parquet(training_path))
    score_documents(spark.read.parquet(documents_path), model).write.parquet(
        output_path
    )


if __name__ == "__main__":
    main(*sys.argv[1:])
