"""Grade document toxicity with a cumulative-link (proportional odds) model over bag-of-words features.

A text's score is the sum of the weights of its distinct words, and ``P(grade > k) = sigmoid(score - threshold[k])``.
All grades share the weights and differ only in their ordered thresholds, so the rare severe grades also benefit from
the common mild examples. The sum of those probabilities is the expected severity.

Spark counts words and builds sparse feature vectors from a bounded sample of the labelled documents, the driver fits
the weights, and scoring is a single pass over the corpus without a shuffle.
"""

import itertools
import sys
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, explode, xxhash64

from cohortlift.llm.batches import split_terms, get_text_buffer, slice_batches
from cohortlift.llm.sampling import bottom_k_sample
from cohortlift.session import build_session, materialize

MAX_TRAINING_ROWS = 50_000
# Minimum numbers of distinct abusive words for a toxic document to be graded moderate and severe, respectively.
GRADE_STEPS = (3, 5)
_MIN_SWEEPS, _NEW_FEATURES_PER_SWEEP = 60, 40
# The fit has converged once a sweep changes no weight or threshold by more than this.
_CONVERGENCE_TOLERANCE = 1e-3
# Precision of the Gaussian prior on each weight. Stops a word seen in only a few toxic texts from flagging a text alone.
_L2_PENALTY = 0.1


class SeverityModel(NamedTuple):
    """A fitted model: the vocabulary, its weights, and the ascending thresholds between consecutive grades."""

    words: list[str]
    weights: np.ndarray
    thresholds: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _distinct_pairs(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = np.sort((rows.astype(np.int64) << 32) | columns)
    packed = packed[np.diff(packed, prepend=-1) > 0]
    return packed >> 32, packed & 0xFFFFFFFF


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = split_terms(batch["text"])
        rows, codes = _distinct_pairs(words.rows(), words.codes)
        bounds = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)
        word_lists = pa.ListArray.from_arrays(
            bounds, words.vocabulary.cast(pa.string()).take(codes)
        )
        yield pa.record_batch({"grade": batch["grade"], "words": word_lists})


def _encode_sparse_features(
    known: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each example's words as sorted 32-bit indices into ``known``, dropping out-of-vocabulary words."""
    for batch in batches:
        columns = pc.index_in(batch["words"].flatten(), known).fill_null(-1).to_numpy()
        rows = pc.list_parent_indices(batch["words"]).to_numpy()
        rows, columns = _distinct_pairs(rows[columns >= 0], columns[columns >= 0])
        features = np.split(
            columns.astype("<u4"), np.searchsorted(rows, np.arange(1, len(batch)))
        )
        yield pa.record_batch(
            {
                "grade": batch["grade"],
                "features": pa.array(map(bytes, features), pa.binary()),
            }
        )


def _build_training_set(
    documents: DataFrame, grades: DataFrame, max_rows: int, penalty: float
) -> tuple[pa.Table, list[np.ndarray], np.ndarray]:
    """Return the candidate table (``word``, ``penalty``), each word's example indices, and each example's grade."""
    labels = (
        grades.filter(col("grade") >= 0)
        .groupBy("doc_id")
        .agg(F.max(col("grade").cast("int")).alias("grade"))
    )
    sample = bottom_k_sample(labels, xxhash64("doc_id"), max_rows)
    # Deduplicate the texts, or every word in a heavily duplicated toxic text would look abusive.
    examples = materialize(
        documents.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select("grade", "text")
        .distinct()
        .mapInArrow(_distinct_words, "grade int, words array<string>")
    )
    toxic_count = count_if(col("grade") > 0)
    n_examples, n_toxic = examples.agg(count("*"), toxic_count).first()
    base_rate = (n_toxic + 0.5) / (n_examples + 1)
    toxic_freq = col("toxic")
    doc_freq = col("holders")
    # A toxic example adds less than 1 to a weight's gradient and a non-toxic one never increases it. A word whose toxic
    # count does not exceed its L1 penalty would therefore stay at zero, so it can be pruned without changing the fit.
    candidates = (
        examples.select("grade", explode("words").alias("word"))
        .groupBy("word")
        .agg(toxic_count.alias("toxic"), count("*").alias("holders"))
        .withColumn(
            "penalty",
            penalty * F.pow((doc_freq - toxic_freq + 1) / (toxic_freq + 1), 2),
        )
        .filter(
            (toxic_freq > 1)
            & (toxic_freq > doc_freq * base_rate)
            & (toxic_freq > col("penalty"))
        )
        .select("word", "penalty")
        .toArrow()
        .sort_by("word")
    )
    encode_features = partial(
        _encode_sparse_features, candidates["word"].combine_chunks()
    )
    # Sort the rows so that floating-point sums, and therefore the model, do not depend on partitioning.
    table = examples.mapInArrow(encode_features, "grade int, features binary").toArrow()
    table = table.sort_by([("grade", "ascending"), ("features", "ascending")])
    content, bounds = get_text_buffer(table["features"].combine_chunks())
    features = content.view("<u4")
    rows = np.repeat(np.arange(len(table), dtype=np.int32), np.diff(bounds) // 4)
    ends = np.cumsum(np.bincount(features, minlength=len(candidates)))
    return (
        candidates,
        np.split(rows[np.argsort(features, kind="stable")], ends)[:-1],
        table["grade"].to_numpy(),
    )


def fit_cumulative_link(
    feature_rows: list[np.ndarray], grades: np.ndarray, penalty: float | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximise the L1-penalised log posterior.

    ``feature_rows`` lists the indices of the examples containing each feature, and ``penalty`` is either a scalar or
    one value per feature. Weights are non-negative, so padding a text with non-toxic words never lowers its grade.

    Uses coordinate descent with Newton steps on an active set, which grows by adding the features with the steepest
    gradients. Sweeps continue until no inactive feature would improve the objective and the steps have converged. A
    grade with no examples gets zero probability.
    """
    classes, ranks, counts = np.unique(grades, return_inverse=True, return_counts=True)
    cum_counts = np.cumsum(counts)[:-1]
    thresholds = np.r_[-np.inf, np.log(cum_counts / (len(grades) - cum_counts)), np.inf]
    weights = np.zeros(len(feature_rows))
    scores = np.zeros(len(grades))
    penalties = np.broadcast_to(penalty, len(feature_rows))
    doc_freqs = np.array([len(rows) for rows in feature_rows])

    def get_cdf_bounds(rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return ``P(grade < y)`` and ``P(grade <= y)`` for each selected example, where ``y`` is its label."""
        return _sigmoid(thresholds[ranks[rows]] - scores[rows]), _sigmoid(
            thresholds[ranks[rows] + 1] - scores[rows]
        )

    max_step = np.inf
    for sweep in itertools.count() if len(classes) > 1 else ():
        active = np.flatnonzero(weights)
        if sweep % 3 == 0:
            residuals = np.add(*get_cdf_bounds(slice(None))) - 1
            gains = (
                np.array([residuals[rows].sum() for rows in feature_rows]) - penalties
            ) / np.sqrt(doc_freqs + 1)
            gains[active] = 0
            new_features = np.argsort(-gains, kind="stable")[
                : max(_NEW_FEATURES_PER_SWEEP, len(active) // 2)
            ]
            active = np.r_[active, new_features[gains[new_features] > 0]]
            # Ignore gains within rounding error, which may never produce a non-zero weight.
            if (
                sweep >= _MIN_SWEEPS
                and max_step <= _CONVERGENCE_TOLERANCE
                and not (gains > 1e-9).any()
            ):
                break
        max_step = 0.0
        for feature in active:
            lower, upper = get_cdf_bounds(rows := feature_rows[feature])
            gradient = (
                (lower + upper - 1).sum()
                - penalties[feature]
                - _L2_PENALTY * weights[feature]
            )
            curvature = (lower * (1 - lower) + upper * (1 - upper)).sum() + _L2_PENALTY
            step = max(np.clip(gradient / curvature, -2, 2), -weights[feature])
            weights[feature] += step
            scores[rows] += step
            max_step = max(max_step, abs(step))
        for rank in range(1, len(classes)):
            cdf_below = get_cdf_bounds(ranks == rank - 1)[1]
            cdf_above = get_cdf_bounds(ranks == rank)[0]
            gaps = np.diff(thresholds[rank - 1 : rank + 2])
            gap_grad = 1 / np.expm1(np.minimum(gaps, 700))
            gradient = (
                (1 - cdf_below).sum()
                - cdf_above.sum()
                + len(cdf_below) * gap_grad[0]
                - len(cdf_above) * gap_grad[1]
            )
            curvature = (
                cdf_below @ (1 - cdf_below)
                + cdf_above @ (1 - cdf_above)
                + counts[rank - 1 : rank + 1] @ (gap_grad * (1 + gap_grad))
            )
            # Clip the step to half the gap to each adjacent threshold so that the thresholds stay ordered.
            step = np.clip(
                gradient / (curvature + 1e-9), -min(gaps[0] / 2, 1), min(gaps[1] / 2, 1)
            )
            thresholds[rank] += step
            max_step = max(max_step, abs(step))
    return (
        weights,
        thresholds[np.searchsorted(classes, np.arange(grades.max(initial=0)), "right")],
    )


def fit_severity(
    documents: DataFrame,
    grades: DataFrame,
    grade_steps: tuple[int, ...] = (),
    penalty: float = 1.0,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> SeverityModel:
    """Fit a severity model on ``grades``, which has columns ``doc_id`` and ``grade`` (0 for a non-toxic document).

    Trains on at most ``max_training_rows`` graded documents, sampled by hash. A word is a candidate feature if it
    occurs in several toxic documents and its toxic rate exceeds the base rate. Null grades and grades without a matching
    document are ignored, and a document with several grades takes the highest. If there are no toxic examples, the
    model grades every text 0.

    Uses the adaptive lasso (Zou, 2006): each word's L1 penalty is ``penalty`` times the squared odds that a text
    containing it is non-toxic. With a uniform penalty, an abusive word that always co-occurs with another would get no
    weight of its own.

    For binary labels, ``grade_steps`` derives ordinal grades: an initial fit identifies the abusive words, and each
    toxic example moves up one grade for every step that its abusive word count reaches.
    """
    candidates, feature_rows, labels = _build_training_set(
        documents, grades, max_training_rows, penalty
    )
    penalties = candidates["penalty"].to_numpy()
    weights, thresholds = fit_cumulative_link(feature_rows, labels, penalties)
    if grade_steps and weights.any():
        abusive_word_counts = np.zeros(len(labels), int)
        for feature in np.flatnonzero(weights >= weights.max() / 4):
            abusive_word_counts[feature_rows[feature]] += 1
        ordinal_labels = np.where(
            labels > 0,
            1 + np.searchsorted(grade_steps, abusive_word_counts, "right"),
            0,
        )
        weights, thresholds = fit_cumulative_link(
            feature_rows, ordinal_labels, penalties
        )
    return SeverityModel(
        candidates["word"].filter(weights > 0).to_pylist(),
        weights[weights > 0],
        thresholds,
    )


def _score_partition(
    model: SeverityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model_vocabulary = pa.array(model.words, pa.large_string())
    for batch in slice_batches(batches):
        words = split_terms(batch["text"])
        features = (
            pc.index_in(words.vocabulary, model_vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        rows, features = _distinct_pairs(
            words.rows()[features >= 0], features[features >= 0]
        )
        tail_probs = _sigmoid(
            np.bincount(rows, model.weights[features], len(batch))[:, None]
            - model.thresholds
        )
        grade = (tail_probs >= 0.5).sum(axis=1, dtype=np.int32)
        columns = [
            batch["doc_id"],
            tail_probs.sum(axis=1),
            tail_probs.max(axis=1, initial=0),
            grade,
            grade > 0,
        ]
        yield pa.record_batch(
            columns,
            names=[
                "doc_id",
                "expected_severity",
                "toxic_probability",
                "grade",
                "toxic",
            ],
        )


def score_severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Score each document with a fitted severity model.

    Returns one row per input row with ``doc_id``, ``expected_severity``, ``toxic_probability``, the median ``grade``
    and ``toxic``.

    Null or empty text scores the same as text with only non-toxic words, and ties resolve to the higher grade. Null IDs
    and duplicate rows are preserved, other columns are ignored, and empty input gives empty output. Long texts are not
    truncated, and length never lowers a grade.
    """
    return documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        partial(_score_partition, model),
        "doc_id long, expected_severity double, toxic_probability double, grade int, toxic boolean",
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the documents with binary toxicity labels, then grade every document from 0 (non-toxic) to 3."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    grades = spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", col("toxic").alias("grade")
    )
    return score_severity(documents, fit_severity(documents, grades, GRADE_STEPS))


def main(documents_path: str, grades_path: str, output_path: str) -> None:
    """Train on a table of ``doc_id`` and ``grade``, and write every document's severity to a new Parquet table."""
    spark = build_session()
    documents = spark.read.parquet(documents_path)
    score_severity(
        documents, fit_severity(documents, spark.read.parquet(grades_path))
    ).write.parquet(output_path)


if __name__ == "__main__":
    main(*sys.argv[1:])
