"""Test toxicity severity grading on held-out texts. The abusive words are made-up placeholders."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, xxhash64

from cohortlift.llm.sampling import bottom_k_sample
from cohortlift.llm.toxicity import (
    fit_cumulative_link,
    fit_severity,
    score_severity,
    toxicity_grades,
)
from tests.builders import values
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)

GRADES_SCHEMA = pa.schema({"doc_id": pa.int64(), "grade": pa.int32()})
WORDS_BY_GRADE = [[""], ["grumph", "snarx"], ["blatzo", "vrekk"], ["zorgath", "quuxor"]]


def generate_graded_text(doc_id):
    return f"{generate_text(doc_id, 20)} {random.Random(doc_id).choice(WORDS_BY_GRADE[doc_id % 4])} {generate_text(-doc_id, 10)}"


@pytest.fixture(scope="module")
def model(spark):
    documents = table(
        spark,
        DOCUMENTS_SCHEMA,
        [
            *((doc_id, generate_graded_text(doc_id)) for doc_id in range(400)),
            (400, None),
        ],
    )
    # True grades, plus a conflicting lower grade, a null grade, and grades with a null text or no matching document.
    grades = [
        *((doc_id, doc_id % 4) for doc_id in range(400)),
        (3, 0),
        (4, None),
        (400, 0),
        (None, 3),
        (999, 3),
    ]
    return fit_severity(
        with_conflicting_columns(documents),
        with_conflicting_columns(table(spark, GRADES_SCHEMA, grades)),
    )


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([3.0, 1.5, 0.0, 0.7])
    thresholds = np.array([1.0, 2.5, 4.0])
    features = rng.random((20_000, 4)) < 0.3
    grades = (
        (features @ weights + rng.logistic(size=len(features)))[:, None] > thresholds
    ).sum(axis=1)
    fitted_weights, fitted_thresholds = fit_cumulative_link(
        list(map(np.flatnonzero, features.T)), grades, penalty=0.5
    )
    assert fitted_weights == pytest.approx(weights, abs=0.12)
    assert fitted_thresholds == pytest.approx(thresholds, abs=0.12)


def test_fit_weights_every_word_in_large_abusive_vocabulary():
    # Each of 1000 words is the only feature in five toxic examples; another 5000 examples have no features.
    rows_by_word = list(np.arange(5000).reshape(1000, 5))
    grades = np.repeat([1, 0], 5000)
    weights, thresholds = fit_cumulative_link(rows_by_word, grades, penalty=0.1)
    assert (weights > thresholds[0]).all()
    assert np.ptp(weights) < 0.01


def test_fit_learns_large_abusive_vocabulary_from_documents(spark):
    texts = [
        f"slur{doc_id // 3}" if doc_id < 27_000 else "fine" for doc_id in range(45_000)
    ]
    documents = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, f"{text} filler{doc_id}") for doc_id, text in enumerate(texts)],
    )
    grades = table(
        spark,
        GRADES_SCHEMA,
        [(doc_id, int(text != "fine")) for doc_id, text in enumerate(texts)],
    )
    assert set(fit_severity(documents, grades).words) == set(texts) - {"fine"}


def test_fit_is_local_maximum_of_reference_log_posterior():
    rng = np.random.default_rng(1)
    features = rng.random((400, 5)) < 0.3
    grades = (
        (features @ [2.0, 1.0, 0.0, -1.0, 3.0] + rng.logistic(size=len(features)))[
            :, None
        ]
        > [1, 3]
    ).sum(axis=1)

    def log_posterior(params):
        weights = params[:5]
        thresholds = np.r_[-np.inf, params[5:], np.inf]
        cdf_lower, cdf_upper = (
            1 / (1 + np.exp(features @ weights - thresholds[grades + offset]))
            for offset in (0, 1)
        )
        return (
            np.log(cdf_upper - cdf_lower).sum()
            - 2 * weights.sum()
            - 0.05 * weights @ weights
        )

    fitted = np.concatenate(
        fit_cumulative_link(list(map(np.flatnonzero, features.T)), grades, penalty=2)
    )
    perturbed = (fitted + step for step in np.r_[np.eye(7), -np.eye(7)] / 50)
    assert all(
        log_posterior(params) < log_posterior(fitted)
        for params in perturbed
        if params[:5].min() >= 0
    )


def test_expected_severity_matches_python_reference(spark, model):
    texts = ["", "grumph grumph", "snarx vrekk x", "zorgath blatzo"]
    weights = dict(zip(*model[:2], strict=True))
    scores = [sum(weights.get(word, 0) for word in set(text.split())) for text in texts]
    expected = [
        sum(1 / (1 + math.exp(threshold - score)) for threshold in model.thresholds)
        for score in scores
    ]
    actual = values(
        score_severity(table(spark, DOCUMENTS_SCHEMA, enumerate(texts)), model),
        "doc_id",
        "expected_severity",
    )
    assert [severity for _, severity in actual] == pytest.approx(expected)


@pytest.mark.parametrize("count", [0, 10, 500, 9000])
def test_bottom_k_sample_returns_rows_with_smallest_hashes(spark, count):
    df, hash_col = spark.range(5000), xxhash64("id")
    assert values(bottom_k_sample(df, hash_col, count)) == values(
        df.orderBy(hash_col).limit(count)
    )


def test_predicts_grades_for_unseen_texts(spark, model):
    unseen_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, generate_graded_text(doc_id)) for doc_id in range(1000, 1200)],
    )
    assert (np.diff(model.thresholds) > 0).all()
    for row in score_severity(unseen_df, model).collect():
        assert (row.grade, row.toxic) == (row.doc_id % 4, row.doc_id % 4 > 0)
        assert row.expected_severity == pytest.approx(row.doc_id % 4, abs=0.3)


def test_abusive_word_that_only_cooccurs_with_another_gets_its_own_weight(spark):
    suffixes = ["grumph snarx", "grumph", *[""] * 6]
    documents = table(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, f"{generate_text(doc_id, 30)} {suffixes[doc_id % 8]}")
            for doc_id in range(400)
        ],
    )
    fitted = fit_severity(
        documents,
        table(
            spark,
            GRADES_SCHEMA,
            [(doc_id, int(doc_id % 8 < 2)) for doc_id in range(400)],
        ),
    )
    assert set(fitted.words) == {"grumph", "snarx"}
    assert fitted.weights.min() > 1


def test_edge_case_texts_are_non_toxic_and_padding_does_not_mask_toxicity(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "«ZORGATH!!»"),
        (None, "«ZORGATH!!»"),
        (99, "fine " * 500_000 + "zorgath"),
    ]
    scored = score_severity(
        with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows)), model
    )
    non_toxic = [(doc_id, 0) for doc_id in range(len(EDGE_CASE_TEXTS))]
    assert values(scored, "doc_id", "grade") == [
        (None, 3),
        (None, 3),
        *non_toxic,
        (99, 3),
    ]
    assert score_severity(table(spark, DOCUMENTS_SCHEMA, []), model).isEmpty()


@pytest.mark.parametrize(
    ("grades", "severity"),
    [([], 0.0), ([(1, 0), (2, 0)], 0.0), ([(1, 1), (2, 1)], 1.0)],
)
def test_single_class_or_empty_labels_give_constant_severity(spark, grades, severity):
    documents = table(spark, DOCUMENTS_SCHEMA, [(1, "a b"), (2, "a c"), (3, None)])
    constant_model = fit_severity(
        documents, table(spark, GRADES_SCHEMA, grades), grade_steps=(3, 5)
    )
    assert (
        values(score_severity(documents, constant_model), "expected_severity")
        == [severity] * 3
    )


def test_query_agrees_with_held_out_labels(spark, data_root, tmp_path):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    is_held_out = col("doc_id") % 3 == 0
    labels.filter(~is_held_out).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )
    ground_truth = labels.filter(is_held_out).select(
        "doc_id", col("toxic").alias("label")
    )
    scored = toxicity_grades(spark, str(tmp_path)).join(ground_truth, "doc_id")
    flagged_rate = dict(
        scored.groupBy("label").agg(avg(col("toxic").cast("int"))).collect()
    )
    assert flagged_rate[0] < 0.01
    assert flagged_rate[1] > 0.7
