"""Queries that fit a model."""

from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cohortlift.models import response
from cohortlift.models.estimates import (
    bootstrap_lift,
    fit_plateaus,
    forecast_open_cohorts,
    compute_removal_effects,
)
from cohortlift.operators.assignments import CONTACT_KEY, get_targeting_scores
from cohortlift.operators.campaigns import PRIMARY
from cohortlift.operators.design import CONTROL, TREATMENT, is_treated
from cohortlift.session import materialize, resolve_output_dir
from cohortlift.sources.csv import write_csv
from cohortlift.sources.tables import save_table
from cohortlift.study import DEFAULT_RUN_DATE, Study

DEFAULT_SCORED_FROM = date(2025, 10, 1)


def bootstrap_lift_interval(
    spark: SparkSession,
    data_dir: str,
    resamples: int = 2000,
    seed: int = 0,
    **scope: Any,
) -> DataFrame:
    """Return each campaign's primary lift with a 95% bootstrap interval that accounts for repeatedly targeted clients."""
    study = Study.for_report(spark, data_dir, **scope)
    return bootstrap_lift(study.sided_successes(PRIMARY), resamples, seed=seed)


def curve_plateau_fit(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE, **scope: Any
) -> DataFrame:
    """Fit the plateau and growth rate of each campaign's primary conversion curve, for treatment and control."""
    study = Study.for_report(spark, data_dir, **scope)
    return fit_plateaus(study.sided_successes(PRIMARY), run_date)


def journey_removal_effects(
    spark: SparkSession, data_dir: str, **scope: Any
) -> DataFrame:
    """Return each campaign's removal effect: the share of conversions in treated journeys lost without it."""
    study = Study.for_report(spark, data_dir, **scope)
    return compute_removal_effects(study.sided_successes(PRIMARY).filter(is_treated()))


def open_cohort_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff_date: date = date(2025, 12, 5),
    **scope: Any,
) -> DataFrame:
    """Forecast the final results of cohorts still open at ``cutoff_date``, and return them with the actuals."""
    study = Study.for_report(spark, data_dir, **scope)
    return forecast_open_cohorts(study.sided_successes(PRIMARY), cutoff_date)


def conversion_propensity(
    spark: SparkSession,
    data_dir: str,
    scored_from: date = DEFAULT_SCORED_FROM,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
    **scope: Any,
) -> DataFrame:
    """Train a propensity model on earlier waves and save a conversion probability for each client in later waves.

    Log loss and AUC for the model and two baselines are written to ``reports/propensity_quality``.
    """
    study = Study.for_report(spark, data_dir, **scope)
    output_root = resolve_output_dir(spark, output_dir)
    examples = _build_labeled_examples(study, study.successes(PRIMARY), run_date)
    predictions = response.score_propensity(examples, scored_from).select(
        *CONTACT_KEY, "mne", "converted", "probability", "score"
    )
    predictions = save_table(predictions, f"{output_root}/propensity")
    eval_metrics = response.propensity_quality(
        predictions, training=examples.filter(col("start") < scored_from)
    )
    write_csv(eval_metrics, f"{output_root}/reports/propensity_quality")
    return predictions.drop("score")


def uplift_scores(
    spark: SparkSession,
    data_dir: str,
    scored_from: date = DEFAULT_SCORED_FROM,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
    **scope: Any,
) -> DataFrame:
    """Train an uplift model on earlier waves and save the predicted uplift for each client in later waves.

    The observed lift in the top and bottom halves of the scores is written to ``reports/uplift_quality``.
    """
    study = Study.for_report(spark, data_dir, **scope)
    output_root = resolve_output_dir(spark, output_dir)
    examples = _build_labeled_examples(
        study, study.with_roles(study.successes(PRIMARY), "left"), run_date
    )
    role = when(col("treated"), TREATMENT).otherwise(CONTROL).alias("grp_role")
    predictions = response.score_uplift(examples, scored_from)
    predictions = save_table(
        predictions.select(
            *CONTACT_KEY, "mne", role, "converted", "p_treated", "p_control", "uplift"
        ),
        f"{output_root}/uplift",
    )
    write_csv(
        response.uplift_quality(predictions), f"{output_root}/reports/uplift_quality"
    )
    return predictions


def _build_labeled_examples(
    study: Study, successes: DataFrame, run_date: date
) -> DataFrame:
    scores = get_targeting_scores(study.decisions)
    profiles = study.sources["client_profiles"]
    return materialize(
        response.build_completed_cases(successes, scores, profiles, run_date)
    )
