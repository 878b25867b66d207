"""Queries that compare treatment with control."""

from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohortlift.functions.columns import DEFAULT_CONFIDENCE
from cohortlift.jobs.analysis import DEFAULT_TEST_ARM, run_lift_report
from cohortlift.metric_library import CARD_USAGE
from cohortlift.operators import inference, lift, offers, validity
from cohortlift.operators.assignments import get_targeting_scores
from cohortlift.operators.attribution import (
    attribute_first_success,
    with_success_totals,
)
from cohortlift.operators.campaigns import PRIMARY, SECONDARY
from cohortlift.operators.metrics import extract_metric_outcomes
from cohortlift.session import resolve_output_dir
from cohortlift.study import DEFAULT_RUN_DATE, Study


def lift_report(
    spark: SparkSession,
    data_dir: str,
    campaigns: Sequence[str] | None = None,
    test_arm: str = DEFAULT_TEST_ARM,
    confidence: float = DEFAULT_CONFIDENCE,
    output_dir: str | None = None,
    **scope: Any,
) -> DataFrame:
    """Write the report comparing ``test_arm`` with all other arms, and return daily lift per campaign and cohort."""
    study = Study.for_report(spark, data_dir, campaigns=campaigns, **scope)
    return run_lift_report(
        study, resolve_output_dir(spark, output_dir), test_arm, confidence
    )


def lift_curve(
    spark: SparkSession,
    data_dir: str,
    confidence: float = DEFAULT_CONFIDENCE,
    **scope: Any,
) -> DataFrame:
    """Return the daily lift of the pooled treatment arms over control, per campaign, cohort and metric."""
    study = Study.for_report(spark, data_dir, **scope)
    return lift.lift_curve(study.sided_curves(PRIMARY, SECONDARY), confidence)


def lift_summary(
    spark: SparkSession,
    data_dir: str,
    confidence: float = DEFAULT_CONFIDENCE,
    **scope: Any,
) -> DataFrame:
    """Return the final lift, confidence interval and significance per campaign, cohort and metric."""
    study = Study.for_report(spark, data_dir, **scope)
    return lift.compute_final_lift(study.sided_curves(PRIMARY, SECONDARY), confidence)


def lift_by_arm(
    spark: SparkSession,
    data_dir: str,
    confidence: float = DEFAULT_CONFIDENCE,
    **scope: Any,
) -> DataFrame:
    """Return the daily primary lift of each treatment arm over the control group in the same segment."""
    study = Study.for_report(spark, data_dir, **scope)
    return lift.lift_by_arm(study.sided_curves(PRIMARY), confidence).drop("metric")


def pairwise_contrast(spark: SparkSession, data_dir: str, **scope: Any) -> DataFrame:
    """Return pairwise differences in primary rate between arms within a segment and between segments within an arm."""
    return lift.pairwise_contrast(
        Study.for_report(spark, data_dir, **scope).conversion_curves(PRIMARY)
    ).drop("metric")


def significant_contrasts(
    spark: SparkSession,
    data_dir: str,
    fdr_level: float = inference.DEFAULT_FALSE_DISCOVERY_RATE,
    **scope: Any,
) -> DataFrame:
    """Return pairwise contrasts with p-values and significance after false discovery rate control across all pairs."""
    return inference.with_fdr_significance(
        pairwise_contrast(spark, data_dir, **scope), fdr_level
    )


def best_performing_cell(
    spark: SparkSession,
    data_dir: str,
    fdr_level: float = inference.DEFAULT_FALSE_DISCOVERY_RATE,
    **scope: Any,
) -> DataFrame:
    """Rank each cohort's cells by shrinkage-adjusted primary rate, with the differences that pass FDR control."""
    return inference.rank_cells(
        Study.for_report(spark, data_dir, **scope).conversion_curves(PRIMARY), fdr_level
    )


def sequential_lift_monitor(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    alpha: float = inference.DEFAULT_ALPHA,
    effect_scale: float = inference.DEFAULT_EFFECT_SCALE,
    **scope: Any,
) -> DataFrame:
    """Return primary lift by calendar day with an always-valid interval, and when each cohort's test could stop."""
    successes = Study.for_report(spark, data_dir, **scope).sided_successes(PRIMARY)
    return inference.compute_sequential_lift(successes, run_date, alpha, effect_scale)


def lift_by_score_tier(
    spark: SparkSession, data_dir: str, tiers: int = 10, **scope: Any
) -> DataFrame:
    """Return primary lift per targeting score tier (deciles by default), to evaluate the targeting model."""
    study = Study.for_report(spark, data_dir, **scope)
    return lift.lift_by_score_tier(
        study.sided_successes(PRIMARY), get_targeting_scores(study.decisions), tiers
    )


def experiment_tag_lift(spark: SparkSession, data_dir: str, **scope: Any) -> DataFrame:
    """Return primary lift per campaign and experiment, among clients whose offers are tagged with that experiment."""
    study = Study.for_report(spark, data_dir, **scope)
    tags = offers.experiment_tags(study.sources["offer_snapshots"])
    tagged_successes = offers.with_experiments(study.sided_successes(PRIMARY), tags)
    return lift.compute_lift_by(tagged_successes, ("mne", "experiment"))


def cross_campaign_metrics(
    spark: SparkSession, data_dir: str, **scope: Any
) -> DataFrame:
    """Return each campaign's lift on every metric, including non-goal metrics, to detect side effects."""
    study = Study.for_report(spark, data_dir, **scope)
    targets = study.with_roles(study.targets_of_all_metrics())
    return lift.compute_lift_by(
        attribute_first_success(targets, study.outcomes()),
        ("mne", "metric_name", "is_primary"),
    )


def spend_lift(spark: SparkSession, data_dir: str, **scope: Any) -> DataFrame:
    """Compare card transactions and spend in the treatment window between treatment and control, per campaign."""
    study = Study.for_report(spark, data_dir, **scope)
    metric_name = lit(CARD_USAGE.name)
    transactions = extract_metric_outcomes(
        CARD_USAGE, study.sources, keep=["amt1"]
    ).withColumn("metric_name", metric_name)
    targets = study.with_roles(study.population).withColumn("metric_name", metric_name)
    return lift.spend_lift(
        with_success_totals(
            targets, transactions, {"txn_cnt": lit(1), "spend": col("amt1")}
        )
    )


def incremental_conversions(
    spark: SparkSession, data_dir: str, **scope: Any
) -> DataFrame:
    """Return each campaign's incremental conversions and the reward cost per incremental conversion."""
    study = Study.for_report(spark, data_dir, **scope)
    return lift.incremental_conversions(study.sided_successes(PRIMARY), study.rewards())


def pre_period_lift(
    spark: SparkSession, data_dir: str, days: int = 30, **scope: Any
) -> DataFrame:
    """Run a placebo test on pre-treatment primary lift. A significant result means the groups already differed."""
    study = Study.for_report(spark, data_dir, **scope)
    pre_period_targets = validity.shift_to_pre_period(
        study.with_roles(study.targets(PRIMARY)), days
    )
    return validity.compute_placebo_lift(
        attribute_first_success(pre_period_targets, study.outcomes_for(PRIMARY))
    )


def minimum_detectable_lift(
    spark: SparkSession, data_dir: str, power: float = 0.8, **scope: Any
) -> DataFrame:
    """Return the minimum detectable primary lift per campaign and cohort, given its sample size."""
    study = Study.for_report(spark, data_dir, **scope)
    return validity.detectable_lift(study.sided_successes(PRIMARY), power)
