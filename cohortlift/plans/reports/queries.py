"""Queries that summarize campaigns."""

from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cohortlift.functions.columns import EMAIL, uses_channel
from cohortlift.operators import journeys, reports
from cohortlift.operators.attribution import attribute_first_success
from cohortlift.operators.campaigns import PRIMARY, SECONDARY, TERTIARY
from cohortlift.operators.engagement import with_engagement
from cohortlift.operators.fulfillment import with_first_reward
from cohortlift.study import DEFAULT_RUN_DATE, Study


def campaign_scorecard(spark: SparkSession, data_dir: str, **scope: Any) -> DataFrame:
    """Return one row per campaign with its primary, secondary and tertiary success rates and email unsubscribe rate."""
    study = Study.for_report(spark, data_dir, **scope)
    population_with_engagement = with_engagement(
        study.population, study.email_engagement
    )
    return reports.campaign_scorecard(
        study.measured,
        study.successes(PRIMARY, SECONDARY, TERTIARY),
        population_with_engagement,
    )


def monthly_calendar_view(
    spark: SparkSession, data_dir: str, **scope: Any
) -> DataFrame:
    """Count treatment starts and conversions per campaign, arm and calendar month, with running totals."""
    return reports.build_monthly_calendar(
        Study.for_report(spark, data_dir, **scope).successes(PRIMARY)
    )


def cohort_trend(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    ages: Sequence[int] = (14, 21, 28),
    **scope: Any,
) -> DataFrame:
    """Return each cohort's primary rate at fixed ages in days, and the change from the previous cohort."""
    return reports.cohort_trend(
        Study.for_report(spark, data_dir, **scope).successes(PRIMARY), run_date, ages
    )


def approx_days_to_success(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (50, 90, 95),
    **scope: Any,
) -> DataFrame:
    """Return approximate percentiles of days to conversion, to help choose a measurement window."""
    study = Study.for_report(spark, data_dir, **scope)
    return reports.approx_days_to_success(
        study.sided_successes(PRIMARY, open_ended=True), percentiles
    )


def journey_paths(spark: SparkSession, data_dir: str, **scope: Any) -> DataFrame:
    """Count email-targeted clients by their sequence of send, open, click, conversion and reward events."""
    study = Study.for_report(spark, data_dir, **scope)
    email_targets = attribute_first_success(
        study.targets(PRIMARY).filter(uses_channel(EMAIL)), study.outcomes_for(PRIMARY)
    )
    return journeys.count_journey_paths(
        with_first_reward(
            with_engagement(email_targets, study.email_engagement), study.rewards()
        )
    )
