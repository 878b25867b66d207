"""Queries that build curves for different populations, grouping keys and events."""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    date_add,
    lit,
    try_element_at,
    when,
)

from cohortlift.functions.columns import channel_name
from cohortlift.jobs.updates import ACTIVE, CLOSED
from cohortlift.operators import curves, engagement, segments
from cohortlift.operators.attribution import attribute_first_success
from cohortlift.operators.campaigns import PRIMARY, SECONDARY
from cohortlift.operators.design import is_treated
from cohortlift.operators.metrics import Metric, extract_all_outcomes
from cohortlift.session import cached, materialize
from cohortlift.sources.schemas import CELL_KEYS, CURVES_SCHEMA
from cohortlift.study import DEFAULT_RUN_DATE, Study

# Measurement period in days per campaign. Unlisted campaigns are measured to the end of each treatment.
CAMPAIGN_PERIODS = {"KNC": 30, "KAC": 30, "KSP": 30, "KWL": 30, "KHS": 90, "KWN": 90}

LARGE_PURCHASE_METRIC = {
    "name": "large_purchase",
    "description": "The client made a purchase, or took cash back, of more than 100.",
    "source": "card_txns",
    "client_field": "clnt_crd_no",
    "client_in_card": True,
    "date_field": "txn_dt",
    "rules": [
        {"kind": "in_list", "column": "srvc_cd", "value": [14, 36]},
        {
            "kind": "column_pairs",
            "column": ["txn_tp", "msg_tp"],
            "value": [[10, "0210"], [12, "0220"]],
        },
        {"kind": "not_null", "column": "txn_dt"},
        {"kind": "greater_than", "column": "amt1", "value": 100},
    ],
}


def conversion_curve_primary(
    spark: SparkSession, data_dir: str, **scope: Any
) -> DataFrame:
    """Compute the cumulative percentage of assignments converted by each day, per campaign, cohort, arm and segment."""
    return Study.for_report(spark, data_dir, **scope).conversion_curves(PRIMARY)


def conversion_curve_secondary(
    spark: SparkSession, data_dir: str, **scope: Any
) -> DataFrame:
    """Build conversion curves for the secondary metric of the campaigns that have one."""
    return Study.for_report(spark, data_dir, **scope).conversion_curves(SECONDARY)


def cell_totals(spark: SparkSession, data_dir: str, **scope: Any) -> DataFrame:
    """Compute the exact size and lower median window length of every cell in the measured campaigns."""
    return curves.cell_totals(Study.for_report(spark, data_dir, **scope).population)


def daily_successes(spark: SparkSession, data_dir: str, **scope: Any) -> DataFrame:
    """Count first successes per cell, goal and day since the start of treatment."""
    return curves.daily_successes(
        Study.for_report(spark, data_dir, **scope).successes(PRIMARY, SECONDARY)
    )


def matured_conversion_curves(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE, **scope: Any
) -> DataFrame:
    """Build Kaplan-Meier curves for the primary metric per campaign, cohort and arm.

    Windows that are still open are right-censored, so recent cohorts are comparable with older ones.
    """
    successes = Study.for_report(spark, data_dir, **scope).successes(PRIMARY)
    return curves.build_kaplan_meier_curves(
        successes, ("mne", "cohort", "tst_grp_cd"), run_date
    )


def channel_breakdown(spark: SparkSession, data_dir: str, **scope: Any) -> DataFrame:
    """Compute the assignment count, primary success count and success rate per cell and channel."""
    successes = Study.for_report(spark, data_dir, **scope).successes(PRIMARY)
    return curves.channel_breakdown(
        curves.tally(successes, (*CELL_KEYS, "tactic_cell_cd"))
    )


def email_sent_curve(spark: SparkSession, data_dir: str, **scope: Any) -> DataFrame:
    """Compute the cumulative percentage of email assignments whose message had been sent by each day."""
    study = Study.for_report(spark, data_dir, **scope)
    with cached(study.email_engagement) as feedback:
        counts = materialize(
            engagement.count_email_events(
                study.population, feedback, [engagement.EMAIL_SENT_CURVE]
            )
        )
    return curves.build_curves_from_counts(counts)


def email_response_curves(
    spark: SparkSession,
    data_dir: str,
    pick: engagement.EventSelection = "last",
    **scope: Any,
) -> DataFrame:
    """Build open, click and unsubscribe curves for emailed clients, using each client's last or first event."""
    study = Study.for_report(spark, data_dir, **scope)
    feedback = study.feedback(engagement.EMAIL_EVENTS, study.email_deployments, pick)
    counts = engagement.count_engagement_events(
        study.population, feedback, engagement.EMAIL_RESPONSE_CURVES
    )
    return curves.build_curves_from_counts(counts)


def channel_engagement_curves(
    spark: SparkSession,
    data_dir: str,
    codes: Mapping[str, int] = engagement.ALL_EVENTS,
    wanted: Sequence[engagement.EngagementCurve] = engagement.CHANNEL_CURVES,
    **scope: Any,
) -> DataFrame:
    """Build curves for hard bounces and for mobile and online banner events.

    To use other events, pass their vendor ``codes`` and the curve definitions in ``wanted``.
    """
    study = Study.for_report(spark, data_dir, **scope)
    return curves.build_curves_from_counts(
        engagement.count_engagement_events(
            study.population, study.feedback(codes), wanted
        )
    )


def curves_by_channel(spark: SparkSession, data_dir: str, **scope: Any) -> DataFrame:
    """Build primary conversion curves for the treated arms per campaign, cohort and channel."""
    treated = (
        Study.for_report(spark, data_dir, **scope)
        .sided_successes(PRIMARY)
        .filter(is_treated())
    )
    return curves.conversion_curves(
        treated.withColumn("channel", channel_name()), ("mne", "cohort", "channel")
    )


def curves_by_deployment(spark: SparkSession, data_dir: str, **scope: Any) -> DataFrame:
    """Build primary conversion curves per deployment and arm, for campaigns with several deployments per cohort."""
    successes = Study.for_report(spark, data_dir, **scope).successes(PRIMARY)
    return curves.conversion_curves(successes, ("mne", "tactic_id", "tst_grp_cd"))


def curves_for_every_metric(
    spark: SparkSession, data_dir: str, **scope: Any
) -> DataFrame:
    """Build curves for every measured campaign and every metric, so that a dashboard can switch between metrics."""
    study = Study.for_report(spark, data_dir, **scope)
    successes = attribute_first_success(
        study.targets_of_all_metrics(), study.outcomes()
    )
    return curves.conversion_curves(successes, (*CELL_KEYS, "metric_name"))


def curves_by_segment(
    spark: SparkSession,
    data_dir: str,
    attributes: Sequence[str] | Mapping[str, Column] = tuple(
        segments.SEGMENT_ATTRIBUTES
    ),
    **scope: Any,
) -> DataFrame:
    """Build primary conversion curves by client region, tenure and profitability, or by custom ``attributes``."""
    study = Study.for_report(spark, data_dir, **scope)
    return segments.build_segment_curves(
        study.successes(PRIMARY), study.sources["client_profiles"], attributes
    )


def curves_fixed_window(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[int] = (30, 60, 90),
    **scope: Any,
) -> DataFrame:
    """Build primary conversion curves over fixed ``periods`` in days instead of each treatment's own window."""
    successes = Study.for_report(spark, data_dir, **scope).successes(
        PRIMARY, open_ended=True
    )
    return curves.build_fixed_period_curves(successes, periods)


def curves_delivered_only(
    spark: SparkSession, data_dir: str, **scope: Any
) -> DataFrame:
    """Build primary conversion curves for the clients whose email was sent and did not bounce."""
    study = Study.for_report(spark, data_dir, **scope)
    delivered = engagement.filter_delivered(
        study.targets(PRIMARY), study.feedback(engagement.DELIVERY_EVENTS)
    )
    return curves.conversion_curves(
        attribute_first_success(delivered, study.outcomes_for(PRIMARY)), CELL_KEYS
    )


def custom_metric_curve(
    spark: SparkSession,
    data_dir: str,
    definition: Mapping[str, Any] = LARGE_PURCHASE_METRIC,
    **scope: Any,
) -> DataFrame:
    """Build curves for every measured campaign on a custom metric defined as a dict."""
    study = Study.for_report(spark, data_dir, **scope)
    metric = Metric.from_dict(definition)
    targets = study.population.withColumns(
        {"metric": lit(metric.name), "metric_name": lit(metric.name)}
    )
    return curves.conversion_curves(
        attribute_first_success(
            targets, extract_all_outcomes([metric], study.sources, countable=False)
        )
    )


def campaign_period_curves(
    spark: SparkSession,
    data_dir: str,
    periods: Mapping[str, int] = CAMPAIGN_PERIODS,
    run_date: date = DEFAULT_RUN_DATE,
    **scope: Any,
) -> DataFrame:
    """Build conversion curves over each campaign's measurement period, marking each cohort as active or closed."""
    study = Study.for_report(spark, data_dir, **scope)
    period_by_campaign = create_map(
        *(lit(x) for item in periods.items() for x in item)
    ).cast("map<string, int>")
    period_days = try_element_at(period_by_campaign, col("mne"))
    end_date = when(period_days.isNull(), col("treatmt_end_dt")).otherwise(
        date_add("treatmt_strt_dt", period_days)
    )
    period_cols = {
        "treatmt_end_dt": end_date,
        "window_days": coalesce(period_days, "window_days"),
    }
    cohort_end_date = F.max("last_end").over(Window.partitionBy("mne", "cohort"))
    counts = (
        attribute_first_success(
            study.targets(PRIMARY, SECONDARY).withColumns(period_cols),
            study.outcomes_for(PRIMARY, SECONDARY),
        )
        .groupBy(
            *curves.CURVE_KEYS,
            "window_days",
            col("days_to_first_success").alias("event_day"),
        )
        .agg(count("*").alias("members"), F.max("treatmt_end_dt").alias("last_end"))
        .withColumn(
            "cohort_status", when(cohort_end_date < run_date, CLOSED).otherwise(ACTIVE)
        )
    )
    period_curves = curves.build_curves_from_counts(
        counts, (*curves.CURVE_KEYS, "cohort_status")
    )
    return period_curves.select(
        *CURVES_SCHEMA, period_days.alias("period_days"), "cohort_status"
    )
