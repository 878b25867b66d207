"""Queries that slice, pool and label curves."""

from collections.abc import Collection, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    struct,
    when,
)

from cohortlift.functions.columns import channel_name, lift_statistics
from cohortlift.jobs.analysis import analyze, load_curves
from cohortlift.operators import design, pooling
from cohortlift.operators.campaigns import PRIMARY, SECONDARY
from cohortlift.operators.curves import (
    CURVE_KEYS,
    DEFAULT_WINDOW_DAYS,
    compute_cumulative_counts,
    tally,
    with_lower_median,
)
from cohortlift.session import resolve_output_dir
from cohortlift.sources.csv import write_csv
from cohortlift.sources.tables import save_table
from cohortlift.study import Study


def pool_by_test_group(
    spark: SparkSession,
    data_dir: str,
    segments: Collection[str] | None = None,
    keep_ended: bool = False,
    **scope: Any,
) -> DataFrame:
    """Return one curve per arm, pooled over the given segments (all by default)."""
    curves = pooling.filter_curves(
        analyze(Study.for_report(spark, data_dir, **scope)).curves, rpt_grp_cd=segments
    )
    return pooling.pool_curves(curves, ["tst_grp_cd"], keep_ended)


def pool_by_report_group(
    spark: SparkSession,
    data_dir: str,
    arms: Collection[str] | None = None,
    keep_ended: bool = False,
    **scope: Any,
) -> DataFrame:
    """Return one curve per segment, pooled over the given arms (all by default)."""
    curves = pooling.filter_curves(
        analyze(Study.for_report(spark, data_dir, **scope)).curves, tst_grp_cd=arms
    )
    return pooling.pool_curves(curves, ["rpt_grp_cd"], keep_ended)


def recent_cohort_curves(
    spark: SparkSession, data_dir: str, count: int | None = 3, **scope: Any
) -> DataFrame:
    """Return the curves of each campaign's ``count`` latest cohorts (all if ``None``), ranked by recency."""
    return pooling.filter_recent_cohorts(
        analyze(Study.for_report(spark, data_dir, **scope)).curves, count
    )


def dimension_values(spark: SparkSession, data_dir: str, **scope: Any) -> DataFrame:
    """List each campaign's cohorts, metrics, arms and segments that have curves, in sorted order."""
    return pooling.dimension_values(
        analyze(Study.for_report(spark, data_dir, **scope).without_outcomes()).curves
    )


def label_groups(spark: SparkSession, data_dir: str, **scope: Any) -> DataFrame:
    """Return the primary curves with the campaign name, arm and segment labels, and arm role."""
    study = Study.for_report(spark, data_dir, **scope)
    return design.label_groups(
        study.sided_curves(PRIMARY), study.measured, study.labels
    )


def dashboard_from_csv(
    spark: SparkSession,
    data_dir: str,
    filters: Mapping[str, str | Collection[str]] | None = None,
    output_dir: str | None = None,
    **scope: Any,
) -> DataFrame:
    """Export the curves to CSV, then compute the final day of every dashboard slice from that CSV alone.

    ``filters`` maps columns to allowed values, e.g. ``{"mne": "KWL", "cohort": "2025-07", "tst_grp_cd": ["TG1", "TG7"]}``.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/dashboard_curves"
    write_csv(analyze(Study.for_report(spark, data_dir, **scope)).curves, path)
    return pooling.build_final_day_views(
        pooling.filter_curves(load_curves(spark, path), **(filters or {}))
    )


def dashboard_lift_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **scope: Any
) -> DataFrame:
    """Save test and control curves with lift for every combination of cohort, segment and channel; null means all.

    Controls receive no message and so have no channel. A single-channel view is therefore compared against all of its
    controls, with ``is_causal`` set to false. Use :func:`cohortlift.operators.pooling.select_lift_view` to read a view.
    """
    study = Study.for_report(spark, data_dir, **scope)
    successes = study.sided_successes(PRIMARY, SECONDARY).dropna(
        subset=list(CURVE_KEYS)
    )
    counts = tally(
        successes.withColumn("sent_by", when(design.is_treated(), channel_name())),
        (*CURVE_KEYS, "sent_by"),
    )
    is_test = col("sent_by").isNotNull()
    rollup_null = lit(None).cast("string")

    # Each assignment keeps its own cell's curve length in every view, so pooled views equal the sum of their cells.
    pool_keys = ["mne", "metric", "cohort", "rpt_grp_cd"]
    pooled = (
        with_lower_median(counts, CURVE_KEYS, "window_days")
        .withColumn("curve_days", coalesce("median", lit(DEFAULT_WINDOW_DAYS)))
        .filter(col("curve_days") >= 0)
        .withColumn(
            "event_day", when(col("event_day") <= col("curve_days"), col("event_day"))
        )
        .withColumn("cohort", explode(array("cohort", rollup_null)))
        .withColumn("rpt_grp_cd", explode(array("rpt_grp_cd", rollup_null)))
        .groupBy(*pool_keys, "sent_by", "event_day")
        .agg(F.sum("members").alias("members"), F.max("curve_days").alias("curve_days"))
    )
    channels = when(is_test, array("sent_by")).otherwise(
        collect_set("sent_by").over(Window.partitionBy(*pool_keys))
    )
    view_counts = (
        pooled.withColumn("channels", array_append(channels, rollup_null))
        .withColumn("channel", explode("channels"))
        .withColumn("view", struct(*pool_keys, "channel"))
        .withColumn(
            "window_days",
            F.max("curve_days").over(Window.partitionBy(*pool_keys, "channel")),
        )
    )
    group_conditions = {
        ("test_clients", "test_successes"): is_test,
        ("ctrl_clients", "ctrl_successes"): ~is_test,
    }
    views = compute_cumulative_counts(view_counts, ["view"], group_conditions).select(
        "view.*",
        "day",
        "window_days",
        col("view.channel").isNull().alias("is_causal"),
        *lift_statistics(),
    )
    return save_table(views, f"{resolve_output_dir(spark, output_dir)}/lift_views")
