"""Campaign catalog operators: resolve each campaign's metrics and reconcile the catalog with deployed campaigns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    map_from_arrays,
    row_number,
    when,
)

from cohortlift.functions.columns import campaign_code, explode_variants
from cohortlift.operators.metrics import Metric
from cohortlift.validation import require_columns

# Campaign goals. The catalog stores each goal's metric name in a column such as ``primary_metric``.
PRIMARY = "PRIMARY"
SECONDARY = "SECONDARY"
TERTIARY = "TERTIARY"
MEASURABLE = "Measurable"
CATALOG_COLUMNS = (
    "mne",
    "campaign_description",
    "success_type",
    "primary_metric",
    "secondary_metric",
)


def config_error_reason(metrics: Sequence[Metric]) -> Column:
    """Return the reason a catalog row cannot be measured with the given metrics, or null if it is valid."""
    metric_names = [metric.name for metric in metrics]
    return (
        when(col("primary_metric").isNull(), "no primary metric")
        .when(~col("primary_metric").isin(metric_names), "unknown primary metric")
        .when(~col("secondary_metric").isin(metric_names), "unknown secondary metric")
    )


def filter_measured_campaigns(
    catalog: DataFrame, metrics: Sequence[Metric]
) -> DataFrame:
    """The catalog rows with a known primary metric and a secondary metric that is known or absent."""
    return require_columns(catalog, CATALOG_COLUMNS, "campaigns").filter(
        config_error_reason(metrics).isNull()
    )


def explode_campaign_goals(campaigns: DataFrame, goals: Sequence[str]) -> DataFrame:
    """Return one row per campaign and configured goal, with the goal in ``metric`` and its ``metric_name``."""
    goal_cols = explode_variants(
        {"metric": goal, "metric_name": col(f"{goal.lower()}_metric")} for goal in goals
    )
    return campaigns.select("*", goal_cols).filter(col("metric_name").isNotNull())


def campaign_metrics(campaigns: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Return each campaign's primary and secondary metrics, with the source table and date field of their outcomes."""

    def lookup_by_metric(values: list[str]) -> Column:
        return map_from_arrays(lit([metric.name for metric in metrics]), lit(values))[
            col("metric_name")
        ]

    return explode_campaign_goals(campaigns, (PRIMARY, SECONDARY)).select(
        "mne",
        "metric",
        "metric_name",
        col("campaign_description").alias("campaign_name"),
        "success_type",
        lookup_by_metric([metric.source for metric in metrics]).alias("source_table"),
        lookup_by_metric([metric.date_field for metric in metrics]).alias("date_field"),
    )


def skipped_campaigns(
    requested: DataFrame,
    results: DataFrame,
    catalog: DataFrame,
    metrics: Sequence[Metric],
) -> DataFrame:
    """Return the ``requested`` campaigns that are missing from a run's ``results``, each with a ``reason``."""
    reason = when(
        col("listed"), coalesce(config_error_reason(metrics), lit("no assignments"))
    )
    return (
        requested.join(results.select("mne").distinct(), "mne", "left_anti")
        .join(catalog.withColumn("listed", lit(True)), "mne", "left")
        .select("mne", reason.otherwise("not in the catalog").alias("reason"))
    )


def catalog_counts(catalog: DataFrame) -> DataFrame:
    """Count campaigns per line of business and per category, ranked by descending count."""
    columns = ("lob", "campaign_category")
    rank_window = Window.partitionBy("dimension").orderBy(
        desc("campaign_cnt"), asc_nulls_last("dim_value")
    )
    return (
        require_columns(catalog, columns, "catalog counts")
        .select(
            explode_variants(
                {"dimension": column.upper(), "dim_value": col(column)}
                for column in columns
            )
        )
        .groupBy("dimension", "dim_value")
        .agg(count("*").alias("campaign_cnt"))
        .withColumn("sort_pos", row_number().over(rank_window))
    )


def list_campaigns(catalog: DataFrame) -> DataFrame:
    """Number the catalog rows by line of business and campaign code, both overall and among measurable campaigns."""
    columns = ("lob", "mne", "campaign_description", "measurement_category")
    sort_window = Window.orderBy(asc_nulls_last("lob"), "mne")
    is_measurable = col("measurement_category") == MEASURABLE
    return require_columns(catalog, columns, "campaign list").select(
        *columns,
        row_number().over(sort_window).alias("sort_pos"),
        when(is_measurable, count_if(is_measurable).over(sort_window))
        .cast("int")
        .alias("measurable_pos"),
    )


def count_decisions_per_campaign(raw_df: DataFrame) -> DataFrame:
    """Count raw targeting decisions per campaign code, including duplicates."""
    require_columns(raw_df, ["tactic_id"], "decisions per campaign")
    return raw_df.groupBy(campaign_code().alias("mne")).agg(count("*").alias("row_cnt"))


def top_campaigns(raw_df: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` campaigns with the most raw targeting decisions, ranked by descending count."""
    sort_order = [desc("row_cnt"), asc_nulls_last("mne")]
    top_df = count_decisions_per_campaign(raw_df).orderBy(*sort_order).limit(limit)
    return top_df.select(
        row_number().over(Window.orderBy(*sort_order)).alias("sort_pos"),
        "mne",
        "row_cnt",
    )


def catalog_cross_reference(raw_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Campaign codes that were deployed but are not in the catalog, and catalog entries that were never deployed."""
    catalog_entries = catalog.select(
        "mne", "campaign_description", lit(True).alias("listed")
    )
    return (
        count_decisions_per_campaign(raw_df)
        .filter(col("mne").isNotNull())
        .join(catalog_entries, "mne", "full")
        .filter(col("listed").isNull() | col("row_cnt").isNull())
        .select(
            "mne",
            when(col("listed"), "CATALOG_ONLY")
            .otherwise("ASSIGNMENTS_ONLY")
            .alias("found_in"),
            coalesce("row_cnt", lit(0)).alias("row_cnt"),
            "campaign_description",
        )
    )
