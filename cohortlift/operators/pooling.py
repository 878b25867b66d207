"""Dashboard views of a curve table: filtered curves, pooled curves, final-day results and filter options.

A curve table has one row per cell and day, so its size depends on the campaign design, not on the number of clients.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc,
    explode,
    lit,
    rank,
    row_number,
    sequence,
    when,
)

from cohortlift.functions.columns import explode_variants, percent_or_zero
from cohortlift.operators.curves import CURVE_KEYS

# The keys that group curves into one chart, and the (comparison column, filter column) pairs used to compare them.
CHART_KEYS = ("mne", "cohort", "metric")
COMPARISON_DIMENSIONS = (("tst_grp_cd", "rpt_grp_cd"), ("rpt_grp_cd", "tst_grp_cd"))


def filter_curves(
    curves: DataFrame, **filters: str | Collection[str] | None
) -> DataFrame:
    """Filter each named column to the given value or collection of values. ``None`` skips that column's filter."""
    for column, values in filters.items():
        if values is not None:
            curves = curves.filter(
                col(column).isin([values] if isinstance(values, str) else list(values))
            )
    return curves


def select_lift_view(
    views: DataFrame,
    campaign: str,
    metric: str = "PRIMARY",
    cohort: str | None = None,
    segment: str | None = None,
    channel: str | None = None,
) -> DataFrame:
    """Select a precomputed lift view. Omitting the cohort, segment or channel selects the rollup over that dimension."""
    return views.filter(
        (col("mne") == campaign)
        & (col("metric") == metric)
        & col("cohort").eqNullSafe(cohort)
        & col("rpt_grp_cd").eqNullSafe(segment)
        & col("channel").eqNullSafe(channel)
    )


def forward_fill_curves(curves: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Forward-fill each curve's last row to the longest window in its group, which is added as ``horizon``."""
    fill_end_day = when(col("day") == col("window_days"), col("horizon")).otherwise(
        col("day")
    )
    with_horizon = curves.withColumn(
        "horizon", F.max("window_days").over(Window.partitionBy(*group_keys))
    )
    return with_horizon.withColumn("day", explode(sequence("day", fill_end_day)))


def pool_curves(
    curves: DataFrame, group_keys: Sequence[str], keep_ended: bool = False
) -> DataFrame:
    """Aggregate curves by chart and ``group_keys``. The rate is recomputed from the summed counts, not averaged.

    Cells whose curves have ended are excluded from later days, so sums can decrease. ``keep_ended`` forward-fills them.
    """
    return (
        (forward_fill_curves(curves, CHART_KEYS) if keep_ended else curves)
        .groupBy(*CHART_KEYS, *group_keys, "day")
        .agg(
            F.sum("client_cnt").alias("client_cnt"),
            F.sum("success_cnt").alias("success_cnt"),
        )
        .withColumn("rate", percent_or_zero("success_cnt", "client_cnt"))
    )


def filter_final_day(curves: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows for each group's last day. Spark applies the rank limit before the shuffle."""
    latest_first = Window.partitionBy(*keys).orderBy(desc("day"))
    return (
        curves.withColumn("lateness", rank().over(latest_first))
        .filter(col("lateness") == 1)
        .drop("lateness")
    )


def build_final_day_views(curves: DataFrame) -> DataFrame:
    """Build pooled final-day results by arm and by segment, for each value of the other dimension and overall (null)."""
    view_keys = ("compare_by", "filter_value", "group_cd")
    exploded_views = explode_variants(
        {
            "compare_by": compare_column.upper(),
            "filter_value": filter_value,
            "group_cd": col(compare_column),
        }
        for compare_column, filter_column in COMPARISON_DIMENSIONS
        for filter_value in (col(filter_column), lit(None).cast("string"))
    )
    # A pooled curve ends on the final day of one of its cells, so earlier days can be dropped before aggregating.
    final_day_df = (
        filter_final_day(curves, CURVE_KEYS)
        .repartition(*CHART_KEYS)
        .select("*", exploded_views)
    )
    return filter_final_day(
        pool_curves(final_day_df, view_keys), (*CHART_KEYS, *view_keys)
    ).withColumn("rate", F.round("rate", 2))


def filter_recent_cohorts(curves: DataFrame, limit: int | None) -> DataFrame:
    """Keep each campaign's latest ``limit`` cohorts, or all if ``None``, and add ``cohort_rank`` (1 is the latest)."""
    latest_first = Window.partitionBy("mne").orderBy(desc("cohort"))
    ranks = (
        curves.select("mne", "cohort")
        .distinct()
        .withColumn("cohort_rank", row_number().over(latest_first))
    )
    if limit is not None:
        ranks = ranks.filter(col("cohort_rank") <= limit)
    # Avoid broadcasting the curves: Spark underestimates newly built ones from the size of their aggregated input.
    return curves.join(ranks.hint("shuffle_hash"), ["mne", "cohort"])


def dimension_values(curves: DataFrame) -> DataFrame:
    """Return dashboard filter options: each campaign's cohorts, metrics, arms and segments, with sort positions."""
    exploded_dimensions = explode_variants(
        {"dimension": name.upper(), "dim_value": col(name)}
        for name in CURVE_KEYS
        if name != "mne"
    )
    values_df = (
        curves.select(*CURVE_KEYS)
        .distinct()
        .select("mne", exploded_dimensions)
        .distinct()
    )
    return values_df.withColumns(
        {
            "sort_pos": row_number().over(
                Window.partitionBy("mne", "dimension").orderBy("dim_value")
            ),
            "campaign_pos": dense_rank().over(Window.orderBy("mne")),
        }
    )
