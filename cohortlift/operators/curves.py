"""Cumulative curves: the number of members who have had the event, per cell and day since treatment start.

Every curve is built in two steps. :func:`tally` counts the members of each cell by window length and event day. It is
the only step that scales with the number of clients, and it is a plain aggregation with a map-side combine, so large
cells do not cause skew. :func:`build_curves_from_counts` then works only on the aggregated counts.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    product,
    sequence,
    sqrt,
    try_divide,
    when,
)

from cohortlift.functions.columns import channel_name, percent, sum_if
from cohortlift.sources.schemas import CELL_KEYS
from cohortlift.validation import require_columns

CURVE_KEYS = (*CELL_KEYS, "metric")
# Fallback curve length, used when no member has an end date.
DEFAULT_WINDOW_DAYS = 90


def tally(
    members: DataFrame, keys: Sequence[str], event_day: str = "days_to_first_success"
) -> DataFrame:
    """Count ``members`` per key, ``window_days`` and ``event_day``, which is null for those without the event."""
    require_columns(members, (*keys, "window_days", event_day), "curves")
    return members.groupBy(*keys, "window_days", col(event_day).alias("event_day")).agg(
        count("*").alias("members")
    )


def conversion_curves(
    successes: DataFrame, keys: Sequence[str] = CURVE_KEYS
) -> DataFrame:
    """Build cumulative conversion curves from assignments with a ``days_to_first_success`` column."""
    return build_curves_from_counts(tally(successes, keys), keys)


def build_curves_from_counts(
    counts: DataFrame, keys: Sequence[str] = CURVE_KEYS
) -> DataFrame:
    """Return one row per curve and day with ``client_cnt``, cumulative ``success_cnt`` and ``rate`` in percent."""
    cumulative = compute_cumulative_counts(
        counts, keys, {("client_cnt", "success_cnt"): lit(True)}
    )
    return cumulative.withColumn(
        "rate", bround(percent("success_cnt", "client_cnt"), 4)
    )


def compute_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], groups: Mapping[tuple[str, str], Column]
) -> DataFrame:
    """Compute cumulative counts for each day from 0 to the curve's ``window_days``, its members' lower median window.

    ``groups`` maps a pair of output names (population column, success column) to the group's membership condition.
    Rows with a null key are dropped. Events before day 0 or after the last day are not counted, but their members stay
    in the population. No censoring is applied, so the curve of an incomplete cohort plateaus.

    A curve only changes on the days present in ``counts``. Running totals are therefore computed over those rows and
    forward-filled up to the day before the next one, which avoids a join with a calendar table.
    """
    step, members = col("step"), col("members")
    by_step = Window.partitionBy(*keys).orderBy("step")
    running = by_step.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = by_step.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals, output_cols = {}, []
    for (client_col, success_col), in_group in groups.items():
        totals[client_col] = F.sum(when(in_group, members).otherwise(0)).over(
            full_frame
        )
        totals[success_col] = F.sum(
            when(in_group & (col("event_day") >= 0), members).otherwise(0)
        ).over(running)
        output_cols += [
            client_col,
            when(col("day") >= step, col(success_col)).otherwise(0).alias(success_col),
        ]
    day_range = {
        "first_day": when(lag(step).over(by_step).isNull(), 0).otherwise(step),
        "last_day": least(lead(step).over(by_step) - 1, "window_days"),
    }
    # The input is small but explodes into many rows. Repartition explicitly, or Spark would use too few partitions.
    num_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = counts.dropna(subset=list(keys)).repartition(num_partitions, *keys)
    return (
        with_lower_median(repartitioned, keys, "window_days")
        .withColumns(
            {
                "window_days": coalesce("median", lit(DEFAULT_WINDOW_DAYS)),
                "step": greatest("event_day", lit(0)),
            }
        )
        .withColumns({**totals, **day_range})
        .filter(col("first_day") <= col("last_day"))
        .withColumn("day", explode(sequence("first_day", "last_day")))
        .select(*keys, "day", "window_days", *output_cols)
    )


def with_lower_median(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add each group's exact lower ``median`` of the non-null values in ``value_col``, weighted by ``members``."""
    group_window = Window.partitionBy(*keys)
    by_value = group_window.orderBy(value_col)
    weight = F.sum(when(col(value_col).isNotNull(), col("members")))
    cumulative_weight = weight.over(
        by_value.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_weight = weight.over(
        by_value.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    candidates = counts.withColumn(
        "median", when(2 * cumulative_weight >= total_weight, col(value_col))
    )
    return candidates.withColumn("median", F.min("median").over(group_window))


def cell_totals(assignments: DataFrame, keys: Sequence[str] = CELL_KEYS) -> DataFrame:
    """Compute each cell's ``client_cnt`` and ``window_days`` without building its curve.

    Window lengths have low cardinality, so an exact median from counts is cheaper than a quantile sketch.
    """
    counts = (
        assignments.dropna(subset=list(keys))
        .groupBy(*keys, "window_days")
        .agg(count("*").alias("members"))
    )
    return (
        with_lower_median(counts, keys, "window_days")
        .groupBy(*keys)
        .agg(
            F.sum("members").alias("client_cnt"),
            coalesce(F.max("median"), lit(DEFAULT_WINDOW_DAYS)).alias("window_days"),
        )
    )


def daily_successes(
    successes: DataFrame, keys: Sequence[str] = CURVE_KEYS
) -> DataFrame:
    """Count first successes per curve and day (the curve's daily increments). Days with none are omitted."""
    converted = successes.dropna(subset=[*keys, "days_to_first_success"])
    return converted.groupBy(*keys, col("days_to_first_success").alias("day")).agg(
        count("*").alias("success_cnt")
    )


def build_kaplan_meier_curves(
    successes: DataFrame, keys: Sequence[str], run_date: date
) -> DataFrame:
    """Build Kaplan-Meier conversion curves, right-censoring each assignment after its last observed day.

    An uncensored curve plateaus where recent assignments have not had time to convert. Here each day's successes are
    divided by the number still ``at_risk``: unconverted, within their window, and observed that long by the run date.
    Like the other curves, it ends at the lower median window, so an outlier window does not extend it. ``std_error``
    uses Greenwood's formula and is in percentage points. Both it and ``rate`` are null on days that no unconverted
    assignment has reached yet.
    """
    event_day = when(col("first_success_dt") <= run_date, col("days_to_first_success"))
    last_day = least(
        event_day, "window_days", datediff(lit(run_date), "treatmt_strt_dt")
    )
    counts = (
        successes.dropna(subset=list(keys))
        .filter((col("window_days") >= 0) & (col("treatmt_strt_dt") <= run_date))
        .groupBy(*keys, "window_days", last_day.alias("last_day"))
        .agg(count("*").alias("members"), count(event_day).alias("converted"))
    )
    by_last_day = Window.partitionBy(*keys).orderBy("last_day")
    is_last_row = lead("last_day").over(by_last_day).isNull()
    risk_table = (
        with_lower_median(counts, keys, "window_days")
        .groupBy(*keys, "median", "last_day")
        .agg(F.sum("members").alias("leaving"), F.sum("converted").alias("converted"))
        .withColumns(
            {
                "at_risk": F.sum("leaving").over(
                    Window.partitionBy(*keys).orderBy(desc("last_day"))
                ),
                "from_day": lag("last_day", default=-1).over(by_last_day) + 1,
                "to_day": when(is_last_row, col("median")).otherwise(
                    least("last_day", "median")
                ),
            }
        )
        .filter(col("from_day") <= col("to_day"))
        .withColumn("day", explode(sequence("from_day", "to_day")))
        .select(
            *keys,
            "day",
            col("median").alias("window_days"),
            when(col("day") <= col("last_day"), col("at_risk"))
            .otherwise(0)
            .alias("at_risk"),
            when(col("day") == col("last_day"), col("converted"))
            .otherwise(0)
            .alias("converted"),
        )
    )
    at_risk = col("at_risk")
    converted = col("converted")
    running = Window.partitionBy(*keys).orderBy("day")
    hazard = try_divide(converted, at_risk)
    survival = product(1 - hazard).over(running)
    greenwood_sum = F.sum(
        coalesce(try_divide(hazard, at_risk - converted), lit(0.0))
    ).over(running)
    is_estimable = (at_risk > 0) | (survival == 0)
    return risk_table.select(
        "*",
        when(is_estimable, 100 - 100 * survival).alias("rate"),
        when(is_estimable, 100 * survival * sqrt(greenwood_sum)).alias("std_error"),
    )


def build_fixed_period_curves(
    successes: DataFrame, periods: Sequence[int]
) -> DataFrame:
    """Build a curve per cell and measurement period, ignoring treatment windows. ``successes`` should be open-ended."""
    counts = tally(successes.withColumn("window_days", lit(max(periods))), CELL_KEYS)
    per_period = counts.withColumn("period", explode(lit(sorted(set(periods)))))
    curves = build_curves_from_counts(
        per_period.withColumn("window_days", col("period")), (*CELL_KEYS, "period")
    )
    return curves.select(
        *CELL_KEYS, "window_days", "day", "client_cnt", "success_cnt", "rate"
    )


def channel_breakdown(counts: DataFrame) -> DataFrame:
    """Compute clients, successes and rate per cell and channel from one goal's counts with ``tactic_cell_cd``.

    Unlike a curve, this keeps cells with a null key and counts successes that occur after the median window.
    """
    return (
        counts.groupBy(*CELL_KEYS, channel_name().alias("channel"))
        .agg(
            F.sum("members").alias("client_cnt"),
            sum_if(col("event_day").isNotNull(), col("members")).alias("success_cnt"),
        )
        .withColumn("rate", bround(percent("success_cnt", "client_cnt"), 2))
    )
