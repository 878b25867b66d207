"""Attribute outcomes to treatment windows.

Outcomes are never joined at row level. They are first aggregated into one timeline per metric and client: a sorted
array of distinct outcome dates. Its size is bounded by the date range regardless of the client's outcome volume, and it
is built with map-side aggregation. Each assignment then looks up its window in a single timeline, so the join causes no
fan-out and needs no second aggregation.

The *targets* of these operators are assignments with a ``metric_name``, the metric they are evaluated on.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    explode_outer,
    get,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from cohortlift.functions.columns import count_dates_before
from cohortlift.operators.bloom import BloomFilter
from cohortlift.operators.joins import skew_aware_join
from cohortlift.session import materialize
from cohortlift.sources.schemas import OUTCOMES_SCHEMA
from cohortlift.validation import require_columns

# The client comes first because Spark sorts by a prefix of the first key, and metric names would nearly all tie.
TIMELINE_KEY = ("clnt_no", "metric_name")
SUCCESS_COLUMNS = ("success_flag", "first_success_dt", "days_to_first_success")
_TEMP_COLUMNS = ("dates", "dates_before", "dates_through")


def build_outcome_timelines(outcomes: DataFrame) -> DataFrame:
    """Collect the distinct outcome dates per metric and client into an ascending ``dates`` array."""
    return (
        _drop_incomplete_outcomes(outcomes)
        .groupBy(*TIMELINE_KEY)
        .agg(sort_array(collect_set("success_dt")).alias("dates"))
    )


def count_daily_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count outcomes per metric, client and day."""
    return (
        _drop_incomplete_outcomes(outcomes)
        .groupBy(*OUTCOMES_SCHEMA)
        .agg(count("*").alias("outcome_cnt"))
    )


def attribute_first_success(
    targets: DataFrame, outcomes: DataFrame, open_ended: bool = False
) -> DataFrame:
    """Add ``success_flag``, ``first_success_dt`` and ``days_to_first_success`` to each target.

    Window bounds are inclusive, and ``open_ended`` ignores the end date. Earlier outcomes do not disqualify a client,
    and an outcome is attributed to every window that contains it.
    """
    return _with_first_success(
        _with_timeline(targets, build_outcome_timelines(outcomes)), open_ended
    ).drop(*_TEMP_COLUMNS)


def with_success_totals(
    targets: DataFrame, outcomes: DataFrame, totals: Mapping[str, Column]
) -> DataFrame:
    """Like :func:`attribute_first_success`, but also sum expressions over all outcomes in each target's window.

    ``totals`` maps each new column to the expression to sum, such as ``{"success_count": F.lit(1)}``. A window without
    outcomes gets 0. Timelines store cumulative sums, so a window's total is one subtraction regardless of its size.
    """
    running = (
        Window.partitionBy(*TIMELINE_KEY)
        .orderBy("success_dt")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    timelines = (
        _drop_incomplete_outcomes(outcomes)
        .groupBy(*TIMELINE_KEY, "success_dt")
        .agg(
            *(
                coalesce(F.sum(value), lit(0)).alias(name)
                for name, value in totals.items()
            )
        )
        .withColumns({name: F.sum(name).over(running) for name in totals})
        .groupBy(*TIMELINE_KEY)
        .agg(sort_array(collect_list(struct("success_dt", *totals))).alias("days"))
        .select(
            *TIMELINE_KEY,
            col("days.success_dt").alias("dates"),
            *(f"days.{name}" for name in totals),
        )
    )

    def sum_in_window(name: str) -> Column:
        start_sum, end_sum = (
            get(name, col(position) - 1)
            for position in ("dates_before", "dates_through")
        )
        return when(
            col("success_flag") == 1, end_sum - coalesce(start_sum, lit(0))
        ).otherwise(0)

    successes = _with_first_success(
        _with_timeline(targets, timelines), open_ended=False
    )
    return successes.withColumns({name: sum_in_window(name) for name in totals}).drop(
        *_TEMP_COLUMNS
    )


def outcomes_in_window(targets: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Explode each target into one row per outcome date in its window, adding ``success_dt`` and ``days_to_success``.

    A target with no outcomes in its window keeps one row with nulls in those columns.
    """
    start_idx = col("dates_before")
    end_idx = col("dates_through")
    has_valid_window = col("treatmt_strt_dt") <= col("treatmt_end_dt")
    dates_in_window = when(
        has_valid_window, F.slice("dates", start_idx + 1, end_idx - start_idx)
    )
    return (
        _with_timeline(targets, build_outcome_timelines(outcomes))
        .withColumn("success_dt", explode_outer(dates_in_window))
        .withColumn("days_to_success", datediff("success_dt", "treatmt_strt_dt"))
        .drop(*_TEMP_COLUMNS)
    )


def filter_outcomes_to_targets(outcomes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return daily outcome counts for the client and metric pairs in ``targets``, regardless of treatment window.

    A Bloom filter drops nearly all other outcomes before the shuffle, and a semi-join removes the false positives.
    """
    target_keys = materialize(targets.select(*TIMELINE_KEY).distinct())
    candidates = BloomFilter.of(target_keys).prune(
        require_columns(outcomes, OUTCOMES_SCHEMA, "outcomes")
    )
    return (
        count_daily_outcomes(candidates)
        .join(target_keys, list(TIMELINE_KEY), "left_semi")
        .select(*OUTCOMES_SCHEMA, "outcome_cnt")
    )


def days_to_first_outcome(sorted_dates: str) -> Column:
    """Return the days from treatment start to the first of the ascending ``sorted_dates`` in the window, or null."""
    next_date = get(sorted_dates, count_dates_before(sorted_dates, "treatmt_strt_dt"))
    return when(
        next_date <= col("treatmt_end_dt"), datediff(next_date, "treatmt_strt_dt")
    )


def compute_last_touch_credit(targets: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute each campaign's attributable outcomes and its credit when every outcome is counted only once.

    ``last_touch_outcomes`` credits the treatment that started last, with ties broken by ascending campaign code.
    ``split_credit`` divides an outcome evenly among matching campaigns, and ``sole_outcomes`` match no other campaign.
    """
    treatment_windows = (
        targets.filter(col("window_days") >= 0)
        .groupBy(*TIMELINE_KEY, "mne", "treatmt_strt_dt")
        .agg(F.max("treatmt_end_dt").alias("treatmt_end_dt"))
    )
    touches = (
        outcomes_in_window(treatment_windows, outcomes)
        .filter(col("success_dt").isNotNull())
        .groupBy(*OUTCOMES_SCHEMA, "mne")
        .agg(F.max("treatmt_strt_dt").alias("started"))
    )
    by_recency = Window.partitionBy(*TIMELINE_KEY, "success_dt").orderBy(
        desc("started"), "mne"
    )
    full_frame = by_recency.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        touches.withColumns(
            {
                "claimants": count("*").over(full_frame),
                "recency": row_number().over(by_recency),
            }
        )
        .groupBy("mne", "metric_name")
        .agg(
            count("*").alias("claimed_outcomes"),
            count_if(col("claimants") == 1).alias("sole_outcomes"),
            count_if(col("recency") == 1).alias("last_touch_outcomes"),
            F.sum(1 / col("claimants")).alias("split_credit"),
        )
    )


def _drop_incomplete_outcomes(outcomes: DataFrame) -> DataFrame:
    return require_columns(outcomes, OUTCOMES_SCHEMA, "outcomes").dropna(
        subset=["clnt_no", "success_dt"]
    )


def _with_timeline(targets: DataFrame, timelines: DataFrame) -> DataFrame:
    """Join the client's timeline and count its dates before the window start and on or before the window end."""
    require_columns(
        targets, (*TIMELINE_KEY, "treatmt_strt_dt", "treatmt_end_dt"), "attribution"
    )
    positions = {
        "dates_before": count_dates_before("dates", "treatmt_strt_dt"),
        "dates_through": count_dates_before("dates", "treatmt_end_dt", inclusive=True),
    }
    return skew_aware_join(targets, timelines, TIMELINE_KEY).withColumns(positions)


def _with_first_success(df: DataFrame, open_ended: bool) -> DataFrame:
    start_date = col("treatmt_strt_dt")
    next_date = get("dates", "dates_before")
    in_window = (
        next_date >= start_date
        if open_ended
        else next_date.between(start_date, col("treatmt_end_dt"))
    )
    return df.withColumns(
        {
            "success_flag": when(in_window, 1).otherwise(0),
            "first_success_dt": when(in_window, next_date),
            "days_to_first_success": when(in_window, datediff(next_date, start_date)),
        }
    )
