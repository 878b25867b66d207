"""Summary reports over attributed assignments and over a run's outputs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_join,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    lag,
    lead,
    lit,
    months_between,
    percentile_approx,
    sequence,
    size,
    sort_array,
    struct,
    trunc,
    when,
)

from cohortlift.functions.columns import explode_variants, month_label, percent
from cohortlift.operators.campaigns import PRIMARY, SECONDARY, TERTIARY
from cohortlift.operators.curves import CURVE_KEYS
from cohortlift.sources.schemas import CURVES_SCHEMA
from cohortlift.validation import require_columns


def campaign_scorecard(
    campaigns: DataFrame, successes: DataFrame, engagement: DataFrame
) -> DataFrame:
    """Return one row per campaign with each goal's success rate and the unsubscribe rate among emailed clients.

    ``successes`` has one row per assignment and measurable goal. ``engagement`` has one row per assignment, with its
    email flags.
    """
    goals = [goal.lower() for goal in (PRIMARY, SECONDARY, TERTIARY)]

    def rate_where(condition: Column, flag_col: str) -> Column:
        return 100 * avg(when(condition, col(flag_col)))

    goal_rates = successes.groupBy("mne").agg(
        *(
            rate_where(col("metric") == goal.upper(), "success_flag").alias(
                f"{goal}_rate"
            )
            for goal in goals
        )
    )
    email_stats = engagement.groupBy("mne").agg(
        count("*").alias("client_cnt"),
        rate_where(col("email_sent") == 1, "email_unsubscribed").alias(
            "email_unsub_rate"
        ),
    )
    return (
        goal_rates.join(email_stats, "mne")
        .join(campaigns, "mne")
        .select(
            "mne",
            col("campaign_description").alias("campaign_name"),
            "client_cnt",
            *(f"{goal}_{suffix}" for goal in goals for suffix in ("metric", "rate")),
            "email_unsub_rate",
        )
    )


def build_monthly_calendar(successes: DataFrame) -> DataFrame:
    """Count treatment starts and first successes per campaign, arm and calendar month, with running totals."""
    arm_keys = ("mne", "tst_grp_cd")
    starts_and_successes = explode_variants(
        [
            {"month": trunc("treatmt_strt_dt", "month"), "is_start": True},
            {"month": trunc("first_success_dt", "month"), "is_start": False},
        ]
    )
    month_window = Window.partitionBy(*arm_keys).orderBy("month")
    window_cols = {
        "cum_started": F.sum("started_cnt").over(month_window),
        "cum_successes": F.sum("success_cnt").over(month_window),
        "quiet_months": coalesce(
            months_between(lead("month").over(month_window), "month").cast("int") - 1,
            lit(0),
        ),
    }
    return (
        successes.dropna(subset=[*arm_keys, "cohort"])
        .select(*arm_keys, starts_and_successes)
        .filter(col("month").isNotNull())
        .groupBy(*arm_keys, "month")
        .agg(
            count_if("is_start").alias("started_cnt"),
            count_if(~col("is_start")).alias("success_cnt"),
        )
        .withColumns(window_cols)
        .withColumn("later", explode(sequence(lit(0), "quiet_months")))
        .select(
            *arm_keys,
            month_label(add_months("month", "later")).alias("cal_month"),
            *(
                when(col("later") == 0, col(name)).otherwise(0).alias(name)
                for name in ("started_cnt", "success_cnt")
            ),
            "cum_started",
            "cum_successes",
            percent("cum_successes", "cum_started").alias("cum_rate"),
        )
    )


def cohort_trend(
    successes: DataFrame, run_date: date, ages: Sequence[int]
) -> DataFrame:
    """Compute each cohort's conversion rate at the given ages in days, and its change from the previous cohort.

    Only assignments that have reached an age by ``run_date`` are counted for that age.
    """
    cohort_window = Window.partitionBy("mne", "tst_grp_cd", "day").orderBy("cohort")
    return (
        successes.dropna(subset=["tst_grp_cd", "cohort"])
        .withColumn("day", explode(lit(sorted(set(ages)))))
        .filter(datediff(lit(run_date), "treatmt_strt_dt") >= col("day"))
        .groupBy("mne", "tst_grp_cd", "cohort", "day")
        .agg(
            count("*").alias("client_cnt"),
            count_if(col("days_to_first_success") <= col("day")).alias("success_cnt"),
        )
        .withColumn("rate", percent("success_cnt", "client_cnt"))
        .withColumns(
            {
                "prev_cohort": lag("cohort").over(cohort_window),
                "rate_change": col("rate") - lag("rate").over(cohort_window),
            }
        )
    )


def approx_days_to_success(
    successes: DataFrame, percentiles: Sequence[int], accuracy: int = 1000
) -> DataFrame:
    """Compute approximate percentiles of days to first success among converted clients, per campaign and role."""
    percentile_days = percentile_approx(
        "days_to_first_success",
        [percentile / 100 for percentile in percentiles],
        accuracy,
    )
    return successes.groupBy("mne", "grp_role").agg(
        count("*").alias("client_cnt"),
        count("days_to_first_success").alias("converted_cnt"),
        *(
            percentile_days[i].alias(f"p{percentile}_days")
            for i, percentile in enumerate(percentiles)
        ),
    )


def run_summary(curves: DataFrame, breakdown: DataFrame) -> DataFrame:
    """Summarize each campaign's output row counts and the cohorts, metrics, arms and segments that have curves."""
    list_cols = {
        "metrics": "metric",
        "test_groups": "tst_grp_cd",
        "report_groups": "rpt_grp_cd",
    }
    curve_stats = (
        curves.groupBy(*CURVE_KEYS)
        .count()
        .groupBy("mne")
        .agg(
            F.sum("count").alias("curve_rows"),
            size(collect_set("cohort")).cast("bigint").alias("cohort_cnt"),
            *(
                array_join(sort_array(collect_set(column)), ",").alias(name)
                for name, column in list_cols.items()
            ),
        )
    )
    return (
        breakdown.groupBy("mne")
        .agg(count("*").alias("breakdown_rows"))
        .join(curve_stats, "mne", "left")
        .fillna({"curve_rows": 0, "cohort_cnt": 0, **dict.fromkeys(list_cols, "")})
        .select("mne", "curve_rows", "breakdown_rows", "cohort_cnt", *list_cols)
    )


def compare_curves(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows ``ADDED``, ``REMOVED`` or ``CHANGED`` between two curve tables, with their old and new values.

    The join is null-safe, so comparing a table with itself returns no rows.
    """
    key_cols = (*CURVE_KEYS, "day")
    value_cols = [column for column in CURVES_SCHEMA if column not in key_cols]

    def to_key_value_structs(curves: DataFrame, name: str) -> DataFrame:
        require_columns(curves, CURVES_SCHEMA, f"{name} curves")
        return curves.select(
            struct(*key_cols).alias("key"), struct(*value_cols).alias(name)
        )

    change_type = (
        when(col("old").isNull(), "ADDED")
        .when(col("new").isNull(), "REMOVED")
        .otherwise("CHANGED")
    )
    return (
        to_key_value_structs(old, "old")
        .join(to_key_value_structs(new, "new"), "key", "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(
            "key.*",
            change_type.alias("difference"),
            *(
                col(f"{name}.{column}").alias(f"{name}_{column}")
                for column in value_cols
                for name in ("old", "new")
            ),
        )
    )


def compare_row_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count the rows per campaign in each of two curve tables."""
    combined = old.select("mne", lit(False).alias("is_new")).union(
        new.select("mne", lit(True))
    )
    is_new = col("is_new")
    return combined.groupBy("mne").agg(
        count_if(~is_new).alias("old_rows"), count_if(is_new).alias("new_rows")
    )
