"""Treatment versus control comparisons: lift, confidence intervals and incremental impact.

Inputs named ``successes`` are assignments with their first success. Both these and ``curves`` must include ``grp_role``
wherever roles determine the test and control groups.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from cohortlift.functions.columns import (
    DEFAULT_CONFIDENCE,
    explode_variants,
    lift_statistics,
    percent,
    side_counts,
)
from cohortlift.operators.assignments import CONTACT_KEY
from cohortlift.operators.curves import compute_cumulative_counts, tally
from cohortlift.operators.design import is_treated
from cohortlift.operators.joins import skew_aware_join
from cohortlift.operators.pooling import (
    CHART_KEYS,
    COMPARISON_DIMENSIONS,
    forward_fill_curves,
)

TEST_CONTROL_COUNT_COLUMNS = (
    "test_clients",
    "test_successes",
    "ctrl_clients",
    "ctrl_successes",
)


def count_test_and_control(successes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count test and control assignments and successes, grouped by ``keys``."""
    return successes.groupBy(*keys).agg(
        *side_counts(is_treated(), lit(1), col("success_flag"))
    )


def compute_lift_by(
    successes: DataFrame, keys: Sequence[str], confidence: float = DEFAULT_CONFIDENCE
) -> DataFrame:
    """Compute lift grouped by ``keys``, counting every success within its assignment's own window."""
    return count_test_and_control(successes, keys).select(
        *keys, *lift_statistics(confidence)
    )


def lift_curve(curves: DataFrame, confidence: float = DEFAULT_CONFIDENCE) -> DataFrame:
    """Compute the daily lift of all treatment arms over control per campaign, cohort and metric.

    Shorter curves are forward-filled. Otherwise clients would drop out of test and control on different days.
    """
    return (
        forward_fill_curves(curves, CHART_KEYS)
        .groupBy(*CHART_KEYS, "day", col("horizon").alias("window_days"))
        .agg(*side_counts(is_treated(), col("client_cnt"), col("success_cnt")))
        .select(*CHART_KEYS, "day", "window_days", *lift_statistics(confidence))
    )


def compute_final_lift(
    curves: DataFrame, confidence: float = DEFAULT_CONFIDENCE
) -> DataFrame:
    """Compute the last day of each :func:`lift_curve`, using only the last day of each cell."""
    return (
        curves.filter(col("day") == col("window_days"))
        .groupBy(*CHART_KEYS)
        .agg(
            F.max("day").alias("day"),
            *side_counts(is_treated(), col("client_cnt"), col("success_cnt")),
        )
        .select(*CHART_KEYS, "day", *lift_statistics(confidence))
    )


def lift_by_arm(curves: DataFrame, confidence: float = DEFAULT_CONFIDENCE) -> DataFrame:
    """Compute each treatment cell's daily lift over its segment's pooled controls, until the longest of them ends."""
    segment_keys = (*CHART_KEYS, "rpt_grp_cd")
    segment_day_window = Window.partitionBy(*segment_keys, "day")
    comparison_cols = {
        "test_clients": col("client_cnt"),
        "test_successes": col("success_cnt"),
        "ctrl_clients": F.sum(when(is_treated(), 0).otherwise(col("client_cnt"))).over(
            segment_day_window
        ),
        "ctrl_successes": F.sum(
            when(is_treated(), 0).otherwise(col("success_cnt"))
        ).over(segment_day_window),
        "ctrl_window": F.max(when(~is_treated(), col("window_days"))).over(
            segment_day_window
        ),
    }
    return (
        forward_fill_curves(curves, segment_keys)
        .withColumns(comparison_cols)
        .filter(is_treated() & (col("day") <= greatest("window_days", "ctrl_window")))
        .select(
            *CHART_KEYS, "tst_grp_cd", "rpt_grp_cd", "day", *lift_statistics(confidence)
        )
    )


def compute_arm_vs_rest_lift(
    successes: DataFrame, test_arm: str, confidence: float = DEFAULT_CONFIDENCE
) -> DataFrame:
    """Compute the daily lift of ``test_arm`` over all other assignments per campaign and cohort. Roles are not required."""
    cohort_keys = ("mne", "cohort")
    counts = tally(
        successes.withColumn("is_test", col("tst_grp_cd").eqNullSafe(test_arm)),
        (*cohort_keys, "is_test"),
    )
    is_test = col("is_test")
    group_filters = {
        ("test_clients", "test_successes"): is_test,
        ("ctrl_clients", "ctrl_successes"): ~is_test,
    }
    return compute_cumulative_counts(counts, cohort_keys, group_filters).select(
        *cohort_keys, "day", "window_days", *lift_statistics(confidence)
    )


def pairwise_contrast(curves: DataFrame) -> DataFrame:
    """Compare pairs of arms within a segment and pairs of segments within an arm, on each pair's last common day.

    The final row of the shorter curve is joined to the same day of the longer ones, so each match is a result row.
    """
    join_keys = [*CHART_KEYS, "compare_by", "within_cd", "day"]
    exploded_dimensions = explode_variants(
        {
            "compare_by": compare_col.upper(),
            "within_cd": col(within_col),
            "cell": struct(
                col(compare_col).alias("code"),
                "window_days",
                "client_cnt",
                "success_cnt",
            ),
        }
        for compare_col, within_col in COMPARISON_DIMENSIONS
    )
    daily_rows = curves.select(*CHART_KEYS, "day", exploded_dimensions)
    final_rows = daily_rows.filter(
        col("day") == col("cell.window_days")
    ).withColumnRenamed("cell", "shorter")
    pairs = (
        final_rows.hint("shuffle_hash")
        .join(daily_rows.withColumnRenamed("cell", "longer"), join_keys)
        .filter(
            (col("longer.window_days") > col("day"))
            | (col("longer.code") > col("shorter.code"))
        )
        .withColumns(
            {"a": least("shorter", "longer"), "b": greatest("shorter", "longer")}
        )
    )
    return pairs.select(
        *CHART_KEYS,
        "compare_by",
        "within_cd",
        col("a.code").alias("group_a"),
        col("b.code").alias("group_b"),
        "day",
        col("a.client_cnt").alias("clients_a"),
        col("a.success_cnt").alias("successes_a"),
        col("b.client_cnt").alias("clients_b"),
        col("b.success_cnt").alias("successes_b"),
    ).withColumn(
        "rate_diff",
        percent("successes_a", "clients_a") - percent("successes_b", "clients_b"),
    )


def lift_by_score_tier(
    successes: DataFrame,
    scores: DataFrame,
    n_tiers: int = 10,
    confidence: float = DEFAULT_CONFIDENCE,
) -> DataFrame:
    """Compute lift per campaign and targeting score quantile. Tied scores share a tier, and null scores get tier 0.

    Assignments are pre-aggregated by score, so the ranking runs over distinct scores rather than clients.
    """
    per_score = count_test_and_control(
        skew_aware_join(successes, scores, CONTACT_KEY), ("mne", "score")
    )
    score_window = Window.partitionBy("mne").orderBy("score")
    scored_count = F.sum(
        when(col("score").isNotNull(), col("test_clients") + col("ctrl_clients"))
    )
    count_below = coalesce(
        scored_count.over(score_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    total_scored = scored_count.over(
        score_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    tier = (
        when(col("score").isNull(), 0)
        .otherwise(1 + floor(n_tiers * count_below / total_scored))
        .cast("int")
    )
    return (
        per_score.withColumn("tier", tier)
        .groupBy("mne", "tier")
        .agg(*(F.sum(name).alias(name) for name in TEST_CONTROL_COUNT_COLUMNS))
        .select("mne", "tier", *lift_statistics(confidence))
    )


def spend_lift(assignment_spend: DataFrame) -> DataFrame:
    """Aggregate per-assignment ``txn_cnt`` and ``spend`` by campaign and role, with mean spend lift over control."""
    control_mean = F.max(when(~is_treated(), col("mean_spend"))).over(
        Window.partitionBy("mne")
    )
    return (
        assignment_spend.groupBy("mne", "grp_role")
        .agg(
            count("*").alias("client_cnt"),
            F.sum("txn_cnt").alias("txn_cnt"),
            F.sum("spend").cast("decimal(38,2)").alias("spend"),
            (F.sum("spend").cast("double") / count("*")).alias("mean_spend"),
            stddev_samp("spend").alias("sd_spend"),
        )
        .withColumn("spend_lift", when(is_treated(), col("mean_spend") - control_mean))
    )


def incremental_conversions(successes: DataFrame, rewards: DataFrame) -> DataFrame:
    """Compute each campaign's conversions above the control baseline, and the reward cost per incremental conversion.

    The comparison is stratified by cohort and segment, so a shift in client mix is not mistaken for a treatment effect.
    """
    stratum_keys = ["mne", "cohort", "rpt_grp_cd"]
    costs = rewards.groupBy("mne").agg(F.sum("fulfillment_amt").alias("paid"))
    incremental = F.round(col("test_successes") - col("expected_successes"), 9)
    cost = coalesce("paid", lit(0)).cast("decimal(38,2)")
    return (
        count_test_and_control(successes.dropna(subset=stratum_keys), stratum_keys)
        .filter((col("test_clients") > 0) & (col("ctrl_clients") > 0))
        .groupBy("mne")
        .agg(
            F.sum("test_clients").alias("test_clients"),
            F.sum("test_successes").alias("test_successes"),
            F.sum(
                col("ctrl_successes") / col("ctrl_clients") * col("test_clients")
            ).alias("expected_successes"),
        )
        .join(costs, "mne", "left")
        .withColumns(
            {
                "incremental": incremental,
                "reward_cost": cost,
                "cost_per_incremental": when(
                    incremental > 0, try_divide(cost.cast("double"), incremental)
                ),
            }
        )
        .drop("paid")
    )
