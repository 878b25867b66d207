"""Experiment validity checks: holdout contamination, covariate balance, placebo tests and statistical power.

All inputs are assignments with a ``grp_role`` column.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    greatest,
    hypot,
    lit,
    nullif,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from cohortlift.functions.columns import (
    DEFAULT_CONFIDENCE,
    critical_value,
    explode_variants,
    percent,
)
from cohortlift.operators.assignments import CONTACT_KEY
from cohortlift.operators.design import is_treated
from cohortlift.operators.lift import count_test_and_control, compute_lift_by


def holdout_contamination(
    assignments: DataFrame, engagement: DataFrame, rewards: DataFrame
) -> DataFrame:
    """Count, per campaign, the holdout clients who were treated, emailed or rewarded in the same deployment.

    Contamination biases the control rate towards the test rate, so lift is understated.
    """
    contacts = assignments.filter(col("clnt_no").isNotNull()).select(
        *CONTACT_KEY, "mne", is_treated().alias("treated")
    )
    holdout = (
        contacts.groupBy(*CONTACT_KEY, "mne")
        .agg(
            bool_or("treated").alias("also_treated"),
            bool_and("treated").alias("only_treated"),
        )
        .filter(~col("only_treated"))
    )
    sent = engagement.filter(col("email_sent") == 1)
    mailed = sent.select(
        "clnt_no", col("treatment_id").alias("tactic_id"), lit(True).alias("mailed")
    )
    rewarded = rewards.select(*CONTACT_KEY, lit(True).alias("rewarded")).distinct()
    contamination_flags = ("also_treated", "mailed", "rewarded")
    return (
        holdout.join(mailed, list(CONTACT_KEY), "left")
        .join(rewarded, list(CONTACT_KEY), "left")
        .groupBy("mne")
        .agg(
            count("*").alias("held_out"),
            *(count_if(flag).alias(flag) for flag in contamination_flags),
            count_if(greatest(*contamination_flags)).alias("contaminated"),
        )
        .withColumn("contaminated_pct", percent("contaminated", "held_out"))
    )


def covariate_balance(assignments: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Compute the standardized mean difference between test and control per campaign and pre-treatment covariate.

    ``assignments`` must also have the ``score`` and profile columns. Randomization keeps the difference near zero.
    """
    covariates = {
        "targeting_score": col("score"),
        "tenure_days": datediff("treatmt_strt_dt", "open_dt"),
        "products_held": col("product_cnt"),
        "annual_profit": col("annual_profit"),
    }
    test = when(is_treated(), col("trait"))
    ctrl = when(~is_treated(), col("trait"))
    std_difference = try_divide(
        avg(test) - avg(ctrl), sqrt((var_samp(test) + var_samp(ctrl)) / 2)
    )
    exploded_covariates = explode_variants(
        {"covariate": name, "trait": value.cast("double")}
        for name, value in covariates.items()
    )
    return (
        assignments.select("mne", "grp_role", exploded_covariates)
        .groupBy("mne", "covariate")
        .agg(
            count(test).alias("test_clients"),
            avg(test).alias("test_mean"),
            count(ctrl).alias("ctrl_clients"),
            avg(ctrl).alias("ctrl_mean"),
            std_difference.alias("std_difference"),
        )
        .withColumn("imbalanced", F.abs("std_difference") > threshold)
    )


def shift_to_pre_period(assignments: DataFrame, days: int) -> DataFrame:
    """Shift each assignment's window to the ``days`` days just before treatment, when no effect is possible."""
    pre_period_cols = {
        "treatmt_strt_dt": date_sub("started", days),
        "treatmt_end_dt": date_sub("started", 1),
    }
    return (
        assignments.withColumnRenamed("treatmt_strt_dt", "started")
        .withColumns(pre_period_cols)
        .drop("started")
    )


def compute_placebo_lift(
    successes: DataFrame, confidence: float = DEFAULT_CONFIDENCE
) -> DataFrame:
    """Compute lift per campaign over pre-treatment windows, with a Newcombe (1998) confidence interval.

    The interval combines the Wilson intervals of test and control. Unlike the normal approximation, it does not
    collapse to zero width for a group with very few clients or no successes, which would cause false positives.
    """
    z_squared = critical_value(confidence) ** 2

    def wilson_margins(group: str) -> tuple[Column, Column]:
        clients = nullif(col(f"{group}_clients"), lit(0))
        proportion = col(f"{group}_rate") / 100
        center_shift = z_squared * (0.5 - proportion) / (clients + z_squared)
        half_width = sqrt(
            z_squared * (clients * proportion * (1 - proportion) + z_squared / 4)
        ) / (clients + z_squared)
        return half_width - center_shift, half_width + center_shift

    (test_lower_margin, test_upper_margin), (ctrl_lower_margin, ctrl_upper_margin) = (
        wilson_margins("test"),
        wilson_margins("ctrl"),
    )
    lower = col("abs_lift") - 100 * hypot(test_lower_margin, ctrl_upper_margin)
    upper = col("abs_lift") + 100 * hypot(test_upper_margin, ctrl_lower_margin)
    interval_cols = {
        "ci_lower": lower,
        "ci_upper": upper,
        "significant": (lower > 0) | (upper < 0),
    }
    return compute_lift_by(successes, ["mne"]).withColumns(interval_cols)


def detectable_lift(
    successes: DataFrame, power: float = 0.8, confidence: float = DEFAULT_CONFIDENCE
) -> DataFrame:
    """Compute the minimum detectable effect, in percentage points, per campaign and cohort at the given power.

    This distinguishes a campaign with no effect from an underpowered one.
    """
    clients = col("test_clients") + col("ctrl_clients")
    proportion = col("pooled_rate") / 100
    inverse_size_sum = try_divide(lit(1), "test_clients") + try_divide(
        lit(1), "ctrl_clients"
    )
    z_multiplier = critical_value(confidence) + NormalDist().inv_cdf(power)
    return (
        count_test_and_control(successes.dropna(subset=["cohort"]), ("mne", "cohort"))
        .withColumn(
            "pooled_rate",
            100 * (col("test_successes") + col("ctrl_successes")) / clients,
        )
        .withColumn(
            "detectable_lift",
            100
            * z_multiplier
            * sqrt(nullif(proportion * (1 - proportion), lit(0)) * inverse_size_sum),
        )
        .drop("test_successes", "ctrl_successes")
    )
