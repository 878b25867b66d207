"""Sequential testing and multiple-comparison corrections for daily monitoring and pairwise cell comparisons.

A 95% confidence interval has a 5% error rate only for a single look. :func:`compute_sequential_lift` gives intervals
that are valid across all days simultaneously, and :func:`benjamini_hochberg_cutoff` controls the false discovery rate
(FDR) over any number of comparisons.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    date_sub,
    desc,
    exp,
    explode,
    lead,
    least,
    lit,
    log,
    rank,
    sequence,
    sqrt,
    try_divide,
    when,
)

from cohortlift.functions.columns import explode_variants, percent, side_counts, sum_if
from cohortlift.operators.design import is_treated
from cohortlift.operators.lift import TEST_CONTROL_COUNT_COLUMNS
from cohortlift.operators.ranking import with_running_total
from cohortlift.session import materialize
from cohortlift.sources.schemas import CELL_KEYS

DEFAULT_ALPHA = 0.05
DEFAULT_EFFECT_SCALE = 5.0
DEFAULT_FALSE_DISCOVERY_RATE = 0.05
EXPERIMENT = ("mne", "cohort")
# Use the series expansion below this z-score and the continued fraction above. 50 terms give both 12-digit accuracy.
_TAIL_FROM, _TERMS = 3.0, 50


def compute_sequential_lift(
    successes: DataFrame,
    run_date: date,
    alpha: float = DEFAULT_ALPHA,
    effect_scale: float = DEFAULT_EFFECT_SCALE,
) -> DataFrame:
    """Compute the lift to date and an always-valid interval per campaign, cohort and calendar day ``look_dt``.

    The interval is the normal-mixture confidence sequence of Robbins (1970). Under the null hypothesis, the probability
    that it *ever* excludes zero is at most ``alpha``, so an experiment can be stopped on ``decided_dt``, the first day
    it does. It is tightest for effects near ``effect_scale`` percentage points. The variance is smoothed by adding one
    success and one failure to each group, which avoids overconfident early intervals. Looks run from the first
    treatment start to the last treatment end, capped at the run date, and each uses only data available on its date.
    """
    if not 0 < alpha < 1 or effect_scale <= 0:
        raise ValueError(
            "the error level must lie between 0 and 1, and the effect scale above 0"
        )
    start_date = col("treatmt_strt_dt")
    day = col("day")
    exploded_deltas = explode_variants(
        [
            {"day": start_date, "started": col("members"), "succeeded": 0},
            {"day": col("first_success_dt"), "started": 0, "succeeded": col("members")},
        ]
    )
    daily_deltas = (
        successes.filter(col("window_days") >= 0)
        .groupBy(*EXPERIMENT, "grp_role", start_date, "first_success_dt")
        .agg(count("*").alias("members"), F.max("treatmt_end_dt").alias("last_end"))
        .select(*EXPERIMENT, "grp_role", "last_end", exploded_deltas)
        .filter(day.isNotNull())
        .groupBy(*EXPERIMENT, day)
        .agg(
            F.max("last_end").alias("last_end"),
            *side_counts(is_treated(), col("started"), col("succeeded")),
        )
    )

    def estimate_variance(group: str) -> Column:
        smoothed_rate = (col(f"{group}_successes") + 1) / (col(f"{group}_clients") + 2)
        return try_divide(
            10_000 * smoothed_rate * (1 - smoothed_rate), f"{group}_clients"
        )

    lift = percent("test_successes", "test_clients") - percent(
        "ctrl_successes", "ctrl_clients"
    )
    variance = estimate_variance("test") + estimate_variance("ctrl")
    prior_variance = effect_scale**2
    margin = sqrt(
        variance
        * (1 + variance / prior_variance)
        * log((1 + prior_variance / variance) / alpha**2)
    )
    experiment_window = Window.partitionBy(*EXPERIMENT)
    cumulative_window = experiment_window.orderBy(day)
    # Counts change only on days with a start or a success, so compute those rows once and forward-fill the gaps.
    last_look_date = least(F.max("last_end").over(experiment_window), lit(run_date))
    valid_until = least(date_sub(lead(day).over(cumulative_window), 1), last_look_date)
    result_cols = {
        "abs_lift": lift,
        "cs_lower": lift - margin,
        "cs_upper": lift + margin,
        "decided_dt": F.min(when(F.abs(lift) > margin, day)).over(cumulative_window),
    }
    return (
        daily_deltas.withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in TEST_CONTROL_COUNT_COLUMNS
            }
        )
        .withColumns({**result_cols, "until": valid_until})
        .filter(day <= col("until"))
        .select(
            *EXPERIMENT,
            explode(sequence(day, "until")).alias("look_dt"),
            *TEST_CONTROL_COUNT_COLUMNS,
            *result_cols,
        )
    )


def two_sided_p_value(z_score_col: str) -> Column:
    """Compute the two-sided p-value of a z-score numerically, since Spark has no built-in normal CDF."""
    z = F.abs(z_score_col)
    descending_indices = sequence(lit(_TERMS), lit(1))
    twice_density = exp(-z * z / 2) * math.sqrt(2 / math.pi)
    series = aggregate(
        descending_indices, lit(1.0), lambda acc, k: 1 + acc * z * z / (2 * k + 1)
    )
    continued_fraction = aggregate(
        descending_indices, z.cast("double"), lambda acc, k: z + k / acc
    )
    return when(z < _TAIL_FROM, 1 - twice_density * z * series).otherwise(
        twice_density / continued_fraction
    )


def with_p_values(pairs: DataFrame) -> DataFrame:
    """Add the ``p_value`` of a pooled two-proportion z-test of ``a`` against ``b``, or 1 if the variance is zero."""
    clients_a = col("clients_a")
    clients_b = col("clients_b")
    pooled_rate = (col("successes_a") + col("successes_b")) / (clients_a + clients_b)
    rate_diff = col("successes_a") / clients_a - col("successes_b") / clients_b
    z_score = try_divide(
        rate_diff,
        sqrt(pooled_rate * (1 - pooled_rate) * (1 / clients_a + 1 / clients_b)),
    )
    scored_pairs = pairs.withColumn("z_score", coalesce(z_score, lit(0.0)))
    return scored_pairs.withColumn("p_value", two_sided_p_value("z_score")).drop(
        "z_score"
    )


def benjamini_hochberg_cutoff(
    tests: DataFrame, n_tests: int, fdr: float = DEFAULT_FALSE_DISCOVERY_RATE
) -> float:
    """Return the largest significant ``p_value`` under the Benjamini-Hochberg step-up procedure, or -1 if there is none.

    The ``tests`` column gives how many of the ``n_tests`` each row represents. Rows with a p-value above ``fdr`` are
    never significant and may be omitted. The cutoff is the largest p-value at or below ``fdr * rank / n_tests``, and
    all smaller p-values are significant too.
    """
    if not 0 < fdr < 1:
        raise ValueError(
            f"the false discovery rate must lie between 0 and 1, not {fdr}"
        )
    p_value = col("p_value")
    p_value_counts = (
        tests.filter(p_value <= fdr).groupBy(p_value).agg(F.sum("tests").alias("tests"))
    )
    significant = with_running_total(p_value_counts, "p_value", "tests", "rank").filter(
        p_value * n_tests <= fdr * col("rank")
    )
    return significant.agg(coalesce(F.max(p_value), lit(-1.0))).first()[0]


def with_fdr_significance(
    contrasts: DataFrame, fdr: float = DEFAULT_FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Add each contrast's ``p_value`` and a ``significant`` flag, controlling the FDR across all contrasts."""
    test_results = materialize(with_p_values(contrasts))
    cutoff = benjamini_hochberg_cutoff(
        test_results.withColumn("tests", lit(1)), test_results.count(), fdr
    )
    return test_results.withColumn("significant", col("p_value") <= cutoff)


def shrink_cell_rates(curves: DataFrame) -> DataFrame:
    """Compute each cell's ``shrunk_rate`` and ``cell_rank`` on the last day common to all cells in its cohort.

    Small cells often have the best rate by chance, so empirical Bayes shrinkage pulls each rate towards the cohort
    rate. The larger a cell's sampling variance relative to the between-cell variance, the stronger the shrinkage. The
    between-cell variance is estimated by the method of moments.
    """
    cohort_window = Window.partitionBy(*EXPERIMENT)
    clients = col("client_cnt").cast("double")
    total_clients = F.sum(clients).over(cohort_window)
    cohort_rate = col("overall")
    deviation = col("success_cnt") / clients - cohort_rate
    within_var = cohort_rate * (1 - cohort_rate)
    between_var = col("between")
    excess_sum_sq = (
        F.sum(clients * deviation * deviation).over(cohort_window)
        - (count("*").over(cohort_window) - 1) * within_var
    )
    between_var_estimate = try_divide(
        excess_sum_sq,
        total_clients - F.sum(clients * clients).over(cohort_window) / total_clients,
    )
    cell_weight = when(
        between_var > 0, between_var / (between_var + within_var / clients)
    ).otherwise(0.0)
    return (
        curves.withColumn("common_day", F.min("window_days").over(cohort_window))
        .filter(col("day") == col("common_day"))
        .withColumn("overall", F.sum("success_cnt").over(cohort_window) / total_clients)
        .withColumn("between", between_var_estimate)
        .withColumn(
            "shrunk_rate", F.round(100 * (cohort_rate + cell_weight * deviation), 9)
        )
        .select(*CELL_KEYS, "day", "client_cnt", "success_cnt", "shrunk_rate")
        .withColumn(
            "cell_rank", rank().over(cohort_window.orderBy(desc("shrunk_rate")))
        )
    )


def rank_cells(
    curves: DataFrame, fdr: float = DEFAULT_FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Rank one goal's cells with :func:`shrink_cell_rates` and add their significant in-cohort ``wins`` and ``losses``.

    The FDR is controlled jointly over the pairs of all cohorts. Cells with identical counts have identical results and
    are tested once, which keeps the self-join small even for a cohort with very many tiny cells.
    """
    cells = materialize(shrink_cell_rates(curves))
    group_keys = [*EXPERIMENT, "client_cnt", "success_cnt"]
    n_ordered_pairs = (
        cells.groupBy(*EXPERIMENT)
        .count()
        .agg(F.sum(col("count") * (col("count") - 1)))
        .first()[0]
        or 0
    )
    cell_groups = cells.groupBy(*group_keys).count()
    cells_a, cells_b = (
        cell_groups.toDF(
            *EXPERIMENT, f"clients_{side}", f"successes_{side}", f"cells_{side}"
        )
        for side in "ab"
    )
    a_has_higher_rate = col("successes_a") / col("clients_a") > col(
        "successes_b"
    ) / col("clients_b")
    test_results = with_p_values(
        cells_a.join(cells_b, list(EXPERIMENT)).filter(a_has_higher_rate)
    ).filter(col("p_value") <= fdr)
    test_results = materialize(
        test_results.withColumn("tests", col("cells_a") * col("cells_b"))
    )
    exploded_sides = explode_variants(
        {
            "client_cnt": col(f"clients_{side}"),
            "success_cnt": col(f"successes_{side}"),
            "is_higher": side == "a",
            "rivals": col(f"cells_{other_side}"),
        }
        for side, other_side in ("ab", "ba")
    )
    is_higher = col("is_higher")
    other_cell_count = col("rivals")
    win_loss_counts = (
        test_results.filter(
            col("p_value")
            <= benjamini_hochberg_cutoff(test_results, n_ordered_pairs // 2, fdr)
        )
        .select(*EXPERIMENT, exploded_sides)
        .groupBy(*group_keys)
        .agg(
            sum_if(is_higher, other_cell_count).alias("wins"),
            sum_if(~is_higher, other_cell_count).alias("losses"),
        )
    )
    return (
        cells.join(win_loss_counts, group_keys, "left")
        .select(*cells.columns, "wins", "losses")
        .fillna(0, ["wins", "losses"])
    )
