"""Per-campaign estimates: bootstrap intervals, curve plateaus, Markov attribution and open cohort forecasts.

Each estimator first aggregates the assignments in Spark to counts whose size depends on the number of campaigns and
days, not the number of clients. The estimate is then computed from those counts.
"""

import zlib
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    expm1,
    lead,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from cohortlift.functions.columns import DEFAULT_CONFIDENCE, sum_if
from cohortlift.operators.curves import conversion_curves
from cohortlift.operators.lift import TEST_CONTROL_COUNT_COLUMNS, count_test_and_control
from cohortlift.session import materialize

LIFT_INTERVALS_SCHEMA = "mne string, unique_clients bigint, abs_lift double, std_error double, ci_lower double, ci_upper double"

PLATEAUS_SCHEMA = "mne string, grp_role string, client_cnt bigint, window_days int, plateau double, speed double, sse double"
SPEED_RANGE = (0.001, 5.0)
GRID_POINTS, GRID_REFINEMENTS = 400, 4

# The Markov chain is solved on the driver, where the transition matrix for this many campaigns takes 200 MB.
MAX_CAMPAIGNS = 5000
REMOVAL_EFFECTS_SCHEMA = pa.schema(
    {
        "mne": pa.string(),
        "touch_cnt": pa.int64(),
        "removal_effect": pa.float64(),
        "credit_share": pa.float64(),
    }
)

# Assignments with the same key share a baseline hazard curve.
BASELINE_HAZARD_KEY = ("metric_name", "grp_role")


def bootstrap_lift(
    successes: DataFrame,
    resamples: int = 2000,
    confidence: float = DEFAULT_CONFIDENCE,
    seed: int = 0,
) -> DataFrame:
    """Estimate each campaign's lift with a percentile confidence interval from a client-level bootstrap.

    Each client is summarised by four counts: assignments and successes in test and control. Spark counts the clients
    per distinct pattern of these, so sampling clients with replacement becomes a multinomial draw over the patterns.
    This is exactly equivalent to resampling clients, and the cost per resample does not grow with their number.
    """
    patterns = (
        count_test_and_control(
            successes.where(col("clnt_no").isNotNull()), ("mne", "clnt_no")
        )
        .groupBy("mne", *TEST_CONTROL_COUNT_COLUMNS)
        .agg(count("*").alias("clients"))
    )
    count_columns = list(TEST_CONTROL_COUNT_COLUMNS)
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    def compute_lifts(totals: np.ndarray) -> np.ndarray:
        test_clients, test_successes, ctrl_clients, ctrl_successes = totals[
            (totals[:, 0] > 0) & (totals[:, 2] > 0)
        ].T
        return 100 * (test_successes / test_clients - ctrl_successes / ctrl_clients)

    def bootstrap_campaign(key: tuple, campaign: pd.DataFrame) -> pd.DataFrame:
        campaign = campaign.sort_values(count_columns)
        clients = campaign["clients"].to_numpy()
        per_client = campaign[count_columns].to_numpy()
        observed = compute_lifts(clients[np.newaxis] @ per_client)
        if not observed.size:
            return pd.DataFrame()
        rng = np.random.default_rng([seed, zlib.crc32(key[0].encode())])
        total = clients.sum()
        samples = compute_lifts(
            np.array(
                [
                    rng.multinomial(total, clients / total) @ per_client
                    for _ in range(resamples)
                ]
            )
        )
        return pd.DataFrame(
            [
                (
                    *key,
                    total,
                    observed[0],
                    samples.std(ddof=1),
                    *np.quantile(samples, quantiles),
                )
            ]
        )

    return patterns.groupBy("mne").applyInPandas(
        bootstrap_campaign, LIFT_INTERVALS_SCHEMA
    )


def fit_plateaus(
    successes: DataFrame, run_date: date, min_window_days: int = 7
) -> DataFrame:
    """Fit ``plateau * (1 - exp(-speed * (day + 1)))`` to each campaign's completed windows, per role.

    Spark aggregates the assignments to one daily conversion curve per group, and the fit uses only those points. For a
    given speed the optimal plateau has a closed form, so least squares reduces to a coarse-to-fine grid search on speed.
    """
    group_keys = ("mne", "grp_role")
    completed = successes.where(
        (col("window_days") >= min_window_days) & (col("treatmt_end_dt") < run_date)
    )

    def fit_curve(key: tuple, curve: pd.DataFrame) -> pd.DataFrame:
        curve = curve.sort_values("day")
        age = curve["day"].to_numpy() + 1
        rate = (100 * curve["success_cnt"] / curve["client_cnt"]).to_numpy()
        if rate[-1] == 0:
            return pd.DataFrame()
        min_speed, max_speed = SPEED_RANGE
        for _ in range(GRID_REFINEMENTS):
            speeds = np.geomspace(min_speed, max_speed, GRID_POINTS).clip(*SPEED_RANGE)
            unit_curves = -np.expm1(-np.outer(speeds, age))
            plateaus = (unit_curves @ rate / np.square(unit_curves).sum(axis=1)).clip(
                0, 100
            )
            sse = np.square(plateaus[:, np.newaxis] * unit_curves - rate).sum(axis=1)
            best = sse.argmin()
            min_speed, max_speed = speeds.take([best - 1, best + 1], mode="clip")
        group_stats = curve[["client_cnt", "window_days"]].iloc[0]
        return pd.DataFrame(
            [(*key, *group_stats, plateaus[best], speeds[best], sse[best])]
        )

    return (
        conversion_curves(completed, group_keys)
        .groupBy(*group_keys)
        .applyInPandas(fit_curve, PLATEAUS_SCHEMA)
    )


def count_journey_transitions(successes: DataFrame) -> DataFrame:
    """Count journey transitions: ``visits``, ``starts`` and ``wins`` (conversions) per ``mne`` and ``next_mne``.

    A journey is a client's campaigns ordered by start date, up to the first success. ``next_mne`` is null on the last
    touch. Assignments are first deduplicated to one touch per client, day and campaign, which bounds journey length.
    """
    journey_window = Window.partitionBy("clnt_no").orderBy("treatmt_strt_dt", "mne")
    touch_keys = ["clnt_no", "treatmt_strt_dt", "mne"]
    journey_columns = {
        "won_before": F.max("won").over(
            journey_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "next_mne": when(col("won") == 0, lead("mne").over(journey_window)),
    }
    return (
        successes.dropna(subset=touch_keys)
        .groupBy(*touch_keys)
        .agg(F.max("success_flag").alias("won"))
        .withColumns(journey_columns)
        .where(~col("won_before").eqNullSafe(1))
        .groupBy("mne", "next_mne")
        .agg(
            count("*").alias("visits"),
            count_if(col("won_before").isNull()).alias("starts"),
            F.sum("won").alias("wins"),
        )
    )


def compute_removal_effects(
    successes: DataFrame, max_campaigns: int = MAX_CAMPAIGNS
) -> DataFrame:
    """Compute each campaign's Markov removal effect, the share of conversions that would be lost without it.

    The transition matrix has one row and column per campaign, regardless of the number of clients. A single inversion
    gives the fundamental matrix (expected visits between campaigns), from which every effect follows: the probability
    of reaching the campaign times the probability of converting from it, divided by the overall conversion probability.
    Exceeding ``max_campaigns`` raises ``ValueError`` before collecting to the driver; campaigns are never dropped.
    """
    transitions_df = materialize(count_journey_transitions(successes))
    if (
        num_campaigns := transitions_df.select("mne").distinct().count()
    ) > max_campaigns:
        raise ValueError(
            f"the journeys visit {num_campaigns} campaigns; raise max_campaigns if the driver has the memory"
        )
    transitions = transitions_df.toArrow().to_pandas()
    totals = transitions.groupby("mne")[["visits", "starts", "wins"]].sum()
    effects = (
        _solve_removal_effects(transitions, totals)
        if totals["wins"].any()
        else np.full(len(totals), np.nan)
    )
    result = pd.DataFrame(
        {
            "mne": totals.index,
            "touch_cnt": totals["visits"].to_numpy(),
            "removal_effect": effects.round(9),
            "credit_share": (effects / effects.sum()).round(9),
        }
    )
    return successes.sparkSession.createDataFrame(
        pa.Table.from_pandas(result, REMOVAL_EFFECTS_SCHEMA, preserve_index=False)
    )


def _solve_removal_effects(
    transitions: pd.DataFrame, totals: pd.DataFrame
) -> np.ndarray:
    visits, starts, conversions = totals.to_numpy().T
    edges = transitions.dropna(subset="next_mne")
    transition_counts = np.zeros((len(totals), len(totals)))
    transition_counts[
        totals.index.get_indexer(edges["mne"]),
        totals.index.get_indexer(edges["next_mne"]),
    ] = edges["visits"]
    expected_visits = np.linalg.inv(
        np.eye(len(totals)) - transition_counts / visits[:, np.newaxis]
    )
    conversion_prob = expected_visits @ (conversions / visits)
    expected_reach = starts @ expected_visits / expected_visits.diagonal()
    return expected_reach * conversion_prob / (starts @ conversion_prob)


def forecast_open_cohorts(
    successes: DataFrame, cutoff_date: date, prior_successes: float = 10.0
) -> DataFrame:
    """Return observed, forecast and actual successes per campaign, cohort and role with windows open at the cutoff.

    Uses a proportional hazards model. The baseline hazard at each age is estimated per metric and role from all data
    observed by the cutoff, with open windows right-censored. Each campaign scales it by its observed-to-expected ratio,
    shrunk towards 1 with a pseudo-count of ``prior_successes``. ``actual_successes`` is only passed through, for
    backtesting a forecast made at a past date.
    """
    assignment_count = col("members")
    is_observed = col("seen")
    is_open = col("is_open")
    counts = materialize(_censor_at_cutoff(successes, cutoff_date))
    campaign_window = Window.partitionBy("mne", "grp_role")
    observed = F.sum(when(is_observed, assignment_count).otherwise(0)).over(
        campaign_window
    )
    expected = F.sum(assignment_count * _hazard_between(lit(-1), col("age"))).over(
        campaign_window
    )
    hazard_ratio = (observed + prior_successes) / (expected + prior_successes)
    conversion_prob = -expm1(
        -hazard_ratio * _hazard_between(col("age"), col("window_days"))
    )
    return (
        counts.join(_estimate_hazards(counts), list(BASELINE_HAZARD_KEY))
        .withColumn(
            "to_come",
            when(is_open & ~is_observed, assignment_count * conversion_prob).otherwise(
                0
            ),
        )
        .groupBy("mne", "cohort", "grp_role")
        .agg(
            F.sum(assignment_count).alias("client_cnt"),
            sum_if(is_open, assignment_count).alias("open_cnt"),
            sum_if(is_observed, assignment_count).alias("seen_successes"),
            F.round(sum_if(is_observed, assignment_count) + F.sum("to_come"), 6).alias(
                "forecast_successes"
            ),
            F.sum("actual").alias("actual_successes"),
        )
        .where(col("open_cnt") > 0)
    )


def _censor_at_cutoff(successes: DataFrame, cutoff_date: date) -> DataFrame:
    """Count assignments by their state as of the cutoff. ``age`` is the day of conversion or censoring."""
    elapsed_days = datediff(lit(cutoff_date), "treatmt_strt_dt")
    conversion_day = when(
        col("first_success_dt") <= cutoff_date, col("days_to_first_success")
    )
    return (
        successes.where(
            (col("window_days") >= 0) & (col("treatmt_strt_dt") <= cutoff_date)
        )
        .groupBy(
            "mne",
            "cohort",
            *BASELINE_HAZARD_KEY,
            "window_days",
            (col("treatmt_end_dt") > cutoff_date).alias("is_open"),
            conversion_day.isNotNull().alias("seen"),
            least(conversion_day, elapsed_days, "window_days").alias("age"),
        )
        .agg(count("*").alias("members"), F.sum("success_flag").alias("actual"))
    )


def _estimate_hazards(counts: DataFrame) -> DataFrame:
    """Return an array of baseline hazards per metric and role: the share of at-risk assignments converting at each age."""
    at_risk = F.sum("leaving").over(
        Window.partitionBy(*BASELINE_HAZARD_KEY).orderBy(desc("age"))
    )
    return (
        counts.groupBy(*BASELINE_HAZARD_KEY, "age")
        .agg(
            F.sum("members").alias("leaving"),
            sum_if(col("seen"), col("members")).alias("converting"),
        )
        .withColumn("hazard", col("converting") / at_risk)
        .groupBy(*BASELINE_HAZARD_KEY)
        .agg(
            sort_array(
                collect_list(when(col("hazard") > 0, struct("age", "hazard")))
            ).alias("hazards")
        )
    )


def _hazard_between(start_age: Column, end_age: Column) -> Column:
    hazards_in_range = F.filter(
        "hazards", lambda x: (x["age"] > start_age) & (x["age"] <= end_age)
    )
    return aggregate(hazards_in_range, lit(0.0), lambda acc, x: acc + x["hazard"])
