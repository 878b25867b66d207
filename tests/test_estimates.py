"""Validate approximate aggregations and models against exact results, brute force, or held-out outcomes."""

import csv
import math
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from cohortlift import Study
from cohortlift.models import response
from cohortlift.models.estimates import forecast_open_cohorts
from cohortlift.operators.assignments import get_targeting_scores
from cohortlift.operators.attribution import attribute_first_success
from cohortlift.operators.campaigns import PRIMARY
from cohortlift.plans.models import queries
from cohortlift.plans.population.queries import approx_cell_windows, approx_unique_reach
from cohortlift.plans.reports.queries import approx_days_to_success
from cohortlift.session import materialize
from tests.builders import card, day, decision, values
from tests.comparison import assert_tables_equal, run_sql


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def query_rows_by_key(sql, data_dir, *key_columns):
    return {
        tuple(row[name] for name in key_columns): row
        for row in run_sql(sql, data_dir).to_pylist()
    }


def get_values_near_quantile(sorted_values, quantile, tolerance):
    """Return the values whose rank is within ``tolerance`` of the quantile's rank."""
    rank = math.ceil(quantile * len(sorted_values))
    max_rank_error = math.ceil(tolerance * len(sorted_values))
    return sorted_values[max(rank - 1 - max_rank_error, 0) : rank + max_rank_error]


def read_report(report_dir, key_column):
    (path,) = report_dir.glob("*.csv")
    with path.open(newline="") as file:
        return {
            row.pop(key_column): {name: float(value) for name, value in row.items()}
            for row in csv.DictReader(file)
        }


def test_approx_median_window_is_within_rank_tolerance(spark, rough_dir):
    cell_columns = ("mne", "cohort", "tst_grp_cd", "rpt_grp_cd")
    exact = query_rows_by_key(
        f"""SELECT {", ".join(cell_columns)}, count(*) AS size,
            list(window_days ORDER BY window_days) FILTER (window_days IS NOT NULL) AS windows
        FROM $prepare_assignments WHERE {" || ".join(cell_columns)} IS NOT NULL GROUP BY ALL""",
        rough_dir,
        *cell_columns,
    )
    rows = approx_cell_windows(spark, rough_dir).collect()
    assert {row[:4]: row.client_cnt for row in rows} == {
        key: stats["size"] for key, stats in exact.items()
    }
    assert all(
        row.window_days
        in get_values_near_quantile(exact[row[:4]]["windows"] or [90], 0.5, 0.001)
        for row in rows
    )


def test_approx_reach_is_within_tolerance_at_every_grouping_level(spark, large_dir):
    exact = query_rows_by_key(
        """SELECT mne, cohort, count(*) AS size, count(DISTINCT clnt_no) AS clients
        FROM $prepare_assignments WHERE clnt_no || mne || cohort IS NOT NULL GROUP BY CUBE (mne, cohort)""",
        large_dir,
        "mne",
        "cohort",
    )
    rows = approx_unique_reach(spark, large_dir).collect()
    assert {row[1:3]: row.assignment_cnt for row in rows} == {
        key: stats["size"] for key, stats in exact.items()
    }
    levels = {(row.reach_level, row.mne is None, row.cohort is None) for row in rows}
    assert levels == {
        ("CAMPAIGN_COHORT", 0, 0),
        ("CAMPAIGN", 0, 1),
        ("COHORT", 1, 0),
        ("TOTAL", 1, 1),
    }
    exact_counts = np.array([exact[row[1:3]]["clients"] for row in rows])
    abs_error = abs(np.array([row.unique_clients for row in rows]) - exact_counts)
    assert (abs_error <= np.maximum(0.05 * exact_counts, 2)).mean() >= 0.95
    assert (abs_error <= np.maximum(0.15 * exact_counts, 3)).all()


def test_approx_days_to_success_is_within_rank_tolerance(spark, rough_dir):
    exact = query_rows_by_key(
        """SELECT mne, grp_role, count(*) AS size, count(wait_days) AS converted,
            list(wait_days ORDER BY wait_days) FILTER (wait_days IS NOT NULL) AS waits
        FROM $open_ended_successes s JOIN $arm_roles r USING (mne, tst_grp_cd) GROUP BY ALL""",
        rough_dir,
        "mne",
        "grp_role",
    )
    rows = approx_days_to_success(spark, rough_dir).collect()
    assert {row[:2]: row[2:4] for row in rows} == {
        key: (row["size"], row["converted"]) for key, row in exact.items()
    }
    for row in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.95), row[4:], strict=True):
            assert estimate in get_values_near_quantile(
                exact[row[:2]]["waits"] or [None], quantile, 0.01
            )


def test_bootstrap_matches_cluster_robust_standard_error(spark, large_dir):
    exact = query_rows_by_key(
        """WITH taken AS (
            SELECT *, avg(success_flag) OVER side AS share, count(*) OVER side AS size, if(is_test, 100, -100) AS sign
            FROM $sided_successes WHERE clnt_no IS NOT NULL WINDOW side AS (PARTITION BY mne, is_test)
            QUALIFY count(DISTINCT is_test) OVER (PARTITION BY mne) = 2
        ), clients AS (
            SELECT mne, sum(sign * (success_flag - share) / size) AS influence, sum(sign * success_flag / size) AS part,
                min(least(share, 1 - share) * size) AS fewest
            FROM taken GROUP BY mne, clnt_no
        )
        SELECT mne, count(*) AS clients, sum(part) AS lift, sqrt(sum(influence ** 2)) AS error, min(fewest) AS fewest
        FROM clients GROUP BY mne""",
        large_dir,
        "mne",
    )
    rows = queries.bootstrap_lift_interval(spark, large_dir).collect()
    assert {row[:1]: row.unique_clients for row in rows} == {
        key: stats["clients"] for key, stats in exact.items()
    }
    assert sum(stats["fewest"] >= 30 for stats in exact.values()) >= 10
    for row in rows:
        lift = exact[row[:1]]["lift"]
        std_error = exact[row[:1]]["error"]
        assert row.abs_lift == pytest.approx(lift, abs=1e-9)
        if exact[row[:1]]["fewest"] >= 30:
            assert row.std_error == pytest.approx(std_error, rel=0.2)
            assert row[4:] == pytest.approx(
                (lift - 1.96 * std_error, lift + 1.96 * std_error), abs=0.8 * std_error
            )


def test_repeated_targeting_does_not_narrow_the_bootstrap_interval(spark, sources):
    def compute_interval(waves):
        assignments = [
            decision(
                client,
                tactic_id=f"202518{wave}AAA",
                tst_grp_cd="TG4" if client < 40 else "TG7",
            )
            for client in range(80)
            for wave in range(waves)
        ]
        data_dir = sources(
            assignments=assignments, cards=[card(client, 1) for client in range(20, 50)]
        )
        return queries.bootstrap_lift_interval(spark, data_dir).first()

    assert compute_interval(waves=5)[1:] == pytest.approx(compute_interval(waves=1)[1:])


def test_plateau_fit_is_no_worse_than_grid_search(spark, rough_dir):
    exact = query_rows_by_key(
        """WITH members AS (
            SELECT mne, grp_role, window_days, days_to_first_success AS event_day
            FROM $sided_successes WHERE window_days >= 7 AND treatmt_end_dt < DATE '2026-03-31'
        )
        SELECT mne, grp_role, client_cnt, window_days, list(100 * success_cnt / client_cnt ORDER BY day) AS rates
        FROM $member_curves GROUP BY ALL HAVING max(success_cnt) > 0""",
        rough_dir,
        "mne",
        "grp_role",
        "client_cnt",
        "window_days",
    )
    rows = queries.curve_plateau_fit(spark, rough_dir).collect()
    assert {row[:4] for row in rows} == exact.keys()
    for row in rows:
        rates = np.array(exact[row[:4]]["rates"])

        def compute_sse(plateau, speed, rates=rates):
            return np.square(
                plateau * (1 - np.exp(-speed * np.arange(1, len(rates) + 1))) - rates
            ).sum(axis=-1)

        best_grid_sse = min(
            compute_sse(np.linspace(0, 100, 401)[:, None], speed).min()
            for speed in np.geomspace(0.001, 5, 300)
        )
        assert 0 <= row.plateau <= 100
        assert 0.001 <= row.speed <= 5
        assert row.sse == pytest.approx(compute_sse(row.plateau, row.speed))
        assert row.sse <= best_grid_sse + 1e-9


def test_removal_effects_match_iterative_markov_chain_solution(spark, rough_dir):
    touchpoints = run_sql(
        """SELECT clnt_no, treatmt_strt_dt, mne, max(success_flag) AS won FROM $sided_successes
        WHERE is_test AND clnt_no IS NOT NULL AND treatmt_strt_dt IS NOT NULL GROUP BY ALL ORDER BY ALL""",
        rough_dir,
    )
    journeys = defaultdict(lambda: ["<start>"])
    for touchpoint in touchpoints.to_pylist():
        if journeys[touchpoint["clnt_no"]][-1] != "<won>":
            journeys[touchpoint["clnt_no"]] += (
                [touchpoint["mne"], "<won>"]
                if touchpoint["won"]
                else [touchpoint["mne"]]
            )
    transitions = Counter(
        transition for journey in journeys.values() for transition in pairwise(journey)
    )
    visits = Counter(state for journey in journeys.values() for state in journey)

    def compute_conversion_prob(removed_state=None):
        probs = Counter()
        for _ in range(500):
            probs, prev_probs = Counter({"<won>": 1}), probs
            for (state, next_state), count in transitions.items():
                probs[state] += (
                    0
                    if state == removed_state
                    else count / visits[state] * prev_probs[next_state]
                )
        return probs["<start>"]

    effects = {
        code: 1 - compute_conversion_prob(code) / compute_conversion_prob()
        for code in visits.keys() - {"<start>", "<won>"}
    }
    expected = {
        code: (visits[code], effect, effect / sum(effects.values()))
        for code, effect in effects.items()
    }
    actual = {
        row.mne: row[1:]
        for row in queries.journey_removal_effects(spark, rough_dir).collect()
    }
    assert actual == {
        code: pytest.approx(stats, abs=1e-9) for code, stats in expected.items()
    }


def test_removal_effects_are_null_without_any_conversion(spark, sources):
    data_dir = sources(assignments=[decision(1), decision(2, tst_grp_cd="TG7")])
    assert values(queries.journey_removal_effects(spark, data_dir)) == [
        ("AAA", 1, None, None)
    ]


CASES_SQL = """
    SELECT clnt_no, tactic_id, max(success_flag) AS converted, min(treatmt_strt_dt) >= DATE '2025-10-01' AS scored,
        max(score)::DOUBLE AS score, if(count(DISTINCT grp_role) = 1, min(grp_role), NULL) AS grp_role
    FROM $primary_successes s
    LEFT JOIN $arm_roles r USING (mne, tst_grp_cd)
    JOIN (SELECT clnt_no, tactic_id, selt_affinity_mdl_scor AS score FROM $keyed_decisions) d USING (clnt_no, tactic_id)
    WHERE window_days > 0 AND treatmt_end_dt < DATE '2026-03-31'
    GROUP BY ALL
"""


def log_loss(labels, probability):
    return -np.mean(np.log(np.where(labels, probability, 1 - probability)))


def auc(labels, scores):
    n_positive = labels.sum()
    ranks = scores.rank(na_option="top")
    return (ranks[labels == 1].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (len(labels) - n_positive)
    )


def test_propensity_beats_both_baselines_on_held_out_waves(spark, large_dir, tmp_path):
    cases = run_sql(CASES_SQL, large_dir).to_pandas()
    scores = queries.conversion_propensity(
        spark, large_dir, output_dir=str(tmp_path)
    ).toPandas()
    scored = cases[cases["scored"]].merge(
        scores, on=["clnt_no", "tactic_id", "converted"], validate="1:1"
    )
    assert len(scored) == len(scores) == cases["scored"].sum()
    labels = scored["converted"]
    base_rate = cases.loc[~cases["scored"], "converted"].mean()
    losses = {
        "model": log_loss(labels, scored["probability"]),
        "training_share": log_loss(labels, base_rate),
    }
    aucs = {
        "model": auc(labels, scored["probability"]),
        "targeting_score": auc(labels, scored["score"]),
    }
    assert losses["model"] < losses["training_share"]
    assert aucs["model"] > aucs["targeting_score"]
    report = read_report(tmp_path / "reports" / "propensity_quality", "PREDICTOR")
    assert {name: report[name]["LOG_LOSS"] for name in losses} == pytest.approx(
        losses, abs=1e-6
    )
    assert {name: report[name]["AUC"] for name in aucs} == pytest.approx(aucs)


def test_uplift_ranks_held_out_cases_by_observed_lift(spark, large_dir, tmp_path):
    def compute_observed_lift(pdf):
        rates = pdf.groupby("grp_role")["converted"].mean()
        return rates["treatment"] - rates["control"]

    scores_df = queries.uplift_scores(spark, large_dir, output_dir=str(tmp_path))
    expected_sql = f"SELECT clnt_no, tactic_id, grp_role, converted FROM ({CASES_SQL}) WHERE scored AND grp_role IS NOT NULL"
    assert_tables_equal(
        scores_df.select("clnt_no", "tactic_id", "grp_role", "converted"),
        run_sql(expected_sql, large_dir),
    )
    scored = scores_df.toPandas()
    above_median = scored["uplift"] > scored["uplift"].median()
    assert (
        compute_observed_lift(scored[above_median])
        - compute_observed_lift(scored[~above_median])
        >= 0.02
    )
    assert scored["uplift"].mean() == pytest.approx(
        compute_observed_lift(scored), abs=0.05
    )
    report = read_report(tmp_path / "reports" / "uplift_quality", "HALF")
    assert report["upper"]["OBSERVED_LIFT"] == pytest.approx(
        compute_observed_lift(scored[above_median]), abs=1e-3
    )


def test_scores_are_independent_of_held_out_labels_and_row_order(spark, rough_dir):
    study = Study.for_report(spark, rough_dir)
    is_held_out = col("start") >= day(90)
    scores_df = get_targeting_scores(study.decisions)
    profiles_df = study.sources["client_profiles"]
    cases_df = materialize(
        response.build_completed_cases(
            study.successes(PRIMARY), scores_df, profiles_df, day(270)
        )
    )
    flipped_df = cases_df.withColumn(
        "converted", when(is_held_out, 1 - col("converted")).otherwise(col("converted"))
    )
    original_scores_df, flipped_scores_df = (
        response.score_propensity(df, day(90)).select(
            "clnt_no", "tactic_id", "probability"
        )
        for df in (cases_df, flipped_df.repartition(3))
    )
    assert original_scores_df.select("probability").distinct().count() > 10
    assert_tables_equal(original_scores_df, flipped_scores_df)


def create_identical_cases(spark, count):
    """Create ``count`` cases that differ only in ``id``."""
    features = {
        "mne": "AAA",
        "metric_name": "card_usage",
        "start": day(0),
        "window_days": 30,
        "treated": True,
    }
    features |= {"score": 0.5, "birth_yr": 1980, "product_cnt": 2}
    return spark.range(count).withColumns(
        {name: lit(value) for name, value in features.items()}
    )


def test_model_matches_or_beats_baselines_with_imbalanced_classes(spark):
    cases_df = create_identical_cases(spark, 3000).withColumns(
        {"score": col("id") / 3000, "converted": (col("id") > 2980).cast("int")}
    )
    scored_df = response.fit_conversion_model(cases_df)(cases_df, "probability")
    quality = {
        row.predictor: row
        for row in response.propensity_quality(scored_df, cases_df).collect()
    }
    assert quality["model"].log_loss < 0.5 * quality["training_share"].log_loss
    assert quality["model"].auc == quality["targeting_score"].auc == 1.0


def test_model_learns_per_campaign_effects_at_high_cardinality(spark):
    campaign_code = col("id") % 1200
    cases_df = create_identical_cases(spark, 36_000).withColumns(
        {
            "mne": campaign_code.cast("string"),
            "converted": (campaign_code % 2).cast("int"),
        }
    )
    scored_df = response.fit_conversion_model(cases_df)(cases_df, "probability")
    predictions = values(scored_df.select("mne", "converted", "probability").distinct())
    assert len(predictions) == 1200
    assert all(
        abs(probability - converted) < 0.3 for _, converted, probability in predictions
    )


def test_propensity_uses_default_probability_without_training_data(spark, sources):
    data_dir = sources(
        assignments=[decision(1, 100, 110), decision(2, 100, 110, tactic_cell_cd=None)]
    )
    assert values(queries.conversion_propensity(spark, data_dir), "probability") == [
        0.5,
        0.5,
    ]


def test_forecast_approximates_remaining_successes(spark, large_dir):
    forecast = queries.open_cohort_forecast(spark, large_dir).toArrow()
    expected_sql = """SELECT mne, cohort, grp_role, count(*) AS client_cnt,
            count(*) FILTER (treatmt_end_dt > DATE '2025-12-05') AS open_cnt,
            count(*) FILTER (first_success_dt <= DATE '2025-12-05') AS seen_successes,
            count(first_success_dt) AS actual_successes
        FROM $sided_successes WHERE window_days >= 0 AND treatmt_strt_dt <= DATE '2025-12-05'
        GROUP BY ALL HAVING open_cnt > 0"""
    assert_tables_equal(
        forecast.drop_columns("forecast_successes"), run_sql(expected_sql, large_dir)
    )
    forecast_pdf = forecast.to_pandas()
    actual_remaining = forecast_pdf["actual_successes"] - forecast_pdf["seen_successes"]
    predicted_remaining = (
        forecast_pdf["forecast_successes"] - forecast_pdf["seen_successes"]
    )
    assert predicted_remaining.between(0, forecast_pdf["open_cnt"]).all()
    assert (
        predicted_remaining - actual_remaining
    ).abs().sum() <= 0.6 * actual_remaining.sum()


def test_forecast_ignores_outcomes_after_cutoff(spark, rough_dir):
    study = Study.for_report(spark, rough_dir)
    cutoff_date = day(150)
    targets_df = study.with_roles(study.targets(PRIMARY))
    outcomes_df = study.outcomes()
    full_forecast_df, censored_forecast_df = (
        forecast_open_cohorts(
            attribute_first_success(targets_df, df), cutoff_date
        ).drop("actual_successes")
        for df in (outcomes_df, outcomes_df.where(col("success_dt") <= cutoff_date))
    )
    assert_tables_equal(full_forecast_df, censored_forecast_df)
