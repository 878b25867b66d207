"""Test sequential inference and multiple comparisons with hand calculations and simulated false positive rates."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    date_add,
    floor,
    lit,
    pmod,
    when,
    xxhash64,
)

from cohortlift import Study
from cohortlift.functions.columns import lift_statistics
from cohortlift.operators import inference
from cohortlift.operators.campaigns import PRIMARY
from cohortlift.operators.ranking import with_row_position, with_running_total
from tests.builders import (
    card,
    make_curve_rows,
    make_curves_df,
    day,
    decision,
    make_df,
    settings,
    values,
)
from tests.test_scaling import get_executed_plan

MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}


def test_sequential_lift_has_no_lookahead_and_earlier_run_returns_prefix(
    spark, sources
):
    treated = [decision(client, 0, 4) for client in range(200)]
    controls = [decision(client, 1, 5, tst_grp_cd="TG9") for client in range(200, 300)]
    cards = [*(card(client, 3) for client in range(150)), card(200, 2), card(201, 0)]
    data_dir = sources(
        assignments=[*treated, *controls, decision(7, 2, 1)], cards=cards
    )
    successes_df = Study.open(spark, data_dir).sided_successes(PRIMARY)
    looks = [
        row[2:]
        for row in values(inference.compute_sequential_lift(successes_df, day(30)))
    ]

    variance = 10_000 * (151 / 202 * 51 / 202 / 200 + 2 / 102 * 100 / 102 / 100)
    margin = math.sqrt(
        variance * (1 + variance / 25) * math.log((1 + 25 / variance) / 0.05**2)
    )
    assert looks[0] == (day(0), 200, 0, 0, 0, None, None, None, None)
    assert [(*look[:6], look[8]) for look in looks[1:3]] == [
        (day(1), 200, 0, 100, 0, 0, None),
        (day(2), 200, 0, 100, 1, -1, None),
    ]
    interval = pytest.approx(74 - margin), pytest.approx(74 + margin)
    assert looks[3:] == [
        (day(offset), 200, 150, 100, 1, 74, *interval, day(3)) for offset in (3, 4, 5)
    ]
    assert [
        row[2:]
        for row in values(inference.compute_sequential_lift(successes_df, day(2)))
    ] == looks[:3]


def simulate_experiments(spark, n_experiments, effect):
    """Simulate experiments that enroll 30 clients a day for 90 days, with a 20% ten-day control success rate."""

    def hash_uniform(salt):
        return pmod(xxhash64("id", lit(salt)), lit(10**6)) / 10**6

    start_date = date_add(lit(day(0)), (col("id") % 90).cast("int"))
    is_test = hash_uniform("arm") < 0.7
    is_success = hash_uniform("success") < when(is_test, 0.2 + effect).otherwise(0.2)
    return spark.range(n_experiments * 2700).select(
        floor(col("id") / 2700).cast("string").alias("mne"),
        lit("2025-07").alias("cohort"),
        when(is_test, "treatment").otherwise("control").alias("grp_role"),
        start_date.alias("treatmt_strt_dt"),
        date_add(start_date, 10).alias("treatmt_end_dt"),
        lit(10).alias("window_days"),
        when(
            is_success, date_add(start_date, (10 * hash_uniform("delay")).cast("int"))
        ).alias("first_success_dt"),
    )


def test_sequential_lift_controls_false_positives_unlike_fixed_horizon_intervals(spark):
    looks_df = inference.compute_sequential_lift(
        simulate_experiments(spark, 1000, effect=0), day(200)
    )
    by_experiment = looks_df.select("mne", "decided_dt", *lift_statistics()).groupBy(
        "mne"
    )
    results_df = by_experiment.agg(
        F.min("decided_dt").alias("decided"), bool_or("significant").alias("naively")
    )
    sequential_false_positives, naive_false_positives = results_df.agg(
        F.count("decided"), count_if("naively")
    ).first()
    assert sequential_false_positives <= 50 < 200 < naive_false_positives


def test_true_effect_is_detected_early_and_covered_by_confidence_sequence(spark):
    looks_df = inference.compute_sequential_lift(
        simulate_experiments(spark, 200, effect=0.1), day(200)
    )
    assert (
        looks_df.filter(
            (col("look_dt") == day(80)) & col("decided_dt").isNotNull()
        ).count()
        >= 180
    )
    final_look_df = looks_df.filter(col("look_dt") == day(99))
    assert (
        final_look_df.filter(lit(10).between(col("cs_lower"), col("cs_upper"))).count()
        >= 190
    )


def test_p_values_match_erfc_including_extreme_tail(spark):
    z_scores_df = spark.range(-400, 3000).select((col("id") / 100).alias("z"))
    for z, p_value in z_scores_df.select(
        "z", inference.two_sided_p_value("z")
    ).collect():
        assert p_value == pytest.approx(
            math.erfc(abs(z) / math.sqrt(2)), rel=1e-11, abs=0
        )


@pytest.mark.parametrize(
    ("counted", "n_tests", "cutoff"),
    [
        # The second p-value exceeds its threshold of 0.02, but the third is below 0.03, so both are significant.
        ({0.001: 1, 0.025: 1, 0.029: 1, 0.045: 1, 0.9: 1}, 5, 0.029),
        ({0.04: 4}, 5, 0.04),
        ({0.04: 3}, 5, -1),
        ({}, 0, -1),
    ],
)
def test_benjamini_hochberg_cutoff_matches_hand_calculation(
    spark, counted, n_tests, cutoff
):
    rows = [{"p_value": p_value, "tests": count} for p_value, count in counted.items()]
    assert (
        inference.benjamini_hochberg_cutoff(
            make_df(spark, {"p_value": "double", "tests": "bigint"}, rows), n_tests
        )
        == cutoff
    )


def test_benjamini_hochberg_cutoff_matches_numpy_across_partitions(spark):
    rng = np.random.default_rng(0)
    p_values = np.sort(np.r_[rng.random(4000), rng.random(1500) ** 8].round(5))
    p_values_df = make_df(
        spark,
        {"p_value": "double", "tests": "bigint"},
        ({"p_value": p, "tests": 1} for p in p_values),
    )
    with settings(spark, MULTI_PARTITION_CONF):
        actual = inference.benjamini_hochberg_cutoff(p_values_df, len(p_values))
    assert (
        actual
        == p_values[
            p_values <= 0.05 * np.arange(1, len(p_values) + 1) / len(p_values)
        ].max()
    )


def test_row_positions_and_running_totals_avoid_single_partition(spark):
    df = spark.range(1000).select(
        (999 - col("id")).alias("id"), when(col("id") % 4 > 0, "big").alias("kind")
    )
    with settings(spark, MULTI_PARTITION_CONF):
        totals_df = with_running_total(df, "id", "id", "total")
        positions_df = with_row_position(df, ["id"], within=["kind"])
        assert "SinglePartition" not in get_executed_plan(
            totals_df
        ) + get_executed_plan(positions_df)
    assert values(totals_df, "id", "total") == [
        (n, n * (n + 1) // 2) for n in range(1000)
    ]
    assert values(positions_df.filter("kind IS NULL").drop("kind")) == [
        (4 * n + 3, n, 250) for n in range(250)
    ]
    assert [
        position
        for _, position in values(positions_df.filter("kind = 'big'"), "id", "position")
    ] == list(range(750))


def test_shrinkage_ranks_small_high_rate_cell_below_large_cell(spark):
    counts = {"TG1": (300, 1000), "TG2": (2, 4), "TG3": (200, 1000), "TG4": (200, 1000)}
    cells = [
        make_curve_rows([0, successes], clients, arm)
        for arm, (successes, clients) in counts.items()
    ]
    cells[0] = make_curve_rows([0, 300, 900], 1000, "TG1")
    single_cell = make_curve_rows([1], 2, mne="BBB")
    zero_rate_cells = [
        make_curve_rows([0], 5, arm, mne="CCC") for arm in ("TG1", "TG2")
    ]
    ranked_df = inference.rank_cells(
        make_curves_df(spark, *cells, single_cell, *zero_rate_cells)
    )

    pooled_rate = 702 / 3004
    within_var = pooled_rate * (1 - pooled_rate)
    between_var = (
        sum(n * (s / n - pooled_rate) ** 2 for s, n in counts.values()) - 3 * within_var
    ) / (3004 - 3_000_016 / 3004)
    shrunk_rates = [
        100
        * (
            pooled_rate
            + between_var / (between_var + within_var / n) * (s / n - pooled_rate)
        )
        for s, n in counts.values()
    ]
    assert values(
        ranked_df,
        "mne",
        "tst_grp_cd",
        "day",
        "shrunk_rate",
        "cell_rank",
        "wins",
        "losses",
    ) == [
        ("AAA", "TG1", 1, pytest.approx(shrunk_rates[0]), 1, 2, 0),
        ("AAA", "TG2", 1, pytest.approx(shrunk_rates[1]), 2, 0, 0),
        ("AAA", "TG3", 1, pytest.approx(shrunk_rates[2]), 3, 0, 1),
        ("AAA", "TG4", 1, pytest.approx(shrunk_rates[3]), 3, 0, 1),
        ("BBB", "TG4", 0, 50, 1, 0, 0),
        ("CCC", "TG1", 0, 0, 1, 0, 0),
        ("CCC", "TG2", 0, 0, 1, 0, 0),
    ]


def test_fdr_correction_includes_comparisons_from_other_cohorts(spark):
    # This difference has a p-value of 0.01, which is significant alone but not as one of eleven tests.
    borderline_cells = [
        make_curve_rows([successes], 1000, arm)
        for arm, successes in (("TG1", 248), ("TG2", 200))
    ]
    equal_rate_cells = [
        make_curve_rows([5], 50, f"TG{arm}", mne="BBB") for arm in range(5)
    ]
    assert (
        sum(
            values(
                inference.rank_cells(make_curves_df(spark, *borderline_cells)), "wins"
            )
        )
        == 1
    )
    assert (
        sum(
            values(
                inference.rank_cells(
                    make_curves_df(spark, *borderline_cells, *equal_rate_cells)
                ),
                "wins",
            )
        )
        == 0
    )
