"""Tests for validity checks, lift views and trend reports on hand-computed cases. TG7, the last arm, is the control."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from cohortlift.operators.pooling import select_lift_view
from cohortlift.plans.dashboard.queries import dashboard_from_csv, dashboard_lift_views
from cohortlift.plans.lift import queries as lift
from cohortlift.plans.offers.queries import snapshot_diagnosis
from cohortlift.plans.quality import queries as quality
from cohortlift.plans.reports.queries import cohort_trend, monthly_calendar_view
from tests.builders import (
    card,
    day,
    decision,
    event,
    offer,
    recipient,
    make_reward,
    values,
)
from tests.comparison import assert_tables_equal


def control(client, start=0, end=3, **fields):
    return decision(client, start, end, tst_grp_cd="TG7", tactic_cell_cd="XX", **fields)


def test_holdout_contamination_counts_distinct_clients_within_same_deployment(
    spark, sources
):
    data_dir = sources(
        assignments=[
            *map(control, (1, 2, 3, 4)),
            decision(1),
            decision(4, tactic_id="2025190AAA"),
            decision(5),
        ],
        feedback_master=[recipient(1), recipient(2), recipient(4), recipient(5)],
        feedback_events=[
            event(1, 1, 0),
            event(2, 1, 0),
            event(4, 2, 0),
            event(5, 1, 0),
        ],
        fulfillments=[make_reward(3, 1), make_reward(3, 2), make_reward(5, 1)],
    )
    assert values(quality.holdout_contamination(spark, data_dir)) == [
        ("AAA", 4, 1, 2, 1, 3, 75.0)
    ]


def test_covariate_balance_uses_standardized_mean_difference(spark, sources):
    data_dir = sources(
        assignments=[*map(decision, (0, 1, 2, 9)), *map(control, (3, 4, 5))],
        client_profiles=[
            {"clnt_no": client, "product_cnt": count}
            for client, count in enumerate([2, 4, 6, 1, 3, 5])
        ],
    )
    balance_df = quality.covariate_balance(spark, data_dir).filter(
        col("covariate") == "products_held"
    )
    assert values(balance_df) == [("AAA", "products_held", 3, 4.0, 3, 3.0, 0.5, True)]


def test_allocation_check_scores_only_planned_arms(spark, sources):
    planned_pct = {"TG4": 40, "TG7": 10}
    data_dir = sources(
        assignments=[
            *map(decision, range(12)),
            *map(control, range(13)),
            control(0, 1),
            decision(1, tst_grp_cd="TG1"),
        ],
        group_labels=[
            {
                "mne": "AAA",
                "grp_field": "TST_GRP_CD",
                "grp_cd": arm,
                "planned_pct": planned_pct[arm],
            }
            for arm in planned_pct
        ],
    )
    actual = values(
        quality.arm_allocation_check(spark, data_dir),
        "client_cnt",
        "expected_cnt",
        "z_score",
        "off_plan",
    )
    assert actual == [(12, 20.0, -4.0, True), (13, 5.0, 4.0, True)]


def test_pre_period_lift_uses_newcombe_interval(spark, sources):
    # 9/10 vs. 3/10 is an example from Newcombe (1998), with a confidence interval of 0.1705 to 0.8090.
    pre_period_cards = [
        *(card(client, -1) for client in range(9)),
        *(card(client, -30) for client in (10, 11, 12)),
    ]
    data_dir = sources(
        assignments=[*map(decision, range(10)), *map(control, range(10, 20))],
        cards=[*pre_period_cards, card(9, 0), card(13, -31)],
    )
    (actual,) = values(
        lift.pre_period_lift(spark, data_dir),
        "abs_lift",
        "ci_lower",
        "ci_upper",
        "significant",
    )
    assert actual == (
        60.0,
        pytest.approx(17.05, abs=0.01),
        pytest.approx(80.90, abs=0.01),
        True,
    )


def test_pre_period_lift_is_not_significant_with_single_test_client(spark, sources):
    data_dir = sources(
        assignments=[decision(99), *map(control, range(40))],
        cards=[card(client, -5) for client in range(20)],
    )
    assert values(lift.pre_period_lift(spark, data_dir), "abs_lift", "significant") == [
        (-50.0, False)
    ]


def test_minimum_detectable_lift_uses_sample_sizes_and_pooled_rate(spark, sources):
    data_dir = sources(
        assignments=[*map(decision, range(8)), *map(control, range(8, 16))],
        cards=[card(client, 1) for client in range(2, 10)],
    )
    # SE = sqrt(0.25 * (1/8 + 1/8)), or 25 percentage points; the detectable lift is (1.95996 + 0.84162) * SE.
    actual = values(
        lift.minimum_detectable_lift(spark, data_dir), "pooled_rate", "detectable_lift"
    )
    assert actual == [(50.0, pytest.approx(70.04, abs=0.01))]


def test_tied_scores_share_tier_and_null_scores_get_separate_tier(spark, sources):
    low_score, high_score = (
        {"selt_affinity_mdl_scor": Decimal(score)} for score in ("0.1", "0.9")
    )
    data_dir = sources(
        assignments=[
            decision(1, **low_score),
            control(2, **low_score),
            control(3, **low_score),
            decision(4, **low_score),
            decision(4, **high_score),
            decision(5),
        ],
        cards=[card(1, 0), card(2, 0)],
    )
    actual = values(
        lift.lift_by_score_tier(spark, data_dir),
        "tier",
        "test_clients",
        "ctrl_clients",
        "abs_lift",
    )
    assert actual == [(0, 1, 0, None), (1, 1, 2, 50.0), (8, 1, 0, None)]


def test_incremental_conversions_use_only_strata_with_test_and_control(spark, sources):
    first_stratum = [*map(decision, (1, 2, 3)), control(4), control(5)]
    second_stratum = [decision(6, rpt_grp_cd="R2"), control(7, rpt_grp_cd="R2")]
    data_dir = sources(
        assignments=[*first_stratum, *second_stratum, decision(8, rpt_grp_cd="R3")],
        cards=[card(client, 1) for client in (1, 2, 3, 4, 6, 8)],
        fulfillments=[make_reward(1, 5, "30"), make_reward(8, 5, "-5")],
    )
    assert values(lift.incremental_conversions(spark, data_dir)) == [
        ("AAA", 4, 4, 1.5, 2.5, Decimal(25), 10.0)
    ]


def test_pooled_view_forward_fills_shorter_curves_and_channel_view_uses_all_controls(
    spark, sources
):
    # July's test curve ends on day 1, so client 3's success on day 2 is excluded from every view.
    july_cohort = [
        decision(1, end=1),
        decision(2, end=1, tactic_cell_cd="MB"),
        decision(3, end=5),
        control(4, end=1),
    ]
    data_dir = sources(
        assignments=[*july_cohort, decision(5, 31, 34), control(6, 31, 33)],
        cards=[card(1, 1), card(2, 0), card(3, 2), card(5, 34), card(6, 33)],
    )
    views_df = dashboard_lift_views(spark, data_dir)
    columns = (
        "day",
        "test_clients",
        "test_successes",
        "ctrl_clients",
        "ctrl_successes",
        "is_causal",
    )
    assert values(select_lift_view(views_df, "AAA"), *columns) == [
        (0, 4, 1, 2, 0, True),
        (1, 4, 2, 2, 0, True),
        (2, 4, 2, 2, 1, True),
        (3, 4, 3, 2, 1, True),
    ]
    mobile_df = select_lift_view(views_df, "AAA", segment="R1", channel="MB")
    assert values(mobile_df, *columns) == [
        (0, 1, 1, 2, 0, False),
        (1, 1, 1, 2, 0, False),
        (2, 1, 1, 2, 1, False),
    ]
    assert select_lift_view(views_df, "AAA", cohort="2025-08", channel="MB").isEmpty()
    by_cohort_df = views_df.filter(
        col("cohort").isNotNull() & col("rpt_grp_cd").isNull() & col("is_causal")
    )
    curves_df = lift.lift_curve(spark, data_dir)
    assert_tables_equal(by_cohort_df.select(*curves_df.columns), curves_df)


def test_final_day_of_pooled_slice_excludes_cells_that_ended_earlier(spark, sources):
    longer_assignments = [
        decision(client, end=5, rpt_grp_cd="047") for client in (2, 3, 4)
    ]
    data_dir = sources(
        assignments=[decision(1), *longer_assignments],
        cards=[card(1, 0), card(2, 5), card(3, 1)],
    )
    actual = values(
        dashboard_from_csv(spark, data_dir),
        "compare_by",
        "filter_value",
        "group_cd",
        "day",
        "client_cnt",
        "rate",
    )
    assert actual == [
        ("RPT_GRP_CD", None, "047", 5, 3, 66.67),
        ("RPT_GRP_CD", None, "R1", 3, 1, 100.0),
        ("RPT_GRP_CD", "TG4", "047", 5, 3, 66.67),
        ("RPT_GRP_CD", "TG4", "R1", 3, 1, 100.0),
        ("TST_GRP_CD", None, "TG4", 5, 3, 66.67),
        ("TST_GRP_CD", "047", "TG4", 5, 3, 66.67),
        ("TST_GRP_CD", "R1", "TG4", 3, 1, 100.0),
    ]


def test_cohort_trend_compares_with_previous_mature_cohort(spark, sources):
    data_dir = sources(
        assignments=[
            decision(1, end=30),
            decision(2, end=30),
            decision(3, 62, 90),
            decision(4, 63, 90),
        ],
        cards=[card(1, 14), card(2, 15), card(3, 62)],
    )
    actual = values(
        cohort_trend(spark, data_dir, run_date=day(76)),
        "cohort",
        "day",
        "client_cnt",
        "prev_cohort",
        "rate_change",
    )
    assert actual == [
        *(("2025-07", age, 2, None, None) for age in (14, 21, 28)),
        ("2025-09", 14, 1, "2025-07", 50.0),
    ]


def test_calendar_view_groups_successes_by_event_month_and_fills_gaps(spark, sources):
    data_dir = sources(
        assignments=[decision(1, end=90), decision(2)], cards=[card(1, 70)]
    )
    actual = values(
        monthly_calendar_view(spark, data_dir),
        "cal_month",
        "started_cnt",
        "success_cnt",
        "cum_started",
        "cum_rate",
    )
    assert actual == [
        ("2025-07", 2, 0, 2, 0.0),
        ("2025-08", 0, 0, 2, 0.0),
        ("2025-09", 0, 1, 2, 50.0),
    ]


@pytest.mark.parametrize(
    ("newer", "expected"),
    [
        ([None, 2, 2], (3, 2, 1, 1, 1, "SNAPSHOT")),
        ([2], (1, 2, 0, 1, 2, "APPEND")),
        ([1], (1, 2, 1, 0, 1, "UNDECIDED")),
    ],
)
def test_snapshot_diagnosis_compares_latest_two_snapshots(
    spark, sources, newer, expected
):
    data_dir = sources(
        offer_snapshots=[
            offer(2, 0),
            offer(1, 3),
            offer(None, 3),
            *(offer(client, 7) for client in newer),
        ]
    )
    assert values(snapshot_diagnosis(spark, data_dir)) == [(day(7), day(3), *expected)]
