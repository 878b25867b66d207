"""Tests for arm roles, curve pooling, lift and campaign overlap, using hand-computed expected values."""

import pytest
from pyspark.sql.functions import col, when

from cohortlift.operators import lift, pooling
from cohortlift.operators.reports import compare_curves
from cohortlift.plans.lift.queries import lift_report
from cohortlift.plans.population.queries import (
    arm_roles,
    campaign_overlap,
    population_facts_extract,
)
from tests.builders import (
    DEPLOYMENT_ID,
    card,
    make_curve_rows,
    make_curves_df,
    decision,
    make_df,
    values,
)


@pytest.fixture
def curves(spark):
    curves_df = make_curves_df(
        spark,
        make_curve_rows([1, 2], 10, "TG1", "R1"),
        make_curve_rows([0, 1, 3], 10, "TG4", "R1"),
        make_curve_rows([0, 1], 20, "TG7", "R1"),
        make_curve_rows([6], 30, "TG4", "R2"),
    )
    return curves_df.withColumn(
        "grp_role", when(col("tst_grp_cd") == "TG7", "control").otherwise("treatment")
    )


def test_control_is_labelled_arm_if_present_and_defaults_to_last_arm(spark, sources):
    deployments = ("2025182AAA", "2025182BBB")
    assignments = [
        decision(1, tactic_id=deployment, tst_grp_cd=arm)
        for deployment in deployments
        for arm in ("TG1", "TG7")
    ]
    control_fields = {"grp_field": "TST_GRP_CD", "grp_role": "control"}
    labels = [
        {"mne": "AAA", "grp_cd": "TG1", **control_fields},
        {"mne": "BBB", "grp_cd": "TG0", **control_fields},
    ]
    roles = arm_roles(
        spark, sources(assignments=assignments, group_labels=labels)
    ).filter("grp_role = 'control'")
    assert values(roles, "mne", "tst_grp_cd", "role_source") == [
        ("AAA", "TG1", "label"),
        ("BBB", "TG7", "default"),
    ]


def test_pooling_drops_ended_cells_unless_keep_ended_is_set(curves):
    arm_curves = pooling.filter_curves(
        curves, tst_grp_cd="TG4", rpt_grp_cd=["R1", "R2"], cohort=None
    )
    columns = ("day", "client_cnt", "success_cnt")
    assert values(pooling.pool_curves(arm_curves, []), *columns) == [
        (0, 40, 6),
        (1, 10, 1),
        (2, 10, 3),
    ]
    assert values(pooling.pool_curves(arm_curves, [], keep_ended=True), *columns) == [
        (0, 40, 6),
        (1, 40, 7),
        (2, 40, 9),
    ]


def test_lift_curve_forward_fills_cells_that_end_early(curves):
    actual = values(lift.lift_curve(curves), "day", *lift.TEST_CONTROL_COUNT_COLUMNS)
    assert actual == [(0, 50, 7, 20, 0), (1, 50, 9, 20, 1), (2, 50, 11, 20, 1)]
    assert (
        values(lift.compute_final_lift(curves), "day", *lift.TEST_CONTROL_COUNT_COLUMNS)
        == actual[-1:]
    )


def test_lift_by_arm_spans_the_longer_of_arm_and_control_curves(curves):
    actual = values(
        lift.lift_by_arm(curves), "tst_grp_cd", "rpt_grp_cd", "day", "abs_lift"
    )
    assert actual == [
        ("TG1", "R1", 0, 10.0),
        ("TG1", "R1", 1, 15.0),
        ("TG4", "R1", 0, 0.0),
        ("TG4", "R1", 1, 5.0),
        ("TG4", "R1", 2, 25.0),
        ("TG4", "R2", 0, None),
    ]


def test_pairwise_contrast_compares_each_pair_once_on_last_common_day(curves):
    actual = values(
        lift.pairwise_contrast(curves),
        "within_cd",
        "group_a",
        "group_b",
        "day",
        "rate_diff",
    )
    assert actual == [
        ("R1", "TG1", "TG4", 1, 10.0),
        ("R1", "TG1", "TG7", 1, 15.0),
        ("R1", "TG4", "TG7", 1, 5.0),
        ("TG4", "R1", "R2", 0, -20.0),
    ]


@pytest.mark.parametrize(
    ("count", "kept"), [(1, ["2026-01"]), (None, ["2025-03", "2025-07", "2026-01"])]
)
def test_filter_recent_cohorts(spark, count, kept):
    curves_df = make_curves_df(
        spark,
        *(
            make_curve_rows([0], 1, cohort=cohort)
            for cohort in ("2025-03", "2026-01", "2025-07")
        ),
    )
    assert values(pooling.filter_recent_cohorts(curves_df, count), "cohort") == kept


def test_compare_curves_returns_only_differences(spark):
    old_df = make_curves_df(
        spark,
        make_curve_rows([1], 10, "TG1"),
        make_curve_rows([1], 10, "TG2"),
        make_curve_rows([1], 10, "TG3"),
    )
    new_df = make_curves_df(
        spark,
        make_curve_rows([1], 10, "TG1"),
        make_curve_rows([2], 10, "TG2"),
        make_curve_rows([1], 10, "TG4"),
    )
    actual = values(
        compare_curves(old_df, new_df),
        "tst_grp_cd",
        "difference",
        "old_success_cnt",
        "new_success_cnt",
    )
    assert actual == [
        ("TG2", "CHANGED", 1, 2),
        ("TG3", "REMOVED", 1, None),
        ("TG4", "ADDED", None, 1),
    ]
    assert compare_curves(old_df, old_df).isEmpty()


def test_lift_report_uses_given_test_arm_and_writes_output_tables(
    spark, sources, tmp_path
):
    assignments = [
        decision(1, tst_grp_cd="B"),
        decision(2, tst_grp_cd="A"),
        decision(3, tst_grp_cd=None),
    ]
    daily_lift = lift_report(
        spark,
        sources(assignments=assignments, cards=[card(1, 1)]),
        test_arm="B",
        output_dir=str(tmp_path),
    )
    assert values(daily_lift, "abs_lift") == [0.0, 100.0, 100.0, 100.0]
    assert values(
        spark.read.parquet(f"{tmp_path}/lift_summary"),
        "day",
        *lift.TEST_CONTROL_COUNT_COLUMNS,
    ) == [(3, 1, 1, 2, 0)]
    assert values(
        spark.read.parquet(f"{tmp_path}/engagement_summary"), "total_clients"
    ) == [3]


def test_window_in_gap_between_two_windows_does_not_overlap(spark, sources):
    other_campaign = {"tactic_id": "2025182BBB"}
    disjoint = [
        decision(1, 0, 2),
        decision(1, 6, 8),
        decision(1, 3, 5, **other_campaign),
    ]
    nested = [
        decision(2, 0, 9),
        decision(2, 1, 2),
        decision(2, 4, 5),
        decision(2, 9, 12, **other_campaign),
    ]
    actual = values(
        campaign_overlap(spark, sources(assignments=disjoint + nested)),
        "mne",
        "shared_clients",
        "shared_pct",
    )
    assert actual == [("AAA", 1, 50.0), ("BBB", 1, 50.0)]


def test_extract_joins_additional_facts_and_hashes_client_id(spark, sources):
    visits = [{"clnt_no": "1", "tactic_id": DEPLOYMENT_ID, "visits": 4}]
    facts = make_df(
        spark, {"clnt_no": "string", "tactic_id": "string", "visits": "int"}, visits
    )
    extract = population_facts_extract(
        spark, sources(assignments=[decision(1), decision(None)]), more_facts=[facts]
    )
    assert values(extract, "clnt_no", "visits") == [
        (None, None),
        ("c4ca4238a0b923820dcc509a6f75849b", 4),
    ]


def test_compare_curves_is_null_safe_on_join_keys(spark):
    curves_df = make_curves_df(spark, make_curve_rows([0, 1], 2, segment=None))
    assert compare_curves(curves_df, curves_df).isEmpty()


def test_one_shared_day_overlaps_but_adjacent_windows_do_not_at_any_date_bucket_offset(
    spark, sources
):
    def make_decision_pair(client, first_end, second_start):
        return [
            decision(client, -70, first_end),
            decision(client, second_start, 900_000, tactic_id="2025182BBB"),
        ]

    overlapping = [
        row
        for end_day in range(70)
        for row in make_decision_pair(end_day, end_day, end_day)
    ]
    adjacent = [
        row
        for end_day in range(70)
        for row in make_decision_pair(100 + end_day, end_day, end_day + 1)
    ]
    overlap = campaign_overlap(spark, sources(assignments=overlapping + adjacent))
    assert values(overlap, "mne", "shared_clients", "shared_pct") == [
        ("AAA", 70, 50.0),
        ("BBB", 70, 50.0),
    ]
