"""Test eligibility, journeys, funnels and rewards against hand-calculated results."""

from decimal import Decimal

import pytest

from cohortlift.plans.engagement.queries import fulfillment_extract
from cohortlift.plans.journeys import queries
from cohortlift.plans.outcomes.queries import product_lifecycle_funnel
from cohortlift.plans.reports.queries import journey_paths
from tests.builders import (
    DEPLOYMENT_ID,
    campaign,
    card,
    day,
    decision,
    event,
    offer,
    purchase,
    recipient,
    make_reward,
    values,
    make_wallet_request,
)
from tests.test_jobs import read_csv_records


def test_eligibility_uses_outcomes_strictly_before_start_from_all_load_years(
    spark, sources
):
    data_dir = sources(
        campaign_catalog=[campaign(primary="card_activation")],
        assignments=list(map(decision, (1, 2, 3, 4, None))),
        cards=[
            card(1, -400, actv_dt=day(-399)),
            card(2, -1, actv_dt=day(0)),
            card(3, 0, actv_dt=day(1)),
        ],
    )
    assert values(
        queries.targeting_eligibility(spark, data_dir),
        "eligibility",
        "client_cnt",
        "share",
        "rate",
    ) == [
        ("ALREADY_MET", 1, 20.0, 0.0),
        ("ELIGIBLE", 1, 20.0, 100.0),
        ("NOT_READY", 2, 40.0, 50.0),
        ("UNKNOWN", 1, 20.0, 0.0),
    ]


def test_journey_spans_deployments_and_orders_by_date_then_touchpoint_type(
    spark, sources
):
    data_dir = sources(
        assignments=[
            decision(1),
            decision(1, treatmt_mn="again"),
            decision(1, tactic_id="2025182BBB"),
            decision(None),
        ],
        feedback_master=[recipient(1), recipient(1), recipient(2, address=1)],
        feedback_events=[
            event(1, 2, 0),
            event(1, 2, 0),
            event(1, 1, 0),
            event(1, 2, 9),
            event(1, 3, None),
            event(1, 7, 1),
        ],
        offer_snapshots=[
            offer(1, 2, offr_sts_cd=3),
            offer(1, 3, offr_sts_cd=3),
            offer(1, 1, offr_sts_cd=2),
        ],
        cards=[card(1, 2)],
        fulfillments=[make_reward(1, -4), make_reward(1, 5, tactic_id="2025190AAA")],
    )
    journey = values(
        queries.client_journey_build(spark, data_dir),
        "clnt_no",
        "step",
        "mne",
        "touchpoint",
        "days_since_prev",
    )
    assert journey == [
        ("1", 1, "AAA", "FULFILLED", None),
        ("1", 2, "AAA", "DECIDED", 4),
        ("1", 3, "BBB", "DECIDED", 0),
        ("1", 4, "AAA", "EMAIL_SENT", 0),
        ("1", 5, "AAA", "EMAIL_OPEN", 0),
        ("1", 6, "AAA", "ACCEPTED", 2),
        ("1", 7, "AAA", "CONVERTED", 0),
        ("1", 8, "AAA", "EMAIL_OPEN", 7),
    ]


def test_fulfillment_codes_apply_only_to_their_own_campaign(spark, sources):
    other_tactic_id = "2025182BBB"
    data_dir = sources(
        campaign_catalog=[campaign("AAA"), campaign("BBB")],
        assignments=[
            decision(client, tactic_id=tactic_id)
            for client in (1, 2)
            for tactic_id in (DEPLOYMENT_ID, other_tactic_id)
        ],
        offer_snapshots=[
            offer(1, offset, offr_sts_cd=offset, tactic_id=tactic_id)
            for offset in (2, 3, 4)
            for tactic_id in (DEPLOYMENT_ID, other_tactic_id)
        ],
        feedback_master=[recipient(2), recipient(2, other_tactic_id)],
        feedback_events=[event(2, 1, 0), event(2, 1, None, other_tactic_id)],
    )
    codes = {"AAA": queries.FulfillmentCodes("offr_sts_cd", (3, 4))}
    flagged_df = queries.fulfillment_by_campaign_code(spark, data_dir, codes)
    assert values(
        flagged_df, "mne", "clnt_no", "fulfillment_flag", "fulfillment_dt"
    ) == [
        ("AAA", "1", 1, day(3)),
        ("AAA", "2", 0, None),
        ("BBB", "1", 0, None),
        ("BBB", "2", 1, None),
    ]
    with pytest.raises(ValueError, match="colour is a column of neither"):
        queries.fulfillment_by_campaign_code(
            spark, data_dir, {"AAA": queries.FulfillmentCodes("colour", (1,))}
        )


def test_payments_are_deduplicated_and_reconciled_with_treated_conversions(
    spark, sources, tmp_path
):
    data_dir = sources(
        assignments=[
            *map(decision, (1, 2, 3, 6)),
            decision(1, treatmt_mn="again"),
            decision(4, tst_grp_cd="TG7"),
        ],
        cards=[card(1, 1), card(2, 2), card(4, 0)],
        fulfillments=[
            *(make_reward(client, 6) for client in (1, 1, 2, 3, 4, 5, None)),
            make_reward(2, 1, "-10"),
        ],
    )
    reconciled_df = queries.reward_reconciliation(
        spark, data_dir, output_dir=str(tmp_path)
    )
    assert values(
        reconciled_df, "clnt_no", "status", "lag_days", "payment_cnt", "net_amt"
    ) == [
        ("1", "PAID", 5, 1, 10),
        ("2", "UNPAID", -1, 2, 0),
        ("3", "NOT_CONVERTED", None, 1, 10),
        ("4", "NOT_TREATED", None, 1, 10),
        ("5", "NOT_TARGETED", None, 1, 10),
    ]
    (summary,) = read_csv_records(tmp_path / "reports" / "reward_status")
    assert (summary["PAID"], summary["NOT_TARGETED"], summary["MEDIAN_LAG_DAYS"]) == (
        "1",
        "1",
        "2.0",
    )


def test_fulfillment_extract_deduplicates_payments_and_filters_by_tactic_id(
    spark, sources
):
    excluded_rewards = [
        make_reward(1, 0, tactic_id=tactic_id)
        for tactic_id in ("2024182AAA", "2025182AAA ", "2025182aaa", "2025182BBB", None)
    ]
    data_dir = sources(
        fulfillments=[
            make_reward(1, 0),
            make_reward(1, 0),
            make_reward(None, None, "-5", tactic_id="2026AAA"),
            *excluded_rewards,
        ]
    )
    assert values(fulfillment_extract(spark, data_dir)) == [
        ("AAA", DEPLOYMENT_ID, "1", 1, day(0), Decimal(10)),
        ("AAA", "2026AAA", None, 1, None, Decimal(-5)),
    ]


def test_paths_order_steps_by_date_and_count_only_email_assignments(spark, sources):
    data_dir = sources(
        assignments=[*map(decision, (1, 2, 3, 4)), decision(5, tactic_cell_cd="MB")],
        cards=[card(1, 1), card(2, 0)],
        feedback_master=[recipient(1), recipient(2)],
        feedback_events=[event(1, 1, 0), event(1, 2, 9), event(2, 1, 0)],
        fulfillments=[make_reward(1, 4), make_reward(1, 20)],
    )
    assert values(journey_paths(spark, data_dir), "journey", "client_cnt", "share") == [
        ("DECIDED", 2, 50.0),
        ("DECIDED>SENT>CONVERTED", 1, 25.0),
        ("DECIDED>SENT>CONVERTED>FULFILLED>OPENED", 1, 25.0),
    ]


def test_funnel_requires_every_stage_and_ignores_out_of_order_outcomes(spark, sources):
    data_dir = sources(
        cards=[
            card(1, 0, actv_dt=day(2)),
            card(2, 0, actv_dt=day(6)),
            card(3, 5, actv_dt=day(4)),
            card(4, 0),
        ],
        card_txns=[purchase(1, 1), purchase(1, 9), purchase(3, 9)],
        auth_log=[make_wallet_request(2, 20)],
    )
    actual = values(
        product_lifecycle_funnel(spark, data_dir),
        "stage",
        "client_cnt",
        "rate",
        "median_days",
    )
    assert actual == [
        (1, 4, 100.0, None),
        (2, 2, 50.0, 2),
        (3, 1, 25.0, 7),
        (4, 0, 0.0, None),
    ]
