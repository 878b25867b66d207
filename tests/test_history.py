"""Test point-in-time queries: the as-of join, offer states, card holdings and the experiment register."""

import json
import random
import re

from cohortlift.cli import main
from cohortlift.operators.history import as_of_join
from cohortlift.plans.offers.queries import offer_state_as_of
from cohortlift.plans.outcomes.queries import product_holding_change
from tests.builders import DEPLOYMENT_ID, card, day, decision, make_df, offer, values
from tests.comparison import assert_tables_equal, run_sql
from tests.test_scaling import get_executed_plan


def test_as_of_join_matches_brute_force_with_ties_gaps_and_nulls(spark):
    rng = random.Random(0)

    def choose_or_none(options):
        return rng.choice([None, *options])

    def get_latest_version(fact):
        matches = (
            v
            for v in versions
            if None not in (v["key"], v["since"], fact["on"])
            and v["key"] == fact["key"]
        )
        candidates = [
            (v["since"], v["value"]) for v in matches if v["since"] <= fact["on"]
        ]
        return max(
            candidates,
            key=lambda state: (state[0], state[1] is not None, state[1]),
            default=None,
        )

    change_days = range(0, 30, 3)
    versions = [
        {
            "key": choose_or_none(range(20)),
            "since": day(choose_or_none(change_days)),
            "value": choose_or_none(range(3)),
        }
        for _ in range(300)
    ]
    facts = [
        {
            "id": fact_id,
            "key": choose_or_none(range(24)),
            "on": day(choose_or_none(range(-3, 33))),
        }
        for fact_id in range(500)
    ]
    joined_df = as_of_join(
        make_df(spark, {"id": "int", "key": "int", "on": "date"}, facts),
        make_df(spark, {"key": "int", "since": "date", "value": "int"}, versions),
        ["key"],
        "since",
        {"state": "on"},
    )
    (join_node,) = re.findall(r"\w+Join .*", get_executed_plan(joined_df))
    assert not re.search("[<>]|NestedLoop", join_node)
    assert values(joined_df, "id", "state") == [
        (fact["id"], get_latest_version(fact)) for fact in facts
    ]


def test_offer_state_is_point_in_time_and_stale_when_missing_from_latest_snapshot(
    spark, sources
):
    updated_fields = {"updt_tmstmp": "2025-07-03 08:00:00"}
    offers = [
        offer(1, 0, offr_sts_cd=1),
        offer(1, 2, offr_sts_cd=4),
        offer(1, 2, offr_sts_cd=3, **updated_fields),
    ]
    offers += [
        offer(1, 9, offr_sts_cd=5),
        *[offer(2, 0, offr_sts_cd=2)] * 2,
        offer(3, 2, offr_sts_cd=1),
    ]
    data_dir = sources(
        assignments=[decision(1), decision(2, 1), decision(3, 1, None)],
        offer_snapshots=offers,
    )
    assert values(
        offer_state_as_of(spark, data_dir),
        "clnt_no",
        "moment",
        "snapshot_dt",
        "is_stale",
        "offr_sts_cd",
    ) == [
        ("1", "END", day(2), False, 3),
        ("1", "START", day(0), False, 1),
        ("2", "END", day(0), True, 2),
        ("2", "START", day(0), False, 2),
        ("3", "END", None, None, None),
        ("3", "START", None, None, None),
    ]


def test_replaced_card_counts_as_gain_and_loss_but_product_is_retained(spark, sources):
    def make_capture(
        client, card_id, capture_day, status="06", product=36, issue_day=-50
    ):
        return card(
            client,
            issue_day,
            card_id=card_id,
            captr_dt=day(capture_day),
            sts_cd=status,
            srvc_id=product,
        )

    replaced = [
        make_capture(1, 10, -50),
        make_capture(1, 10, 2, "09"),
        make_capture(1, 11, 8, issue_day=2),
        make_capture(1, 11, 3, None),
    ]
    closed = [
        make_capture(2, 20, -50, product=7),
        make_capture(2, 20, 0, "09", product=7),
    ]
    tied = [make_capture(2, 21, 1, "09"), make_capture(2, 21, 1, "08")]
    late = [make_capture(2, 22, 4, product=9, issue_day=4)]
    replaced[-1]["iss_dt"] = None
    assignments = [
        decision(1),
        decision(1, treatmt_mn="other"),
        decision(2, end=9, tst_grp_cd="TG9"),
        decision(3),
    ]
    data_dir = sources(
        assignments=[*assignments, decision(1, 5, 9)],
        card_captures=replaced * 2 + closed + tied + late,
    )
    assert [
        row[2:]
        for row in values(product_holding_change(spark, data_dir, run_date=day(3)))
    ] == [
        ("control", 1, 2, 0, 1, 2, 0, 1),
        ("treatment", 3, 2, 2, 2, 2, 0, 0),
    ]


def test_holding_change_matches_reference_sql_for_random_status_changes(spark, sources):
    choice = random.Random(1).choice
    captures = [
        card(
            choice(range(9)),
            choice([None, *range(20)]),
            card_id=choice(range(4)),
            srvc_id=choice([1, 2, None]),
        )
        | {
            "captr_dt": day(choice(range(20))),
            "sts_cd": choice(["06", "08", "09", "6", "09", None]),
        }
        for _ in range(400)
    ]
    days = range(25)
    assignments = [
        decision(choice(range(10)), choice(days), choice(days), tst_grp_cd=choice("AB"))
        for _ in range(150)
    ]
    data_dir = sources(assignments=assignments, card_captures=captures)
    assert_tables_equal(
        product_holding_change(spark, data_dir),
        run_sql("FROM $product_holding_change", data_dir),
    )


def test_register_writes_experiment_rows_campaign_rollups_and_members(
    spark, sources, tmp_path
):
    def make_tagged_offer(client, snapshot_day, **tags):
        return offer(
            client,
            snapshot_day,
            treatmt_adnl_dtl=json.dumps({"Experiments": ["copy"], "copy": tags}),
        )

    # Client 1 is tagged "split" in three snapshots but counts only once, so "holdout" (two clients) is the mode.
    offers = [
        make_tagged_offer(1, snapshot_day, method="split", type="b")
        for snapshot_day in range(3)
    ]
    offers += [
        make_tagged_offer(2, 0, method="holdout", type="a"),
        make_tagged_offer(3, 0, method="holdout"),
        make_tagged_offer(9, 0, impact="high"),
    ]
    assignments = [
        decision(1),
        decision(2, tst_grp_cd=None),
        decision(3, tst_grp_cd=None),
        decision(None, 0, 30),
    ]
    data_dir = sources(
        assignments=[*assignments, decision(4, 11, None, tactic_id="2025193NEW")],
        offer_snapshots=offers,
    )
    main(
        [
            "register",
            "--data",
            data_dir,
            "--output",
            str(tmp_path),
            "--run-date",
            str(day(10)),
        ]
    )
    assert values(spark.read.parquet(f"{tmp_path}/experiment_register")) == [
        ("AAA", None, "IN_MARKET", day(0), day(30), 1, 3, 2, None, None, None),
        ("AAA", "copy", "PAST", day(0), day(3), 1, 3, 2, "a", None, "holdout"),
        ("NEW", None, "PLANNED", day(11), None, 1, 1, 1, None, None, None),
    ]
    members_df = spark.read.parquet(f"{tmp_path}/experiment_members").filter(
        "experiment = 'copy'"
    )
    assert values(members_df, "clnt_no", "tactic_id") == [
        (client, DEPLOYMENT_ID) for client in "123"
    ]
