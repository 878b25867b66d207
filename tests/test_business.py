"""Tests for business metrics and the experiment report, using hand-computed expected values."""

import json

from pyspark.sql.functions import col

from cohortlift.plans.business.queries import (
    REPORTED_METRICS,
    business_metric_library,
    experiment_report,
)
from cohortlift.plans.reports.queries import campaign_scorecard
from tests.builders import (
    campaign,
    card,
    day,
    decision,
    event,
    offer,
    purchase,
    recipient,
    values,
)
from tests.comparison import assert_tables_equal
from tests.test_jobs import read_csv_records


def closed(client, card_id, capture_day, **overrides):
    return card(
        client,
        -90,
        card_id=card_id,
        sts_cd="02",
        captr_dt=day(capture_day),
        **overrides
    )


def test_business_metrics_average_over_assignments_with_non_null_values(spark, sources):
    data = sources(
        assignments=[
            decision(1),
            decision(1),
            decision(2),
            decision(3),
            decision(None),
        ],
        client_profiles=[
            {"clnt_no": 1, "product_cnt": 1, "annual_profit": -10},
            {"clnt_no": 2, "product_cnt": 4},
        ],
        client_relationships=[
            {"clnt_no": 1, "avg_balance": 30, "end_dt": day(5)},
            {"clnt_no": 3, "avg_balance": -10},
        ],
        card_captures=[
            card(1, -90, card_id=1),
            closed(1, 1, 5),
            *(card(2, 1, card_id=card_id) for card_id in (2, 2, 3, 4)),
        ],
        feedback_master=[recipient(1), recipient(1, "2025190BBB"), recipient(2)],
        feedback_events=[event(1, 2, 0), event(1, 1, 9, "2025190BBB"), event(2, 1, 0)],
    )
    (row,) = business_metric_library(spark, data).drop("mne", "run_date").collect()
    assert row.asDict() == {
        "client_cnt": 4,
        "attrition_rate": 50.0,
        "card_attrition_rate": 50.0,
        "new_products": 1.0,
        "products_held": 2.5,
        "multi_product_rate": 50.0,
        "engagement_score": 25.0,
        "engaged_rate": 50.0,
        "avg_balance": 10.0,
        "annual_profit": -10.0,
        "loss_making_rate": 100.0,
    }


def test_card_attrition_requires_all_cards_to_be_closed(spark, sources):
    one_still_open = [card(1, -90, card_id=1), closed(1, 2, 5)]
    all_closed = [
        card(2, -90, card_id=3),
        closed(2, 3, 5, clnt_no=None),
        closed(2, 4, -20),
    ]
    data = sources(
        assignments=list(map(decision, (1, 2, 3, 4))),
        card_captures=[*one_still_open, *all_closed, closed(3, 5, -1)],
    )
    actual = values(
        business_metric_library(spark, data, by=["clnt_no"]),
        "clnt_no",
        "card_attrition_rate",
    )
    assert actual == [("1", 0.0), ("2", 100.0), ("3", 0.0), ("4", None)]


def test_business_metrics_allow_missing_profile_and_ignore_data_after_run_date(
    spark, sources
):
    data = sources(
        assignments=[decision(1)],
        client_relationships=[{"clnt_no": 1, "end_dt": day(11)}],
        card_captures=[
            card(1, 1, card_id=1),
            card(1, 1, card_id=1, sts_cd="02", captr_dt=day(20)),
        ],
        feedback_master=[recipient(1)],
        feedback_events=[event(1, 1, 10), event(1, 2, 11)],
    )
    metrics = business_metric_library(spark, data, run_date=day(10))
    assert values(
        metrics,
        "new_products",
        "attrition_rate",
        "card_attrition_rate",
        "engagement_score",
    ) == [(1, 0, 0, 0)]


def test_report_has_one_row_per_experiment_plus_campaign_total(
    spark, sources, tmp_path
):
    def make_tagged_offer(client, day_offset, *experiments):
        return offer(
            client,
            day_offset,
            treatmt_adnl_dtl=json.dumps({"Experiments": experiments}),
        )

    data = sources(
        campaign_catalog=[
            campaign(secondary="card_usage") | {"tertiary_metric": "visits"}
        ],
        assignments=list(map(decision, (1, 2, 3, 4))),
        offer_snapshots=[
            make_tagged_offer(1, 0, "x", "y", "x"),
            make_tagged_offer(1, 1, "x"),
            make_tagged_offer(2, 0, "x"),
            make_tagged_offer(9, 0, "z"),
        ],
        cards=[card(1, 1)],
        card_txns=[purchase(2, 1), purchase(3, 3)],
        client_profiles=[
            {"clnt_no": client, "product_cnt": client} for client in (1, 2, 3, 4)
        ],
        feedback_master=[recipient(1), recipient(3)],
        feedback_events=[event(1, 1, 0), event(1, 4, 1), event(3, 1, 0)],
    )
    report = experiment_report(spark, data, output_dir=str(tmp_path))
    rate_columns = (
        "primary_rate",
        "secondary_rate",
        "tertiary_rate",
        "multi_product_rate",
        "email_unsub_rate",
    )
    assert values(report, "experiment", "client_cnt", *rate_columns) == [
        (None, 4, 25.0, 50.0, None, 75.0, 50.0),
        ("x", 2, 50.0, 50.0, None, 50.0, 100.0),
        ("y", 1, 100.0, 0.0, None, 0.0, 100.0),
    ]
    assert sorted(
        row["EXPERIMENT"] for row in read_csv_records(tmp_path / "experiment_extract")
    ) == ["", "x", "y"]
    campaign_total = report.filter(col("experiment").isNull())
    scorecard = campaign_scorecard(spark, data)
    assert_tables_equal(campaign_total.select(*scorecard.columns), scorecard)
    assert_tables_equal(
        campaign_total.select(*REPORTED_METRICS),
        business_metric_library(spark, data).select(*REPORTED_METRICS),
    )
