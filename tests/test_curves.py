"""Tests for conversion and engagement curves, using hand-computed expected values."""

from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from cohortlift import Study
from cohortlift.operators.curves import build_curves_from_counts
from cohortlift.operators.engagement import EngagementCurve, with_engagement
from cohortlift.plans.curves import queries
from tests.builders import (
    campaign,
    card,
    day,
    decision,
    event,
    make_df,
    recipient,
    values,
)

SENT, OPENED, CLICKED = 1, 2, 3


def get_cumulative_successes(curves, metric="PRIMARY"):
    """Return the client count and daily cumulative successes for a metric that has exactly one curve."""
    rows = values(
        curves.filter(col("metric") == metric), "day", "client_cnt", "success_cnt"
    )
    assert [day_offset for day_offset, _, _ in rows] == list(range(len(rows)))
    (client_count,) = {client_count for _, client_count, _ in rows}
    return client_count, [successes for _, _, successes in rows]


def test_curve_is_truncated_at_lower_median_window_but_breakdown_is_not(spark, sources):
    data = sources(
        assignments=[decision(1), decision(2), decision(3, end=5), decision(4, end=5)],
        cards=[card(1, 0), card(1, 2), card(2, 3), card(4, 5)],
    )
    assert get_cumulative_successes(queries.conversion_curve_primary(spark, data)) == (
        4,
        [1, 1, 1, 2],
    )
    assert values(queries.channel_breakdown(spark, data), "success_cnt", "rate") == [
        (3, 75.0)
    ]


def test_curve_starts_at_day_zero_even_if_all_clients_convert_later(spark, sources):
    data = sources(
        assignments=[decision(1), decision(2)], cards=[card(1, 2), card(2, 2)]
    )
    assert get_cumulative_successes(queries.conversion_curve_primary(spark, data)) == (
        2,
        [0, 0, 2, 2],
    )


def test_curve_length_for_null_reversed_and_same_day_end_dates(spark, sources):
    window_ends = {"open": None, "reversed": -2, "one day": 0}
    data = sources(
        assignments=[
            decision(1, end=end, rpt_grp_cd=name) for name, end in window_ends.items()
        ]
    )
    curve_lengths = (
        queries.conversion_curve_primary(spark, data).groupBy("rpt_grp_cd").count()
    )
    assert values(curve_lengths) == [("one day", 1), ("open", 91)]


def test_null_codes_are_excluded_from_curves_but_kept_in_breakdown(spark, sources):
    assignments = [
        decision(1, tst_grp_cd=None, tactic_cell_cd=None),
        decision(2, tst_grp_cd=" ", tactic_cell_cd=" "),
    ]
    data = sources(assignments=assignments)
    assert set(values(queries.conversion_curve_primary(spark, data), "tst_grp_cd")) == {
        ""
    }
    assert values(queries.channel_breakdown(spark, data), "tst_grp_cd", "channel") == [
        (None, "UNKNOWN"),
        ("", ""),
    ]


def test_rates_use_exact_half_even_rounding(spark):
    sizes = (3, 7, 128, 640, 3200, 16000, 80000, 2_000_000, 999_999_937)
    cells = {
        f"{successes}/{size}": (successes, size)
        for size in sizes
        for successes in range(1, min(size, 200))
    }
    counts = [
        {"cell": cell, "window_days": 0, "event_day": event_day, "members": members}
        for cell, (successes, size) in cells.items()
        for event_day, members in ((0, successes), (None, size - successes))
    ]
    counts_df = make_df(
        spark,
        {
            "cell": "string",
            "window_days": "int",
            "event_day": "int",
            "members": "bigint",
        },
        counts,
    )
    expected = {
        cell: float(round(Fraction(100 * successes, size), 4))
        for cell, (successes, size) in cells.items()
    }
    assert (
        dict(values(build_curves_from_counts(counts_df, ["cell"]), "cell", "rate"))
        == expected
    )


def test_fixed_window_curves_ignore_end_date(spark, sources):
    data = sources(
        assignments=[decision(1, end=-5), decision(2, end=None)],
        cards=[card(1, 1), card(2, 2)],
    )
    actual = values(
        queries.curves_fixed_window(spark, data, periods=(1, 2)),
        "window_days",
        "day",
        "success_cnt",
    )
    assert actual == [(1, 0, 0), (1, 1, 1), (2, 0, 0), (2, 1, 1), (2, 2, 2)]


def test_matured_curve_censors_recent_assignments(spark, sources):
    recent_assignments = [decision(client, start=2, end=5) for client in (3, 4)]
    data = sources(
        assignments=[decision(1), decision(2), *recent_assignments],
        cards=[card(1, 2), card(3, 4)],
    )
    actual = values(
        queries.matured_conversion_curves(spark, data, run_date=day(3)),
        "day",
        "at_risk",
        "rate",
    )
    assert actual == [(0, 4, 0.0), (1, 4, 0.0), (2, 2, 50.0), (3, 1, 50.0)]


def test_matured_curve_of_closed_cohort_matches_unadjusted_curve_with_binomial_std_error(
    spark, sources
):
    data = sources(
        assignments=list(map(decision, range(4))), cards=[card(1, 0), card(2, 2)]
    )
    matured = values(
        queries.matured_conversion_curves(spark, data), "day", "rate", "std_error"
    )
    unadjusted = values(queries.conversion_curve_primary(spark, data), "day", "rate")
    assert [
        (day_offset, pytest.approx(rate)) for day_offset, rate, _ in matured
    ] == unadjusted
    assert matured[-1] == pytest.approx((3, 50.0, 25.0))


def test_outlier_window_does_not_extend_matured_curve(spark, sources):
    data = sources(
        assignments=[*map(decision, range(3)), decision(3, end=365)],
        cards=[card(1, 1), card(3, 200)],
    )
    actual = values(queries.matured_conversion_curves(spark, data), "day", "rate")
    assert actual == [(0, 0.0), (1, 25.0), (2, 25.0), (3, 25.0)]


def test_matured_rate_is_null_after_all_unconverted_clients_are_censored(
    spark, sources
):
    data = sources(
        assignments=[decision(1), decision(2, tst_grp_cd="TG7")], cards=[card(2, 0)]
    )
    actual = values(
        queries.matured_conversion_curves(spark, data, run_date=day(1)),
        "tst_grp_cd",
        "day",
        "rate",
    )
    assert [rate for _, _, rate in actual] == [
        0.0,
        0.0,
        None,
        None,
        100.0,
        100.0,
        100.0,
        100.0,
    ]


def test_deployments_in_same_month_get_separate_curves(spark, sources):
    later_deployment = [
        decision(client, 8, 9, tactic_id="2025190AAA", rpt_grp_cd=str(client))
        for client in (1, 2)
    ]
    data = sources(
        assignments=[decision(1, end=1), *later_deployment], cards=[card(1, 9)]
    )
    assert values(
        queries.curves_by_deployment(spark, data), "tactic_id", "day", "rate"
    ) == [
        ("2025182AAA", 0, 0.0),
        ("2025182AAA", 1, 0.0),
        ("2025190AAA", 0, 0.0),
        ("2025190AAA", 1, 50.0),
    ]


def test_every_metric_gets_a_curve_regardless_of_campaign_goals(spark, sources):
    data = sources(
        assignments=[decision(1, end=1), decision(2, end=1)],
        cards=[card(1, 0, actv_dt=day(1)), card(2, 1)],
    )
    actual = values(
        queries.curves_for_every_metric(spark, data), "metric_name", "day", "rate"
    )
    expected = {
        "card_acquisition": (50, 100),
        "card_activation": (0, 50),
        "card_usage": (0, 0),
        "wallet_provisioning": (0, 0),
    }
    assert actual == [
        (name, day_offset, rate)
        for name, rates in expected.items()
        for day_offset, rate in enumerate(rates)
    ]


def test_campaign_period_overrides_window_and_determines_cohort_status(spark, sources):
    data = sources(
        campaign_catalog=[campaign("AAA"), campaign("BBB")],
        assignments=[
            decision(1, end=0),
            decision(1, end=None),
            decision(1, end=1, tactic_id="2025182BBB"),
        ],
        cards=[card(1, 2)],
    )
    curves = queries.campaign_period_curves(spark, data, {"AAA": 2}, run_date=day(2))
    last_day_df = curves.filter(col("day") == col("window_days"))
    actual = values(
        last_day_df,
        "mne",
        "day",
        "client_cnt",
        "success_cnt",
        "period_days",
        "cohort_status",
    )
    assert actual == [("AAA", 2, 2, 2, 2, "ACTIVE"), ("BBB", 1, 1, 0, None, "CLOSED")]


def test_curves_by_segment_accepts_custom_attributes(spark, sources):
    data = sources(
        assignments=[decision(1), decision(2)],
        client_profiles=[{"clnt_no": 1, "product_cnt": 3}],
    )
    curves = queries.curves_by_segment(
        spark, data, attributes={"PRODUCTS": col("product_cnt")}
    )
    assert values(curves.filter("day = 0"), "attribute", "segment") == [
        ("PRODUCTS", "3"),
        ("PRODUCTS", "UNKNOWN"),
    ]


@pytest.fixture
def mailing(sources):
    return sources(
        assignments=[decision(client) for client in (1, 2, 3, 4)],
        feedback_master=[recipient(client) for client in (1, 2, 3)],
        feedback_events=[
            event(1, SENT, 0),
            event(1, OPENED, 1),
            event(1, OPENED, 3),
            event(2, SENT, -1),
            event(2, CLICKED, 2),
            event(3, OPENED, 1),
        ],
    )


def test_email_sent_before_window_counts_in_denominator_only(spark, mailing):
    assert get_cumulative_successes(
        queries.email_sent_curve(spark, mailing), "EMAIL_SENT"
    ) == (4, [1, 1, 1, 1])


def test_response_curves_count_emailed_clients_by_last_or_first_event(spark, mailing):
    responses = queries.email_response_curves(spark, mailing)
    assert get_cumulative_successes(responses, "EMAIL_OPEN") == (2, [0, 0, 0, 1])
    assert get_cumulative_successes(responses, "EMAIL_CLICK") == (2, [0, 0, 1, 1])
    assert get_cumulative_successes(
        queries.email_response_curves(spark, mailing, pick="first"), "EMAIL_OPEN"
    ) == (2, [0, 1, 1, 1])


def test_channel_curves_are_configurable(spark, mailing):
    curve_specs = [EngagementCurve("ANY_OPEN", "seen", channel="EM")]
    curves = queries.channel_engagement_curves(
        spark, mailing, codes={"seen": OPENED}, wanted=curve_specs
    )
    assert get_cumulative_successes(curves, "ANY_OPEN") == (4, [0, 1, 1, 2])


def test_with_engagement_accepts_unprefixed_columns(spark, mailing):
    study = Study.open(spark, mailing)
    engagement = study.email_engagement
    unprefixed_df = engagement.toDF(
        *(name.removeprefix("email_").upper() for name in engagement.columns)
    )
    actual = values(
        with_engagement(study.assignments, unprefixed_df),
        "clnt_no",
        "email_sent",
        "email_opened_dt",
    )
    assert actual == [
        ("1", 1, day(3)),
        ("2", 1, None),
        ("3", 0, day(1)),
        ("4", 0, None),
    ]


def test_feedback_joins_on_deployment_and_campaigns_without_feedback_have_no_curve(
    spark, sources
):
    data = sources(
        campaign_catalog=[campaign("AAA"), campaign("BBB")],
        assignments=[
            decision(1),
            decision(1, tactic_id="2025183AAA"),
            decision(1, tactic_id="2025182BBB"),
        ],
        feedback_master=[recipient(1), recipient(1), recipient(1, "2025183AAA")],
        feedback_events=[event(1, SENT, 1)],
    )
    assert get_cumulative_successes(
        queries.email_sent_curve(spark, data), "EMAIL_SENT"
    ) == (2, [0, 1, 1, 1])
