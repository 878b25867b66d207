"""Tests for declarative metric definitions and attribution of outcomes to treatment windows."""

from dataclasses import replace
from datetime import date, datetime, time
from decimal import Decimal

import pytest

from cohortlift import Metric, Rule, Study, Tables
from cohortlift.metric_library import (
    CARD_ACQUISITION,
    STANDARD_METRICS,
    WALLET_PROVISIONING,
)
from cohortlift.operators.campaigns import PRIMARY
from cohortlift.operators.metrics import extract_metric_outcomes
from cohortlift.plans.lift.queries import spend_lift
from cohortlift.plans.outcomes import queries
from cohortlift.validation import StageError
from tests.builders import (
    campaign,
    card,
    day,
    decision,
    make_df,
    purchase,
    values,
    make_wallet_request,
)

SUCCESS_COLUMNS = ("clnt_no", "success_flag", "days_to_first_success", "success_count")


def test_window_bounds_are_inclusive_and_repeat_outcomes_are_counted(spark, sources):
    data = sources(
        assignments=[decision(1), decision(2), decision(3, end=5), decision(4, end=5)],
        cards=[
            card(1, 0),
            card(1, 2),
            card(1, 2),
            card(2, 3),
            card(3, -1),
            card(3, 6),
            card(4, -9),
            card(4, 5),
        ],
    )
    actual = values(queries.first_success(spark, data), *SUCCESS_COLUMNS)
    assert actual == [("1", 1, 0, 3), ("2", 1, 3, 1), ("3", 0, None, 0), ("4", 1, 5, 1)]


def test_nulls_and_reversed_windows_match_nothing(spark, sources):
    data = sources(
        assignments=[
            decision(None),
            decision(1, start=None),
            decision(2, end=None),
            decision(3, start=2, end=0),
        ],
        cards=[card(0, 1, clnt_no=None), card(1, 1), card(2, 1), card(3, 1)],
    )
    assert (
        values(queries.first_success(spark, data), *SUCCESS_COLUMNS[1:])
        == [(0, None, 0)] * 4
    )
    assert (
        values(queries.join_outcomes_in_window(spark, data), "success_dt") == [None] * 4
    )


def test_window_supports_max_end_date(spark, sources):
    data = sources(
        assignments=[decision(0, treatmt_end_dt=date.max)], cards=[card(0, 400)]
    )
    assert values(queries.first_success(spark, data), *SUCCESS_COLUMNS) == [
        ("0", 1, 400, 1)
    ]


def test_deduplicates_decisions_and_attributes_outcome_to_every_matching_window(
    spark, sources
):
    duplicate = decision(" 1 ", tst_grp_cd="TG4  ", evnt_strt_dt=day(20))
    data = sources(
        assignments=[
            decision(1),
            duplicate,
            decision(1, start=1, tactic_id="2025183AAA"),
        ],
        cards=[card(1, 2)],
    )
    assert values(queries.first_success(spark, data), "days_to_first_success") == [1, 2]


def test_spend_sums_only_transactions_in_window(spark, sources):
    data = sources(
        assignments=[decision(1), decision(2), decision(3, tst_grp_cd="TG7")],
        card_txns=[
            purchase(1, -1, "500"),
            purchase(1, 0, "1.25"),
            purchase(1, 3, "2.75"),
            purchase(1, 4, "900"),
        ],
    )
    actual = values(
        spend_lift(spark, data),
        "grp_role",
        "txn_cnt",
        "spend",
        "mean_spend",
        "spend_lift",
    )
    assert actual == [
        ("control", 0, Decimal(0), 0.0, None),
        ("treatment", 2, Decimal(4), 2.0, 2.0),
    ]


def test_last_touch_attributes_shared_outcome_to_latest_treatment(spark, sources):
    controls = [
        decision(9, tactic_id=f"2025182{code}", tst_grp_cd="TG7")
        for code in ("AAA", "BBB")
    ]
    data = sources(
        campaign_catalog=[campaign("AAA"), campaign("BBB")],
        assignments=[
            decision(1),
            decision(1, start=1, tactic_id="2025183BBB"),
            *controls,
        ],
        cards=[card(1, 0), card(1, 2)],
    )
    actual = values(queries.last_touch_attribution(spark, data).drop("metric_name"))
    assert actual == [("AAA", 2, 1, 1, 1.5), ("BBB", 1, 0, 1, 0.5)]


def test_custom_metric_on_custom_table_counts_timestamp_on_last_window_day(
    spark, sources
):
    tables = Tables.from_folder(
        spark,
        sources(
            assignments=[decision(1)], campaign_catalog=[campaign(primary="login")]
        ),
    )
    login_time = datetime.combine(day(3), time(15))
    logins = make_df(
        spark, {"ID": "bigint", "AT": "timestamp_ntz"}, [{"ID": 1, "AT": login_time}]
    )
    study = Study(
        tables.with_tables(logins=logins),
        metrics=[*STANDARD_METRICS, Metric("login", "logins", "id", "at")],
    )
    assert values(study.successes(PRIMARY), "days_to_first_success") == [3]


def test_wallet_metric_deduplicates_retries_and_counts_only_listed_wallets(
    spark, sources
):
    wallet_flags = [
        ("400", "Y"),
        ("400", "Y"),
        ("400", "N"),
        ("500", "y"),
        ("040", "Y"),
    ]
    unlisted_requests = [
        make_wallet_request(2, 0, tokn_reqstr_id=requestor)
        for requestor in ("500", "040", "600", None)
    ]
    data = sources(
        auth_log=[
            make_wallet_request(1, 0),
            make_wallet_request(1, 0),
            *unlisted_requests,
        ],
        token_requestors=[
            {"token_id": token, "token_wallet_ind": flag}
            for token, flag in wallet_flags
        ],
    )
    assert values(queries.metric_wallet_provisioning(spark, data)) == [("1", day(0))]
    assert queries.metric_wallet_provisioning(spark, data, card_prefix="8").isEmpty()


def test_metric_from_dict_equals_built_in_metric():
    lookup = WALLET_PROVISIONING.listed_in
    definition = {
        **vars(WALLET_PROVISIONING),
        "rules": [vars(rule) for rule in WALLET_PROVISIONING.rules],
        "listed_in": {**vars(lookup), "rules": [vars(rule) for rule in lookup.rules]},
    }
    assert Metric.from_dict(definition) == WALLET_PROVISIONING


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"rules": [Rule("equals", "colour", 1)]}, "missing column colour"),
        (
            {"rules": [Rule("column_pairs", ["sts_cd", "size"], [])]},
            "missing column size",
        ),
        ({"client_field": "holder"}, "missing column holder"),
        ({"date_field": "sts_cd"}, "column sts_cd must be a date"),
    ],
)
def test_invalid_metric_raises_error_with_metric_name(spark, sources, change, message):
    with pytest.raises(StageError, match=f"metric card_acquisition: {message}"):
        extract_metric_outcomes(
            replace(CARD_ACQUISITION, **change), Tables.from_folder(spark, sources())
        )


def test_unknown_rule_type_is_ignored_with_warning(spark, sources):
    metric = replace(CARD_ACQUISITION, rules=[Rule("sounds_like", "sts_cd", "six")])
    with pytest.warns(UserWarning, match="sounds_like"):
        outcomes = extract_metric_outcomes(
            metric, Tables.from_folder(spark, sources(cards=[card(1, 0)]))
        )
    assert outcomes.count() == 1
