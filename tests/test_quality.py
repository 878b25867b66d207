"""Tests for data quality checks and per-stage schema validation."""

import pytest
from pyspark.sql.functions import col, lit, when

from cohortlift import Study, Tables
from cohortlift.jobs.analysis import analyze
from cohortlift.operators import quality
from cohortlift.sources.schemas import SOURCE_SCHEMAS
from cohortlift.validation import StageError
from tests.builders import (
    make_curve_rows,
    make_curves_df,
    decision,
    event,
    recipient,
    values,
)


def broken_rules(findings_df):
    return dict(values(findings_df.filter("violations > 0"), "rule_name", "violations"))


def test_curve_check_counts_violations_per_rule(spark):
    row_overrides = [
        {},
        {"rate": 100.5},
        {"rate": None},
        {"client_cnt": 0},
        {"success_cnt": -1},
        {"day": -1},
    ]
    curves_df = make_curves_df(
        spark, *(make_curve_rows([1], 2, **overrides) for overrides in row_overrides)
    )
    assert broken_rules(quality.check_curves(curves_df)) == {
        "rate_in_range": 2,
        "clients_positive": 1,
        "successes_within_clients": 1,
        "successes_not_negative": 1,
        "day_not_negative": 1,
    }
    with pytest.raises(StageError, match=r"rate_in_range \(2 rows\)"):
        quality.require_valid_curves(curves_df)


def test_empty_curve_table_is_reported_but_may_be_published(spark):
    assert broken_rules(quality.check_curves(make_curves_df(spark))) == {"not_empty": 1}
    assert quality.require_valid_curves(make_curves_df(spark)) == 0


def test_curve_check_reports_missing_column(spark):
    with pytest.raises(StageError, match="curves: missing column window_days"):
        quality.check_curves(make_curves_df(spark).drop("window_days"))


def test_engagement_rules(spark, sources):
    events = [event(1, 1, None), event(2, 2, 0), event(3, 1, 0), event(1, 99, 0)]
    study = Study.open(
        spark,
        sources(
            assignments=[decision(1)],
            feedback_master=[recipient(1), recipient(2)],
            feedback_events=events,
        ),
    )
    feedback_dfs = study.sources["feedback_master"], study.sources["feedback_events"]
    engagement_df = study.email_engagement.withColumn(
        "email_clicked", when(col("clnt_no") == "1", 2).otherwise(0)
    )
    rules = (
        "flags_binary",
        "flag_has_date",
        "response_has_send",
        "recipient_known",
        "code_known",
        "time_present",
    )
    assert broken_rules(
        quality.check_engagement(engagement_df, *feedback_dfs)
    ) == dict.fromkeys(rules, 1)
    with pytest.raises(StageError, match="engagement: missing column email_opened"):
        quality.check_engagement(engagement_df.drop("email_opened"), *feedback_dfs)


@pytest.mark.parametrize(
    ("table", "column", "stage"),
    [
        ("assignments", "tst_grp_cd", "assignments"),
        ("assignments", "evnt_strt_dt", "reading assignments"),
        ("campaign_catalog", "primary_metric", "campaigns"),
        ("card_txns", "msg_tp", "metric card_usage"),
        ("feedback_events", "disposition_cd", "feedback events"),
    ],
)
def test_missing_source_column_raises_stage_error(spark, sources, table, column, stage):
    tables = Tables.from_folder(spark, sources(assignments=[decision(1)]))
    source_dfs = {name: tables[name] for name in SOURCE_SCHEMAS} | {
        table: tables[table].drop(column)
    }
    with pytest.raises(StageError, match=f"^{stage}: missing column {column}"):
        analyze(Study(Tables.of(**source_dfs)))


def test_metric_rejects_string_typed_outcome_date(spark, sources):
    tables = Tables.from_folder(spark, sources())
    cards_df = tables["cards"].withColumn("actv_dt", lit("soon"))
    with pytest.raises(
        StageError, match="metric card_activation: column actv_dt must be a date"
    ):
        Study(tables.with_tables(cards=cards_df)).outcomes()
