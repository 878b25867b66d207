"""A validated run quarantines invalid rows, excludes failing campaigns, and counts violations without extra scans."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from cohortlift import Study
from cohortlift.cli import main
from cohortlift.jobs.validated import StageValidator, run_validated
from cohortlift.metric_library import SUCCESS_TYPES
from cohortlift.operators import quality
from cohortlift.validation import StageError
from tests.builders import campaign, card, decision, event, recipient, values


def of(code, client, **fields):
    return decision(client, tactic_id=f"2025182{code}", **fields)


def test_reports_every_campaign_and_quarantines_every_invalid_row(
    spark, sources, tmp_path
):
    def read_output(name, *columns):
        return values(spark.read.parquet(f"{tmp_path}/{name}"), *columns)

    catalog = [
        campaign(secondary="card_acquisition"),
        campaign("BAD", "visits"),
        campaign("NIL"),
    ]
    data_dir = sources(
        campaign_catalog=[*catalog, campaign("IDL", "visits"), campaign("OPS", None)],
        assignments=[
            *(
                decision(1),
                decision(1),
                decision(2),
                decision(3, end=0),
                decision(None, end=None, tactic_cell_cd="MB"),
            ),
            *(of("BAD", 1), of("NIL", 1, end=-1), of("OPS", None)),
        ],
        cards=[card(1, 2), card(3, 0), card(9, 0), card(1, 0, clnt_no=" ")],
        feedback_master=[recipient(1)],
        feedback_events=[event(1, 1, 0)],
    )
    main(["publish", "--data", data_dir, "--output", str(tmp_path)])
    assert read_output("accounts/campaigns") == [
        ("AAA", "PUBLISHED", 4, 2, 1, 6 * 4, 2, 1),
        ("BAD", "BAD_CONFIG", 1, 0, None, None, None, None),
        ("IDL", "NO_POPULATION", 0, 0, None, None, None, None),
        ("NIL", "NO_POPULATION", 1, 1, None, None, None, None),
    ]
    assert read_output("quarantine/assignments", "mne", "clnt_no", "broken_rules") == [
        ("AAA", None, "client_key_present,window_positive"),
        ("AAA", "3", "window_positive"),
        ("NIL", "1", "window_positive"),
    ]
    assert (
        read_output("quarantine/outcomes", "broken_rules") == ["client_key_present"] * 2
    )
    assert read_output("quarantine/campaigns", "mne") == ["BAD", "IDL"]
    assert read_output("published/curves", "mne") == ["AAA"] * 24
    assert read_output(
        "published/channel_breakdown", "mne", "client_cnt", "success_cnt"
    ) == [("AAA", 2, 1)]

    null_arm_study = Study.open(
        spark, sources(assignments=[decision(1, tst_grp_cd=None)])
    )
    assert values(run_validated(null_arm_study, str(tmp_path))) == [
        ("AAA", "NO_CURVES", 1, 0, None, None, None, None)
    ]
    assert (
        read_output("published/curves")
        == read_output("published/channel_breakdown")
        == read_output("quarantine/outcomes")
        == []
    )


def test_rule_counts_match_standalone_quality_checks(spark, rough_dir, tmp_path):
    def sum_by_rule(checks_df):
        totals_df = checks_df.groupBy("rule_name").agg(
            F.sum("checked"), F.sum("violations")
        )
        return values(totals_df.filter(col("rule_name") != "not_empty"))

    study = Study.for_report(spark, rough_dir)
    run_validated(study, str(tmp_path))
    counts_df = spark.read.parquet(f"{tmp_path}/accounts/rule_counts")
    null_counts_df = quality.check_outcomes(
        study.outcomes(countable=True), study.metric_names
    ).withColumnsRenamed(
        {
            "row_cnt": "checked",
            "null_key_rows": "client_key_present",
            "null_date_rows": "success_date_present",
        }
    )
    campaign_checks_df = quality.check_campaigns(
        study.catalog, study.metric_names, SUCCESS_TYPES
    )
    checks_by_stage = {
        "campaign": campaign_checks_df.withColumn("checked", lit(1)),
        "population": quality.check_assignments(
            study.assignments, quality.filter_measurement_candidates(study.catalog)
        ),
        "outcomes": null_counts_df.unpivot(
            "checked",
            ["client_key_present", "success_date_present"],
            "rule_name",
            "violations",
        ),
        "curves": quality.check_curves(
            spark.read.parquet(f"{tmp_path}/published/curves")
        ),
    }
    for stage, checks_df in checks_by_stage.items():
        assert sum_by_rule(counts_df.filter(col("stage") == stage)) == sum_by_rule(
            checks_df
        )
    assert set(values(counts_df.filter("stage = 'curves'"), "violations")) == {0}
    assert min(values(counts_df, "checked")) > 0


def test_stage_validator_scans_once_and_counts_filtered_out_rows(
    spark, tmp_path, meter
):
    spark.range(1000).write.parquet(f"{tmp_path}/rows")
    df = spark.read.parquet(f"{tmp_path}/rows")
    validator = StageValidator(spark, "quarantine", advisory=["is_small"])
    rules = {"is_even": col("id") % 2 == 0, "is_small": when(col("id") < 900, True)}
    with meter() as metrics:
        result_df = validator.cross(
            "numbers", df, rules, lambda flagged_df: flagged_df.filter(col("id") > 997)
        )
    assert metrics["read"] == 1000
    assert values(result_df) == [(998, None), (999, "is_even")]
    assert values(validator.counts.drop("stage")) == [
        ("is_even", True, 1000, 500),
        ("is_small", False, 1000, 100),
    ]


@pytest.mark.parametrize(
    ("fault", "message"),
    [
        (
            {"campaign_catalog": [campaign(primary="visits")]},
            "campaign: .*primary_metric_known",
        ),
        (
            {"assignments": [decision(1), decision(2, end=0)]},
            r"population: .*window_positive \(1 rows",
        ),
        ({"cards": [card(1, 0, clnt_no=None)]}, "outcomes: .*client_key_present"),
        ({"assignments": []}, "publication: .*population_not_empty"),
    ],
)
def test_stop_mode_reports_stage_and_rule_and_publishes_nothing(
    spark, sources, tmp_path, fault, message
):
    study = Study.open(spark, sources(**{"assignments": [decision(1)], **fault}))
    with pytest.raises(StageError, match=message):
        run_validated(study, str(tmp_path), "stop")
    assert list(tmp_path.iterdir()) == []


def test_stop_mode_allows_advisory_violations_and_invalid_unselected_campaigns(
    spark, sources, tmp_path
):
    assignments = [decision(1), decision(2, rpt_grp_cd=None), of("BAD", None)]
    catalog = [campaign(), campaign("BAD", "visits")]
    data_dir = sources(
        campaign_catalog=catalog, assignments=assignments, cards=[card(1, 0)]
    )
    summary_df = run_validated(
        Study.open(spark, data_dir, campaigns=["AAA"]), str(tmp_path), "stop"
    )
    assert values(summary_df) == [("AAA", "PUBLISHED", 2, 0, 0, 4, 1, 1)]


def test_curve_rule_violation_excludes_only_affected_campaign(
    spark, sources, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        quality, "curve_rules", lambda curves: {"rate_plausible": col("rate") < 100}
    )
    catalog = [campaign(), campaign("BBB")]
    assignments = [decision(1), of("BBB", 2)]
    study = Study.open(
        spark,
        sources(campaign_catalog=catalog, assignments=assignments, cards=[card(2, 3)]),
    )
    assert values(run_validated(study, str(tmp_path)), "mne", "status") == [
        ("AAA", "PUBLISHED"),
        ("BBB", "NO_CURVES"),
    ]
    assert (
        values(spark.read.parquet(f"{tmp_path}/published/curves"), "mne") == ["AAA"] * 4
    )


def test_missing_column_raises_even_in_quarantine_mode(spark, sources, tmp_path):
    study = Study.open(spark, sources(assignments=[decision(1)]))
    invalid_study = replace(
        study,
        tables=study.tables.with_tables(cards=study.tables["cards"].drop("iss_dt")),
    )
    with pytest.raises(StageError, match="card_acquisition: missing column iss_dt"):
        run_validated(invalid_study, str(tmp_path))
