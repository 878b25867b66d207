"""End-to-end tests of job outputs, reruns and incremental updates."""

import csv
import json

import pytest

from cohortlift import Study, Tables
from cohortlift.cli import main
from cohortlift.jobs.analysis import analyze, run_analysis
from cohortlift.jobs.updates import (
    OfferHistory,
    curve_table,
    merge_outcomes,
    merged_outcomes,
    refresh_curves,
)
from cohortlift.plans.runs.queries import campaign_analysis, export_results_csv
from cohortlift.sources.schemas import CURVES_SCHEMA
from tests.builders import campaign, card, day, decision, offer, purchase, values
from tests.comparison import assert_tables_equal


def read_csv_records(directory):
    """Read all CSV records under a directory without Spark, as a downstream consumer would."""
    records = []
    for path in sorted(directory.rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def test_single_campaign_matches_full_run_and_engagement_adds_only_email_rows(
    spark, rough_dir, tmp_path
):
    campaign_df = campaign_analysis(spark, rough_dir, "KWL", output_dir=str(tmp_path))
    all_campaigns_df = analyze(
        Study.for_report(spark, rough_dir), engagement=False
    ).curves
    assert_tables_equal(
        campaign_df.filter("metric NOT LIKE 'EMAIL%'"),
        all_campaigns_df.filter("mne = 'KWL'"),
    )

    exported = read_csv_records(tmp_path / "curves" / "campaign" / "campaign=KWL")
    assert list(exported[0]) == [name.upper() for name in CURVES_SCHEMA]
    assert (
        len(exported)
        == campaign_df.count()
        == int(read_csv_records(tmp_path / "reports" / "run_summary")[0]["CURVE_ROWS"])
    )
    for metric in {row["METRIC"] for row in exported}:
        rows = [row for row in exported if row["METRIC"] == metric]
        sort_keys = [
            (row["COHORT"], row["TST_GRP_CD"], row["RPT_GRP_CD"], int(row["DAY"]))
            for row in rows
        ]
        assert sort_keys == sorted(sort_keys)


def test_skipped_campaigns_are_reported_without_failing_the_run(
    spark, sources, tmp_path
):
    catalog = [
        campaign("AAA"),
        campaign("IDL"),
        campaign("NON", None),
        campaign("PRI", "visits"),
    ]
    data_dir = sources(
        campaign_catalog=[*catalog, campaign("SEC", secondary="visits")],
        assignments=[
            decision(1, tactic_id=f"2025182{code}") for code in ("AAA", "PRI", "NEW")
        ],
    )
    assert set(
        values(run_analysis(Study.open(spark, data_dir), str(tmp_path)).curves, "mne")
    ) == {"AAA"}
    assert {
        row["MNE"]: row["REASON"]
        for row in read_csv_records(tmp_path / "reports" / "skipped_campaigns")
    } == {
        "IDL": "no assignments",
        "NEW": "not in the catalog",
        "NON": "no primary metric",
        "PRI": "unknown primary metric",
        "SEC": "unknown secondary metric",
    }
    population_counts = read_csv_records(tmp_path / "reports" / "population_counts")
    assert {(row["DIM_VALUE"], row["CLIENT_CNT"]) for row in population_counts} == {
        ("TG4", "1"),
        ("R1", "1"),
        ("EM", "1"),
    }


def test_output_is_partitioned_by_campaign_and_skips_empty_campaigns(
    spark, sources, tmp_path
):
    catalog = [campaign("AAA"), campaign("BBB")]
    data_dir = sources(
        campaign_catalog=catalog,
        assignments=[decision(1), decision(1, tactic_id="2025182BBB")],
    )
    for code in ("AAA", "BBB", "ZZZ"):
        campaign_analysis(
            spark, data_dir, code, engagement=False, output_dir=str(tmp_path)
        )
    for output in ("curves", "channel_breakdown"):
        assert {path.parent.name for path in (tmp_path / output).rglob("*.csv")} == {
            "campaign=AAA",
            "campaign=BBB",
        }


def test_empty_rerun_deletes_only_that_campaigns_partitions(spark, sources, tmp_path):
    catalog = [campaign("AAA"), campaign("B/B")]
    data_dir = sources(
        campaign_catalog=catalog,
        assignments=[decision(1), decision(1, tactic_id="2025182B/B")],
    )
    run_analysis(
        Study.open(spark, data_dir, campaigns=["AAA", "B/B"]),
        str(tmp_path),
        engagement=False,
        layout="campaign",
    )
    campaign_analysis(
        spark,
        sources(campaign_catalog=catalog),
        "B/B",
        engagement=False,
        output_dir=str(tmp_path),
    )
    for output in (
        "curves",
        "channel_breakdown",
        "reports/run_summary",
        "reports/population_counts",
    ):
        assert {path.parent.name for path in (tmp_path / output).rglob("*.csv")} == {
            "campaign=AAA"
        }
    assert read_csv_records(tmp_path / "reports" / "skipped_campaigns") == [
        {"MNE": "B/B", "REASON": "no assignments"}
    ]


def test_export_overwrites_previous_files(spark, sources, tmp_path):
    for code in ("BBB", "AAA"):
        data_dir = sources(
            campaign_catalog=[campaign(code)],
            assignments=[decision(1, tactic_id=f"2025182{code}")],
        )
        manifest_df = export_results_csv(spark, data_dir, output_dir=str(tmp_path))
    assert values(manifest_df, "mne", "row_cnt") == [
        ("AAA", 1),
        ("AAA", 1),
        ("AAA", 4),
        ("AAA", 4),
    ]


def get_final_day_rows(curves_df):
    return values(
        curves_df.filter("day = window_days"),
        "mne",
        "cohort",
        "client_cnt",
        "success_cnt",
        "cohort_status",
    )


def test_incremental_refresh_skips_closed_cohorts_and_full_refresh_recomputes_them(
    spark, sources, tmp_path
):
    def refresh(data_dir, run_day, mode):
        return refresh_curves(
            Study.open(spark, data_dir),
            str(tmp_path),
            day(run_day),
            mode,
            engagement=False,
        )

    refresh(
        sources(assignments=[decision(1), decision(2, 31, 50), decision(3, 62, 70)]),
        40,
        "full",
    )
    closed_files = sorted(
        (tmp_path / "curve_table" / "rows" / "cohort=2025-07").iterdir()
    )
    updated_dir = sources(
        assignments=[
            decision(1),
            decision(4),
            decision(2, 31, 50),
            decision(5, 31, 50),
            decision(6, 92, None),
        ],
        cards=[card(1, 1), card(2, 31)],
    )
    refreshed_rows = [
        ("AAA", "2025-08", 2, 1, "CLOSED"),
        ("AAA", "2025-10", 1, 0, "ACTIVE"),
    ]
    for _ in range(2):
        assert get_final_day_rows(refresh(updated_dir, 100, "incremental")) == [
            ("AAA", "2025-07", 1, 0, "CLOSED"),
            *refreshed_rows,
        ]
    assert (
        sorted((tmp_path / "curve_table" / "rows" / "cohort=2025-07").iterdir())
        == closed_files
    )
    assert get_final_day_rows(refresh(updated_dir, 100, "full")) == [
        ("AAA", "2025-07", 2, 1, "CLOSED"),
        *refreshed_rows,
    ]

    table = curve_table(spark, str(tmp_path))
    run_record = table.record(table.finished_runs()[-1])
    assert (run_record["mode"], run_record["run_date"]) == ("full", str(day(100)))
    assert run_record["rows_computed"] == table.read().count()


@pytest.mark.parametrize("mode", ["full", "incremental"])
def test_single_campaign_refresh_preserves_other_campaigns(
    spark, sources, tmp_path, mode
):
    def write_sources(clients):
        assignments = [
            decision(client, tactic_id=f"2025182{code}")
            for code in ("AAA", "BBB")
            for client in clients
        ]
        return sources(
            campaign_catalog=[campaign("AAA"), campaign("BBB")], assignments=assignments
        )

    refresh_curves(
        Study.open(spark, write_sources([1])), str(tmp_path), day(1), engagement=False
    )
    study = Study.open(spark, write_sources([1, 2]), campaigns=["AAA"])
    curves_df = refresh_curves(study, str(tmp_path), day(2), mode, engagement=False)
    assert get_final_day_rows(curves_df) == [
        ("AAA", "2025-07", 2, 0, "ACTIVE"),
        ("BBB", "2025-07", 1, 0, "ACTIVE"),
    ]


def test_merge_upserts_late_arriving_transactions_and_is_idempotent(
    spark, sources, tmp_path
):
    study = Study.open(
        spark,
        sources(
            card_txns=[purchase(1, 0), purchase(1, 0, snap_dt=day(45)), purchase(1, 46)]
        ),
    )
    for through_day, has_new_data in ((1, True), (50, True), (50, False), (1, False)):
        assert (
            merge_outcomes(
                study, merged_outcomes(spark, str(tmp_path)), day(through_day)
            )
            is has_new_data
        )
    stored_df = merged_outcomes(spark, str(tmp_path)).read()
    actual = values(stored_df, "success_dt", "outcome_cnt", "first_run", "last_run")
    assert actual == [(day(0), 2, 1, 2), (day(46), 1, 2, 2)]


def test_merge_without_end_date_tracks_watermark_per_source(spark, sources, tmp_path):
    initial_study = Study.open(
        spark, sources(cards=[card(1, 9)], card_txns=[purchase(1, 0)])
    )
    # The transactions source lags: its new load is older than the last load merged from the cards source.
    updated_study = Study.open(
        spark,
        sources(
            cards=[card(1, 9)],
            card_txns=[purchase(1, 0), purchase(1, 0, snap_dt=day(5))],
        ),
    )
    for study, has_new_data in (
        (initial_study, True),
        (initial_study, False),
        (updated_study, True),
        (updated_study, False),
    ):
        assert (
            merge_outcomes(study, merged_outcomes(spark, str(tmp_path))) is has_new_data
        )
    stored_df = merged_outcomes(spark, str(tmp_path)).read()
    assert values(stored_df, "metric_name", "outcome_cnt", "last_run") == [
        ("card_acquisition", 1, 1),
        ("card_usage", 2, 2),
    ]


def test_scheduled_refresh_reads_loads_from_all_years(spark, sources, tmp_path):
    data_dir = sources(assignments=[decision(1, 560, 563)], cards=[card(1, 561)])
    main(
        [
            "refresh",
            "--data",
            data_dir,
            "--output",
            str(tmp_path),
            "--run-date",
            "2027-02-01",
            "--no-engagement",
        ]
    )
    assert get_final_day_rows(curve_table(spark, str(tmp_path)).read()) == [
        ("AAA", "2027-01", 1, 1, "CLOSED")
    ]


def test_offer_history_retains_offers_after_snapshots_are_purged(
    spark, sources, tmp_path
):
    first_batch = [
        offer(1, 0, offr_sts_cd=1),
        offer(2, 0, offr_sts_cd=1),
        offer(None, 0),
    ]
    second_batch = [
        offer(1, 40, offr_sts_cd=4),
        offer(1, 40, offr_sts_cd=3, updt_tmstmp="2025-08-09 10:00:00"),
        offer(3, 40),
    ]
    for rows, expected_dates in (
        (first_batch, [day(0)]),
        (second_batch, [day(40)]),
        (second_batch, []),
    ):
        snapshots_df = Tables.from_folder(spark, sources(offer_snapshots=rows))[
            "offer_snapshots"
        ]
        assert OfferHistory(spark, str(tmp_path)).merge(snapshots_df) == expected_dates
    history_df = OfferHistory(spark, str(tmp_path)).read()
    assert values(
        history_df, "clnt_id", "offr_sts_cd", "first_seen", "snapshot_cnt", "is_current"
    ) == [
        (1, 3, day(0), 2, True),
        (2, 1, day(0), 1, False),
        (3, None, day(40), 1, True),
    ]


def test_cli_curates_and_refreshes_metric_defined_in_file(spark, sources, tmp_path):
    catalog = [campaign(primary="any_card")]
    data_dir = sources(
        campaign_catalog=catalog,
        assignments=[decision(1)],
        cards=[card(1, 2, srvc_id=9)],
    )
    metric = {
        "name": "any_card",
        "source": "cards",
        "client_field": "clnt_no",
        "date_field": "iss_dt",
    }
    (tmp_path / "metrics.json").write_text(json.dumps([metric]))
    common_args = [
        "--data",
        data_dir,
        "--output",
        str(tmp_path),
        "--metrics",
        f"{tmp_path}/metrics.json",
    ]
    main(["curate", *common_args])
    main(
        [
            "refresh",
            *common_args,
            "--run-date",
            "2026-01-01",
            "--outcomes",
            f"{tmp_path}/outcomes",
            "--no-engagement",
        ]
    )
    main(["query", "channel_breakdown", *common_args, "--campaigns", "AAA"])
    assert get_final_day_rows(curve_table(spark, str(tmp_path)).read()) == [
        ("AAA", "2025-07", 1, 1, "CLOSED")
    ]
    assert values(
        spark.read.parquet(f"{tmp_path}/channel_breakdown"), "channel", "rate"
    ) == [("EM", 100.0)]


def test_cli_lists_queries(capsys):
    main(["list"])
    assert "conversion_curve_primary" in capsys.readouterr().out
