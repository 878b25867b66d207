"""Test that an incremental refresh matches a full refresh while processing only new loads and affected clients."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from cohortlift import Study
from cohortlift.jobs import ledger
from cohortlift.jobs.analysis import analyze
from cohortlift.jobs.updates import curve_table, refresh_curves
from cohortlift.sources.schemas import CURVES_SCHEMA, LOAD_DATE_COLUMNS, SOURCE_SCHEMAS
from cohortlift.sources.tables import empty_table
from cohortlift.sources.updatable import UpdatableTable
from tests.builders import (
    make_arrow_table,
    campaign,
    card,
    day,
    decision,
    event,
    recipient,
    values,
    make_wallet_request,
)
from tests.comparison import assert_tables_equal


@pytest.fixture
def refresh(spark, tmp_path):
    """Run an incremental refresh, compare the new rows with a full run, and return the number of runs in the ledger."""

    def refresh_and_verify(study, run_day, engagement=False):
        study = Study.open(spark, study) if isinstance(study, str) else study
        stored_df = refresh_curves(
            study, str(tmp_path), day(run_day), engagement=engagement
        )
        unchanged_df = stored_df.filter(col("run_date") < day(run_day))
        expected_df = analyze(study, engagement).curves.join(
            unchanged_df, ["mne", "cohort"], "left_anti"
        )
        assert_tables_equal(
            stored_df.filter(col("run_date") == day(run_day)).select(*CURVES_SCHEMA),
            expected_df.select(*CURVES_SCHEMA),
        )
        table = curve_table(spark, str(tmp_path))
        return len(table.record(table.finished_runs()[-1])["ledger"]["runs"])

    return refresh_and_verify


def test_late_duplicate_and_out_of_order_loads_match_full_refresh(
    sources, refresh, monkeypatch
):
    monkeypatch.setattr(ledger, "LONGEST_CHAIN", 4)
    sources_with_catalog = partial(
        sources, campaign_catalog=[campaign(secondary="wallet_provisioning")]
    )
    assignments = [decision(client, 0, 60) for client in (1, 2, None)]
    # Client 3's outcome arrives before their assignment is loaded. Client 4's outcome is dated after its load date.
    cards = [card(1, 5), card(3, 2), card(4, 40, captr_dt=day(3))]
    requests = [make_wallet_request(1, 9)]
    assert (
        refresh(
            sources_with_catalog(
                assignments=assignments, cards=cards, auth_log=requests
            ),
            10,
        )
        == 1
    )

    assignments += [
        decision(client, 0, 60, evnt_strt_dt=day(15)) for client in (1, 3, None)
    ] + [decision(4, 35, 50)]
    cards += [card(1, 1, captr_dt=day(12)), card(2, 5)]
    requests += [make_wallet_request(1, 3), make_wallet_request(2, None)]
    assert (
        refresh(
            sources_with_catalog(
                assignments=assignments, cards=cards, auth_log=requests
            ),
            36,
        )
        == 2
    )

    cards += [card(1, 0, captr_dt=day(37)), card(2, 37)]
    for expected_run_count in (3, 4, 1):
        assert (
            refresh(
                sources_with_catalog(
                    assignments=assignments, cards=cards, auth_log=requests
                ),
                38,
            )
            == expected_run_count
        )


@pytest.mark.parametrize(
    "change",
    [
        {"auth_log": []},
        {"campaign_catalog": [campaign(primary="card_acquisition")]},
        {"token_requestors": [{"token_id": "400", "token_wallet_ind": "N"}]},
    ],
)
def test_removed_loads_and_changed_definitions_rebuild_ledger(sources, refresh, change):
    catalog = [campaign(primary="wallet_provisioning")]
    tables = {
        "campaign_catalog": catalog,
        "assignments": [decision(1, 0, 9)],
        "auth_log": [make_wallet_request(1, 1)],
    }
    assert [refresh(sources(**tables), 2), refresh(sources(**tables | change), 3)] == [
        1,
        1,
    ]


def test_run_interrupted_before_publishing_does_not_affect_next_run(
    spark, sources, refresh, tmp_path, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError("stopped by the test")

    refresh(sources(assignments=[decision(1, 0, 9)]), 1)
    updated_sources = sources(
        assignments=[decision(1, 0, 9), decision(2, 1, 10)], cards=[card(1, 2)]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UpdatableTable, "replace", raise_interrupted)
        refresh(updated_sources, 2)
    assert refresh(updated_sources, 2) == 2


def test_refresh_of_old_open_cohort_does_not_scan_old_loads_or_shuffle_unaffected_clients(
    spark, sources, tmp_path, meter
):
    def append_and_read(table_name, rows):
        pq.write_to_dataset(
            make_arrow_table(SOURCE_SCHEMAS[table_name], rows),
            tmp_path / table_name,
            partition_cols=[LOAD_DATE_COLUMNS[table_name]],
        )
        return spark.read.parquet(str(tmp_path / table_name))

    def refresh_with_tables(run_day, **tables):
        study = Study(Study.open(spark, sources()).tables.with_tables(**tables))
        return refresh_curves(
            study, str(tmp_path / "results"), day(run_day), engagement=False
        )

    clients = range(5000)
    assignments_df = append_and_read(
        "assignments", [decision(client, 0, 400) for client in clients]
    )
    refresh_with_tables(
        200,
        assignments=assignments_df,
        cards=append_and_read("cards", [card(client, 9) for client in clients]),
    )
    old_files = [
        *tmp_path.glob("assignments/*/*.parquet"),
        *tmp_path.glob("cards/*/*.parquet"),
    ]
    assignments_df = append_and_read(
        "assignments", [decision(5000, 0, 400, evnt_strt_dt=day(201))]
    )
    cards_df = append_and_read("cards", [card(7, 2, captr_dt=day(201))])
    for path in old_files:
        # Zero out the row data but keep the Parquet footer, so any attempt to read the old rows fails.
        content = path.read_bytes()
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        path.write_bytes(
            content[:4] + bytes(len(content) - footer_size - 4) + content[-footer_size:]
        )
    with meter() as metrics:
        stored_df = refresh_with_tables(201, assignments=assignments_df, cards=cards_df)
    assert values(
        stored_df.filter("day IN (1, 2, 9)"), "client_cnt", "success_cnt"
    ) == [(5001, 0), (5001, 1), (5001, 5000)]
    assert metrics["shuffled"] < 1000


def test_layout_change_rebuilds_ledger(sources, refresh, monkeypatch):
    source_path = sources(assignments=[decision(1, 0, 9)], cards=[card(1, 1)])
    refresh(source_path, 2)
    monkeypatch.setattr(ledger, "SLOTS", 16)
    assert refresh(source_path, 3) == 1


@pytest.fixture
def rows_read_by_update(spark, sources, meter, tmp_path_factory):
    """Seed a ledger with a day-9 card per client, apply a load, and return the read row count and updated tally."""

    def measure_update(num_clients, **new_load):
        def study_with_history(**new_tables):
            tables = Study.open(spark, sources(**new_tables)).tables
            return Study(
                tables.with_tables(
                    **{
                        name: tables[name].unionByName(df)
                        for name, df in historical_tables.items()
                    }
                )
            )

        # Generate each historical load from one template row, so nearly all rows read from files come from the ledger.
        template_tables = Study.open(
            spark, sources(assignments=[decision(0, 0, 30)], cards=[card(0, 9)])
        ).tables
        client_id_col = explode(
            sequence(lit(1), lit(num_clients)).cast("array<string>")
        )
        client_keys = {"assignments": "tactic_evnt_id", "cards": "clnt_no"}
        historical_tables = {
            name: template_tables[name].withColumn(key, client_id_col)
            for name, key in client_keys.items()
        }
        ledger_path = f"{tmp_path_factory.mktemp('results')}/ledger"
        closed_df = empty_table(spark, CURVES_SCHEMA)
        initial_ledger = ledger.CurveLedger(study_with_history(), ledger_path)
        initial_ledger.advance("first", closed_df)
        updated_ledger = ledger.CurveLedger(
            study_with_history(**new_load), ledger_path, initial_ledger.record
        )
        with meter() as metrics:
            updated_ledger.advance("second", closed_df)
        return metrics["read"], values(updated_ledger.tally, "event_day", "members")

    return measure_update


def test_rows_read_for_small_load_do_not_scale_with_ledger_size(rows_read_by_update):
    new_load = {
        "assignments": [
            decision(client, 0, 30, evnt_strt_dt=day(20)) for client in (0, 5)
        ],
        "cards": [card(7, 2, captr_dt=day(20))],
    }
    small_ledger_rows_read, _ = rows_read_by_update(10_000, **new_load)
    large_ledger_rows_read, member_counts = rows_read_by_update(100_000, **new_load)
    assert member_counts == [(None, 1), (2, 1), (9, 99_999)]
    assert (
        large_ledger_rows_read < 2 * small_ledger_rows_read
        and large_ledger_rows_read < 20_000
    )


def test_large_load_skips_windows_that_cannot_contain_its_outcomes(rows_read_by_update):
    rows_read, member_counts = rows_read_by_update(
        100_000, cards=[card(client, 31) for client in range(1000)]
    )
    assert member_counts == [(9, 100_000)]
    assert rows_read < 20_000


def test_feedback_from_closed_cohorts_still_produces_campaign_email_curves(
    sources, refresh
):
    assignments = [decision(1, 0, 3), decision(2, 31, 90, tactic_id="2025213AAA")]
    feedback = {"feedback_master": [recipient(1)], "feedback_events": [event(1, 1, 0)]}
    refresh(sources(assignments=assignments), 40, engagement=True)
    for run_day in (41, 42):
        refresh(sources(assignments=assignments, **feedback), run_day, engagement=True)
