"""Tests for reading and writing date-partitioned Parquet, CSV, JDBC sources and updatable tables."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from cohortlift import Study, Tables
from cohortlift.jobs.analysis import load_curves
from cohortlift.plans.offers import queries as offers
from cohortlift.plans.outcomes.queries import warehouse_query_load
from cohortlift.sources.csv import read_csv, write_csv, write_csv_per_campaign
from cohortlift.sources.schemas import CURVES_SCHEMA, SOURCE_SCHEMAS
from cohortlift.sources.tables import save_table
from cohortlift.sources.updatable import UpdatableTable
from cohortlift.sources.warehouse import (
    CAMPAIGN_WALLET_PROVISIONING_QUERY,
    JdbcWarehouse,
)
from tests.builders import (
    make_curve_rows,
    make_curves_df,
    day,
    decision,
    make_df,
    offer,
    values,
    make_wallet_request,
)
from tests.comparison import assert_tables_equal
from tests.rough_data import EDGE_CASE_STRINGS


def test_year_filter_prunes_daily_partitions(spark, tmp_path):
    df = make_df(
        spark,
        SOURCE_SCHEMAS["assignments"],
        [decision(1), decision(2, evnt_strt_dt=date(2024, 12, 31))],
    )
    df.toDF(*map(str.upper, df.columns)).write.parquet(
        f"{tmp_path}/assignments", partitionBy="EVNT_STRT_DT"
    )
    # Deliberately corrupt: opening this file would fail.
    (tmp_path / "assignments" / "EVNT_STRT_DT=2024-12-31" / "a.parquet").write_text(
        "not parquet"
    )
    assert values(
        Study.open(spark, str(tmp_path), years=[2025]).assignments, "clnt_no"
    ) == ["1"]


def test_latest_snapshot_is_selected_from_daily_partitions(spark, tmp_path):
    df = make_df(
        spark,
        SOURCE_SCHEMAS["offer_snapshots"],
        [offer(1, 0), offer(2, 5, offr_strt_dt="01JUL2025")],
    )
    df.write.parquet(f"{tmp_path}/offer_snapshots", partitionBy="effectdate")
    assert values(
        offers.latest_offer_snapshot(spark, str(tmp_path)), "clnt_id", "offr_strt_dt"
    ) == [(2, day(0))]


def test_snapshot_queries_skip_old_and_empty_partitions(spark, tmp_path):
    snapshot_dir = tmp_path / "offer_snapshots"
    df = make_df(
        spark,
        SOURCE_SCHEMAS["offer_snapshots"],
        [offer(9, 0), offer(2, 4), offer(1, 5)],
    )
    df.write.parquet(str(snapshot_dir), partitionBy="effectdate")
    df.drop("effectdate").limit(0).write.parquet(f"{snapshot_dir}/effectdate={day(6)}")
    make_df(spark, SOURCE_SCHEMAS["assignments"], [decision(1)]).write.parquet(
        f"{tmp_path}/assignments"
    )
    # Deliberately corrupt: opening this file would fail.
    (snapshot_dir / f"effectdate={day(0)}" / "a.parquet").write_text("not parquet")
    data_dir = str(tmp_path)
    assert values(offers.latest_offer_snapshot(spark, data_dir), "clnt_id") == [1]
    assert values(
        offers.snapshot_diagnosis(spark, data_dir), "older_dt", "newer_dt"
    ) == [(day(4), day(5))]
    assert values(
        offers.snapshot_key_changes(spark, data_dir), "clnt_id", "presence"
    ) == [(1, "NEWER_ONLY"), (2, "OLDER_ONLY")]
    assert values(offers.join_offer_details(spark, data_dir), "offer_rows") == [1]


def test_catalog_table_names_can_be_overridden(spark):
    make_df(
        spark, SOURCE_SCHEMAS["assignments"], [decision(1)]
    ).createOrReplaceGlobalTempView("decision_log")
    study = Study(Tables.from_catalog(spark, "global_temp", assignments="decision_log"))
    assert values(study.assignments, "clnt_no", "mne", "cohort") == [
        ("1", "AAA", "2025-07")
    ]


@pytest.mark.parametrize("write", [write_csv, write_csv_per_campaign])
def test_csv_round_trip(spark, tmp_path, write):
    edge_cases = (*EDGE_CASE_STRINGS, "047", "2E3", "MNE", "\r", '"', '""', '\\"')
    curves_df = make_curves_df(
        spark,
        *(make_curve_rows([1], 3_000_000, arm=text, mne=text) for text in edge_cases),
    )
    write(curves_df, f"{tmp_path}/out")
    assert_tables_equal(
        read_csv(spark, f"{tmp_path}/out", CURVES_SCHEMA).fillna(""), curves_df
    )


@pytest.mark.parametrize("write", [write_csv, write_csv_per_campaign, save_table])
def test_directory_with_unmanaged_files_is_never_overwritten(spark, tmp_path, write):
    (tmp_path / "theirs").mkdir()
    (tmp_path / "theirs" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="did not write"):
        write(make_curves_df(spark, make_curve_rows([1], 2)), f"{tmp_path}/theirs")
    assert (tmp_path / "theirs" / "notes.txt").read_text() == "keep"


def test_load_curves_drops_invalid_records(spark, tmp_path):
    records = [
        "047,2025-07,,R1,PRIMARY,0,3,10,1,10.0",
        ",2025-07,TG4,R1,PRIMARY,0,3,10,1,10.0",
        "BBB,2025-07,TG4,R1,PRIMARY,,3,10,1,10.0",
    ]
    (tmp_path / "curves.csv").write_text(
        "\n".join([",".join(CURVES_SCHEMA).upper(), *records])
    )
    assert values(
        load_curves(spark, f"{tmp_path}/curves.csv"), "mne", "tst_grp_cd", "day"
    ) == [("047", "", 0)]


def test_stored_query_returns_same_rows_via_jdbc_and_spark(spark, sources):
    requests = [
        make_wallet_request(client, offset)
        for client, offset in [(0, 0), (1, 0), (1, 0), (1, 40), (1, None), (2, 0)]
    ]
    data_dir = sources(
        auth_log=requests,
        assignments=[decision(0), decision(1), decision(2, tactic_id="2025182BBB")],
    )
    # Use an embedded in-memory Derby database, since Derby ships with Spark.
    url = "jdbc:derby:memory:warehouse;create=true"
    tables = Tables.from_folder(spark, data_dir)
    for name in CAMPAIGN_WALLET_PROVISIONING_QUERY.tables:
        df = tables[name].fillna("").toDF(*map(str.upper, tables[name].columns))
        column_types = ", ".join(
            f"{column} VARCHAR(32)" for column, dtype in df.dtypes if dtype == "string"
        )
        df.write.option("createTableColumnTypes", column_types).jdbc(url, f"dw.{name}")
    table_names = {
        name: f"dw.{name}" for name in CAMPAIGN_WALLET_PROVISIONING_QUERY.tables
    }
    expected = [("0", day(0)), ("1", None), ("1", day(0)), ("1", day(40))]
    # One outcome falls before the date range, and one on the boundary between two JDBC partitions.
    for num_partitions in (1, 4):
        warehouse = JdbcWarehouse(
            spark,
            url,
            table_names,
            (day(20), day(60)),
            num_partitions,
            date_literal="DATE('{}')",
        )
        assert len(warehouse.predicates()) == num_partitions + 1
        assert (
            values(warehouse_query_load(spark, data_dir, "AAA", warehouse)) == expected
        )
    assert values(warehouse_query_load(spark, data_dir, "AAA")) == expected


def test_stored_query_prevents_sql_injection(spark, sources):
    # A synthetic SQL injection attempt.
    payload = "x' OR '1'='1"
    data_dir = sources(auth_log=[make_wallet_request(1, 0)], assignments=[decision(1)])
    assert warehouse_query_load(spark, data_dir, payload).isEmpty()
    table_names = {name: name for name in CAMPAIGN_WALLET_PROVISIONING_QUERY.tables}
    warehouse = JdbcWarehouse(spark, "unused", table_names, (day(0), day(9)))
    with pytest.raises(ValueError, match="cannot be placed"):
        warehouse_query_load(spark, data_dir, payload, warehouse)


COUNTS_SCHEMA = {"part": "string", "count": "bigint"}


def counts(spark, *pairs):
    return make_df(
        spark, COUNTS_SCHEMA, [{"part": part, "count": count} for part, count in pairs]
    )


def add_up(rows):
    return rows.groupBy("part").agg(F.sum("count").alias("count"))


@pytest.fixture
def reopen(spark, tmp_path):
    """Seed a counts table with one run and return a function that reopens it."""

    def open_table():
        return UpdatableTable(spark, f"{tmp_path}/counts", COUNTS_SCHEMA, "part")

    open_table().upsert("1", counts(spark, ("047", 1), ("b", 1), (None, 1)), add_up)
    return open_table


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(
    spark, reopen, tmp_path
):
    unaffected_files = sorted((tmp_path / "counts" / "rows" / "part=b").iterdir())
    for _ in range(2):
        reopen().upsert("2", counts(spark, ("047", 2), (None, 3), ("c", 4)), add_up)
        assert set(reopen().record("2")["partitions"]) == {"047", None, "c"}
    reopen().upsert("3", counts(spark), add_up)
    assert reopen().record("3")["partitions"] == []
    assert values(reopen().read()) == [(None, 4), ("047", 3), ("b", 1), ("c", 4)]
    assert (
        sorted((tmp_path / "counts" / "rows" / "part=b").iterdir()) == unaffected_files
    )
    assert reopen().finished_runs() == ["1", "2", "3"]


def test_replace_clears_partition_with_no_new_rows(spark, reopen):
    reopen().replace("2", counts(spark, ("b", 9)), partitions=["047", "b"])
    assert values(reopen().read()) == [(None, 1), ("b", 9)]
    reopen().replace("3", counts(spark), partitions=[None])
    assert values(reopen().read()) == [("b", 9)]


@pytest.mark.parametrize("reopened", [True, False])
@pytest.mark.parametrize("step", ["_publish", "_write", "_finish"])
def test_retry_after_failure_applies_upsert_exactly_once(
    spark, reopen, monkeypatch, tmp_path, step, reopened
):
    def simulate_failure(*_):
        if step == "_write":
            # Simulate a partial write: the partition's old rows are deleted but the new ones are not yet written.
            counts(spark).drop("part").write.parquet(
                f"{tmp_path}/counts/rows/part=b", mode="overwrite"
            )
        raise InterruptedError

    table = reopen()
    monkeypatch.setattr(table, step, simulate_failure)
    with pytest.raises(InterruptedError):
        table.upsert("2", counts(spark, ("b", 2)), add_up)
    monkeypatch.undo()
    (reopen() if reopened else table).upsert("2", counts(spark, ("b", 2)), add_up)
    assert values(reopen().read()) == [(None, 1), ("047", 1), ("b", 3)]
