"""Streaming results match batch results for any micro-batching and recover from a failure between write and commit."""

import shutil
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from cohortlift import Study
from cohortlift.operators.campaigns import PRIMARY
from cohortlift.sources.schemas import SOURCE_SCHEMAS
from cohortlift.streaming.jobs import (
    EngagementStream,
    PopulationStream,
    UsageCurveStream,
    WalletStream,
)
from tests.builders import (
    make_arrow_table,
    campaign,
    day,
    decision,
    event,
    purchase,
    recipient,
    values,
    make_wallet_request,
)
from tests.comparison import assert_tables_equal


@pytest.fixture
def deliver(spark, tmp_path):
    """Write rows to a new landing file and run a new job. With ``fail_once``, the first attempt fails after writing."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_job(job_type, data_dir, rows, fail_once=False, **options):
        class FailingJob(job_type):
            def store(self, batch, run):
                super().store(batch, run)
                raise InterruptedError("stopped by the test")

        pq.write_table(
            make_arrow_table(SOURCE_SCHEMAS[job_type.source], rows),
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        )
        job_args = spark, Study.open(spark, data_dir), str(tmp_path)
        if fail_once:
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                FailingJob(*job_args, **options).start(
                    str(landing_dir)
                ).awaitTermination()
        job = job_type(*job_args, **options)
        job.start(str(landing_dir)).awaitTermination()
        return job.read()

    return run_job


def count_rows_written(output_dir, action):
    """Count the rows in the Parquet files that Spark adds under ``output_dir`` while ``action`` runs."""
    existing_files = set(output_dir.rglob("part-*.parquet"))
    action()
    return sum(
        pq.read_metadata(path).num_rows
        for path in set(output_dir.rglob("part-*.parquet")) - existing_files
    )


def test_wallet_stream_deduplicates_arbitrarily_late_retries(deliver, sources):
    data_dir = sources()
    deliver(
        WalletStream,
        data_dir,
        [
            make_wallet_request(1, 200),
            make_wallet_request(1, 0),
            make_wallet_request(1, 0),
        ],
    )
    deliver(
        WalletStream,
        data_dir,
        [
            make_wallet_request(1, 0),
            make_wallet_request(2, -300),
            make_wallet_request(3, None),
        ],
        fail_once=True,
    )
    result_df = deliver(WalletStream, data_dir, [make_wallet_request(2, -300)])
    assert values(result_df) == [("1", day(0)), ("1", day(200)), ("2", day(-300))]


def test_population_stream_deduplicates_reloaded_decisions(deliver, sources):
    data_dir = sources()
    mobile_decision = decision(3, end=9, tactic_cell_cd="MB")
    deliver(
        PopulationStream, data_dir, [decision(1), decision(1), decision(2, start=None)]
    )
    deliver(
        PopulationStream,
        data_dir,
        [decision(" 1", evnt_strt_dt=day(30)), mobile_decision],
        fail_once=True,
    )
    result_df = deliver(
        PopulationStream, data_dir, [mobile_decision, decision(4, start=None)]
    )
    actual = values(result_df, "cohort", "client_cnt", "email_cnt", "last_end_dt")
    assert actual == [(None, 2, 2, day(3)), ("2025-07", 2, 1, day(9))]


@pytest.mark.parametrize("options", [{"compact_every": 2}, {"rows_per_key": 1}])
def test_engagement_keeps_latest_event_by_event_time_not_arrival_order(
    deliver, sources, options
):
    deliver = partial(deliver, **options)
    data_dir = sources(
        assignments=[decision(1)],
        feedback_master=[recipient(1), recipient(2, address=1)],
    )
    deliver(EngagementStream, data_dir, [event(1, 2, 5), event(9, 1, 0)])
    result_df = deliver(
        EngagementStream, data_dir, [event(1, 2, 1), event(1, 1, None)], fail_once=True
    )
    actual = values(
        result_df,
        "clnt_no",
        "email_sent",
        "email_sent_dt",
        "email_opened_dt",
        "email_clicked",
    )
    assert actual == [("1", 1, None, day(5), 0), ("2", 1, None, day(5), 0)]


def test_restart_adds_new_wave_recipients_and_backfills_their_events(deliver, sources):
    new_tactic_id = "2025213AAA"
    deliver = partial(deliver, rows_per_key=2)
    initial_tables = {"assignments": [decision(1)], "feedback_master": [recipient(1)]}
    deliver(
        EngagementStream,
        sources(**initial_tables),
        [event(1, 1, 0), event(5, 1, 31, new_tactic_id)],
    )
    recipients = [
        *(recipient(client, address=1) for client in (1, 2, 3)),
        recipient(5, new_tactic_id),
        recipient(6, new_tactic_id),
    ]
    data_dir = sources(
        assignments=[decision(1), decision(5, tactic_id=new_tactic_id)],
        feedback_master=recipients,
    )
    actual = values(deliver(EngagementStream, data_dir, []), "clnt_no", "email_sent_dt")
    assert actual == [("1", day(0)), ("2", day(0)), ("3", day(0)), ("5", day(31))]


@pytest.mark.parametrize("rows_per_key", [0, 1000])
def test_late_arriving_transaction_moves_success_to_earlier_day(
    deliver, sources, rows_per_key
):
    deliver = partial(deliver, rows_per_key=rows_per_key)

    def get_cumulative_successes(curves_df, cohort):
        return [
            count
            for _, count in values(
                curves_df.filter(curves_df.cohort == cohort), "day", "success_cnt"
            )
        ]

    assignments = [
        decision(1),
        decision(1, treatmt_mn="other"),
        decision(2),
        decision(3, 31, 32),
    ]
    data_dir = sources(
        campaign_catalog=[campaign(primary="card_usage")], assignments=assignments
    )
    assert get_cumulative_successes(
        deliver(UsageCurveStream, data_dir, [purchase(1, 3), purchase(2, 9)]), "2025-07"
    ) == [0, 0, 0, 2]
    deliver(
        UsageCurveStream, data_dir, [purchase(1, 1), purchase(2, 2)], fail_once=True
    )
    result_df = deliver(UsageCurveStream, data_dir, [purchase(1, 2), purchase(2, 2)])
    assert (
        get_cumulative_successes(result_df, "2025-07"),
        get_cumulative_successes(result_df, "2025-08"),
    ) == ([0, 2, 3, 3], [0, 0])


@pytest.fixture
def usage_sources(sources):
    return partial(sources, campaign_catalog=[campaign(primary="card_usage")])


@pytest.mark.parametrize("rows_per_key", [1, 1000])
def test_usage_curves_reflect_new_late_and_deleted_assignments(
    spark, deliver, usage_sources, rows_per_key
):
    initial_assignments = [decision(1), decision(2), decision(3, end=9)]
    # The late assignments extend the curve to cover a previously out-of-range success and duplicate a stored window.
    updated_assignments = [
        *initial_assignments,
        decision(1, treatmt_mn="other"),
        *(decision(n, end=9) for n in (4, 5, 6)),
        decision(1, 31, 33),
    ]
    steps = [
        (
            initial_assignments,
            [purchase(1, 2), purchase(1, 32), purchase(3, 7), purchase(4, 5)],
        ),
        (updated_assignments, [purchase(1, 1), purchase(5, 0)]),
        (initial_assignments, []),
    ]
    data_dirs = {
        len(rows): usage_sources(assignments=rows)
        for rows in (initial_assignments, updated_assignments)
    }
    purchases = []
    for assignments, new_purchases in steps:
        result_df = deliver(
            UsageCurveStream,
            data_dirs[len(assignments)],
            new_purchases,
            rows_per_key=rows_per_key,
        )
        purchases += new_purchases
        batch_study = Study.open(
            spark, usage_sources(assignments=assignments, card_txns=purchases)
        )
        assert_tables_equal(result_df, batch_study.conversion_curves(PRIMARY))


@pytest.mark.parametrize(
    "stopped_at", ["usage_windows/fed", "usage_tally/staged", "usage_curves/staged"]
)
def test_wave_is_counted_once_after_failure_and_restart_with_new_wave(
    spark, deliver, usage_sources, monkeypatch, stopped_at
):
    deliver = partial(deliver, UsageCurveStream, rows_per_key=1)
    original_write = DataFrameWriter.parquet
    assignments = [
        decision(1),
        decision(1, 1, 4),
        decision(1, treatmt_mn="b"),
        decision(2),
        decision(1, treatmt_mn="c"),
    ]
    purchases = [purchase(1, 3), purchase(2, 2), purchase(1, 1)]

    def write_or_fail(writer, path, **options):
        if path.endswith(stopped_at):
            raise InterruptedError("stopped by the test")
        original_write(writer, path, **options)

    data_dir = usage_sources(assignments=assignments[:2])
    deliver(data_dir, purchases[:2])
    # Without a new wave, the micro-batch is the first to write to usage_tally, and it is replayed after the next wave.
    data_dir = (
        data_dir
        if stopped_at == "usage_tally/staged"
        else usage_sources(assignments=assignments[:4])
    )
    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_or_fail)
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="stopped by the test"
        ):
            deliver(data_dir, purchases[2:])
    data_dir = usage_sources(assignments=assignments, card_txns=purchases)
    assert_tables_equal(
        deliver(data_dir, []), Study.open(spark, data_dir).conversion_curves(PRIMARY)
    )


@pytest.mark.parametrize("clients", [20, 200])
def test_single_event_batch_writes_one_row_regardless_of_store_size(
    deliver, sources, tmp_path, clients
):
    client_ids = range(1, clients + 1)
    data_dir = sources(
        assignments=list(map(decision, client_ids)),
        feedback_master=list(map(recipient, client_ids)),
    )
    deliver(
        EngagementStream,
        data_dir,
        [event(client, 1, 0) for client in client_ids],
        compact_every=1,
    )
    assert (
        count_rows_written(
            tmp_path, lambda: deliver(EngagementStream, data_dir, [event(1, 2, 1)])
        )
        == 1
    )


@pytest.mark.parametrize("clients", [20, 200])
def test_single_transaction_batch_rewrites_only_affected_cohort(
    deliver, sources, tmp_path, clients
):
    data_dir = sources(
        campaign_catalog=[campaign(primary="card_usage")],
        assignments=list(map(decision, range(clients))),
    )
    deliver(
        UsageCurveStream, data_dir, [purchase(client, 3) for client in range(clients)]
    )
    # The curve has four daily rows and usage_tally has two. Both are written twice: staged, then published.
    assert count_rows_written(
        tmp_path, lambda: deliver(UsageCurveStream, data_dir, [purchase(1, 0)])
    ) == 2 * (4 + 2)


@pytest.mark.parametrize("clients", [500, 5000])
@pytest.mark.parametrize("job_type", [UsageCurveStream, EngagementStream])
def test_single_row_batch_has_bounded_reads_regardless_of_store_size(
    deliver, sources, meter, clients, job_type
):
    client_ids = range(1, clients + 1)
    make_row = purchase if job_type is UsageCurveStream else partial(event, code=2)
    data_dir = sources(
        campaign_catalog=[campaign(primary="card_usage")],
        assignments=list(map(decision, client_ids)),
        feedback_master=list(map(recipient, client_ids)),
    )
    deliver(job_type, data_dir, [make_row(client, on=2) for client in client_ids])
    with meter() as metrics:
        deliver(job_type, data_dir, [make_row(1, on=1)])
    assert 1 <= metrics["read"] <= 30 and metrics["shuffled"] <= 30


def test_usage_stream_does_not_shuffle_assignments_of_non_usage_campaigns(
    spark, sources, meter, tmp_path
):
    catalog = [
        campaign(primary="card_usage"),
        campaign("BBB", primary="card_activation"),
    ]
    other_assignments = [
        decision(client, tactic_id="2025182BBB") for client in range(1, 2001)
    ]
    data_dir = sources(
        campaign_catalog=catalog,
        assignments=[decision(1), decision(1), decision(2), *other_assignments],
    )
    job = UsageCurveStream(spark, Study.open(spark, data_dir), str(tmp_path))
    with meter() as metrics:
        job.prepare()
    assert metrics["shuffled"] <= 100
    assert values(job.read(), "mne", "day", "client_cnt", "success_cnt") == [
        ("AAA", n, 2, 0) for n in range(4)
    ]


def test_uses_rocksdb_state_store_regardless_of_session_config(
    spark, deliver, sources, tmp_path
):
    spark.conf.unset("spark.sql.streaming.stateStore.providerClass")
    deliver(WalletStream, sources(), [make_wallet_request(1, 0)])
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "progress" / "auth_log" / "offsets" / "0").read_text()
    )


def test_running_stream_processes_backlog_in_multiple_micro_batches(
    spark, sources, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for i in range(3):
        requests = [make_wallet_request(1, 0), make_wallet_request(2, i)]
        pq.write_table(
            make_arrow_table(SOURCE_SCHEMAS["auth_log"], requests),
            landing_dir / f"{i}.parquet",
        )
    job = WalletStream(spark, Study.open(spark, sources()), str(tmp_path))
    query = job.start(str(landing_dir), every="0 seconds", batch_bytes=1)
    query.processAllAvailable()
    query.stop()
    assert [
        progress.numInputRows
        for progress in query.recentProgress
        if progress.numInputRows
    ] == [2, 2, 2]
    assert values(job.read()) == [
        ("1", day(0)),
        ("2", day(0)),
        ("2", day(1)),
        ("2", day(2)),
    ]


def test_resume_fails_when_results_exist_without_checkpoint(
    spark, deliver, sources, tmp_path_factory, tmp_path
):
    data_dir = sources()
    deliver(WalletStream, data_dir, [make_wallet_request(1, 0)])
    copied_dir = tmp_path_factory.mktemp("moved") / "results"
    shutil.copytree(tmp_path, copied_dir, ignore=shutil.ignore_patterns("progress"))
    with pytest.raises(FileNotFoundError, match="saved progress"):
        WalletStream(spark, Study.open(spark, data_dir), str(copied_dir)).start(
            f"{copied_dir}/landing"
        )
