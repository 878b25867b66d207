"""Streaming jobs for email engagement, wallet provisioning, cell sizes and card usage curves.

Each job reads one source's Parquet files from a landing directory, reduces every micro-batch to its changed rows, and
writes them under the batch ID, so that a replayed batch is not double counted.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import replace
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cohortlift.functions.columns import explode_variants
from cohortlift.metric_library import CARD_USAGE, WALLET_PROVISIONING
from cohortlift.operators.assignments import (
    ASSIGNMENT_KEY,
    clean_decisions,
    with_derived_columns,
)
from cohortlift.operators.attribution import days_to_first_outcome
from cohortlift.operators.campaigns import PRIMARY, SECONDARY
from cohortlift.operators.curves import CURVE_KEYS, build_curves_from_counts
from cohortlift.operators.engagement import (
    EMAIL_EVENTS,
    RECIPIENT_KEYS,
    event_flag_columns,
    filter_identified_recipients,
    merge_engagement,
)
from cohortlift.operators.metrics import Metric, extract_all_outcomes
from cohortlift.operators.population import cell_sizes
from cohortlift.session import materialize
from cohortlift.sources import files
from cohortlift.sources.schemas import (
    CELL_KEYS,
    CURVES_SCHEMA,
    SOURCE_SCHEMAS,
    Schema,
    to_ddl,
)
from cohortlift.sources.tables import Tables, empty_table, fingerprint_tables
from cohortlift.sources.updatable import UpdatableTable
from cohortlift.streaming.state import MAX_STATE_ROWS_PER_KEY, KeyedTable
from cohortlift.study import Study

DEFAULT_BATCH_BYTES = 64 * 1024**3
COMPACTION_INTERVAL = 50
# State is retained for every key ever seen, which is too much to keep on the JVM heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics costs an extra lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

RECIPIENTS_SCHEMA = dict.fromkeys((*RECIPIENT_KEYS, "clnt_no"), "string")
ENGAGEMENT_SCHEMA = {
    "clnt_no": "string",
    "treatment_id": "string",
    **dict.fromkeys(EMAIL_EVENTS, "int"),
    **{f"{event}_dt": "date" for event in EMAIL_EVENTS},
    "launched": "string",
}
# A deployment ID starts with the year and day of year, so a prefix of this length identifies its launch date.
LAUNCH_PREFIX_LENGTH = 7

PROVISIONINGS_SCHEMA = {"clnt_no": "string", "success_dt": "date"}

CELL_SIZES_SCHEMA = {
    **dict.fromkeys(CELL_KEYS, "string"),
    "client_cnt": "bigint",
    "email_cnt": "bigint",
    "last_end_dt": "date",
}

# Assignments with the same values in these columns convert together, so they are stored as one row with a count.
WINDOW_KEYS = (
    *CURVE_KEYS,
    "clnt_no",
    "treatmt_strt_dt",
    "treatmt_end_dt",
    "window_days",
)
WINDOWS_SCHEMA = {
    **dict.fromkeys((*CURVE_KEYS, "clnt_no"), "string"),
    "treatmt_strt_dt": "date",
    "treatmt_end_dt": "date",
    "window_days": "int",
    "members": "bigint",
}
EVENT_COUNTS_SCHEMA = {
    **dict.fromkeys(CURVE_KEYS, "string"),
    "window_days": "int",
    "event_day": "int",
    "members": "bigint",
}


class StreamingJob(ABC):
    """Base class for jobs that read one source table as a file stream and the study's other tables as static data."""

    source: ClassVar[str]

    def __init__(self, spark: SparkSession, study: Study, output_dir: str):
        self.spark = spark
        self.study = study
        self.output_dir = output_dir

    def start(
        self,
        landing_dir: str,
        every: str | None = None,
        batch_bytes: int = DEFAULT_BATCH_BYTES,
    ) -> StreamingQuery:
        """Start streaming Parquet files from ``landing_dir``, resuming from the checkpoint in ``output_dir`` if any.

        ``every`` is the trigger interval, such as ``"5 minutes"``. Without it, the job processes the available files
        and stops. ``batch_bytes`` splits a backlog into several micro-batches. State is stored in RocksDB unless the
        session configures another state store provider.
        """
        checkpoint_dir = f"{self.output_dir}/progress/{self.source}"
        marker_path = f"{self.output_dir}/.{self.source}.started"
        if files.exists(self.spark, marker_path) and not files.exists(
            self.spark, checkpoint_dir
        ):
            # Batch IDs would restart at zero, and new batches would be mistaken for ones already written.
            raise FileNotFoundError(
                f"the saved progress in {checkpoint_dir} is gone; start again in a new output folder"
            )
        for setting, value in STATE_STORE_SETTINGS.items():
            self.spark.conf.set(setting, self.spark.conf.get(setting, value))
        self.prepare()
        reader = self.spark.readStream.schema(
            to_ddl(SOURCE_SCHEMAS[self.source])
        ).option("maxBytesPerTrigger", batch_bytes)
        tables = self.study.tables.with_tables(
            **{self.source: reader.parquet(landing_dir)}
        )
        query = (
            self.transform(tables.in_years(self.study.years))
            .writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(
                lambda batch_df, batch_id: self.store(batch_df, f"batch-{batch_id:09}")
            )
            .start()
        )
        files.write_json(self.spark, marker_path, {"stream": query.id})
        return query

    def prepare(self) -> None:
        """Write any data required before the first micro-batch. Does nothing by default."""
        return

    @abstractmethod
    def transform(self, tables: Tables) -> DataFrame:
        """Build the output stream from ``tables``, in which :attr:`source` is a streaming DataFrame."""

    @abstractmethod
    def store(self, batch_df: DataFrame, run_id: str) -> None:
        """Write one micro-batch. Must be idempotent, as a restart may replay the same batch and run ID."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""


class JournaledTable:
    """A merge-on-read table to which each micro-batch writes only its own changes, regardless of table size.

    Changes are appended to ``<folder>/journal`` and compacted into ``<folder>/rows`` every ``compact_every`` batches.
    ``merge_fn`` reduces rows to one per key and must be idempotent, like a minimum, so that replaying a batch is safe.
    Each compaction starts a new journal subdirectory; older ones can be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: Schema,
        partition_col: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        compact_every: int,
    ):
        self.compacted = UpdatableTable(spark, folder, schema, partition_col)
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._combine = merge_fn
        self._compact_every = compact_every

    def append(self, run_id: str, changes_df: DataFrame) -> None:
        """Write a batch's changes to the journal, overwriting any earlier attempt with the same run ID."""
        changes_df.write.parquet(f"{self._journal()}/{run_id}", mode="overwrite")

    def pending(self) -> DataFrame:
        """Return the changes written since the last compaction."""
        journal_dir = self._journal()
        paths = [
            f"{journal_dir}/{run_id}"
            for run_id in files.list_names(self._spark, journal_dir)
        ]
        if not paths:
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(to_ddl(self._schema)).parquet(*paths)

    def compact_if_due(self, run_id: str) -> None:
        """Upsert the journal into the affected partitions once it holds ``compact_every`` batches."""
        if len(files.list_names(self._spark, self._journal())) >= self._compact_every:
            self.compacted.upsert(run_id, self.pending(), self._combine)

    def _journal(self) -> str:
        return f"{self._folder}/journal/{len(self.compacted.finished_runs()):06}"


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first arrives.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task. An aggregation keeps the same state but
    combines duplicates map-side. A row is new when its minimum and maximum batch timestamps are equal. The batch
    timestamp is checkpointed, so a replayed batch emits the same rows.
    """
    return (
        stream_df.withColumn("batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter(col("is_new"))
        .drop("is_new")
    )


class EngagementStream(StreamingJob):
    """Maintains the ``<output_dir>/email_engagement`` table.

    The state store holds each address's clients along with its event flags and dates so far, so a micro-batch reads
    only its own events. Each batch appends rows for the affected addresses. Flags and dates never decrease, so reads
    merge the rows by taking the maximum. Compaction rewrites only the launch date partitions that had events.
    """

    source = "feedback_events"

    def __init__(
        self,
        spark: SparkSession,
        study: Study,
        output_dir: str,
        compact_every: int = COMPACTION_INTERVAL,
        rows_per_key: int = MAX_STATE_ROWS_PER_KEY,
    ):
        super().__init__(spark, study, output_dir)
        table_dir = f"{output_dir}/email_engagement"
        self._table = JournaledTable(
            spark,
            table_dir,
            ENGAGEMENT_SCHEMA,
            "launched",
            _merge_email_engagement,
            compact_every,
        )
        self._recipients = KeyedTable(
            spark,
            f"{output_dir}/email_recipients",
            RECIPIENTS_SCHEMA,
            RECIPIENT_KEYS,
            rows_per_key,
        )

    def prepare(self) -> None:
        """Load the recipients of new waves if their sources changed. Events that arrived earlier are then counted."""
        recipients_df = self.study.sources["feedback_master"]
        version = fingerprint_tables(recipients_df, self.study.sources["assignments"])
        if not self._recipients.is_at(version):
            emailed_df = filter_identified_recipients(recipients_df).join(
                self.study.email_deployments, "treatment_id", "left_semi"
            )
            self._recipients.add(version, emailed_df)

    def transform(self, tables: Tables) -> DataFrame:
        """Return the addresses with new events, with flags and dates aggregated over all their events."""
        flag_cols = event_flag_columns(EMAIL_EVENTS)
        events_df = (
            tables["feedback_events"]
            .withColumns(flag_cols)
            .select(*RECIPIENT_KEYS, *flag_cols)
        )
        return self._recipients.follow(
            events_df, {name: F.max(name) for name in flag_cols}
        )

    def store(self, batch_df: DataFrame, run_id: str) -> None:
        """Merge the flags and dates of the batch's addresses into their clients' stored engagement."""
        with self._recipients.rows_of(batch_df) as recipients_df:
            launch_prefix = rpad("treatment_id", LAUNCH_PREFIX_LENGTH, "_")
            self._table.append(
                run_id,
                _merge_email_engagement(
                    recipients_df.withColumn("launched", launch_prefix)
                ),
            )
        self._table.compact_if_due(run_id)

    def read(self) -> DataFrame:
        """Return the engagement for each client and email deployment with at least one event."""
        return _merge_email_engagement(
            self._table.compacted.read().union(self._table.pending())
        ).drop("launched")


def _merge_email_engagement(rows: DataFrame) -> DataFrame:
    return merge_engagement(rows, ("clnt_no", "treatment_id", "launched"), EMAIL_EVENTS)


class WalletStream(StreamingJob):
    """Appends each client and provisioning date to ``<output_dir>/wallet_outcomes`` exactly once."""

    source = "auth_log"

    def __init__(
        self,
        spark: SparkSession,
        study: Study,
        output_dir: str,
        metric: Metric = WALLET_PROVISIONING,
    ):
        super().__init__(spark, study, output_dir)
        self._metric = metric
        self._folder = files.claim_output_dir(spark, f"{output_dir}/wallet_outcomes")

    def transform(self, tables: Tables) -> DataFrame:
        """Return the qualifying requests, deduplicated by client and date."""
        return deduplicate_stream(
            extract_all_outcomes([self._metric], tables, countable=False)
            .select(*PROVISIONINGS_SCHEMA)
            .dropna()
        )

    def store(self, batch_df: DataFrame, run_id: str) -> None:
        """Write the batch to its own partition, so that a replay overwrites its rows instead of duplicating them."""
        batch_df.write.parquet(f"{self._folder}/run={run_id}", mode="overwrite")

    def read(self) -> DataFrame:
        """Return all provisionings written so far."""
        if not files.exists(self.spark, self._folder):
            return empty_table(self.spark, PROVISIONINGS_SCHEMA)
        return (
            self.spark.read.schema(to_ddl(PROVISIONINGS_SCHEMA))
            .parquet(self._folder)
            .select(*PROVISIONINGS_SCHEMA)
        )


class PopulationStream(StreamingJob):
    """Maintains the counts in ``<output_dir>/cell_sizes``. A decision reloaded weeks later is still counted once."""

    source = "assignments"

    def __init__(self, spark: SparkSession, study: Study, output_dir: str):
        super().__init__(spark, study, output_dir)
        self._table = UpdatableTable(
            spark, f"{output_dir}/cell_sizes", CELL_SIZES_SCHEMA, "cohort"
        )

    def transform(self, tables: Tables) -> DataFrame:
        """Return the assignments, deduplicated across all micro-batches."""
        return deduplicate_stream(
            clean_decisions(tables["assignments"], self.study.campaigns).select(
                *ASSIGNMENT_KEY
            )
        )

    def store(self, batch_df: DataFrame, run_id: str) -> None:
        """Add the new assignments to their cells' counts."""
        if run_id in self._table.finished_runs():
            # Already written before a restart. The batch must still be executed to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._table.upsert(
                run_id, cell_sizes(with_derived_columns(batch_df)), _sum_cell_sizes
            )

    def read(self) -> DataFrame:
        """Return the size of each cell."""
        return self._table.read()


def _sum_cell_sizes(sizes: DataFrame) -> DataFrame:
    return sizes.groupBy(*CELL_KEYS).agg(
        F.sum("client_cnt").alias("client_cnt"),
        F.sum("email_cnt").alias("email_cnt"),
        F.max("last_end_dt").alias("last_end_dt"),
    )


class UsageCurveStream(StreamingJob):
    """Maintains ``<output_dir>/usage_curves`` for every campaign goal measured by a transaction metric.

    The state store holds each client's treatment windows and transaction dates, with each date tagged by the timestamp
    of the micro-batch it arrived in. A batch therefore looks up only its own clients, and uses their state to detect
    first successes that are new or have moved to an earlier day. It applies these deltas to an event counts table,
    whose size depends on the campaign design rather than the number of clients, and rebuilds the curves of the
    affected cohorts.

    Windows are refreshed from the assignments whenever the job starts, so a cell has a curve before any transaction
    arrives. Earlier transactions are attributed to new waves and late-arriving assignments, and attribution is
    retracted for withdrawn assignments. Both use only the state, so no transaction is read twice.
    """

    source = "card_txns"

    def __init__(
        self,
        spark: SparkSession,
        study: Study,
        output_dir: str,
        metric: Metric = CARD_USAGE,
        rows_per_key: int = MAX_STATE_ROWS_PER_KEY,
    ):
        super().__init__(spark, study, output_dir)
        self._metric = metric
        self._windows = KeyedTable(
            spark,
            f"{output_dir}/usage_windows",
            WINDOWS_SCHEMA,
            ["clnt_no"],
            rows_per_key,
        )
        self._tally = UpdatableTable(
            spark, f"{output_dir}/usage_tally", EVENT_COUNTS_SCHEMA, "cohort"
        )
        self._curves = UpdatableTable(
            spark, f"{output_dir}/usage_curves", CURVES_SCHEMA, "cohort"
        )

    def prepare(self) -> None:
        """Sync the cell sizes and windows with the assignments if the assignments or the catalog have changed.

        Members are added to and removed from the event counts as unconverted (null ``event_day``). The next
        micro-batch corrects the counts for those who have a success.
        """
        if self._curves.finished_runs() and not self._tally.finished_runs():
            raise FileNotFoundError(
                f"the tally in {self.output_dir} is gone; start again in a new output folder"
            )
        version = fingerprint_tables(
            self.study.sources["assignments"], self.study.sources["campaign_catalog"]
        )
        if not self._windows.is_at(version):
            windows_df = materialize(
                self._targets()
                .dropna(subset=CURVE_KEYS)
                .select(*WINDOW_KEYS, lit(1).alias("members"))
            )
            retractions_df = self._tally.read().select(
                *CURVE_KEYS, "window_days", (-col("members")).alias("members")
            )
            deltas_df = retractions_df.union(
                windows_df.select(*retractions_df.columns)
            ).withColumn("event_day", lit(None).cast("int"))
            self._tally.upsert(
                f"assignments-{len(self._tally.finished_runs()):09}",
                _sum_count_deltas(deltas_df),
                _sum_count_deltas,
            )
            self._windows.recount(
                version, windows_df.filter(col("window_days") >= 0), "members"
            )
        self._redraw_curves()

    def transform(self, tables: Tables) -> DataFrame:
        """Return clients with new transactions, with their sorted current (``known``) and prior (``were_known``) dates.

        Rows are deduplicated by client and date; otherwise an active client's state would grow with every batch. The
        deduplication key is salted so that one card's transactions do not all go to a single task, which leaves at
        most one row per date and salt. It also spreads a client's dates over all tasks, each of which would build and
        shuffle a set of only one or two elements. The remaining rows, bounded by the number of calendar days, are
        therefore repartitioned by client before aggregation.
        """
        salt = spark_partition_id() % int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        batch_ts = current_timestamp()
        txn_dates_df = (
            extract_all_outcomes([self._metric], tables, countable=False)
            .dropna()
            .select("clnt_no", "success_dt", salt.alias("salt"))
            .dropDuplicates()
            .select("clnt_no", "success_dt")
            .repartition("clnt_no")
            .select(
                "clnt_no",
                struct("success_dt", batch_ts.alias("batch")).alias("sighting"),
            )
        )
        prior_entries = F.filter("sightings", lambda entry: entry["batch"] != batch_ts)
        return (
            self._windows.follow(
                txn_dates_df, {"sightings": sort_array(collect_set("sighting"))}
            )
            .withColumns(
                {
                    "known": col("sightings.success_dt"),
                    "were_known": prior_entries["success_dt"],
                }
            )
            .drop("sightings")
        )

    def store(self, batch_df: DataFrame, run_id: str) -> None:
        """Update the event counts and curves for members whose first success is new or has moved to an earlier day."""
        day_cols = {
            "first_day": days_to_first_outcome("known"),
            "counted_day": when(~col("is_new"), days_to_first_outcome("were_known")),
        }
        count_deltas = explode_variants(
            [
                {"event_day": col("first_day"), "members": col("members")},
                {"event_day": col("counted_day"), "members": -col("members")},
            ]
        )
        with self._windows.rows_of(batch_df) as windows_df:
            changed_df = windows_df.withColumns(day_cols).filter(
                ~col("first_day").eqNullSafe(col("counted_day"))
            )
            self._tally.upsert(
                run_id,
                _sum_count_deltas(
                    changed_df.select(*CURVE_KEYS, "window_days", count_deltas)
                ),
                _sum_count_deltas,
            )
        self._redraw_curves()

    def read(self) -> DataFrame:
        """Return the current usage curves."""
        return self._curves.read()

    def _targets(self) -> DataFrame:
        """Return one row per assignment and goal measured by the metric. The campaign filter is pushed to the scan."""
        goals_df = self.study.goals(PRIMARY, SECONDARY).filter(
            col("metric_name") == self._metric.name
        )
        campaign_codes = [
            code for (code,) in goals_df.select("mne").distinct().collect()
        ]
        return replace(self.study, campaigns=campaign_codes).assignments.join(
            goals_df, "mne"
        )

    def _redraw_curves(self) -> None:
        """Rebuild the curves for each unapplied event counts run. Also recovers from a crash between the two writes."""
        for run_id in sorted(
            set(self._tally.finished_runs()) - set(self._curves.finished_runs())
        ):
            cohorts = self._tally.record(run_id)["partitions"]
            self._curves.replace(
                run_id, build_curves_from_counts(self._tally.read(cohorts)), cohorts
            )


def _sum_count_deltas(counts: DataFrame) -> DataFrame:
    totals_df = counts.groupBy(*CURVE_KEYS, "window_days", "event_day").agg(
        F.sum("members").alias("members")
    )
    return totals_df.filter(col("members") != 0)
