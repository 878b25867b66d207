"""Persistent state for incremental curve refreshes, so each run processes only new loads and the affected clients.

Curves are built from additive counts. A new assignment increments a count, and an outcome that predates an
assignment's current first success moves it from one day's count to another. To detect these changes, the ledger stores:

- ``windows``: one row per assignment and goal with its first success day, partitioned by campaign and cohort;
- ``outcomes``: each client's outcome dates, partitioned by month, for attribution to late-arriving assignments;
- ``tally`` and ``outline``: the aggregated counts behind the curves, and the deployments of each cohort.

The first two tables are keyed by client (:mod:`cohortlift.sources.keyed`), so a small load reads only the Parquet pages
that contain its clients. A large load scans the affected cohort and month partitions but shuffles only its clients'
rows.

Each run writes its own directory in each table and never modifies another. The run record lists the committed
directories, so output from an interrupted run is never read, and directories not in the latest record can be expired.
"""

import hashlib
import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    concat,
    least,
    lit,
    md5,
    struct,
    to_date,
    to_json,
    unhex,
    when,
    xxhash64,
)

from cohortlift.functions.columns import explode_variants, month_label
from cohortlift.operators.assignments import ASSIGNMENT_KEY
from cohortlift.operators.attribution import (
    TIMELINE_KEY,
    count_daily_outcomes,
    attribute_first_success,
)
from cohortlift.operators.bloom import BloomFilter
from cohortlift.operators.campaigns import PRIMARY, SECONDARY
from cohortlift.operators.curves import CURVE_KEYS
from cohortlift.operators.joins import mark_hot_keys
from cohortlift.session import run_concurrently, materialize
from cohortlift.sources import files
from cohortlift.sources.keyed import SLOT, SLOTS, near_keys, write_keyed
from cohortlift.sources.schemas import ARRIVAL_DATE_COLUMNS, OUTCOMES_SCHEMA, to_ddl
from cohortlift.sources.tables import empty_table
from cohortlift.study import Study

log = logging.getLogger(__name__)

WINDOW_SCHEMA = {
    "assignment": "binary",
    **dict.fromkeys(
        (*CURVE_KEYS, *TIMELINE_KEY, "tactic_id", "tactic_cell_cd"), "string"
    ),
    "treatmt_strt_dt": "date",
    "treatmt_end_dt": "date",
    "window_days": "int",
}
DEPLOYMENT_KEY = ("mne", "cohort", "tactic_id")
COUNTS_KEY = (*CURVE_KEYS, "window_days", "event_day")
_PARTITION_SCHEMA = {SLOT: "int", "part": "string"}
TABLE_SCHEMAS = {
    "windows": {
        **WINDOW_SCHEMA,
        "event_day": "int",
        "previous_day": "int",
        "is_new": "boolean",
        **_PARTITION_SCHEMA,
    },
    "outcomes": {**OUTCOMES_SCHEMA, **_PARTITION_SCHEMA},
    "tally": {
        **dict.fromkeys(CURVE_KEYS, "string"),
        "window_days": "int",
        "event_day": "int",
        "members": "bigint",
    },
    "outline": {
        **dict.fromkeys(DEPLOYMENT_KEY, "string"),
        "is_email": "boolean",
        "treatmt_end_dt": "date",
    },
}
# Each run reads the directories of all previous runs, so the ledger is fully rebuilt after this many runs.
LONGEST_CHAIN = 100
_UNDATED_PARTITION = "undated"


class CurveLedger:
    """Incremental refresh state stored in ``folder`` and described by a previous run's ``record``; empty without one."""

    def __init__(
        self, study: Study, folder: str, record: Mapping[str, Any] | None = None
    ):
        self._study = study
        self._spark = study.catalog.sparkSession
        self._folder = files.claim_output_dir(self._spark, folder)
        self.record = record or {"runs": [], "loads": {}, "definition": None}

    @property
    def tally(self) -> DataFrame:
        """Aggregated conversion curve counts for all open cohorts."""
        return self._read("tally", self.record["runs"][-1:])

    @property
    def outline(self) -> DataFrame:
        """The ``is_email`` flag and latest ``treatmt_end_dt`` per cohort and deployment, including closed cohorts."""
        return self._read("outline", self.record["runs"][-1:])

    def population(self, closed_cohorts: DataFrame) -> DataFrame:
        """Return the assignments of the measured campaigns, excluding ``closed_cohorts``."""
        windows = self._read("windows", self.record["runs"]).filter(
            ~col("part").isin(_list_cohort_partitions(closed_cohorts))
        )
        assignments = windows.filter(col("is_new") & (col("metric") == PRIMARY)).drop(
            "metric", "event_day"
        )
        return mark_hot_keys(assignments, "clnt_no")

    def advance(self, run: str, closed_cohorts: DataFrame) -> None:
        """Ingest the data loaded since the last run, skipping ``closed_cohorts`` (``mne``, ``cohort``).

        New loads are detected by counting each source's rows per load date, which reads a single column, or only the
        Parquet footers if the source is partitioned by day. A load date whose count increased is fully reprocessed.
        This is idempotent: assignments are deduplicated by hash, and first successes are minimums. If a count has
        decreased, or a metric or a campaign's goals have changed, the ledger is rebuilt from all loads. In-place
        updates to rows are not detected.
        """
        fingerprint, *row_counts = run_concurrently(
            self._definition, *(partial(self._rows_per_day, s) for s in self._arrivals)
        )
        loads = dict(zip(self._arrivals, row_counts, strict=True))
        seen = self.record["loads"]
        previous_runs = self.record["runs"]
        is_outdated = fingerprint != self.record[
            "definition"
        ] or _has_row_count_decreased(loads, seen)
        if previous_runs and (is_outdated or len(previous_runs) >= LONGEST_CHAIN):
            log.warning(
                "The ledger is %s, and starts anew from all loads",
                "outdated" if is_outdated else "long",
            )
            seen, previous_runs = {}, []
        incremental_study = (
            self._new_loads(loads, seen) if previous_runs else self._study
        )
        is_open = ~col("part").isin(_list_cohort_partitions(closed_cohorts))

        daily_outcomes, incoming_windows = run_concurrently(
            lambda: self._write(
                "outcomes",
                run,
                count_daily_outcomes(incremental_study.outcomes()),
                month_label("success_dt"),
            ),
            lambda: _build_new_windows(incremental_study).filter(is_open),
        )
        if previous_runs:
            windows = self._affected_windows(
                incoming_windows,
                daily_outcomes,
                self._read("windows", previous_runs).filter(is_open),
            )
            daily_outcomes = daily_outcomes.union(
                self._earlier_outcomes(windows.filter(col("is_new")), previous_runs)
            )
        else:
            windows = incoming_windows
        previous_day = col("previous_day")
        changes = (
            attribute_first_success(windows, daily_outcomes)
            .withColumn("event_day", least("days_to_first_success", previous_day))
            .filter(col("is_new") | ~col("event_day").eqNullSafe(previous_day))
        )
        changes = self._write("windows", run, changes, _cohort_partition())
        counts = _apply_count_deltas(
            self._read("tally", previous_runs[-1:]), changes
        ).withColumn("part", _cohort_partition())
        deployments = _merge_deployment_summaries(
            self._read("outline", previous_runs[-1:]), incremental_study.outline
        )
        summaries = {"tally": counts.filter(is_open), "outline": deployments}
        run_concurrently(
            *(partial(self._write, table, run, df) for table, df in summaries.items())
        )
        self.record = {
            "runs": [*previous_runs, run],
            "loads": loads,
            "definition": fingerprint,
        }

    @property
    def _arrivals(self) -> dict[str, str]:
        """Mapping from each incrementally loaded source to its arrival date column."""
        date_columns = {
            metric.source: ARRIVAL_DATE_COLUMNS.get(metric.source, metric.date_field)
            for metric in self._study.metrics
        }
        return {"assignments": ARRIVAL_DATE_COLUMNS["assignments"], **date_columns}

    def _rows_per_day(self, source: str) -> dict[str, int]:
        counts = (
            self._study.sources[source].groupBy(to_date(self._arrivals[source])).count()
        )
        return {
            str(day or _UNDATED_PARTITION): row_count
            for day, row_count in counts.collect()
        }

    def _definition(self) -> str:
        """Hash everything the stored rows depend on: the metrics, their lookup tables, goals and storage layout."""
        study = self._study
        lookup_tables = sorted(
            {metric.listed_in.table for metric in study.metrics if metric.listed_in}
        )
        tables = [
            study.goals(PRIMARY, SECONDARY),
            *(study.sources[name] for name in lookup_tables),
        ]
        checksums = [
            table.agg(F.sum(xxhash64("*").cast("decimal(38,0)"))).first()[0]
            for table in tables
        ]
        return hashlib.sha256(
            repr([*study.metrics, *checksums, TABLE_SCHEMAS, SLOTS]).encode()
        ).hexdigest()

    def _new_loads(
        self,
        loads: Mapping[str, Mapping[str, int]],
        seen: Mapping[str, Mapping[str, int]],
    ) -> Study:
        """Return the study filtered to load dates that are new or have gained rows."""
        sources = {}
        for source, date_col in self._arrivals.items():
            changed_days = {
                day
                for day, row_count in loads[source].items()
                if row_count != seen[source].get(day)
            }
            load_date = to_date(date_col)
            is_new = load_date.isin(
                sorted(
                    date.fromisoformat(day)
                    for day in changed_days - {_UNDATED_PARTITION}
                )
            )
            sources[source] = self._study.tables[source].filter(
                is_new | load_date.isNull()
                if _UNDATED_PARTITION in changed_days
                else is_new
            )
        return replace(self._study, tables=self._study.tables.with_tables(**sources))

    def _affected_windows(
        self, incoming: DataFrame, new_outcomes: DataFrame, stored: DataFrame
    ) -> DataFrame:
        """Merge incoming windows with the stored windows that they may duplicate or that may contain a new outcome."""
        incoming = materialize(incoming)
        may_be_duplicate = col("part").isin(_list_cohort_partitions(incoming))
        # Use two scans: an OR across partition and data columns would prevent both partition pruning and pushdown.
        candidates = stored.filter(may_be_duplicate).union(
            stored.filter(~may_be_duplicate & _overlaps_outcome_range(new_outcomes))
        )
        clients = incoming.select(*TIMELINE_KEY).union(
            new_outcomes.select(*TIMELINE_KEY)
        )
        # Assignments with a null client have no outcomes, but can still be reloaded and need deduplication.
        existing = _filter_by_clients(
            candidates, clients, unless=col("clnt_no").isNull()
        )
        existing = existing.withColumns(
            {"previous_day": col("event_day"), "is_new": lit(False)}
        )
        merged = (
            incoming.union(existing.select(*incoming.columns))
            .groupBy(*WINDOW_SCHEMA)
            .agg(
                F.min("previous_day").alias("previous_day"),
                bool_and("is_new").alias("is_new"),
            )
        )
        return mark_hot_keys(materialize(merged), "clnt_no")

    def _earlier_outcomes(self, windows: DataFrame, runs: Sequence[str]) -> DataFrame:
        """Read stored outcomes for the clients in ``windows``, scanning only the month partitions the windows span."""
        month_ranges = (
            windows.groupBy("metric_name", "cohort")
            .agg(month_label(F.max("treatmt_end_dt")))
            .dropna()
            .collect()
        )
        predicates = (
            (col("metric_name") == name) & col("part").between(first, last)
            for name, first, last in month_ranges
        )
        stored = self._read("outcomes", runs).filter(
            reduce(or_, predicates, lit(False))
        )
        return _filter_by_clients(stored, windows.select(*TIMELINE_KEY))

    def _read(self, table: str, runs: Sequence[str]) -> DataFrame:
        if not runs:
            return empty_table(self._spark, TABLE_SCHEMAS[table])
        reader = self._spark.read.schema(to_ddl(TABLE_SCHEMAS[table])).option(
            "basePath", f"{self._folder}/{table}"
        )
        return reader.parquet(
            *(f"{self._folder}/{table}/run={run}" for run in runs)
        ).select(*TABLE_SCHEMAS[table])

    def _write(
        self, table: str, run: str, df: DataFrame, part: Column | None = None
    ) -> DataFrame:
        path = f"{self._folder}/{table}/run={run}"
        columns = [
            name for name in TABLE_SCHEMAS[table] if name not in _PARTITION_SCHEMA
        ]
        if part is None:
            df.select(*columns).hint("rebalance").write.parquet(path)
        else:
            write_keyed(
                df.select(*columns, part.alias("part")), path, "clnt_no", ["part"]
            )
        return self._read(table, [run])


def _cohort_partition() -> Column:
    """Build the partition value for a cohort. The campaign code is hex-encoded because it may contain any character."""
    return concat("cohort", lit("_"), F.hex("mne"))


def _list_cohort_partitions(cohorts: DataFrame) -> list[str]:
    return [
        partition
        for (partition,) in cohorts.select(_cohort_partition()).distinct().collect()
    ]


def _overlaps_outcome_range(outcomes: DataFrame) -> Column:
    """Check whether a window overlaps the date range of its metric's outcomes."""
    date_ranges = (
        outcomes.groupBy("metric_name")
        .agg(F.min("success_dt"), F.max("success_dt"))
        .collect()
    )
    start = col("treatmt_strt_dt")
    end = col("treatmt_end_dt")
    overlaps = (
        (col("metric_name") == name) & (start <= last) & (end >= first)
        for name, first, last in date_ranges
    )
    return reduce(or_, overlaps, lit(False))


def _filter_by_clients(
    df: DataFrame, clients: DataFrame, unless: Column | None = None
) -> DataFrame:
    """Filter to the given clients using Parquet page skipping and a Bloom filter. A few false positives may remain."""
    page_filter, bloom_filter = run_concurrently(
        partial(near_keys, clients, "clnt_no"), partial(BloomFilter.of, clients)
    )
    return bloom_filter.prune(df.filter(page_filter), unless)


def _has_row_count_decreased(
    loads: Mapping[str, Mapping[str, int]], seen: Mapping[str, Mapping[str, int]]
) -> bool:
    return any(
        loads[source].get(day, 0) < row_count
        for source, daily_counts in seen.items()
        for day, row_count in daily_counts.items()
    )


def _build_new_windows(study: Study) -> DataFrame:
    """Build one attribution window per assignment and goal, flagged as new."""
    return (
        study.targets(PRIMARY, SECONDARY)
        .filter(col("cohort").isNotNull())
        .withColumn("assignment", unhex(md5(to_json(struct(*ASSIGNMENT_KEY)))))
        .select(*WINDOW_SCHEMA)
        .withColumns(
            {
                "previous_day": lit(None).cast("int"),
                "is_new": lit(True),
                "part": _cohort_partition(),
            }
        )
    )


def _apply_count_deltas(tally: DataFrame, changes: DataFrame) -> DataFrame:
    """Increment the count for each changed window's ``event_day`` and, unless it is new, decrement ``previous_day``'s."""
    delta_generator = explode_variants(
        [
            {"event_day": col("event_day"), "members": 1},
            {
                "event_day": col("previous_day"),
                "members": when(col("is_new"), 0).otherwise(-1),
            },
        ]
    )
    deltas = changes.select(*CURVE_KEYS, "window_days", delta_generator)
    return (
        tally.union(deltas)
        .groupBy(*COUNTS_KEY)
        .agg(F.sum("members").alias("members"))
        .filter(col("members") > 0)
    )


def _merge_deployment_summaries(stored: DataFrame, new: DataFrame) -> DataFrame:
    return (
        stored.union(new.select(*stored.columns))
        .groupBy(*DEPLOYMENT_KEY)
        .agg(
            bool_or("is_email").alias("is_email"),
            F.max("treatmt_end_dt").alias("treatmt_end_dt"),
        )
    )
