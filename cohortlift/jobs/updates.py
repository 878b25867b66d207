"""Scheduled jobs that maintain three stored tables. Each is safe to rerun after an interruption.

- Curated outcomes: every success metric precomputed, for later runs to read instead of the raw sources.
- Published curves: refreshed in full, or incrementally for new and active cohorts only.
- Offer history: the latest record of every offer ever seen, retained after the source purges its snapshots.
"""

import logging
from dataclasses import replace
from datetime import UTC, date, datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    size,
    struct,
    to_date,
    when,
)

import cohortlift
from cohortlift.functions.columns import month_label
from cohortlift.jobs.ledger import CurveLedger
from cohortlift.operators.attribution import count_daily_outcomes
from cohortlift.operators.campaigns import PRIMARY, SECONDARY
from cohortlift.operators.curves import CURVE_KEYS, build_curves_from_counts, tally
from cohortlift.operators.engagement import (
    EMAIL_EVENTS,
    EMAIL_SENT_CURVE,
    count_email_events,
)
from cohortlift.operators.joins import broadcast_if_small
from cohortlift.operators.offers import OFFER_KEYS, list_snapshot_dates
from cohortlift.operators.quality import require_valid_curves
from cohortlift.session import materialize
from cohortlift.sources.bucketed import save_bucketed
from cohortlift.sources.schemas import (
    ARRIVAL_DATE_COLUMNS,
    CURVES_SCHEMA,
    OUTCOMES_SCHEMA,
    SOURCE_SCHEMAS,
)
from cohortlift.sources.updatable import UpdatableTable
from cohortlift.study import Study
from cohortlift.validation import require_columns

MERGED_OUTCOMES_SCHEMA = {
    **OUTCOMES_SCHEMA,
    "outcome_cnt": "bigint",
    "first_run": "int",
    "last_run": "int",
    "success_month": "string",
}

log = logging.getLogger(__name__)

ACTIVE, CLOSED = "ACTIVE", "CLOSED"
COHORT = ["mne", "cohort"]
STORED_CURVES_SCHEMA = {**CURVES_SCHEMA, "run_date": "date", "cohort_status": "string"}

# Columns retained in the history, in tie-break order for duplicate rows within a snapshot.
OFFER_RECORD_COLUMNS = (
    "updt_tmstmp",
    "offr_sts_cd",
    "offr_reas_cd",
    "chnl_cd",
    "tactic_id",
)
OFFER_HISTORY_SCHEMA = {
    **{
        field: SOURCE_SCHEMAS["offer_snapshots"][field]
        for field in (*OFFER_KEYS, *OFFER_RECORD_COLUMNS)
    },
    "first_seen": "date",
    "last_seen": "date",
    "snapshot_cnt": "bigint",
    "first_month": "string",
}


def build_curated_outcomes(
    study: Study, output_dir: str, buckets: int | None = None
) -> DataFrame:
    """Write one row per client, metric and outcome date to ``<output_dir>/outcomes`` and return the stored table.

    The table is bucketed by client and sorted by client and date. A study that uses it as ``stored_outcomes``, from
    here or through :func:`cohortlift.sources.bucketed.read_bucketed`, shuffles only the assignments side of the join.
    """
    daily_outcomes = count_daily_outcomes(study.outcomes()).select(
        *OUTCOMES_SCHEMA, lit(1).alias("success_flag")
    )
    return save_bucketed(
        daily_outcomes,
        f"{output_dir}/outcomes",
        ["clnt_no", "success_dt"],
        "metric_name",
        buckets,
    )


def merged_outcomes(spark: SparkSession, output_dir: str) -> UpdatableTable:
    """Return the target table of :func:`merge_outcomes`, partitioned by month so a merge rewrites little of it."""
    return UpdatableTable(
        spark, f"{output_dir}/merged_outcomes", MERGED_OUTCOMES_SCHEMA, "success_month"
    )


def merge_outcomes(
    study: Study, table: UpdatableTable, through: date | None = None
) -> bool:
    """Upsert the outcomes loaded since the last run, optionally up to a date. Return whether a new run was committed.

    Each run records a watermark per source, the latest load date it actually merged, and the next run starts after it.
    So no load is skipped or double-counted, a source may lag behind the others, and reruns are idempotent. A day's
    load is assumed to be complete: while one is still being written, pass the last complete date as ``through``.
    """
    runs = table.finished_runs()
    last_run = (
        table.record(runs[-1])
        if runs
        else {"merged_through": {}, "asked_through": None}
    )
    watermarks = dict(last_run["merged_through"])
    new_loads = {}
    load_date_cols = {
        metric.source: ARRIVAL_DATE_COLUMNS.get(metric.source, metric.date_field)
        for metric in study.metrics
    }
    for source, date_col in load_date_cols.items():
        source_df = study.sources[source]
        load_date = to_date(date_col)
        if source in watermarks:
            source_df = source_df.filter(
                load_date > date.fromisoformat(watermarks[source])
            )
        if through:
            source_df = source_df.filter(load_date <= through)
        if max_load_date := source_df.agg(F.max(load_date)).first()[0]:
            watermarks[source] = max_load_date.isoformat()
        new_loads[source] = source_df.filter(load_date <= lit(max_load_date))

    # A new date without loads still commits a run, so that runs stay aligned with the schedule.
    requested_through = max(
        filter(None, [last_run["asked_through"], through and through.isoformat()]),
        default=None,
    )
    if (watermarks, requested_through) == (
        last_run["merged_through"],
        last_run["asked_through"],
    ):
        return False
    run_id = len(runs) + 1
    outcomes = replace(study, tables=study.tables.with_tables(**new_loads)).outcomes(
        countable=True
    )
    extra_cols = {
        "first_run": lit(run_id),
        "last_run": lit(run_id),
        "success_month": month_label("success_dt"),
    }
    metadata = {"merged_through": watermarks, "asked_through": requested_through}
    table.upsert(
        f"{run_id:06}",
        count_daily_outcomes(outcomes).withColumns(extra_cols),
        _aggregate_outcome_counts,
        metadata,
    )
    return True


def _aggregate_outcome_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*OUTCOMES_SCHEMA, "success_month").agg(
        F.sum("outcome_cnt").alias("outcome_cnt"),
        F.min("first_run").alias("first_run"),
        F.max("last_run").alias("last_run"),
    )


def curve_table(spark: SparkSession, output_dir: str) -> UpdatableTable:
    """Return the published curve table, partitioned by cohort. Each run records its version, time, years and row counts."""
    return UpdatableTable(
        spark, f"{output_dir}/curve_table", STORED_CURVES_SCHEMA, "cohort"
    )


def cohort_status(
    outline: DataFrame, measured_campaigns: DataFrame, run_date: date
) -> DataFrame:
    """Return the status per measured campaign and cohort: ``CLOSED`` once its last window has ended, else ``ACTIVE``."""
    status = when(F.max("treatmt_end_dt") < run_date, CLOSED).otherwise(ACTIVE)
    cohorts = (
        outline.dropna(subset=COHORT)
        .groupBy(*COHORT)
        .agg(status.alias("cohort_status"))
    )
    return cohorts.join(measured_campaigns.select("mne"), "mne")


def refresh_curves(
    study: Study,
    output_dir: str,
    run_date: date,
    mode: Literal["full", "incremental"] = "incremental",
    engagement: bool = True,
) -> DataFrame:
    """Refresh the curve table and return it. If any curve violates a data quality rule, the run fails before publishing.

    A ``full`` run overwrites every cohort. An ``incremental`` run keeps cohorts stored as closed, even if they have
    late-arriving data, and overwrites each of the others entirely, since one more assignment changes every day of a
    curve. With raw sources, it adds the new loads to the running counts in a :class:`CurveLedger`. Stored outcomes do
    not identify new rows, so they are read from the oldest open cohort onward. In both cases, email feedback is read
    only for open cohorts. A study restricted to specific campaigns leaves the other campaigns unchanged.
    """
    if mode not in ("full", "incremental"):
        raise ValueError(f"unknown mode {mode!r}; choose full or incremental")
    started_at = datetime.now(UTC)
    run_id = f"{started_at:%Y%m%dT%H%M%S%f}"
    table = curve_table(study.catalog.sparkSession, output_dir)
    previous_runs = table.finished_runs()[-1:] if mode == "incremental" else []
    is_frozen = (
        lit(False)
        if study.campaigns is None
        else ~col("mne").isin(list(study.campaigns))
    )
    if previous_runs:
        is_frozen |= col("cohort_status") == CLOSED
    existing = table.read(None if previous_runs else []).filter(col("day") == 0)
    existing = materialize(
        existing.select(*COHORT, "cohort_status", "metric").distinct()
    )
    frozen_cohorts = existing.filter(is_frozen)

    ledger = None
    if study.stored_outcomes is None:
        ledger_state = (
            table.record(previous_runs[0]).get("ledger") if previous_runs else None
        )
        ledger = CurveLedger(study, f"{output_dir}/curve_ledger", ledger_state)
        ledger.advance(run_id, frozen_cohorts)
    outline = ledger.outline if ledger else study.outline
    to_refresh = broadcast_if_small(
        cohort_status(outline, study.measured, run_date).join(
            frozen_cohorts, COHORT, "left_anti"
        )
    )
    partitions = (
        table.partitions_of(
            to_refresh.unionByName(existing.filter(~is_frozen).drop("metric"))
        )
        if previous_runs
        else None
    )
    if previous_runs and not ledger:
        is_recent = col("success_dt") >= lit(min(partitions, default=None)).cast("date")
        study = replace(
            study,
            cohorts=to_refresh.select(*COHORT),
            stored_outcomes=study.stored_outcomes.filter(is_recent),
        )
    counts = (
        ledger.tally
        if ledger
        else tally(study.successes(PRIMARY, SECONDARY), CURVE_KEYS)
    )

    email_cohorts = existing.filter(col("metric") == EMAIL_SENT_CURVE.metric)
    if (
        engagement
        and not (
            deployments := _get_required_email_deployments(
                outline, to_refresh, email_cohorts
            )
        ).isEmpty()
    ):
        feedback = materialize(study.feedback(EMAIL_EVENTS, deployments))
        population = ledger.population(frozen_cohorts) if ledger else study.population
        counts = counts.unionByName(
            count_email_events(population, feedback, also_reported=email_cohorts)
        )

    retained_curves = table.read(partitions).filter(is_frozen)
    new_curves = materialize(
        build_curves_from_counts(counts)
        .withColumn("run_date", lit(run_date))
        .join(to_refresh, COHORT)
    )
    metadata = {
        "version": cohortlift.__version__,
        "mode": mode,
        "run_date": run_date,
        "started_at": started_at.isoformat(),
        "years": study.years and list(study.years),
        "rows_computed": require_valid_curves(new_curves),
        "rows_carried_over": retained_curves.count(),
        "ledger": ledger and ledger.record,
    }
    table.replace(run_id, new_curves.unionByName(retained_curves), partitions, metadata)
    log.info("Published %d curve rows (%s run)", metadata["rows_computed"], mode)
    return table.read()


def _get_required_email_deployments(
    outline: DataFrame, to_refresh: DataFrame, email_cohorts: DataFrame
) -> DataFrame:
    """Return the ``treatment_id`` of each email deployment that the cohorts being refreshed depend on.

    These are the cohorts' own deployments, plus all deployments of a campaign that is not yet in ``email_cohorts``,
    since feedback on any of them gives the campaign email curves.
    """
    email_tactics = outline.filter(col("is_email")).select("mne", "tactic_id")
    cohort_tactics = email_tactics.join(
        outline.join(to_refresh, COHORT, "left_semi"), ["mne", "tactic_id"], "left_semi"
    )
    unreported_tactics = email_tactics.join(to_refresh, "mne", "left_semi").join(
        email_cohorts, "mne", "left_anti"
    )
    return broadcast_if_small(
        cohort_tactics.union(unreported_tactics)
        .select(col("tactic_id").alias("treatment_id"))
        .distinct()
    )


class OfferHistory:
    """The offer history table in an output directory.

    An offer stays in the partition of the month it first appeared, so months whose offers have all expired are not
    rewritten. Each run's ID is the date of the last snapshot it merged, which is the watermark for the next run.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._table = UpdatableTable(
            spark, f"{output_dir}/offer_history", OFFER_HISTORY_SCHEMA, "first_month"
        )

    @property
    def merged_through(self) -> date | None:
        """The date of the last merged snapshot."""
        return max(map(date.fromisoformat, self._table.finished_runs()), default=None)

    def read(self) -> DataFrame:
        """Return all offers. ``is_current`` is derived on read, since storing it would require rewriting every row."""
        is_current = col("last_seen") == lit(self.merged_through).cast("date")
        return (
            self._table.read().drop("first_month").withColumn("is_current", is_current)
        )

    def merge(self, snapshots: DataFrame, through: date | None = None) -> list[date]:
        """Upsert the snapshots after the watermark, optionally up to a date, and return their dates."""
        require_columns(
            snapshots,
            (*OFFER_KEYS, *OFFER_RECORD_COLUMNS, "effectdate"),
            "offer history",
        )
        if self.merged_through:
            snapshots = snapshots.filter(col("effectdate") > self.merged_through)
        snapshot_dates = [
            day
            for day in list_snapshot_dates(snapshots)
            if through is None or day <= through
        ]
        if not snapshot_dates:
            return snapshot_dates
        latest_offers = (
            snapshots.filter(col("effectdate") <= snapshot_dates[-1])
            .dropna(subset=list(OFFER_KEYS))
            .groupBy(*OFFER_KEYS)
            .agg(
                F.max(
                    struct(col("effectdate").alias("last_seen"), *OFFER_RECORD_COLUMNS)
                ).alias("latest"),
                F.min("effectdate").alias("first_seen"),
                size(collect_set("effectdate")).cast("bigint").alias("snapshot_cnt"),
            )
            .select(*OFFER_KEYS, "latest.*", "first_seen", "snapshot_cnt")
        )
        updates = latest_offers.join(
            self._table.read().select(*OFFER_KEYS, "first_month"),
            list(OFFER_KEYS),
            "left",
        )
        updates = updates.withColumn(
            "first_month", coalesce("first_month", month_label("first_seen"))
        )
        self._table.upsert(
            snapshot_dates[-1].isoformat(),
            updates,
            _get_latest_records,
            {"snapshots": snapshot_dates},
        )
        return snapshot_dates


def _get_latest_records(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(*OFFER_KEYS, "first_month")
        .agg(
            F.max(struct("last_seen", *OFFER_RECORD_COLUMNS)).alias("latest"),
            F.min("first_seen").alias("first_seen"),
            F.sum("snapshot_cnt").alias("snapshot_cnt"),
        )
        .select("*", "latest.*")
    )
