"""Queries over the daily offer snapshots."""

from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cohortlift.jobs.register import build_register
from cohortlift.jobs.updates import OfferHistory
from cohortlift.operators import offers
from cohortlift.operators.assignments import CONTACT_KEY
from cohortlift.session import resolve_output_dir
from cohortlift.sources.schemas import CELL_KEYS
from cohortlift.sources.tables import Tables
from cohortlift.study import DEFAULT_RUN_DATE, Study


def latest_offer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest offer snapshot with its date strings parsed as dates."""
    return offers.with_offer_dates(
        offers.get_latest_snapshot(_load_snapshots(spark, data_dir))
    ).select(
        "offr_id",
        "clnt_id",
        "tactic_id",
        "chnl_cd",
        "delvry_mthd_cd",
        "offr_sts_cd",
        "offr_reas_cd",
        "treatmt_dtl",
        "offr_strt_dt",
        "offr_end_dt",
        "effectdate",
    )


def snapshot_diagnosis(
    spark: SparkSession, data_dir: str, days: tuple[date, date] | None = None
) -> DataFrame:
    """Detect whether daily partitions are full snapshots or appends by comparing two ``days`` (default: latest two)."""
    return offers.diagnose_snapshots(_load_snapshots(spark, data_dir), days)


def snapshot_key_changes(
    spark: SparkSession, data_dir: str, days: tuple[date, date] | None = None
) -> DataFrame:
    """Report retained, new and expired offers between two ``days`` (default: latest two)."""
    return offers.diff_snapshot_keys(_load_snapshots(spark, data_dir), days)


def join_offer_details(spark: SparkSession, data_dir: str, **scope: Any) -> DataFrame:
    """Join each assignment to its offer's channel, delivery method and status in the latest snapshot."""
    study = Study.for_report(spark, data_dir, **scope)
    latest_snapshot = offers.get_latest_snapshot(study.sources["offer_snapshots"])
    return offers.with_offer_details(
        study.joinable.select(*CONTACT_KEY, *CELL_KEYS), latest_snapshot
    )


def offer_state_as_of(spark: SparkSession, data_dir: str, **scope: Any) -> DataFrame:
    """Return each assignment's point-in-time offer state at treatment start and end, ignoring later snapshots."""
    study = Study.for_report(spark, data_dir, **scope)
    window_cols = ("treatmt_strt_dt", "treatmt_end_dt")
    assignments = study.joinable.select(*CONTACT_KEY, *CELL_KEYS, *window_cols)
    return offers.get_offer_states(assignments, study.sources["offer_snapshots"]).drop(
        *window_cols
    )


def experiment_registry_build(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
    **scope: Any
) -> DataFrame:
    """Save the experiment registry (dates, size, design, declared method) and its members, and return the registry."""
    return build_register(
        Study.for_report(spark, data_dir, **scope),
        resolve_output_dir(spark, output_dir),
        run_date,
    )


def experiment_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the offers' JSON tags into one row per client, deployment and experiment."""
    return offers.experiment_tags(_load_snapshots(spark, data_dir))


def offer_history_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the offer history after two upserts: one to backfill earlier snapshots and one for the latest."""
    snapshots = _load_snapshots(spark, data_dir)
    history = OfferHistory(spark, resolve_output_dir(spark, output_dir))
    for snapshot_date in offers.list_snapshot_dates(snapshots, newest=2):
        history.merge(snapshots, through=snapshot_date)
    return history.read()


def _load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables.from_folder(spark, data_dir)["offer_snapshots"]
