"""Entry points that run a job end to end, from raw sources to stored results, and return its main output."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cohortlift.jobs.analysis import (
    analyze,
    build_export_manifest,
    export_results,
    run_analysis,
)
from cohortlift.jobs.updates import build_curated_outcomes, refresh_curves
from cohortlift.jobs.validated import Mode, run_validated
from cohortlift.operators.campaigns import PRIMARY
from cohortlift.operators.reports import compare_curves, compare_row_counts
from cohortlift.session import run_concurrently, resolve_output_dir
from cohortlift.sources.csv import write_csv
from cohortlift.sources.tables import save_table
from cohortlift.study import DEFAULT_RUN_DATE, REPORT_YEARS, Study

PREVIOUS_RUN_DATE = date(2026, 2, 28)


def campaign_analysis(
    spark: SparkSession,
    data_dir: str,
    campaign: str = "KWL",
    years: Sequence[int] = REPORT_YEARS,
    engagement: bool = True,
    output_dir: str | None = None,
    **scope: Any,
) -> DataFrame:
    """Analyze one campaign, export its curves and channel breakdown under its campaign code, and return the curves."""
    study = Study.for_report(
        spark, data_dir, years=years, **{"campaigns": [campaign], **scope}
    )
    return run_analysis(
        study, resolve_output_dir(spark, output_dir), engagement, layout="campaign"
    ).curves


def all_campaigns_analysis(
    spark: SparkSession,
    data_dir: str,
    campaigns: Sequence[str] | None = None,
    years: Sequence[int] = REPORT_YEARS,
    engagement: bool = True,
    output_dir: str | None = None,
    **scope: Any,
) -> DataFrame:
    """Analyze the given campaigns (default: all) in one pass, export both combined outputs, and return the curves."""
    study = Study.for_report(spark, data_dir, campaigns=campaigns, years=years, **scope)
    return run_analysis(study, resolve_output_dir(spark, output_dir), engagement).curves


def validated_analysis_run(
    spark: SparkSession,
    data_dir: str,
    campaigns: Sequence[str] | None = None,
    years: Sequence[int] = REPORT_YEARS,
    mode: Mode = "quarantine",
    output_dir: str | None = None,
    **scope: Any,
) -> DataFrame:
    """Analyze campaigns with data quality checks at every stage, publish those that pass, and report on each one."""
    study = Study.for_report(spark, data_dir, campaigns=campaigns, years=years, **scope)
    return run_validated(study, resolve_output_dir(spark, output_dir), mode)


def run_summary(spark: SparkSession, data_dir: str, **scope: Any) -> DataFrame:
    """Return a per-campaign summary of a run's output rows and their cohorts, metrics, arms and segments."""
    return analyze(
        Study.for_report(spark, data_dir, **scope).without_outcomes()
    ).summary


def export_results_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **scope: Any
) -> DataFrame:
    """Export curves and channel breakdown, per campaign and combined, and return totals read back from the export."""
    analysis = analyze(Study.for_report(spark, data_dir, **scope))
    resolved_dir = resolve_output_dir(spark, output_dir)
    export_results(analysis.curves, analysis.breakdown, resolved_dir)
    return build_export_manifest(spark, resolved_dir)


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
    **scope: Any,
) -> DataFrame:
    """Rebuild the curated outcomes, overwrite the stored curve table with curves computed from them, and return it."""
    study = Study.for_report(spark, data_dir, **scope)
    resolved_dir = resolve_output_dir(spark, output_dir)
    curated_study = replace(
        study, stored_outcomes=build_curated_outcomes(study, resolved_dir)
    )
    return refresh_curves(curated_study, resolved_dir, run_date, "full")


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    first_run: date = PREVIOUS_RUN_DATE,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
    **scope: Any,
) -> DataFrame:
    """Run a full refresh as of ``first_run``, then an incremental one, and return the stored conversion curves."""
    study = Study.for_report(spark, data_dir, **scope)
    resolved_dir = resolve_output_dir(spark, output_dir)
    refresh_curves(
        study.arrived(through=first_run),
        resolved_dir,
        first_run,
        "full",
        engagement=False,
    )
    return refresh_curves(
        study, resolved_dir, run_date, "incremental", engagement=False
    )


def compare_runs(
    spark: SparkSession,
    data_dir: str,
    baseline_date: date = PREVIOUS_RUN_DATE,
    output_dir: str | None = None,
    **scope: Any,
) -> DataFrame:
    """Return the primary curve rows that differ between a run as of ``baseline_date`` and a run on all data.

    Both curve tables are saved, and their per-campaign row counts are written to ``reports/row_counts``.
    """
    study = Study.for_report(spark, data_dir, **scope)
    resolved_dir = resolve_output_dir(spark, output_dir)
    baseline_df, current_df = run_concurrently(
        lambda: save_table(
            study.arrived(through=baseline_date).conversion_curves(PRIMARY),
            f"{resolved_dir}/baseline",
        ),
        lambda: save_table(study.conversion_curves(PRIMARY), f"{resolved_dir}/current"),
    )
    write_csv(
        compare_row_counts(baseline_df, current_df),
        f"{resolved_dir}/reports/row_counts",
        ["mne"],
    )
    return compare_curves(baseline_df, current_df)
