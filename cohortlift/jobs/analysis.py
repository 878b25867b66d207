"""Reporting jobs that measure campaigns, export the results as CSV, and compare test and control groups.

``run_analysis`` builds conversion curves, email curves and the channel breakdown from the raw sources, and
``export_results`` exports them for dashboard users. ``run_lift_report`` writes daily lift and the delivery funnel.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cohortlift.functions.columns import DEFAULT_CONFIDENCE
from cohortlift.operators.campaigns import PRIMARY, SECONDARY, skipped_campaigns
from cohortlift.operators.curves import (
    CURVE_KEYS,
    channel_breakdown,
    build_curves_from_counts,
    tally,
)
from cohortlift.operators.engagement import (
    count_email_events,
    engagement_summary,
    with_engagement,
)
from cohortlift.operators.fulfillment import with_first_reward
from cohortlift.operators.lift import compute_arm_vs_rest_lift
from cohortlift.operators.population import population_counts
from cohortlift.operators.reports import run_summary
from cohortlift.session import cached, run_concurrently, materialize
from cohortlift.sources.csv import read_csv, write_csv, write_csv_per_campaign
from cohortlift.sources.schemas import (
    CELL_KEYS,
    CHANNEL_BREAKDOWN_SCHEMA,
    CURVES_SCHEMA,
)
from cohortlift.sources.tables import listed, save_table
from cohortlift.study import Study
from cohortlift.validation import require_columns

log = logging.getLogger(__name__)

# Output layouts: one directory per campaign, or a single directory for all campaigns.
LAYOUTS = ("campaign", "combined")
SCHEMAS = {"curves": CURVES_SCHEMA, "channel_breakdown": CHANNEL_BREAKDOWN_SCHEMA}
# Rows with the same partition key are written to the same file, ordered by the sort keys.
PARTITION_KEYS = {"curves": ("mne", "metric"), "channel_breakdown": ("mne",)}
SORT_KEYS = {
    "curves": ("mne", "metric", "cohort", "tst_grp_cd", "rpt_grp_cd", "day"),
    "channel_breakdown": (*CELL_KEYS, "channel"),
}

DEFAULT_TEST_ARM = "TG4"


@dataclass(frozen=True, eq=False)
class AnalysisResult:
    """Analysis outputs, all derived from one small materialized table of counts without rescanning the sources."""

    counts: DataFrame

    @cached_property
    def curves(self) -> DataFrame:
        """Conversion and email curves per cell."""
        return build_curves_from_counts(self.counts)

    @cached_property
    def breakdown(self) -> DataFrame:
        """Primary successes per cell and channel."""
        return channel_breakdown(self._primary)

    @property
    def population_counts(self) -> DataFrame:
        """Assignment counts per arm, segment and channel."""
        return population_counts(self._primary, weight="members")

    @property
    def summary(self) -> DataFrame:
        """Summary of output size and contents per campaign."""
        return run_summary(self.curves, self.breakdown)

    @property
    def _primary(self) -> DataFrame:
        return self.counts.filter(col("metric") == PRIMARY)


def analyze(study: Study, engagement: bool = True) -> AnalysisResult:
    """Measure a study's campaigns. Email feedback is read only if ``engagement`` is set and email deployments exist."""

    def load_email_feedback() -> DataFrame | None:
        return (
            study.email_engagement
            if engagement and not study.email_deployments.isEmpty()
            else None
        )

    successes, feedback = run_concurrently(
        partial(study.successes, PRIMARY, SECONDARY), load_email_feedback
    )
    conversion_counts = tally(successes, (*CURVE_KEYS, "tactic_cell_cd"))
    if feedback is None:
        return AnalysisResult(materialize(conversion_counts))
    with cached(feedback):
        email_counts = count_email_events(study.population, feedback)
        return AnalysisResult(
            materialize(
                conversion_counts.unionByName(email_counts, allowMissingColumns=True)
            )
        )


def run_analysis(
    study: Study, output_dir: str, engagement: bool = True, layout: str = "combined"
) -> AnalysisResult:
    """Measure campaigns and export the curves and channel breakdown as CSV in the ``combined`` or ``campaign`` layout.

    Population counts, the run summary, and skipped campaigns with their reasons are written to
    ``<output_dir>/reports`` in the same layout. A campaign that cannot be measured does not block the others.
    """
    result = analyze(study, engagement)
    reports = {
        "population_counts": result.population_counts,
        "run_summary": result.summary,
        "skipped_campaigns": get_skipped_campaigns(study, result.counts),
    }
    write_report = (
        partial(write_csv_per_campaign, campaigns=study.campaigns)
        if layout == "campaign"
        else write_csv
    )
    run_concurrently(
        partial(
            export_results,
            result.curves,
            result.breakdown,
            output_dir,
            [layout],
            study.campaigns,
        ),
        *(
            partial(write_report, report, f"{output_dir}/reports/{name}", ["mne"])
            for name, report in reports.items()
        ),
    )
    log.info(
        "Wrote curves, channel breakdown and the reports %s to %s",
        ", ".join(reports),
        output_dir,
    )
    return result


def get_skipped_campaigns(study: Study, processed: DataFrame) -> DataFrame:
    """Return the requested campaigns missing from ``processed``, with the reason each was skipped.

    If the study specifies no campaigns, all cataloged or deployed campaigns count as requested.
    """
    catalog = study.sources["campaign_catalog"]
    if study.campaigns is None:
        requested = (
            catalog.select("mne").union(study.outline.select("mne")).dropna().distinct()
        )
    else:
        requested = listed(catalog.sparkSession, "mne", study.campaigns)
    return skipped_campaigns(requested, processed, catalog, study.metrics)


def export_results(
    curves: DataFrame,
    breakdown: DataFrame,
    output_dir: str,
    layouts: Sequence[str] = LAYOUTS,
    campaigns: Sequence[str] | None = None,
) -> None:
    """Write the curves and channel breakdown to ``<output_dir>/<output>/<layout>``, overwriting any previous export.

    The curves for each campaign and metric are sorted into a single file; their size is independent of client count.
    In the ``campaign`` layout, a campaign with no rows produces no file. Pass the run's ``campaigns`` to preserve the
    directories of campaigns exported by other runs.
    """
    if unknown := set(layouts) - set(LAYOUTS):
        raise ValueError(
            f"unknown layout {', '.join(sorted(unknown))}; choose from {', '.join(LAYOUTS)}"
        )
    writers = {
        "campaign": partial(write_csv_per_campaign, campaigns=campaigns),
        "combined": write_csv,
    }
    write_tasks = []
    for name, df in {"curves": curves, "channel_breakdown": breakdown}.items():
        df = require_columns(df, SCHEMAS[name], f"export of {name}").select(
            *SCHEMAS[name]
        )
        df = df.repartition(*PARTITION_KEYS[name])
        write_tasks += [
            partial(
                writers[layout], df, f"{output_dir}/{name}/{layout}", SORT_KEYS[name]
            )
            for layout in layouts
        ]
    run_concurrently(*write_tasks)


def build_export_manifest(
    spark: SparkSession, output_dir: str, layouts: Sequence[str] = LAYOUTS
) -> DataFrame:
    """Read an export back and compute control totals per output, layout and campaign for downstream reconciliation."""
    export_dfs = (
        read_csv(spark, f"{output_dir}/{name}/{layout}", schema).select(
            lit(name).alias("output_name"),
            lit(layout).alias("layout"),
            "mne",
            "client_cnt",
            "success_cnt",
            "rate",
        )
        for name, schema in SCHEMAS.items()
        for layout in layouts
    )
    return (
        reduce(DataFrame.union, export_dfs)
        .groupBy("output_name", "layout", "mne")
        .agg(
            count("*").alias("row_cnt"),
            F.sum("client_cnt").alias("client_sum"),
            F.sum("success_cnt").alias("success_sum"),
            F.sum(col("rate").cast("decimal(18,4)")).cast("double").alias("rate_sum"),
        )
    )


def load_curves(spark: SparkSession, path: str) -> DataFrame:
    """Load exported curves, dropping rows with no campaign or day and filling null group codes with empty strings."""
    raw_df = read_csv(spark, path, CURVES_SCHEMA)
    valid_df = raw_df.filter((col("mne") != "") & col("day").isNotNull())
    return valid_df.fillna("", subset=["tst_grp_cd", "rpt_grp_cd"])


def build_delivery_funnel(study: Study) -> DataFrame:
    """Return the targeted, sent, opened, clicked and rewarded counts for each measured campaign."""
    engagement_df = with_engagement(study.population, study.email_engagement)
    return engagement_summary(with_first_reward(engagement_df, study.rewards()))


def run_lift_report(
    study: Study,
    output_dir: str,
    test_arm: str = DEFAULT_TEST_ARM,
    confidence: float = DEFAULT_CONFIDENCE,
) -> DataFrame:
    """Write the tables ``daily_lift``, ``lift_summary`` and ``engagement_summary``, and return the first."""

    def write_lift_tables() -> DataFrame:
        daily_lift = save_table(
            compute_arm_vs_rest_lift(study.successes(PRIMARY), test_arm, confidence),
            f"{output_dir}/daily_lift",
        )
        save_table(
            daily_lift.filter(col("day") == col("window_days")),
            f"{output_dir}/lift_summary",
        )
        return daily_lift

    def write_funnel_table() -> DataFrame:
        return save_table(
            build_delivery_funnel(study), f"{output_dir}/engagement_summary"
        )

    return run_concurrently(write_lift_tables, write_funnel_table)[0]
