"""Command-line interface with one subcommand per job, plus ``query`` for running named queries."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from cohortlift.functions.columns import DEFAULT_CONFIDENCE
from cohortlift.jobs.analysis import (
    DEFAULT_TEST_ARM,
    LAYOUTS,
    run_analysis,
    run_lift_report,
)
from cohortlift.jobs.register import build_register
from cohortlift.jobs.updates import (
    OfferHistory,
    build_curated_outcomes,
    merge_outcomes,
    merged_outcomes,
    refresh_curves,
)
from cohortlift.jobs.validated import MODES, run_validated
from cohortlift.metric_library import STANDARD_METRICS
from cohortlift.operators.metrics import Metric
from cohortlift.plans.registry import named_queries
from cohortlift.session import build_session
from cohortlift.sources.bucketed import read_bucketed
from cohortlift.sources.tables import save_table
from cohortlift.streaming.jobs import (
    EngagementStream,
    PopulationStream,
    UsageCurveStream,
    WalletStream,
)
from cohortlift.study import Study

log = logging.getLogger(__name__)

STREAMS = {
    "engagement": EngagementStream,
    "population": PopulationStream,
    "usage-curves": UsageCurveStream,
    "wallets": WalletStream,
}

Command = Callable[[SparkSession, Study, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in sorted(named_queries().items()):
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cohortlift").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    options.run(
        spark, Study.open(spark, options.data, **_get_scope_options(options)), options
    )


def _run_analyze(
    spark: SparkSession, study: Study, options: argparse.Namespace
) -> None:
    """Measure campaigns and export their curves, channel breakdown and run reports as CSV."""
    run_analysis(study, options.output, options.engagement, options.layout)


def _publish(spark: SparkSession, study: Study, options: argparse.Namespace) -> None:
    """Measure campaigns with the value rules checked at every stage, and publish those that pass."""
    run_validated(study, options.output, options.on_violation, options.engagement)


def _run_register(
    spark: SparkSession, study: Study, options: argparse.Namespace
) -> None:
    """Rebuild the register of all experiments and their members."""
    build_register(study, options.output, options.run_date)


def _run_lift_report(
    spark: SparkSession, study: Study, options: argparse.Namespace
) -> None:
    """Write the daily lift of one arm over all others, its final day, and the delivery funnel."""
    run_lift_report(study, options.output, options.test_arm, options.confidence)


def _run_curate(spark: SparkSession, study: Study, options: argparse.Namespace) -> None:
    """Compute every success metric and store the outcomes for later runs."""
    build_curated_outcomes(study, options.output, options.buckets)


def _run_merge_outcomes(
    spark: SparkSession, study: Study, options: argparse.Namespace
) -> None:
    """Merge the outcomes loaded since the last merge into the stored counts."""
    if not merge_outcomes(
        study, merged_outcomes(spark, options.output), options.through
    ):
        log.info("Nothing has been loaded since the last merge")


def _run_merge_offers(
    spark: SparkSession, study: Study, options: argparse.Namespace
) -> None:
    """Merge the new offer snapshots into the offer history."""
    OfferHistory(spark, options.output).merge(study.sources["offer_snapshots"])


def _run_refresh(
    spark: SparkSession, study: Study, options: argparse.Namespace
) -> None:
    """Bring the stored curve table up to date."""
    if options.outcomes:
        study = replace(study, stored_outcomes=read_bucketed(spark, options.outcomes))
    refresh_curves(
        study, options.output, options.run_date, options.mode, options.engagement
    )


def _run_stream(spark: SparkSession, study: Study, options: argparse.Namespace) -> None:
    """Keep a table current from the files that land in a folder."""
    STREAMS[options.job](spark, study, options.output).start(
        options.landing, options.every
    ).awaitTermination()


def _run_query(spark: SparkSession, study: Study, options: argparse.Namespace) -> None:
    """Run a named query and save its result as a Parquet table of that name."""
    query = named_queries()[options.name]
    kwargs = _get_scope_options(options)
    query_params = inspect.signature(query).parameters
    if kwargs and "scope" not in query_params:
        raise SystemExit(
            f"{options.name} reads its tables whole and takes no --{' or --'.join(kwargs)}"
        )
    if "output_dir" in query_params:
        kwargs["output_dir"] = options.output
    save_table(query(spark, options.data, **kwargs), f"{options.output}/{options.name}")


def _get_scope_options(options: argparse.Namespace) -> dict[str, Any]:
    scope = {"campaigns": options.campaigns, "years": options.years}
    if options.metrics:
        custom_metrics = [
            Metric.from_dict(definition)
            for definition in json.loads(options.metrics.read_text(encoding="utf-8"))
        ]
        scope["metrics"] = list(
            {
                metric.name: metric for metric in (*STANDARD_METRICS, *custom_metrics)
            }.values()
        )
    return {name: value for name, value in scope.items() if value}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cohortlift", description="Measure marketing experiments on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--data", required=True, help="folder of the source tables"
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="folder under which the job keeps its results",
        )
        subparser.add_argument(
            "--campaigns", nargs="+", metavar="CODE", help="default: all"
        )
        subparser.add_argument(
            "--years",
            nargs="+",
            type=int,
            help="load years; default: all (named queries: 2025 2026)",
        )
        subparser.add_argument(
            "--metrics",
            type=Path,
            help="JSON file with a list of further metric definitions",
        )
        return subparser

    analyze_parser = add_command("analyze", _run_analyze)
    analyze_parser.add_argument("--layout", choices=LAYOUTS, default="combined")
    refresh_parser = add_command("refresh", _run_refresh)
    refresh_parser.add_argument("--run-date", type=date.fromisoformat, required=True)
    refresh_parser.add_argument(
        "--mode", choices=("full", "incremental"), default="incremental"
    )
    refresh_parser.add_argument(
        "--outcomes", help="curated outcome table to read instead of the raw sources"
    )
    publish_parser = add_command("publish", _publish)
    publish_parser.add_argument("--on-violation", choices=MODES, default="quarantine")
    for subparser in (analyze_parser, refresh_parser, publish_parser):
        subparser.add_argument(
            "--engagement",
            action=argparse.BooleanOptionalAction,
            default=True,
            help="email curves too",
        )
    report_parser = add_command("lift-report", _run_lift_report)
    report_parser.add_argument("--test-arm", default=DEFAULT_TEST_ARM)
    report_parser.add_argument("--confidence", type=float, default=DEFAULT_CONFIDENCE)
    add_command("register", _run_register).add_argument(
        "--run-date", type=date.fromisoformat, required=True
    )
    add_command("curate", _run_curate).add_argument(
        "--buckets", type=int, help="default: the number of shuffle partitions"
    )
    merge_parser = add_command("merge-outcomes", _run_merge_outcomes)
    merge_parser.add_argument(
        "--through",
        type=date.fromisoformat,
        help="last complete load day; default: all loads",
    )
    add_command("merge-offers", _run_merge_offers)
    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--landing",
        required=True,
        help="folder in which the source's Parquet files arrive",
    )
    stream_parser.add_argument(
        "--every",
        help="interval such as '5 minutes'; default: take what has landed and stop",
    )
    add_command("query", _run_query).add_argument(
        "name", choices=sorted(named_queries()), metavar="NAME"
    )
    return parser
