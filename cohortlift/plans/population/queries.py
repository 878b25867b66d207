"""Queries about experiment populations."""

from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortlift.operators import population
from cohortlift.operators.assignments import CONTACT_KEY
from cohortlift.operators.curves import cell_totals
from cohortlift.study import Study


def prepare_assignments(spark: SparkSession, data_dir: str, **scope: Any) -> DataFrame:
    """Return deduplicated assignments with normalized keys and codes, plus campaign, window length and cohort."""
    return Study.for_report(spark, data_dir, **scope).assignments


def arm_roles(spark: SparkSession, data_dir: str, **scope: Any) -> DataFrame:
    """Return each arm's role (treatment or control) from the campaign's labels, defaulting to the last arm as control."""
    return Study.for_report(spark, data_dir, **scope).roles


def population_counts(spark: SparkSession, data_dir: str, **scope: Any) -> DataFrame:
    """Count each campaign's assignments per arm, per segment and per channel."""
    return population.population_counts(
        Study.for_report(spark, data_dir, **scope).assignments
    )


def deployment_inventory(spark: SparkSession, data_dir: str, **scope: Any) -> DataFrame:
    """List each deployment with its size, dates and whether it requires email feedback."""
    return population.deployment_inventory(
        Study.for_report(spark, data_dir, **scope).assignments
    )


def approx_cell_windows(spark: SparkSession, data_dir: str, **scope: Any) -> DataFrame:
    """Return the size and median window length of every cell, measured or not.

    An approximation would be acceptable, but the exact computation is cheaper.
    """
    return cell_totals(Study.for_report(spark, data_dir, **scope).assignments)


def approx_unique_reach(spark: SparkSession, data_dir: str, **scope: Any) -> DataFrame:
    """Return approximate distinct client counts per campaign and cohort, with subtotals for each and a grand total."""
    return population.approx_unique_reach(
        Study.for_report(spark, data_dir, **scope).assignments
    )


def campaign_overlap(spark: SparkSession, data_dir: str, **scope: Any) -> DataFrame:
    """Count clients in two campaigns at the same time, and control clients of one who were treated by the other."""
    study = Study.for_report(spark, data_dir, **scope)
    return population.campaign_overlap(study.with_roles(study.decisions))


def population_facts_extract(
    spark: SparkSession,
    data_dir: str,
    started_after: date = date(2025, 6, 1),
    more_facts: Sequence[DataFrame] = (),
    **scope: Any,
) -> DataFrame:
    """Build a masked extract of treatment start dates and the first decision field, per client and deployment.

    ``more_facts`` holds additional fact DataFrames keyed by ``clnt_no`` and ``tactic_id``.
    """
    study = Study.for_report(spark, data_dir, **scope)
    recent_decisions = study.decisions.join(study.measured, "mne", "left_semi").filter(
        col("treatmt_strt_dt") > started_after
    )
    fact_columns = {"metric1": "treatmt_strt_dt", "metric2": "addnl_decisn_data1"}
    facts = [
        recent_decisions.select(*CONTACT_KEY, col(column).alias(name))
        for name, column in fact_columns.items()
    ]
    return population.build_masked_extract(recent_decisions, [*facts, *more_facts])
