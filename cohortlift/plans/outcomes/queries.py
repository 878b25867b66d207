"""Queries for success metrics, curated outcome tables and attribution."""

from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cohortlift import metric_library
from cohortlift.jobs.updates import (
    build_curated_outcomes,
    merge_outcomes,
    merged_outcomes,
)
from cohortlift.operators import attribution, holdings, journeys
from cohortlift.operators.assignments import ASSIGNMENT_COLUMNS
from cohortlift.operators.campaigns import PRIMARY, SECONDARY
from cohortlift.operators.design import is_treated
from cohortlift.operators.metrics import extract_metric_outcomes
from cohortlift.session import resolve_output_dir
from cohortlift.sources.tables import Tables, save_table
from cohortlift.sources.warehouse import (
    CAMPAIGN_WALLET_PROVISIONING_QUERY,
    SparkWarehouse,
    Warehouse,
    load_metric,
)
from cohortlift.study import DEFAULT_RUN_DATE, Study


def metric_card_acquisition(
    spark: SparkSession, data_dir: str, **scope: Any
) -> DataFrame:
    """Return the client and issue date for each capture of an active or approved debit card."""
    return extract_metric_outcomes(
        metric_library.CARD_ACQUISITION,
        Study.for_report(spark, data_dir, **scope).sources,
    )


def metric_card_activation(
    spark: SparkSession, data_dir: str, **scope: Any
) -> DataFrame:
    """Return the client and activation date (null until activated) per capture of an active or approved debit card."""
    return extract_metric_outcomes(
        metric_library.CARD_ACTIVATION,
        Study.for_report(spark, data_dir, **scope).sources,
    )


def metric_card_usage(spark: SparkSession, data_dir: str, **scope: Any) -> DataFrame:
    """Return the client, date and amount of each debit card purchase, refund and cash back transaction."""
    return extract_metric_outcomes(
        metric_library.CARD_USAGE,
        Study.for_report(spark, data_dir, **scope).sources,
        keep=["amt1"],
    )


def metric_wallet_provisioning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    **metric_kwargs: str,
) -> DataFrame:
    """Save and return the dates on which each client added a debit card to a digital wallet.

    ``metric_kwargs`` sets the table names and card prefixes of :func:`cohortlift.metric_library.wallet_provisioning`.
    """
    outcomes = extract_metric_outcomes(
        metric_library.wallet_provisioning(**metric_kwargs),
        Tables.from_folder(spark, data_dir),
    )
    return save_table(
        outcomes, f"{resolve_output_dir(spark, output_dir)}/wallet_provisioning"
    )


def warehouse_query_load(
    spark: SparkSession,
    data_dir: str,
    campaign: str = "KWL",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load one campaign's wallet provisioning outcomes with stored SQL, run in Spark unless ``warehouse`` is given."""
    return load_metric(
        warehouse or SparkWarehouse(spark, Tables.from_folder(spark, data_dir)),
        CAMPAIGN_WALLET_PROVISIONING_QUERY,
        campaign=campaign,
        card_prefix=metric_library.CARD_PREFIX,
        network_prefix=metric_library.NETWORK_PREFIX,
    )


def first_success(spark: SparkSession, data_dir: str, **scope: Any) -> DataFrame:
    """Return the success flag, first success date and success count in the treatment window, per assignment and goal."""
    successes = Study.for_report(spark, data_dir, **scope).counted_successes(
        PRIMARY, SECONDARY
    )
    return successes.select(
        *ASSIGNMENT_COLUMNS, "metric", *attribution.SUCCESS_COLUMNS, "success_count"
    )


def join_outcomes_in_window(
    spark: SparkSession, data_dir: str, **scope: Any
) -> DataFrame:
    """Left join each assignment to the client's primary outcome dates within its treatment window."""
    study = Study.for_report(spark, data_dir, **scope)
    matches = attribution.outcomes_in_window(
        study.targets(PRIMARY), study.outcomes_for(PRIMARY)
    )
    return matches.select(*ASSIGNMENT_COLUMNS, "success_dt", "days_to_success")


def scope_outcomes(spark: SparkSession, data_dir: str, **scope: Any) -> DataFrame:
    """Return each metric's daily outcome counts, filtered to clients of the campaigns that use the metric."""
    study = Study.for_report(spark, data_dir, **scope)
    targets = study.decisions.join(study.goals(PRIMARY, SECONDARY), "mne")
    return attribution.filter_outcomes_to_targets(
        study.outcomes(countable=True), targets
    )


def last_touch_attribution(
    spark: SparkSession, data_dir: str, **scope: Any
) -> DataFrame:
    """Attribute outcomes to campaigns by last touch, so an outcome matching several treatments counts only once."""
    study = Study.for_report(spark, data_dir, **scope)
    decisions = study.with_roles(study.with_hot_clients(study.decisions))
    treatments = decisions.filter(is_treated()).join(study.goals(PRIMARY), "mne")
    return attribution.compute_last_touch_credit(
        treatments, study.outcomes_for(PRIMARY)
    )


def product_lifecycle_funnel(
    spark: SparkSession, data_dir: str, **scope: Any
) -> DataFrame:
    """Count the clients who reach card activation, usage and wallet provisioning, by card issue month."""
    study = Study.for_report(spark, data_dir, **scope)
    return journeys.build_lifecycle_funnel(study.outcomes(), study.metric_names)


def product_holding_change(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE, **scope: Any
) -> DataFrame:
    """Summarize cards and products held the day before treatment, and gained or lost by its end, per group role."""
    study = Study.for_report(spark, data_dir, **scope)
    population_with_roles = study.with_roles(study.population)
    captures = study.tables["card_captures"]
    return holdings.summarize_holding_changes(
        population_with_roles, captures, ("mne", "cohort", "grp_role"), run_date
    )


def curated_outcomes_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **scope: Any
) -> DataFrame:
    """Save and return each client's outcome dates, partitioned by metric."""
    return build_curated_outcomes(
        Study.for_report(spark, data_dir, **scope),
        resolve_output_dir(spark, output_dir),
    )


def curated_outcomes_merge(
    spark: SparkSession,
    data_dir: str,
    run_ends: Sequence[date] = (
        date(2026, 3, 28),
        date(2026, 3, 29),
        date(2026, 3, 30),
    ),
    output_dir: str | None = None,
    **scope: Any,
) -> DataFrame:
    """Return outcome counts after merging incrementally through each load date in ``run_ends``, then all later loads.

    The final merge runs twice to simulate a scheduler retry.
    """
    study = Study.for_report(spark, data_dir, **scope)
    table = merged_outcomes(spark, resolve_output_dir(spark, output_dir))
    for end_date in [*run_ends, None, None]:
        merge_outcomes(study, table, end_date)
    return table.read().drop("success_month")
