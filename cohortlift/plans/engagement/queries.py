"""Queries about vendor feedback and rewards."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cohortlift.jobs.analysis import build_delivery_funnel
from cohortlift.operators.assignments import ASSIGNMENT_COLUMNS
from cohortlift.operators.attribution import SUCCESS_COLUMNS
from cohortlift.operators.campaigns import PRIMARY
from cohortlift.operators.engagement import (
    ADDRESS_COLUMN,
    DELIVERY_EVENTS,
    pivot_feedback,
    with_engagement,
)
from cohortlift.operators.joins import mark_hot_keys
from cohortlift.session import resolve_output_dir
from cohortlift.sources.tables import Tables, listed, save_table
from cohortlift.study import Study


def email_engagement(spark: SparkSession, data_dir: str, **scope: Any) -> DataFrame:
    """Return the sent, open, click and unsubscribe flags and their latest dates per client and email deployment."""
    return Study.for_report(spark, data_dir, **scope).email_engagement


def enrich_engagement(spark: SparkSession, data_dir: str, **scope: Any) -> DataFrame:
    """Build the client-level fact table: each assignment with its primary success and its email engagement."""
    study = Study.for_report(spark, data_dir, **scope)
    successes = study.counted_successes(PRIMARY).select(
        *ASSIGNMENT_COLUMNS, *SUCCESS_COLUMNS, "success_count"
    )
    return with_engagement(successes, study.email_engagement)


def engagement_summary(spark: SparkSession, data_dir: str, **scope: Any) -> DataFrame:
    """Build the delivery funnel per campaign: targeted, mailed, opened, clicked and rewarded."""
    return build_delivery_funnel(Study.for_report(spark, data_dir, **scope))


def email_success_extract(
    spark: SparkSession,
    data_dir: str,
    deployments: Sequence[str] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Save each client's five email flags and dates, including hard bounces, for ``deployments`` (all by default)."""
    tables = Tables.from_folder(spark, data_dir)
    deployment_ids = (
        None if deployments is None else listed(spark, "treatment_id", deployments)
    )
    recipients = mark_hot_keys(tables["feedback_master"], ADDRESS_COLUMN)
    feedback = pivot_feedback(
        recipients, tables["feedback_events"], DELIVERY_EVENTS, deployment_ids
    )
    date_cols = [
        feedback[f"{event}_dt"].alias(f"{event}_date") for event in DELIVERY_EVENTS
    ]
    extract = feedback.select("treatment_id", "clnt_no", *DELIVERY_EVENTS, *date_cols)
    return save_table(extract, f"{resolve_output_dir(spark, output_dir)}/email_success")


def fulfillment_extract(
    spark: SparkSession,
    data_dir: str,
    pattern: str | None = None,
    output_dir: str | None = None,
    **scope: Any,
) -> DataFrame:
    """Save the rewards paid by each measured campaign.

    ``pattern`` is a regular expression for the prefix before the campaign code in a deployment id. By default it
    matches one of the study's years followed by any characters.
    """
    rewards = Study.for_report(spark, data_dir, **scope).rewards(pattern)
    return save_table(
        rewards, f"{resolve_output_dir(spark, output_dir)}/fulfillment_success"
    )
