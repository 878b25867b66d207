"""Data quality queries."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cohortlift.metric_library import SUCCESS_TYPES
from cohortlift.operators import design, quality, validity
from cohortlift.operators.assignments import CONTACT_KEY, get_targeting_scores
from cohortlift.operators.engagement import EMAIL_EVENTS
from cohortlift.operators.joins import skew_aware_join
from cohortlift.operators.segments import with_profile
from cohortlift.sources.tables import Tables
from cohortlift.study import Study


def check_assignments(spark: SparkSession, data_dir: str, **scope: Any) -> DataFrame:
    """Count the assignments that violate each population rule, per measured campaign."""
    study = Study.for_report(spark, data_dir, **scope)
    return quality.check_assignments(study.assignments, study.measured)


def check_campaigns(spark: SparkSession, data_dir: str, **scope: Any) -> DataFrame:
    """Validate that each campaign configured for measurement has a name, a known success type and known metrics."""
    study = Study.for_report(spark, data_dir, **scope)
    return quality.check_campaigns(study.catalog, study.metric_names, SUCCESS_TYPES)


def check_outcomes(spark: SparkSession, data_dir: str, **scope: Any) -> DataFrame:
    """Profile each metric's outcomes: row count, missing data and date range."""
    study = Study.for_report(spark, data_dir, **scope)
    return quality.check_outcomes(study.outcomes(countable=True), study.metric_names)


def check_engagement(spark: SparkSession, data_dir: str, **scope: Any) -> DataFrame:
    """Count inconsistent email engagement records and feedback that cannot be included in any curve."""
    study = Study.for_report(spark, data_dir, **scope)
    recipients = study.sources["feedback_master"]
    events = study.sources["feedback_events"]
    return quality.check_engagement(study.email_engagement, recipients, events)


def client_key_audit(spark: SparkSession, data_dir: str, **scope: Any) -> DataFrame:
    """Audit how well each source's client keys, across all years, match the experiments' client keys."""
    study = Study.for_report(spark, data_dir, **scope)
    return quality.client_key_audit(study.tables, study.decisions)


def source_freshness(
    spark: SparkSession, data_dir: str, late_after_days: int = 7
) -> DataFrame:
    """Return row counts, event dates and late-arriving rows per load date for the daily-loaded sources."""
    return quality.source_freshness(
        Tables.from_folder(spark, data_dir), late_after_days
    )


def arm_allocation_check(spark: SparkSession, data_dir: str, **scope: Any) -> DataFrame:
    """Compare each campaign's actual allocation of clients to arms with the planned split."""
    study = Study.for_report(spark, data_dir, **scope)
    return design.check_arm_allocation(study.decisions, study.labels)


def holdout_contamination(
    spark: SparkSession, data_dir: str, **scope: Any
) -> DataFrame:
    """Count holdout clients who were treated, emailed or rewarded in the same deployment, per measured campaign."""
    study = Study.for_report(spark, data_dir, **scope)
    decisions = study.with_roles(
        study.decisions.join(study.measured, "mne", "left_semi")
    )
    return validity.holdout_contamination(
        decisions, study.feedback(EMAIL_EVENTS), study.rewards()
    )


def covariate_balance(spark: SparkSession, data_dir: str, **scope: Any) -> DataFrame:
    """Check that treatment and control are balanced on score, tenure, products and profit, per measured campaign."""
    study = Study.for_report(spark, data_dir, **scope)
    scored_population = skew_aware_join(
        study.with_roles(study.population),
        get_targeting_scores(study.decisions),
        CONTACT_KEY,
    )
    return validity.covariate_balance(
        with_profile(scored_population, study.sources["client_profiles"])
    )
