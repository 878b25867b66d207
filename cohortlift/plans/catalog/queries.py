"""Queries for exploring the campaign catalog and profiling the source tables."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cohortlift.operators import campaigns, profiling
from cohortlift.sources.tables import Tables
from cohortlift.study import Study


def campaign_metrics(spark: SparkSession, data_dir: str, **scope: Any) -> DataFrame:
    """Return the primary and secondary metrics of each measured campaign, with their outcome sources."""
    study = Study.for_report(spark, data_dir, **scope)
    return campaigns.campaign_metrics(study.measured, study.metrics)


def catalog_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog campaigns per line of business and per category, in descending order."""
    return campaigns.catalog_counts(
        Tables.from_folder(spark, data_dir)["campaign_catalog"]
    )


def list_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalog by line of business and code, with row numbers overall and among measurable campaigns."""
    return campaigns.list_campaigns(
        Tables.from_folder(spark, data_dir)["campaign_catalog"]
    )


def top_campaigns(
    spark: SparkSession, data_dir: str, year: int = 2025, count: int = 50
) -> DataFrame:
    """Return the campaigns with the most targeting decisions loaded in ``year``."""
    return campaigns.top_campaigns(
        Tables.from_folder(spark, data_dir).in_years([year])["assignments"], count
    )


def catalog_cross_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns that were deployed but are not in the catalog, and the other way about."""
    tables = Tables.from_folder(spark, data_dir)
    return campaigns.catalog_cross_reference(
        tables["assignments"], tables["campaign_catalog"]
    )


def profile_code_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each arm, segment, offer channel and offer status/reason pair in the raw sources."""
    tables = Tables.from_folder(spark, data_dir)
    decision_codes = {"tst_grp_cd": ["tst_grp_cd"], "rpt_grp_cd": ["rpt_grp_cd"]}
    offer_codes = {
        "chnl_cd": ["chnl_cd"],
        "status_reason": ["offr_sts_cd", "offr_reas_cd"],
    }
    return profiling.count_code_frequencies(
        tables["assignments"], decision_codes
    ).union(profiling.count_code_frequencies(tables["offer_snapshots"], offer_codes))


def profile_distinct_values(
    spark: SparkSession, data_dir: str, count: int = 50
) -> DataFrame:
    """Return the most frequent values of the free-text decision fields and of the offers' JSON tags."""
    tables = Tables.from_folder(spark, data_dir)
    free_text_cols = ["addnl_decisn_data1", "addnl_decisn_data2", "addnl_decisn_data3"]
    values = profiling.unpivot_fields(tables["assignments"], free_text_cols).union(
        profiling.unpivot_fields(tables["offer_snapshots"], ["treatmt_adnl_dtl"])
    )
    return profiling.get_most_frequent_values(values, count)


def decision_text_attributes(
    spark: SparkSession,
    data_dir: str,
    attributes: Sequence[str] = profiling.DECISION_ATTRIBUTES,
) -> DataFrame:
    """Count the targeting criteria in the decision text per campaign and value."""
    return profiling.decision_text_attributes(
        Tables.from_folder(spark, data_dir)["assignments"], attributes
    )
