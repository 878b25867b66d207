"""Experiment design: treatment and control roles, group labels and arm allocation checks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    sqrt,
    try_divide,
    when,
)

from cohortlift.sources.schemas import CURVES_SCHEMA
from cohortlift.validation import require_columns

TREATMENT, CONTROL = "treatment", "control"
ARM_KEYS = ("mne", "tst_grp_cd")


def is_treated() -> Column:
    """Return whether a row's ``grp_role`` is the treatment role."""
    return col("grp_role") == TREATMENT


def arm_roles(decisions: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign a ``grp_role`` to every arm in ``decisions``, recording how it was determined in ``role_source``.

    A campaign's controls are the arms labelled as such. If none is in use, the arm whose code sorts last is used.
    """
    control_labels = _get_field_labels(labels, "tst_grp_cd", "grp_role").filter(
        col("grp_role") == CONTROL
    )
    campaign_window = Window.partitionBy("mne")
    has_control_label = count("grp_role").over(campaign_window) > 0
    is_last_arm = col("tst_grp_cd") == F.max("tst_grp_cd").over(campaign_window)
    is_control = when(has_control_label, col("grp_role").isNotNull()).otherwise(
        is_last_arm
    )
    arms = decisions.select(*ARM_KEYS).dropna().distinct()
    return arms.join(control_labels, list(ARM_KEYS), "left").select(
        *ARM_KEYS,
        when(is_control, CONTROL).otherwise(TREATMENT).alias("grp_role"),
        when(has_control_label, "label").otherwise("default").alias("role_source"),
    )


def with_roles(df: DataFrame, roles: DataFrame, how: str = "inner") -> DataFrame:
    """Add the ``grp_role`` of each row's arm. Rows without a matching arm are dropped unless ``how`` is ``left``."""
    return df.join(roles.select(*ARM_KEYS, "grp_role"), list(ARM_KEYS), how)


def label_groups(curves: DataFrame, catalog: DataFrame, labels: DataFrame) -> DataFrame:
    """Add campaign, arm and segment names to curves with a ``grp_role``. Missing labels default to the group code."""
    labelled = curves.join(
        catalog.select("mne", col("campaign_description").alias("campaign_name")),
        "mne",
        "left",
    )
    for field, label_col in (
        ("tst_grp_cd", "arm_label"),
        ("rpt_grp_cd", "segment_label"),
    ):
        labelled = labelled.join(
            _get_field_labels(labels, field, "grp_label"), ["mne", field], "left"
        )
        labelled = labelled.withColumn(label_col, coalesce("grp_label", field)).drop(
            "grp_label"
        )
    return labelled.select(
        *CURVES_SCHEMA, "campaign_name", "arm_label", "segment_label", "grp_role"
    )


def check_arm_allocation(
    decisions: DataFrame, labels: DataFrame, z_threshold: float = 3.0
) -> DataFrame:
    """Check for sample ratio mismatch: a binomial z-score of each planned arm's distinct client count against plan."""
    planned = _get_field_labels(labels, "tst_grp_cd", "planned_pct").filter(
        col("planned_pct") > 0
    )
    actual = decisions.groupBy(*ARM_KEYS).agg(
        count_distinct("clnt_no").alias("client_cnt")
    )
    campaign_window = Window.partitionBy("mne")
    planned_share = col("planned_pct") / F.sum("planned_pct").over(campaign_window)
    expected = F.sum("client_cnt").over(campaign_window) * planned_share
    z_score = F.round(
        try_divide(col("client_cnt") - expected, sqrt(expected * (1 - planned_share))),
        9,
    )
    return (
        planned.join(actual, list(ARM_KEYS), "left")
        .fillna(0, subset=["client_cnt"])
        .withColumns({"expected_cnt": expected, "z_score": z_score})
        .withColumn("off_plan", coalesce(F.abs("z_score") > z_threshold, lit(False)))
    )


def _get_field_labels(labels: DataFrame, field: str, attribute: str) -> DataFrame:
    require_columns(labels, ("mne", "grp_field", "grp_cd", attribute), "group labels")
    return labels.filter(col("grp_field") == field.upper()).select(
        "mne", col("grp_cd").alias(field), attribute
    )
