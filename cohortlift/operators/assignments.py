"""Clean and deduplicate raw targeting decisions into experiment assignments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, datediff, grouping, trim

from cohortlift.functions.columns import (
    EMAIL,
    campaign_code,
    client_key,
    month_label,
    uses_channel,
)
from cohortlift.operators.joins import HOT_SAMPLE_ROWS, sampled_key
from cohortlift.validation import require_columns, require_date

DECISION_FIELDS = (
    "tactic_id",
    "treatmt_strt_dt",
    "treatmt_end_dt",
    "tst_grp_cd",
    "rpt_grp_cd",
    "treatmt_mn",
    "tactic_cell_cd",
    "strtgy_src_cd",
    "addnl_decisn_data1",
    "addnl_decisn_data2",
    "addnl_decisn_data3",
)
# Deduplication key: decisions that match on these columns are the same assignment.
ASSIGNMENT_KEY = ("clnt_no", *DECISION_FIELDS)
ASSIGNMENT_COLUMNS = (*ASSIGNMENT_KEY, "mne", "window_days", "cohort")

# Join key for feedback, rewards, offers and scores: one client within one deployment.
CONTACT_KEY = ("clnt_no", "tactic_id")


def clean_decisions(
    raw_df: DataFrame, campaigns: Sequence[str] | None = None
) -> DataFrame:
    """Add the client key and derived columns, trim codes and optionally filter by campaign. Duplicates are kept."""
    require_columns(raw_df, ("tactic_evnt_id", *DECISION_FIELDS), "assignments")
    for date_col in ("treatmt_strt_dt", "treatmt_end_dt"):
        require_date(raw_df, date_col, "assignments")
    if campaigns is not None:
        raw_df = raw_df.filter(campaign_code().isin(list(campaigns)))
    cleaned_cols = {
        "clnt_no": client_key(col("tactic_evnt_id")),
        "tst_grp_cd": trim("tst_grp_cd"),
        "rpt_grp_cd": trim("rpt_grp_cd"),
    }
    return with_derived_columns(raw_df.withColumns(cleaned_cols))


def deduplicate_assignments(decisions: DataFrame) -> DataFrame:
    """Return one row per assignment. Derived columns are recomputed afterwards to keep them out of the shuffle."""
    return with_derived_columns(decisions.select(*ASSIGNMENT_KEY).distinct())


def with_derived_columns(decisions: DataFrame) -> DataFrame:
    """Add the campaign code, the treatment window length and the cohort (the month in which the window starts)."""
    return decisions.withColumns(
        {
            "mne": campaign_code(),
            "window_days": datediff("treatmt_end_dt", "treatmt_strt_dt"),
            "cohort": month_label("treatmt_strt_dt"),
        }
    )


def summarize_decisions(decisions: DataFrame) -> DataFrame:
    """Compute summary statistics for the decisions in a single pass, using two grouping sets.

    The first has one row per deployment, cohort and arm, with ``is_email`` (true if any decision uses email) and the
    latest ``treatmt_end_dt``. The second, flagged ``of_sample``, holds sampled per-client counts for hot key detection.
    """
    design_cols = ["mne", "tactic_id", "cohort", "tst_grp_cd"]
    # Many decisions share a start date, so pre-aggregating leaves few rows for the derived columns and grouping sets.
    pre_aggregated = (
        decisions.withColumn("sampled_key", sampled_key("clnt_no"))
        .groupBy("tactic_id", "treatmt_strt_dt", "tst_grp_cd", "sampled_key")
        .agg(
            count("*").alias("count"),
            bool_or(uses_channel(EMAIL)).alias("is_email"),
            F.max("treatmt_end_dt").alias("treatmt_end_dt"),
        )
    )
    return (
        with_derived_columns(pre_aggregated)
        .groupingSets([design_cols, ["sampled_key"]], *design_cols, "sampled_key")
        .agg(
            (grouping("sampled_key") == 0).alias("of_sample"),
            F.sum("count").alias("count"),
            bool_or("is_email").alias("is_email"),
            F.max("treatmt_end_dt").alias("treatmt_end_dt"),
        )
        .filter(~col("of_sample") | (col("count") >= HOT_SAMPLE_ROWS))
    )


def get_targeting_scores(decisions: DataFrame) -> DataFrame:
    """Return the highest targeting ``score`` per client and deployment."""
    require_columns(decisions, ["selt_affinity_mdl_scor"], "targeting scores")
    return decisions.groupBy(*CONTACT_KEY).agg(
        F.max("selt_affinity_mdl_scor").alias("score")
    )
