"""Match reward payments to campaigns and assignments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, left, length, lit, right

from cohortlift.operators.assignments import CONTACT_KEY
from cohortlift.operators.joins import skew_aware_join
from cohortlift.validation import require_columns


def get_campaign_rewards(
    fulfillments: DataFrame, campaigns: DataFrame, prefix_pattern: str
) -> DataFrame:
    """Return the deduplicated reward payments for each campaign's deployments.

    A deployment belongs to a campaign if its ID is a prefix matching the regex ``prefix_pattern`` followed by the
    campaign code. Each ID is split at every distinct code length, so the match is an equi-join rather than a
    comparison against every campaign.
    """
    require_columns(
        fulfillments, ("clnt_no", "tactic_id", "amt", "addnl_data_dt"), "fulfillments"
    )
    deployment_id = col("tactic_id")
    code_length = col("code_length")
    prefix = left(deployment_id, length(deployment_id) - code_length)
    return (
        fulfillments.withColumn(
            "code_lengths", campaigns.agg(collect_set(length("mne"))).scalar()
        )
        .withColumn("code_length", explode("code_lengths"))
        .filter(
            (length(deployment_id) >= code_length)
            & prefix.rlike(rf"(?s)\A(?:{prefix_pattern})\z")
        )
        .select(
            right(deployment_id, code_length).alias("mne"),
            "tactic_id",
            col("clnt_no").cast("string"),
            lit(1).alias("fulfillment_flag"),
            col("addnl_data_dt").alias("fulfillment_dt"),
            col("amt").alias("fulfillment_amt"),
        )
        .join(campaigns, "mne", "left_semi")
        .distinct()
    )


def with_first_reward(assignments: DataFrame, rewards: DataFrame) -> DataFrame:
    """Add the fulfillment flag and earliest fulfillment date for each assignment's client and deployment."""
    first_rewards = rewards.groupBy(*CONTACT_KEY).agg(
        F.max("fulfillment_flag").alias("fulfillment_flag"),
        F.min("fulfillment_dt").alias("fulfillment_dt"),
    )
    return skew_aware_join(assignments, first_rewards, CONTACT_KEY).fillna(
        0, subset=["fulfillment_flag"]
    )
