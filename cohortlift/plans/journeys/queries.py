"""Client journey queries: targeting eligibility, touchpoints, fulfillment and reward reconciliation."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lag,
    lit,
    map_from_arrays,
    median,
    row_number,
    to_date,
    try_element_at,
    when,
)

from cohortlift.functions.columns import campaign_code, percent
from cohortlift.operators.assignments import CONTACT_KEY
from cohortlift.operators.campaigns import PRIMARY
from cohortlift.operators.design import is_treated
from cohortlift.operators.engagement import RECIPIENT_KEYS
from cohortlift.operators.joins import skew_aware_join
from cohortlift.session import materialize, resolve_output_dir
from cohortlift.sources.csv import write_csv
from cohortlift.sources.schemas import SOURCE_SCHEMAS
from cohortlift.sources.tables import save_table
from cohortlift.study import Study

# Maps each goal metric to the outcome a client must already have to be eligible for it.
PREREQUISITES = {
    "card_activation": "card_acquisition",
    "card_usage": "card_activation",
    "wallet_provisioning": "card_acquisition",
}

# Map vendor disposition codes and offer status codes to touchpoint names.
MESSAGE_TOUCHPOINTS = {
    1: "EMAIL_SENT",
    2: "EMAIL_OPEN",
    3: "EMAIL_CLICK",
    4: "EMAIL_UNSUB",
    5: "EMAIL_BOUNCE",
    11: "MOBILE_VIEW",
    12: "MOBILE_CLICK",
    13: "MOBILE_DISMISS",
    21: "ONLINE_VIEW",
    22: "ONLINE_CLICK",
}
OFFER_TOUCHPOINTS = {3: "ACCEPTED", 4: "DECLINED"}
# Sort order for touchpoints that occur on the same day.
TOUCHPOINTS = [
    "DECIDED",
    *MESSAGE_TOUCHPOINTS.values(),
    *OFFER_TOUCHPOINTS.values(),
    "CONVERTED",
    "FULFILLED",
]


class FulfillmentCodes(NamedTuple):
    """An offer or vendor event column (``field``) and the values (``codes``) that indicate fulfillment."""

    field: str
    codes: Sequence[int | str]


CAMPAIGN_FULFILLMENT = {
    **dict.fromkeys(("KNC", "KHS", "KWN"), FulfillmentCodes("offr_sts_cd", (3,))),
    "KWL": FulfillmentCodes("offr_sts_cd", (3, 4)),
}
DEFAULT_FULFILLMENT = FulfillmentCodes("disposition_cd", (1,))

REWARD_STATUSES = ("PAID", "UNPAID", "NOT_CONVERTED", "NOT_TREATED", "NOT_TARGETED")


def targeting_eligibility(
    spark: SparkSession,
    data_dir: str,
    prerequisites: Mapping[str, str] = PREREQUISITES,
    **scope: Any,
) -> DataFrame:
    """Count assignments per campaign, cohort and eligibility status (already met, not ready, eligible or unknown).

    Client history is read from all load years, and only the first success date of each metric is used.
    """
    study = Study.for_report(spark, data_dir, **scope)
    history = (
        Study(study.tables, metrics=study.metrics)
        .outcomes()
        .filter(col("clnt_no").isNotNull())
    )
    first_date_aggs = [
        F.min(when(col("metric_name") == name, col("success_dt")))
        for name in study.metric_names
    ]
    first_success_dates = history.groupBy("clnt_no").agg(
        map_from_arrays(lit(study.metric_names), array(*first_date_aggs)).alias(
            "first_days"
        )
    )

    goal = col("metric_name")
    start_date = col("treatmt_strt_dt")
    prerequisite = coalesce(
        *(when(goal == name, required) for name, required in prerequisites.items()),
        lit(""),
    )
    eligibility = (
        when(col("clnt_no").isNull() | start_date.isNull(), "UNKNOWN")
        .when(try_element_at("first_days", goal) < start_date, "ALREADY_MET")
        .when(
            (prerequisite == "")
            | (try_element_at("first_days", prerequisite) < start_date),
            "ELIGIBLE",
        )
        .otherwise("NOT_READY")
    )
    return (
        skew_aware_join(study.successes(PRIMARY), first_success_dates, ["clnt_no"])
        .groupBy("mne", "cohort", eligibility.alias("eligibility"))
        .agg(count("*").alias("client_cnt"), F.sum("success_flag").alias("success_cnt"))
        .withColumn(
            "cohort_cnt", F.sum("client_cnt").over(Window.partitionBy("mne", "cohort"))
        )
        .select(
            "mne",
            "cohort",
            "eligibility",
            "client_cnt",
            percent("client_cnt", "cohort_cnt").alias("share"),
            "success_cnt",
            percent("success_cnt", "client_cnt").alias("rate"),
        )
    )


def client_journey_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **scope: Any
) -> DataFrame:
    """Save each client's touchpoints, from decision to reward, numbered chronologically across deployments."""
    study = Study.for_report(spark, data_dir, **scope)
    message_touchpoint_map, offer_touchpoint_map = (
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
        for mapping in (MESSAGE_TOUCHPOINTS, OFFER_TOUCHPOINTS)
    )
    # Deduplicate events per day before the join, so repeated mail scanner opens don't fan out
    # across clients who share an address.
    events = (
        study.sources["feedback_events"]
        .filter(col("disposition_cd").isin(list(MESSAGE_TOUCHPOINTS)))
        .select(
            *RECIPIENT_KEYS, "disposition_cd", to_date("disposition_dt_tm").alias("day")
        )
        .distinct()
    )
    messages = skew_aware_join(
        study.recipients.distinct(), events, RECIPIENT_KEYS, "inner"
    )
    offer_responses = (
        study.sources["offer_snapshots"]
        .filter(col("offr_sts_cd").isin(list(OFFER_TOUCHPOINTS)))
        .groupBy(
            col("clnt_id").cast("string").alias("clnt_no"), "tactic_id", "offr_sts_cd"
        )
        .agg(F.min("effectdate").alias("day"))
    )
    rewards = study.sources["fulfillments"].withColumn(
        "clnt_no", col("clnt_no").cast("string")
    )
    touchpoints = (
        study.decisions.select(*CONTACT_KEY, lit("DECIDED"), "treatmt_strt_dt")
        .union(
            messages.select(
                "clnt_no",
                "treatment_id",
                message_touchpoint_map[col("disposition_cd")],
                "day",
            )
        )
        .union(
            offer_responses.select(
                *CONTACT_KEY, offer_touchpoint_map[col("offr_sts_cd")], "day"
            )
        )
        .union(
            study.successes(PRIMARY).select(
                *CONTACT_KEY, lit("CONVERTED"), "first_success_dt"
            )
        )
        .union(rewards.select(*CONTACT_KEY, lit("FULFILLED"), "addnl_data_dt"))
        .toDF(*CONTACT_KEY, "touchpoint", "touch_dt")
    )
    targeted_keys = study.decisions.select(*CONTACT_KEY).distinct()
    touchpoints = materialize(
        touchpoints.dropna()
        .distinct()
        .join(targeted_keys, list(CONTACT_KEY), "left_semi")
    )

    # Number steps within each day and offset by the count from earlier days, so no task sorts a client's full journey.
    client_window = Window.partitionBy("clnt_no").orderBy("touch_dt")
    daily_offsets = (
        touchpoints.groupBy("clnt_no", "touch_dt")
        .count()
        .withColumn("earlier_steps", F.sum("count").over(client_window) - col("count"))
        .withColumn("gap", datediff("touch_dt", lag("touch_dt").over(client_window)))
    )
    touchpoint_order = array_position(lit(TOUCHPOINTS), col("touchpoint"))
    client_day_window = Window.partitionBy("clnt_no", "touch_dt").orderBy(
        touchpoint_order, "tactic_id"
    )
    journeys = (
        touchpoints.withColumn("nth", row_number().over(client_day_window))
        .join(daily_offsets, ["clnt_no", "touch_dt"])
        .select(
            "clnt_no",
            (col("earlier_steps") + col("nth")).cast("int").alias("step"),
            campaign_code().alias("mne"),
            "tactic_id",
            "touchpoint",
            "touch_dt",
            when(col("nth") == 1, col("gap")).otherwise(0).alias("days_since_prev"),
        )
    )
    return save_table(
        journeys, f"{resolve_output_dir(spark, output_dir)}/client_journeys"
    )


def fulfillment_by_campaign_code(
    spark: SparkSession,
    data_dir: str,
    campaign_codes: Mapping[str, FulfillmentCodes] = CAMPAIGN_FULFILLMENT,
    default_codes: FulfillmentCodes = DEFAULT_FULFILLMENT,
    output_dir: str | None = None,
    **scope: Any,
) -> DataFrame:
    """Save a fulfillment flag and first fulfillment date per client and deployment, using each campaign's codes."""
    study = Study.for_report(spark, data_dir, **scope)
    campaigns_by_rule = defaultdict(list)
    for mne, (field, codes) in campaign_codes.items():
        campaigns_by_rule[field, tuple(codes)].append(mne)
    rules = [
        (col("mne").isin(campaigns), *rule)
        for rule, campaigns in campaigns_by_rule.items()
    ]
    rules.append((~col("mne").isin(list(campaign_codes)), *default_codes))
    filters_by_table = {"offer_snapshots": lit(False), "feedback_events": lit(False)}
    for campaign_filter, field, codes in rules:
        table = next(
            (table for table in filters_by_table if field in SOURCE_SCHEMAS[table]),
            None,
        )
        if table is None:
            raise ValueError(
                f"{field} is a column of neither {' nor '.join(filters_by_table)}"
            )
        filters_by_table[table] |= campaign_filter & col(field).isin(list(codes))

    offers = (
        study.sources["offer_snapshots"]
        .withColumn("mne", campaign_code())
        .filter(filters_by_table["offer_snapshots"])
        .select(
            col("clnt_id").cast("string").alias("clnt_no"),
            "tactic_id",
            col("effectdate").alias("day"),
        )
    )
    events = (
        study.sources["feedback_events"]
        .withColumn("mne", campaign_code("treatment_id"))
        .filter(filters_by_table["feedback_events"])
        .groupBy(*RECIPIENT_KEYS)
        .agg(F.min(to_date("disposition_dt_tm")).alias("day"))
    )
    messages = skew_aware_join(
        study.recipients, events, RECIPIENT_KEYS, "inner"
    ).select("clnt_no", "treatment_id", "day")
    fulfilled = (
        offers.union(messages)
        .groupBy(*CONTACT_KEY)
        .agg(lit(1).alias("fulfillment_flag"), F.min("day").alias("fulfillment_dt"))
    )
    fulfillment_flags = (
        study.decisions.join(study.measured, "mne", "left_semi")
        .select(*CONTACT_KEY)
        .dropna()
        .distinct()
        .join(fulfilled, list(CONTACT_KEY), "left")
        .fillna(0, subset=["fulfillment_flag"])
        .select(
            campaign_code().alias("mne"),
            "tactic_id",
            "clnt_no",
            "fulfillment_flag",
            "fulfillment_dt",
        )
    )
    return save_table(
        fulfillment_flags,
        f"{resolve_output_dir(spark, output_dir)}/campaign_fulfillment",
    )


def reward_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **scope: Any
) -> DataFrame:
    """Reconcile treated conversions with reward payments and save a status per client and deployment that has either.

    Counts per status and the median days from success to payment are written to ``reports/reward_status``.
    Assignments and payments are unioned and aggregated rather than joined, to avoid join fan-out.
    """
    study = Study.for_report(spark, data_dir, **scope)
    output_root = resolve_output_dir(spark, output_dir)
    group_keys = ["mne", "tactic_id", "clnt_no"]
    assignments = study.with_roles(study.successes(PRIMARY), "left").select(
        *group_keys,
        is_treated().eqNullSafe(True).alias("treated"),
        when(is_treated(), col("first_success_dt")).alias("success_dt"),
    )
    status = (
        when(col("treated").isNull(), "NOT_TARGETED")
        .when(~col("treated"), "NOT_TREATED")
        .when(col("success_dt").isNull(), "NOT_CONVERTED")
        .when(col("net_amt") > 0, "PAID")
        .otherwise("UNPAID")
    )
    reconciled = (
        assignments.unionByName(study.rewards(), allowMissingColumns=True)
        .filter(col("clnt_no").isNotNull())
        .groupBy(*group_keys)
        .agg(
            bool_or("treated").alias("treated"),
            F.min("success_dt").alias("success_dt"),
            F.min("fulfillment_dt").alias("first_paid_dt"),
            count("fulfillment_flag").alias("payment_cnt"),
            coalesce(F.sum("fulfillment_amt"), lit(0))
            .cast("decimal(38,2)")
            .alias("net_amt"),
        )
        .filter(col("success_dt").isNotNull() | (col("payment_cnt") > 0))
        .select(
            *group_keys,
            status.alias("status"),
            "success_dt",
            "first_paid_dt",
            datediff("first_paid_dt", "success_dt").alias("lag_days"),
            "payment_cnt",
            "net_amt",
        )
    )
    reconciled = save_table(reconciled, f"{output_root}/reward_cases")
    campaign_summary = reconciled.groupBy("mne").agg(
        *(
            count_if(col("status") == name).alias(name.lower())
            for name in REWARD_STATUSES
        ),
        median("lag_days").alias("median_lag_days"),
    )
    write_csv(campaign_summary, f"{output_root}/reports/reward_status", ["mne"])
    return reconciled
