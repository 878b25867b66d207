"""Client engagement metrics derived from the messaging vendor's feedback events."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, to_date, when

from cohortlift.functions.columns import (
    EMAIL,
    MOBILE,
    ONLINE,
    campaign_code,
    explode_variants,
    percent_or_zero,
    uses_channel,
)
from cohortlift.operators.assignments import CONTACT_KEY
from cohortlift.operators.curves import CURVE_KEYS, tally
from cohortlift.operators.joins import skew_aware_join
from cohortlift.validation import require_columns

# The vendor's disposition codes.
EMAIL_EVENTS = {
    "email_sent": 1,
    "email_opened": 2,
    "email_clicked": 3,
    "email_unsubscribed": 4,
}
DELIVERY_EVENTS = {**EMAIL_EVENTS, "email_hardbounce": 5}
ALL_EVENTS = {
    **DELIVERY_EVENTS,
    "mobile_viewed": 11,
    "mobile_clicked": 12,
    "mobile_dismissed": 13,
    "online_viewed": 21,
    "online_clicked": 22,
}
# Events that indicate client interest.
RESPONSE_EVENTS = ("email_opened", "email_clicked", "mobile_clicked", "online_clicked")

# The vendor identifies a recipient only by hashed address and deployment.
ADDRESS_COLUMN = "consumer_id_hashed"
RECIPIENT_KEYS = (ADDRESS_COLUMN, "treatment_id")

# Which date to keep when an event type occurs more than once.
EventSelection = Literal["first", "last"]


@dataclass(frozen=True)
class EngagementCurve:
    """Definition of an ``event`` curve, with its population filtered by ``channel`` or a prior event (``among``)."""

    metric: str
    event: str
    channel: str | None = None
    among: str | None = None

    @property
    def population(self) -> Column:
        """Predicate that selects the curve's population from assignments with engagement flags."""
        on_channel = uses_channel(self.channel) if self.channel else lit(True)
        return on_channel & (col(self.among) == 1) if self.among else on_channel


EMAIL_SENT_CURVE = EngagementCurve("EMAIL_SENT", "email_sent", channel=EMAIL)
EMAIL_RESPONSE_CURVES = (
    EngagementCurve("EMAIL_OPEN", "email_opened", among="email_sent"),
    EngagementCurve("EMAIL_CLICK", "email_clicked", among="email_sent"),
    EngagementCurve("EMAIL_UNSUB", "email_unsubscribed", among="email_sent"),
)
EMAIL_CURVES = (EMAIL_SENT_CURVE, *EMAIL_RESPONSE_CURVES)
CHANNEL_CURVES = (
    EngagementCurve("EMAIL_BOUNCE", "email_hardbounce", among="email_sent"),
    EngagementCurve("MOBILE_VIEW", "mobile_viewed", channel=MOBILE),
    EngagementCurve("MOBILE_CLICK", "mobile_clicked", among="mobile_viewed"),
    EngagementCurve("MOBILE_DISMISS", "mobile_dismissed", among="mobile_viewed"),
    EngagementCurve("ONLINE_VIEW", "online_viewed", channel=ONLINE),
    EngagementCurve("ONLINE_CLICK", "online_clicked", among="online_viewed"),
)


def pivot_feedback(
    recipients: DataFrame,
    events: DataFrame,
    event_codes: Mapping[str, int],
    deployments: DataFrame | None = None,
    selection: EventSelection = "last",
) -> DataFrame:
    """Pivot events to one row per client and deployment, with a 0/1 flag and a ``<name>_dt`` date per event code.

    Recipients with no events are omitted. Events are aggregated per address before the join to recipients, so a mail
    scanner's repeated opens do not fan out across clients who share an address.
    """
    require_columns(recipients, (*RECIPIENT_KEYS, "clnt_no"), "feedback recipients")
    require_columns(
        events,
        (*RECIPIENT_KEYS, "disposition_cd", "disposition_dt_tm"),
        "feedback events",
    )
    if deployments is not None:
        recipients = recipients.join(deployments, "treatment_id", "left_semi")
        events = events.join(deployments, "treatment_id", "left_semi")
    per_address = merge_engagement(
        events.withColumns(event_flag_columns(event_codes)),
        RECIPIENT_KEYS,
        event_codes,
        selection,
    )
    per_recipient = skew_aware_join(recipients, per_address, RECIPIENT_KEYS, "inner")
    return merge_engagement(
        per_recipient, ("clnt_no", "treatment_id"), event_codes, selection
    )


def event_flag_columns(event_codes: Mapping[str, int]) -> dict[str, Column]:
    """Build a flag and a date column per event code: 1 and the event date on a match, otherwise 0 and null."""
    columns = {}
    for name, code in event_codes.items():
        matches_code = col("disposition_cd") == code
        columns[name] = when(matches_code, 1).otherwise(0)
        columns[f"{name}_dt"] = when(matches_code, to_date("disposition_dt_tm"))
    return columns


def merge_engagement(
    df: DataFrame,
    keys: Sequence[str],
    events: Collection[str],
    selection: EventSelection = "last",
) -> DataFrame:
    """Aggregate flags and dates to one row per key. Idempotent and order-independent, so it can run incrementally."""
    date_agg = {"first": F.min, "last": F.max}[selection]
    flags = [F.max(name).alias(name) for name in events]
    return df.groupBy(*keys).agg(
        *flags, *(date_agg(f"{name}_dt").alias(f"{name}_dt") for name in events)
    )


def filter_identified_recipients(recipients: DataFrame) -> DataFrame:
    """Keep recipients with a client number, and cast it to string to match the assignments' join key."""
    require_columns(recipients, (*RECIPIENT_KEYS, "clnt_no"), "feedback recipients")
    return recipients.filter(col("clnt_no").isNotNull()).withColumn(
        "clnt_no", col("clnt_no").cast("string")
    )


def with_engagement(
    assignments: DataFrame,
    engagement: DataFrame,
    events: Collection[str] = EMAIL_EVENTS,
) -> DataFrame:
    """Join engagement flags and dates to assignments on client and deployment. Missing flags default to 0.

    Joining on the client alone would double-count clients who were mailed in several deployments.
    Email columns may be named with or without their ``email_`` prefix.
    """
    columns = [*events, *(f"{name}_dt" for name in events)]
    existing_columns = {name.lower() for name in engagement.columns}
    rename_map = {
        name.removeprefix("email_"): name
        for name in columns
        if name not in existing_columns
    }
    engagement = require_columns(
        engagement.withColumnsRenamed(rename_map),
        ["clnt_no", "treatment_id", *columns],
        "engagement",
    ).select(
        col("clnt_no").cast("string"), col("treatment_id").alias("tactic_id"), *columns
    )
    return skew_aware_join(assignments, engagement, CONTACT_KEY).fillna(
        0, subset=list(events)
    )


def count_engagement_events(
    assignments: DataFrame, engagement: DataFrame, curves: Sequence[EngagementCurve]
) -> DataFrame:
    """Count events for several engagement curves in one pass, including events after the assignment's end date."""
    events = dict.fromkeys(
        name for curve in curves for name in (curve.event, curve.among) if name
    )
    exploded_curves = explode_variants(
        {
            "metric": curve.metric,
            "belongs": curve.population,
            "event_day": datediff(f"{curve.event}_dt", "treatmt_strt_dt"),
        }
        for curve in curves
    )
    in_any_curve = reduce(or_, (curve.population for curve in curves))
    candidates = with_engagement(assignments, engagement, events).filter(in_any_curve)
    return tally(
        candidates.select("*", exploded_curves).filter(col("belongs")),
        CURVE_KEYS,
        "event_day",
    )


def count_email_events(
    assignments: DataFrame,
    engagement: DataFrame,
    curves: Sequence[EngagementCurve] = EMAIL_CURVES,
    also_reported: DataFrame | None = None,
) -> DataFrame:
    """Count events for the email curves. ``engagement`` is read twice, so consider caching it.

    Campaigns with no feedback are excluded, since missing feedback does not mean that no email was sent. If
    ``engagement`` is only a subset of the data, ``also_reported`` lists the ``mne`` of campaigns known to have feedback.
    """
    reported_campaigns = engagement.select(campaign_code("treatment_id").alias("mne"))
    if also_reported is not None:
        reported_campaigns = reported_campaigns.union(also_reported.select("mne"))
    return count_engagement_events(assignments, engagement, curves).join(
        reported_campaigns.distinct(), "mne"
    )


def filter_delivered(assignments: DataFrame, engagement: DataFrame) -> DataFrame:
    """Keep email assignments whose message was sent and did not hard-bounce."""
    delivered = engagement.filter(
        (col("email_sent") == 1) & (col("email_hardbounce") == 0)
    )
    contacts = delivered.select("clnt_no", col("treatment_id").alias("tactic_id"))
    return skew_aware_join(
        assignments.filter(uses_channel(EMAIL)), contacts, CONTACT_KEY, "inner"
    )


def engagement_summary(assignments: DataFrame) -> DataFrame:
    """Compute the delivery funnel per campaign from assignments with engagement flags and ``fulfillment_flag``."""
    is_sent = uses_channel(EMAIL) & (col("email_sent") == 1)
    counts = assignments.groupBy("mne").agg(
        count("*").alias("total_clients"),
        count_if(uses_channel(EMAIL)).alias("email_targeted"),
        count_if(is_sent).alias("email_sent"),
        count_if(is_sent & (col("email_opened") == 1)).alias("email_opened"),
        count_if(is_sent & (col("email_clicked") == 1)).alias("email_clicked"),
        count_if(col("fulfillment_flag") == 1).alias("fulfilled"),
    )
    return counts.select(
        "mne",
        "total_clients",
        "email_targeted",
        "email_sent",
        percent_or_zero("email_sent", "email_targeted").alias("email_sent_rate"),
        "email_opened",
        percent_or_zero("email_opened", "email_sent").alias("email_open_rate"),
        "email_clicked",
        percent_or_zero("email_clicked", "email_sent").alias("email_click_rate"),
        "fulfilled",
        percent_or_zero("fulfilled", "total_clients").alias("fulfillment_rate"),
    )
