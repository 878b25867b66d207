"""Path analysis of client journeys within a campaign, and funnel analysis of the card lifecycle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    count,
    datediff,
    get,
    lit,
    map_from_entries,
    sort_array,
    struct,
    when,
)

from cohortlift.functions.columns import (
    count_dates_before,
    explode_variants,
    month_label,
    percent,
    sum_if,
)
from cohortlift.operators.attribution import build_outcome_timelines
from cohortlift.operators.curves import with_lower_median

# Email journey steps and their date columns. This order breaks ties between steps on the same day.
JOURNEY_STEPS = {
    "SENT": "email_sent_dt",
    "OPENED": "email_opened_dt",
    "CLICKED": "email_clicked_dt",
    "UNSUBSCRIBED": "email_unsubscribed_dt",
    "CONVERTED": "first_success_dt",
    "FULFILLED": "fulfillment_dt",
}


def count_journey_paths(assignments: DataFrame) -> DataFrame:
    """Count assignments per campaign and journey path, such as ``DECIDED>SENT>OPENED>CONVERTED``."""
    steps = array(
        *(
            when(
                col(date_col).isNotNull(),
                struct(col(date_col).alias("day"), lit(order), lit(step).alias("step")),
            )
            for order, (step, date_col) in enumerate(JOURNEY_STEPS.items())
        )
    )
    journey = concat_ws(">", lit("DECIDED"), sort_array(steps)["step"])
    return (
        assignments.groupBy("mne", journey.alias("journey"))
        .agg(count("*").alias("client_cnt"))
        .withColumn("total", F.sum("client_cnt").over(Window.partitionBy("mne")))
        .select(
            "mne",
            "journey",
            "client_cnt",
            percent("client_cnt", "total").alias("share"),
        )
    )


def build_lifecycle_funnel(outcomes: DataFrame, stages: Sequence[str]) -> DataFrame:
    """Count the clients reaching each funnel stage, and the median days from the previous stage, by entry month.

    ``stages`` is an ordered list of metric names. A client reaches a stage at their first outcome for that metric on or
    after the date they reached the previous stage.
    """
    clients = (
        build_outcome_timelines(outcomes)
        .groupBy("clnt_no")
        .agg(
            map_from_entries(collect_list(struct("metric_name", "dates"))).alias(
                "timelines"
            )
        )
        .withColumn("reached_1", get(col("timelines")[stages[0]], 0))
        .filter(col("reached_1").isNotNull())
    )
    for stage, metric in enumerate(stages[1:], start=2):
        prev_date_col = f"reached_{stage - 1}"
        reached_date = when(
            col(prev_date_col).isNotNull(),
            get("dates", count_dates_before("dates", prev_date_col)),
        )
        clients = clients.withColumn("dates", col("timelines")[metric]).withColumn(
            f"reached_{stage}", reached_date
        )
    exploded_stages = explode_variants(
        {
            "stage": stage,
            "metric_name": metric,
            "days": datediff(f"reached_{stage}", f"reached_{max(stage - 1, 1)}"),
        }
        for stage, metric in enumerate(stages, start=1)
    )
    stage_keys = ("issue_month", "stage", "metric_name")
    duration_counts = (
        clients.select(month_label("reached_1").alias("issue_month"), exploded_stages)
        .groupBy(*stage_keys, "days")
        .agg(count("*").alias("members"))
    )
    return (
        with_lower_median(duration_counts, stage_keys, "days")
        .groupBy(*stage_keys)
        .agg(
            sum_if(col("days").isNotNull(), col("members")).alias("client_cnt"),
            F.sum("members").alias("entered"),
            F.max(when(col("stage") > 1, col("median"))).alias("median_days"),
        )
        .select(
            *stage_keys,
            "client_cnt",
            percent("client_cnt", "entered").alias("rate"),
            "median_days",
        )
    )
