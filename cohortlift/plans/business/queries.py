"""Business metrics tracked for every campaign regardless of its goals, and a report combining them with the goals.

Every metric is a mean over assignments, excluding those for which it is null:

- ``attrition_rate``: the client's relationship ended between the start of treatment and the run date.
- ``card_attrition_rate``: all the client's cards are closed, and the last was closed on or after the treatment start.
- ``new_products``: the number of cards issued to the client between the start of treatment and the run date.
- ``products_held``, and ``multi_product_rate`` for two or more.
- ``engagement_score``: the percentage of the client's deployments with feedback, in any campaign, in which they opened
  or clicked; and ``engaged_rate`` for a score over 30.
- ``avg_balance``, ``annual_profit``, and ``loss_making_rate`` for a negative profit.
"""

from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lit,
    struct,
    to_date,
    trim,
    when,
)

from cohortlift.functions.columns import client_key
from cohortlift.metric_library import ACTIVE, APPROVED
from cohortlift.operators.assignments import CONTACT_KEY
from cohortlift.operators.attribution import attribute_first_success
from cohortlift.operators.campaigns import PRIMARY, SECONDARY, TERTIARY
from cohortlift.operators.engagement import (
    ALL_EVENTS,
    RESPONSE_EVENTS,
    pivot_feedback,
    with_engagement,
)
from cohortlift.operators.joins import skew_aware_join
from cohortlift.operators.offers import experiment_tags
from cohortlift.session import resolve_output_dir
from cohortlift.sources.csv import write_csv
from cohortlift.sources.tables import save_table
from cohortlift.study import DEFAULT_RUN_DATE, Study

ENGAGED_SCORE_THRESHOLD = 30
REPORTED_METRICS = (
    "attrition_rate",
    "multi_product_rate",
    "engaged_rate",
    "new_products",
)


def business_metric_library(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    by: Sequence[str] = (),
    **scope: Any,
) -> DataFrame:
    """Compute the weekly metrics for every catalog campaign: attrition, holdings, engagement, balance and profit.

    ``by`` lists additional assignment columns to group by, such as ``tst_grp_cd``.
    """
    study = Study.for_report(spark, data_dir, **scope)
    assignments = study.joinable.join(study.catalog.select("mne"), "mne")
    enriched = _with_business_metrics(assignments, study, run_date)
    metric_means = [
        avg(name).alias(name)
        for name in enriched.columns
        if name not in assignments.columns
    ]
    return (
        enriched.groupBy("mne", *by)
        .agg(count("*").alias("client_cnt"), *metric_means)
        .withColumn("run_date", lit(run_date))
    )


def experiment_report(
    spark: SparkSession,
    data_dir: str,
    campaigns: Sequence[str] | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
    **scope: Any,
) -> DataFrame:
    """Save the three goal rates, business metrics and unsubscribe rate per campaign and tagged experiment.

    The row with a null ``experiment`` is the campaign total. The table is written as Parquet to
    ``experiment_table`` and as CSV to ``experiment_extract``.
    """
    study = Study.for_report(spark, data_dir, campaigns=campaigns, **scope)
    report_dir = resolve_output_dir(spark, output_dir)
    # Add a null experiment so tagged clients count in the campaign total. Untagged clients get it from the left join.
    tags = experiment_tags(study.sources["offer_snapshots"]).select(
        col("clnt_id").cast("string").alias("clnt_no"),
        "tactic_id",
        explode(array("experiment", lit(None))).alias("experiment"),
    )
    assignments = _with_business_metrics(
        with_engagement(study.population, study.email_engagement), study, run_date
    )
    targets = assignments.join(study.goals(PRIMARY, SECONDARY, TERTIARY), "mne")
    tagged_successes = skew_aware_join(
        attribute_first_success(targets, study.outcomes()), tags.distinct(), CONTACT_KEY
    )

    # Each assignment has one row per goal. Goal-independent aggregates use only the primary row to avoid overcounting.
    is_primary = col("metric") == PRIMARY
    goals = [goal.lower() for goal in (PRIMARY, SECONDARY, TERTIARY)]
    goal_flags = {
        f"{goal}_rate": when(col("metric") == goal.upper(), col("success_flag"))
        for goal in goals
    }
    unsubscribed = when(
        is_primary & (col("email_sent") == 1), col("email_unsubscribed")
    )
    report = (
        tagged_successes.groupBy("mne", "experiment")
        .agg(
            count_if(is_primary).alias("client_cnt"),
            *((100 * avg(flag)).alias(name) for name, flag in goal_flags.items()),
            *(
                avg(when(is_primary, col(name))).alias(name)
                for name in REPORTED_METRICS
            ),
            (100 * avg(unsubscribed)).alias("email_unsub_rate"),
        )
        .join(study.measured, "mne")
        .select(
            "mne",
            "experiment",
            col("campaign_description").alias("campaign_name"),
            "client_cnt",
            *(f"{goal}_{suffix}" for goal in goals for suffix in ("metric", "rate")),
            *REPORTED_METRICS,
            "email_unsub_rate",
        )
    )
    report = save_table(report, f"{report_dir}/experiment_table")
    write_csv(report, f"{report_dir}/experiment_extract", ["mne", "experiment"])
    return report


def _with_business_metrics(
    assignments: DataFrame, study: Study, run_date: date
) -> DataFrame:
    """Add a column per business metric with its assignment-level value, which is 0 or 100 for rates."""
    events = study.sources["feedback_events"]
    events = events.filter(~(to_date("disposition_dt_tm") > run_date).eqNullSafe(True))
    feedback = pivot_feedback(
        study.recipients, events, {name: ALL_EVENTS[name] for name in RESPONSE_EVENTS}
    )
    scores = feedback.groupBy("clnt_no").agg(
        avg(100 * greatest(*RESPONSE_EVENTS)).alias("score")
    )
    join_key = col("clnt_no").cast("string")
    relationships = study.sources["client_relationships"].select(
        join_key, "avg_balance", struct("end_dt").alias("tie")
    )
    clients = (
        study.sources["client_profiles"]
        .select(join_key, "product_cnt", "annual_profit")
        .join(relationships, "clnt_no", "full")
        .join(
            _summarize_card_holdings(study.sources["card_captures"], run_date),
            "clnt_no",
            "full",
        )
        .join(scores, "clnt_no", "full")
    )

    start_date = col("treatmt_strt_dt")
    has_client_and_start = col("clnt_no").isNotNull() & start_date.isNotNull()
    has_churned = col("tie.end_dt").between(start_date, run_date).eqNullSafe(True)
    all_cards_closed = (col("all_closed_dt") >= start_date).eqNullSafe(True)
    issued_since_start = F.filter(
        "issues", lambda issue: issue.iss_dt.between(start_date, run_date)
    )
    new_card_count = aggregate(
        issued_since_start, lit(0).cast("long"), lambda acc, issue: acc + issue.cards
    )
    metrics = {
        "attrition_rate": when(
            has_client_and_start & col("tie").isNotNull(), 100 * has_churned.cast("int")
        ),
        "card_attrition_rate": when(
            has_client_and_start & col("issues").isNotNull(),
            100 * all_cards_closed.cast("int"),
        ),
        "new_products": when(has_client_and_start, coalesce(new_card_count, lit(0))),
        "products_held": col("product_cnt"),
        "multi_product_rate": 100 * (col("product_cnt") >= 2).cast("int"),
        "engagement_score": col("score"),
        "engaged_rate": 100 * (col("score") > ENGAGED_SCORE_THRESHOLD).cast("int"),
        "avg_balance": col("avg_balance"),
        "annual_profit": col("annual_profit"),
        "loss_making_rate": 100 * (col("annual_profit") < 0).cast("int"),
    }
    return skew_aware_join(assignments, clients, ["clnt_no"]).select(
        *assignments.columns,
        *(value.cast("double").alias(name) for name, value in metrics.items()),
    )


def _summarize_card_holdings(captures: DataFrame, run_date: date) -> DataFrame:
    """Return each cardholder's ``issues`` (``cards`` count per ``iss_dt``) and, if no card is open, ``all_closed_dt``.

    Each card takes its latest non-null holder and status, since an open card is not captured again. Captures with a
    null card id cannot be matched to a card and are dropped.
    """
    cardholder = client_key(col("clnt_no"))
    capture_date = col("captr_dt")
    is_open = trim("sts_cd").isin(
        ACTIVE, APPROVED, ACTIVE.lstrip("0"), APPROVED.lstrip("0")
    )
    cards = (
        captures.filter(col("card_id").isNotNull() & (capture_date <= run_date))
        .groupBy("card_id")
        .agg(
            F.max(
                when(
                    cardholder.isNotNull(),
                    struct(capture_date, cardholder.alias("key")),
                )
            )["key"].alias("clnt_no"),
            F.max(
                when(
                    is_open.isNotNull(), struct(capture_date, is_open.alias("is_open"))
                )
            ).alias("status"),
            F.min("iss_dt").alias("iss_dt"),
        )
    )
    return (
        cards.filter(col("clnt_no").isNotNull())
        .groupBy("clnt_no", "iss_dt")
        .agg(
            count("*").alias("cards"),
            bool_and(col("status.is_open").eqNullSafe(False)).alias("closed"),
            F.max("status.captr_dt").alias("captr_dt"),
        )
        .groupBy("clnt_no")
        .agg(
            collect_list(struct("iss_dt", "cards")).alias("issues"),
            when(bool_and("closed"), F.max("captr_dt")).alias("all_closed_dt"),
        )
    )
