"""Retention metrics: the cards and products that clients gained and lost during treatment.

Each card's snapshots are reduced to the dates on which its held status changed, so a card is held on a given date if
the number of changes up to that date is odd. Before the join, each client's cards are pre-aggregated by product and
change dates, and their assignments by treatment period.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_sub,
    get,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from cohortlift.functions.columns import client_key, count_dates_before, sum_if
from cohortlift.metric_library import ACTIVE, APPROVED
from cohortlift.operators.history import state_as_of
from cohortlift.operators.joins import skew_aware_join
from cohortlift.validation import require_columns

CARD_KEYS = ("card_id", "clnt_no", "srvc_id")


def build_holding_timelines(snapshots: DataFrame) -> DataFrame:
    """Return the sorted ``changes`` dates of each card that was ever held. They alternate held, not held, and so on.

    A card is held from its earliest issue date, except while its latest snapshot status is neither active nor approved.
    Null statuses are ignored, and if same-day snapshots conflict the card counts as held.
    """
    require_columns(
        snapshots, (*CARD_KEYS, "sts_cd", "iss_dt", "captr_dt"), "card holdings"
    )
    issue_date = col("issued")
    is_held = col("held")
    initial_state = struct(
        issue_date.alias("day"),
        coalesce(state_as_of("issued")["held"], lit(True)).alias("held"),
    )

    def is_state_change(state: Column, index: Column) -> Column:
        return state["held"] != coalesce(get("states", index - 1)["held"], lit(False))

    return (
        snapshots.withColumn("clnt_no", client_key(col("clnt_no")))
        .dropna(subset=list(CARD_KEYS))
        .groupBy(*CARD_KEYS, col("captr_dt").alias("day"))
        .agg(
            F.min("iss_dt").alias("issued"),
            bool_or(col("sts_cd").isin(ACTIVE, APPROVED)).alias("held"),
        )
        .groupBy(*CARD_KEYS)
        .agg(
            F.min(issue_date).alias("issued"),
            sort_array(
                collect_list(when(is_held.isNotNull(), struct("day", is_held)))
            ).alias("states"),
        )
        .filter(issue_date.isNotNull())
        .withColumn("state_dates", col("states.day"))
        .withColumn(
            "states",
            concat(
                array(initial_state),
                F.filter("states", lambda state: state["day"] > issue_date),
            ),
        )
        .select(*CARD_KEYS, F.filter("states", is_state_change)["day"].alias("changes"))
        .filter(size("changes") > 0)
    )


def summarize_holding_changes(
    assignments: DataFrame, snapshots: DataFrame, keys: Sequence[str], run_date: date
) -> DataFrame:
    """Count, per group, the cards and products that assigned clients held before treatment, gained and lost.

    *Before* is the day before the treatment window starts and *after* is its last day, capped at the run date. A product
    is held while any of its cards is. Assignments with no client, no valid window or a future start are excluded.
    """
    start_date = col("treatmt_strt_dt")
    member_count = col("members")
    card_count = col("cards")
    period_keys = [*keys, "clnt_no", "before", "after"]
    periods = (
        assignments.filter(
            col("clnt_no").isNotNull()
            & (col("window_days") >= 0)
            & (start_date <= run_date)
        )
        .withColumns(
            {
                "before": date_sub(start_date, 1),
                "after": least("treatmt_end_dt", lit(run_date)),
            }
        )
        .groupBy(*period_keys)
        .agg(count("*").alias("members"))
    )
    card_groups = (
        build_holding_timelines(snapshots)
        .groupBy("clnt_no", "srvc_id", "changes")
        .agg(count("*").alias("cards"))
    )
    held_flags = {
        f"held_{date_col}": count_dates_before("changes", date_col, inclusive=True) % 2
        == 1
        for date_col in ("before", "after")
    }
    held_before, held_after = map(col, held_flags)
    conditions = {
        "before": held_before,
        "gained": held_after & ~held_before,
        "lost": held_before & ~held_after,
    }
    changes = (
        skew_aware_join(periods, card_groups, ["clnt_no"], "inner")
        .withColumns(held_flags)
        .groupBy(*period_keys, "members", "srvc_id")
        .agg(
            *(
                sum_if(condition, card_count).alias(f"cards_{category}")
                for category, condition in conditions.items()
            ),
            *(bool_or(name).alias(name) for name in held_flags),
        )
        .select(
            *keys,
            *(
                (member_count * col(f"cards_{category}")).alias(f"cards_{category}")
                for category in conditions
            ),
            *(
                when(condition, member_count).alias(f"products_{category}")
                for category, condition in conditions.items()
            ),
        )
    )
    counts = periods.select(*keys, member_count.alias("client_cnt")).unionByName(
        changes, allowMissingColumns=True
    )
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in counts.columns[len(keys) :]
    ]
    return counts.groupBy(*keys).agg(*totals)
