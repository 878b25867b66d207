"""Size and composition of experiment populations."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bool_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    grouping_id,
    least,
    lit,
    sequence,
    trim,
    unix_date,
    when,
)

from cohortlift.functions.columns import (
    EMAIL,
    explode_variants,
    hash_key,
    percent,
    uses_channel,
)
from cohortlift.operators.assignments import CONTACT_KEY
from cohortlift.operators.design import is_treated
from cohortlift.operators.joins import skew_aware_join, mark_hot_keys
from cohortlift.sources.schemas import CELL_KEYS
from cohortlift.validation import require_columns

# A client's active days in a campaign are encoded as one 64-bit mask per block of calendar days.
BLOCK_DAYS = 64


def population_counts(assignments: DataFrame, weight: str | None = None) -> DataFrame:
    """Count each campaign's assignments by arm, segment and channel. ``weight`` names a pre-aggregated count column."""
    dimensions = {
        "TST_GRP_CD": col("tst_grp_cd"),
        "RPT_GRP_CD": col("rpt_grp_cd"),
        "CHANNEL": trim("tactic_cell_cd"),
    }
    return (
        assignments.groupBy("mne", "tst_grp_cd", "rpt_grp_cd", "tactic_cell_cd")
        .agg((F.sum(weight) if weight else count("*")).alias("client_cnt"))
        .select(
            "mne",
            "client_cnt",
            explode_variants(
                {"dimension": name, "dim_value": value}
                for name, value in dimensions.items()
            ),
        )
        .groupBy("mne", "dimension", "dim_value")
        .agg(F.sum("client_cnt").alias("client_cnt"))
    )


def cell_sizes(assignments: DataFrame) -> DataFrame:
    """Return each cell's assignment count, email assignment count and latest treatment end date."""
    return assignments.groupBy(*CELL_KEYS).agg(
        count("*").alias("client_cnt"),
        count_if(uses_channel(EMAIL)).alias("email_cnt"),
        F.max("treatmt_end_dt").alias("last_end_dt"),
    )


def deployment_inventory(assignments: DataFrame) -> DataFrame:
    """Summarize each deployment's size, date range and whether it needs email feedback."""
    return (
        assignments.filter(col("tactic_id").isNotNull())
        .groupBy("tactic_id", "mne")
        .agg(
            count("*").alias("client_cnt"),
            count_distinct("clnt_no").alias("unique_clients"),
            count_if(uses_channel(EMAIL)).alias("email_cnt"),
            (count_if(uses_channel(EMAIL)) > 0).alias("is_email"),
            F.min("treatmt_strt_dt").alias("first_start_dt"),
            F.max("treatmt_end_dt").alias("last_end_dt"),
        )
    )


def approx_unique_reach(
    assignments: DataFrame, relative_error: float = 0.02
) -> DataFrame:
    """Estimate distinct clients per campaign and cohort, per campaign, per cohort, and in total.

    Each group uses a fixed-size HyperLogLog++ sketch, whose estimate is independent of row order.
    """
    reach_level = lit(["CAMPAIGN_COHORT", "CAMPAIGN", "COHORT", "TOTAL"])[
        grouping_id().cast("int")
    ]
    return (
        assignments.dropna(subset=["clnt_no", "mne", "cohort"])
        .cube("mne", "cohort")
        .agg(
            reach_level.alias("reach_level"),
            count("*").alias("assignment_cnt"),
            approx_count_distinct("clnt_no", relative_error).alias("unique_clients"),
        )
        .select("reach_level", "mne", "cohort", "assignment_cnt", "unique_clients")
    )


def build_masked_extract(
    population: DataFrame, fact_dfs: Iterable[DataFrame]
) -> DataFrame:
    """Join a population's distinct client and deployment pairs to each fact table, then hash the client key."""
    extract_df = mark_hot_keys(population.select(*CONTACT_KEY), "clnt_no").distinct()
    for fact_df in fact_dfs:
        extract_df = skew_aware_join(
            extract_df,
            require_columns(fact_df, CONTACT_KEY, "fact set").distinct(),
            CONTACT_KEY,
        )
    return extract_df.withColumn("clnt_no", hash_key(col("clnt_no")))


def campaign_overlap(decisions: DataFrame) -> DataFrame:
    """For each ordered pair of campaigns, count the clients who were in both on the same day.

    ``exposed_controls`` counts clients held out of the first campaign while treated by the other. ``decisions`` must
    include ``grp_role``. The self-join is keyed on client and calendar block, with one row per campaign regardless of
    the number of windows. This spreads skewed clients across blocks, and the cost grows linearly with the date range.
    """
    symmetric_pairs = explode_variants(
        {
            "mne": col(mne_column),
            "other_mne": col(other_mne_column),
            "shared_clients": col("shared_clients"),
            "exposed_controls": col(exposed_column),
        }
        for mne_column, other_mne_column, exposed_column in (
            ("mne", "other_mne", "exposed"),
            ("other_mne", "mne", "other_exposed"),
        )
    )
    # A campaign paired with itself gives its total client count.
    is_self_pair = col("mne") == col("other_mne")
    return (
        _count_shared_clients(_build_day_bitmasks(decisions))
        .select(symmetric_pairs)
        .withColumn(
            "clients",
            F.max(when(is_self_pair, col("shared_clients"))).over(
                Window.partitionBy("mne")
            ),
        )
        .filter(~is_self_pair)
        .withColumn("shared_pct", percent("shared_clients", "clients"))
        .drop("clients")
    )


def _count_shared_clients(bitmasks: DataFrame) -> DataFrame:
    """For each unordered campaign pair, count clients with overlapping days and each campaign's exposed controls."""
    other_bitmasks = bitmasks.toDF(
        "clnt_no", "block", "other_mne", "other_days", "other_treated", "other_held_out"
    )
    exposure_conditions = {
        "exposed": col("held_out").bitwiseAND(col("other_treated")) != 0,
        "other_exposed": col("treated").bitwiseAND(col("other_held_out")) != 0,
    }
    return (
        bitmasks.join(other_bitmasks, ["clnt_no", "block"])
        .filter(
            (col("days").bitwiseAND(col("other_days")) != 0)
            & (col("mne") <= col("other_mne"))
        )
        .groupBy("clnt_no", "mne", "other_mne")
        .agg(
            *(
                bool_or(condition).alias(name)
                for name, condition in exposure_conditions.items()
            )
        )
        .groupBy("mne", "other_mne")
        .agg(
            count("*").alias("shared_clients"),
            *(count_if(name).alias(name) for name in exposure_conditions)
        )
    )


def _build_day_bitmasks(decisions: DataFrame) -> DataFrame:
    """Build bitmasks of all active ``days``, ``treated`` days and ``held_out`` days per client, block and campaign."""
    # Overlapping windows always include the later start date, so far-future end dates can be capped at the max start.
    max_start_date = decisions.agg(F.max("treatmt_strt_dt")).scalar()
    start = col("start")
    end = col("end")
    block_offset = col("block") * BLOCK_DAYS
    full_mask = lit(-1).cast("long")
    start_mask = call_function(
        "shiftleft", full_mask, greatest(start - block_offset, lit(0))
    )
    end_mask = call_function(
        "shiftrightunsigned",
        full_mask,
        greatest(block_offset + BLOCK_DAYS - 1 - end, lit(0)),
    )
    window_mask = start_mask.bitwiseAND(end_mask)
    return (
        decisions.filter(col("clnt_no").isNotNull() & (col("window_days") >= 0))
        .withColumn("start", unix_date("treatmt_strt_dt"))
        .withColumn("end", unix_date(least("treatmt_end_dt", max_start_date)))
        .withColumn(
            "block",
            explode(
                sequence(*(floor(day / BLOCK_DAYS).cast("int") for day in (start, end)))
            ),
        )
        .groupBy("clnt_no", "block", "mne")
        .agg(
            bit_or(window_mask).alias("days"),
            bit_or(when(is_treated(), window_mask)).alias("treated"),
            bit_or(when(~is_treated(), window_mask)).alias("held_out"),
        )
    )
