"""Tests for physical plans: scans, predicate pushdown, skew handling and join strategies for large tables."""

import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, count, date_add, lit, spark_partition_id, when

from cohortlift import Study
from cohortlift.operators.attribution import attribute_first_success
from cohortlift.operators.campaigns import PRIMARY, SECONDARY
from cohortlift.operators.joins import (
    broadcast_if_small,
    broadcast_or_salt,
    mark_hot_keys,
    prune_if_broadcastable,
)
from cohortlift.operators.population import _build_day_bitmasks
from cohortlift.plans.registry import named_queries
from tests.builders import card, day, decision, event, recipient, settings, values
from tests.comparison import assert_tables_equal, run_sql

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
HASH_JOIN_THRESHOLD_KEY = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"


def get_executed_plan(df):
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_parquet_scans(plan):
    return Counter(re.findall(r"FileScan parquet.*?/(\w+)\.parquet\]", plan))


@pytest.fixture(autouse=True)
def whole_plan_text(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield


@pytest.mark.parametrize(
    "name",
    [
        "conversion_curve_primary",
        "pairwise_contrast",
        "channel_engagement_curves",
        "profile_distinct_values",
    ],
)
def test_plan_scans_each_source_once_and_avoids_expensive_operators(
    spark, rough_dir, name
):
    plan = get_executed_plan(named_queries()[name](spark, rough_dir))
    assert set(count_parquet_scans(plan).values()) == {1}
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


def test_metric_and_year_filters_are_pushed_down_and_unused_columns_are_pruned(
    spark, rough_dir
):
    plan = get_executed_plan(
        Study.for_report(spark, rough_dir).conversion_curves(PRIMARY)
    )
    (pushed_filters,) = re.findall(
        r"card_txns\.parquet\].*PushedFilters: (.*), ReadSchema", plan
    )
    for predicate in (
        "EqualTo(srvc_cd,36)",
        "GreaterThan(amt1,0.00)",
        "EqualTo(msg_tp,0210)",
        "(snap_dt,2025-01-01)",
    ):
        assert predicate in pushed_filters
    assert "tactic_decisn_vrb_info" not in plan


def test_single_campaign_scans_only_its_metric_sources(spark, rough_dir):
    plan = get_executed_plan(
        Study.for_report(spark, rough_dir, campaigns=["KHS"]).conversion_curves(PRIMARY)
    )
    assert set(count_parquet_scans(plan)) == {
        "assignments",
        "campaign_catalog",
        "cards",
    }


def test_earliest_due_cohort_date_is_pushed_down_to_every_scan(spark, rough_dir):
    study = Study.open(spark, rough_dir)
    cohorts_df = broadcast_if_small(
        study.outline.where(col("cohort") >= "2025-11")
        .select("mne", "cohort")
        .distinct()
    )
    recent_df = replace(study, cohorts=cohorts_df).conversion_curves(PRIMARY, SECONDARY)
    plan = get_executed_plan(recent_df)
    date_columns = {
        "assignments": "treatmt_strt_dt",
        "cards": "(iss|actv)_dt",
        "card_txns": "txn_dt",
        "auth_log": "txn_dt",
    }
    for table, column in date_columns.items():
        pushed_filters = re.findall(
            rf"/{table}\.parquet\].*PushedFilters: (.*), ReadSchema", plan
        )
        assert pushed_filters
        assert all(
            re.search(
                rf"GreaterThanOrEqual\({column},(2025-1[12]|2026-0\d)-01\)", filters
            )
            for filters in pushed_filters
        )
    assert_tables_equal(
        recent_df,
        study.conversion_curves(PRIMARY, SECONDARY).where(col("cohort") >= "2025-11"),
    )


def test_hot_client_overlap_is_split_into_date_blocks(spark):
    start_date = date_add(lit(day(0)), (col("id") / 100).cast("int") * 3)
    window_columns = {
        "mne": (col("id") % 100).cast("string"),
        "treatmt_strt_dt": start_date,
        "treatmt_end_dt": date_add(start_date, 1),
    }
    constant_columns = {
        "clnt_no": lit("0"),
        "window_days": lit(1),
        "grp_role": lit("treatment"),
    }
    blocks_df = _build_day_bitmasks(
        spark.range(36_500).withColumns(window_columns | constant_columns)
    )
    assert values(blocks_df.groupBy("clnt_no", "block").count(), "count") == [100] * 18


@pytest.fixture
def skewed(spark):
    """Return targets and outcomes where one client has a third of the rows. Every target succeeds on day 0."""
    client = when(col("id") % 3 == 0, 0).otherwise(col("id")).cast("string")
    df = spark.range(0, 60_000, numPartitions=8).withColumns(
        {"clnt_no": client, "metric_name": lit("usage")}
    )
    event_date = date_add(lit(day(0)), (col("id") % 100).cast("int"))
    window_columns = {"treatmt_strt_dt": event_date, "treatmt_end_dt": event_date}
    return df.withColumns(window_columns), df.withColumn("success_dt", event_date)


def test_hot_client_is_salted_without_dropping_or_duplicating_rows(spark, skewed):
    targets_df, outcomes_df = skewed
    fixed_partitions_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, {**NO_BROADCAST_CONF, **fixed_partitions_conf}):
        successes_df = attribute_first_success(
            mark_hot_keys(targets_df, "clnt_no"), outcomes_df
        )
        assert values(successes_df.groupBy("days_to_first_success").count()) == [
            (0, 60_000)
        ]
        assert (
            max(values(successes_df.groupBy(spark_partition_id()).count(), "count"))
            < 8000
        )


@pytest.mark.parametrize(
    ("hash_join_limit", "join"), [("0", "SortMergeJoin"), ("64m", "ShuffledHashJoin")]
)
def test_unmarked_hot_client_uses_aqe_skew_join(spark, skewed, hash_join_limit, join):
    small_partitions_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(
        spark,
        {
            **NO_BROADCAST_CONF,
            **small_partitions_conf,
            HASH_JOIN_THRESHOLD_KEY: hash_join_limit,
        },
    ):
        successes_df = attribute_first_success(*skewed)
        assert f"{join}(skew=true)" in get_executed_plan(successes_df)
        assert values(successes_df.groupBy("days_to_first_success").count()) == [
            (0, 60_000)
        ]


def test_study_salts_hot_client_and_shared_address(spark, sources):
    clients = range(1, 15_000)
    data_dir = sources(
        assignments=[
            *map(decision, clients),
            *(decision(1, addnl_decisn_data1=str(number)) for number in clients),
        ],
        cards=[card(1, 0), card(1, 2), card(2, 3)],
        feedback_master=[recipient(client, address=1) for client in clients],
        feedback_events=[event(1, 1, 0), event(1, 2, 1)],
    )
    facts_df = named_queries()["enrich_engagement"](spark, data_dir)
    assert get_executed_plan(facts_df).count("SPARK_PARTITION_ID()") == 3
    assert_tables_equal(facts_df, run_sql("FROM $enrich_engagement", data_dir))


@pytest.mark.parametrize(
    ("limit", "join", "kept"),
    [(10_000, "BroadcastHashJoin", 100), (1000, "SortMergeJoin", 500)],
)
def test_table_is_broadcast_only_if_measured_size_is_within_limit(
    spark, limit, join, kept
):
    facts_df = spark.range(500)
    keys_df = spark.range(100)
    with settings(spark, {**NO_BROADCAST_CONF, HASH_JOIN_THRESHOLD_KEY: "0"}):
        joined_df = facts_df.join(broadcast_if_small(keys_df, limit), "id")
        assert join in get_executed_plan(joined_df)
        assert joined_df.count() == 100
        assert prune_if_broadcastable(facts_df, keys_df, limit).count() == kept


@pytest.mark.parametrize(
    ("limit", "sign"), [(10**7, "BroadcastHashJoin"), (1000, "SPARK_PARTITION_ID()")]
)
def test_table_too_large_to_broadcast_uses_salted_join(spark, skewed, limit, sign):
    facts_df = skewed[0].select("id", "clnt_no")
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = broadcast_or_salt(
            facts_df,
            facts_df.groupBy("clnt_no").count(),
            ["clnt_no"],
            limit_bytes=limit,
        )
        assert sign in get_executed_plan(joined_df)
        assert values(joined_df.groupBy("count").agg(count("id"))) == [
            (1, 40_000),
            (20_000, 20_000),
        ]
