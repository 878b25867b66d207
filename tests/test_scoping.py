"""Tests that Bloom filters and bucketing reduce or avoid the shuffle when joining outcomes to assignments."""

import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from cohortlift import Study
from cohortlift.jobs.updates import build_curated_outcomes, refresh_curves
from cohortlift.operators.attribution import (
    attribute_first_success,
    filter_outcomes_to_targets,
)
from cohortlift.operators.bloom import BloomFilter
from cohortlift.operators.campaigns import PRIMARY, SECONDARY
from cohortlift.operators.joins import mark_hot_keys
from cohortlift.sources.bucketed import read_bucketed, save_bucketed
from tests.builders import campaign, card, day, decision, settings, values
from tests.comparison import assert_tables_equal
from tests.test_scaling import NO_BROADCAST_CONF, get_executed_plan

NUM_CLIENTS = 20_000


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(spark):
    with settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture
def few_targeted(spark, sources):
    """Return a study where every client has a card and the campaign targets 1% of clients."""
    cards = [card(client, client % 7) for client in range(NUM_CLIENTS)]
    return Study.open(
        spark,
        sources(
            assignments=list(map(decision, range(0, NUM_CLIENTS, 100))), cards=cards
        ),
    )


@pytest.mark.parametrize(
    ("limit_bytes", "least", "most"),
    [(10**6, 0, 0.01), (20_000, 0.02, 0.3), (5000, 1, 1)],
)
def test_smaller_bloom_filter_has_more_false_positives_but_no_false_negatives(
    spark, limit_bytes, least, most
):
    bloom_filter = BloomFilter.of(
        spark.range(0, 200_000, 10).select(col("id").cast("string")), limit_bytes
    )
    match_counts = dict(
        bloom_filter.prune(spark.range(200_000))
        .groupBy(col("id") % 10 == 0)
        .count()
        .collect()
    )
    assert match_counts[True] == 20_000
    assert least <= match_counts[False] / 180_000 <= most
    assert bloom_filter.blocks * 96 <= limit_bytes


def test_all_null_bloom_filter_keeps_only_exempt_rows(spark):
    empty_filter = BloomFilter.of(
        spark.range(3).select(lit(None).cast("long").alias("id"))
    )
    assert values(empty_filter.prune(spark.range(50))) == []
    assert values(empty_filter.prune(spark.range(50), unless=col("id") < 2)) == [
        (0,),
        (1,),
    ]


def test_scoping_all_campaigns_reduces_shuffle_tenfold_with_same_curves(
    few_targeted, meter
):
    with meter() as scoped_metrics:
        curves = few_targeted.conversion_curves(PRIMARY, SECONDARY).toArrow()
    with meter() as unscoped_metrics:
        assert_tables_equal(
            curves,
            replace(few_targeted, scoped=False).conversion_curves(PRIMARY, SECONDARY),
        )
    assert unscoped_metrics["shuffled"] > NUM_CLIENTS > 10 * scoped_metrics["shuffled"]


@pytest.mark.parametrize(("threshold", "is_filtered"), [("1k", True), ("10m", False)])
def test_bloom_filter_is_skipped_for_broadcastable_outcomes(
    spark, few_targeted, threshold, is_filtered
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert (
            few_targeted.outcomes_for(PRIMARY).count() < NUM_CLIENTS / 10
        ) == is_filtered


def test_timelines_are_shuffled_only_once_without_hot_keys(few_targeted):
    assert "join_slot" not in get_executed_plan(few_targeted.successes(PRIMARY))


def test_exact_filter_shuffles_few_rows_and_has_no_false_positives(few_targeted, meter):
    with meter() as metrics:
        clients = values(
            filter_outcomes_to_targets(
                few_targeted.outcomes(), few_targeted.targets(PRIMARY)
            ),
            "clnt_no",
        )
    assert clients == sorted(map(str, range(0, NUM_CLIENTS, 100)))
    assert metrics["shuffled"] < NUM_CLIENTS / 10


def test_client_is_in_scope_only_for_own_campaign_metrics(spark, sources):
    data_dir = sources(
        campaign_catalog=[campaign("AAA"), campaign("BBB", "card_activation")],
        assignments=[decision(1), decision(2, tactic_id="2025182BBB")],
        cards=[card(client, 0, actv_dt=day(1)) for client in (1, 2, 3)],
    )
    actual = values(
        Study.open(spark, data_dir).outcomes_for(PRIMARY), "metric_name", "clnt_no"
    )
    assert actual == [("card_acquisition", "1"), ("card_activation", "2")]


def test_curated_outcomes_are_not_shuffled_when_joined_to_assignments(
    spark, few_targeted, tmp_path, meter
):
    curated_study = replace(
        few_targeted,
        stored_outcomes=build_curated_outcomes(few_targeted, str(tmp_path), buckets=3),
    )
    plan = get_executed_plan(curated_study.conversion_curves(PRIMARY))
    outcome_subplan = plan[: plan.index("FileScan parquet spark_catalog")].rsplit(
        "FileScan", 1
    )[1]
    assert (
        "ObjectHashAggregate" in outcome_subplan and "Exchange" not in outcome_subplan
    )
    assert re.search(r"(SortMerge|ShuffledHash)Join \[clnt_no#\d+\]", plan)

    for mode in ("full", "incremental"):
        with meter() as metrics:
            curves_df = refresh_curves(
                curated_study, str(tmp_path), day(2), mode, engagement=False
            )
        assert metrics["shuffled"] < NUM_CLIENTS / 10
        assert_tables_equal(
            curves_df.drop("run_date", "cohort_status"),
            few_targeted.conversion_curves(PRIMARY),
        )


def test_bucketed_table_can_be_overwritten_and_read_without_catalog_entry(
    spark, tmp_path
):
    def save_outcomes(num_rows, metric, num_buckets):
        df = spark.range(num_rows).select(
            lit(metric).alias("metric_name"), col("id").alias("clnt_no")
        )
        save_bucketed(df, path, ["clnt_no"], "metric_name", num_buckets)

    path = f"{tmp_path}/the team's outcomes"
    save_outcomes(50, "earlier", 2)
    save_outcomes(60, "earlier", 5)
    save_outcomes(40, "007", 5)
    for table in spark.catalog.listTables(pattern="cohortlift_*"):
        spark.sql(f"DROP TABLE {table.name}")
    counts_df = read_bucketed(spark, path).groupBy("clnt_no", "metric_name").count()
    assert "Exchange" not in get_executed_plan(counts_df)
    assert values(counts_df) == [(client, "007", 1) for client in range(40)]
    assert len(list(tmp_path.rglob("*.parquet"))) == 5


def test_hot_client_is_spread_across_partitions_with_bucketed_outcomes(spark, tmp_path):
    client = when(col("id") % 3 == 0, 0).otherwise(col("id")).cast("string")
    df = spark.range(0, 60_000, numPartitions=8).select(
        client.alias("clnt_no"), lit("usage").alias("metric_name")
    )
    other_metric_df = df.withColumns(
        {"metric_name": lit("other"), "success_dt": lit(day(0))}
    )
    outcomes_df = (
        df.withColumn("success_dt", lit(day(1))).union(other_metric_df).distinct()
    )
    targets_df = df.withColumns(
        {"treatmt_strt_dt": lit(day(0)), "treatmt_end_dt": lit(day(1))}
    )
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        bucketed_df = save_bucketed(
            outcomes_df,
            f"{tmp_path}/outcomes",
            ["clnt_no", "success_dt"],
            "metric_name",
        )
        successes_df = attribute_first_success(
            mark_hot_keys(targets_df, "clnt_no"), bucketed_df
        )
        assert values(successes_df.groupBy("days_to_first_success").count()) == [
            (1, 60_000)
        ]
        assert (
            max(values(successes_df.groupBy(spark_partition_id()).count(), "count"))
            < 8000
        )
