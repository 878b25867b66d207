"""Distributed row numbering and running totals for groups too large for a single window partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from cohortlift.operators.joins import broadcast_if_small
from cohortlift.session import materialize


def with_row_position(
    df: DataFrame, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, in ascending order, and the ``group_size``.

    Rows are range-partitioned, then sorted and numbered within each partition. The window runs only over per-partition
    counts, so a group can span any number of tasks. Nulls sort first and are grouped like any other value.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*within, *order_by)
        .sortWithinPartitions(*within, *order_by)
        .select(
            struct("*").alias("row"),
            struct(lit(True).alias("all"), *within).alias("group"),
            spark_partition_id().alias("range"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    group_window = Window.partitionBy("group")
    preceding_count = F.sum("size").over(group_window.orderBy("range")) - col("size")
    offsets_df = (
        partitioned_df.groupBy("group", "range")
        .agg(count("*").alias("size"), F.min("serial").alias("first"))
        .select(
            "group",
            "range",
            (preceding_count - col("first")).alias("shift"),
            F.sum("size").over(group_window).alias("total"),
        )
    )
    return partitioned_df.join(
        broadcast_if_small(offsets_df), ["group", "range"]
    ).select(
        "row.*",
        (col("serial") + col("shift")).alias("position"),
        col("total").alias("group_size"),
    )


def with_running_total(
    df: DataFrame, order_by: str, value_column: str, output_column: str
) -> DataFrame:
    """Add the cumulative sum of the integer ``value_column``, ordered by ``order_by``.

    Tied rows get the same total, and ties should be rare. The window runs separately on each range partition, and only
    the partition totals are collected to the driver.
    """
    partitioned_df = materialize(
        df.repartitionByRange(order_by).withColumn("range", spark_partition_id())
    )
    partition_totals = dict(partitioned_df.groupBy("range").sum(value_column).collect())
    offsets = accumulate(
        (partition_totals.get(i) or 0 for i in range(max(partition_totals, default=0))),
        initial=0,
    )
    local_running_total = F.sum(value_column).over(
        Window.partitionBy("range").orderBy(order_by)
    )
    return partitioned_df.withColumn(
        output_column, lit(list(offsets))[col("range")] + local_running_total
    ).drop("range")
