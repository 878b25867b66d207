"""Bucketed Parquet tables, which let later aggregations and joins on the bucket key avoid a shuffle.

Spark stores the bucket spec in its catalog, which may not outlive the session. The layout is therefore also saved in
the table directory, and reading the directory re-registers it as an external table whose name is derived from the path.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortlift.operators.joins import mark_bucketed
from cohortlift.sources import files

LAYOUT_FILE = "_layout.json"


def save_bucketed(
    df: DataFrame,
    path: str,
    sort_by: Sequence[str],
    partition_by: str,
    num_buckets: int | None = None,
) -> DataFrame:
    """Overwrite a table with ``df``, bucketed by the first column of ``sort_by``, and return the saved table.

    Each bucket of each partition is one sorted file. Downstream jobs run one task per bucket, so set ``num_buckets`` to
    the parallelism they need. It defaults to the session's number of shuffle partitions.
    """
    spark = df.sparkSession
    num_buckets = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = files.qualify_path(spark, files.claim_output_dir(spark, path))
    writer = (
        df.repartition(num_buckets, sort_by[0])
        .write.bucketBy(num_buckets, sort_by[0])
        .sortBy(*sort_by)
    )
    writer.options(path=path, partitionOverwriteMode="static").saveAsTable(
        _table_name(path, num_buckets),
        format="parquet",
        mode="overwrite",
        partitionBy=partition_by,
    )
    layout = {
        "buckets": num_buckets,
        "sort_by": list(sort_by),
        "partition_by": partition_by,
    }
    files.write_json_atomic(
        spark,
        f"{path}/{LAYOUT_FILE}",
        {**layout, "schema": df.schema.toNullable().jsonValue()},
    )
    return read_bucketed(spark, path)


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`save_bucketed` in any session. Without a layout file, read it as plain Parquet."""
    if not files.exists(spark, f"{path}/{LAYOUT_FILE}"):
        return spark.read.parquet(path)
    path, layout = files.qualify_path(spark, path), files.read_json(
        spark, f"{path}/{LAYOUT_FILE}"
    )
    schema = StructType.fromJson(layout["schema"])
    sort_by = layout["sort_by"]
    num_buckets = int(layout["buckets"])
    table_name = _table_name(path, num_buckets)
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.toDDL()}) USING parquet "
        f"PARTITIONED BY ({_quote_columns(layout['partition_by'])}) "
        f"CLUSTERED BY ({_quote_columns(sort_by[0])}) SORTED BY ({_quote_columns(*sort_by)}) INTO {num_buckets} BUCKETS "
        f"LOCATION '{escaped_path}'"
    )
    spark.catalog.recoverPartitions(table_name)
    return mark_bucketed(spark.table(table_name).select(*schema.names), sort_by[0])


def _table_name(path: str, num_buckets: int) -> str:
    return f"cohortlift_{hashlib.sha256(path.encode()).hexdigest()[:16]}_{num_buckets}"


def _quote_columns(*columns: str) -> str:
    return ", ".join(f"`{column.replace('`', '``')}`" for column in columns)
