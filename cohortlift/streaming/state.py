"""A large static table held in the streaming state store, so that a micro-batch reads only the rows for its keys.

A stream-static join scans the static table in every micro-batch. Here the table is instead ingested once, as a second
streaming source, and a single aggregation by key holds each key's rows together with aggregates of its events. In
update mode, that aggregation looks up and emits only the keys present in the batch.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    col,
    collect_set,
    current_timestamp,
    inline,
    lit,
    struct,
    when,
)

from cohortlift.operators.joins import broadcast_if_small, broadcast_or_salt
from cohortlift.session import cached, materialize
from cohortlift.sources import files
from cohortlift.sources.schemas import Schema, to_ddl
from cohortlift.sources.tables import empty_table

MAX_STATE_ROWS_PER_KEY = 1000


class KeyedTable:
    """An append-only lookup table keyed by ``keys``. Rows are added in numbered loads while the stream is stopped.

    A key's state is a single value in a single task, so it is capped at ``rows_per_key`` rows. Rows for hot keys that
    exceed the cap stay in overflow files under ``folder``, which are read only by batches that contain a hot key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: Schema,
        keys: Sequence[str],
        rows_per_key: int = MAX_STATE_ROWS_PER_KEY,
    ):
        self._spark = spark
        self._schema = schema
        self._keys = list(keys)
        self._rows_per_key = rows_per_key
        self._file_schema = to_ddl({**schema, "load": "int", "is_crowded": "boolean"})
        files.claim_output_dir(spark, folder)
        self._fed, self._crowded, self._loads = (
            f"{folder}/{subdir}" for subdir in ("fed", "crowded", "loads")
        )

    def is_at(self, version: str) -> bool:
        """Return whether the latest load completed and matches the given source version."""
        return any(
            name.endswith(f"-{version}")
            for name in files.list_names(self._spark, self._loads)[-1:]
        )

    def add(self, version: str, df: DataFrame) -> None:
        """Load the distinct rows that are not yet in the table. Safe to retry after a partial load."""
        self._load(version, df.select(*self._schema).subtract(self._stored()))

    def recount(self, version: str, df: DataFrame, count_col: str) -> None:
        """Load the deltas needed for the stored totals of ``count_col`` to match those in ``df``.

        Rows are immutable once in the state store, so a deleted row is retracted with a negative count.
        """
        group_cols = [name for name in self._schema if name != count_col]
        deltas_df = df.select(*self._schema).unionByName(
            self._stored().withColumn(count_col, -col(count_col))
        )
        self._load(
            version,
            deltas_df.groupBy(*group_cols)
            .agg(F.sum(count_col).alias(count_col))
            .filter(col(count_col) != 0),
        )

    def follow(
        self, events_df: DataFrame, aggregations: Mapping[str, Column]
    ) -> DataFrame:
        """Return a stream of the keys with new events or table rows, with ``aggregations`` over all their events.

        The aggregations must ignore nulls and produce small results. Only keys with both events and rows are emitted.
        """
        table_stream = self._spark.readStream.schema(self._file_schema).parquet(
            self._fed
        )
        batch_ts = current_timestamp()
        row_struct = struct(
            *(name for name in self._schema if name not in self._keys), "load"
        )
        arrival = struct("load", batch_ts.alias("batch")).alias("arrival")
        prior_arrivals = F.filter("arrivals", lambda entry: entry["batch"] != batch_ts)
        return (
            table_stream.select(
                *self._keys,
                "is_crowded",
                when(~col("is_crowded"), row_struct).alias("row"),
                arrival,
            )
            .unionByName(
                events_df.dropna(subset=self._keys).withColumn("is_event", lit(True)),
                allowMissingColumns=True,
            )
            .groupBy(*self._keys)
            .agg(
                collect_set("row").alias("rows"),
                collect_set("arrival").alias("arrivals"),
                bool_or("is_crowded").alias("is_crowded"),
                bool_or("is_event").alias("has_events"),
                *(agg_expr.alias(name) for name, agg_expr in aggregations.items()),
            )
            .filter(col("has_events") & col("is_crowded").isNotNull())
            .withColumns(
                {
                    "last_load": array_max("arrivals.load"),
                    "earlier_load": array_max(prior_arrivals["load"]),
                }
            )
            .drop("has_events", "arrivals")
        )

    @contextmanager
    def rows_of(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the table rows for a micro-batch of :meth:`follow`, along with the aggregates for their keys.

        ``is_new`` is true only in the batch that ingests the row's load. A replayed batch does not see later loads.
        Entering the context executes the whole batch once, which commits its state.
        """
        with cached(batch_df):
            rows_df = batch_df.select("*", inline("rows")).drop("rows", "is_crowded")
            hot_keys_df = batch_df.filter(col("is_crowded")).drop("rows", "is_crowded")
            if hot_keys_df.count():
                overflow_df = (
                    self._spark.read.schema(self._file_schema)
                    .parquet(self._crowded)
                    .drop("is_crowded")
                )
                joined_df = broadcast_or_salt(
                    overflow_df, hot_keys_df, self._keys, "inner"
                )
                rows_df = rows_df.unionByName(
                    joined_df.filter(col("load") <= col("last_load"))
                )
            is_new = col("earlier_load").isNull() | (col("load") > col("earlier_load"))
            yield rows_df.withColumn("is_new", is_new).drop(
                "load", "last_load", "earlier_load"
            )

    def _load(self, version: str, df: DataFrame) -> None:
        """Write rows under a new load ID per attempt. For hot keys, the stream gets only a marker row with that ID."""
        load_id = len(files.list_names(self._spark, self._loads))
        files.write_json(
            self._spark, f"{self._loads}/{load_id:09}", {"version": version}
        )
        df = materialize(
            df.select(*self._schema, lit(load_id).alias("load")).dropna(
                subset=self._keys
            )
        )
        key_counts_df = (
            df.select(*self._keys)
            .union(self._stored().select(*self._keys))
            .groupBy(*self._keys)
            .count()
        )
        hot_keys_df = broadcast_if_small(
            key_counts_df.filter(col("count") > self._rows_per_key).select(*self._keys)
        )
        df.join(hot_keys_df, self._keys, "left_semi").write.parquet(
            self._crowded, mode="append"
        )
        state_rows_df = df.join(hot_keys_df, self._keys, "left_anti").withColumn(
            "is_crowded", lit(False)
        )
        markers_df = hot_keys_df.withColumns(
            {"load": lit(load_id), "is_crowded": lit(True)}
        )
        state_rows_df.unionByName(markers_df, allowMissingColumns=True).write.parquet(
            self._fed, mode="append"
        )
        files.write_json(
            self._spark, f"{self._loads}/{load_id:09}-{version}", {"version": version}
        )

    def _stored(self) -> DataFrame:
        paths = [
            path
            for path in (self._fed, self._crowded)
            if files.exists(self._spark, path)
        ]
        if not paths:
            return empty_table(self._spark, self._schema)
        stored_df = self._spark.read.schema(self._file_schema).parquet(*paths)
        return stored_df.filter(~col("is_crowded").eqNullSafe(True)).select(
            *self._schema
        )
