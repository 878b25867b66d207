"""A partitioned Parquet table with in-place updates that are safe to interrupt and retry."""

from collections.abc import Callable, Collection, Mapping
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohortlift.session import cached
from cohortlift.sources import files
from cohortlift.sources.schemas import Schema, to_ddl
from cohortlift.sources.tables import empty_table

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class UpdatableTable:
    """A plain Parquet table in ``<folder>/rows`` where each run overwrites only the partitions it changes.

    Overwriting multiple partitions is not atomic, so a run first writes its new partitions to ``staged`` and creates
    the marker ``runs/<run>.staged``. It then copies them into the table and commits by writing ``runs/<run>.json``. A
    run that fails before the marker leaves the table unchanged; one that fails after it is rolled forward the next time
    the table is used. Only one writer at a time is supported. External readers can read ``rows`` directly.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: Schema, partition_column: str
    ):
        self._spark = spark
        self._schema = schema
        self._partition = partition_column
        files.claim_output_dir(spark, folder)
        self._rows, self._staged, self._runs = (
            f"{folder}/{subdir}" for subdir in ("rows", "staged", "runs")
        )
        run_files = files.list_names(spark, self._runs)
        self._finished = {
            name.removesuffix(".json") for name in run_files if name.endswith(".json")
        }
        self._noted = {
            name.removesuffix(".staged")
            for name in run_files
            if name.endswith(".staged")
        }

    def finished_runs(self) -> list[str]:
        """Roll forward any interrupted run and return the sorted names of all committed runs."""
        for run in self._noted - self._finished:
            self._publish(
                run, files.read_json(self._spark, f"{self._runs}/{run}.staged")
            )
        return sorted(self._finished)

    def record(self, run: str) -> dict[str, Any]:
        """Return a committed run's record: its details and the ``partitions`` it changed (``None`` for all)."""
        return files.read_json(self._spark, f"{self._runs}/{run}.json")

    def read(self, partitions: Collection[str | None] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given partitions."""
        if not self.finished_runs():
            return empty_table(self._spark, self._schema)
        df = self._scan(self._rows)
        if partitions is None:
            return df
        partition_col = col(self._partition)
        return df.filter(
            partition_col.isin(list(partitions))
            | (partition_col.isNull() & lit(None in partitions))
        )

    def partitions_of(self, df: DataFrame) -> list[str | None]:
        """Return the distinct partition values in ``df``."""
        return [value for (value,) in df.select(self._partition).distinct().collect()]

    def replace(
        self,
        run: str,
        df: DataFrame,
        partitions: Collection[str | None] | None = None,
        details: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``df``. ``details`` are saved in the run record."""
        record = {
            **(details or {}),
            "partitions": None if partitions is None else list(partitions),
            "emptied": [],
        }
        # Rebalance so that a small partition is written as one file and a large one is split across tasks.
        df = df.select(*self._schema).hint("rebalance", self._partition)
        if not self.finished_runs():
            # The first run skips staging: there is no data to lose, and the table reads as empty until it commits.
            self._write(df, "static")
            self._finish(run, record)
        elif record["partitions"] == []:
            self._finish(run, record)
        else:
            df.write.parquet(self._staged, mode="overwrite")
            if partitions:
                record["emptied"] = list(
                    set(partitions) - set(self.partitions_of(self._scan(self._staged)))
                )
            files.write_json_atomic(self._spark, f"{self._runs}/{run}.staged", record)
            self._noted.add(run)
            self._publish(run, record)

    def upsert(
        self,
        run: str,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        details: Mapping[str, Any] | None = None,
    ) -> None:
        """Upsert changes into the table. This is a no-op if the run is already committed.

        ``merge_fn`` receives the union of the changes and the existing rows of the affected partitions, and reduces it
        to one row per key. A key must always map to the same partition.
        """
        if run in self.finished_runs():
            return
        changes_df = changes_df.select(*self._schema)
        if not self._finished:
            self.replace(run, merge_fn(changes_df), details=details)
            return
        with cached(changes_df):
            partitions = self.partitions_of(changes_df)
            self.replace(
                run,
                merge_fn(self.read(partitions).union(changes_df)),
                partitions,
                details,
            )

    def _publish(self, run: str, record: Mapping[str, Any]) -> None:
        self._write(
            self._scan(self._staged),
            "static" if record["partitions"] is None else "dynamic",
        )
        # Dynamic overwrite skips partitions with no rows, so clear those explicitly.
        emptied_dirs = {
            f"{self._partition}={value or _NULL_PARTITION}"
            for value in record["emptied"]
        }
        for partition_dir in (
            files.list_names(self._spark, self._rows) if emptied_dirs else []
        ):
            if unquote(partition_dir) in emptied_dirs:
                empty_df = empty_table(self._spark, self._schema).drop(self._partition)
                empty_df.write.parquet(
                    f"{self._rows}/{partition_dir}", mode="overwrite"
                )
        self._finish(run, record)

    def _finish(self, run: str, record: Mapping[str, Any]) -> None:
        files.write_json_atomic(self._spark, f"{self._runs}/{run}.json", record)
        self._finished.add(run)

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = df.write.option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(self._rows, mode="overwrite", partitionBy=self._partition)

    def _scan(self, path: str) -> DataFrame:
        return (
            self._spark.read.schema(to_ddl(self._schema))
            .parquet(path)
            .select(*self._schema)
        )
