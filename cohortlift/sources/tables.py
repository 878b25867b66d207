"""Access to source tables by name, independent of where they are stored."""

import hashlib
import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from cohortlift.functions.columns import in_years
from cohortlift.session import run_concurrently
from cohortlift.sources import files
from cohortlift.sources.schemas import (
    ARRIVAL_DATE_COLUMNS,
    PARTITION_DATE_COLUMNS,
    LOAD_DATE_COLUMNS,
    SOURCE_SCHEMAS,
    Schema,
)
from cohortlift.validation import require_columns


class Tables:
    """Source tables, loaded lazily on first access: ``tables["assignments"]``."""

    def __init__(self, load: Callable[[str], DataFrame]):
        self._load = load
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._load(name)
        return self._opened[name]

    def open_all(self, names: Iterable[str]) -> None:
        """Load several tables concurrently, since listing files and reading footers is mostly I/O-bound."""
        if len(unloaded_names := set(names) - set(self._opened)) > 1:
            run_concurrently(
                *(partial(self.__getitem__, name) for name in unloaded_names)
            )

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Self:
        """Load Parquet tables named ``<table>.parquet`` or ``<table>``: single files or date-partitioned directories."""

        def load(name: str) -> DataFrame:
            path = f"{data_dir}/{name}.parquet"
            return conform_to_schema(
                read_parquet(
                    spark, path if files.exists(spark, path) else f"{data_dir}/{name}"
                ),
                name,
            )

        return cls(load)

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, database: str, **name_overrides: str
    ) -> Self:
        """Load tables from a metastore database. ``name_overrides`` maps source names to differing catalog names."""
        return cls(
            lambda name: conform_to_schema(
                spark.table(f"{database}.{name_overrides.get(name, name)}"), name
            )
        )

    @classmethod
    def of(cls, **dataframes: DataFrame) -> Self:
        """Wrap existing DataFrames as source tables."""
        return cls(lambda name: conform_to_schema(dataframes[name], name))

    def with_tables(self, **dataframes: DataFrame) -> Self:
        """Return a copy with some tables added or replaced, for example by DataFrames read from a database."""
        return type(self)(
            lambda name: (
                conform_to_schema(dataframes[name], name)
                if name in dataframes
                else self[name]
            )
        )

    def in_years(self, years: Sequence[int] | None) -> Self:
        """Filter the daily-loaded tables to rows whose load date falls in ``years``. ``None`` keeps all rows."""
        if years is None:
            return self

        def load(name: str) -> DataFrame:
            return (
                self[name].filter(in_years(col(LOAD_DATE_COLUMNS[name]), years))
                if name in LOAD_DATE_COLUMNS
                else self[name]
            )

        return type(self)(load)

    def arrived(self, after: date | None = None, through: date | None = None) -> Self:
        """Filter tables that have an arrival date to rows from ``after`` (exclusive) to ``through`` (inclusive)."""

        def load(name: str) -> DataFrame:
            df = self[name]
            if after and name in ARRIVAL_DATE_COLUMNS:
                df = df.filter(col(ARRIVAL_DATE_COLUMNS[name]) > after)
            if through and name in ARRIVAL_DATE_COLUMNS:
                df = df.filter(col(ARRIVAL_DATE_COLUMNS[name]) <= through)
            return df

        return type(self)(load)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory, inferring the schema from the latest partition to avoid opening older ones."""
    latest_partition = files.find_last_glob_match(spark, f"{path}/*=*")
    if latest_partition is None:
        return spark.read.parquet(path)
    return spark.read.schema(
        spark.read.option("basePath", path).parquet(latest_partition).schema
    ).parquet(path)


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Cast a source table to its declared types and lowercase its column names.

    The schema is applied only to columns that are present. Passing it to the reader instead would fill a missing
    column with nulls, whereas the stage that needs the column should fail and report it. For the same reason, event
    dates stored as strings are not cast; only date partition values are parsed.
    """
    if table_name in LOAD_DATE_COLUMNS:
        require_columns(df, [LOAD_DATE_COLUMNS[table_name]], f"reading {table_name}")

    def resolve_type(name: str, actual_type: str) -> str:
        declared_type = SOURCE_SCHEMAS.get(table_name, {}).get(name, actual_type)
        is_date_mismatch = declared_type == "date" and not actual_type.startswith(
            ("date", "timestamp")
        )
        return (
            actual_type
            if is_date_mismatch and name != PARTITION_DATE_COLUMNS.get(table_name)
            else declared_type
        )

    target_dtypes = [
        (name.lower(), resolve_type(name.lower(), actual_type))
        for name, actual_type in df.dtypes
    ]
    if target_dtypes == df.dtypes:
        return df
    return df.select(
        *(col(name).cast(dtype).alias(name) for name, dtype in target_dtypes)
    )


def save_table(
    rows: DataFrame, path: str, partition_by: Iterable[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table with ``rows`` and return the saved table."""
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(
        files.claim_output_dir(rows.sparkSession, path),
        mode="overwrite",
        partitionBy=list(partition_by),
    )
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from file sizes without scanning the data."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within the session's auto-broadcast join threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def fingerprint_tables(*tables: DataFrame) -> str:
    """Hash the tables' input file names and total sizes. A table with no input files yields a new hash on every call."""
    file_lists = [sorted(table.inputFiles()) or uuid.uuid4() for table in tables]
    sizes = [str(estimate_size_bytes(table)) for table in tables]
    return hashlib.sha256(repr((file_lists, sizes)).encode()).hexdigest()


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(dtype).alias(name) for name, dtype in schema.items()))
        .limit(0)
    )


def listed(spark: SparkSession, column: str, values: Iterable[str]) -> DataFrame:
    """Create a single-column DataFrame from the distinct values in a short list."""
    return spark.range(1).select(
        explode(lit(sorted(set(values))).cast("array<string>")).alias(column)
    )
