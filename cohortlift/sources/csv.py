"""CSV readers and writers for spreadsheets and dashboards: UTF-8, uppercase header, quotes escaped by doubling."""

from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortlift.sources.files import claim_output_dir, list_names
from cohortlift.sources.schemas import Schema, to_ddl

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, path: str, order: Sequence[str] = ()) -> None:
    """Write rows to a directory of CSV files, overwriting any previous export. Each file is sorted by ``order``."""
    rows = _uppercase_columns(rows.sortWithinPartitions(*order) if order else rows)
    rows.write.options(**CSV_OPTIONS).csv(
        claim_output_dir(rows.sparkSession, path), mode="overwrite"
    )


def write_csv_per_campaign(
    rows: DataFrame,
    path: str,
    order: Sequence[str] = (),
    campaigns: Collection[str] | None = None,
) -> None:
    """Write CSV files partitioned by ``campaign=<code>``, overwriting any previous export.

    The campaign code is also kept as a column so that each file is self-contained. If ``campaigns`` lists the campaigns
    that the rows cover, only their partitions are overwritten, and any that no longer have rows are cleared.
    """
    rows = (
        _uppercase_columns(rows)
        .withColumn("campaign", col("mne"))
        .sortWithinPartitions("campaign", *order)
    )
    writer = rows.write.option(
        "partitionOverwriteMode", "static" if campaigns is None else "dynamic"
    )
    writer.partitionBy("campaign").options(**CSV_OPTIONS).csv(
        claim_output_dir(rows.sparkSession, path), mode="overwrite"
    )
    if campaigns is None:
        return
    # Dynamic overwrite skips partitions with no rows. Clear them with an empty partitioned write, which leaves no file.
    empty_campaigns = set(campaigns) - {
        code for (code,) in rows.select("campaign").distinct().collect()
    }
    for partition_dir in list_names(rows.sparkSession, path):
        if unquote(partition_dir) in {f"campaign={code}" for code in empty_campaigns}:
            empty_writer = (
                rows.limit(0)
                .write.option("partitionOverwriteMode", "static")
                .partitionBy("campaign")
            )
            empty_writer.csv(f"{path}/{partition_dir}", mode="overwrite")


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a combined or per-campaign export. Codes stay strings, and the header must match the schema."""
    reader = spark.read.schema(to_ddl(schema)).options(**CSV_OPTIONS)
    return reader.csv(
        path, multiLine=True, enforceSchema=False, recursiveFileLookup=True
    )


def _uppercase_columns(rows: DataFrame) -> DataFrame:
    return rows.toDF(*(name.upper() for name in rows.columns))
