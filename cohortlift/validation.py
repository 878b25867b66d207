"""Schema validation for DataFrames passed between pipeline stages. These checks never read any rows."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType


class StageError(ValueError):
    """Raised when a pipeline stage receives invalid input."""

    def __init__(self, stage: str, message: str):
        super().__init__(f"{stage}: {message}")


def require_columns(df: DataFrame, columns: Iterable[str], stage: str) -> DataFrame:
    """Return ``df``, or raise :class:`StageError` listing missing columns. Names are case-insensitive, as in Spark."""
    existing_cols = {name.lower() for name in df.columns}
    missing_cols = [
        name for name in dict.fromkeys(columns) if name.lower() not in existing_cols
    ]
    if missing_cols:
        raise StageError(
            stage,
            f"missing column {', '.join(missing_cols)} (found {', '.join(df.columns)})",
        )
    return df


def require_date(df: DataFrame, column: str, stage: str) -> DataFrame:
    """Return ``df``, or raise :class:`StageError` if the column is missing or is not a date or timestamp."""
    column_types = {
        field.name.lower(): field.dataType
        for field in require_columns(df, [column], stage).schema
    }
    actual_type = column_types[column.lower()]
    if not isinstance(actual_type, DateType | TimestampType | TimestampNTZType):
        raise StageError(
            stage,
            f"column {column} must be a date or a timestamp, not {actual_type.simpleString()}",
        )
    return df
