"""Point-in-time (as-of) joins against versioned tables.

An as-of join is usually written as a range join, which pairs every fact with all earlier versions and then discards
all but one. Here each key's versions are first aggregated into a sorted timeline with at most one entry per day, and
each fact looks up its date by binary search. This needs only an equi-join on the key and avoids row fan-out.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, get, sort_array, struct, to_date

from cohortlift.functions.columns import count_dates_before
from cohortlift.operators.joins import skew_aware_join
from cohortlift.validation import require_columns, require_date


def build_state_timelines(
    versions: DataFrame, keys: Sequence[str], valid_from_col: str
) -> DataFrame:
    """Collect each key's ``states``, sorted by ``state_dates``. A state is a struct of all non-key columns.

    Same-day versions are deduplicated by keeping the greatest, comparing the remaining columns in order with nulls
    lowest. Versions with a null key or date are dropped.
    """
    value_cols = [
        name for name in versions.columns if name not in (*keys, valid_from_col)
    ]
    return (
        require_date(versions, valid_from_col, "history")
        .withColumn(valid_from_col, to_date(valid_from_col))
        .dropna(subset=[*keys, valid_from_col])
        .groupBy(*keys, valid_from_col)
        .agg(F.max(struct(valid_from_col, *value_cols)).alias("state"))
        .groupBy(*keys)
        .agg(sort_array(collect_list("state")).alias("states"))
        .withColumn("state_dates", col("states")[valid_from_col])
    )


def state_as_of(date_col: str) -> Column:
    """Return a timeline's latest state on or before ``date_col``, or null if there is none or the date is null."""
    return get(
        "states", count_dates_before("state_dates", date_col, inclusive=True) - 1
    )


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    valid_from_col: str,
    as_of_cols: Mapping[str, str],
) -> DataFrame:
    """Add each fact's state as of one or more dates. No facts are dropped or duplicated, and nulls never match.

    ``valid_from_col`` is the effective date in ``versions``. ``as_of_cols`` maps each output column name to the date
    column in ``facts`` to look up.
    """
    require_columns(facts, (*keys, *as_of_cols.values()), "as-of join")
    return (
        skew_aware_join(
            facts, build_state_timelines(versions, keys, valid_from_col), keys
        )
        .withColumns(
            {name: state_as_of(date_col) for name, date_col in as_of_cols.items()}
        )
        .drop("states", "state_dates")
    )
