"""Data profiling for the code, free-text and JSON fields of the source tables."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    desc,
    get,
    instr,
    left,
    length,
    lit,
    posexplode,
    row_number,
    split,
    substr,
    transform,
    trim,
)

from cohortlift.functions.columns import campaign_code, explode_variants
from cohortlift.validation import require_columns

# The targeting criteria that the decision system writes to its free-text field.
DECISION_ATTRIBUTES = (
    "Payroll Ind",
    "App Ind",
    "Last Visit",
    "Risk_Band",
    "Contact_Path",
    "Note",
)


def count_code_frequencies(
    df: DataFrame, profiles: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count rows per code in a single scan. ``profiles`` maps each profile name to one or two columns to group by."""
    columns = sorted({column for fields in profiles.values() for column in fields})
    exploded_profiles = explode_variants(
        {
            "profile": name,
            "code_a": col(fields[0]).cast("string"),
            "code_b": (col(fields[1]) if len(fields) > 1 else lit(None)).cast("string"),
        }
        for name, fields in profiles.items()
    )
    combination_counts = (
        require_columns(df, columns, "code profile").groupBy(*columns).count()
    )
    grouped_by_code = combination_counts.select(exploded_profiles, "count").groupBy(
        "profile", "code_a", "code_b"
    )
    return grouped_by_code.agg(F.sum("count").alias("row_cnt"))


def unpivot_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Unpivot the given fields into ``field_name`` and ``field_value`` rows, dropping null values."""
    exploded_fields = explode_variants(
        {"field_name": field, "field_value": col(field).cast("string")}
        for field in fields
    )
    return (
        require_columns(df, fields, "value profile")
        .select(exploded_fields)
        .filter(col("field_value").isNotNull())
    )


def get_most_frequent_values(values_df: DataFrame, top_n: int) -> DataFrame:
    """Return each field's ``top_n`` most frequent values, untruncated, along with its exact distinct count.

    Expects the output of :func:`unpivot_fields`. Each task keeps only its local top values before the final ranking,
    so a high-cardinality field is never shuffled in full to a single task.
    """
    frequencies = values_df.groupBy("field_name", "field_value").agg(
        count("*").alias("row_cnt")
    )
    # Referencing row_cnt keeps the frequencies subplan identical in both branches, so Spark computes it only once.
    distinct_counts = frequencies.groupBy("field_name").agg(
        count_if(col("row_cnt") > 0).alias("distinct_cnt")
    )
    frequency_window = Window.partitionBy("field_name").orderBy(
        desc("row_cnt"), "field_value"
    )
    return (
        frequencies.withColumn("sort_pos", row_number().over(frequency_window))
        .filter(col("sort_pos") <= top_n)
        .join(distinct_counts, "field_name")
        .select("field_name", "sort_pos", "field_value", "row_cnt", "distinct_cnt")
    )


def decision_text_attributes(
    raw_df: DataFrame, attributes: Sequence[str] = DECISION_ATTRIBUTES
) -> DataFrame:
    """Count the values of each ``Name: value`` attribute in the decision text, per campaign.

    A value extends to the next known attribute name, so it may contain spaces and colons. If a name is repeated, its
    first occurrence is used. Many decisions share the same text, so each distinct text is parsed once.
    """
    require_columns(raw_df, ("tactic_id", "tactic_decisn_vrb_info"), "decision text")
    split_pattern = f" (?=(?:{'|'.join(map(re.escape, attributes))}):)"
    token = col("piece")
    attribute = col("attribute")
    return (
        raw_df.groupBy(campaign_code().alias("mne"), "tactic_decisn_vrb_info")
        .count()
        .withColumn("pieces", split("tactic_decisn_vrb_info", split_pattern))
        .withColumn(
            "names", transform("pieces", lambda text: left(text, instr(text, ":") - 1))
        )
        .select(
            "mne", "count", "names", posexplode("pieces").alias("position", "piece")
        )
        .withColumn("attribute", get("names", "position"))
        .filter(
            attribute.isin(list(attributes))
            & (array_position("names", attribute) == col("position") + 1)
        )
        .groupBy(
            "mne",
            "attribute",
            trim(substr(token, length(attribute) + 2)).alias("attr_value"),
        )
        .agg(F.sum("count").alias("row_cnt"))
    )
