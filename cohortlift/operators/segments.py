"""Segmentation of experiments by client attributes."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, datediff, lit, nullif, trim, when

from cohortlift.functions.columns import UNKNOWN, explode_variants
from cohortlift.operators.curves import conversion_curves
from cohortlift.operators.joins import skew_aware_join
from cohortlift.validation import require_columns


def bucketize(
    value: Column, upper_bounds: Mapping[str, float], otherwise: str
) -> Column:
    """Return the label of the first bucket whose upper bound exceeds ``value``, else ``otherwise``. Nulls stay null."""
    return coalesce(
        *(when(value < bound, label) for label, bound in upper_bounds.items()),
        when(value.isNotNull(), otherwise)
    )


def _region_segment() -> Column:
    return nullif(trim("region_cd"), lit(""))


def _tenure_segment() -> Column:
    return bucketize(
        datediff("treatmt_strt_dt", "open_dt"),
        {"NEW": 365, "MID": 5 * 365},
        otherwise="LONG",
    )


def _profit_segment() -> Column:
    return bucketize(col("annual_profit"), {"LOSS": 0, "LOW": 500}, otherwise="HIGH")


SEGMENT_ATTRIBUTES: Mapping[str, Callable[[], Column]] = {
    "REGION": _region_segment,
    "TENURE": _tenure_segment,
    "PROFIT": _profit_segment,
}


def with_profile(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join the client profiles, leaving nulls for clients without one."""
    require_columns(profiles, ["clnt_no"], "client profiles")
    return skew_aware_join(
        df, profiles.withColumn("clnt_no", col("clnt_no").cast("string")), ["clnt_no"]
    )


def build_segment_curves(
    successes: DataFrame,
    profiles: DataFrame,
    attributes: Sequence[str] | Mapping[str, Column] = tuple(SEGMENT_ATTRIBUTES),
) -> DataFrame:
    """Build conversion curves per campaign, cohort, arm and client segment, counting assignments once per attribute.

    ``attributes`` is either a sequence of names from :data:`SEGMENT_ATTRIBUTES` or a mapping of names to custom
    expressions over the assignment and profile columns.
    """
    if not isinstance(attributes, Mapping):
        attributes = {name: SEGMENT_ATTRIBUTES[name]() for name in attributes}
    exploded_attributes = explode_variants(
        {"attribute": name, "segment": coalesce(segment.cast("string"), lit(UNKNOWN))}
        for name, segment in attributes.items()
    )
    segmented = with_profile(successes, profiles).select("*", exploded_attributes)
    return conversion_curves(
        segmented, ("mne", "cohort", "tst_grp_cd", "attribute", "segment")
    )
