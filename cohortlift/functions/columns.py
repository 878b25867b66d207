"""Shared column expressions for client keys, codes, dates, rates and lift statistics."""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce
from operator import or_
from statistics import NormalDist
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    call_function,
    coalesce,
    col,
    concat_ws,
    date_format,
    find_in_set,
    inline,
    lit,
    log2,
    ltrim,
    md5,
    sequence,
    sqrt,
    struct,
    substring,
    trim,
    try_divide,
    try_element_at,
    when,
)

EMAIL = "EM"
MOBILE = "MB"
ONLINE = "IM"
UNKNOWN = "UNKNOWN"

MONTH_NAMES = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)

DEFAULT_CONFIDENCE = 0.95


def client_key(number: Column) -> Column:
    """Normalize a client number to a trimmed string without leading zeros. All zeros maps to ``0``, blank to null."""
    text = trim(number.cast("string"))
    unpadded = ltrim(text, lit("0"))
    return when(unpadded != "", unpadded).when(text != "", "0")


def card_client_key(card_number: Column) -> Column:
    """Extract the client key from characters 7 to 15 of a card number."""
    return client_key(substring(card_number, 7, 9))


def hash_key(key: Column) -> Column:
    """Hash a key with MD5. The hash is unsalted so extracts can be joined; it masks keys but is not anonymization."""
    return md5(key.cast("string"))


def campaign_code(deployment_col: str = "tactic_id") -> Column:
    """Extract the campaign code from a deployment ID, which consists of year, day of year and campaign code."""
    return substring(deployment_col, 8, 3)


def uses_channel(channel: str) -> Column:
    """Check whether an assignment uses a channel, alone or in a combination such as ``EM_IM``."""
    return col("tactic_cell_cd").contains(channel)


def channel_name() -> Column:
    """Return an assignment's reporting channel. A combination of channels is reported as a single channel."""
    return coalesce(trim("tactic_cell_cd"), lit(UNKNOWN))


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date_col, "yyyy-MM")


def in_years(date_col: Column, years: Iterable[int]) -> Column:
    """Check whether a date is in any of the years, using range predicates to prune partitions and row groups."""
    return reduce(
        or_,
        (date_col.between(date(year, 1, 1), date(year, 12, 31)) for year in years),
        lit(False),
    )


def parse_date(text: Column) -> Column:
    """Parse a date formatted as ``2026-01-05`` or ``05JAN2026``. Other formats and invalid dates return null."""
    text = trim(text)
    month = find_in_set(substring(text, 3, 3), lit(",".join(MONTH_NAMES))).cast(
        "string"
    )
    reordered = concat_ws("-", substring(text, 6, 4), month, substring(text, 1, 2))
    return (
        when(text.rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"), text)
        .when(text.rlike(r"\A\d{2}[A-Z]{3}(?!0000)\d{4}\z"), reordered)
        .try_cast("date")
    )


def count_dates_before(
    sorted_dates_col: str, cutoff_col: str, inclusive: bool = False
) -> Column:
    """Count the dates in an ascending array column that fall before the cutoff date, or on it if ``inclusive``.

    Uses binary search, so a lookup for a client with daily activity takes a few steps instead of hundreds.
    """

    def search_step(acc: Column, bit: Column) -> Column:
        probe_index = acc + call_function("shiftleft", lit(1), bit)
        probe_date = try_element_at(sorted_dates_col, probe_index)
        return when(
            (
                probe_date <= col(cutoff_col)
                if inclusive
                else probe_date < col(cutoff_col)
            ),
            probe_index,
        ).otherwise(acc)

    highest_bit = log2(array_size(sorted_dates_col).bitwiseOR(1)).cast("int")
    return aggregate(sequence(highest_bit, lit(0), lit(-1)), lit(0), search_step)


def percent(numerator: str, denominator: str) -> Column:
    """Return the ratio of two columns as a percentage, or null if the denominator is zero."""
    return try_divide(col(numerator) * 100.0, denominator)


def percent_or_zero(numerator: str, denominator: str) -> Column:
    """Return the ratio of two columns as a percentage, or zero if the denominator is zero."""
    return coalesce(percent(numerator, denominator), lit(0.0))


def sum_if(condition: Column, value: Column) -> Column:
    """Sum a value over the rows in a group that match a condition, returning zero if none match."""
    return coalesce(F.sum(when(condition, value)), lit(0))


def critical_value(confidence: float) -> float:
    """Return the critical z-value for a two-sided confidence interval."""
    if not 0 < confidence < 1:
        raise ValueError(f"confidence must lie between 0 and 1, not {confidence}")
    return NormalDist().inv_cdf((1 + confidence) / 2)


def side_counts(is_test: Column, clients: Column, successes: Column) -> list[Column]:
    """Return aggregate expressions that sum clients and successes for the test and control groups."""
    return [
        sum_if(is_test, clients).alias("test_clients"),
        sum_if(is_test, successes).alias("test_successes"),
        sum_if(~is_test, clients).alias("ctrl_clients"),
        sum_if(~is_test, successes).alias("ctrl_successes"),
    ]


def lift_statistics(confidence: float = DEFAULT_CONFIDENCE) -> list[Column]:
    """Return the :func:`side_counts` columns, both rates, and lift with its confidence interval in percentage points.

    Uses the unpooled normal (Wald) interval, which is too narrow for small samples and for rates near zero.
    Statistics that depend on both groups are null if either group has no clients.
    """
    test_rate = percent("test_successes", "test_clients")
    ctrl_rate = percent("ctrl_successes", "ctrl_clients")
    test_variance = try_divide(test_rate * (100 - test_rate), "test_clients")
    ctrl_variance = try_divide(ctrl_rate * (100 - ctrl_rate), "ctrl_clients")
    lift = test_rate - ctrl_rate
    margin = critical_value(confidence) * sqrt(test_variance + ctrl_variance)
    return [
        col("test_clients"),
        col("test_successes"),
        test_rate.alias("test_rate"),
        col("ctrl_clients"),
        col("ctrl_successes"),
        ctrl_rate.alias("ctrl_rate"),
        lift.alias("abs_lift"),
        (lift - margin).alias("ci_lower"),
        (lift + margin).alias("ci_upper"),
        (F.abs(lift) > margin).alias("significant"),
    ]


def explode_variants(variants: Iterable[Mapping[str, Any]]) -> Column:
    """Explode each row into one row per variant, adding that variant's columns or literals.

    This computes several views of one input, such as all the curves an assignment belongs to, in a single pass.
    """
    structs = [
        struct(*(lit(value).alias(name) for name, value in variant.items()))
        for variant in variants
    ]
    return inline(array(*structs))
