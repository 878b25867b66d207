"""Test column expressions against hard-coded expected values or plain Python reference implementations."""

import bisect
import random
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from cohortlift.functions.columns import (
    card_client_key,
    client_key,
    count_dates_before,
    critical_value,
    lift_statistics,
    parse_date,
)
from cohortlift.operators.lift import TEST_CONTROL_COUNT_COLUMNS
from tests.builders import day, make_df


def apply_column_function(spark, function, inputs):
    df = make_df(spark, {"text": "string"}, [{"text": text} for text in inputs])
    return dict(df.select("text", function(col("text"))).collect())


def test_client_key_strips_only_surrounding_spaces_and_leading_zeros(spark):
    expected = {
        "00123": "123",
        " 123 ": "123",
        "0000": "0",
        "100": "100",
        "00 7": " 7",
        "\t01": "\t01",
    }
    expected |= {"  ": None, None: None}
    assert apply_column_function(spark, client_key, expected) == expected


def test_card_client_key_handles_masked_and_short_card_numbers(spark):
    # Synthetic card numbers.
    expected = {
        "9000010000001230": "123",
        "900001*********0": "*********",
        "90000104": "4",
        "900001": None,
    }
    assert apply_column_function(spark, card_client_key, expected) == expected


def test_parse_date_accepts_only_iso_and_ddmonyyyy_formats(spark):
    valid = {
        "2026-01-05": date(2026, 1, 5),
        " 05JAN2026 ": date(2026, 1, 5),
        "29FEB2024": date(2024, 2, 29),
    }
    valid |= {"31DEC9999": date.max, "0001-01-01": date.min}
    invalid = [
        "2026-02-30",
        "29FEB2026",
        "05Jan2026",
        "5JAN2026",
        "05XYZ2026",
        "2026-1-5",
        "2026-01-05\n",
        "0000-01-01",
    ]
    invalid += [
        "01JAN0000",
        "2026-01-05 00:00",
        "２０２６-01-05",
        "\t2026-01-05",
        "",
        None,
    ]
    assert apply_column_function(
        spark, parse_date, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


@pytest.mark.parametrize(
    ("inclusive", "search"), [(False, bisect.bisect_left), (True, bisect.bisect_right)]
)
def test_count_dates_before_matches_bisect(spark, inclusive, search):
    rng = random.Random(1)
    cases = [
        {
            "dates": [day(offset) for offset in sorted(rng.sample(range(80), size))],
            "wanted": day(offset),
        }
        for size in (*range(10), 15, 16, 17, 63, 64, 65)
        for offset in range(-1, 82, 3)
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(cases))
    for dates, target_date, actual in df.withColumn(
        "found", count_dates_before("dates", "wanted", inclusive)
    ).collect():
        assert actual == search(dates, target_date)


def compute_lift_statistics(spark, *counts):
    df = make_df(
        spark,
        dict.fromkeys(TEST_CONTROL_COUNT_COLUMNS, "bigint"),
        [dict(zip(TEST_CONTROL_COUNT_COLUMNS, counts, strict=True))],
    )
    return df.select(*lift_statistics()).first()


def test_lift_and_confidence_interval(spark):
    lift = compute_lift_statistics(spark, 15000, 900, 5000, 175)
    assert (lift.test_rate, lift.ctrl_rate, lift.abs_lift, lift.significant) == (
        6.0,
        3.5,
        2.5,
        True,
    )
    assert (lift.ci_lower, lift.ci_upper) == pytest.approx((1.86444, 3.13556), abs=1e-5)


def test_lift_is_null_without_control_group(spark):
    lift = compute_lift_statistics(spark, 10, 5, 0, 0)
    assert lift.test_rate == 50
    assert (lift.ctrl_rate, lift.abs_lift, lift.ci_lower, lift.significant) == (
        None,
        None,
        None,
        None,
    )


def test_critical_value_rejects_out_of_range_confidence():
    with pytest.raises(ValueError, match="between 0 and 1"):
        critical_value(95)
