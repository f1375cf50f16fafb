"""Tests that compare column expressions with reference values computed in Python."""

from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from stayledger.functions import text, times
from stayledger.functions.conversions import convert
from stayledger.functions.numbers import increment, round_mean
from stayledger.schema import BOOKINGS, PROPERTIES, USERS
from stayledger.sources.inputs import create_literal_df

PRICE = PROPERTIES.field("price_per_night")
GUESTS = PROPERTIES.field("max_guests")
DAY = BOOKINGS.field("check_in")
TIME = USERS.field("created_at")


def evaluate(spark, expression, **columns):
    rows = [dict(zip(columns, values)) for values in zip(*columns.values())]
    return [
        row[0] for row in create_literal_df(spark, rows).select(expression).collect()
    ]


@pytest.mark.parametrize(
    "field, expected",
    [
        (
            PRICE,
            {" 1.005 ": Decimal("1.01"), "-1.005": Decimal("-1.01"), "0" * 50 + "7": 7},
        ),
        (PRICE, {"0.004" + "9" * 60: 0, "99999999.994": Decimal("99999999.99")}),
        (
            PRICE,
            dict.fromkeys(
                ["99999999.995", "1e3", "12,50", ".5", "5.", "", "5\n", "NaN"]
            ),
        ),
        (GUESTS, {"4.5": 5, "-4.5": -5, "4.49": 4}),
        (GUESTS, {"2147483647.4": 2**31 - 1, "2147483647.5": None}),
        (DAY, {" 2024-02-29": date(2024, 2, 29), "2025-02-29": None}),
        (DAY, dict.fromkeys(["2026", "2026-1-1", "0000-01-01", "2026-01-01T"])),
        (TIME, {"2026-03-08 02:30": datetime(2026, 3, 8, 2, 30), "2026": None}),
    ],
)
def test_string_conversions(spark, field, expected):
    converted = evaluate(
        spark, convert(F.col("sent"), StringType(), field), sent=list(expected)
    )
    assert converted == list(expected.values())


def test_double_to_integer_conversion_rounds_instead_of_truncating(spark):
    int_col = convert(F.col("sent"), DoubleType(), GUESTS)
    assert evaluate(spark, int_col, sent=[4.5, -0.5, 1e30, float("nan")]) == [
        5,
        -1,
        None,
        None,
    ]


def exact_mean(total, count):
    if count == 0:
        return None
    mean = (Decimal(total) / count).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return mean if abs(mean) < 10 else None


def check_means(spark, pairs):
    totals, counts = zip(*pairs)
    means = evaluate(
        spark, round_mean(F.col("total"), F.col("count")), total=totals, count=counts
    )
    assert means == [exact_mean(total, count) for total, count in pairs]


def test_round_mean_avoids_double_rounding_for_up_to_120_ratings(spark):
    check_means(
        spark, [(total, n) for n in range(121) for total in range(n, 5 * n + 1)]
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(-(2**50), 2**50), st.integers(0, 2**50)), min_size=50
    )
)
def test_round_mean_handles_large_and_negative_values(spark, pairs):
    check_means(spark, [*pairs, (-41, 40), (1999, 200)])


def test_increment_preserves_null_counter_and_treats_null_amount_as_zero(spark):
    incremented_col = increment(F.col("counter"), F.col("by"))
    assert evaluate(spark, incremented_col, counter=[1, 1, None], by=[2, None, 2]) == [
        3,
        1,
        None,
    ]


def test_time_functions_ignore_dst_transitions(spark):
    start = datetime(2026, 3, 8, 1, 45)
    timestamps = [start + timedelta(minutes=30 * step) for step in range(4)]
    timestamp_col = F.col("at")
    expected_hours = [ts.replace(minute=0) for ts in timestamps]
    assert (
        evaluate(spark, times.hour_start(timestamp_col), at=timestamps)
        == expected_hours
    )
    elapsed_col = times.seconds_between(times.timestamp(start), timestamp_col)
    assert evaluate(spark, elapsed_col, at=timestamps) == [0, 1800, 3600, 5400]


def test_spelling_key_normalizes_case_accents_and_punctuation(spark):
    raw_values = ["Café  GRÜN, fl.3", "Café grün FL 3 ", "ТЕПЛО!", None]
    keys = evaluate(spark, text.spelling_key(F.col("sent")), sent=raw_values)
    assert keys == ["cafe grun fl 3", "cafe grun fl 3", "тепло", ""]
