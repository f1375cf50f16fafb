"""Tests that approximate aggregates match exact results within their error bounds."""

import os
from bisect import bisect_left, bisect_right

import pytest

from stayledger.analytics import sketches
from stayledger.database import Database
from stayledger.plans import estimates
from stayledger.schema import BOOKINGS, TABLES
from stayledger.sources.inputs import read_export
from stayledger.sources.scratch import scratch_table
from tests.comparison import run_sql
from tests.rows import home, read_rows, sorted_tuples

BOOKINGS_JOIN_SQL = "bookings JOIN rental_properties USING (property_id)"


@pytest.fixture(params=["large", "awkward"])
def input_dir(request, awkward_dir):
    """Return the large or edge-case dataset. Sketches are exact on all but the largest sample."""
    large_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return large_dir if request.param == "large" else awkward_dir


def exact(sql, input_dir):
    return [tuple(row.values()) for row in run_sql(sql, input_dir).to_pylist()]


def test_city_guests(spark, input_dir):
    actual = {
        row[:2]: row[2:]
        for row in sorted_tuples(estimates.approx_city_guests(spark, input_dir))
    }
    expected = exact(
        f"""SELECT city, year(check_in) AS y, count(*), count(DISTINCT guest_id) FROM {BOOKINGS_JOIN_SQL}
        GROUP BY GROUPING SETS ((city, y), (city))""",
        input_dir,
    )
    assert len(actual) == len(expected)
    for city, year, booking_count, guest_count in expected:
        assert actual[city, year] == (
            booking_count,
            pytest.approx(guest_count, rel=0.04, abs=1),
        )


def test_merged_partial_sketches_match_full_dataset_sketches(spark, awkward_dir):
    db = read_export(spark, awkward_dir)
    first_df, second_df = (
        sketches.city_guest_sketches(db.with_tables(db[BOOKINGS].with_rows(subset_df)))
        for subset_df in map(
            db.bookings.where, ["booking_id < 150", "booking_id >= 150"]
        )
    )
    expected_df = sketches.city_guest_estimates(sketches.city_guest_sketches(db))
    assert sorted_tuples(
        sketches.city_guest_estimates(first_df.union(second_df))
    ) == sorted_tuples(expected_df)


def test_price_quantiles(spark, input_dir):
    actual = sorted_tuples(estimates.approx_booking_price_quantiles(spark, input_dir))
    sorted_prices_sql = f"""SELECT city, list(total_price ORDER BY total_price) FROM {BOOKINGS_JOIN_SQL}
        WHERE total_price IS NOT NULL GROUP BY city"""
    prices_by_city = dict(exact(sorted_prices_sql, input_dir))
    assert len(actual) == len(prices_by_city)
    for city, count, *quantiles in actual:
        assert count == len(prices_by_city[city]) and quantiles == sorted(quantiles)
        for price, probability in zip(quantiles, sketches.QUANTILES.values()):
            min_rank = bisect_left(prices_by_city[city], price) + 1
            max_rank = bisect_right(prices_by_city[city], price)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_heavy_hitters(spark, input_dir):
    actual = {
        row[:2]: row[2]
        for row in sorted_tuples(estimates.approx_busiest_keys(spark, input_dir))
    }
    counts_sql = f"""SELECT 'property', property_id, count(*) FROM bookings GROUP BY ALL
        UNION ALL SELECT 'guest', guest_id, count(*) FROM bookings GROUP BY ALL
        UNION ALL SELECT 'host', host_id, count(*) FROM {BOOKINGS_JOIN_SQL} GROUP BY ALL"""
    expected = {row[:2]: row[2] for row in exact(counts_sql, input_dir)}
    total = sum(
        count for (key_type, _), count in expected.items() if key_type == "guest"
    )
    assert {key for key, count in expected.items() if count >= 0.001 * total} <= set(
        actual
    )
    for key, estimate in actual.items():
        assert expected[key] >= 0.0005 * total
        assert abs(estimate - expected[key]) <= 0.00025 * total


def test_column_profile(spark, input_dir):
    actual = {
        row[:2]: row[2:]
        for row in sorted_tuples(estimates.approx_column_profile(spark, input_dir))
    }
    assert len(actual) == 25
    for spec in TABLES:
        rows = read_rows(input_dir, spec.name)
        for column in spec.columns:
            values = [row[column] for row in rows if row[column] is not None]
            distinct_count = pytest.approx(len(set(values)), rel=0.04)
            assert actual[spec.name, column] == (
                len(rows),
                len(rows) - len(values),
                distinct_count,
            )


def test_profile_of_empty_tables(spark, empty_dir):
    profile = sorted_tuples(estimates.approx_column_profile(spark, empty_dir))
    assert [row[2:] for row in profile] == [(0, 0, 0)] * 25


def exact_retention(input_dir):
    sql = f"SELECT city, year(check_in), list(guest_id) FROM {BOOKINGS_JOIN_SQL} GROUP BY ALL"
    guests = {(city, year): set(ids) for city, year, ids in exact(sql, input_dir)}
    max_year = max(year for _, year in guests)
    for city, year in {
        (city, min(year + offset, max_year))
        for city, year in guests
        for offset in (0, 1)
    }:
        current, previous = (
            guests.get((city, year - offset), set()) for offset in (0, 1)
        )
        yield (city, year), (
            len(current & previous),
            len(current - previous),
            len(previous - current),
        )


def test_guest_retention_is_exact_within_sketch_capacity(spark, input_dir):
    actual = sorted_tuples(estimates.approx_guest_retention(spark, input_dir))
    assert {row[:2]: row[2:] for row in actual} == dict(exact_retention(input_dir))


def test_large_city_guest_retention_from_merged_sketches(spark, make_db):
    db = make_db(rental_properties=[home(1, 1)])
    bookings_df = spark.range(1_000_000).selectExpr(
        "1L AS property_id",
        "if(id < 600000, id, id - 150000) AS guest_id",
        "if(id < 600000, DATE'2024-01-01', DATE'2025-01-01') AS check_in",
    )
    batches = [
        bookings_df.where(f"guest_id % 3 {condition}") for condition in ("> 0", "< 2")
    ]
    first_df, second_df = (
        sketches.city_guest_sets(
            Database.of(db.users, db.properties, batch_df, db.reviews)
        )
        for batch_df in batches
    )
    sketches_df = scratch_table(first_df.union(second_df))
    assert max(len(row.guests) for row in sketches_df.collect()) < 140_000
    actual = sorted_tuples(
        sketches.guest_retention(sketches_df).where("year = 2025"),
        "kept",
        "won",
        "lost",
    )
    assert actual == [pytest.approx((150_000, 250_000, 450_000), abs=0.02 * 850_000)]
