"""Approximate aggregation jobs that trade a small, bounded error for a much smaller shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayledger.analytics import sketches
from stayledger.sources.database_folder import open_database, read_database
from stayledger.sources.store import Replace


def approx_city_guests(
    spark: SparkSession, input_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Persist mergeable sketches and estimate distinct guests per city, by year and overall."""
    folder = open_database(spark, input_dir, database_dir)
    folder.commit(
        {"city_guest_sketches": Replace(sketches.city_guest_sketches(folder.load()))}
    )
    return sketches.city_guest_estimates(folder.read("city_guest_sketches"))


def approx_guest_retention(
    spark: SparkSession, input_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Persist sketches and estimate retained, new and churned guests per city, year over year."""
    folder = open_database(spark, input_dir, database_dir)
    folder.commit({"city_guest_sets": Replace(sketches.city_guest_sets(folder.load()))})
    return sketches.guest_retention(folder.read("city_guest_sets"))


def approx_booking_price_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of booking prices per city."""
    return sketches.booking_price_quantiles(read_database(spark, input_dir))


def approx_busiest_keys(
    spark: SparkSession, input_dir: str, share: float = 0.001
) -> DataFrame:
    """Find heavy hitters among properties, guests and hosts by their share of all bookings."""
    return sketches.find_heavy_hitters(read_database(spark, input_dir), share)


def approx_column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile data quality with null and approximate distinct counts for every stored column."""
    return sketches.column_profile(read_database(spark, input_dir))
