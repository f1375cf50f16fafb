"""Jobs for the standard reports, views and lookups. They read an export or a database folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stayledger.analytics import catalog, lookups, reports
from stayledger.plans.defaults import PERIOD_END, PERIOD_START
from stayledger.sources.database_folder import read_database
from stayledger.sources.inputs import BOOKING_REQUESTS, read_messages, scan


def city_property_count(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the property count per city, unsorted."""
    return reports.city_property_count(read_database(spark, input_dir))


def cities_by_property_count(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return cities sorted by property count in descending order."""
    return reports.cities_by_property_count(read_database(spark, input_dir))


def multi_property_cities(
    spark: SparkSession, input_dir: str, more_than: int = 1
) -> DataFrame:
    """Return cities whose property count exceeds ``more_than``."""
    return reports.multi_property_cities(read_database(spark, input_dir), more_than)


def city_avg_price(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the average nightly price per city, weighting all properties equally."""
    return reports.city_avg_price(read_database(spark, input_dir))


def total_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the total revenue across all bookings as a single row."""
    return reports.total_revenue(read_database(spark, input_dir))


def guest_bookings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the guest name and stay dates for each booking with a matching user."""
    return reports.guest_bookings(read_database(spark, input_dir))


def property_owners(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the title and host name for each property with a matching host."""
    return reports.property_owners(read_database(spark, input_dir))


def booking_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all bookings with their review rating and comment, if any."""
    return reports.booking_reviews(read_database(spark, input_dir))


def property_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each property's ratings, one row per review."""
    return reports.property_reviews(read_database(spark, input_dir))


def latest_booking(spark: SparkSession, input_dir: str, count: int = 1) -> DataFrame:
    """Return the ``count`` most recently inserted bookings."""
    return reports.latest_booking(read_database(spark, input_dir), count)


def confirmed_stays_in_period(
    spark: SparkSession,
    input_dir: str,
    first_day: date = PERIOD_START,
    last_day: date = PERIOD_END,
) -> DataFrame:
    """Return confirmed bookings with a check-in or check-out in the given date range."""
    return reports.confirmed_stays_in_period(
        read_database(spark, input_dir), first_day, last_day
    )


def property_hosts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each property with its city, price and host name."""
    return reports.property_hosts(read_database(spark, input_dir))


def property_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the total revenue grouped by property title."""
    return reports.property_revenue(read_database(spark, input_dir))


def property_ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the average rating grouped by property title."""
    return reports.property_ratings(read_database(spark, input_dir))


def title_figures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register the tables and views for SQL, then query revenue and rating per property title."""
    catalog.register_views(read_database(spark, input_dir))
    return spark.sql(
        "SELECT * FROM property_revenue LEFT JOIN property_ratings USING (title)"
    )


def guest_booking_count(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the booking count for each stored user."""
    db = read_database(spark, input_dir)
    return lookups.guest_booking_count(db, db.users.select("user_id"), distinct=True)


def is_user_active(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag whether each user id in the users table or booking requests has any bookings."""
    db = read_database(spark, input_dir)
    guest_ids = scan(spark, input_dir, BOOKING_REQUESTS).select("guest_id")
    user_ids = db.users.select("user_id").union(guest_ids).distinct()
    booking_counts = lookups.guest_booking_count(db, user_ids, distinct=True)
    return booking_counts.withColumn("is_active", booking_counts["booking_count"] > 0)


def get_avg_rating(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the average rating per property id in the properties table or booking requests."""
    db = read_database(spark, input_dir)
    requested_ids = scan(spark, input_dir, BOOKING_REQUESTS).select("property_id")
    property_ids = db.properties.select("property_id").union(requested_ids).distinct()
    return lookups.get_avg_rating(db, property_ids, distinct=True)


def register_functions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register the two lookups as SQL functions and apply them to all booking requests."""
    catalog.register_functions(read_database(spark, input_dir))
    read_messages(spark, input_dir, BOOKING_REQUESTS).createOrReplaceTempView(
        "requests_to_screen"
    )
    return spark.sql("""
        SELECT seq, guest_id, property_id,
               is_user_active(guest_id) AS is_active,
               get_avg_rating(property_id) AS avg_rating
        FROM requests_to_screen
        """)
