"""Jobs that compute occupancy, availability and prices over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stayledger.analytics import billing, occupancy, pricing, revenue
from stayledger.plans.defaults import PERIOD_END, PERIOD_START
from stayledger.sources.database_folder import open_database, read_database
from stayledger.sources.inputs import (
    BOOKING_REQUESTS,
    PRICE_CHANGES,
    read_messages,
    scan,
)
from stayledger.sources.store import Replace


def double_bookings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find stays that overlap others at the same property, with their overlap counts."""
    return occupancy.double_bookings(read_database(spark, input_dir))


def monthly_occupancy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the occupancy rate and peak concurrent stays per property and month."""
    return occupancy.monthly_occupancy(read_database(spark, input_dir))


def vacancy_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the dates and length of each vacancy between a property's stays."""
    return occupancy.vacancy_gaps(read_database(spark, input_dir))


def nightly_city_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute revenue per city and night. Totals match the booking prices to the cent."""
    return revenue.nightly_city_revenue(read_database(spark, input_dir))


def nightly_bills(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split each booking into nightly line items that sum exactly to its total price."""
    return billing.get_nightly_bills(read_database(spark, input_dir))


def available_properties(
    spark: SparkSession,
    input_dir: str,
    guests: int = 2,
    arrival: date = PERIOD_START,
    departure: date = PERIOD_END,
) -> DataFrame:
    """Find properties available for the given dates and guest count, with the stay price."""
    db = read_database(spark, input_dir)
    return occupancy.available_properties(db, guests, arrival, departure)


def request_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the overlapping stored stays and the available nights for each booking request."""
    requests = read_messages(spark, input_dir, BOOKING_REQUESTS)
    return occupancy.request_conflicts(read_database(spark, input_dir), requests)


def first_come_allocation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allocate booking requests in arrival order without double-booking any night."""
    requests = read_messages(spark, input_dir, BOOKING_REQUESTS)
    return occupancy.allocate_requests_in_order(
        read_database(spark, input_dir), requests
    )


def price_history(
    spark: SparkSession, input_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Write ``price_history``, an SCD Type 2 table of property prices and validity intervals."""
    changes = scan(spark, input_dir, PRICE_CHANGES)
    history = pricing.price_history(read_database(spark, input_dir), changes)
    folder = open_database(spark, input_dir, database_dir)
    folder.commit({"price_history": Replace(history)})
    return folder.read("price_history")


def quote_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quote each booking request using the price as of the time it was sent."""
    requests = read_messages(spark, input_dir, BOOKING_REQUESTS)
    changes = scan(spark, input_dir, PRICE_CHANGES)
    return pricing.quote_requests(read_database(spark, input_dir), requests, changes)
