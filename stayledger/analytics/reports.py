"""Standard reports and views.

String comparisons are exact, and null cities form their own group. Cancelled bookings are included
unless noted otherwise. Sums and averages ignore nulls and are null if there are no non-null values.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.analytics.summaries import (
    aggregate_income_by,
    mean_rating,
    review_rollup_aggs,
    reviews_per_property,
)
from stayledger.database import Database
from stayledger.functions.numbers import money_sum, ratio
from stayledger.operators.joins import union_all
from stayledger.schema import BOOKINGS


def city_property_count(db: Database) -> DataFrame:
    return db.properties.groupBy("city").agg(F.count("*").alias("property_count"))


def cities_by_property_count(db: Database) -> DataFrame:
    """Sort cities by property count descending, breaking ties by name for a deterministic order."""
    return city_property_count(db).orderBy(F.desc("property_count"), "city")


def multi_property_cities(db: Database, more_than: int = 1) -> DataFrame:
    return (
        city_property_count(db)
        .where(F.col("property_count") > more_than)
        .toDF("city", "count")
    )


def city_avg_price(db: Database) -> DataFrame:
    avg_price = ratio(F.sum("price_per_night"), F.count("price_per_night"))
    return db.properties.groupBy("city").agg(avg_price.alias("avg_price"))


def total_revenue(db: Database) -> DataFrame:
    return db.bookings.agg(money_sum("total_price").alias("total_revenue"))


def guest_bookings(db: Database) -> DataFrame:
    with_guest = db.bookings.join(db.users, F.col("guest_id") == F.col("user_id"))
    return with_guest.select("name", "booking_id", "check_in", "check_out")


def property_hosts(db: Database) -> DataFrame:
    with_host = db.properties.join(db.users, F.col("host_id") == F.col("user_id"))
    host_name = F.col("name").alias("host_name")
    return with_host.select(
        "property_id", "title", "city", "price_per_night", host_name
    )


def property_owners(db: Database) -> DataFrame:
    return property_hosts(db).select("title", F.col("host_name").alias("host"))


def booking_reviews(db: Database) -> DataFrame:
    """Left join bookings to their reviews.

    Spark cannot split a skewed key on the nullable side of an outer join, so reviewed and
    unreviewed bookings are computed separately and unioned.
    """
    # Match the inner join's inferred not-null filter so both joins reuse one bookings shuffle.
    bookings = db.bookings.select("booking_id").where(F.col("booking_id").isNotNull())
    reviews = db.reviews.select("booking_id", "rating", "comment")
    unreviewed = bookings.join(
        reviews.select("booking_id").distinct(), "booking_id", "left_anti"
    )
    return union_all([reviews.join(bookings, "booking_id"), unreviewed])


def property_reviews(db: Database) -> DataFrame:
    joined = db.reviews.join(db.bookings, "booking_id").join(
        db.properties, "property_id"
    )
    return joined.select("property_id", "title", "booking_id", "rating")


def property_revenue(db: Database) -> DataFrame:
    """Return income grouped by title (not property id), omitting titles with no bookings."""
    return aggregate_income_by(db.properties, db.bookings, "title").select(
        "title", "total_income"
    )


def property_ratings(db: Database) -> DataFrame:
    """Return average rating grouped by title (not property id), omitting unreviewed titles."""
    per_title = db.properties.join(reviews_per_property(db), "property_id").groupBy(
        "title"
    )
    return per_title.agg(*review_rollup_aggs()).select("title", mean_rating())


def latest_booking(db: Database, limit: int = 1) -> DataFrame:
    """Return the ``limit`` bookings with the highest ids, regardless of their dates."""
    return db.bookings.orderBy(F.desc(BOOKINGS.key)).limit(limit)


def confirmed_stays_in_period(
    db: Database, start_date: date, end_date: date
) -> DataFrame:
    """Return ``confirmed`` bookings (exact match) that check in or out in the inclusive range."""
    arrival = F.col("check_in")
    departure = F.col("check_out")
    in_period = arrival.between(start_date, end_date) | departure.between(
        start_date, end_date
    )
    return db.bookings.where((F.col("status") == "confirmed") & in_period).select(
        "booking_id",
        "property_id",
        arrival.alias("arrival"),
        departure.alias("departure"),
        F.col("total_price").alias("amount"),
    )


STANDARD_REPORTS = (
    cities_by_property_count,
    city_avg_price,
    total_revenue,
    multi_property_cities,
    guest_bookings,
    property_owners,
    booking_reviews,
)
VIEWS = (property_hosts, property_revenue, property_ratings)
