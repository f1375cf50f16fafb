"""Pre-aggregate bookings and reviews to one row per key before joining them to other tables.

Partial aggregation reduces a hot property key to one row per task, which avoids skew in downstream
joins. Ratings are kept as a sum and a count so that they can be rolled up further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.database import Database
from stayledger.functions.numbers import money_sum, ratio

REVIEW_STAT_COLUMNS = ("review_count", "rating_count", "rating_sum")


def review_stat_aggs() -> list[Column]:
    """Return aggregate expressions for the review count, rating count and rating sum."""
    return [
        F.count("*").alias("review_count"),
        F.count("rating").alias("rating_count"),
        F.sum("rating").alias("rating_sum"),
    ]


def review_rollup_aggs() -> list[Column]:
    """Return aggregate expressions that sum review stats, with 0 for a group without reviews."""
    return [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in REVIEW_STAT_COLUMNS
    ]


def mean_rating() -> Column:
    """Compute the unrounded mean rating from a row's review stats."""
    return ratio(F.col("rating_sum"), F.col("rating_count")).alias("avg_rating")


def reviews_per_booking(reviews: DataFrame, *extra_aggs: Column) -> DataFrame:
    booking_reviews = reviews.where(F.col("booking_id").isNotNull())
    return booking_reviews.groupBy("booking_id").agg(*review_stat_aggs(), *extra_aggs)


def reviews_per_property(db: Database) -> DataFrame:
    """Aggregate review stats per property id with a reviewed booking, including orphaned ids."""
    reviewed_bookings = reviews_per_booking(db.reviews).join(db.bookings, "booking_id")
    return reviewed_bookings.groupBy("property_id").agg(*review_rollup_aggs())


def income_per_property(bookings: DataFrame) -> DataFrame:
    """Compute ``booking_count`` and ``total_income`` per booked property id, over all statuses."""
    return bookings.groupBy("property_id").agg(
        F.count("*").alias("booking_count"),
        money_sum("total_price").alias("total_income"),
    )


def aggregate_income_by(
    properties: DataFrame, bookings: DataFrame, column: str
) -> DataFrame:
    """Roll up :func:`income_per_property` by a column of ``properties``."""
    return roll_up_income(properties, income_per_property(bookings), column)


def roll_up_income(
    properties: DataFrame, property_income: DataFrame, column: str
) -> DataFrame:
    return (
        properties.select("property_id", column)
        .join(property_income, "property_id")
        .groupBy(column)
        .agg(
            F.sum("booking_count").alias("booking_count"),
            money_sum("total_income").alias("total_income"),
        )
    )


def join_bookings_to_properties(
    db: Database, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join the given property columns to bookings. Adaptive query execution handles skewed keys."""
    return db.bookings.join(
        db.properties.select("property_id", *columns), "property_id", how
    )
