"""Ratings over time and by city. Reviews are joined to properties through their bookings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.analytics.summaries import reviews_per_booking
from stayledger.database import Database
from stayledger.functions.numbers import ratio
from stayledger.functions.times import month_number, month_start
from stayledger.schema import HIGHEST_RATING, LOWEST_RATING


def property_rating_trend(db: Database, window_months: int) -> DataFrame:
    """Return monthly, rolling and cumulative average ratings per property and rated month.

    Ratings are pre-aggregated by month, so the window has at most one row per calendar month.
    """
    monthly = (
        db.reviews.dropna(subset=["rating", "created_at"])
        .join(db.bookings, "booking_id")
        .groupBy("property_id", month_start(F.col("created_at")).alias("month"))
        .agg(F.count("*").alias("rating_count"), F.sum("rating").alias("rating_sum"))
        .withColumn("month_number", month_number(F.col("month")))
    )
    month_window = Window.partitionBy("property_id").orderBy("month_number")

    def compute_window_avg(frame_start: int) -> Column:
        frame = month_window.rangeBetween(frame_start, Window.currentRow)
        return ratio(F.sum("rating_sum").over(frame), F.sum("rating_count").over(frame))

    return monthly.select(
        "property_id",
        "month",
        "rating_count",
        ratio(F.col("rating_sum"), F.col("rating_count")).alias("month_avg"),
        compute_window_avg(1 - window_months).alias("recent_avg"),
        compute_window_avg(Window.unboundedPreceding).alias("overall_avg"),
    )


def city_rating_breakdown(db: Database) -> DataFrame:
    """Return the review rate and star rating distribution for each city with bookings."""
    stars = {
        f"stars_{rating}": rating for rating in range(LOWEST_RATING, HIGHEST_RATING + 1)
    }
    review_stats = reviews_per_booking(
        db.reviews,
        *[F.count_if(F.col("rating") == n).alias(name) for name, n in stars.items()],
    )
    per_property = (
        db.bookings.join(review_stats, "booking_id", "left")
        .groupBy("property_id")
        .agg(
            F.count("*").alias("booking_count"),
            F.count("review_count").alias("reviewed_count"),
            *[F.sum(F.coalesce(name, F.lit(0))).alias(name) for name in stars],
        )
    )
    count_cols = ["booking_count", "reviewed_count"]
    review_rate = ratio(F.col("reviewed_count"), F.col("booking_count")).alias(
        "review_rate"
    )
    return (
        per_property.join(db.properties.select("property_id", "city"), "property_id")
        .groupBy("city")
        .agg(*[F.sum(name).alias(name) for name in [*count_cols, *stars]])
        .select("city", *count_cols, review_rate, *stars)
    )
