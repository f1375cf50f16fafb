"""Scorecards with one row of key metrics per property, host or city."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.analytics.lookups import get_avg_rating, is_user_active
from stayledger.analytics.summaries import (
    REVIEW_STAT_COLUMNS,
    income_per_property,
    mean_rating,
    review_rollup_aggs,
    reviews_per_property,
)
from stayledger.database import Database
from stayledger.functions.numbers import money_sum, ratio
from stayledger.functions.stays import nights
from stayledger.schema import BOOKING_COUNT, PROPERTIES


def property_scorecard(db: Database) -> DataFrame:
    booking_stats = db.bookings.groupBy("property_id").agg(
        F.count("*").alias("booking_count"),
        F.count_distinct("guest_id").alias("guest_count"),
        F.sum(F.greatest(nights(), F.lit(0))).alias("nights"),
        money_sum("total_price").alias("total_income"),
    )
    return (
        db.properties.select("property_id", "title", "city")
        .join(booking_stats, "property_id", "left")
        .join(reviews_per_property(db), "property_id", "left")
        .withColumn("avg_rating", mean_rating())
        .drop("rating_count", "rating_sum")
        .fillna(0, ["booking_count", "guest_count", "nights", "review_count"])
    )


def host_scorecard(db: Database) -> DataFrame:
    host_stats = (
        property_totals(db)
        .groupBy("host_id")
        .agg(
            F.count("*").alias("property_count"),
            F.count_distinct("city").alias("city_count"),
            F.sum("booking_count").alias("booking_count"),
            money_sum("total_income").alias("total_income"),
            *review_rollup_aggs(),
        )
    )
    names = db.users.select(
        F.col("user_id").alias("host_id"), F.col("name").alias("host_name")
    )
    return is_user_active(
        db, host_stats.join(names, "host_id", "left"), "host_id"
    ).select(
        "host_id",
        "host_name",
        "property_count",
        "city_count",
        "booking_count",
        "total_income",
        mean_rating(),
        "is_active",
    )


def home_scorecard(db: Database, home_mapping: DataFrame) -> DataFrame:
    """Aggregate property metrics by mapped ``home_id``, using the highest property id's title."""
    return (
        property_totals(db)
        .join(home_mapping.select("property_id", "home_id"), "property_id")
        .groupBy("home_id")
        .agg(
            F.max_by("title", "property_id").alias("title"),
            F.count("*").alias("listing_count"),
            F.sum("booking_count").alias("booking_count"),
            money_sum("total_income").alias("total_income"),
            *review_rollup_aggs(),
        )
        .withColumn("avg_rating", mean_rating())
        .drop("rating_count", "rating_sum")
    )


def city_overview(db: Database) -> DataFrame:
    """Return the standard report metrics per city, with the total user count on every row."""
    return (
        property_totals(db)
        .groupBy("city")
        .agg(
            F.count("*").alias("property_count"),
            (F.count("*") > 1).alias("has_several"),
            ratio(F.sum("price_per_night"), F.count("price_per_night")).alias(
                "avg_price"
            ),
            money_sum("total_income").alias("total_revenue"),
            F.sum("review_count").alias("review_count"),
        )
        .withColumn("user_count", db.users.select(F.count("*")).scalar())
    )


def desk_overview(db: Database) -> DataFrame:
    """Return stored booking count, latest booking, rounded rating and host activity by property."""
    latest = db.bookings.groupBy("property_id").agg(
        F.max("booking_id").alias("latest_booking_id")
    )
    stored_counts = db.properties.select("property_id", "host_id", BOOKING_COUNT.name)
    with_rating = get_avg_rating(db, stored_counts.join(latest, "property_id", "left"))
    overview = is_user_active(db, with_rating, "host_id").drop("host_id")
    return overview.withColumnRenamed("is_active", "host_is_active")


def property_totals(db: Database) -> DataFrame:
    """Return every property with its booking, income and review totals for further aggregation."""
    return (
        db.properties.select(PROPERTIES.columns)
        .join(income_per_property(db.bookings), "property_id", "left")
        .join(reviews_per_property(db), "property_id", "left")
        .fillna(0, ["booking_count", *REVIEW_STAT_COLUMNS])
    )
