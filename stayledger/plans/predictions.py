"""Jobs that fit a model to an export or a database folder and return its results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stayledger.analytics import scorecards
from stayledger.models import (
    cancellations,
    comments,
    demand,
    prices,
    recommendations,
    relistings,
    segments,
    themes,
)
from stayledger.plans.defaults import TRAINING_CUTOFF
from stayledger.sources.database_folder import read_database


def suggest_nightly_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each property's nightly price from its size, text and city, not its current price."""
    return prices.suggest_prices(read_database(spark, input_dir).properties)


def predict_cancellations(
    spark: SparkSession, input_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the cancellation probability of each upcoming booking."""
    return cancellations.predict_cancellations(
        read_database(spark, input_dir).bookings, cutoff
    )


def rating_from_comment(
    spark: SparkSession, input_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict ratings from recent or unrated comments and return them with the actual ratings."""
    return comments.predict_ratings(read_database(spark, input_dir).reviews, cutoff)


def recommend_properties(
    spark: SparkSession, input_dir: str, cutoff: date = TRAINING_CUTOFF, count: int = 10
) -> DataFrame:
    """Recommend the unvisited properties that each past guest is most likely to book next."""
    return recommendations.recommend_properties(
        read_database(spark, input_dir), cutoff, count
    )


def forecast_city_demand(
    spark: SparkSession, input_dir: str, cutoff: date = TRAINING_CUTOFF, months: int = 6
) -> DataFrame:
    """Forecast monthly arrivals per city and return them with the arrivals already booked."""
    return demand.forecast_arrivals(read_database(spark, input_dir), cutoff, months)


def guest_segments(spark: SparkSession, input_dir: str, count: int = 5) -> DataFrame:
    """Segment guests by booking behaviour, such as frequent, long-stay and lapsed guests."""
    return segments.segment_guests(read_database(spark, input_dir).bookings, count)


def review_themes(
    spark: SparkSession, input_dir: str, min_reviews: int = 5
) -> DataFrame:
    """Find positive and negative review themes and the cities and properties that over-index."""
    return themes.review_themes(read_database(spark, input_dir), min_reviews)


def relisted_properties(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate listings. Listings of the same home share a ``home_id``."""
    listings_df = relistings.match_listings(read_database(spark, input_dir).properties)
    return listings_df.where("listing_count > 1").select(
        "home_id", "listing_count", "property_id", "host_id", "title", "city", "address"
    )


def home_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate revenue and ratings across each home's listings so relisting resets neither."""
    db = read_database(spark, input_dir)
    return scorecards.home_scorecard(db, relistings.match_listings(db.properties))
