"""Analytics jobs for properties, hosts, cities and guests. Each reads an export or a database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayledger.analytics import guests, networks, pricing, ratings, revenue, scorecards
from stayledger.sources.database_folder import read_database


def property_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate bookings, guests, nights, revenue and ratings per property."""
    return scorecards.property_scorecard(read_database(spark, input_dir))


def host_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate metrics across each host's properties and flag hosts who also book as guests."""
    return scorecards.host_scorecard(read_database(spark, input_dir))


def revenue_by_city_and_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a revenue cube by city and check-in month, with subtotals and a grand total."""
    return revenue.revenue_by_city_and_month(read_database(spark, input_dir))


def top_properties_per_city(
    spark: SparkSession, input_dir: str, count: int = 3
) -> DataFrame:
    """Return the top properties by revenue in each city."""
    return revenue.top_properties_per_city(read_database(spark, input_dir), count)


def host_revenue_concentration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank hosts by revenue and compute their cumulative share of the total."""
    return revenue.host_revenue_concentration(read_database(spark, input_dir))


def guest_booking_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Number each guest's bookings and add days since the previous stay and cumulative spend."""
    return guests.guest_booking_history(read_database(spark, input_dir))


def signup_cohort_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute booking retention for each monthly signup cohort by months since signup."""
    return guests.signup_cohort_activity(read_database(spark, input_dir))


def also_booked_properties(
    spark: SparkSession, input_dir: str, count: int = 5, agency_above: int = 100
) -> DataFrame:
    """Rank the other properties booked by each property's guests, excluding agencies."""
    return guests.also_booked_properties(
        read_database(spark, input_dir), count, agency_above
    )


def property_rating_trend(
    spark: SparkSession, input_dir: str, recent_months: int = 3
) -> DataFrame:
    """Compute monthly, rolling and cumulative average ratings per property."""
    return ratings.property_rating_trend(read_database(spark, input_dir), recent_months)


def city_rating_breakdown(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the review rate and star rating distribution per city."""
    return ratings.city_rating_breakdown(read_database(spark, input_dir))


def city_price_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find nightly price outliers that could skew their city's mean."""
    return pricing.city_price_outliers(read_database(spark, input_dir))


def duplicate_accounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Identify duplicate accounts by matching normalised emails and phone numbers."""
    return networks.duplicate_accounts(read_database(spark, input_dir))


def mutual_booking_rings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find groups of hosts linked by reciprocal bookings, a possible sign of review collusion."""
    return networks.mutual_booking_rings(read_database(spark, input_dir))


def referral_paths(
    spark: SparkSession, input_dir: str, start_user_id: int | None = None
) -> DataFrame:
    """Find paths through the guest-host graph from a start user (default: the largest host)."""
    return networks.referral_paths(read_database(spark, input_dir), start_user_id)


def host_trust_scores(
    spark: SparkSession, input_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute a trust score for every user with PageRank over positive guest-to-host reviews."""
    return networks.host_trust_scores(read_database(spark, input_dir), iterations)
