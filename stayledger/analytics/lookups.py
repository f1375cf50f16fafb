"""Batch lookups that use a single join instead of one query per id.

Each lookup preserves all rows and columns of ``ids``. Ids may be duplicated, unknown or null. If
they are known to be unique, set ``distinct`` to skip the two shuffles that guard against key skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.analytics.summaries import reviews_per_property
from stayledger.database import Database
from stayledger.functions.numbers import round_mean
from stayledger.operators.joins import lookup


def guest_booking_count(
    db: Database, ids: DataFrame, id_col: str = "user_id", distinct: bool = False
) -> DataFrame:
    """Add ``booking_count``, the number of bookings each user made as a guest."""
    by_guest = db.bookings.groupBy(F.col("guest_id").alias(id_col))
    counts = by_guest.agg(F.count("*").alias("booking_count"))
    return _left_join_facts(ids, counts, id_col, distinct).fillna(0, "booking_count")


def is_user_active(
    db: Database, ids: DataFrame, id_col: str = "user_id", distinct: bool = False
) -> DataFrame:
    """Add ``is_active``: whether the user has ever booked. Hosting does not count."""
    guests = db.bookings.select(F.col("guest_id").alias(id_col)).distinct()
    joined = _left_join_facts(
        ids, guests.withColumn("is_active", F.lit(True)), id_col, distinct
    )
    return joined.fillna(False, "is_active")


def rounded_ratings(db: Database) -> DataFrame:
    """Return ``avg_rating`` for each reviewed property id, rounded to two decimal places."""
    avg_rating = round_mean(F.col("rating_sum"), F.col("rating_count"))
    return reviews_per_property(db).select(
        "property_id", avg_rating.alias("avg_rating")
    )


def get_avg_rating(db: Database, ids: DataFrame, distinct: bool = False) -> DataFrame:
    """Add ``avg_rating`` per ``property_id`` (not per title), or null if it has no ratings."""
    return _left_join_facts(ids, rounded_ratings(db), "property_id", distinct)


def _left_join_facts(
    ids: DataFrame, metrics: DataFrame, id_col: str, distinct: bool
) -> DataFrame:
    if not distinct:
        return lookup(ids, metrics, id_col)
    return ids.join(metrics, id_col, "left").select(
        *ids.columns, *metrics.drop(id_col).columns
    )
