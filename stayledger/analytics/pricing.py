"""Nightly price analytics: outliers, price history and point-in-time quotes.

A price change takes effect at its event time (``sent_at``), even if it arrives late. If several
changes share a timestamp, the one with the highest ``seq`` is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.database import Database
from stayledger.functions.stays import nights
from stayledger.operators.booking import valid_requests
from stayledger.operators.joins import lookup, union_all
from stayledger.operators.ordering import (
    OrderedGroups,
    lead,
    last_non_null,
    position,
    lag,
    running_max,
    running_sum,
)
from stayledger.schema import MONEY, MONEY_TOTAL, SEQ
from stayledger.sources.scratch import truncate_lineage

PRICE = "price_per_night"


def city_price_outliers(db: Database) -> DataFrame:
    """Return properties priced more than 1.5 * IQR below their city's Q1 or above its Q3.

    Quartiles are exact: each is the lowest price whose cumulative count reaches the target rank.
    """
    price = F.col(PRICE)
    price_counts = truncate_lineage(db.properties.groupBy("city", PRICE).count())
    city_sizes = price_counts.groupBy("city").agg(F.sum("count").alias("size"))
    cumulative_counts = OrderedGroups.by(price_counts, "city", [PRICE]).with_running(
        reached=running_sum(F.col("count"))
    )
    quartile_numbers = {"q1": 1, "median_price": 2, "q3": 3}
    quartiles = (
        lookup(cumulative_counts.rows, city_sizes, "city")
        .groupBy("city")
        .agg(
            *[
                F.min(
                    F.when(4 * F.col("reached") >= quartile * F.col("size"), price)
                ).alias(name)
                for name, quartile in quartile_numbers.items()
            ]
        )
    )
    q1, q3 = F.col("q1"), F.col("q3")
    margin = (q3 - q1) * 3 / 2
    side = F.when(price < q1 - margin, "low").when(price > q3 + margin, "high")
    with_quartiles = lookup(
        db.properties.select("property_id", "city", PRICE), quartiles, "city"
    )
    return with_quartiles.withColumn("side", side).where(F.col("side").isNotNull())


def price_history(db: Database, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history for each property.

    The first version has the stored price and a null ``valid_from``.
    """
    price, start = F.col(PRICE), F.col("sent_at")
    periods = (
        OrderedGroups.by(
            truncate_lineage(_build_price_events(db, changes)),
            "property_id",
            ["sent_at"],
        )
        .with_running(is_stored=running_max(start.isNull()), price_before=lag(price))
        .where(F.col("is_stored") & ~price.eqNullSafe(F.col("price_before")))
        .with_running(version=position(), valid_to=lead(start))
    )
    return periods.rows.select(
        "property_id",
        F.col("version").cast("int"),
        price,
        start.alias("valid_from"),
        "valid_to",
    )


def quote_requests(db: Database, requests: DataFrame, changes: DataFrame) -> DataFrame:
    """Price each valid request as of its ``sent_at``, using the stored price if that is null.

    The as-of join unions requests with price events and forward-fills the price.
    """
    request_events = valid_requests(db, requests).select(
        "property_id", "sent_at", SEQ, nights().alias("nights")
    )
    events = truncate_lineage(
        union_all([_build_price_events(db, changes), request_events])
    )
    # Price events have a null seq, so they sort before requests with the same timestamp.
    timeline = OrderedGroups.by(events, "property_id", ["sent_at", SEQ])
    quote = (F.col("in_force") * F.col("nights")).cast(MONEY_TOTAL).alias("quote")
    return (
        timeline.with_running(in_force=last_non_null(F.col(PRICE)))
        .rows.where(F.col(SEQ).isNotNull())
        .select(SEQ, "property_id", "nights", F.col("in_force").alias(PRICE), quote)
    )


def _build_price_events(db: Database, changes: DataFrame) -> DataFrame:
    """Union stored prices (null ``sent_at``) with the last valid change per property and time."""
    deduplicated_changes = (
        changes.withColumn(PRICE, F.col("new_price").try_cast(MONEY))
        .dropna(subset=["property_id", "sent_at", PRICE])
        .groupBy("property_id", "sent_at")
        .agg(F.max_by(PRICE, SEQ).alias(PRICE))
    )
    return union_all([deduplicated_changes, db.properties.select("property_id", PRICE)])
