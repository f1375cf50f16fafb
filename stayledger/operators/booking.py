"""Validation and insertion of booking requests.

A request only requires check-in before check-out, an existing guest and an existing property.
Overlaps, duplicates, past dates and hosts booking their own properties are all accepted.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger import reasons
from stayledger.database import Database
from stayledger.functions.logic import first_matching_label
from stayledger.functions.stays import dates_in_order, nights
from stayledger.operators.counter import add_booking_counter
from stayledger.operators.inserts import store_accepted
from stayledger.operators.joins import lookup
from stayledger.operators.results import REASON, Mode, WriteResult
from stayledger.operators.validation import (
    flag_parents,
    inserted_values,
    stored_values,
    value_reason,
)
from stayledger.schema import BOOKING_COUNT, BOOKINGS, MONEY, PROPERTIES
from stayledger.sources.scratch import truncate_lineage

REQUEST_COLUMNS = ("guest_id", "property_id", "check_in", "check_out")


def validate_bookings(db: Database, requests: DataFrame) -> DataFrame:
    """Add each request's first failed check as ``reason``: dates, then guest, then property.

    A null date makes the date comparison null, so it is only reported last, as ``not_null``.
    """
    raw_values = {name: F.col(name) for name in REQUEST_COLUMNS}
    typed_values = stored_values(requests, BOOKINGS, raw_values)
    flagged = flag_parents(db, BOOKINGS, requests, typed_values)
    rejection_reason = first_matching_label(
        {
            reasons.INVALID_DATES: typed_values["check_in"]
            >= typed_values["check_out"],
            reasons.USER_NOT_FOUND: ~F.col("_found_guest_id"),
            reasons.PROPERTY_NOT_FOUND: ~F.col("_found_property_id"),
        }
    )
    reason = F.coalesce(rejection_reason, value_reason(requests, BOOKINGS, raw_values))
    return flagged.select(*requests.columns, reason.alias(REASON))


def valid_requests(db: Database, requests: DataFrame) -> DataFrame:
    """Filter typed requests to those that :func:`add_booking` would accept."""
    guests = db.users.select(F.col("user_id").alias("guest_id"))
    with_valid_guest = lookup(
        requests.where(dates_in_order()), guests, "guest_id", "inner"
    )
    return lookup(
        with_valid_guest, db.properties.select("property_id"), "property_id", "inner"
    )


def increment_counters_for_requests(db: Database, requests: DataFrame) -> Database:
    """Increment booking counters for valid requests without assigning ids or inserting bookings.

    Requests are aggregated before any join. Requests for unknown properties have no effect.
    """
    grouped_requests = requests.where(dates_in_order()).groupBy(
        "guest_id", "property_id"
    )
    counts = grouped_requests.agg(F.count("*").alias(BOOKING_COUNT.name))
    guests = db.users.select(F.col("user_id").alias("guest_id"))
    increments = lookup(counts, guests, "guest_id", "left_semi").drop("guest_id")
    return db.with_tables(db[PROPERTIES].with_increments(increments))


def add_booking(
    db: Database, requests: DataFrame, mode: Mode = Mode.STRICT
) -> WriteResult:
    """Insert valid requests as bookings without price or status, assigning ids in ``seq`` order."""
    values = inserted_values(requests.select(*REQUEST_COLUMNS), db[BOOKINGS].spec)
    return store_accepted(db, BOOKINGS, validate_bookings(db, requests), values, mode)


def book_and_count(db: Database, requests: DataFrame) -> WriteResult:
    """Insert valid requests and increment booking counters, adding the counter column if missing.

    Each accepted row includes ``batch_after_id``, the last booking id before the batch, and
    ``count_before``, its property's counter before the batch.
    """
    result = add_booking(add_booking_counter(db), requests, Mode.QUARANTINE)
    accepted = result.accepted.withColumn(
        "batch_after_id", F.lit(db[BOOKINGS].last_id).cast("long")
    )
    if BOOKING_COUNT.name in db[PROPERTIES].spec.columns:
        properties = db.rows_for(
            PROPERTIES, "property_id", accepted.select("property_id")
        )
        counts = properties.select(
            "property_id", F.col(BOOKING_COUNT.name).alias("count_before")
        )
        enriched = accepted.join(counts, "property_id")
    else:
        enriched = accepted.withColumn(
            "count_before", F.lit(BOOKING_COUNT.default).cast("long")
        )
    return replace(result, accepted=enriched.select(*accepted.columns, "count_before"))


def backfill_prices(db: Database) -> WriteResult:
    """Backfill null booking prices with the number of nights times the property's nightly price.

    The price stays null if the stay has no nights, the property is unknown or the total overflows.
    """
    is_unpriced = F.col("total_price").isNull()
    rates = db.properties.select("property_id", "price_per_night")
    total = (F.col("price_per_night") * nights()).try_cast(MONEY)
    reason = first_matching_label(
        {
            reasons.INVALID_DATES: ~dates_in_order(),
            reasons.PROPERTY_NOT_FOUND: F.col("price_per_night").isNull(),
            reasons.INVALID_VALUE: total.isNull(),
        }
    )
    validated = truncate_lineage(
        db.bookings.where(is_unpriced)
        .join(rates, "property_id", "left")
        .withColumns({REASON: reason, "total_price": F.when(reason.isNull(), total)})
        .select(*db.bookings.columns, REASON)
    )
    is_valid = F.col(REASON).isNull()
    table = db[BOOKINGS].with_rows(
        db.bookings.where(~is_unpriced).unionByName(validated.drop(REASON))
    )
    return WriteResult(
        db.with_tables(table),
        validated.where(is_valid).drop(REASON),
        validated.where(~is_valid),
    )
