"""Maintenance of the denormalized booking counter on each property.

The counter tracks bookings inserted since the column was added. It starts at zero regardless of
existing bookings and deletes do not decrement it, so it drifts from the true count until repaired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.database import Database
from stayledger.operators.updates import add_column
from stayledger.schema import BOOKING_COUNT, PROPERTIES


def add_booking_counter(db: Database) -> Database:
    """Add the counter column if it does not exist."""
    return add_column(
        db, PROPERTIES, BOOKING_COUNT.name, BOOKING_COUNT.dtype, BOOKING_COUNT.default
    )


def bookings_per_property(bookings: DataFrame) -> DataFrame:
    return bookings.groupBy("property_id").agg(F.count("*").alias(BOOKING_COUNT.name))


def update_booking_count(db: Database, new_bookings: DataFrame) -> Database:
    """Increment each counter in one update per batch. No-op if the column does not exist."""
    if BOOKING_COUNT.name not in db[PROPERTIES].spec.columns:
        return db
    return db.with_tables(
        db[PROPERTIES].with_increments(bookings_per_property(new_bookings))
    )


def repair_booking_count(db: Database) -> Database:
    """Recompute each property's counter from its current bookings."""
    table = add_booking_counter(db)[PROPERTIES]
    recounted = table.rows.drop(BOOKING_COUNT.name).join(
        bookings_per_property(db.bookings), "property_id", "left"
    )
    return db.with_tables(table.with_rows(recounted.fillna(0, BOOKING_COUNT.name)))
