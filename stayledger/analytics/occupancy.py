"""Property occupancy and availability.

Only active bookings (at least one night and not cancelled) count towards occupancy. Overlaps are
not prevented at booking time, so the same night can be booked more than once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.database import Database
from stayledger.functions.numbers import ratio
from stayledger.functions.stays import is_active_booking, nights
from stayledger.functions.times import month_start
from stayledger.operators.booking import valid_requests
from stayledger.operators.intervals import (
    count_overlaps,
    grant_in_order,
    load_spans,
    count_request_conflicts,
)
from stayledger.operators.joins import flag_existing
from stayledger.schema import MONEY_TOTAL, SEQ
from stayledger.sources.scratch import truncate_lineage


def double_bookings(db: Database) -> DataFrame:
    return count_overlaps(_get_active_bookings(db)).where(F.col("overlap_count") > 0)


def monthly_occupancy(db: Database) -> DataFrame:
    """Return occupancy per property and month.

    ``booked_nights`` counts a night once per booking; ``occupied_nights`` counts distinct nights.
    """
    occupied_spans = load_spans(_get_active_bookings(db)).where(F.col("load") > 0)
    months = F.sequence(
        month_start(F.col("start")), F.date_sub("end", 1), F.expr("INTERVAL 1 MONTH")
    )
    days = F.datediff(
        F.least("end", F.add_months("month", 1)), F.greatest("start", "month")
    )
    return (
        occupied_spans.withColumn("month", F.explode(months))
        .groupBy("property_id", "month")
        .agg(
            F.sum(days * F.col("load")).alias("booked_nights"),
            F.sum(days).cast("int").alias("occupied_nights"),
            F.max("load").alias("peak_stays"),
        )
        .withColumn(
            "occupancy", ratio(F.col("occupied_nights"), F.day(F.last_day("month")))
        )
    )


def vacancy_gaps(db: Database) -> DataFrame:
    """Return the vacant date ranges between each property's first and last occupied nights."""
    vacant_spans = load_spans(_get_active_bookings(db)).where(F.col("load") == 0)
    return vacant_spans.select(
        "property_id",
        F.col("start").alias("gap_start"),
        F.col("end").alias("gap_end"),
        F.datediff("end", "start").alias("nights"),
    )


def available_properties(
    db: Database, guests: int, arrival: date, departure: date
) -> DataFrame:
    """Return properties that fit ``guests`` and are vacant for the whole stay, with its price."""
    if departure <= arrival:
        raise ValueError("departure must be after arrival")
    overlaps_stay = (F.col("check_in") < departure) & (F.col("check_out") > arrival)
    booked_ids = (
        _get_active_bookings(db).where(overlaps_stay).select("property_id").distinct()
    )
    price = (F.col("price_per_night") * (departure - arrival).days).cast(MONEY_TOTAL)
    return (
        db.properties.where(F.col("max_guests") >= guests)
        .join(booked_ids, "property_id", "left_anti")
        .select("property_id", "title", "city", price.alias("stay_price"))
    )


def request_conflicts(db: Database, requests: DataFrame) -> DataFrame:
    """Check each valid request against existing bookings, independently of other requests."""
    free_nights = (nights() - F.col("held_nights")).cast("int").alias("free_nights")
    return _check_request_availability(db, requests).select(
        SEQ, "property_id", "conflict_count", free_nights
    )


def allocate_requests_in_order(db: Database, requests: DataFrame) -> DataFrame:
    """Allocate valid requests on a first-come, first-served basis.

    The outcome is ``taken`` (conflicts with an existing booking), ``outrun`` (conflicts with an
    earlier granted request) or ``granted``.
    """
    checked = truncate_lineage(
        _check_request_availability(db, requests).drop("held_nights")
    )
    is_taken = F.col("conflict_count") > 0
    flagged = flag_existing(
        checked, F.col(SEQ), grant_in_order(checked.where(~is_taken)), SEQ, "won"
    )
    outcome = (
        F.when(is_taken, "taken").when(F.col("won"), "granted").otherwise("outrun")
    )
    return flagged.select(SEQ, "property_id", outcome.alias("outcome"))


def _get_active_bookings(db: Database) -> DataFrame:
    return db.bookings.where(is_active_booking())


def _check_request_availability(db: Database, requests: DataFrame) -> DataFrame:
    valid = valid_requests(db, requests).select(
        SEQ, "property_id", "check_in", "check_out"
    )
    return count_request_conflicts(_get_active_bookings(db), truncate_lineage(valid))
