"""Preview jobs: table queries and dry runs of individual write steps."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.analytics import lookups
from stayledger.database import Database
from stayledger.operators import booking, counter, validation
from stayledger.operators.ids import assign_ids
from stayledger.operators.inserts import insert_rows
from stayledger.operators.results import REASON, Mode
from stayledger.plans.defaults import PERIOD_START, RUN_TIME
from stayledger.schema import BOOKING_COUNT, BOOKINGS, SEQ, USERS, get_table_spec
from stayledger.sources import inputs
from stayledger.sources.database_folder import read_database
from stayledger.sources.inputs import read_messages


def scan_table(
    spark: SparkSession, input_dir: str, table: str = BOOKINGS.name
) -> DataFrame:
    """Return all rows and columns of a table."""
    return read_database(spark, input_dir)[get_table_spec(table)].rows


def price_list(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a price list of all properties with guest-facing column names."""
    return read_database(spark, input_dir).properties.select(
        "property_id",
        F.col("title").alias("home"),
        F.col("max_guests").alias("sleeps"),
        F.col("price_per_night").alias("nightly_price"),
    )


def bookings_with_status(
    spark: SparkSession, input_dir: str, status: str = "pending"
) -> DataFrame:
    """Return bookings that exactly match the given status."""
    return read_database(spark, input_dir).bookings.where(F.col("status") == status)


def stays_on_night(
    spark: SparkSession, input_dir: str, night: date = PERIOD_START
) -> DataFrame:
    """Return bookings that include the given night, regardless of status."""
    includes_night = (F.col("check_in") <= night) & (F.col("check_out") > night)
    return read_database(spark, input_dir).bookings.where(includes_night)


def rounded_ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the average rating per reviewed property id, rounded to two decimal places."""
    return lookups.rounded_ratings(read_database(spark, input_dir))


def typed_imports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cast imported bookings to the table schema, with null for unparseable values."""
    imports = read_messages(spark, input_dir, inputs.BOOKING_IMPORTS)
    return validation.coerce_types(imports, BOOKINGS).select(SEQ, *BOOKINGS.columns[1:])


def classified_imports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each imported booking's row-level rejection reason, independent of its batch."""
    imports = read_messages(spark, input_dir, inputs.BOOKING_IMPORTS)
    classified = validation.classify_rejects(
        read_database(spark, input_dir), BOOKINGS, imports
    )
    return classified.select(SEQ, "batch_id", REASON)


def numbered_imports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Preview the booking ids that would replace the proposed ids if all imports were valid."""
    imports = read_messages(spark, input_dir, inputs.BOOKING_IMPORTS).select(
        SEQ, "proposed_id"
    )
    last_id = read_database(spark, input_dir)[BOOKINGS].last_id
    return assign_ids(imports, BOOKINGS.key, last_id, SEQ).rows


def signups_with_defaults(
    spark: SparkSession, input_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return signups with ``created_at`` defaulted to ``run_time`` where it was omitted."""
    signups = read_messages(spark, input_dir, inputs.USER_SIGNUPS)
    return validation.apply_defaults(signups, USERS, run_time).select(
        SEQ, *USERS.columns[1:]
    )


def users_after_minimal_signups(
    spark: SparkSession, input_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Preview the users table after inserting only the name and email of each signup."""
    signups = read_messages(spark, input_dir, inputs.USER_SIGNUPS).select(
        SEQ, "name", "email"
    )
    db = read_database(spark, input_dir)
    return insert_rows(db, USERS, signups, Mode.QUARANTINE, run_time).db.users


def stamped_reviews(
    spark: SparkSession, input_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return submitted reviews with ``created_at`` set to the batch timestamp."""
    reviews = read_messages(spark, input_dir, inputs.REVIEW_SUBMISSIONS)
    return validation.stamp_created_at(reviews, run_time)


def checked_review_edits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return review edits, with a rejection reason for those that fail rating validation."""
    edits = read_messages(spark, input_dir, inputs.REVIEW_EDITS)
    return validation.check_rating(edits).select(SEQ, "review_id", "rating", REASON)


def validated_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each booking request with its first rejection reason, if any."""
    requests = read_messages(spark, input_dir, inputs.BOOKING_REQUESTS)
    return booking.validate_bookings(read_database(spark, input_dir), requests)


def bookings_after_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Preview the bookings table after inserting the valid requests."""
    requests = read_messages(spark, input_dir, inputs.BOOKING_REQUESTS)
    result = booking.add_booking(
        read_database(spark, input_dir), requests, Mode.QUARANTINE
    )
    return result.db.bookings


def counters_after_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Preview each property's stored booking counter after inserting the valid requests."""
    db = counter.add_booking_counter(read_database(spark, input_dir))
    return _incremented_counters(
        db, read_messages(spark, input_dir, inputs.BOOKING_REQUESTS)
    )


def booking_totals_after_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Preview each property's actual booking count after inserting the valid requests."""
    db = counter.repair_booking_count(read_database(spark, input_dir))
    return _incremented_counters(
        db, read_messages(spark, input_dir, inputs.BOOKING_REQUESTS)
    )


def _incremented_counters(db: Database, requests: DataFrame) -> DataFrame:
    updated_db = booking.increment_counters_for_requests(db, requests)
    return updated_db.properties.select("property_id", BOOKING_COUNT.name)
