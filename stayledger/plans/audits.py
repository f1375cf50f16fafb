"""Read-only data quality jobs that report violations in the stored tables and input feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.analytics import health
from stayledger.functions.stays import rating_in_range
from stayledger.operators import constraints
from stayledger.operators.joins import union_all
from stayledger.schema import (
    BOOKINGS,
    PROPERTIES,
    REVIEWS,
    SEQ,
    TABLES,
    USERS,
    TableSpec,
    get_child_tables,
)
from stayledger.sources import inputs
from stayledger.sources.database_folder import read_database
from stayledger.sources.inputs import Feed, read_messages, scan

# Maps each feed of full records to its target table.
INSERT_FEEDS = {
    inputs.USER_SIGNUPS: USERS,
    inputs.PROPERTY_SUBMISSIONS: PROPERTIES,
    inputs.BOOKING_IMPORTS: BOOKINGS,
}


def not_null_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find nulls in the required columns of incoming users, properties and bookings."""

    def audit_feed(feed: Feed, spec: TableSpec) -> DataFrame:
        required_cols = [field.name for field in spec.fields[1:] if field.required]
        violations = constraints.not_null_violations(
            scan(spark, input_dir, feed), required_cols
        )
        return violations.select(_table_name(feed), SEQ, "column_name")

    return union_all(
        audit_feed(feed, spec) for feed, spec in INSERT_FEEDS.items()
    ).distinct()


def primary_key_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find imported bookings whose proposed id is null, duplicated or already stored."""
    id_df = read_messages(spark, input_dir, inputs.BOOKING_IMPORTS).select(
        SEQ, "proposed_id"
    )
    bookings = read_database(spark, input_dir).bookings
    return constraints.primary_key_violations(
        id_df, "proposed_id", bookings, BOOKINGS.key
    )


def unique_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find all stored or incoming users that share an email and reviews that share a booking."""
    db = read_database(spark, input_dir)

    def find_duplicates(spec: TableSpec, feed: Feed, column: str) -> DataFrame:
        stored = db[spec].rows.select(_table_name(spec), _row_id(spec), column)
        messages = read_messages(spark, input_dir, feed)
        incoming = messages.select(_table_name(feed), _row_id(feed), column)
        return constraints.unique_violations(stored.union(incoming), column)

    duplicate_emails = find_duplicates(USERS, inputs.USER_SIGNUPS, "email")
    duplicate_reviews = find_duplicates(
        REVIEWS, inputs.REVIEW_SUBMISSIONS, "booking_id"
    )
    return union_all([duplicate_emails, duplicate_reviews]).select(
        "table_name", "row_id", "email", "booking_id", "occurrences"
    )


def foreign_key_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find stored rows that reference a missing host, guest, property or booking."""
    db = read_database(spark, input_dir)
    return union_all(
        constraints.foreign_key_violations(
            db[child].rows, field.name, db[parent].rows, parent.key
        ).select(
            _table_name(child),
            F.lit(field.name).alias("column_name"),
            _row_id(child),
            F.col(field.name).alias("missing_id"),
        )
        for parent in TABLES
        for child, field in get_child_tables(parent)
    )


def restrict_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the child rows that block each requested delete, per child table."""
    db = read_database(spark, input_dir)
    requests = scan(spark, input_dir, inputs.DELETE_REQUESTS)

    def get_keys_to_delete(spec: TableSpec) -> DataFrame:
        return (
            requests.select(spec.key)
            .distinct()
            .join(db[spec].rows.select(spec.key), spec.key)
        )

    return union_all(
        constraints.restrict_violations(
            get_keys_to_delete(parent), parent.key, db[child].rows, field.name
        ).select(
            _table_name(parent),
            _row_id(parent),
            F.lit(child.name).alias("child_table"),
            "child_count",
        )
        for parent in TABLES
        for child, field in get_child_tables(parent)
    )


def check_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find out-of-range ratings in stored reviews, review submissions and review edits."""
    sources = {REVIEWS: read_database(spark, input_dir).reviews}
    for feed in (inputs.REVIEW_SUBMISSIONS, inputs.REVIEW_EDITS):
        sources[feed] = scan(spark, input_dir, feed)
    ratings = union_all(
        df.select(_table_name(source), _row_id(source), "rating")
        for source, df in sources.items()
    )
    return constraints.check_violations(
        ratings, rating_in_range(F.col("rating"))
    ).distinct()


def type_bound_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find incoming strings and new prices that exceed their column's length or precision."""
    fields_by_feed = {
        feed: {field.name: field for field in spec.fields if field.max_length}
        for feed, spec in INSERT_FEEDS.items()
    }
    fields_by_feed[inputs.PRICE_CHANGES] = {
        "new_price": PROPERTIES.field("price_per_night")
    }
    return union_all(
        constraints.type_bound_violations(scan(spark, input_dir, feed), fields).select(
            _table_name(feed), SEQ, "column_name", "problem", "text_length"
        )
        for feed, fields in fields_by_feed.items()
    ).distinct()


def missing_references(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the booking requests that reference each missing guest or property id."""
    db = read_database(spark, input_dir)
    raw_requests = scan(spark, input_dir, inputs.BOOKING_REQUESTS)
    requests = raw_requests.select(SEQ, "guest_id", "property_id").distinct()

    def find_missing_ids(column: str, parent: TableSpec) -> DataFrame:
        counts = requests.groupBy(F.col(column).alias("missing_id")).agg(
            F.count("*").alias("request_count"),
            F.min(SEQ).alias("first_seq"),
            F.max(SEQ).alias("last_seq"),
        )
        missing = constraints.missing_references(
            counts, "missing_id", db[parent].rows, parent.key
        )
        return missing.select(F.lit(column).alias("column_name"), "*")

    return find_missing_ids("guest_id", USERS).union(
        find_missing_ids("property_id", PROPERTIES)
    )


def booking_anomalies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find bookings with invalid dates or a negative price, duplicate stays and self-bookings."""
    return health.booking_anomalies(read_database(spark, input_dir))


def feed_health(
    spark: SparkSession, input_dir: str, late_after_seconds: int = 3600
) -> DataFrame:
    """Report duplicate, undated and late messages in the booking, review and price feeds."""
    feeds = (inputs.BOOKING_REQUESTS, inputs.REVIEW_SUBMISSIONS, inputs.PRICE_CHANGES)
    raw_feeds = {feed.name: scan(spark, input_dir, feed) for feed in feeds}
    return health.feed_health(raw_feeds, late_after_seconds)


def _table_name(source: TableSpec | Feed) -> Column:
    return F.lit(source.name).alias("table_name")


def _row_id(source: TableSpec | Feed) -> Column:
    return F.col(source.key).alias("row_id")
