"""Jobs that ingest a feed into the database and report the outcome of each message.

Each job atomically commits the changed tables, their last ids and its quarantine, then reads its
result back from the database folder. Reruns on the same folder process only new messages.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger import reasons, stages
from stayledger.functions.logic import first_matching_label
from stayledger.operators.booking import REQUEST_COLUMNS
from stayledger.plans.defaults import RUN_TIME
from stayledger.schema import BOOKINGS, PROPERTIES, REVIEWS, USERS
from stayledger.sources.database_folder import open_database


def user_intake(
    spark: SparkSession,
    input_dir: str,
    database_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Ingest signups individually, accepting only the first valid signup per email."""
    folder = open_database(spark, input_dir, database_dir)
    stages.SIGNUPS.run(folder, input_dir, run_time)
    return stages.SIGNUPS.outcomes(folder, USERS.columns)


def user_batches_atomic(
    spark: SparkSession,
    input_dir: str,
    database_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Ingest signups in atomic batches and return each batch's row count and outcome."""
    folder = open_database(spark, input_dir, database_dir)
    stages.SIGNUP_BATCHES.run(folder, input_dir, run_time)
    error_codes = (reasons.TOO_LONG, reasons.NOT_NULL, reasons.DUPLICATE_KEY)
    batch_error = first_matching_label(
        {c: F.bool_or(F.col("outcome") == c) for c in error_codes}
    )
    return (
        stages.SIGNUP_BATCHES.outcomes(folder, ["batch_id"], sent=["batch_id"])
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("row_count"),
            F.coalesce(batch_error, F.lit("committed")).alias("outcome"),
        )
    )


def upsert_users(
    spark: SparkSession,
    input_dir: str,
    database_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert signups by email and return all users, labelled inserted, updated or unchanged."""
    folder = open_database(spark, input_dir, database_dir)
    user_details = F.struct("name", "phone")
    before_df = folder.load().users.select("user_id", user_details.alias("before"))
    stages.SIGNUP_MERGES.run(folder, input_dir, run_time)
    action = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before").eqNullSafe(user_details), "unchanged")
        .otherwise("updated")
    )
    users_df = folder.load().users.join(before_df, "user_id", "left")
    return users_df.select("user_id", "name", "email", "phone", action.alias("action"))


def property_intake(
    spark: SparkSession, input_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Ingest property submissions, parsing price and guest capacity from host-entered text."""
    folder = open_database(spark, input_dir, database_dir)
    stages.NEW_PROPERTIES.run(folder, input_dir)
    return stages.NEW_PROPERTIES.outcomes(folder, PROPERTIES.columns).drop(
        "description"
    )


def booking_import(
    spark: SparkSession, input_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Import bookings from external channels in atomic batches. Date order is not validated."""
    folder = open_database(spark, input_dir, database_dir)
    stages.IMPORTED_BOOKINGS.run(folder, input_dir)
    return stages.IMPORTED_BOOKINGS.outcomes(folder, BOOKINGS.columns)


def booking_intake(
    spark: SparkSession, input_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Ingest valid booking requests and increment their properties' counters in the same commit."""
    folder = open_database(spark, input_dir, database_dir)
    stages.NEW_BOOKINGS.run(folder, input_dir)
    stored_columns = [BOOKINGS.key, *REQUEST_COLUMNS]
    return stages.NEW_BOOKINGS.outcomes(folder, stored_columns, sent=REQUEST_COLUMNS)


def review_intake(
    spark: SparkSession,
    input_dir: str,
    database_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Ingest review submissions, accepting the first valid one for each unreviewed booking."""
    folder = open_database(spark, input_dir, database_dir)
    stages.NEW_REVIEWS.run(folder, input_dir, run_time)
    submitted_columns = ["booking_id", "rating", "comment"]
    return stages.NEW_REVIEWS.outcomes(folder, REVIEWS.columns, submitted_columns)
