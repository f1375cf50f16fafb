"""Jobs that update or delete stored rows, from a feed or by a condition."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger import reasons, stages
from stayledger.analytics import health, networks
from stayledger.functions.stays import nights
from stayledger.operators import deletes, updates
from stayledger.operators.booking import backfill_prices
from stayledger.operators.counter import repair_booking_count
from stayledger.operators.results import REASON, Mode, WriteResult
from stayledger.plans.defaults import RUN_TIME
from stayledger.schema import BOOKINGS, PROPERTIES, REVIEWS, USERS, get_table_spec
from stayledger.sources.database_folder import (
    DatabaseFolder,
    open_database,
    quarantined,
    read_database,
)
from stayledger.sources.inputs import DELETE_REQUESTS, scan
from stayledger.sources.scratch import scratch_table
from stayledger.sources.store import Append

PRICE = "price_per_night"
CANCELLED = r"status RLIKE r'(?i)\A *cancelled *\z'"
STILL_PENDING = (
    rf"status RLIKE r'(?i)\A *pending *\z' AND check_in < DATE '{RUN_TIME.date()}'"
)


def reprice_properties(
    spark: SparkSession, input_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Apply price changes in arrival order and return each property's old and new price."""
    folder = open_database(spark, input_dir, database_dir)
    old_prices = folder.load().properties.select(
        "property_id", F.col(PRICE).alias("old_price")
    )
    stages.NEW_PRICES.run(folder, input_dir)
    prices = old_prices.join(
        folder.load().properties.select("property_id", PRICE), "property_id"
    )
    return _with_message_counts(prices, "property_id", folder, stages.NEW_PRICES)


def edit_reviews(
    spark: SparkSession, input_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Apply review edits in arrival order, rejecting those with an out-of-range rating."""
    folder = open_database(spark, input_dir, database_dir)
    stages.EDITED_REVIEWS.run(folder, input_dir)
    return _with_message_counts(
        folder.load().reviews, "review_id", folder, stages.EDITED_REVIEWS
    )


def raise_prices_where(
    spark: SparkSession,
    input_dir: str,
    database_dir: str | None = None,
    factor: Decimal = Decimal("1.125"),
    min_guests: int = 4,
    mode: Mode = Mode.QUARANTINE,
) -> DataFrame:
    """Raise the prices of larger properties. In strict mode, any overflow aborts the update."""
    folder = open_database(spark, input_dir, database_dir)
    db = folder.load()
    is_large = F.col("max_guests") >= min_guests
    set_exprs = {PRICE: F.col(PRICE) * F.lit(factor)}
    _commit(
        folder,
        "price_raises",
        updates.update_where(db, PROPERTIES, is_large, set_exprs, mode),
    )
    return updates.preview_update(db, PROPERTIES, is_large, set_exprs).select(
        "property_id", F.col(f"old_{PRICE}").alias("old_price"), PRICE, "outcome"
    )


def update_where(
    spark: SparkSession,
    input_dir: str,
    database_dir: str | None = None,
    table: str = BOOKINGS.name,
    condition: str = STILL_PENDING,
    values: str = "'expired' AS status",
    mode: Mode = Mode.STRICT,
) -> DataFrame:
    """Update rows matching a SQL condition and return the updated table.

    ``values`` is a SQL select list such as ``90 AS price_per_night, trim(city) AS city``. By
    default, bookings that are still pending after their check-in date are marked as expired.
    """
    folder = open_database(spark, input_dir, database_dir)
    spec = get_table_spec(table)
    db = folder.load()
    new = F.expr(f"struct({values})")
    set_exprs = {
        name: new[name] for name in db[spec].rows.select(new).schema[0].dataType.names
    }
    result = updates.update_where(db, spec, F.expr(condition), set_exprs, mode)
    _commit(folder, f"{table}_updates", result)
    return folder.load()[spec].rows


def backfill_booking_prices(
    spark: SparkSession, input_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Backfill missing booking prices and report the reason for any that cannot be computed."""
    folder = open_database(spark, input_dir, database_dir)
    result = backfill_prices(folder.load())
    folder.save(result.db)
    return _outcomes(result, "priced").select(
        "booking_id", nights().alias("nights"), "outcome", "total_price"
    )


def delete_rows_restricted(
    spark: SparkSession, input_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Apply delete requests to all tables in order, rejecting deletes of referenced rows."""
    folder = open_database(spark, input_dir, database_dir)
    stages.DELETES.run(folder, input_dir)
    keys = ["table_name", "row_id"]
    outcomes = stages.DELETES.outcomes(folder, keys, sent=keys)
    return outcomes.replace(reasons.ACCEPTED, "deleted", "outcome").select(
        "seq", *keys, "outcome"
    )


def cascade_delete_plan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the rows that cascading the delete requests would remove (dry run)."""
    requests = scan(spark, input_dir, DELETE_REQUESTS)
    return deletes.cascade_plan(read_database(spark, input_dir), requests)


def delete_rows_cascading(
    spark: SparkSession, input_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Cascade the delete requests, as data erasure requires, and return change counts per table."""
    folder = open_database(spark, input_dir, database_dir)
    db_before = folder.load()
    plan = deletes.cascade_plan(db_before, scan(spark, input_dir, DELETE_REQUESTS))
    folder.save(deletes.delete_planned(db_before, plan), {"erased_rows": Append(plan)})
    return health.count_differences(db_before, folder.load())


def merge_duplicate_accounts(
    spark: SparkSession, input_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Reassign properties and bookings to each person's first account and delete the duplicates."""
    folder = open_database(spark, input_dir, database_dir)
    db_before = folder.load()
    account_mapping = networks.duplicate_accounts(db_before).select(
        "user_id", "person_id"
    )
    dupes_df = scratch_table(
        account_mapping.where(F.col("user_id") != F.col("person_id"))
    )
    folder.save(
        updates.merge_rows(db_before, USERS, dupes_df),
        {"merged_accounts": Append(dupes_df)},
    )
    return health.count_differences(db_before, folder.load())


def purge_reviews_where(
    spark: SparkSession,
    input_dir: str,
    database_dir: str | None = None,
    condition: str = "rating = 1 OR created_at < TIMESTAMP_NTZ '2024-01-01 00:00:00'",
) -> DataFrame:
    """Delete reviews matching a SQL condition and return the remaining reviews."""
    folder = open_database(spark, input_dir, database_dir)
    folder.save(deletes.delete_where(folder.load(), REVIEWS, F.expr(condition)).db)
    return folder.load().reviews


def delete_where(
    spark: SparkSession,
    input_dir: str,
    database_dir: str | None = None,
    table: str = BOOKINGS.name,
    condition: str = CANCELLED,
    mode: Mode = Mode.QUARANTINE,
) -> DataFrame:
    """Delete rows matching a SQL condition, except those still referenced by a foreign key.

    By default, cancelled bookings are deleted.
    """
    folder = open_database(spark, input_dir, database_dir)
    spec = get_table_spec(table)
    result = deletes.delete_where(folder.load(), spec, F.expr(condition), mode)
    _commit(folder, f"{table}_deletes", result)
    return _outcomes(result, "deleted").select(spec.key, "outcome")


def reconcile_booking_counter(
    spark: SparkSession, input_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Apply booking and delete requests, then repair the counters and report their drift."""
    folder = open_database(spark, input_dir, database_dir)
    stages.NEW_BOOKINGS.run(folder, input_dir)
    db_after_inserts = folder.load()

    # The delete requests predate the new booking ids, so they cannot refer to those bookings.
    new_ids = folder.receipts(stages.NEW_BOOKINGS.name).select("booking_id")
    requests = scan(spark, input_dir, DELETE_REQUESTS).dropna(subset="booking_id")
    stages.BOOKING_DELETES.apply(
        folder, requests.join(new_ids, "booking_id", "left_anti")
    )
    folder.save(repair_booking_count(folder.load()))

    deleted_counts = (
        folder.receipts(stages.BOOKING_DELETES.name)
        .join(db_after_inserts.bookings, F.col("row_id") == F.col("booking_id"))
        .groupBy("property_id")
        .agg(F.count("*").alias("deleted_count"))
    )
    true_count = F.col("booking_count").alias("true_count")
    return (
        db_after_inserts.properties.select("property_id", "booking_count")
        .join(deleted_counts, "property_id", "left")
        .fillna(0, "deleted_count")
        .join(folder.load().properties.select("property_id", true_count), "property_id")
        .withColumn("drift", F.col("true_count") - F.col("booking_count"))
    )


def _commit(folder: DatabaseFolder, stage: str, result: WriteResult) -> None:
    folder.save(result.db, quarantined(stage, result.rejected))


def _outcomes(result: WriteResult, success_label: str) -> DataFrame:
    accepted = result.accepted.withColumn("outcome", F.lit(success_label))
    return accepted.unionByName(result.rejected.withColumnRenamed(REASON, "outcome"))


def _with_message_counts(
    rows: DataFrame, key: str, folder: DatabaseFolder, stage: stages.Stage
) -> DataFrame:
    applied = F.col("outcome") == reasons.ACCEPTED
    counts = (
        stage.outcomes(folder, [key], sent=[key])
        .groupBy(key)
        .agg(
            F.count_if(applied).alias("applied_count"),
            F.count_if(~applied).alias("rejected_count"),
        )
    )
    return rows.join(counts, key, "left").fillna(0, ["applied_count", "rejected_count"])
