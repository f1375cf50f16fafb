"""Data quality checks beyond constraints: booking anomalies, feed lag and table profiling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.analytics.summaries import join_bookings_to_properties
from stayledger.database import Database, Table
from stayledger.functions.logic import any_of, is_true
from stayledger.functions.stays import dates_in_order
from stayledger.functions.times import seconds_between
from stayledger.operators.joins import lookup, union_all
from stayledger.operators.ordering import OrderedGroups, running_max
from stayledger.schema import SEQ, TABLES, TableSpec


def booking_anomalies(db: Database) -> DataFrame:
    """Return suspicious bookings that constraints do not catch, with a flag per anomaly type."""
    stay_key = ["property_id", "guest_id", "check_in", "check_out"]
    duplicate_stays = (
        db.bookings.groupBy(stay_key)
        .agg(F.min("booking_id").alias("first_id"), F.count("*").alias("times"))
        .where(F.col("times") > 1)
    )
    flags = {
        "bad_dates": ~dates_in_order(),
        "own_property": F.col("guest_id") == F.col("host_id"),
        "repeated_stay": F.col("first_id") < F.col("booking_id"),
        "negative_price": F.col("total_price") < 0,
    }
    return (
        lookup(
            join_bookings_to_properties(db, "host_id", how="left"),
            duplicate_stays,
            stay_key,
        )
        .where(any_of(flags.values()))
        .select(
            "booking_id", *[is_true(flag).alias(name) for name, flag in flags.items()]
        )
    )


def feed_health(feeds: Mapping[str, DataFrame], late_after_seconds: int) -> DataFrame:
    """Report duplicate, undated and late messages per feed, given raw deliveries by feed name.

    A message's lag is measured against the running maximum of ``sent_at`` in arrival order.
    """
    deliveries = union_all(
        df.select(F.lit(name).alias("table_name"), SEQ, "sent_at")
        for name, df in feeds.items()
    )
    messages = deliveries.groupBy("table_name", SEQ, "sent_at").count()
    ordered_messages = OrderedGroups.few(messages, "table_name", [SEQ])
    lag_seconds = seconds_between(F.col("sent_at"), F.col("newest"))
    metrics = (
        ordered_messages.with_running(newest=running_max(F.col("sent_at")))
        .rows.groupBy("table_name")
        .agg(
            F.sum("count").alias("delivered"),
            F.count("*").alias("messages"),
            F.count_if(F.col("sent_at").isNull()).alias("undated"),
            F.count_if(lag_seconds > late_after_seconds).alias("late"),
            F.max(lag_seconds).cast("long").alias("max_lag_seconds"),
        )
    )
    # Left join from the feed names so that empty feeds still get a row.
    feed_names = deliveries.sparkSession.tvf.explode(F.lit(list(feeds))).toDF(
        "table_name"
    )
    count_cols = ["delivered", "messages", "undated", "late"]
    return feed_names.join(metrics, "table_name", "left").fillna(0, count_cols)


def describe_tables(db: Database) -> DataFrame:
    """Return one row per column with its position, required flag and non-null count."""
    return union_all(_describe_table(table) for table in db.tables.values())


def count_differences(before: Database, after: Database) -> DataFrame:
    """Count inserted, updated, deleted and unchanged rows per table between two snapshots."""

    def diff_table(spec: TableSpec) -> DataFrame:
        # Compare row hashes to avoid shuffling long text columns.
        row_json = F.to_json(
            F.array(*[F.col(name).cast("string") for name in spec.columns])
        )
        old_hash, new_hash = F.col("old"), F.col("new")
        before_hashes = before[spec].rows.select(
            spec.key, F.xxhash64(row_json).alias("old")
        )
        after_hashes = after[spec].rows.select(
            spec.key, F.xxhash64(row_json).alias("new")
        )
        return before_hashes.join(after_hashes, spec.key, "full").agg(
            F.lit(spec.name).alias("table_name"),
            F.count_if(old_hash.isNull()).alias("inserted"),
            F.count_if(old_hash != new_hash).alias("updated"),
            F.count_if(new_hash.isNull()).alias("deleted"),
            F.count_if(old_hash == new_hash).alias("unchanged"),
        )

    return union_all(map(diff_table, TABLES))


def _describe_table(table: Table) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(table.spec.name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(field.required).alias("required"),
            F.count("*").alias("row_count"),
            F.count(field.name).alias("filled_count"),
            F.lit(table.last_id).cast("long").alias("last_id"),
        )
        for position, field in enumerate(table.spec.fields, start=1)
    ]
    return table.rows.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )
