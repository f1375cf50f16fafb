"""Database lifecycle jobs: create, truncate, reload, migrate, dump and restore."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger import reasons
from stayledger.analytics.health import describe_tables
from stayledger.operators import counter, deletes, loading
from stayledger.operators.joins import union_all
from stayledger.operators.results import REASON
from stayledger.schema import BOOKINGS, TABLES, TableSpec, get_table_spec
from stayledger.session import map_concurrently
from stayledger.sources import csv_dump
from stayledger.sources.database_folder import open_database, read_database
from stayledger.sources.scratch import new_scratch_path
from stayledger.sources.store import Replace


def create_database(
    spark: SparkSession, input_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Create a database folder from an export if it does not exist, and describe its tables."""
    folder = open_database(spark, input_dir, database_dir)
    if folder.version == 0:
        folder.create_tables(folder.load())
    return describe_tables(folder.load())


def create_table(
    spark: SparkSession,
    input_dir: str,
    database_dir: str | None = None,
    table: str = BOOKINGS.name,
) -> DataFrame:
    """Create a table from the export if the database folder lacks it, and return its rows."""
    folder = open_database(spark, input_dir, database_dir)
    spec = get_table_spec(table)
    if not folder.has(spec.name):
        folder.create_tables(read_database(spark, input_dir), [spec])
    return folder.load()[spec].rows


def add_booking_counter(
    spark: SparkSession, input_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Add a zero-initialised ``booking_count`` column to the properties table if it is missing."""
    folder = open_database(spark, input_dir, database_dir)
    folder.save(counter.add_booking_counter(folder.load()))
    return folder.load().properties


def reset_and_reload(
    spark: SparkSession, input_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Overwrite the database from an export with new ids, and return the old-to-new id mapping.

    Reports, receipts, streaming tables and streaming progress are discarded along with the old ids.
    """
    folder = open_database(spark, input_dir, database_dir)
    db, rekeyed_dfs = loading.reload(folder.load(), read_database(spark, input_dir))

    def get_orphaned_rows(spec: TableSpec) -> DataFrame:
        orphaned_df = rekeyed_dfs[spec.name].where(F.col(f"new_{spec.key}").isNull())
        return orphaned_df.select(
            *spec.columns, F.lit(reasons.FOREIGN_KEY).alias(REASON)
        )

    def build_id_mapping(spec: TableSpec) -> DataFrame:
        fk_aliases = zip(
            spec.foreign_keys, ("new_parent_id", "new_guest_id"), strict=False
        )
        is_loaded = F.col(f"new_{spec.key}").isNotNull()
        return rekeyed_dfs[spec.name].select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.key).alias("old_id"),
            F.col(f"new_{spec.key}").alias("new_id"),
            *[
                F.when(is_loaded, F.col(f"new_{fk.name}")).alias(alias)
                for fk, alias in fk_aliases
            ],
        )

    quarantine = {
        f"quarantine/reload_{spec.name}": Replace(get_orphaned_rows(spec))
        for spec in TABLES
    }
    row_counts = {f"rows_loaded/{spec.name}": db[spec].last_id for spec in TABLES}
    folder.start_over(db, quarantine, row_counts)
    return union_all(build_id_mapping(spec) for spec in TABLES)


def truncate_cascade(
    spark: SparkSession,
    input_dir: str,
    database_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Truncate a table and its dependents, reset their ids, and return before/after row counts.

    Reports and streaming tables are discarded, but processed messages remain marked as processed.
    If ``table`` is omitted, do a dry run that truncates each table in its own scratch database.
    """
    if database_dir and not table:
        raise ValueError(f"name the table to truncate in {database_dir}")
    before_db = open_database(spark, input_dir, database_dir).load()
    row_counts = map_concurrently(
        spark, lambda spec: before_db[spec].rows.count(), TABLES
    )

    def truncate(target_spec: TableSpec) -> DataFrame:
        folder = open_database(spark, input_dir, database_dir)
        affected_specs = deletes.with_descendants(target_spec)
        folder.save_truncation(
            deletes.truncate_cascade(folder.load(), target_spec), affected_specs
        )
        after_db = folder.load()
        # Reuse unchanged tables across dry runs so their last ids are computed only once.
        tables_after = [
            (after_db if folder.has(spec.name) else before_db)[spec] for spec in TABLES
        ]
        return union_all(
            table.rows.agg(
                F.lit(target_spec.name).alias("truncated"),
                F.lit(table.spec.name).alias("table_name"),
                F.lit(rows_before).cast("long").alias("rows_before"),
                F.count("*").alias("rows_after"),
                F.lit(table.last_id + 1).cast("long").alias("next_id"),
            )
            for table, rows_before in zip(tables_after, row_counts, strict=True)
        )

    return union_all(
        map_concurrently(spark, truncate, [get_table_spec(table)] if table else TABLES)
    )


def dump_and_restore_csv(
    spark: SparkSession,
    input_dir: str,
    database_dir: str | None = None,
    dump_dir: str | None = None,
) -> DataFrame:
    """Round-trip the tables through CSV; return reviews with booking, guest and property data."""
    dump_dir = dump_dir or new_scratch_path(spark, "dump")
    csv_dump.dump_database(read_database(spark, input_dir), dump_dir)
    folder = open_database(spark, input_dir, database_dir)
    folder.create_tables(csv_dump.restore_database(spark, dump_dir))

    db = folder.load()
    guests_df = db.users.select(
        F.col("user_id").alias("guest_id"), F.col("name").alias("guest_name")
    )
    detail_columns = [
        "check_in",
        "total_price",
        "status",
        "title",
        "description",
        "guest_name",
    ]
    return (
        db.reviews.join(db.bookings, "booking_id", "left")
        .join(guests_df, "guest_id", "left")
        .join(db.properties, "property_id", "left")
        .select(*db.reviews.columns, *detail_columns)
    )
