"""Multi-stage jobs on a single database, where each stage sees the writes of earlier stages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger import stages
from stayledger.analytics import catalog, scorecards
from stayledger.analytics.reports import STANDARD_REPORTS
from stayledger.operators.joins import union_all
from stayledger.plans.defaults import RUN_TIME
from stayledger.schema import BOOKINGS, PROPERTIES, REVIEWS, TABLES, USERS, TableSpec
from stayledger.sources.database_folder import DatabaseFolder, open_database
from stayledger.sources.store import Replace, Write

EDITS = (stages.SIGNUPS, stages.NEW_PRICES, stages.REVIEW_DELETES)
DESK = (stages.NEW_BOOKINGS, stages.NEW_REVIEWS)

# Maps (table, operation) to the stage whose receipts provide the affected row count.
_EFFECTS = {
    (USERS, "inserted"): stages.SIGNUPS,
    (PROPERTIES, "updated"): stages.NEW_PRICES,
    (BOOKINGS, "inserted"): stages.NEW_BOOKINGS,
    (REVIEWS, "inserted"): stages.NEW_REVIEWS,
    (REVIEWS, "deleted"): stages.REVIEW_DELETES,
}


def edit_and_report(
    spark: SparkSession,
    input_dir: str,
    database_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Apply signups, prices and review deletes, write standard reports, and summarize by city."""
    folder = open_database(spark, input_dir, database_dir)
    for stage in EDITS:
        stage.run(folder, input_dir, run_time)
    folder.commit(_report_writes(folder))
    return scorecards.city_overview(folder.load())


def publish_views(
    spark: SparkSession, input_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Register the tables and views for SQL, apply review deletes, and query the updated views."""
    folder = open_database(spark, input_dir, database_dir)
    folder.watch(catalog.register_views)
    stages.REVIEW_DELETES.run(folder, input_dir)
    # Titles are never null. Null-safe equality lets Spark split a skewed join key (see ``lookup``).
    return spark.sql("""
        WITH figures AS (
            SELECT * FROM property_revenue LEFT JOIN property_ratings USING (title)
        )
        SELECT listed.*, total_income, avg_rating
        FROM property_hosts AS listed LEFT JOIN figures ON listed.title <=> figures.title
        """)


def booking_desk_run(
    spark: SparkSession,
    input_dir: str,
    database_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Ingest bookings, then reviews, and return the resulting metrics for each property."""
    folder = open_database(spark, input_dir, database_dir)
    for stage in DESK:
        stage.run(folder, input_dir, run_time)
    return scorecards.desk_overview(folder.load())


def full_database_run(
    spark: SparkSession,
    input_dir: str,
    database_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Create the database, apply edits, write reports, and ingest bookings and reviews.

    Each step is a single commit and processes only new messages, so an interrupted run resumes at
    its first unfinished step, and feeds from another input folder are applied incrementally.
    The result summarizes each table's cumulative row changes across all runs.
    """
    folder = open_database(spark, input_dir, database_dir)
    if folder.version == 0:
        folder.create_tables(folder.load())
    if any(folder.rows_loaded(spec) is None for spec in TABLES):
        raise ValueError(
            f"{database_dir} is in use, but was not created as a whole database"
        )

    for stage in EDITS:
        stage.run(folder, input_dir, run_time)
    reported_edits_key = folder.of_this_generation("reported_edits")
    edit_write_count = sum(
        folder.write_count(f"receipts/{stage.name}") for stage in EDITS
    )
    if folder.note(reported_edits_key) != edit_write_count:
        folder.commit(_report_writes(folder), {reported_edits_key: edit_write_count})
    folder.watch(catalog.register_views)
    for stage in DESK:
        stage.run(folder, input_dir, run_time)
    catalog.register_functions(folder.load())
    return union_all(_summarize_row_counts(folder, spec) for spec in TABLES)


def _report_writes(folder: DatabaseFolder) -> dict[str, Write]:
    db = folder.load()
    return {
        f"reports/{report.__name__}": Replace(report(db)) for report in STANDARD_REPORTS
    }


def _summarize_row_counts(folder: DatabaseFolder, spec: TableSpec) -> DataFrame:
    def count_affected_rows(operation: str, count_expr: Column) -> Column:
        if (spec, operation) not in _EFFECTS:
            return F.lit(0).cast("long")
        return (
            folder.receipts(_EFFECTS[spec, operation].name).select(count_expr).scalar()
        )

    table = folder.load()[spec]
    return table.rows.agg(F.count("*").alias("rows_after")).select(
        F.lit(spec.name).alias("table_name"),
        F.lit(folder.rows_loaded(spec)).cast("long").alias("rows_before"),
        count_affected_rows("inserted", F.count("*")).alias("inserted"),
        count_affected_rows("updated", F.count_distinct(spec.key)).alias("updated"),
        count_affected_rows("deleted", F.count("*")).alias("deleted"),
        "rows_after",
        F.lit(table.last_id).cast("long").alias("last_id"),
    )
