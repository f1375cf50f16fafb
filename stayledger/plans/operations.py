"""Operational database jobs: change scripts, feed deliveries, PII erasure and change audits."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger import erasure
from stayledger.deliveries import apply_deliveries, read_deliveries
from stayledger.operators.differences import changed_rows
from stayledger.operators.joins import union_all
from stayledger.operators.statements import (
    DELETE,
    TRUNCATE,
    UPDATE,
    Statement,
    read_statements,
)
from stayledger.plans.defaults import RUN_TIME
from stayledger.schema import BOOKINGS, PROPERTIES, REVIEWS, TABLES, USERS
from stayledger.scripts import Script
from stayledger.sources.database_folder import (
    DatabaseFolder,
    open_database,
    read_database,
)
from stayledger.sources.inputs import DELETE_REQUESTS, scan
from stayledger.sources.scratch import new_scratch_path
from stayledger.sources.store import Replace, TableStore

# The inner join drops null booking ids and can be split across tasks; the outer IN is on a unique id.
_REVIEWS_A_CANCELLED_STAY = """review_id IN (
    SELECT review_id FROM reviews JOIN bookings USING (booking_id) WHERE status = 'cancelled')"""

EXAMPLE_SCRIPT = (
    Statement(
        UPDATE,
        PROPERTIES.name,
        "property_id = 1 OR price_per_night <= 0",
        {"price_per_night": "90"},
    ),
    Statement(UPDATE, REVIEWS.name, "rating > 3", {"rating": "rating + 1L"}),
    Statement(UPDATE, USERS.name, "endswith(email, ' ')", {"email": "rtrim(email)"}),
    Statement(DELETE, BOOKINGS.name, "status = 'cancelled'"),
    Statement(DELETE, REVIEWS.name, _REVIEWS_A_CANCELLED_STAY),
    Statement(DELETE, BOOKINGS.name, "status = 'cancelled'"),
    Statement(TRUNCATE, BOOKINGS.name),
)


def run_change_script(
    spark: SparkSession,
    input_dir: str,
    database_dir: str | None = None,
    statements: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Run a resumable script of updates, deletes and truncates, applying each atomically in order.

    ``statements`` is a JSON list of objects with ``action``, ``table``, ``condition`` and
    ``values``. It defaults to an example script that ends by truncating bookings and reviews. A
    script runs once per database folder unless given a new ``name``. Return one row per step and
    table, with the step's outcome and matched row count, and the table's resulting row count,
    last id and price total.
    """
    steps = EXAMPLE_SCRIPT if statements is None else read_statements(statements)
    folder = open_database(spark, input_dir, database_dir)
    script = Script(folder, steps, name)
    if folder.version == 0:
        folder.create_tables(folder.load())
    return script.run()


def apply_feed_deliveries(
    spark: SparkSession,
    input_dir: str,
    database_dir: str | None = None,
    deliveries_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Apply feed deliveries to a database, processing each message once, and report the results.

    ``deliveries_dir`` defaults to the input directory. It holds one subdirectory per delivery,
    each with any subset of the feeds. Deliveries are processed in name order.
    """
    deliveries = read_deliveries(spark, deliveries_dir or input_dir)
    return apply_deliveries(
        open_database(spark, input_dir, database_dir), deliveries, run_time
    )


def erase_personal_data(
    spark: SparkSession, input_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Erase the PII of users who requested deletion, without deleting their rows.

    Names, contact details, addresses, descriptions and comments are removed from the tables, raw
    feed copies and the folder's receipts. Return the erasure log, which holds none of these
    values. Input files, files from earlier commits and existing reports are left unchanged, and
    their owner must delete them separately.
    """
    folder = open_database(spark, input_dir, database_dir)
    feed_dfs = {feed: scan(spark, input_dir, feed) for feed in erasure.PII_BY_FEED}
    erasure.erase_users(folder, scan(spark, input_dir, DELETE_REQUESTS), feed_dfs)
    return folder.read(erasure.ERASURE_LOG_TABLE)


def database_diff(
    spark: SparkSession,
    input_dir: str,
    earlier_dir: str | None = None,
    changes_dir: str | None = None,
) -> DataFrame:
    """List every row inserted, updated or deleted since an earlier snapshot.

    Either snapshot may be an export or a database folder, and neither is modified. By default, a
    database is compared with its base snapshot. Changed rows are committed to ``changes_dir``
    with their old and new values, as the tables ``changes/<table>``.
    """
    current_folder = DatabaseFolder(spark, input_dir)
    earlier_dir = earlier_dir or current_folder.note("base_dir")
    if not earlier_dir:
        raise ValueError(f"name the earlier state to compare {input_dir} with")
    before_db = read_database(spark, earlier_dir)
    after_db = current_folder.load()

    store = TableStore(spark, changes_dir or new_scratch_path(spark, "changes"))
    diff_dfs = {
        spec.name: changed_rows(before_db[spec], after_db[spec]) for spec in TABLES
    }
    store.commit({f"changes/{name}": Replace(df) for name, df in diff_dfs.items()})
    output_columns = ["row_id", "change", "changed_columns"]
    return union_all(
        store.read(f"changes/{name}").select(
            F.lit(name).alias("table_name"), *output_columns
        )
        for name in diff_dfs
    )
