"""Import and export jobs for exchanging SQL dumps and JSON messages with external systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger import reasons
from stayledger.operators.joins import union_all
from stayledger.schema import SQL_NAMES, TABLES
from stayledger.sources import json_drift, json_requests, sql_dump
from stayledger.sources.database_folder import DatabaseFolder, read_database
from stayledger.sources.inputs import get_source_path
from stayledger.sources.line_ranges import SPLIT_BYTES
from stayledger.sources.scratch import new_scratch_path

_RESTORED_VALUES = (
    *("name", "email", "phone", "created_at"),
    *(
        "host_id",
        "title",
        "description",
        "city",
        "address",
        "price_per_night",
        "max_guests",
    ),
    *("property_id", "guest_id", "check_in", "check_out", "total_price", "status"),
    *("booking_id", "rating", "comment"),
)


def restore_sql_dump(
    spark: SparkSession,
    input_dir: str,
    database_dir: str | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Restore a plain-text SQL dump (a file or a directory) into a new database folder.

    Lines with the wrong field count or an invalid value are written to the ``sql_dump``
    quarantine. An unterminated section, a missing required value or a duplicate id rejects the
    entire dump. Return every restored row and the ids of malformed lines.

    Files may be compressed with gzip, bzip2 or Zstandard, on any filesystem Spark can read.
    """
    folder = DatabaseFolder(spark, database_dir or new_scratch_path(spark, "database"))
    sql_dump.restore_dump(sql_dump.Dump.open(spark, input_dir, split_bytes), folder)

    db = folder.load()
    restored_dfs = [
        db[spec].rows.select(
            F.lit(SQL_NAMES[spec.name]).alias("table_name"),
            F.col(spec.key).alias("row_id"),
            F.lit("restored").alias("outcome"),
            *spec.columns,
        )
        for spec in TABLES
    ]
    malformed_df = folder.quarantine(sql_dump.STAGE).withColumn(
        "outcome", F.lit(reasons.MALFORMED)
    )
    outcomes_df = union_all([*restored_dfs, malformed_df])
    return outcomes_df.select("table_name", "row_id", "outcome", *_RESTORED_VALUES)


def write_sql_dump(
    spark: SparkSession,
    input_dir: str,
    dump_dir: str | None = None,
    compression: str = "none",
) -> DataFrame:
    """Dump the tables as COPY sections with their last ids, then read back and count the rows."""
    dump_dir = dump_dir or new_scratch_path(spark, "dump")
    sql_dump.write_dump(read_database(spark, input_dir), dump_dir, compression)
    dump = sql_dump.Dump.open(spark, dump_dir)
    return union_all(
        dump.read(spec).agg(
            F.lit(SQL_NAMES[spec.name]).alias("table_name"),
            F.count("row").alias("row_count"),
            F.max("row_id").alias("highest_id"),
        )
        for spec in TABLES
    )


def ingest_json_requests(
    spark: SparkSession,
    input_dir: str,
    messages_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Parse JSON booking requests with schema drift into the typed feed, quarantining failures.

    Messages are Parquet rows with ``seq``, ``message`` and optionally ``sent_at``, read recursively
    from ``messages_dir`` (default: ``request_messages.parquet`` in the input directory). Each run
    writes new messages to ``inbox_dir`` as one delivery. Return outcomes for all its deliveries.
    """
    inbox = json_requests.RequestInbox(
        spark, inbox_dir or new_scratch_path(spark, "inbox")
    )
    inbox.take_in(_read_messages(spark, input_dir, messages_dir))
    return inbox.outcomes()


def request_field_drift(
    spark: SparkSession, input_dir: str, messages_dir: str | None = None
) -> DataFrame:
    """Profile how often and when each field and type appears in the JSON booking requests.

    Messages are read as in ``ingest_json_requests``. A null ``read_as`` marks a field with no
    column in the typed feed, and its ``first_seq`` shows when a client first sent it.
    """
    return json_drift.profile_field_usage(
        _read_messages(spark, input_dir, messages_dir)
    )


def _read_messages(
    spark: SparkSession, input_dir: str, messages_dir: str | None
) -> DataFrame:
    reader = spark.read.schema(json_requests.MESSAGES.schema).option(
        "recursiveFileLookup", True
    )
    return reader.parquet(
        messages_dir or get_source_path(input_dir, json_requests.MESSAGES)
    )
