"""Read table exports and change feeds, each stored as ``<name>.parquet`` in an input folder."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stayledger.database import Database, Table
from stayledger.schema import SEQ, TABLES, TableSpec


@dataclass(frozen=True)
class Feed:
    """A feed of unvalidated messages with at-least-once delivery."""

    name: str
    payload: str

    @property
    def key(self) -> str:
        return SEQ

    @property
    def schema(self) -> str:
        return f"{SEQ} bigint, sent_at timestamp_ntz, {self.payload}"


USER_SIGNUPS = Feed(
    "user_signups",
    "batch_id bigint, name string, email string, phone string,"
    " created_at timestamp_ntz, created_at_given boolean",
)
PROPERTY_SUBMISSIONS = Feed(
    "property_submissions",
    "host_id bigint, title string, description string, city string, address string,"
    " price_per_night string, max_guests string",
)
BOOKING_IMPORTS = Feed(
    "booking_imports",
    "batch_id bigint, proposed_id bigint, property_id bigint, guest_id bigint,"
    " check_in string, check_out string, total_price string, status string",
)
BOOKING_REQUESTS = Feed(
    "booking_requests",
    "guest_id bigint, property_id bigint, check_in date, check_out date",
)
REVIEW_SUBMISSIONS = Feed(
    "review_submissions", "booking_id bigint, rating int, comment string"
)
PRICE_CHANGES = Feed("price_changes", "property_id bigint, new_price decimal(14,3)")
REVIEW_EDITS = Feed("review_edits", "review_id bigint, rating int, comment string")
DELETE_REQUESTS = Feed(
    "delete_requests",
    "user_id bigint, property_id bigint, booking_id bigint, review_id bigint",
)

FEEDS = (
    USER_SIGNUPS,
    PROPERTY_SUBMISSIONS,
    BOOKING_IMPORTS,
    BOOKING_REQUESTS,
    REVIEW_SUBMISSIONS,
    PRICE_CHANGES,
    REVIEW_EDITS,
    DELETE_REQUESTS,
)


def get_source_path(input_dir: str, source: TableSpec | Feed) -> str:
    """Return the source's path, which may be a single Parquet file or a folder of them."""
    return f"{input_dir}/{source.name}.parquet"


def scan(spark: SparkSession, input_dir: str, source: TableSpec | Feed) -> DataFrame:
    """Read all rows of an exported table or feed using its declared schema."""
    return spark.read.schema(source.schema).parquet(get_source_path(input_dir, source))


def deduplicate_messages(deliveries_df: DataFrame) -> DataFrame:
    """Deduplicate messages by ``seq``. Filter first where possible to shuffle fewer rows."""
    return deliveries_df.dropDuplicates([SEQ])


def filter_unprocessed_messages(
    deliveries_df: DataFrame, processed_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Deduplicate messages and drop those whose ``seq`` is in any of ``processed_dfs``.

    The lookup is limited to the incoming ``seq`` range so that older files can be skipped.
    """
    messages_df = deduplicate_messages(deliveries_df)
    if not processed_dfs:
        return messages_df
    min_seq, max_seq = deliveries_df.agg(F.min(SEQ), F.max(SEQ)).first()
    processed_seqs_df = reduce(
        DataFrame.union, [df.select(SEQ) for df in processed_dfs]
    )
    return messages_df.join(
        processed_seqs_df.where(F.col(SEQ).between(min_seq, max_seq)), SEQ, "left_anti"
    )


def read_messages(spark: SparkSession, input_dir: str, feed: Feed) -> DataFrame:
    return deduplicate_messages(scan(spark, input_dir, feed))


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame from literal rows, with sequence numbers added for insertion."""
    if len({frozenset(row) for row in rows}) != 1:
        raise ValueError("give at least one row, and the same columns in every row")
    numbered_rows = [{SEQ: seq, **row} for seq, row in enumerate(rows, start=1)]
    table = pa.Table.from_pylist(numbered_rows)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def read_export(spark: SparkSession, input_dir: str) -> Database:
    return Database(
        {
            spec.name: Table.open(spec, partial(scan, spark, input_dir, spec))
            for spec in TABLES
        }
    )
