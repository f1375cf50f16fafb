"""Running counts and sums. Totals never expire, so these streams have no watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stayledger import reasons
from stayledger.analytics.summaries import income_per_property, roll_up_income
from stayledger.functions.times import hour_start
from stayledger.operators.booking import validate_bookings
from stayledger.operators.counter import bookings_per_property
from stayledger.operators.results import REASON
from stayledger.schema import PROPERTIES, SEQ
from stayledger.sources.database_folder import DatabaseFolder
from stayledger.sources.inputs import filter_unprocessed_messages
from stayledger.sources.scratch import truncate_lineage
from stayledger.sources.store import Append, Write
from stayledger.streaming.tables import KeyedTable, commit_each_batch

BOOKING_COUNTS = KeyedTable(
    "booking_counts", ("property_id",), newest_by=("booking_count",)
)
TITLE_INCOMES = KeyedTable("title_incomes", ("title",))
REQUEST_OUTCOMES = KeyedTable("request_outcomes", ("hour_start", "outcome"))
COUNTED_REQUESTS = "counted_requests"


def count_bookings(bookings: DataFrame, folder: DatabaseFolder) -> DataStreamWriter:
    """Maintain :data:`BOOKING_COUNTS`, the number of bookings received per property ID.

    The counts are held in Spark's streaming state. Use RocksDB if they do not fit in memory.
    """
    return commit_each_batch(
        bookings_per_property(bookings),
        folder,
        BOOKING_COUNTS.name,
        lambda changed_counts, _: BOOKING_COUNTS.merge(folder, changed_counts),
    )


def sum_title_incomes(bookings: DataFrame, folder: DatabaseFolder) -> DataStreamWriter:
    """Maintain :data:`TITLE_INCOMES` by summing each batch per property and rolling up by title."""

    def build_writes(batch: DataFrame, _: int) -> dict[str, Write]:
        incomes = truncate_lineage(income_per_property(batch))
        db = folder.load(batch_size=incomes.count())
        booked_properties = db.rows_for(
            PROPERTIES, "property_id", incomes.select("property_id")
        )
        return TITLE_INCOMES.merge(
            folder, roll_up_income(booked_properties, incomes, "title")
        )

    return commit_each_batch(bookings, folder, TITLE_INCOMES.name, build_writes)


def count_request_outcomes(
    requests: DataFrame, folder: DatabaseFolder
) -> DataStreamWriter:
    """Maintain :data:`REQUEST_OUTCOMES`, counting each request once in the hour it was sent."""

    def build_writes(batch: DataFrame, _: int) -> dict[str, Write]:
        incoming = truncate_lineage(
            filter_unprocessed_messages(batch, folder.read_existing(COUNTED_REQUESTS))
        )
        validated = validate_bookings(
            folder.load(batch_size=incoming.count()), incoming
        )
        counts = validated.groupBy(
            hour_start(F.col("sent_at")).alias("hour_start"),
            F.coalesce(REASON, F.lit(reasons.ACCEPTED)).alias("outcome"),
        ).agg(F.count("*").alias("request_count"))
        dedup_writes = {COUNTED_REQUESTS: Append(incoming.select(SEQ))}
        return {**dedup_writes, **REQUEST_OUTCOMES.merge(folder, counts)}

    return commit_each_batch(requests, folder, REQUEST_OUTCOMES.name, build_writes)
