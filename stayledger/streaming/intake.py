"""Streaming validation and ingestion of bookings and reviews.

IDs are assigned in batch order, so first deliveries are expected in ``seq`` order. Duplicates may
arrive at any time: messages already in the receipt or quarantine tables are skipped, which also
makes batch replays idempotent.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stayledger import stages
from stayledger.operators.joins import union_all
from stayledger.operators.ordering import OrderedGroups, position
from stayledger.operators.results import REASON
from stayledger.operators.validation import check_rating
from stayledger.schema import BOOKING_COUNT, SEQ
from stayledger.sources.database_folder import DatabaseFolder
from stayledger.sources.inputs import filter_unprocessed_messages
from stayledger.sources.scratch import truncate_lineage
from stayledger.sources.store import Append, Write
from stayledger.streaming.tables import create_checkpointed_writer, commit_each_batch

VALIDATED_REVIEW_TABLES = {
    "accepted": "gated_reviews/accepted",
    "rejected": "gated_reviews/rejected",
}


def follow_stage(
    stream: DataFrame,
    folder: DatabaseFolder,
    stage: stages.Stage,
    now: datetime | None = None,
) -> DataStreamWriter:
    """Return a stream writer that applies ``stage`` to each micro-batch."""
    writer = create_checkpointed_writer(stream, folder, stage.name)
    return writer.foreachBatch(lambda batch_df, _: stage.apply(folder, batch_df, now))


def take_bookings(requests: DataFrame, folder: DatabaseFolder) -> DataStreamWriter:
    """Book valid requests. Each batch atomically commits rows, last ID, counters and quarantine."""
    return follow_stage(requests, folder, stages.NEW_BOOKINGS)


def take_reviews(
    submissions: DataFrame, folder: DatabaseFolder, now: datetime | None = None
) -> DataStreamWriter:
    """Ingest valid reviews, one per booking, timestamped with ``now`` or the batch time."""
    return follow_stage(submissions, folder, stages.NEW_REVIEWS, now)


def gate_ratings(submissions: DataFrame, folder: DatabaseFolder) -> DataStreamWriter:
    """Route reviews to the accepted or rejected table, validating only their ratings."""

    def build_writes(batch_df: DataFrame, _: int) -> dict[str, Write]:
        new_df = truncate_lineage(
            filter_unprocessed_messages(
                batch_df, folder.read_existing(*VALIDATED_REVIEW_TABLES.values())
            )
        )
        status_col = F.when(F.col(REASON).isNull(), "accepted").otherwise("rejected")
        validated_df = (
            check_rating(new_df).withColumn("verdict", status_col).drop(REASON)
        )
        return {
            table: Append(validated_df.where(F.col("verdict") == status))
            for status, table in VALIDATED_REVIEW_TABLES.items()
        }

    return commit_each_batch(submissions, folder, "gated_reviews", build_writes)


def gated_reviews(folder: DatabaseFolder) -> DataFrame:
    """Return the accepted and rejected reviews written by :func:`gate_ratings`."""
    return union_all(map(folder.read, VALIDATED_REVIEW_TABLES.values()))


def counted_bookings(folder: DatabaseFolder) -> DataFrame:
    """Return accepted requests with the property's running booking count after each booking."""
    receipts_df = folder.receipts(stages.NEW_BOOKINGS.name)
    keyed_df = receipts_df.withColumn(
        "together", F.struct("property_id", "batch_after_id")
    )
    ranked_df = (
        OrderedGroups.by(keyed_df, "together", [SEQ])
        .with_running(place=position())
        .rows
    )
    running_count = F.col("count_before") + F.col("place")
    return ranked_df.select(
        *receipts_df.columns, running_count.alias(BOOKING_COUNT.name)
    )
