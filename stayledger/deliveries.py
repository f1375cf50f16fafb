"""Ingest periodic feed deliveries, which may overlap or contain late-arriving messages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger import reasons, stages
from stayledger.operators.joins import union_all
from stayledger.schema import BOOKINGS, ID, PROPERTIES, REVIEWS, SEQ, USERS
from stayledger.sources.database_folder import DatabaseFolder
from stayledger.sources.files import Files
from stayledger.sources.inputs import FEEDS, Feed, scan

# Stages that assign ids, mapped to their key column. Parent tables come before child tables.
_INSERT_STAGE_KEYS = {
    stages.SIGNUPS: USERS.key,
    stages.NEW_PROPERTIES: PROPERTIES.key,
    stages.IMPORTED_BOOKINGS: BOOKINGS.key,
    stages.NEW_BOOKINGS: BOOKINGS.key,
    stages.NEW_REVIEWS: REVIEWS.key,
}
# This order lets a message reference, update or delete a row inserted by the same delivery.
STAGES = (*_INSERT_STAGE_KEYS, stages.NEW_PRICES, stages.EDITED_REVIEWS, stages.DELETES)


@dataclass(frozen=True)
class Delivery:
    """A set of feeds that arrived together.

    A batch of imported bookings is accepted or rejected on first arrival. Rows that arrive later
    for the same batch are quarantined.
    """

    name: str
    feeds: Mapping[Feed, DataFrame]

    def by_stage(self) -> list[tuple[stages.Stage, DataFrame]]:
        return [
            (stage, self.feeds[stage.feed])
            for stage in STAGES
            if stage.feed in self.feeds
        ]


def read_deliveries(spark: SparkSession, folder: str) -> list[Delivery]:
    """Read one delivery from ``folder`` itself, then one from each subfolder in name order."""
    fs, deliveries = Files(spark, folder), []
    subfolders = [name for name in fs.names_in(".") if not name.endswith(".parquet")]
    for name in (".", *subfolders):
        available_feeds = [
            feed for feed in FEEDS if fs.exists(f"{name}/{feed.name}.parquet")
        ]
        if available_feeds:
            feeds = {
                feed: scan(spark, fs.location(name), feed) for feed in available_feeds
            }
            deliveries.append(Delivery(name, feeds))
    return deliveries


def apply_deliveries(
    folder: DatabaseFolder, deliveries: Sequence[Delivery], now: datetime | None = None
) -> DataFrame:
    """Apply each delivery atomically, in order, and return a summary of the outcomes.

    A message is validated once, against the database state at its first arrival. A late insert gets
    the next available id, and a late update never overwrites one with a higher ``seq``. The call is
    idempotent: a rerun, even after an interruption, produces the same database and result.

    The result has one row per ``delivery`` and ``feed``. Of the rows ``delivered``, ``repeated``
    counts duplicates from the same or an earlier delivery in ``deliveries``. The rest are
    ``accepted``, fully or partly ``quarantined``, or no-ops. ``first_id`` and ``last_id`` give the
    range of assigned ids.
    """
    batches = [
        (delivery.name, stage, df)
        for delivery in deliveries
        for stage, df in delivery.by_stage()
    ]
    if not batches:
        raise ValueError("no delivery holds a feed")
    for delivery in deliveries:
        with folder.lock:
            folder.apply(
                *[stage.batch(folder, df, now) for stage, df in delivery.by_stage()]
            )

    arrivals = union_all(
        df.select(SEQ).withColumns(
            {
                "turn": F.lit(batch_index),
                "delivery": F.lit(name),
                "feed": F.lit(stage.feed.name),
            }
        )
        for batch_index, (name, stage, df) in enumerate(batches)
    )
    used_stages = dict.fromkeys(stage for _, stage, _ in batches)
    return _summarize_outcomes(
        arrivals,
        union_all(_read_stage_outcomes(folder, stage) for stage in used_stages),
    )


def _read_stage_outcomes(folder: DatabaseFolder, stage: stages.Stage) -> DataFrame:
    key = _INSERT_STAGE_KEYS.get(stage)
    return stage.outcomes(folder, [key] if key else []).select(
        F.lit(stage.feed.name).alias("feed"),
        SEQ,
        (F.col("outcome") == reasons.ACCEPTED).alias("accepted"),
        (F.col(key) if key else F.lit(None).cast(ID)).alias("new_id"),
    )


def _summarize_outcomes(arrivals: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count message outcomes per delivery and feed.

    Aggregating the union of arrivals and outcomes deduplicates messages before the shuffle.
    """
    messages = (
        union_all([arrivals, outcomes])
        .groupBy("feed", SEQ)
        .agg(
            F.min("turn").alias("turn"),
            F.bool_and("accepted").alias("accepted"),
            F.max("new_id").alias("new_id"),
        )
    )
    new_message_stats = messages.groupBy("turn").agg(
        F.count("*").alias("new"),
        F.count_if("accepted").alias("accepted"),
        F.count_if(~F.col("accepted")).alias("quarantined"),
        F.min("new_id").alias("first_id"),
        F.max("new_id").alias("last_id"),
    )
    row_counts = arrivals.groupBy("turn", "delivery", "feed").agg(
        F.count("*").alias("delivered")
    )
    summary = row_counts.join(new_message_stats, "turn", "left")
    return summary.fillna(0, ["new", "accepted", "quarantined"]).select(
        "delivery",
        "feed",
        "delivered",
        (F.col("delivered") - F.col("new")).alias("repeated"),
        "accepted",
        "quarantined",
        "first_id",
        "last_id",
    )
