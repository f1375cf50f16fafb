"""Guest sessionization that handles arbitrarily late requests.

A watermark would drop very late requests. Instead, each batch is merged with the time spans and
counts of nearby stored sessions. Historical requests are never re-sorted; they are only read to
check whether a session already contains a request for the same stay.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stayledger.database import broadcast_if_small
from stayledger.functions.times import timestamp
from stayledger.operators.joins import lookup, union_all
from stayledger.operators.sessions import chain_spans, request_dedup_key
from stayledger.schema import SEQ
from stayledger.sources.inputs import filter_unprocessed_messages
from stayledger.sources.scratch import truncate_lineage
from stayledger.sources.store import Append, TableStore, Write
from stayledger.streaming.tables import KeyedTable, commit_each_batch

SESSION_GAP = timedelta(minutes=30)

# A reopened session is deleted by a tombstone, a row with a null end time. If the merged session
# keeps the same start time, its new row takes precedence over the tombstone.
SESSIONS = KeyedTable(
    "guest_sessions", ("guest_id", "started_at"), newest_by=("batch", "ended_at")
)
SESSION_REQUESTS = "guest_session_requests"
# How many of the oldest reopened sessions have their requests looked up by guest instead of time.
NAMED_SESSIONS = 200

_SESSION = ["guest_id", "session"]


def track_sessions(
    requests: DataFrame, store: TableStore, gap: timedelta = SESSION_GAP
) -> DataStreamWriter:
    """Maintain sessions for all requests with a guest and a timestamp, including invalid ones."""

    def build_writes(batch: DataFrame, batch_id: int) -> dict[str, Write]:
        incoming = truncate_lineage(
            filter_unprocessed_messages(batch, store.read_existing(SESSION_REQUESTS))
        )
        spans = incoming.select(
            "guest_id",
            SEQ,
            request_dedup_key(),
            F.col("sent_at").alias("started_at"),
            F.col("sent_at").alias("ended_at"),
            F.lit(1).cast("long").alias("request_count"),
        )
        if store.has(SESSIONS.name):
            updates = _compute_session_updates(store, spans, gap)
        else:
            totals = _aggregate_sessions(
                chain_spans(spans, gap), F.count_distinct("stay").alias("stays")
            )
            updates = _format_sessions(totals, F.col("stays"))
        updates = updates.withColumn("batch", F.lit(batch_id).cast("long"))
        sorted_requests = incoming.sortWithinPartitions("guest_id")
        return {
            SESSION_REQUESTS: Append(sorted_requests),
            **SESSIONS.merge(store, updates),
        }

    eligible_requests = requests.dropna(subset=["guest_id", "sent_at"])
    return commit_each_batch(eligible_requests, store, SESSIONS.name, build_writes)


def current_sessions(store: TableStore, among: DataFrame | None = None) -> DataFrame:
    """Return the sessions as of the last batch, including open ones."""
    return (
        SESSIONS.read(store, among).where(F.col("ended_at").isNotNull()).drop("batch")
    )


def _aggregate_sessions(sessionized: DataFrame, extra_agg: Column) -> DataFrame:
    return sessionized.groupBy(_SESSION).agg(
        F.max("ended_at").alias("ended_at"),
        F.sum("request_count").alias("request_count"),
        extra_agg,
    )


def _format_sessions(totals: DataFrame, stay_count: Column) -> DataFrame:
    repeat_count = (F.col("request_count") - stay_count).alias("repeat_count")
    started_at = F.col("session").alias("started_at")
    return totals.select(
        "guest_id", started_at, "ended_at", "request_count", repeat_count
    )


def _compute_session_updates(
    store: TableStore, spans: DataFrame, gap: timedelta
) -> DataFrame:
    """Merge ``spans`` with stored sessions and return the result plus tombstones for the old rows.

    The largest stored session in a merged session is its ``core``, whose stays are already counted.
    """
    guest_bounds = spans.groupBy("guest_id").agg(
        (F.min("started_at") - F.lit(gap)).alias("earliest"),
        (F.max("ended_at") + F.lit(gap)).alias("latest"),
    )
    candidates = current_sessions(
        store, among=broadcast_if_small(guest_bounds, spans.count())
    )
    reopened = truncate_lineage(
        candidates.where("ended_at >= earliest AND started_at <= latest")
    )
    sessionized = truncate_lineage(chain_spans(union_all([spans, reopened]), gap))

    stay_count = (F.col("request_count") - F.col("repeat_count")).alias("stays")
    stored = F.when(
        F.col(SEQ).isNull(),
        F.struct("request_count", "started_at", "ended_at", stay_count),
    )
    totals = truncate_lineage(
        _aggregate_sessions(sessionized, F.max(stored).alias("core"))
    )
    added_stays = _count_added_stays(
        store, lookup(sessionized, totals.select(*_SESSION, "core"), _SESSION)
    )
    total_stays = F.coalesce("core.stays", F.lit(0)) + F.coalesce("added", F.lit(0))
    sessions = _format_sessions(totals.join(added_stays, _SESSION, "left"), total_stays)
    return union_all([sessions, reopened.select("guest_id", "started_at")])


def _count_added_stays(store: TableStore, sessionized: DataFrame) -> DataFrame:
    """Count each session's distinct stays that are not already in its core, as ``added``."""
    stay_columns = [*_SESSION, "core", "stay"]
    stays = sessionized.where(F.col(SEQ).isNotNull()).select(stay_columns)
    is_non_core = F.col(SEQ).isNull() & (
        F.col("started_at") != F.col("core.started_at")
    )
    reopened = sessionized.where(F.col(SEQ).isNull()).select("guest_id", "started_at")
    oldest = reopened.orderBy("started_at").take(NAMED_SESSIONS + 1)
    if not oldest:
        return stays.groupBy(_SESSION).agg(F.count_distinct("stay").alias("added"))

    history = store.read(SESSION_REQUESTS).where(_covering(oldest))
    history = history.select("guest_id", "sent_at", request_dedup_key())
    if non_core_count := sessionized.where(is_non_core).count():
        non_core = broadcast_if_small(
            sessionized.where(is_non_core).drop("stay"), non_core_count
        )
        non_core_requests = history.join(non_core, "guest_id").where(
            "sent_at BETWEEN started_at AND ended_at"
        )
        stays = stays.unionByName(non_core_requests.select(stay_columns))
    stays = truncate_lineage(stays.distinct())
    matched = history.join(
        broadcast_if_small(stays, stays.count()), ["guest_id", "stay"]
    )
    in_core = matched.where("sent_at BETWEEN core.started_at AND core.ended_at").select(
        stay_columns
    )
    deltas = [
        stays.withColumn("n", F.lit(1)),
        in_core.distinct().withColumn("n", F.lit(-1)),
    ]
    return union_all(deltas).groupBy(_SESSION).agg(F.sum("n").alias("added"))


def _covering(oldest: list[Row]) -> Column:
    """Build a scan predicate that matches the requests of all reopened sessions.

    The oldest sessions are filtered by guest, so that one long-running session does not force a
    scan of every guest's requests since it started.
    """
    by_guest = oldest[:NAMED_SESSIONS]
    by_time = oldest[NAMED_SESSIONS:]
    sent_at = F.col("sent_at")
    guest_filter = F.col("guest_id").isin([session.guest_id for session in by_guest])
    predicate = guest_filter & (sent_at >= timestamp(by_guest[0].started_at))
    return (
        predicate | (sent_at >= timestamp(by_time[0].started_at))
        if by_time
        else predicate
    )
