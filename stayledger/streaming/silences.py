"""Report when a feed goes silent and when it resumes, based on event time.

A burst is a run of messages with no gap over the limit, and a silence is the gap between bursts.
Each task pre-aggregates its messages into bursts before they reach the per-feed streaming state,
so the state holds one entry per silence regardless of message volume. An event-time timeout fires
when other feeds advance the watermark past the limit, so ongoing silences are reported too.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from datetime import timedelta
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stayledger.functions.times import (
    MICROSECOND,
    from_micros,
    format_interval,
    to_micros,
    seconds_between,
)
from stayledger.operators.joins import union_all
from stayledger.schema import SEQ
from stayledger.session import register_pickle_by_value
from stayledger.sources.scratch import truncate_lineage
from stayledger.sources.store import Append, TableStore, Write
from stayledger.streaming.tables import KeyedTable, commit_each_batch

register_pickle_by_value(__name__)

SILENCES = KeyedTable(
    "feed_silences", ("table_name", "silent_since"), newest_by=("batch",)
)
REPORTS = "feed_silences/reports"

# The gap after a feed's latest message is QUIET until the watermark passes the limit.
QUIET = "quiet"
SILENT = "silent"
RESUMED = "resumed"
WITHDRAWN = "withdrawn"
CORRECTED = "corrected"

_BURST_COLUMNS = ["first", "last", "last_seq"]
_STATE_SCHEMA = (
    "first array<long>, last array<long>, last_seq array<long>, is_overdue boolean"
)
_CHANGES_SCHEMA = "table_name string, since long, last_seq long, resumed long, status string, was string"
# Upper bound for pandas timestamps. Only the watermark column is clamped, not the silences.
_MAX_TIMESTAMP_MICROS = (
    pd.Timestamp.max.value // 1000 - timedelta(days=1) // MICROSECOND
)


def watch_feeds(
    feeds: Mapping[str, DataFrame],
    store: TableStore,
    limit: timedelta = timedelta(minutes=10),
    patience: timedelta = timedelta(0),
) -> DataStreamWriter:
    """Maintain :data:`SILENCES`: gaps over ``limit`` and the gap after each feed's last message.

    Each silence appends one ``silent`` and later one ``resumed`` event to :data:`REPORTS`. A late
    message adds a ``corrected`` or ``withdrawn`` event. ``patience`` is the watermark delay, which
    postpones reporting an ongoing silence for feeds that are known to lag behind the others.
    """
    gap = limit // MICROSECOND
    event_time = to_micros(F.col("sent_at"))
    events = union_all(
        df.dropna(subset="sent_at")
        .select(F.lit(name), event_time, event_time, SEQ)
        .toDF("table_name", *_BURST_COLUMNS)
        for name, df in feeds.items()
    )
    bursts = events.mapInPandas(partial(_compute_partition_bursts, gap), events.schema)
    # Spark drops late rows, so emit each burst twice: with an event time to advance the watermark,
    # and with a null one so that it always reaches the state.
    clamped_time = F.timestamp_micros(
        F.greatest(F.least("last", F.lit(_MAX_TIMESTAMP_MICROS)), F.lit(0))
    )
    timestamped = bursts.withColumn(
        "clock", F.explode(F.array(clamped_time, F.lit(None)))
    )
    by_feed = timestamped.withWatermark("clock", format_interval(patience)).groupBy(
        "table_name"
    )
    changes = by_feed.applyInPandasWithState(
        partial(_update_feed_state, gap),
        _CHANGES_SCHEMA,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.EventTimeTimeout,
    )

    def build_writes(batch: DataFrame, batch_id: int) -> dict[str, Write]:
        updates = truncate_lineage(batch).select(
            "table_name",
            from_micros(F.col("since")).alias("silent_since"),
            "last_seq",
            from_micros(F.col("resumed")).alias("resumed_at"),
            *("status", "was"),
            F.lit(batch_id).cast("long").alias("batch"),
        )
        reports = updates.withColumn("event", F.explode(_transition_events())).drop(
            "status", "was"
        )
        return {REPORTS: Append(reports), **SILENCES.merge(store, updates.drop("was"))}

    return commit_each_batch(changes, store, SILENCES.name, build_writes)


def read_current_silences(store: TableStore) -> DataFrame:
    """Return the silences as of the last batch. Each feed's trailing silence has no end time."""
    silences = (
        SILENCES.read(store).where(F.col("status") != WITHDRAWN).drop("status", "batch")
    )
    seconds = seconds_between(F.col("silent_since"), F.col("resumed_at"))
    return silences.withColumn("silent_seconds", F.floor(seconds).cast("long"))


def _transition_events() -> Column:
    """Return the events to report for a transition from ``was`` (null if new) to ``status``."""
    status = F.col("status")
    is_reported = F.col("was").isin(SILENT, RESUMED)
    return (
        F.when(is_reported & (F.col("was") == status), F.lit([CORRECTED]))
        .when(is_reported | (status == SILENT), F.array(status))
        .when(status == RESUMED, F.lit([SILENT, RESUMED]))
    )


def _merge_bursts(frames: Iterable[pd.DataFrame | None], gap: int) -> pd.DataFrame:
    """Merge a feed's bursts that overlap or are at most ``gap`` apart."""
    bursts = pd.concat(frames, ignore_index=True).sort_values("first")
    burst_id = (
        bursts["first"] - bursts["last"].cummax().shift(fill_value=0) > gap
    ).cumsum()
    grouped = bursts.sort_values(["last", "last_seq"]).groupby(burst_id)
    return grouped.agg({"first": "min", "last": "last", "last_seq": "last"})


def _compute_partition_bursts(
    gap: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    by_feed = {}
    for batch in batches:
        for name, pdf in batch.groupby("table_name"):
            by_feed[name] = _merge_bursts([by_feed.get(name), pdf[_BURST_COLUMNS]], gap)
    for name, bursts in by_feed.items():
        yield bursts.assign(table_name=name)


def _derive_silences(
    first: list, last: list, last_seq: list, is_overdue: bool
) -> dict[int, tuple]:
    """Map the start of the silence after each burst to its ``(last_seq, end time, status)``."""
    statuses = [RESUMED] * (len(last) - 1) + [SILENT if is_overdue else QUIET]
    return dict(zip(last, zip(last_seq, [*first[1:], None], statuses)))


def _update_feed_state(
    gap: int, key: tuple[str], arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new bursts (none on a timeout) into the state and yield the silences that changed."""
    old_state = state.get if state.exists else ([], [], [], False)
    stored = pd.DataFrame(dict(zip(_BURST_COLUMNS, old_state)), dtype="int64")
    bursts = _merge_bursts(
        [stored, *(pdf[_BURST_COLUMNS] for pdf in arrivals if len(pdf))], gap
    )
    deadline_ms = (int(bursts["last"].iloc[-1]) + gap) // 1000
    is_overdue = deadline_ms < state.getCurrentWatermarkMs()
    new_state = (*(bursts[name].tolist() for name in _BURST_COLUMNS), is_overdue)
    state.update(new_state)
    if not is_overdue:
        state.setTimeoutTimestamp(max(deadline_ms, 1))

    before = _derive_silences(*old_state)
    after = _derive_silences(*new_state)
    withdrawn = {
        since: (*before[since][:2], WITHDRAWN) for since in before.keys() - after.keys()
    }
    changes = [
        (*key, since, *silence, before[since][-1] if since in before else None)
        for since, silence in (after | withdrawn).items()
        if silence != before.get(since)
    ]
    if changes:
        yield pd.DataFrame(changes, columns=_CHANGES_SCHEMA.split()[::2], dtype=object)
