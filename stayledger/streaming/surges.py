"""Alert on cities whose request count in a sliding window far exceeds the previous window's.

Time is bucketed into slots of one slide interval. Spark's streaming state deduplicates requests,
counts them per city and slot, and evicts a slot once the watermark passes it. Spark would silently
drop later requests, so every request also goes through a stateless branch. Requests missed by the
stateful branch are stored as late, and the affected alerts are recomputed.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stayledger.database import broadcast_if_small
from stayledger.functions.times import (
    MICROSECOND,
    from_micros,
    format_interval,
    to_micros,
)
from stayledger.operators.joins import lookup, union_all
from stayledger.schema import SEQ
from stayledger.sources.database_folder import DatabaseFolder
from stayledger.sources.inputs import filter_unprocessed_messages
from stayledger.sources.scratch import truncate_lineage
from stayledger.sources.store import Append, TableStore, Write
from stayledger.streaming.tables import KeyedTable, commit_each_batch

ALERTS = KeyedTable("demand_surges", ("city", "window_start"), newest_by=("batch",))
SLOT_COUNTS = KeyedTable("demand_surges/slots", ("city", "slot"), newest_by=("timely",))
LATE_REQUESTS = "demand_surges/late"
SEEN_REQUESTS = "demand_surges/seen"


@dataclass(frozen=True)
class SurgeRule:
    """Surge thresholds: at least ``min_requests`` and ``factor`` times the prior window's count."""

    window: timedelta = timedelta(hours=24)
    slide: timedelta = timedelta(hours=6)
    min_requests: int = 5
    factor: float = 2

    def __post_init__(self) -> None:
        if self.window % self.slide or self.min_requests < 1:
            raise ValueError(
                "a window is a whole number of slides, and a surge needs a request"
            )

    def holds(self, requests: Column, previous: Column) -> Column:
        return (requests >= self.min_requests) & (requests >= self.factor * previous)


def watch_demand(
    requests: DataFrame,
    folder: DatabaseFolder,
    rule: SurgeRule = SurgeRule(),
    lateness: timedelta = timedelta(days=1),
) -> DataStreamWriter:
    """Maintain :data:`ALERTS` from all timestamped requests for properties stored at startup.

    ``lateness`` only controls how long a slot stays in the state and does not affect the alerts.
    """
    cities = folder.load().properties.select("property_id", "city")
    eligible_requests = requests.dropna(subset=["sent_at", "property_id"])
    events = eligible_requests.withColumn(
        "instant", F.timestamp_micros(to_micros(F.col("sent_at")))
    )
    slot = F.window("instant", format_interval(rule.slide))
    slot_start = F.unix_micros("slot.start")
    counts = (
        events.withWatermark("instant", format_interval(lateness))
        .join(cities, "property_id")
        .select(SEQ, "city", slot.alias("slot"))
        .dropDuplicates([SEQ, "slot"])
        .groupBy("city", "slot")
        .agg(F.count("*").alias("timely"))
    )
    raw_requests = events.select(SEQ, "property_id", "sent_at", slot.alias("slot"))

    def build_writes(batch: DataFrame, batch_id: int) -> dict[str, Write]:
        batch = truncate_lineage(batch)
        if folder.has(ALERTS.name) and batch.isEmpty():
            return {}
        batch_counts = batch.where(F.col(SEQ).isNull()).select(counts.columns)
        batch_requests = batch.where(F.col(SEQ).isNotNull()).select(
            raw_requests.columns
        )
        # A slot with no count updates is either behind the watermark or received only duplicates.
        uncounted = batch_requests.join(
            batch_counts.select("slot").distinct(), "slot", "left_anti"
        )
        late = filter_unprocessed_messages(
            uncounted, folder.read_existing(SEEN_REQUESTS)
        )
        late = truncate_lineage(late.join(cities, "property_id"))
        alerts = _compute_alert_updates(
            folder, union_all([batch_counts, late.select("city", "slot")]), rule
        )
        return {
            SEEN_REQUESTS: Append(batch_requests.select(SEQ)),
            LATE_REQUESTS: Append(late),
            **SLOT_COUNTS.merge(folder, batch_counts),
            **ALERTS.merge(
                folder, alerts.withColumn("batch", F.lit(batch_id).cast("long"))
            ),
        }

    combined = union_all(
        branch.withColumn("slot", slot_start) for branch in (counts, raw_requests)
    )
    return commit_each_batch(combined, folder, ALERTS.name, build_writes)


def read_current_alerts(store: TableStore) -> DataFrame:
    """Return the windows with an active surge alert as of the last batch."""
    return ALERTS.read(store).where("is_raised").drop("is_raised", "batch")


def _compute_alert_updates(
    store: TableStore, slot_updates: DataFrame, rule: SurgeRule
) -> DataFrame:
    """Return the alerts raised, updated or retracted by ``slot_updates``.

    Each input row is a slot's new ``timely`` count, or one late request if ``timely`` is null.
    """
    slot_totals = _compute_slot_totals(store, slot_updates, rule)
    # A span covers a window and the preceding window.
    span = F.window(
        F.timestamp_micros("slot"),
        format_interval(2 * rule.window),
        format_interval(rule.slide),
    )
    window_start = F.unix_micros("span.start") + rule.window // MICROSECOND
    windowed = slot_totals.withColumn("span", span).withColumn(
        "window_start", window_start
    )

    def sum_current_and_previous(column: str) -> tuple[Column, Column]:
        current = F.sum(
            F.when(F.col("slot") >= F.col("window_start"), F.col(column)).otherwise(0)
        )
        return current, F.sum(column) - current

    request_count, previous_count = sum_current_and_previous("now")
    windows = windowed.groupBy("city", "window_start").agg(
        request_count.alias("request_count"),
        previous_count.alias("previous_count"),
        rule.holds(request_count, previous_count).alias("is_raised"),
        rule.holds(*sum_current_and_previous("before")).alias("was_raised"),
        (F.sum("now") > F.sum("before")).alias("has_moved"),
    )
    updates = windows.where("has_moved AND (is_raised OR was_raised)")
    updates = updates.withColumn("window_start", from_micros(F.col("window_start")))
    return updates.drop("was_raised", "has_moved")


def _compute_slot_totals(
    store: TableStore, slot_updates: DataFrame, rule: SurgeRule
) -> DataFrame:
    """Return request counts ``before`` and ``now`` for slots sharing a span with an updated one."""
    dfs = [slot_updates.withColumn("is_old", F.lit(False))]
    update_count, min_slot, max_slot = slot_updates.agg(
        F.count("*"), F.min("slot"), F.max("slot")
    ).first()
    if update_count and store.has(SLOT_COUNTS.name):
        margin_us = (2 * rule.window - rule.slide) // MICROSECOND
        late = store.read(LATE_REQUESTS).select("city", "slot")
        stored = union_all([store.read(SLOT_COUNTS.name), late]).withColumn(
            "is_old", F.lit(True)
        )
        candidates = stored.where(
            F.col("slot").between(min_slot - margin_us, max_slot + margin_us)
        )
        affected_cities = broadcast_if_small(
            slot_updates.select("city").distinct(), update_count
        )
        dfs.append(lookup(candidates, affected_cities, "city", "left_semi"))

    def count_requests(condition: Column) -> Column:
        on_time_count = F.coalesce(F.max(F.when(condition, F.col("timely"))), F.lit(0))
        return on_time_count + F.count_if(condition & F.col("timely").isNull())

    totals = count_requests(F.col("is_old")).alias("before"), count_requests(
        F.lit(True)
    ).alias("now")
    return union_all(dfs).groupBy("city", "slot").agg(*totals)
