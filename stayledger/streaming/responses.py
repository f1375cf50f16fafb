"""Stream-stream interval join that counts requests shortly before and after each price change.

Joining changes to requests would be quadratic for a busy property. Since only counts are needed,
each batch scans every property's timeline and takes differences of running totals instead.

The active state is a table of the messages since an event-time horizon. Older messages are
archived, and are only read back for the time range around a late message.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stayledger.database import broadcast_if_small
from stayledger.functions.times import MICROSECOND, from_micros, to_micros
from stayledger.operators.joins import lookup, union_all
from stayledger.operators.ordering import OrderedGroups, running_sum
from stayledger.schema import MONEY, PROPERTIES, SEQ
from stayledger.sources.database_folder import DatabaseFolder
from stayledger.sources.scratch import truncate_lineage
from stayledger.sources.store import Append, Replace, TableStore
from stayledger.streaming.tables import KeyedTable, commit_each_batch

# Each batch appends count deltas for the price changes it affects.
RESPONSES = KeyedTable(
    "price_responses", (SEQ, "property_id", "changed_at", "price_per_night")
)
RECENT = "price_responses/recent"
EXPIRED = "price_responses/expired"
LATE = "price_responses/late"
HORIZON = "price_responses/horizon"

_MESSAGE = ["is_request", SEQ]
_MIN_HORIZON = -(2**63)


def match_price_changes(
    changes: DataFrame,
    requests: DataFrame,
    folder: DatabaseFolder,
    reach: timedelta = timedelta(hours=24),
    lateness: timedelta = timedelta(days=1),
) -> DataStreamWriter:
    """Maintain :data:`RESPONSES`, the request counts within ``reach`` of each valid price change.

    A change is valid if it has a timestamp, a known property and a price that fits the money type.
    A request with the same timestamp as a change counts as after it. ``lateness`` only controls
    how long messages stay in the active state and does not affect the counts.
    """
    event_time = F.col("at")
    reach_us = reach // MICROSECOND
    lateness_us = lateness // MICROSECOND
    priced = changes.withColumn("price_per_night", F.col("new_price").try_cast(MONEY))
    combined = union_all([priced.dropna(subset="price_per_night"), requests])
    messages = combined.dropna(subset=["sent_at", "property_id"]).select(
        F.col("price_per_night").isNull().alias("is_request"),
        *(SEQ, "property_id", "price_per_night"),
        to_micros(F.col("sent_at")).alias("at"),
    )

    def build_writes(batch: DataFrame, _: int) -> dict[str, object]:
        incoming = truncate_lineage(batch.distinct())
        # Use the median so that a few senders with skewed clocks cannot advance the horizon.
        stats = (
            F.count("*"),
            F.min(event_time),
            F.max(event_time),
            F.percentile_approx(event_time, 0.5, 100),
        )
        batch_size, min_time, max_time, median_time = incoming.agg(*stats).first()
        horizon = folder.note(HORIZON, _MIN_HORIZON)
        next_horizon = (
            max(horizon, median_time - lateness_us - reach_us)
            if batch_size
            else horizon
        )

        recent = folder.read_existing(RECENT) or [incoming.limit(0)]
        stored = union_all(recent)
        if batch_size and min_time - reach_us < horizon:
            archived = union_all(folder.read_existing(EXPIRED, LATE))
            stored = stored.unionByName(
                archived.where(
                    event_time.between(min_time - reach_us, max_time + reach_us)
                )
            )
        existing = truncate_lineage(
            _filter_within_span(stored, incoming, batch_size, reach_us)
        )
        valid = _drop_unknown_property_changes(folder, incoming, batch_size)
        new = truncate_lineage(valid.join(existing, _MESSAGE, "left_anti"))

        active = union_all([*recent, new.where(event_time >= horizon)])
        return {
            **RESPONSES.merge(folder, _compute_count_deltas(existing, new, reach_us)),
            RECENT: Replace(active.where(event_time >= next_horizon)),
            EXPIRED: Append(active.where(event_time < next_horizon)),
            LATE: Append(new.where(event_time < horizon)),
            HORIZON: next_horizon,
        }

    return commit_each_batch(messages, folder, RESPONSES.name, build_writes)


def read_current_responses(store: TableStore) -> DataFrame:
    """Return each valid change with its current ``requests_before`` and ``requests_after``."""
    return RESPONSES.read(store)


def _drop_unknown_property_changes(
    folder: DatabaseFolder, messages: DataFrame, batch_size: int
) -> DataFrame:
    """Drop changes for unknown properties. Keep requests, as the property may be added later."""
    changes = messages.where("NOT is_request")
    lookup_keys = changes.select(PROPERTIES.key)
    known_ids = folder.load(batch_size=batch_size).values_for(
        PROPERTIES, PROPERTIES.key, lookup_keys
    )
    valid_changes = changes.join(known_ids, PROPERTIES.key, "left_semi")
    return messages.where("is_request").unionByName(valid_changes)


def _filter_within_span(
    stored: DataFrame, incoming: DataFrame, batch_size: int, reach_us: int
) -> DataFrame:
    """Return stored messages within ``reach_us`` of an incoming message for the same property.

    Matching is by time bucket, so some messages outside that range may also be returned.
    """
    bucket = F.call_function(
        "div", F.col("at") - F.pmod("at", F.lit(reach_us)), F.lit(reach_us)
    )
    nearby_buckets = F.explode(F.sequence(bucket - 1, bucket + 1)).alias("period")
    join_keys = broadcast_if_small(
        incoming.select("property_id", nearby_buckets).distinct(), 3 * batch_size
    )
    candidates = lookup(
        stored.withColumn("period", bucket), join_keys, join_keys.columns, "left_semi"
    )
    return candidates.drop("period")


def _compute_count_deltas(
    existing: DataFrame, new: DataFrame, reach_us: int
) -> DataFrame:
    """Count all requests in range for new changes, and only new requests for existing changes.

    Each change samples the running request total at the start of its window, at its own timestamp
    and at the end of its window (``side`` -1, 0 and 1).
    """
    is_new = F.col("is_new")
    is_request = F.col("is_request")
    side = F.col("side")
    flagged = [
        existing.withColumn("is_new", F.lit(False)),
        new.withColumn("is_new", F.lit(True)),
    ]
    sides = F.when(is_request, F.lit([0])).otherwise(F.lit([-1, 0, 1]))
    events = union_all(flagged).withColumn("side", F.explode(sides))
    events = events.withColumn(
        "moment", F.col("at") + side * F.lit(reach_us).cast("long")
    )
    timelines = OrderedGroups.by(
        events, "property_id", ["moment", "is_request"]
    ).with_running(
        all_so_far=running_sum(is_request.cast("long")),
        new_so_far=running_sum((is_request & is_new).cast("long")),
    )

    running_total = F.when(is_new, F.col("all_so_far")).otherwise(F.col("new_so_far"))
    start, middle, end = (
        F.max(F.when(side == offset, running_total)) for offset in (-1, 0, 1)
    )
    samples = timelines.rows.where(~is_request).withColumn(
        "changed_at", from_micros(F.col("at"))
    )
    deltas = samples.groupBy(*RESPONSES.key, "is_new").agg(
        (middle - start).alias("requests_before"),
        (end - middle).alias("requests_after"),
    )
    return deltas.where("is_new OR requests_before + requests_after > 0").drop("is_new")
