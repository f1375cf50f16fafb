"""Interval overlap queries on stays, using a sweep line over check-in and check-out events.

A stay covers the half-open interval ``[check_in, check_out)``. Stays are never self-joined or
exploded into nights, so the cost per row is the same whether a property has ten stays or millions.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.database import broadcast_if_small
from stayledger.operators.groups import split_large_groups
from stayledger.operators.ordering import OrderedGroups, running_sum
from stayledger.schema import SEQ
from stayledger.sources.scratch import truncate_lineage

# Sort order for same-day events. Departures come first, so back-to-back stays do not overlap.
_DEPARTURE, _QUESTION, _ARRIVAL = -1, 0, 1
_EVENT_ORDER = ("day", "kind", "id")


def step_spans(
    df: DataFrame, key: str, steps: Sequence[tuple[Column, Mapping[str, Column]]]
) -> DataFrame:
    """Return the date intervals ``[start, end)`` over which running totals are constant.

    Each step pairs a date with the deltas that a row adds to the totals on that date. Deltas are
    pre-aggregated by key and date, so each window partition has at most one row per calendar day.
    """
    measure_names = list(steps[0][1])
    delta_structs = [
        F.struct(
            day.alias("start"), *[deltas[name].alias(name) for name in measure_names]
        )
        for day, deltas in steps
    ]
    daily_deltas = (
        df.select(key, F.inline(F.array(*delta_structs)))
        .groupBy(key, "start")
        .agg(*[F.sum(name).alias(name) for name in measure_names])
    )
    window = Window.partitionBy(key).orderBy("start")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = [F.sum(name).over(cumulative_window).alias(name) for name in measure_names]
    spans = daily_deltas.select(
        key, "start", F.lead("start").over(window).alias("end"), *totals
    )
    return spans.where(F.col("end").isNotNull())


def load_spans(stays: DataFrame) -> DataFrame:
    """Return each property's date intervals with ``load``, the number of concurrent stays."""
    steps = [
        (F.col("check_in"), {"load": F.lit(1)}),
        (F.col("check_out"), {"load": F.lit(-1)}),
    ]
    return step_spans(stays, "property_id", steps)


def count_overlaps(stays: DataFrame) -> DataFrame:
    """Return each stay's ``overlap_count``: how many other stays at its property overlap it.

    This is the number of other stays that check in before its check-out, minus those that check
    out on or before its check-in.
    """
    regular, skewed = split_large_groups(stays, "property_id")
    events = _boundary_events(regular, F.col("booking_id"), _ARRIVAL, _DEPARTURE)
    signed_count = F.when(F.col("is_end"), F.col("arrived")).otherwise(
        -F.col("departed")
    )
    counts = (
        _sweep(OrderedGroups("property_id", _EVENT_ORDER, events, sliced=None))
        .rows.groupBy(F.col("id").alias("booking_id"), "property_id")
        .agg((F.sum(signed_count) - 1).alias("overlap_count"))
    )
    return (
        counts if skewed is None else counts.unionByName(_overlaps_by_calendar(skewed))
    )


def count_request_conflicts(stays: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's ``conflict_count`` of overlapping stays and its ``held_nights``."""
    events = _boundary_events(
        stays, F.col("booking_id"), _ARRIVAL, _DEPARTURE
    ).unionByName(_boundary_events(requests, F.col(SEQ), _QUESTION, _QUESTION))
    kind = F.col("kind")
    day = F.unix_date("day").cast("long")
    load = F.col("arrived") - F.col("departed")
    # Cumulative occupied nights are the sum of occupied interval ends minus the sum of starts.
    opens_span = (kind == _ARRIVAL) & (load == 1)
    closes_span = (kind == _DEPARTURE) & (load == 0)
    boundary_sum = running_sum(
        F.when(opens_span, -day).when(closes_span, day).otherwise(0)
    )
    occupied_nights = F.col("edges") + F.when(load > 0, day).otherwise(0)

    event_totals = _sweep(OrderedGroups.by(events, "property_id", _EVENT_ORDER))
    request_events = event_totals.with_running(edges=boundary_sum).rows.where(
        kind == _QUESTION
    )
    is_end = F.col("is_end")
    signed_count = F.when(is_end, F.col("arrived")).otherwise(-F.col("departed"))
    return request_events.groupBy(F.col("id").alias(SEQ), "property_id").agg(
        F.min("day").alias("check_in"),
        F.max("day").alias("check_out"),
        F.sum(signed_count).alias("conflict_count"),
        F.sum(F.when(is_end, occupied_nights).otherwise(-occupied_nights)).alias(
            "held_nights"
        ),
    )


def grant_in_order(requests: DataFrame) -> DataFrame:
    """Return the ``seq`` of each request that does not overlap an earlier granted request.

    A request whose interval contains an earlier request's is always rejected: it conflicts with
    either that request or the one that blocked it. Pruning these leaves at most one candidate per
    property and date pair, regardless of request volume. The candidates are then checked in ``seq``
    order against the property's granted intervals.
    """
    deduped = requests.groupBy("property_id", "check_in", "check_out").agg(
        F.min(SEQ).alias(SEQ)
    )
    window = Window.partitionBy("property_id", "check_in").orderBy("check_out")
    candidates = (
        deduped.withColumn("_earliest", F.min(SEQ).over(window))
        .where(F.col(SEQ) == F.col("_earliest"))
        .repartition("property_id")
        .sortWithinPartitions("property_id", SEQ)
        .select("property_id", SEQ, F.unix_date("check_in"), F.unix_date("check_out"))
    )

    def grant_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_property_id, starts, ends = None, [], []
        for batch in batches:
            granted = []
            for property_id, seq, start, end in zip(
                *(col.to_pylist() for col in batch.columns)
            ):
                if property_id != current_property_id:
                    current_property_id = property_id
                    starts = []
                    ends = []
                index = bisect_right(ends, start)
                if index == len(starts) or end <= starts[index]:
                    starts.insert(index, start)
                    ends.insert(index, end)
                    granted.append(seq)
            yield pa.record_batch([pa.array(granted, pa.int64())], names=[SEQ])

    return candidates.mapInArrow(grant_requests, f"{SEQ} long")


def _boundary_events(
    df: DataFrame, row_id: Column, start_kind: int, end_kind: int
) -> DataFrame:
    def build_event(date_col: str, kind: int, is_end: bool) -> Column:
        return F.struct(
            F.col(date_col).alias("day"),
            F.lit(kind).alias("kind"),
            F.lit(is_end).alias("is_end"),
        )

    events = F.array(
        build_event("check_in", start_kind, False),
        build_event("check_out", end_kind, True),
    )
    return df.select("property_id", row_id.alias("id"), F.inline(events))


def _sweep(events: OrderedGroups) -> OrderedGroups:
    """Add the cumulative ``arrived`` and ``departed`` stay counts to each event."""
    return events.with_running(
        arrived=running_sum((F.col("kind") == _ARRIVAL).cast("long")),
        departed=running_sum((F.col("kind") == _DEPARTURE).cast("long")),
    )


def _overlaps_by_calendar(stays: DataFrame) -> DataFrame:
    """Count overlaps for skewed properties by joining cumulative daily totals to their stays.

    These properties have far fewer distinct dates than stays, so the totals are the small side.
    """
    events = _boundary_events(stays, F.col("booking_id"), _ARRIVAL, _DEPARTURE)
    daily_counts = events.groupBy("property_id", "day").agg(
        F.count_if(~F.col("is_end")).alias("arrivals"),
        F.count_if("is_end").alias("departures"),
    )
    window = Window.partitionBy("property_id").orderBy("day")
    arrived = (F.sum("arrivals").over(window) - F.col("arrivals")).alias("arrived")
    departed = F.sum("departures").over(window).alias("departed")
    daily_totals = truncate_lineage(
        daily_counts.select("property_id", "day", arrived, departed)
    )
    row_count = daily_totals.count()
    for date_col, total_col in (("check_out", "arrived"), ("check_in", "departed")):
        totals = daily_totals.select(
            "property_id", F.col("day").alias(date_col), total_col
        )
        stays = stays.join(
            broadcast_if_small(totals, row_count), ["property_id", date_col]
        )
    overlap_count = (F.col("arrived") - F.col("departed") - 1).alias("overlap_count")
    return stays.select("booking_id", "property_id", overlap_count)
