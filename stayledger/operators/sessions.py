"""Sessionization of booking requests by guest."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.logic import is_true
from stayledger.operators.ordering import OrderedGroups, lag, running_max
from stayledger.schema import SEQ


def request_dedup_key() -> Column:
    """Return the deduplication key for requests. The struct makes comparisons null-safe."""
    return F.struct("property_id", "check_in", "check_out").alias("stay")


def chain_spans(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Add ``session``, the session start time. Inactivity longer than ``gap`` starts a new session.

    Each span belongs to a ``guest_id`` and runs from ``started_at`` to ``ended_at``. It is either a
    request (with a ``seq``) or an existing session (without one). Spark's ``session_window`` is
    avoided because it sends all of a guest's rows to one task.
    """
    start = F.col("started_at")
    continues_session = is_true(start <= F.col("reached_before") + F.lit(gap))
    return (
        OrderedGroups.by(spans, "guest_id", ["started_at", SEQ])
        .with_running(reached=running_max(F.col("ended_at")))
        .with_running(reached_before=lag(F.col("reached")))
        .with_running(session=running_max(F.when(~continues_session, start)))
        .rows.drop("reached", "reached_before")
    )
