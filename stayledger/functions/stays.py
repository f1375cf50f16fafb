"""Column expressions for booking and review business rules."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayledger.functions.logic import is_true
from stayledger.schema import HIGHEST_RATING, LOWEST_RATING


def nights() -> Column:
    """Return the days from check-in to check-out. May be zero or negative in stored bookings."""
    return F.datediff("check_out", "check_in")


def dates_in_order() -> Column:
    return F.col("check_in") < F.col("check_out")


def status_is(status: str) -> Column:
    """Match the free-text status to ``status``, ignoring case and outer spaces. Never null."""
    return is_true(F.col("status").rlike(rf"(?i)\A *{re.escape(status)} *\z"))


def is_active_booking() -> Column:
    """Check that a booking has at least one night and is not cancelled."""
    return dates_in_order() & ~status_is("cancelled")


def rating_in_range(rating: Column) -> Column:
    """Check that a rating is in range. A null rating yields null, so it is not a violation."""
    return rating.between(LOWEST_RATING, HIGHEST_RATING)
