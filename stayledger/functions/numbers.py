"""Exact sums, means and counters with SQL null semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayledger.schema import MONEY_TOTAL


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient, or null if ``denominator`` is zero.

    Means are computed this way because Spark's ``avg`` of decimals keeps only four extra digits,
    and because sums and counts can be rolled up across groups while means cannot.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def round_mean(total: Column, count: Column) -> Column:
    """Return the mean of integers as ``decimal(3,2)``, rounded half away from zero.

    Integer division avoids the double rounding of a decimal or floating-point quotient.
    The result is null if ``count`` is zero or the mean overflows.
    """
    doubled_hundredths = F.abs(total).cast("decimal(30,0)") * 200
    hundredths = F.call_function(
        "div", doubled_hundredths + count, F.when(count > 0, count * 2)
    )
    signed = F.when(total < 0, -hundredths).otherwise(hundredths)
    return (signed.cast("decimal(20,0)") / 100).try_cast("decimal(3,2)")


def increment(counter: Column, delta: Column) -> Column:
    """Increment a counter. A null ``delta`` counts as 0, and a null counter stays null."""
    return counter + F.coalesce(delta, F.lit(0))
