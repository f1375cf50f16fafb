"""Per-night billing line items, exposed as a SQL table function for lateral joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayledger.database import Database

# The body is a single generator, so Spark inlines a lateral call without a join or a shuffle.
NIGHTLY_BILL = """
CREATE OR REPLACE TEMPORARY FUNCTION nightly_bill(arrival DATE, departure DATE, total DECIMAL(10,2))
RETURNS TABLE (line INT, night DATE, amount DECIMAL(10,2))
COMMENT 'Splits a price evenly over the nights of a stay. The last night takes the odd cents.'
RETURN SELECT inline(transform(
    sequence(1, greatest(datediff(departure, arrival), 1)),
    n -> named_struct(
        'line', n,
        'night', if(arrival < departure, date_add(arrival, n - 1), NULL),
        'amount', CAST(
            CASE
                WHEN n < datediff(departure, arrival)
                THEN (total * 100) div datediff(departure, arrival) * 0.01
                ELSE total - (total * 100) div n * (n - 1) * 0.01
            END AS DECIMAL(10,2)))))
"""


def register_nightly_bill(spark: SparkSession) -> None:
    """Makes ``LATERAL nightly_bill(check_in, check_out, total_price)`` callable from SQL.

    The lines add up to the price exactly, and are null if it is. A stay without a night, or
    without dates, has one line with the whole price and a null ``night``.
    """
    spark.sql(NIGHTLY_BILL)


def get_nightly_bills(db: Database) -> DataFrame:
    """Return the per-night line items for every booking."""
    spark = db.bookings.sparkSession
    register_nightly_bill(spark)
    return spark.sql(
        """
        SELECT booking_id, guest_id, property_id, bill.*
        FROM {bookings}, LATERAL nightly_bill(check_in, check_out, total_price) AS bill
        """,
        bookings=db.bookings,
    )
