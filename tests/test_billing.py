"""Tests for the `nightly_bill` SQL table function."""

from decimal import Decimal

from stayledger.analytics import billing, catalog
from stayledger.sources.inputs import read_export
from tests.rows import day, stay, sorted_tuples


def test_nightly_bill_sql_function_handles_rounding_and_edge_cases(spark, make_db):
    cases = {1: (3, "100.00"), 2: (2, "-0.03"), 3: (0, "5.00"), 4: (1, None)}
    bookings = [
        stay(booking_id, 1, 1, end=nights, total_price=price and Decimal(price))
        for booking_id, (nights, price) in cases.items()
    ]
    catalog.register_functions(make_db(bookings=bookings))
    line_items = spark.sql(
        "SELECT booking_id, night, string(amount)"
        " FROM bookings, LATERAL nightly_bill(check_in, check_out, total_price)"
    )
    assert sorted_tuples(line_items) == [
        *[(1, day(0), "33.33"), (1, day(1), "33.33"), (1, day(2), "33.34")],
        *[
            (2, day(0), "-0.01"),
            (2, day(1), "-0.02"),
            (3, None, "5.00"),
            (4, day(0), None),
        ],
    ]
    assert sorted_tuples(spark.sql("FROM nightly_bill(NULL, NULL, 7)")) == [
        (1, None, 7)
    ]


def test_line_items_sum_to_total_price_without_shuffle_or_python_udf(
    spark, medium_dir, capsys
):
    db = read_export(spark, medium_dir)
    bills = billing.get_nightly_bills(db)
    totals = bills.groupBy("booking_id").sum("amount")
    assert sorted_tuples(totals) == sorted_tuples(
        db.bookings, "booking_id", "total_price"
    )
    bills.explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Exchange", "Join", "Python"))
