"""Boundary tests with hand-computed expected results rather than a reference implementation."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from stayledger.jobs import JOBS
from tests.rows import day, home, minute, request, stay, sorted_tuples, user

# Day 0 is June 1. Property 1 is booked on nights 0 to 5, 8, and 28 to 31.
CALENDAR = [
    stay(1, 1, 1, 0, 4),
    stay(2, 1, 1, 1, 2),
    stay(3, 1, 1, 1, 2, status="cancelled?"),
    stay(4, 1, 1, 4, 6),
    stay(5, 1, 1, 8, 9),
    stay(6, 1, 1, 28, 32),
    stay(7, 1, 1, 0, 30, status=" CANCELLED "),
    stay(8, 1, 1, 3, 3),
    stay(9, 1, 1, 9, 2),
    stay(10, 2, 1, 0, 4),
]


@pytest.fixture
def run(spark, make_input):
    def run_job(name, *columns, **tables):
        default_tables = {"users": [user(1)], "rental_properties": [home(1, 1, 80)]}
        return sorted_tuples(
            JOBS[name](spark, make_input(**{**default_tables, **tables})), *columns
        )

    return run_job


def make_sequenced_messages(defaults, *overrides):
    return [
        {**defaults, "seq": seq, **override}
        for seq, override in enumerate(overrides, 1)
    ]


def price_changes(*changes):
    """Build price change messages for property 1 from (`sent_at` minute offset, price) pairs."""
    rows = [
        {"sent_at": offset and minute(offset), "new_price": Decimal(price)}
        for offset, price in changes
    ]
    return make_sequenced_messages({"property_id": 1}, *rows)


def test_property_intake(run):
    messages = make_sequenced_messages(
        {"host_id": 1, "title": "T", "price_per_night": "1"},
        {"price_per_night": " -1.005 ", "max_guests": "+2.5", "city": "é" * 100 + "  "},
        {"price_per_night": "99999999.995", "title": None},
        {"price_per_night": "99999999.994", "max_guests": "2147483647.4"},
        {"max_guests": "2147483647.5"},
        {"price_per_night": "1."},
        {"city": " " + "x" * 100, "host_id": None},
        {"host_id": 9, "title": None},
        {"host_id": 9},
    )
    columns = ("seq", "outcome", "property_id", "price_per_night", "max_guests", "city")
    nulls = (None,) * 4
    assert run(
        "property_intake", *columns, property_submissions=messages + messages[:1]
    ) == [
        (1, "accepted", 2, Decimal("-1.01"), 3, "é" * 100),
        (2, "invalid_value", *nulls),
        (3, "accepted", 3, Decimal("99999999.99"), 2147483647, None),
        (4, "invalid_value", *nulls),
        (5, "invalid_value", *nulls),
        (6, "too_long", *nulls),
        (7, "not_null", *nulls),
        (8, "foreign_key", *nulls),
    ]


def test_booking_import(run):
    messages = make_sequenced_messages(
        {
            "property_id": 1,
            "guest_id": 1,
            "check_in": "2024-03-01",
            "check_out": " 2024-02-29 ",
        },
        {"batch_id": 1, "proposed_id": 99, "total_price": "0.125"},
        {"batch_id": 2},
        {"batch_id": 2, "check_in": "2023-02-29", "guest_id": None},
        {"batch_id": 3, "check_in": "2024-3-1"},
        {"batch_id": 3, "status": "x" * 51, "check_in": None},
        {"batch_id": 3, "check_in": None, "guest_id": 9},
        {"batch_id": 4, "guest_id": 9},
        {"batch_id": 1, "status": "x" * 50 + " "},
    )
    columns = ("seq", "outcome", "booking_id", "check_out", "total_price", "status")
    failures = [
        "rolled_back",
        *["invalid_value"] * 2,
        "too_long",
        "not_null",
        "foreign_key",
    ]
    assert run(
        "booking_import", *columns, booking_imports=messages, bookings=[stay(7, 1, 1)]
    ) == [
        (1, "accepted", 8, date(2024, 2, 29), Decimal("0.13"), None),
        *[
            (seq, outcome, None, None, None, None)
            for seq, outcome in enumerate(failures, 2)
        ],
        (8, "accepted", 9, date(2024, 2, 29), None, "x" * 50),
    ]


def test_not_null_violations(run):
    assert run(
        "not_null_violations",
        user_signups=make_sequenced_messages({}, {}, {"name": "", "email": " "}) * 2,
        property_submissions=make_sequenced_messages(
            {}, {"host_id": -1, "price_per_night": "four"}
        ),
        booking_imports=make_sequenced_messages(
            {}, {"property_id": 0, "guest_id": 0, "check_in": ""}
        ),
    ) == [
        ("booking_imports", 1, "check_out"),
        ("property_submissions", 1, "title"),
        ("user_signups", 1, "email"),
        ("user_signups", 1, "name"),
    ]


def test_type_bound_violations(run):
    phones = ["😀" * 20, "1" * 20 + "   ", "1" * 20 + "\t ", "  " + "1" * 20]
    assert run(
        "type_bound_violations",
        user_signups=make_sequenced_messages(
            {}, *({"phone": phone} for phone in phones)
        )
        * 2,
        price_changes=price_changes((1, "99999999.994"), (1, "-99999999.995")),
    ) == [
        ("price_changes", 2, "new_price", "invalid_value", None),
        ("user_signups", 3, "phone", "too_long", 21),
        ("user_signups", 4, "phone", "too_long", 22),
    ]


@pytest.mark.parametrize("large", [False, True])
def test_double_bookings(request, run, large):
    if large:
        request.getfixturevalue("as_if_large")
    assert run("double_bookings", bookings=CALENDAR) == [
        (1, 1, 2),
        (2, 1, 2),
        (3, 1, 2),
    ]


def test_monthly_occupancy(run):
    assert run("monthly_occupancy", bookings=CALENDAR) == [
        (1, day(0), 11, 9, 3, 9 / 30),
        (1, day(30), 2, 2, 1, 2 / 31),
        (2, day(0), 4, 4, 1, 4 / 30),
    ]


def test_vacancy_gaps(run):
    gaps = [(1, day(6), day(8), 2), (1, day(9), day(28), 19)]
    assert run("vacancy_gaps", bookings=CALENDAR) == gaps


def test_request_conflicts(run):
    intervals = [(6, 8), (1, 2), (3, 9), (-5, 40), (2, 2)]
    requests = [
        request(seq, 1, 1, *interval) for seq, interval in enumerate(intervals)
    ] + [request(9, 7, 1)]
    assert run(
        "request_conflicts", bookings=CALENDAR, booking_requests=requests * 2
    ) == [
        (0, 1, 0, 2),
        (1, 1, 3, 0),
        (2, 1, 3, 2),
        (3, 1, 6, 34),
    ]


def test_nightly_city_revenue(run):
    bookings = [
        stay(1, 1, 1, 0, 3, total_price=Decimal(100), status="cancelled"),
        stay(2, 1, 1, 1, 3, total_price=Decimal("-0.05")),
        stay(3, 1, 1, 2, 4),
        stay(4, 1, 1, 2, 2, total_price=Decimal(7)),
        stay(5, 9, 1, 0, 1, total_price=Decimal(7)),
    ]
    assert run("nightly_city_revenue", bookings=bookings) == [
        (None, day(0), 1, Decimal("33.33")),
        (None, day(1), 2, Decimal("33.31")),
        (None, day(2), 3, Decimal("33.31")),
        (None, day(3), 1, None),
    ]


CHANGES = price_changes(
    (5, "80.004"),
    (20, "70"),
    (20, "89.995"),
    (30, "90"),
    (10, "60"),
    (None, "1"),
    (40, 10**8),
)


def test_price_history(run):
    assert run("price_history", price_changes=CHANGES * 2) == [
        (1, 1, 80, None, minute(10)),
        (1, 2, 60, minute(10), minute(20)),
        (1, 3, 90, minute(20), None),
    ]


def test_quote_requests(run):
    requests = [request(seq, 1, 1, 0, 3) for seq in (9, 10, 20, 50)] + [
        request(60, 1, 1, sent_at=None)
    ]
    assert run("quote_requests", price_changes=CHANGES, booking_requests=requests) == [
        (9, 1, 3, 80, 240),
        (10, 1, 3, 60, 180),
        (20, 1, 3, 90, 270),
        (50, 1, 3, 90, 270),
        (60, 1, 1, 80, 80),
    ]


def test_city_price_outliers(run):
    # The quartiles are the 3rd, 5th and 7th of nine prices, so the IQR fences are 70 and 150.
    prices = ["69.99", "70", "100", "101", "110", "111", "120", "150", "150.01"]
    properties = [home(key, 1, price) for key, price in enumerate(prices)] + [
        home(9, 1, 999, city="")
    ]
    assert run("city_price_outliers", rental_properties=properties) == [
        (0, None, Decimal("69.99"), 100, 110, 120, "low"),
        (8, None, Decimal("150.01"), 100, 110, 120, "high"),
    ]


def test_feed_health(run):
    timestamps = [
        minute(100),
        minute(40),
        None,
        minute(40) - timedelta(seconds=1),
        minute(200),
    ]
    messages = make_sequenced_messages(
        {}, *({"sent_at": sent_at} for sent_at in timestamps)
    )
    assert run(
        "feed_health",
        booking_requests=messages[::-1] + messages[3:4],
        price_changes=messages[2:3],
    ) == [
        ("booking_requests", 6, 5, 1, 1, 3601),
        ("price_changes", 1, 1, 1, 0, None),
        ("review_submissions", 0, 0, 0, 0, None),
    ]
