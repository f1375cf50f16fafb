"""End-to-end walkthrough of a small database, checked against hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stayledger.analytics import catalog, lookups, reports
from stayledger.operators.booking import add_booking
from stayledger.operators.counter import add_booking_counter
from stayledger.operators.deletes import delete_where, truncate_cascade
from stayledger.operators.inserts import insert_rows
from stayledger.operators.loading import reload
from stayledger.operators.results import ConstraintViolation
from stayledger.operators.updates import update_where
from stayledger.schema import BOOKINGS, PROPERTIES, REVIEWS, TABLES, USERS
from stayledger.sources.database_folder import open_database
from stayledger.sources.inputs import create_literal_df
from tests.rows import sorted_tuples

NOW = datetime(2026, 5, 1, 12)

# Synthetic users and properties.
SEED = {
    USERS: [
        {"name": f"U{n}", "email": f"u{n}@example.com", "phone": f"{n}00"}
        for n in (1, 2, 3)
    ],
    PROPERTIES: [
        {"host_id": 1, "title": "Flat", "city": "Berlin", "price_per_night": 80},
        {"host_id": 1, "title": "Studio", "city": "Berlin", "price_per_night": 60},
        {"host_id": 2, "title": "House", "city": "Munich", "price_per_night": 150},
    ],
    BOOKINGS: [
        dict(
            zip(
                ("property_id", "guest_id", "check_in", "check_out", "total_price"),
                values,
            )
        )
        for values in [
            (1, 2, "2026-06-01", "2026-06-05", 320),
            (2, 3, "2026-06-10", "2026-06-12", 120),
            (3, 1, "2026-07-01", "2026-07-07", 900),
        ]
    ],
    REVIEWS: [
        {"booking_id": 1, "rating": 5, "comment": "great"},
        {"booking_id": 2, "rating": 4, "comment": "good"},
    ],
}


@pytest.fixture(scope="module")
def states(spark, empty_dir):
    """Return database snapshots after seeding, editing and booking. Earlier ones stay readable."""
    folder = open_database(spark, empty_dir)
    snapshots = []

    def save_snapshot(db):
        folder.save(db)
        snapshots.append(folder.load())
        return snapshots[-1]

    db = folder.load()
    for spec, rows in SEED.items():
        db = insert_rows(db, spec, create_literal_df(spark, rows), now=NOW).db
    db = save_snapshot(db)

    db = insert_rows(
        db, USERS, create_literal_df(spark, [{"name": "U4", "email": "u4"}]), now=NOW
    ).db
    db = update_where(
        db, PROPERTIES, F.col("property_id") == 1, {"price_per_night": F.lit(90)}
    ).db
    db = save_snapshot(delete_where(db, REVIEWS, F.col("review_id") == 2).db)

    booking_request = {
        "guest_id": 1,
        "property_id": 1,
        "check_in": "2025-06-01",
        "check_out": "2025-06-10",
    }
    save_snapshot(
        add_booking(
            add_booking_counter(db), create_literal_df(spark, [booking_request])
        ).db
    )
    return dict(zip(("seeded", "edited", "booked"), snapshots))


def test_reports_on_seed_data(states):
    db = states["seeded"]
    assert reports.cities_by_property_count(db).collect() == [
        ("Berlin", 2),
        ("Munich", 1),
    ]
    assert sorted_tuples(reports.city_avg_price(db)) == [
        ("Berlin", 70),
        ("Munich", 150),
    ]
    assert sorted_tuples(reports.total_revenue(db)) == [(1340,)]
    assert sorted_tuples(reports.multi_property_cities(db)) == [("Berlin", 2)]
    assert sorted_tuples(reports.guest_bookings(db), "booking_id", "name") == [
        (1, "U2"),
        (2, "U3"),
        (3, "U1"),
    ]
    owners = sorted_tuples(reports.property_owners(db))
    assert owners == [("Flat", "U1"), ("House", "U2"), ("Studio", "U1")]
    assert sorted_tuples(reports.booking_reviews(db)) == [
        (1, 5, "great"),
        (2, 4, "good"),
        (3, None, None),
    ]
    assert sorted_tuples(reports.property_revenue(db)) == [
        ("Flat", 320),
        ("House", 900),
        ("Studio", 120),
    ]
    assert sorted_tuples(reports.property_ratings(db)) == [("Flat", 5), ("Studio", 4)]


def test_edits_change_prices_and_ratings_but_not_revenue(states):
    db = states["edited"]
    assert sorted_tuples(db.users)[-1] == (4, "U4", "u4", None, NOW)
    assert sorted_tuples(reports.city_avg_price(db)) == [
        ("Berlin", 75),
        ("Munich", 150),
    ]
    assert sorted_tuples(reports.property_hosts(db))[0] == (
        1,
        "Flat",
        "Berlin",
        90,
        "U1",
    )
    assert sorted_tuples(reports.property_ratings(db)) == [("Flat", 5)]
    assert sorted_tuples(reports.total_revenue(db)) == [(1340,)]
    activity = lookups.is_user_active(db, db.users.select("user_id"))
    assert sorted_tuples(activity) == [(1, True), (2, True), (3, True), (4, False)]


def test_new_booking_has_null_price_and_counter_is_not_backfilled(states):
    db = states["booked"]
    booking = (4, 1, 1, date(2025, 6, 1), date(2025, 6, 10), None, None)
    assert sorted_tuples(reports.latest_booking(db)) == [booking]
    assert sorted_tuples(db.properties, "property_id", "booking_count") == [
        (1, 1),
        (2, 0),
        (3, 0),
    ]


def test_registered_tables_views_and_functions_are_queryable_and_replaceable(
    spark, states
):
    def fetch_one(query):
        return tuple(spark.sql(query).first())

    for state, second_rating in (("seeded", Decimal("4.00")), ("booked", None)):
        catalog.register_views(states[state])
        catalog.register_functions(states[state])
        ratings = fetch_one(
            "SELECT get_avg_rating(1), get_avg_rating(2), get_avg_rating(NULL)"
        )
        assert ratings == (Decimal("5.00"), second_rating, None)
    activity = fetch_one(
        "SELECT is_user_active(1), is_user_active(4), is_user_active(NULL)"
    )
    assert activity == (True, False, False)
    assert fetch_one("SELECT count(*) FROM users WHERE is_user_active(user_id)") == (3,)
    income = fetch_one(
        "SELECT sum(total_income) FROM property_revenue JOIN properties USING (title)"
    )
    assert income == (1340,)


def test_rating_range_is_checked_before_uniqueness(spark, states):
    for rating, reason in ((10, "rating_out_of_range"), (3, "duplicate_key")):
        rows = create_literal_df(spark, [{"booking_id": 1, "rating": rating}])
        with pytest.raises(ConstraintViolation, match=reason):
            insert_rows(states["booked"], REVIEWS, rows)


def test_deleted_id_is_not_reused(spark, states):
    result = insert_rows(
        states["edited"], REVIEWS, create_literal_df(spark, [{"booking_id": 2}])
    )
    assert sorted_tuples(result.db.reviews, "review_id") == [(1,), (3,)]


def test_truncating_bookings_cascades_to_reviews(states):
    db = truncate_cascade(states["booked"], BOOKINGS)
    assert [db[spec].rows.count() for spec in TABLES] == [4, 3, 0, 0]
    assert [db[spec].last_id for spec in TABLES] == [4, 3, 0, 0]
    assert sorted_tuples(reports.total_revenue(db)) == [(None,)]


def test_reload_recomputes_existing_booking_counter(states):
    db = reload(states["booked"], states["seeded"]).db
    assert sorted_tuples(db.properties, "property_id", "booking_count") == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]
    assert sorted_tuples(db.bookings) == sorted_tuples(states["seeded"].bookings)
