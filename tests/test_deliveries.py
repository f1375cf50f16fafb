"""Tests for overlapping and late-arriving deliveries across all feeds. All data is synthetic."""

from decimal import Decimal

import pytest

from stayledger import stages
from stayledger.deliveries import apply_deliveries, read_deliveries
from stayledger.plans import operations
from stayledger.schema import BOOKINGS
from stayledger.sources.database_folder import DatabaseFolder, open_database
from tests.rows import home, request, review, stay, sorted_tuples, user, write_tables

INITIAL_TABLES = {
    "users": [user(1)],
    "rental_properties": [home(1, 1)],
    "bookings": [stay(5, 1, 1)],
    "reviews": [review(3, 5, 1)],
}
SIGNUP = {"seq": 1, "batch_id": 1, "name": "A", "email": "a", "created_at_given": False}
IMPORT = {"batch_id": 1, "property_id": 2, "guest_id": 2}
DATES = {"check_in": "2026-05-01", "check_out": "2026-05-02"}
FIRST_DELIVERY = {
    "user_signups": [SIGNUP, SIGNUP],
    "property_submissions": [
        {"seq": 1, "host_id": 2, "title": "Loft", "price_per_night": "50"}
    ],
    "booking_imports": [{"seq": 1, **IMPORT, **DATES}],
    "booking_requests": [request(2, 2, 2), request(3, 3, 2)],
    "review_submissions": [{"seq": 1, "booking_id": 6, "rating": 4}],
    "price_changes": [{"seq": 9, "property_id": 2, "new_price": Decimal(70)}],
    "review_edits": [{"seq": 9, "review_id": 4, "rating": 5}],
    "delete_requests": [{"seq": 1, "booking_id": 7, "user_id": 1}, {"seq": 2}],
}
SECOND_DELIVERY = {
    "user_signups": [SIGNUP, {**SIGNUP, "seq": 2}, {**SIGNUP, "seq": 3, "email": "b"}],
    "booking_requests": [request(1, 3, 2), *FIRST_DELIVERY["booking_requests"]],
    "price_changes": [
        {"seq": seq, "property_id": key, "new_price": Decimal(60)}
        for seq, key in [(7, 1), (8, 2)]
    ],
    "review_edits": FIRST_DELIVERY["review_edits"],
}
EXPECTED_SUMMARY = [
    ("week-1", "booking_imports", 1, 0, 1, 0, 6, 6),
    ("week-1", "booking_requests", 2, 0, 1, 1, 7, 7),
    ("week-1", "delete_requests", 2, 0, 0, 1, None, None),
    ("week-1", "price_changes", 1, 0, 1, 0, None, None),
    ("week-1", "property_submissions", 1, 0, 1, 0, 2, 2),
    ("week-1", "review_edits", 1, 0, 1, 0, None, None),
    ("week-1", "review_submissions", 1, 0, 1, 0, 4, 4),
    ("week-1", "user_signups", 2, 1, 1, 0, 2, 2),
    ("week-2", "booking_requests", 3, 2, 1, 0, 8, 8),
    ("week-2", "price_changes", 2, 0, 2, 0, None, None),
    ("week-2", "review_edits", 1, 1, 0, 0, None, None),
    ("week-2", "user_signups", 3, 1, 1, 1, 3, 3),
]


def test_ids_counters_and_quarantine_are_preserved_after_interruption(
    spark, make_input, tmp_path, database_dir
):
    input_dir = make_input(**INITIAL_TABLES)
    inbox = tmp_path / "inbox"
    write_tables(inbox / "week-1", **FIRST_DELIVERY)
    write_tables(inbox / "week-2", **SECOND_DELIVERY)
    interrupted_folder = open_database(spark, input_dir, database_dir)

    def fail_after_first_commit(_):
        if interrupted_folder.version == 1:
            raise InterruptedError

    interrupted_folder.watch(fail_after_first_commit)
    with pytest.raises(InterruptedError):
        apply_deliveries(interrupted_folder, read_deliveries(spark, str(inbox)))
    for _ in range(2):
        summary_df = operations.apply_feed_deliveries(
            spark, input_dir, database_dir, str(inbox)
        )
        assert sorted_tuples(summary_df) == EXPECTED_SUMMARY

    folder = DatabaseFolder(spark, database_dir)
    db = folder.load()
    assert folder.version == 2
    assert sorted_tuples(db.bookings, "booking_id", "guest_id") == [
        (5, 1),
        (6, 2),
        (8, 3),
    ]
    assert db[BOOKINGS].last_id == 8
    properties = sorted_tuples(
        db.properties, "property_id", "price_per_night", "booking_count"
    )
    assert properties == [(1, 60, 0), (2, 70, 3)]
    assert sorted_tuples(db.reviews, "review_id", "rating") == [(3, 1), (4, 5)]
    assert sorted_tuples(folder.quarantine("new_bookings"), "seq", "reason") == [
        (3, "user_not_found")
    ]


def test_reads_feed_directory_as_single_delivery_and_rejects_directory_without_feeds(
    spark, empty_dir, tmp_path
):
    (delivery,) = read_deliveries(spark, empty_dir)
    assert (delivery.name, len(delivery.feeds)) == (".", 8)
    with pytest.raises(ValueError, match="no delivery"):
        operations.apply_feed_deliveries(spark, empty_dir, deliveries_dir=str(tmp_path))


def test_late_rows_for_closed_batch_are_quarantined(
    spark, make_input, make_feed, database_dir
):
    folder = open_database(spark, make_input(**INITIAL_TABLES), database_dir)
    valid, invalid = (
        {"property_id": 1, "guest_id": guest_id, **DATES} for guest_id in (1, 404)
    )
    deliveries = [
        [(1, 1, valid), (3, 2, invalid)],
        [(2, 1, invalid), (4, 2, valid), (5, 1, valid), (6, 3, valid)],
    ]
    for delivery in deliveries:
        rows = [
            {"seq": seq, "batch_id": batch_id, **values}
            for seq, batch_id, values in delivery
        ]
        stages.IMPORTED_BOOKINGS.apply(folder, make_feed("booking_imports", rows))
    assert dict(sorted_tuples(stages.IMPORTED_BOOKINGS.outcomes(folder, []))) == {
        **{1: "accepted", 3: "foreign_key", 6: "accepted"},
        **dict.fromkeys((2, 4, 5), "statement_closed"),
    }


def test_delete_writes_only_affected_tables(spark, make_input, database_dir):
    requests = [{"seq": 1, "review_id": 3}, {"seq": 2, "user_id": 1, "booking_id": 404}]
    input_dir = make_input(**INITIAL_TABLES, delete_requests=requests)
    folder = open_database(spark, input_dir, database_dir)
    stages.DELETES.run(folder, input_dir)
    assert [name for name in INITIAL_TABLES if folder.has(name)] == ["reviews"]
