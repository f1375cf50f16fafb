"""Unit tests for insert, update and delete semantics. All rows are synthetic."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stayledger.operators.booking import add_booking
from stayledger.operators.counter import add_booking_counter, repair_booking_count
from stayledger.operators.deletes import delete_where
from stayledger.operators.inserts import insert_rows
from stayledger.operators.results import ConstraintViolation, Mode
from stayledger.operators.updates import add_column, apply_updates, update_where
from stayledger.operators.upserts import upsert_rows
from stayledger.operators.validation import current_time
from stayledger.schema import BOOKINGS, PROPERTIES, REVIEWS, USERS
from stayledger.sources.inputs import create_literal_df
from tests.rows import home, request, review, stay, sorted_tuples, user

NOW = datetime(2026, 3, 8, 2, 30)
EARLIER = datetime(2020, 1, 1)


@pytest.fixture
def db(make_db):
    return make_db(
        users=[user(1, created_at=EARLIER), user(2), user(7)],
        rental_properties=[home(1, 1), home(2, 1, "99999999.99")],
        bookings=[stay(1, 1, 2), stay(2, 1, 2)],
        reviews=[review(1, 1, 5)],
    )


def test_strict_insert_reports_first_invalid_row_and_quarantine_keeps_valid_rows(
    spark, db
):
    df = create_literal_df(
        spark,
        [
            {"name": None, "email": "a"},
            {"name": "x" * 100 + "  ", "email": "a"},
            {"name": "B", "email": "a"},
            {"name": "x" * 101, "email": None},
            {"name": "C", "email": "U1@example.com"},
            {"name": "D", "email": "u1@example.com"},
        ],
    )
    with pytest.raises(ConstraintViolation) as exc_info:
        insert_rows(db, USERS, df)
    assert (exc_info.value.reason, exc_info.value.row.seq) == ("not_null", 1)

    result = insert_rows(db, USERS, df, Mode.QUARANTINE)
    assert sorted_tuples(result.accepted, "seq", "user_id", "name") == [
        (2, 8, "x" * 100),
        (5, 9, "C"),
    ]
    assert sorted_tuples(result.rejected, "seq", "name", "reason") == [
        (1, None, "not_null"),
        (3, "B", "duplicate_key"),
        (4, "x" * 101, "too_long"),
        (6, "D", "duplicate_key"),
    ]
    assert (result.db.users.count(), result.db[USERS].last_id, db.users.count()) == (
        5,
        9,
        3,
    )


def test_default_applies_to_omitted_column_but_not_explicit_null(spark, db):
    omitted_df = create_literal_df(
        spark, [{"name": "A", "email": "a"}, {"name": "B", "email": "b"}]
    )
    (first,), (second,) = sorted_tuples(
        insert_rows(db, USERS, omitted_df).accepted, "created_at"
    )
    assert first == second and current_time(spark) - first < timedelta(minutes=5)

    explicit_null_df = create_literal_df(
        spark, [{"name": "A", "email": "a", "created_at": None}]
    )
    assert sorted_tuples(
        insert_rows(db, USERS, explicit_null_df).accepted, "created_at"
    ) == [(None,)]


def test_insert_rejects_missing_required_column(spark, db):
    with pytest.raises(ConstraintViolation, match="not_null"):
        insert_rows(db, USERS, create_literal_df(spark, [{"name": "A"}]))


def test_insert_accepts_explicit_ids_only_in_strict_mode(spark, db):
    def make_reviews(*ids):
        return create_literal_df(spark, [{"review_id": review_id} for review_id in ids])

    assert insert_rows(db, REVIEWS, make_reviews(50, -4)).db[REVIEWS].last_id == 50
    invalid_cases = {
        (1,): "duplicate_key",
        (9, 9): "duplicate_key",
        (9, None): "not_null",
    }
    for ids, reason in invalid_cases.items():
        with pytest.raises(ConstraintViolation, match=reason):
            insert_rows(db, REVIEWS, make_reviews(*ids))
    with pytest.raises(ValueError, match="strict mode"):
        insert_rows(db, REVIEWS, make_reviews(50), Mode.QUARANTINE)


def test_booking_checks_run_in_order_and_allow_duplicates(db, make_feed):
    requests = [
        request(1, 99, 99, 3, 3),
        request(2, 99, 99),
        request(3, 1, None),
        request(4, 1, 1, check_in=None),
        request(5, None, 1, check_in=None),
        request(6, 1, 1),
        request(7, 1, 1),
    ]
    result = add_booking(db, make_feed("booking_requests", requests), Mode.QUARANTINE)
    assert [
        reason for _, reason in sorted_tuples(result.rejected, "seq", "reason")
    ] == [
        "invalid_dates",
        "user_not_found",
        "property_not_found",
        "not_null",
        "user_not_found",
    ]
    assert sorted_tuples(result.accepted, "seq", "booking_id") == [(6, 3), (7, 4)]


def test_counter_ignores_existing_bookings_and_deletes_until_repaired(db, make_feed):
    def get_booking_counts(snapshot):
        return sorted_tuples(snapshot.properties, "property_id", "booking_count")

    requests = make_feed("booking_requests", [request(1, 1, 2), request(2, 1, 2)])
    db = add_booking(add_booking_counter(db), requests).db
    db = delete_where(add_booking_counter(db), BOOKINGS, F.col("booking_id") == 4).db
    assert get_booking_counts(db) == [(1, 0), (2, 2)]
    assert get_booking_counts(repair_booking_count(db)) == [(1, 2), (2, 1)]


def test_price_overflow_aborts_update_only_in_strict_mode(db):
    assignments = {"price_per_night": F.col("price_per_night") * 2}
    with pytest.raises(ConstraintViolation, match="invalid_value at property_id 2"):
        update_where(db, PROPERTIES, F.lit(True), assignments)
    result = update_where(db, PROPERTIES, F.lit(True), assignments, Mode.QUARANTINE)
    assert sorted_tuples(result.db.properties, "price_per_night") == [
        (160,),
        (Decimal("99999999.99"),),
    ]


@pytest.mark.parametrize(
    "spec, column, value, reason",
    [
        (REVIEWS, "rating", 6, "rating_out_of_range"),
        (USERS, "name", None, "not_null"),
        (USERS, "email", "u2@example.com", "duplicate_key"),
        (BOOKINGS, "guest_id", 99, "foreign_key"),
        (BOOKINGS, "check_in", "2026", "invalid_value"),
        (USERS, "user_id", 50, "still_referenced"),
        (USERS, "user_id", 2, "duplicate_key"),
    ],
)
def test_update_enforces_constraints(db, spec, column, value, reason):
    with pytest.raises(ConstraintViolation, match=reason):
        update_where(db, spec, F.col(spec.key) == 1, {column: F.lit(value)})


def test_update_reads_old_values_and_assigns_unique_value_to_one_row(db):
    assignments = {
        "email": F.lit("u2@example.com"),
        "phone": F.col("name"),
        "name": F.lit("N"),
    }
    result = update_where(db, USERS, F.col("user_id") > 1, assignments, Mode.QUARANTINE)
    assert sorted_tuples(result.accepted, "user_id", "name", "phone") == [
        (2, "N", "U2")
    ]

    result = update_where(
        db, USERS, F.lit(True), {"email": F.lit("new")}, Mode.QUARANTINE
    )
    assert sorted_tuples(result.rejected, "user_id", "reason") == [
        (2, "duplicate_key"),
        (7, "duplicate_key"),
    ]


def test_unreferenced_primary_key_can_be_updated(db):
    updated = update_where(db, USERS, F.col("user_id") == 7, {"user_id": F.lit(70)}).db[
        USERS
    ]
    assert (sorted_tuples(updated.rows, "user_id"), updated.last_id) == (
        [(1,), (2,), (70,)],
        70,
    )


def test_apply_updates_uses_latest_valid_message(spark, db):
    host_changes = [(1, 2), (1, 7), (1, 99), (1, None), (99, 2)]
    df = create_literal_df(
        spark, [{"property_id": key, "to": host} for key, host in host_changes]
    )
    result = apply_updates(db, PROPERTIES, df, {"host_id": F.col("to")})
    assert sorted_tuples(result.db.properties, "property_id", "host_id") == [
        (1, 7),
        (2, 1),
    ]
    assert sorted_tuples(result.rejected, "seq", "reason") == [
        (3, "foreign_key"),
        (4, "not_null"),
        (5, "not_found"),
    ]
    with pytest.raises(ValueError, match="unique"):
        apply_updates(db, PROPERTIES, df, {"property_id": F.col("to")})


def test_delete_rejects_referenced_rows(db):
    with pytest.raises(ConstraintViolation, match="still_referenced"):
        delete_where(db, USERS, F.lit(True))
    result = delete_where(db, USERS, F.lit(True), Mode.QUARANTINE)
    assert sorted_tuples(result.db.users, "user_id") == [(1,), (2,)]
    assert result.db[USERS].last_id == 7


def test_upsert_preserves_created_at_and_is_idempotent(spark, db):
    records = [("A", "new"), ("B", "u1@example.com"), ("C", "new")]
    df = create_literal_df(
        spark, [{"name": name, "email": email} for name, email in records]
    )
    first_run = upsert_rows(db, USERS, df, "email", ["name"], NOW).db
    assert sorted_tuples(first_run.users, "user_id", "name", "created_at") == [
        (1, "B", EARLIER),
        (2, "U2", None),
        (7, "U7", None),
        (8, "C", NOW),
    ]
    second_run = upsert_rows(first_run, USERS, df, "email", ["name"]).db
    assert (sorted_tuples(second_run.users), second_run[USERS].last_id) == (
        sorted_tuples(first_run.users),
        8,
    )


def test_upsert_never_matches_null_keys(spark, db):
    df = create_literal_df(
        spark, [{"booking_id": key, "rating": 2} for key in (None, None, 1)]
    )
    merged_df = upsert_rows(db, REVIEWS, df, "booking_id", ["rating"]).db.reviews
    assert sorted_tuples(merged_df, "review_id", "booking_id", "rating") == [
        (1, 1, 2),
        (2, None, 2),
        (3, None, 2),
    ]


def test_add_column_applies_default_to_existing_and_new_rows_and_is_idempotent(
    spark, db
):
    db = add_column(db, USERS, "language", StringType(), "en")
    db = add_column(db, USERS, "language", StringType(), "de")
    db = insert_rows(
        db, USERS, create_literal_df(spark, [{"name": "A", "email": "a"}])
    ).db
    assert sorted_tuples(db.users, "language") == [("en",)] * 4


def test_strict_insert_rejects_unknown_column(spark, make_db):
    df = create_literal_df(spark, [{"name": "A", "email": "a", "phnoe": "1"}])
    with pytest.raises(ValueError, match="phnoe"):
        insert_rows(make_db(), USERS, df)
