"""Tests for scripts of atomic statements. All test data is synthetic."""

import json
from decimal import Decimal

import pytest
from pyspark.errors import ParseException, PySparkException

from stayledger import cli
from stayledger.operators.statements import Statement, execute
from stayledger.plans import intake, operations
from stayledger.schema import BOOKINGS, REVIEWS, USERS
from stayledger.scripts import Script
from stayledger.sources.database_folder import (
    DatabaseFolder,
    open_database,
    read_database,
)
from tests.rows import home, request, review, stay, sorted_tuples, user

INITIAL_TABLES = {
    "users": [
        user(1),
        user(2, email="u1@example.com "),
        user(3, email="u3@example.com  "),
    ],
    "rental_properties": [home(1, 1, 80), home(2, 1, 0), home(4, 1, 60)],
    "bookings": [
        stay(5, 1, 2, status="cancelled", total_price=Decimal(10)),
        stay(6, 1, 2, status="Cancelled", total_price=Decimal(20)),
        stay(7, 1, 2),
    ],
    "reviews": [review(8, 5, 5), review(9, 6, 4), review(10, None, None)],
}
PRICE_INCREASE = Statement(
    "update", "rental_properties", "true", {"price_per_night": "price_per_night + 1"}
)


@pytest.fixture
def folder(spark, make_input, database_dir):
    return open_database(spark, make_input(**INITIAL_TABLES), database_dir)


def prices(spark, database_dir):
    properties = read_database(spark, database_dir).properties
    return [
        price
        for _, price in sorted_tuples(properties, "property_id", "price_per_night")
    ]


def test_example_script_produces_expected_log_and_quarantine(folder):
    script = Script(folder, operations.EXAMPLE_SCRIPT)
    log = script.run()
    assert log.count() == 28
    assert sorted_tuples(log.where("matched > 0")) == [
        (1, "rental_properties", "applied", 2, 3, 4, 240),
        (2, "reviews", "rating_out_of_range", 2, 3, 10, None),
        (3, "users", "duplicate_key", 2, 3, 3, None),
        (4, "bookings", "still_referenced", 1, 3, 7, 30),
        (5, "reviews", "applied", 1, 2, 10, None),
        (6, "bookings", "applied", 1, 2, 7, 20),
        (7, "bookings", "applied", 2, 0, 0, None),
        (7, "reviews", "applied", 2, 0, 0, None),
    ]
    assert ("u3@example.com  ",) in sorted_tuples(folder.load().users, "email")
    quarantined = [
        sorted_tuples(script.quarantine(spec.name), spec.key, "step", "reason")
        for spec in (REVIEWS, USERS, BOOKINGS)
    ]
    assert quarantined == [
        [(8, 2, "rating_out_of_range")],
        [(2, 3, "duplicate_key")],
        [(5, 4, "still_referenced")],
    ]


@pytest.mark.parametrize(
    "statement, outcome",
    [
        (("update", "bookings", "true", {"check_in": "'2026'"}), "invalid_value"),
        (
            ("update", "reviews", "true", {"comment": "string(1 / (rating - 4))"}),
            "invalid_value",
        ),
        (
            ("update", "reviews", "true", {"rating": "rating * 2147483647"}),
            "invalid_value",
        ),
        (("update", "bookings", "true", {"check_in": "date(status)"}), "invalid_value"),
        (("delete", "users", "int(email) = 1"), "invalid_value"),
        (("update", "users", "user_id = 1", {"phone": "repeat('1', 21)"}), "too_long"),
        (("update", "users", "user_id = 1", {"name": "NULL"}), "not_null"),
        (("update", "reviews", "true", {"booking_id": "7"}), "duplicate_key"),
        (("update", "bookings", "true", {"guest_id": "booking_id - 3"}), "foreign_key"),
        (("update", "users", "user_id = 1", {"user_id": "50"}), "still_referenced"),
        (("delete", "users", "true"), "still_referenced"),
        (("truncate", "guests"), "unknown_table"),
        (("delete", "reviews", "review_id IN (SELECT id FROM spam)"), "unknown_table"),
        (("delete", "reviews", "stars = 1"), "unknown_column"),
        (("update", "reviews", "true", {"stars": "1"}), "unknown_column"),
        (("update", "reviews", "true", {"rating": "stars"}), "unknown_column"),
    ],
)
def test_rejected_statement_leaves_database_unchanged(make_db, statement, outcome):
    db = make_db(**INITIAL_TABLES)
    result = execute(db, Statement(*statement))
    assert result.outcome == outcome and result.db is db


def test_update_evaluates_only_matched_rows_and_supports_subqueries(spark, make_db):
    values = {
        "price_per_night": "600 / price_per_night",
        "max_guests": "(SELECT count(*) FROM bookings)",
    }
    condition = "price_per_night > 0 AND title RLIKE '[a-z]{3}'"
    spark.range(0).createOrReplaceTempView("bookings")
    result = execute(
        make_db(**INITIAL_TABLES),
        Statement("update", "rental_properties", condition, values),
    )
    assert spark.table("bookings").columns == ["id"] and spark.catalog.dropTempView(
        "bookings"
    )
    assert sorted_tuples(result.db.properties, "property_id", *values) == [
        (1, Decimal("7.50"), 3),
        (2, 0, None),
        (4, 10, 3),
    ]


def test_script_continues_after_invalid_value(spark, folder, database_dir):
    values = {"price_per_night": "600 / price_per_night"}
    log = Script(
        folder,
        [Statement("update", "rental_properties", "true", values), PRICE_INCREASE],
    ).run()
    assert set(sorted_tuples(log, "step", "outcome")) == {
        (1, "invalid_value"),
        (2, "applied"),
    }
    assert prices(spark, database_dir) == [81, 1, 61]


def test_non_data_error_propagates_without_committing(folder):
    failing = Statement(
        "delete", "reviews", "assert_true(review_id < 0, 'unwell') IS NULL"
    )
    with pytest.raises(PySparkException, match="unwell"):
        Script(folder, [failing]).run()
    assert folder.version == 0


@pytest.mark.parametrize("commits", [1, 2, 3])
def test_interrupted_script_resumes_without_repeating_statements(
    spark, folder, database_dir, commits
):
    def interrupt(_):
        if folder.version == commits:
            raise InterruptedError

    folder.watch(interrupt)
    with pytest.raises(InterruptedError):
        Script(folder, [PRICE_INCREASE, PRICE_INCREASE]).run()
    for _ in range(2):
        log = Script(
            DatabaseFolder(spark, database_dir), [PRICE_INCREASE, PRICE_INCREASE]
        ).run()
        assert sorted_tuples(log.where("matched > 0"), "step", "price_sum") == [
            (1, 143),
            (2, 146),
        ]
    assert prices(spark, database_dir) == [82, 2, 62]


def test_named_script_is_append_only(spark, folder, database_dir):
    Script(folder, [PRICE_INCREASE], "spring").run()
    Script(folder, [PRICE_INCREASE, PRICE_INCREASE], "spring").run()
    with pytest.raises(ValueError, match="another name"):
        Script(folder, [Statement("truncate", "users")], "spring").run()
    Script(folder, [PRICE_INCREASE], "summer").run()
    assert prices(spark, database_dir) == [83, 3, 63]


def test_malformed_script_fails_before_execution(folder):
    with pytest.raises(ParseException):
        Script(
            folder, [PRICE_INCREASE, Statement("delete", "reviews", "rating >")]
        ).run()
    for fields in [("drop", "users"), ("delete", "users"), ("update", "users", "true")]:
        with pytest.raises(ValueError):
            Statement(*fields)
    with pytest.raises(ValueError, match="letters"):
        Script(folder, [PRICE_INCREASE], "../elsewhere")
    assert folder.version == 0


def test_cli_script_modifies_existing_database(spark, make_input, database_dir):
    input_dir = make_input(**INITIAL_TABLES, booking_requests=[request(1, 2, 4)])
    intake.booking_intake(spark, input_dir, database_dir)
    script = [{"action": "delete", "table": "bookings", "condition": "booking_id >= 7"}]
    options = ["--database-dir", database_dir, "--statements", json.dumps(script)]
    cli.main(["run_change_script", input_dir, *options])
    db = read_database(spark, database_dir)
    assert (sorted_tuples(db.bookings, "booking_id"), db[BOOKINGS].last_id) == (
        [(5,), (6,)],
        8,
    )
    assert sorted_tuples(db.properties, "booking_count") == [(0,), (0,), (1,)]


def test_identifiers_are_case_insensitive_and_type_mismatch_rejects_only_its_step(
    spark, folder, database_dir
):
    steps = [
        Statement(
            "update",
            "Properties",
            "properties.PROPERTY_ID = 1",
            {"PRICE_PER_NIGHT": "90"},
        ),
        Statement("update", "bookings", "true", {"check_in": "5"}),
        PRICE_INCREASE,
    ]
    outcomes = sorted_tuples(
        Script(folder, steps).run().select("step", "outcome").distinct()
    )
    assert outcomes == [(1, "applied"), (2, "invalid_value"), (3, "applied")]
    assert prices(spark, database_dir) == [91, 1, 61]
