"""Reusing a database folder across runs causes no data loss or stale results."""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stayledger.jobs import JOBS
from stayledger.schema import REVIEWS
from stayledger.sources.database_folder import DatabaseFolder, read_database
from tests.rows import (
    arrow_table,
    home,
    minute,
    request,
    review,
    stay,
    sorted_tuples,
    user,
)

INITIAL_TABLES = {
    "users": [user(1)],
    "rental_properties": [home(50, 1)],
    "bookings": [stay(5, 50, 1), stay(6, 50, 1)],
    "reviews": [review(3, 5, 1)],
}


@pytest.fixture
def add_file(tmp_path):
    """Seed the input folder and return a function that adds a Parquet file to a table or feed."""

    def write_file(name, *rows):
        folder = tmp_path / "input" / f"{name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(name, rows), folder / f"{len(list(folder.iterdir()))}.parquet"
        )

    for name, rows in INITIAL_TABLES.items():
        write_file(name, *rows)
    return write_file


@pytest.fixture
def run(spark, tmp_path, database_dir):
    def run_job(name, *columns, **options):
        return sorted_tuples(
            JOBS[name](spark, str(tmp_path / "input"), database_dir, **options),
            *columns,
        )

    return run_job


@pytest.mark.parametrize("files", [1, 3, 4])
def test_files_added_between_runs_are_counted_once(add_file, run, files):
    for key in range(1, files):
        add_file("bookings", stay(10 + key, 50, 1))
    assert run("stream_booking_count") == [(50, files + 1)]
    add_file("bookings", stay(20, 50, 1))
    add_file("bookings", stay(21, 50, 1))
    assert (
        run("stream_booking_count") == run("stream_booking_count") == [(50, files + 3)]
    )


@pytest.mark.parametrize("files", [1, 4])
def test_files_added_to_ordered_feed_are_ingested_once(add_file, run, files):
    for seq in range(files):
        add_file("booking_requests", request(seq, 1, 50))
    assert len(run("stream_booking_intake", batches=2)) == files
    add_file("booking_requests", request(files, 1, 50), request(0, 1, 50))
    for _ in range(2):
        bookings = run(
            "stream_booking_intake", "seq", "booking_id", "booking_count", batches=1
        )
        assert bookings == [(seq, seq + 7, seq + 1) for seq in range(files + 1)]


def test_replaying_modified_file_raises_error(spark, make_input, database_dir):
    input_dir = make_input(**INITIAL_TABLES)
    for _ in range(2):
        assert sorted_tuples(
            JOBS["stream_booking_count"](spark, input_dir, database_dir)
        ) == [(50, 2)]
    modified_table = arrow_table("bookings", [stay(key, 50, 1) for key in range(30)])
    pq.write_table(modified_table, Path(input_dir, "bookings.parquet"))
    with pytest.raises(ValueError, match="has changed since"):
        JOBS["stream_booking_count"](spark, input_dir, database_dir)


def test_file_streamed_in_place_can_be_repaired_but_not_rewritten(
    add_file, run, tmp_path
):
    assert run("stream_booking_count") == [(50, 2)]
    added_path = tmp_path / "input" / "bookings.parquet" / "added.parquet"
    added_path.write_bytes(b"damaged on purpose for this test")
    with pytest.raises(StreamingQueryException):
        run("stream_booking_count")
    pq.write_table(arrow_table("bookings", [stay(7, 50, 1)]), added_path)
    assert run("stream_booking_count") == [(50, 3)]

    pq.write_table(
        arrow_table("bookings", [stay(key, 50, 1) for key in range(7, 30)]), added_path
    )
    with pytest.raises(ValueError, match="added.parquet has changed since"):
        run("stream_booking_count")


def test_reload_resets_streaming_state(add_file, run):
    change = {"sent_at": minute(0), "new_price": Decimal(99)}
    add_file("price_changes", {"seq": 1, "property_id": 1, **change})
    add_file("booking_requests", request(1, 1, 50), request(2, 1, 1))

    def run_streams():
        bookings = run(
            "stream_booking_intake", "seq", "booking_id", "booking_count", batches=1
        )
        return (
            run("stream_price_updates", "property_id", "price_per_night", batches=1),
            bookings,
        )

    assert run_streams() == ([(50, 80)], [(1, 7, 1)])
    run("reset_and_reload")
    # The booking_count column already exists, so it includes the two reloaded bookings.
    assert run_streams() == ([(1, 99)], [(2, 3, 3)])


def test_streaming_intake_resumes_from_stored_booking_count(
    spark, add_file, run, database_dir
):
    dates = {"check_in": "2025-01-01", "check_out": "2025-01-02"}
    add_file(
        "booking_imports",
        {"seq": 1, "batch_id": 1, "property_id": 50, "guest_id": 1, **dates},
    )
    add_file("booking_requests", request(1, 1, 50), request(2, 1, 50))
    run("booking_import")
    assert run("stream_booking_intake", "booking_id", "booking_count") == [
        (8, 2),
        (9, 3),
    ]
    assert sorted_tuples(
        read_database(spark, database_dir).properties, "booking_count"
    ) == [(3,)]


def test_rating_stream_includes_reviews_inserted_between_runs(add_file, run):
    add_file("review_edits", {"seq": 1, "review_id": 3, "rating": 2})
    assert run("stream_property_ratings") == [(50, 1, 2)]
    add_file("review_submissions", {"seq": 1, "booking_id": 6, "rating": 5})
    run("review_intake")
    assert run("stream_property_ratings") == [(50, 2, Decimal("3.5"))]
    add_file("review_edits", {"seq": 2, "review_id": 4, "rating": 3})
    assert run("stream_property_ratings") == [(50, 2, Decimal("2.5"))]


def test_price_stream_includes_properties_inserted_between_runs(add_file, run):
    add_file(
        "price_changes",
        {"seq": 1, "sent_at": minute(0), "property_id": 50, "new_price": 70},
    )
    assert run("stream_price_updates") == [(50, 70, minute(0))]
    add_file(
        "property_submissions",
        {"seq": 1, "host_id": 1, "title": "A", "price_per_night": "9"},
    )
    run("property_intake")
    assert run("stream_price_updates") == [(50, 70, minute(0)), (51, 9, None)]


def test_restore_preserves_booking_count_and_last_ids(
    spark, add_file, run, database_dir, tmp_path
):
    add_file("booking_requests", request(1, 1, 50))
    run("booking_intake")
    assert run("purge_reviews_where") == []
    JOBS["dump_and_restore_csv"](spark, database_dir, str(tmp_path / "restored"))
    db = read_database(spark, str(tmp_path / "restored"))
    assert sorted_tuples(db.properties, "property_id", "booking_count") == [(50, 1)]
    assert db[REVIEWS].last_id == 3


def test_full_run_applies_feeds_from_second_input(spark, make_input, database_dir):
    first_input_dir = make_input(**INITIAL_TABLES, booking_requests=[request(1, 1, 50)])
    JOBS["full_database_run"](spark, first_input_dir, database_dir)
    second_input_dir = make_input(
        booking_requests=[request(seq, 1, 50) for seq in (1, 2, 3)],
        price_changes=[{"seq": 1, "property_id": 50, "new_price": 70}],
    )
    result = JOBS["full_database_run"](spark, second_input_dir, database_dir)
    assert sorted_tuples(result.where("table_name = 'bookings'")) == [
        ("bookings", 2, 3, 0, 0, 5, 9)
    ]
    report = DatabaseFolder(spark, database_dir).read("reports/city_avg_price")
    assert sorted_tuples(report) == [(None, 70)]


def test_late_update_is_counted_but_does_not_overwrite_newer_value(add_file, run):
    def apply_update(seq, value):
        add_file(
            "price_changes",
            {"seq": seq, "property_id": 50, "new_price": Decimal(value)},
        )
        add_file("review_edits", {"seq": seq, "review_id": 3, "rating": value})
        prices = run("reprice_properties", "price_per_night", "applied_count")
        assert run("edit_reviews", "rating", "applied_count") == prices
        return prices

    assert [apply_update(20, 2), apply_update(10, 3), apply_update(30, 4)] == [
        [(2, 1)],
        [(2, 2)],
        [(4, 3)],
    ]


def test_receipts_and_quarantines_handle_added_column(add_file, run):
    for seq in (1, 2):
        listing = {"seq": seq, "host_id": 1, "title": "Loft", "price_per_night": "50"}
        add_file("property_submissions", listing)
        assert run("property_intake", "property_id")[-1] == (50 + seq,)
        rejected = run(
            "delete_where", table="rental_properties", condition="property_id = 50"
        )
        assert rejected == [(50, "still_referenced")]
        run("add_booking_counter")


@pytest.mark.parametrize("name", ["booking_intake", "stream_booking_intake"])
def test_intake_after_truncate_returns_only_existing_rows(
    spark, make_input, database_dir, name
):
    def run_intake(*seqs):
        base_tables = {"users": [user(1)], "rental_properties": [home(1, 1)]}
        input_dir = make_input(
            **base_tables, booking_requests=[request(seq, 1, 1) for seq in seqs]
        )
        return JOBS[name](spark, input_dir, database_dir)

    assert sorted_tuples(run_intake(1, 2), "seq", "booking_id") == [(1, 1), (2, 2)]
    JOBS["truncate_cascade"](spark, database_dir, database_dir, "bookings")
    (booking,) = run_intake(1, 2, 3).collect()
    db = DatabaseFolder(spark, database_dir).load()
    assert (booking.seq, booking.booking_id) == (3, 1) and db.bookings.count() == 1
    assert (
        booking.asDict().get("booking_count", 3)
        == db.properties.first().booking_count
        == 3
    )
