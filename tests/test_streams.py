"""Check that streams converge to the batch result despite out-of-order data and failures."""

import os
import random
from functools import partial
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stayledger import stages
from stayledger.jobs import JOBS
from stayledger.schema import BOOKINGS
from stayledger.session import map_concurrently
from stayledger.sources import inputs
from stayledger.sources.database_folder import DatabaseFolder, open_database
from stayledger.sources.files import Files
from stayledger.streaming import changes, intake, sessions, tables, totals
from stayledger.streaming.replay import catch_up, read_inbox
from tests.comparison import assert_same_table, run_sql, get_reference_sql
from tests.rows import (
    arrow_table,
    minute,
    read_ordered_messages,
    read_rows,
    request,
    stay,
    sorted_tuples,
)

# Job name -> (source, stream writer factory, result reader).
ORDER_INDEPENDENT_JOBS = {
    "stream_booking_count": (
        BOOKINGS,
        totals.count_bookings,
        totals.BOOKING_COUNTS.read,
    ),
    "stream_property_revenue": (
        BOOKINGS,
        totals.sum_title_incomes,
        totals.TITLE_INCOMES.read,
    ),
    "stream_request_outcomes": (
        inputs.BOOKING_REQUESTS,
        totals.count_request_outcomes,
        totals.REQUEST_OUTCOMES.read,
    ),
    "stream_rating_gate": (
        inputs.REVIEW_SUBMISSIONS,
        intake.gate_ratings,
        intake.gated_reviews,
    ),
    "stream_price_updates": (
        inputs.PRICE_CHANGES,
        changes.update_prices,
        changes.current_prices,
    ),
    "stream_property_ratings": (
        inputs.REVIEW_EDITS,
        changes.update_ratings,
        changes.current_ratings,
    ),
    "stream_guest_sessions": (
        inputs.BOOKING_REQUESTS,
        sessions.track_sessions,
        sessions.current_sessions,
    ),
}
ORDER_DEPENDENT_JOBS = {
    "stream_booking_intake": (
        inputs.BOOKING_REQUESTS,
        intake.take_bookings,
        intake.counted_bookings,
    ),
    "stream_review_intake": (
        inputs.REVIEW_SUBMISSIONS,
        intake.take_reviews,
        partial(
            stages.NEW_REVIEWS.outcomes,
            stored=["review_id", "booking_id", "rating"],
            sent=["booking_id", "rating"],
        ),
    ),
}


@pytest.fixture
def deliver(spark, tmp_path, database_dir):
    """Return a helper that writes a file to the inbox and runs a job as if after a restart."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def run_batch(input_dir, source, job, rows):
        file_index = len(list(inbox.iterdir()))
        pq.write_table(arrow_table(source.name, rows), inbox / f"{file_index}.parquet")
        folder = open_database(spark, input_dir, database_dir)
        catch_up(job(read_inbox(spark, str(inbox), source), folder))
        return DatabaseFolder(spark, database_dir)

    return run_batch


def check_final_result(result, job_name, input_dir):
    expected = run_sql(get_reference_sql(job_name), input_dir)
    assert_same_table(result.select(expected.column_names).toArrow(), expected)


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_JOBS)
def test_out_of_order_batches_with_late_duplicates(
    awkward_dir, deliver, monkeypatch, name
):
    monkeypatch.setattr(tables, "MAX_UNFOLDED_BATCHES", 2)
    source, job, read_result = ORDER_INDEPENDENT_JOBS[name]
    rows = read_rows(awkward_dir, source.name)
    for start in range(4):
        folder = deliver(awkward_dir, source, job, rows[start::4])
    check_final_result(read_result(folder), name, awkward_dir)
    for table in folder.table_names:
        if table.startswith("quarantine/"):
            seqs = sorted_tuples(folder.read(table), "seq")
            assert seqs and len(seqs) == len(set(seqs))


@pytest.mark.parametrize("name", ORDER_DEPENDENT_JOBS)
def test_in_order_batches_with_late_duplicates(awkward_dir, deliver, name):
    source, job, read_result = ORDER_DEPENDENT_JOBS[name]
    rows = read_ordered_messages(awkward_dir, source.name)
    rng = random.Random(1)
    for start, end in ((0, 40), (40, 40), (40, 90), (90, None)):
        duplicates = rng.sample(rows[:start], start // 2)
        folder = deliver(awkward_dir, source, job, rows[start:end][::-1] + duplicates)
    check_final_result(read_result(folder), name, awkward_dir)
    if job is intake.take_bookings:
        check_final_result(
            folder.load().bookings, "bookings_after_requests", awkward_dir
        )
        check_final_result(
            folder.load().properties, "counters_after_requests", awkward_dir
        )


@pytest.mark.parametrize(
    "name, committed",
    [
        *product(["stream_request_outcomes", "stream_booking_intake"], [False, True]),
        ("stream_demand_surges", True),
        ("stream_price_change_response", False),
        ("stream_feed_silences", True),
    ],
)
def test_processes_exactly_once_despite_failure_before_or_after_commit(
    spark, awkward_dir, database_dir, monkeypatch, name, committed
):
    original_publish = Files.publish_text

    def fail_at_second_commit(fs, path, text):
        is_second_commit = path.endswith("2.json")
        if committed or not is_second_commit:
            original_publish(fs, path, text)
        if is_second_commit:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Files, "publish_text", fail_at_second_commit)
        JOBS[name](spark, awkward_dir, database_dir)
    check_final_result(JOBS[name](spark, awkward_dir, database_dir), name, awkward_dir)


def test_old_files_are_streamed_in_place(spark, tmp_path, empty_dir, database_dir):
    export_dir = tmp_path / "bookings.parquet"
    export_dir.mkdir()
    for index in range(6):
        pq.write_table(
            arrow_table("bookings", [stay(index, 1, 1)]),
            export_dir / f"{index}.parquet",
        )
        mtime = 1e9 + index * 1e7
        os.utime(export_dir / f"{index}.parquet", (mtime, mtime))
    for _ in range(2):
        assert sorted_tuples(
            JOBS["stream_booking_count"](spark, str(tmp_path), database_dir)
        ) == [(1, 6)]
    folder = DatabaseFolder(spark, database_dir)
    assert folder.version == 3 and folder.files.names_in("replays/count_bookings") == [
        "export"
    ]
    with pytest.raises(ValueError, match="this stream replays"):
        JOBS["stream_booking_count"](spark, empty_dir, database_dir)


def test_concurrent_streams_write_to_same_database(
    spark, awkward_dir, tmp_path, database_dir
):
    folder = open_database(spark, awkward_dir, database_dir)
    writers = []
    for source, job in [
        (inputs.BOOKING_REQUESTS, intake.take_bookings),
        (inputs.PRICE_CHANGES, partial(intake.follow_stage, stage=stages.NEW_PRICES)),
    ]:
        inbox = str(tmp_path / source.name)
        inputs.scan(spark, awkward_dir, source).write.parquet(inbox)
        writers.append(job(read_inbox(spark, inbox, source), folder))
    map_concurrently(spark, catch_up, writers)

    properties = DatabaseFolder(spark, database_dir).load().properties
    check_final_result(properties, "counters_after_requests", awkward_dir)
    price_columns = ["property_id", "price_per_night"]
    expected = run_sql(get_reference_sql("reprice_properties"), awkward_dir)
    assert_same_table(
        properties.select(price_columns).toArrow(), expected.select(price_columns)
    )


def test_state_partitions_option_does_not_modify_session_config(
    spark, settings, small_dir, database_dir, monkeypatch
):
    original_publish = Files.publish_text
    observed_shuffle_partitions = set()

    def spy_publish(*args):
        observed_shuffle_partitions.add(spark.conf.get("spark.sql.shuffle.partitions"))
        original_publish(*args)

    monkeypatch.setattr(Files, "publish_text", spy_publish)
    with settings({"spark.sql.shuffle.partitions": "5000"}):
        JOBS["stream_booking_count"](
            spark, small_dir, database_dir, batches=1, state_partitions=3
        )
    partitions = Files(spark, database_dir).names_in(
        "streams/booking_counts/checkpoint/state/0"
    )
    assert len(partitions) == 3 and observed_shuffle_partitions == {"5000"}


def test_counts_are_current_after_each_batch(empty_dir, deliver):
    def ingest_and_get_counts(*property_ids):
        rows = [stay(0, property_id, 1) for property_id in property_ids]
        folder = deliver(empty_dir, BOOKINGS, totals.count_bookings, rows)
        return sorted_tuples(totals.BOOKING_COUNTS.read(folder))

    assert ingest_and_get_counts(1, 1, 2) == [(1, 2), (2, 1)]
    assert ingest_and_get_counts(2, 3) == [(1, 2), (2, 2), (3, 1)]


def test_late_request_merges_two_sessions(empty_dir, deliver):
    def ingest_and_get_sessions(*minutes):
        rows = [request(offset, 1, 1) for offset in minutes]
        folder = deliver(
            empty_dir, inputs.BOOKING_REQUESTS, sessions.track_sessions, rows
        )
        return [row[1:] for row in sorted_tuples(sessions.current_sessions(folder))]

    unmerged = [(minute(offset), minute(offset), 1, 0) for offset in (0, 100, 160, 191)]
    assert ingest_and_get_sessions(0, 100, 160) == unmerged[:3]
    assert ingest_and_get_sessions(191) == unmerged
    assert ingest_and_get_sessions(130) == [
        unmerged[0],
        (minute(100), minute(160), 3, 2),
        unmerged[3],
    ]


def test_long_session_history_is_not_sorted_again(empty_dir, deliver, monkeypatch):
    original_chain_spans = sessions.chain_spans
    sorted_row_counts = []

    def spy_chain_spans(spans, gap):
        sorted_row_counts.append(spans.count())
        return original_chain_spans(spans, gap)

    def ingest_and_get_sessions(minutes):
        rows = [request(offset, 1, offset % 130 or None) for offset in minutes]
        folder = deliver(
            empty_dir, inputs.BOOKING_REQUESTS, sessions.track_sessions, rows
        )
        return [row[3:] for row in sorted_tuples(sessions.current_sessions(folder))]

    monkeypatch.setattr(sessions, "chain_spans", spy_chain_spans)
    assert ingest_and_get_sessions(range(100)) == [(100, 0)]
    assert ingest_and_get_sessions(range(100, 200)) == [(200, 70)]
    assert ingest_and_get_sessions([*range(200, 250), *range(300, 350)]) == [
        (250, 120),
        (50, 0),
    ]
    assert ingest_and_get_sessions([275]) == [(301, 171)]
    assert sorted_row_counts == [100, 101, 101, 3]


def test_long_running_session_does_not_widen_scan_for_other_guests(
    empty_dir, deliver, monkeypatch
):
    build_predicate = sessions._covering
    predicates = []

    def capture_predicate(oldest):
        predicates.append(build_predicate(oldest))
        return predicates[-1]

    monkeypatch.setattr(sessions, "NAMED_SESSIONS", 1)
    monkeypatch.setattr(sessions, "_covering", capture_predicate)
    first_batch = [request(offset, 1, 1) for offset in range(0, 500, 20)]
    first_batch += [request(5, 2, 1), request(481, 2, 1)]
    for rows in (first_batch, [request(490, 1, 1), request(491, 2, 1)]):
        folder = deliver(
            empty_dir, inputs.BOOKING_REQUESTS, sessions.track_sessions, rows
        )
    counts = [row[3:] for row in sorted_tuples(sessions.current_sessions(folder))]
    assert counts == [(26, 25), (1, 0), (2, 1)]
    scanned_requests = (
        folder.read(sessions.SESSION_REQUESTS).where(*predicates).where("guest_id = 2")
    )
    assert sorted_tuples(scanned_requests, "seq") == [(481,), (491,)]


def test_keyed_table_is_compacted_only_after_doubling_in_size(
    spark, database_dir, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_UNFOLDED_BATCHES", 2)
    folder = DatabaseFolder(spark, database_dir)
    table = tables.KeyedTable("sums", ("id",))
    write_counts = []
    for num_keys in (10, 4, 4, 4, 4):
        folder.commit(
            table.merge(folder, spark.range(num_keys).selectExpr("id", "1 AS n"))
        )
        write_counts.append(folder.write_count("sums"))
    assert write_counts == [1, 2, 3, 4, 1]
    assert sorted_tuples(table.read(folder)) == [
        (key, 5 if key < 4 else 1) for key in range(10)
    ]
