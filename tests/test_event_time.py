"""Tests for event-time streaming: state expires, and late messages still update the results."""

from decimal import Decimal
from itertools import count

import pyarrow.parquet as pq
import pytest

from stayledger.sources.database_folder import DatabaseFolder, open_database
from stayledger.sources.inputs import BOOKING_REQUESTS, PRICE_CHANGES
from stayledger.streaming import responses, silences, surges
from stayledger.streaming.replay import catch_up, read_inbox
from tests.rows import arrow_table, home, minute, request, sorted_tuples

DAY = 24 * 60


@pytest.fixture
def deliver(spark, make_input, tmp_path, database_dir):
    """Return a helper that writes a file to each feed's inbox and runs a job as if restarted."""
    input_dir = make_input(rental_properties=[home(1, 1), home(2, 1, city="")])
    file_ids = count()

    def run(job, rows_by_feed):
        streams = []
        for feed, rows in rows_by_feed.items():
            inbox = tmp_path / feed.name
            inbox.mkdir(exist_ok=True)
            pq.write_table(
                arrow_table(feed.name, rows), inbox / f"{next(file_ids)}.parquet"
            )
            streams.append(read_inbox(spark, str(inbox), feed))
        catch_up(job(*streams, open_database(spark, input_dir, database_dir)))
        return DatabaseFolder(spark, database_dir)

    return run


def requests_at(minutes, property_id=1):
    return [request(offset, None, property_id) for offset in minutes]


def changes_at(minutes, property_id=1, price="70.005"):
    values = {"property_id": property_id, "new_price": Decimal(price)}
    return [{"seq": offset, "sent_at": minute(offset), **values} for offset in minutes]


def test_late_requests_retract_and_raise_alerts_after_state_eviction(
    spark, deliver, database_dir
):
    def run_and_get_alerts(rows):
        folder = deliver(surges.watch_demand, {BOOKING_REQUESTS: rows})
        return sorted_tuples(surges.read_current_alerts(folder)), folder

    def build_expected_windows(city, last_start, *counts):
        return [
            (city, minute(last_start - 360 * offset), *counts)
            for offset in (3, 2, 1, 0)
        ]

    burst = requests_at(range(DAY, DAY + 5))
    watermark_batch = requests_at([20 * DAY]) + requests_at(
        range(100, 104), property_id=2
    )
    assert run_and_get_alerts(burst + burst + watermark_batch)[
        0
    ] == build_expected_windows(None, DAY, 5, 0)

    late_requests = (
        requests_at([0, 1, 2])
        + requests_at([104], property_id=2)
        + requests_at([9], 404)
    )
    alerts, folder = run_and_get_alerts(late_requests + burst + watermark_batch)
    assert alerts == build_expected_windows("", 0, 5, 0)
    assert sorted_tuples(folder.read(surges.LATE_REQUESTS), "seq") == [
        (0,),
        (1,),
        (2,),
        (104,),
    ]
    state_reader = spark.read.format("statestore")
    for operator_id in (0, 1):
        checkpoint_dir = f"{database_dir}/streams/{surges.ALERTS.name}/checkpoint"
        assert (
            state_reader.option("operatorId", operator_id).load(checkpoint_dir).count()
            == 1
        )


def test_price_responses_handle_stream_lag_and_late_messages(deliver, as_if_large):
    def run_and_get_counts(changes, requests):
        feeds = {PRICE_CHANGES: changes, BOOKING_REQUESTS: requests}
        folder = deliver(responses.match_price_changes, feeds)
        actual = sorted_tuples(responses.read_current_responses(folder))
        assert all(row[1:4] == (1, minute(row[0]), Decimal("70.01")) for row in actual)
        return {row[0]: row[4:] for row in actual}, folder

    invalid_changes = changes_at([1], property_id=404) + changes_at(
        [2], price="99999999.995"
    )
    boundary_requests = requests_at(
        [-1, 0, DAY - 1, DAY, 2 * DAY - 1, 2 * DAY]
    ) + requests_at([5], 2)
    assert run_and_get_counts(
        changes_at([DAY, DAY]) + invalid_changes, boundary_requests
    )[0] == {DAY: (2, 2)}

    counts, folder = run_and_get_counts(changes_at([30 * DAY]), [])
    assert counts == {DAY: (2, 2), 30 * DAY: (0, 0)}
    assert sorted_tuples(folder.read(responses.RECENT), "seq") == [(30 * DAY,)]

    counts, folder = run_and_get_counts(
        changes_at([DAY, DAY + 1]), boundary_requests + requests_at([7, 30 * DAY])
    )
    assert counts == {DAY: (3, 2), DAY + 1: (3, 2), 30 * DAY: (0, 1)}
    assert sorted_tuples(folder.read(responses.LATE), "seq") == [(7,), (DAY + 1,)]
    assert folder.read(responses.RECENT).count() == 2


def test_ongoing_feed_gap_is_reported_once_and_corrected_by_late_messages(deliver):
    def monitor_feeds(prices, requests, folder):
        return silences.watch_feeds({"prices": prices, "requests": requests}, folder)

    def run_and_get_new_reports(price_minutes, request_minutes):
        feeds = {
            PRICE_CHANGES: changes_at(price_minutes),
            BOOKING_REQUESTS: requests_at(request_minutes),
        }
        folder = deliver(monitor_feeds, feeds)
        reports = sorted_tuples(
            folder.read(silences.REPORTS), "table_name", "silent_since", "event"
        )
        assert len(reports) == len(set(reports))
        new_reports = [report for report in reports if report not in seen_reports]
        seen_reports.extend(new_reports)
        return new_reports, folder

    seen_reports = []
    assert run_and_get_new_reports([0], [0, 10])[0] == []
    assert run_and_get_new_reports([], [11])[0] == [("prices", minute(0), "silent")]
    assert run_and_get_new_reports([40], [20, 35])[0] == [
        ("prices", minute(0), "resumed"),
        ("requests", minute(20), "resumed"),
        ("requests", minute(20), "silent"),
    ]
    new_reports, folder = run_and_get_new_reports([0, 15], [27])
    assert new_reports == [
        ("prices", minute(0), "corrected"),
        ("prices", minute(15), "resumed"),
        ("prices", minute(15), "silent"),
        ("requests", minute(20), "withdrawn"),
    ]
    assert sorted_tuples(silences.read_current_silences(folder)) == [
        ("prices", minute(0), 0, minute(15), 900),
        ("prices", minute(15), 15, minute(40), 1500),
        ("prices", minute(40), 40, None, None),
        ("requests", minute(35), 35, None, None),
    ]
