"""Jobs that replay exported rows as streaming micro-batches and return the final result table.

When restarted with the same ``database_dir`` and input, a job resumes where it stopped and ingests
any new files. To process live files instead, pass a streaming DataFrame to the functions in
:mod:`stayledger.streaming`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from stayledger import stages
from stayledger.operators.booking import REQUEST_COLUMNS
from stayledger.plans.defaults import RUN_TIME
from stayledger.schema import BOOKING_COUNT, BOOKINGS, SEQ, TableSpec
from stayledger.session import with_shuffle_partitions
from stayledger.sources import inputs
from stayledger.sources.database_folder import DatabaseFolder, open_database
from stayledger.streaming import (
    changes,
    intake,
    responses,
    sessions,
    silences,
    surges,
    totals,
)
from stayledger.streaming.replay import replay, replay_feeds

BATCHES = 3


def stream_booking_count(
    spark: SparkSession,
    input_dir: str,
    database_dir: str | None = None,
    batches: int = BATCHES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain a running count of incoming bookings per property.

    The state partition count is fixed on the first run and defaults to the shuffle partition count.
    """
    folder = open_database(
        _with_state_partitions(spark, state_partitions), input_dir, database_dir
    )
    _replay(
        input_dir,
        BOOKINGS,
        totals.count_bookings,
        folder,
        batches,
        columns=["property_id"],
    )
    return totals.BOOKING_COUNTS.read(folder)


def stream_property_revenue(
    spark: SparkSession,
    input_dir: str,
    database_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain a running booking count and revenue total per property title."""
    folder = open_database(spark, input_dir, database_dir)
    columns = ["property_id", "total_price"]
    _replay(
        input_dir, BOOKINGS, totals.sum_title_incomes, folder, batches, columns=columns
    )
    return totals.TITLE_INCOMES.read(folder)


def stream_request_outcomes(
    spark: SparkSession,
    input_dir: str,
    database_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Count booking requests by hour and outcome (accepted or the rejection reason)."""
    folder = open_database(spark, input_dir, database_dir)
    _replay(
        input_dir,
        inputs.BOOKING_REQUESTS,
        totals.count_request_outcomes,
        folder,
        batches,
    )
    return totals.REQUEST_OUTCOMES.read(folder)


def stream_booking_intake(
    spark: SparkSession,
    input_dir: str,
    database_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Ingest booking requests and return each new booking with its property's running count."""
    folder = open_database(spark, input_dir, database_dir)
    feed = inputs.BOOKING_REQUESTS
    _replay(input_dir, feed, intake.take_bookings, folder, batches, in_order=True)
    columns = [SEQ, BOOKINGS.key, *REQUEST_COLUMNS, BOOKING_COUNT.name]
    return intake.counted_bookings(folder).select(columns)


def stream_review_intake(
    spark: SparkSession,
    input_dir: str,
    database_dir: str | None = None,
    batches: int = BATCHES,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Ingest reviews, at most one per booking, and return the outcome of each submission."""
    folder = open_database(spark, input_dir, database_dir)
    feed = inputs.REVIEW_SUBMISSIONS
    _replay(
        input_dir,
        feed,
        intake.take_reviews,
        folder,
        batches,
        in_order=True,
        now=run_time,
    )
    input_columns = ["booking_id", "rating"]
    return stages.NEW_REVIEWS.outcomes(
        folder, ["review_id", *input_columns], input_columns
    )


def stream_rating_gate(
    spark: SparkSession,
    input_dir: str,
    database_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Validate incoming reviews, separating those with an out-of-range rating from the rest."""
    folder = open_database(spark, input_dir, database_dir)
    _replay(input_dir, inputs.REVIEW_SUBMISSIONS, intake.gate_ratings, folder, batches)
    return intake.gated_reviews(folder).drop("sent_at")


def stream_price_updates(
    spark: SparkSession,
    input_dir: str,
    database_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain current nightly prices. Late-arriving changes never overwrite newer ones."""
    folder = open_database(spark, input_dir, database_dir)
    _replay(input_dir, inputs.PRICE_CHANGES, changes.update_prices, folder, batches)
    return changes.current_prices(folder)


def stream_property_ratings(
    spark: SparkSession,
    input_dir: str,
    database_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain each property's average rating as review edits arrive."""
    folder = open_database(spark, input_dir, database_dir)
    _replay(input_dir, inputs.REVIEW_EDITS, changes.update_ratings, folder, batches)
    return changes.current_ratings(folder)


def stream_guest_sessions(
    spark: SparkSession,
    input_dir: str,
    database_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Sessionize booking requests by guest and count the duplicate requests in each session."""
    folder = open_database(spark, input_dir, database_dir)
    _replay(
        input_dir, inputs.BOOKING_REQUESTS, sessions.track_sessions, folder, batches
    )
    return sessions.current_sessions(folder)


def stream_demand_surges(
    spark: SparkSession,
    input_dir: str,
    database_dir: str | None = None,
    batches: int = BATCHES,
    lateness_hours: float = 24,
    state_partitions: int | None = None,
) -> DataFrame:
    """Alert when a city's request count in a 24-hour sliding window doubles day over day.

    Requests more than ``lateness_hours`` late are still counted, but through a slower path.
    """
    folder = open_database(
        _with_state_partitions(spark, state_partitions), input_dir, database_dir
    )
    feed = inputs.BOOKING_REQUESTS
    lateness = timedelta(hours=lateness_hours)
    _replay(input_dir, feed, surges.watch_demand, folder, batches, lateness=lateness)
    return surges.read_current_alerts(folder)


def stream_price_change_response(
    spark: SparkSession,
    input_dir: str,
    database_dir: str | None = None,
    batches: int = BATCHES,
    lateness_hours: float = 24,
) -> DataFrame:
    """Count each property's requests in the 24 hours before and after a price change.

    Messages more than ``lateness_hours`` late are still counted, but through a slower path.
    """
    folder = open_database(spark, input_dir, database_dir)
    job = responses.match_price_changes
    lateness = timedelta(hours=lateness_hours)

    def build_writer(price_changes: DataFrame, requests: DataFrame) -> DataStreamWriter:
        return job(price_changes, requests, folder, lateness=lateness)

    feeds = inputs.PRICE_CHANGES, inputs.BOOKING_REQUESTS
    replay_feeds(spark, input_dir, feeds, build_writer, _work_dir(folder, job), batches)
    return responses.read_current_responses(folder)


def stream_feed_silences(
    spark: SparkSession,
    input_dir: str,
    database_dir: str | None = None,
    batches: int = BATCHES,
    limit_minutes: float = 10,
) -> DataFrame:
    """Report when each feed was idle for longer than ``limit_minutes`` and when it resumed."""
    folder = open_database(
        _with_state_partitions(spark, len(inputs.FEEDS)), input_dir, database_dir
    )

    def build_writer(*streams: DataFrame) -> DataStreamWriter:
        by_feed = {
            feed.name: stream
            for feed, stream in zip(inputs.FEEDS, streams, strict=True)
        }
        return silences.watch_feeds(by_feed, folder, timedelta(minutes=limit_minutes))

    work_dir = _work_dir(folder, silences.watch_feeds)
    columns = [SEQ, "sent_at"]
    replay_feeds(
        folder.spark, input_dir, inputs.FEEDS, build_writer, work_dir, batches, columns
    )
    return silences.read_current_silences(folder)


def _with_state_partitions(spark: SparkSession, partitions: int | None) -> SparkSession:
    return with_shuffle_partitions(spark, partitions) if partitions else spark


def _work_dir(folder: DatabaseFolder, job: Callable[..., DataStreamWriter]) -> str:
    return folder.files.location(f"replays/{folder.of_this_generation(job.__name__)}")


def _replay(
    input_dir: str,
    source: TableSpec | inputs.Feed,
    job: Callable[..., DataStreamWriter],
    folder: DatabaseFolder,
    batches: int,
    in_order: bool = False,
    columns: Sequence[str] = ("*",),
    **options: object,
) -> None:
    def build_writer(stream: DataFrame) -> DataStreamWriter:
        return job(stream, folder, **options)

    work_dir = _work_dir(folder, job)
    replay(
        folder.spark,
        input_dir,
        source,
        build_writer,
        work_dir,
        batches,
        in_order,
        columns,
    )
