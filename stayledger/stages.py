"""Pipeline stages that apply feeds to a database folder, shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger import reasons
from stayledger.database import Database
from stayledger.operators.booking import book_and_count
from stayledger.operators.counter import add_booking_counter
from stayledger.operators.deletes import delete_requested
from stayledger.operators.inserts import insert_rows, insert_statements
from stayledger.operators.joins import union_all
from stayledger.operators.results import REASON, Mode, WriteResult
from stayledger.operators.updates import apply_updates
from stayledger.operators.upserts import upsert_rows
from stayledger.schema import BOOKINGS, PROPERTIES, REVIEWS, SEQ, TABLES, USERS
from stayledger.sources import inputs
from stayledger.sources.database_folder import Batch, DatabaseFolder


@dataclass(frozen=True)
class RunContext:
    """The default ``created_at`` timestamp and the messages already accepted or processed."""

    now: datetime | None
    receipts: DataFrame | None
    handled: Sequence[DataFrame]


@dataclass(frozen=True)
class Stage:
    """A feed and its write operation. ``name`` identifies the receipt and quarantine tables.

    ``change`` takes the database, the new messages and a :class:`RunContext`.
    If ``only`` is set, the stage selects those columns and skips messages where all are null.
    """

    name: str
    feed: inputs.Feed
    change: Callable[[Database, DataFrame, RunContext], WriteResult]
    only: tuple[str, ...] = ()

    def batch(
        self,
        folder: DatabaseFolder,
        messages_df: DataFrame,
        now: datetime | None = None,
    ) -> Batch:
        """Build a batch that ``folder`` can apply alone or with batches from other stages."""
        if self.only:
            messages_df = messages_df.select(SEQ, *self.only).dropna(
                how="all", subset=self.only
            )

        def apply_changes(db: Database, new_df: DataFrame) -> WriteResult:
            receipts_df = (
                folder.receipts(self.name)
                if folder.has(f"receipts/{self.name}")
                else None
            )
            return self.change(
                db, new_df, RunContext(now, receipts_df, folder.handled(self.name))
            )

        return Batch(self.name, messages_df, apply_changes)

    def apply(
        self,
        folder: DatabaseFolder,
        messages_df: DataFrame,
        now: datetime | None = None,
    ) -> None:
        """Apply any unprocessed messages and commit the result."""
        with folder.lock:
            folder.apply(self.batch(folder, messages_df, now))

    def run(
        self, folder: DatabaseFolder, input_dir: str, now: datetime | None = None
    ) -> None:
        self.apply(folder, inputs.scan(folder.spark, input_dir, self.feed), now)

    def outcomes(
        self, folder: DatabaseFolder, stored: Sequence[str], sent: Sequence[str] = ()
    ) -> DataFrame:
        """Return each message's ``outcome``, with the ``stored`` columns for accepted messages.

        Rejected messages populate only the ``sent`` columns; the others are null.
        """
        accepted_df = folder.receipts(self.name).withColumn(
            "outcome", F.lit(reasons.ACCEPTED)
        )
        rejected_df = folder.quarantine(self.name).withColumnRenamed(REASON, "outcome")
        return union_all(
            [
                accepted_df.select(SEQ, "outcome", *stored),
                rejected_df.select(SEQ, "outcome", *sent),
            ]
        )


SIGNUPS = Stage(
    "signups",
    inputs.USER_SIGNUPS,
    lambda db, df, ctx: insert_rows(db, USERS, df, Mode.QUARANTINE, ctx.now),
)
SIGNUP_BATCHES = Stage(
    "signup_batches",
    inputs.USER_SIGNUPS,
    lambda db, df, ctx: insert_statements(
        db, USERS, df, "batch_id", ctx.now, ctx.handled
    ),
)
SIGNUP_MERGES = Stage(
    "signup_merges",
    inputs.USER_SIGNUPS,
    lambda db, df, ctx: upsert_rows(db, USERS, df, "email", ["name", "phone"], ctx.now),
)
NEW_PROPERTIES = Stage(
    "new_properties",
    inputs.PROPERTY_SUBMISSIONS,
    lambda db, df, ctx: insert_rows(db, PROPERTIES, df, Mode.QUARANTINE, ctx.now),
)
IMPORTED_BOOKINGS = Stage(
    "imported_bookings",
    inputs.BOOKING_IMPORTS,
    lambda db, df, ctx: insert_statements(
        add_booking_counter(db), BOOKINGS, df, "batch_id", decided=ctx.handled
    ),
)
NEW_BOOKINGS = Stage(
    "new_bookings",
    inputs.BOOKING_REQUESTS,
    lambda db, df, _: book_and_count(db, df),
)
NEW_REVIEWS = Stage(
    "new_reviews",
    inputs.REVIEW_SUBMISSIONS,
    lambda db, df, ctx: insert_rows(db, REVIEWS, df, Mode.QUARANTINE, ctx.now),
)
NEW_PRICES = Stage(
    "new_prices",
    inputs.PRICE_CHANGES,
    lambda db, df, ctx: apply_updates(
        db, PROPERTIES, df, {"price_per_night": F.col("new_price")}, ctx.receipts
    ),
)
EDITED_REVIEWS = Stage(
    "edited_reviews",
    inputs.REVIEW_EDITS,
    lambda db, df, ctx: apply_updates(
        db,
        REVIEWS,
        df,
        {"rating": F.col("rating"), "comment": F.col("comment")},
        ctx.receipts,
    ),
)
DELETES = Stage(
    "deletes",
    inputs.DELETE_REQUESTS,
    lambda db, df, _: delete_requested(db, df),
    only=tuple(spec.key for spec in TABLES),
)
REVIEW_DELETES = replace(DELETES, name="review_deletes", only=(REVIEWS.key,))
BOOKING_DELETES = replace(DELETES, name="booking_deletes", only=(BOOKINGS.key,))
