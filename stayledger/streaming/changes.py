"""Maintain current prices and ratings from streams with late, duplicate or out-of-order changes.

Only changed rows are persisted, as an overlay on the base tables. Each row records the change that
last updated it and can only be overwritten by a newer one.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stayledger import reasons
from stayledger.database import Database, broadcast_if_small, prefilter_by_keys
from stayledger.functions.logic import first_matching_label, is_true
from stayledger.functions.numbers import round_mean
from stayledger.operators.joins import flag_existing
from stayledger.operators.results import REASON
from stayledger.operators.validation import check_rating, value_reason
from stayledger.schema import MONEY, PROPERTIES, SEQ
from stayledger.sources.database_folder import DatabaseFolder, quarantined
from stayledger.sources.inputs import filter_unprocessed_messages
from stayledger.sources.scratch import truncate_lineage
from stayledger.sources.store import Replace, Write
from stayledger.streaming.tables import KeyedTable, commit_each_batch

CHANGED_PRICES = KeyedTable(
    "changed_prices", ("property_id",), newest_by=("changed_at", SEQ)
)
EDITED_RATINGS = KeyedTable("edited_ratings", ("review_id",), newest_by=(SEQ,))
RATING_TOTALS = KeyedTable("rating_tallies", ("property_id",))
# The property and rating of every stored review, range-partitioned by review ID.
STORED_RATINGS = "stored_ratings"


def update_prices(changes: DataFrame, folder: DatabaseFolder) -> DataStreamWriter:
    """Upsert each property's latest price change by ``sent_at`` into :data:`CHANGED_PRICES`."""
    name = CHANGED_PRICES.name

    def build_writes(batch_df: DataFrame, _: int) -> dict[str, Write]:
        # Valid changes are idempotent, so only deduplicate against the quarantine table.
        new_df = filter_unprocessed_messages(
            batch_df, folder.read_existing(f"quarantine/{name}")
        )
        validated_df = truncate_lineage(
            _validate_price_changes(folder.load(batch_size=batch_df.count()), new_df)
        )
        price = F.col("new_price").try_cast(MONEY).alias("price_per_night")
        change = F.struct(price, F.col("sent_at").alias("changed_at"), SEQ)
        latest_df = (
            validated_df.where(F.col(REASON).isNull())
            .groupBy("property_id")
            .agg(F.max_by(change, F.struct("sent_at", SEQ)).alias("change"))
            .select("property_id", "change.*")
        )
        rejected_df = validated_df.where(F.col(REASON).isNotNull())
        return {
            **CHANGED_PRICES.merge(folder, latest_df),
            **quarantined(name, rejected_df),
        }

    return commit_each_batch(changes, folder, name, build_writes)


def current_prices(folder: DatabaseFolder) -> DataFrame:
    """Return each existing property's latest streamed price, falling back to its stored price.

    Streamed prices are kept separate from the properties table: reports do not see them, and table
    updates do not overwrite them. For a single source of truth, stream changes directly into the
    table with ``follow_stage(changes, folder, stages.NEW_PRICES)``.
    """
    stored = folder.load().properties.select("property_id", "price_per_night")
    if not folder.has(CHANGED_PRICES.name):
        return stored.withColumn("changed_at", F.lit(None).cast("timestamp_ntz"))
    changed_df = CHANGED_PRICES.read(folder).withColumnRenamed(
        "price_per_night", "changed_price"
    )
    price = F.coalesce("changed_price", "price_per_night").alias("price_per_night")
    return stored.join(changed_df, "property_id", "left").select(
        "property_id", price, "changed_at"
    )


def update_ratings(edits: DataFrame, folder: DatabaseFolder) -> DataStreamWriter:
    """Maintain edited ratings and per-property totals, keeping the edit with the highest ``seq``.

    Totals are updated incrementally by subtracting the old rating and adding the new one. They are
    fully recomputed only when another job changes the stored reviews or bookings.
    """
    with folder.lock:
        _refresh_rating_totals(folder)

    def build_writes(batch_df: DataFrame, _: int) -> dict[str, Write]:
        _refresh_rating_totals(folder)
        latest_df = truncate_lineage(
            check_rating(batch_df)
            .where(F.col(REASON).isNull())
            .groupBy("review_id")
            .agg(
                F.max_by("rating", SEQ).alias("new_rating"), F.max(SEQ).alias("new_seq")
            )
        )
        ids_df = latest_df.select("review_id")
        id_count = latest_df.count()
        stored = prefilter_by_keys(
            folder.read(STORED_RATINGS), "review_id", ids_df, id_count
        )
        edited_df = EDITED_RATINGS.read(
            folder, among=broadcast_if_small(ids_df, id_count)
        )
        updates_df = _apply_rating_edits(stored, edited_df).join(latest_df, "review_id")
        updates_df = truncate_lineage(
            updates_df.where(~is_true(F.col(SEQ) >= F.col("new_seq")))
        )

        deltas_df = updates_df.groupBy("property_id").agg(
            (F.count("new_rating") - F.count("rating")).alias("rating_count"),
            (_sum_or_zero("new_rating") - _sum_or_zero("rating")).alias("rating_sum"),
        )
        ratings_df = updates_df.select("review_id", "new_rating", "new_seq").toDF(
            *edited_df.columns
        )
        return EDITED_RATINGS.merge(folder, ratings_df) | RATING_TOTALS.merge(
            folder, deltas_df
        )

    return commit_each_batch(edits, folder, RATING_TOTALS.name, build_writes)


def current_ratings(folder: DatabaseFolder) -> DataFrame:
    """Return each reviewed property's rating count and average as of the last micro-batch."""
    avg_rating = round_mean(F.col("rating_sum"), F.col("rating_count")).alias(
        "avg_rating"
    )
    return RATING_TOTALS.read(folder).select("property_id", "rating_count", avg_rating)


def _validate_price_changes(db: Database, changes: DataFrame) -> DataFrame:
    existing_ids_df = db.values_for(
        PROPERTIES, "property_id", changes.select("property_id")
    )
    flagged_df = flag_existing(
        changes, F.col("property_id"), existing_ids_df, "property_id", "_found"
    )
    metadata_error = first_matching_label(
        {
            reasons.NOT_FOUND: ~F.col("_found"),
            reasons.UNDATED: F.col("sent_at").isNull(),
        }
    )
    price_error = value_reason(
        changes, PROPERTIES, {"price_per_night": F.col("new_price")}
    )
    return flagged_df.withColumn(REASON, F.coalesce(metadata_error, price_error)).drop(
        "_found"
    )


def _refresh_rating_totals(folder: DatabaseFolder) -> None:
    """Recompute rating totals, including all edits so far, if the source files have changed."""
    db = folder.load()
    ratings_df = db.reviews.join(db.bookings, "booking_id").select(
        "review_id", "property_id", "rating"
    )
    fingerprint = hashlib.sha256(
        "\n".join(sorted(ratings_df.inputFiles())).encode()
    ).hexdigest()
    if folder.has(STORED_RATINGS) and folder.note(STORED_RATINGS) == fingerprint:
        return
    stored = truncate_lineage(
        ratings_df.repartitionByRange("review_id").sortWithinPartitions("review_id")
    )
    if folder.has(EDITED_RATINGS.name):
        edited_df = EDITED_RATINGS.read(folder)
    else:
        edited_df = stored.limit(0).select(
            "review_id", "rating", F.lit(None).cast("long").alias(SEQ)
        )
    by_property = _apply_rating_edits(stored, edited_df).groupBy("property_id")
    totals_df = by_property.agg(
        F.count("rating").alias("rating_count"),
        _sum_or_zero("rating").alias("rating_sum"),
    )
    tables = {
        STORED_RATINGS: stored,
        EDITED_RATINGS.name: edited_df,
        RATING_TOTALS.name: totals_df,
    }
    folder.commit(
        {name: Replace(df) for name, df in tables.items()},
        {STORED_RATINGS: fingerprint},
    )


def _apply_rating_edits(stored: DataFrame, edited_df: DataFrame) -> DataFrame:
    """Override stored ratings with their edits. ``seq`` is null for unedited reviews."""
    joined_df = stored.join(
        edited_df.withColumnRenamed("rating", "edited"), "review_id", "left"
    )
    rating = F.when(F.col(SEQ).isNull(), F.col("rating")).otherwise(F.col("edited"))
    return joined_df.withColumn("rating", rating).drop("edited")


def _sum_or_zero(col_name: str) -> Column:
    return F.coalesce(F.sum(col_name), F.lit(0))
