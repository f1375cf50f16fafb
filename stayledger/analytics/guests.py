"""Guest behaviour over time. Bookings are included regardless of status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.database import Database
from stayledger.functions.numbers import ratio
from stayledger.functions.times import month_number, month_start
from stayledger.operators.groups import (
    apply_per_group,
    repartition_by_workload,
    top_per_group,
)
from stayledger.operators.ordering import OrderedGroups, position, lag, running_sum
from stayledger.schema import MONEY_TOTAL


def guest_booking_history(db: Database) -> DataFrame:
    """Number each guest's bookings by check-in date, then id, and add running metrics."""
    bookings = db.bookings.drop("status")
    history = (
        OrderedGroups.by(bookings, "guest_id", ["check_in", "booking_id"])
        .with_running(
            visit_no=position(),
            last_left=lag(F.col("check_out")),
            spend=running_sum(F.col("total_price")),
        )
        .with_repeat_flag("is_return", "property_id")
    )
    return history.rows.select(
        "booking_id",
        "guest_id",
        "visit_no",
        F.datediff("check_in", "last_left").alias("days_since_previous"),
        F.col("spend").cast(MONEY_TOTAL).alias("spend_so_far"),
        "is_return",
    )


def signup_cohort_activity(db: Database) -> DataFrame:
    """Return the share of each monthly signup cohort with a check-in, by month offset."""
    user_cohorts = db.users.where(F.col("created_at").isNotNull()).select(
        F.col("user_id").alias("guest_id"),
        month_start(F.col("created_at")).alias("cohort"),
    )
    cohort_sizes = user_cohorts.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    guest_months = db.bookings.select(
        "guest_id", month_number(F.col("check_in")).alias("month")
    )
    month_offset = (F.col("month") - month_number(F.col("cohort"))).alias(
        "month_offset"
    )
    return (
        guest_months.distinct()
        .join(user_cohorts, "guest_id")
        .groupBy("cohort", month_offset)
        .agg(F.count("*").alias("active_users"))
        .join(cohort_sizes, "cohort")
        .withColumn("active_share", ratio(F.col("active_users"), F.col("cohort_size")))
    )


def also_booked_properties(db: Database, top_n: int, max_basket_size: int) -> DataFrame:
    """For each property, return the ``top_n`` other properties with the most guests in common.

    Guests with more than ``max_basket_size`` distinct properties are excluded as agencies, whose
    bookings do not reflect preference. One extra property detects this, so baskets are capped there.
    """
    bookings = db.bookings.select("guest_id", "property_id")
    capped_size = F.least("count", F.lit(max_basket_size))
    per_guest = bookings.groupBy("guest_id").count()
    row_count, max_pairs = per_guest.agg(
        F.sum("count"), F.sum(capped_size * capped_size)
    ).first()
    visits = repartition_by_workload(
        bookings, row_count or 0, "guest_id", "property_id"
    ).distinct()
    baskets = (
        top_per_group(visits, "guest_id", ["property_id"], max_basket_size + 1)
        .groupBy("guest_id")
        .agg(F.collect_list("property_id").alias("basket"))
        .where(F.size("basket").between(2, max_basket_size))
    )

    def rank_pairs(df: DataFrame) -> DataFrame:
        pair_counts = (
            df.select("property_id", F.explode("basket").alias("other_property_id"))
            .where(F.col("property_id") != F.col("other_property_id"))
            .groupBy("property_id", "other_property_id")
            .agg(F.count("*").alias("shared_guests"))
        )
        order_by = [F.desc("shared_guests"), "other_property_id"]
        return top_per_group(pair_counts, "property_id", order_by, top_n).select(
            "property_id", "position", "other_property_id", "shared_guests"
        )

    # Shuffle baskets as arrays; explode them into pairs only in each property's partition.
    exploded = baskets.select(F.explode("basket").alias("property_id"), "basket")
    return apply_per_group(
        exploded, "property_id", rank_pairs, sized_by=db.bookings, work=max_pairs
    )
