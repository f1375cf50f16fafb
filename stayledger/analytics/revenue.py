"""Revenue by city, property, host and period. Bookings are included regardless of status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.analytics.summaries import (
    join_bookings_to_properties,
    aggregate_income_by,
    income_per_property,
)
from stayledger.database import Database
from stayledger.functions.numbers import money_sum, ratio
from stayledger.functions.stays import dates_in_order, nights
from stayledger.functions.times import month_start
from stayledger.operators.groups import top_per_group
from stayledger.operators.intervals import step_spans
from stayledger.operators.joins import union_all
from stayledger.operators.ordering import OrderedGroups, position, running_sum
from stayledger.schema import MONEY_TOTAL


def revenue_by_city_and_month(db: Database) -> DataFrame:
    """Aggregate bookings and revenue by city and check-in month, with subtotals and a grand total.

    ``level`` distinguishes subtotals from the null city group, which includes unknown properties.
    """
    aggs = [
        F.count("*").alias("booking_count"),
        money_sum("total_price").alias("revenue"),
    ]
    month = month_start(F.col("check_in")).alias("month")
    monthly = (
        join_bookings_to_properties(db, "city", how="left")
        .groupBy("city", month)
        .agg(*aggs)
    )
    level = F.when(F.grouping("month") == 1, "city").when(
        F.grouping("city") == 1, "month"
    )
    subtotals = monthly.groupingSets(
        [["city", "month"], ["city"], ["month"]], "city", "month"
    ).agg(
        level.otherwise("city_month").alias("level"),
        F.sum("booking_count").alias("booking_count"),
        money_sum("revenue").alias("revenue"),
    )
    # Computed separately because an empty grouping set returns no row for an empty table.
    grand_total = db.bookings.agg(F.lit("total").alias("level"), *aggs)
    return union_all([subtotals, grand_total]).select(
        "level", "city", "month", "booking_count", "revenue"
    )


def top_properties_per_city(db: Database, top_n: int) -> DataFrame:
    """Return each city's ``top_n`` properties by income, with ties broken by lowest id.

    Properties without a priced booking are excluded.
    """
    incomes = income_per_property(db.bookings).where(F.col("total_income").isNotNull())
    with_income = db.properties.select("property_id", "title", "city").join(
        incomes, "property_id"
    )
    ranked = top_per_group(
        with_income, "city", [F.desc("total_income"), "property_id"], top_n
    )
    return ranked.select("city", "position", "property_id", "title", "total_income")


def host_revenue_concentration(db: Database) -> DataFrame:
    """Rank hosts with a priced booking by income, adding cumulative income and share of total."""
    income = F.col("total_income")
    hosts = aggregate_income_by(db.properties, db.bookings, "host_id").where(
        income.isNotNull()
    )
    ranking = OrderedGroups.whole(
        hosts.select("host_id", income, (-income).alias("descending")),
        ["descending", "host_id"],
    )
    grand_total = ranking.rows.select(F.sum(income)).scalar()
    return ranking.with_running(
        position=position(), so_far=running_sum(income)
    ).rows.select(
        "host_id",
        "position",
        income,
        F.col("so_far").cast(MONEY_TOTAL).alias("running_income"),
        ratio(F.col("so_far"), grand_total).alias("running_share"),
    )


def nightly_city_revenue(db: Database) -> DataFrame:
    """Return revenue per city and night, prorating each booking's price in whole cents.

    The remainder goes to the last night. Each booking emits only three deltas, whatever its length.
    """
    cents = F.coalesce((F.col("total_price") * 100).cast("long"), F.lit(0))
    nightly_cents = F.call_function("div", cents, nights())
    remainder = cents % nights()
    has_price = F.col("total_price").isNotNull().cast("int")

    def build_delta(stay_delta: int, amount: Column) -> dict[str, Column]:
        return {
            "stay_count": F.lit(stay_delta),
            "priced": has_price * stay_delta,
            "cents": amount,
        }

    deltas = [
        (F.col("check_in"), build_delta(1, nightly_cents)),
        (F.date_sub("check_out", 1), build_delta(0, remainder)),
        (F.col("check_out"), build_delta(-1, -nightly_cents - remainder)),
    ]
    spans = step_spans(
        join_bookings_to_properties(db, "city").where(dates_in_order()), "city", deltas
    )
    revenue = (F.col("cents").cast("decimal(20,0)") / 100).cast(MONEY_TOTAL)
    return spans.where(F.col("stay_count") > 0).select(
        "city",
        F.explode(F.sequence("start", F.date_sub("end", 1))).alias("night"),
        "stay_count",
        F.when(F.col("priced") > 0, revenue).alias("revenue"),
    )
