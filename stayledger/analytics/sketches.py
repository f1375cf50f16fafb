"""Sketch-based approximations of metrics that would need a large shuffle to compute exactly."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.analytics.summaries import join_bookings_to_properties
from stayledger.database import Database
from stayledger.operators.counter import bookings_per_property
from stayledger.operators.joins import union_all
from stayledger.schema import MONEY, TABLES

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_PRECISION = 14
# A theta sketch keeps the 2^14 lowest hashes (128 KB) and is exact up to that cardinality.
SET_PRECISION = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Table-wide sketches are merged in two stages so that no single task receives all of them.
SKETCHES_PER_MERGE = 500


def city_guest_sketches(db: Database) -> DataFrame:
    """Return the booking count and an HLL sketch of ``guests`` per city and check-in year."""
    return (
        join_bookings_to_properties(db, "city")
        .groupBy("city", F.year("check_in").alias("year"))
        .agg(
            F.count("*").alias("booking_count"),
            F.hll_sketch_agg("guest_id", DISTINCT_PRECISION).alias("guests"),
        )
    )


def city_guest_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct guests per city and year. A null year marks the all-years rollup.

    ``sketches`` may hold several rows for a city and year, such as one from each daily run.
    """
    return sketches.groupingSets([["city", "year"], ["city"]], "city", "year").agg(
        F.sum("booking_count").alias("booking_count"),
        F.hll_sketch_estimate(F.hll_union_agg("guests")).alias("guest_estimate"),
    )


def city_guest_sets(db: Database, precision: int = SET_PRECISION) -> DataFrame:
    """Build a theta sketch of ``guests`` per city and check-in year, for use in set operations."""
    by_year = join_bookings_to_properties(db, "city").groupBy(
        "city", F.year("check_in").alias("year")
    )
    return by_year.agg(F.theta_sketch_agg("guest_id", precision).alias("guests"))


def guest_retention(sketches: DataFrame, precision: int = SET_PRECISION) -> DataFrame:
    """Estimate how many guests each city ``kept``, ``won`` and ``lost`` year over year.

    A year is included if it or the previous year has guests, up to the latest year of any city.
    Errors are relative to the union of both years' guests. ``sketches`` may hold several rows for a
    city and year, such as one from each daily run.
    """
    year_offset = F.col("age")
    shifted = sketches.withColumn("age", F.explode(F.lit([0, 1])))
    shifted = shifted.withColumn("year", F.col("year") + year_offset)
    max_year = sketches.agg(F.max("year")).scalar()
    current, previous = (
        F.theta_union_agg(F.when(year_offset == n, F.col("guests")), precision)
        for n in (0, 1)
    )
    segments = {
        "kept": F.theta_intersection(current, previous),
        "won": F.theta_difference(current, previous),
        "lost": F.theta_difference(previous, current),
    }
    estimates = [
        F.theta_sketch_estimate(sketch).alias(name) for name, sketch in segments.items()
    ]
    return (
        shifted.where(F.col("year") <= max_year).groupBy("city", "year").agg(*estimates)
    )


def booking_price_quantiles(db: Database) -> DataFrame:
    """Estimate booking price quantiles per city. Each is an observed price, not interpolated."""
    cents = (F.col("total_price") * 100).cast("long")
    estimates = F.percentile_approx(cents, list(QUANTILES.values()), QUANTILE_ACCURACY)
    quantile_columns = [
        (F.col("cents")[index].cast("decimal(12,0)") / 100).cast(MONEY).alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    return (
        join_bookings_to_properties(db, "city")
        .where(F.col("total_price").isNotNull())
        .groupBy("city")
        .agg(F.count("*").alias("priced_count"), estimates.alias("cents"))
        .select("city", "priced_count", *quantile_columns)
    )


def find_heavy_hitters(db: Database, share: float) -> DataFrame:
    """Find every property, guest and host with at least ``share`` of all bookings.

    False positives are possible, but none has less than half of ``share``. Guest counts come from a
    frequent-items sketch with an error of at most ``share / 4``. Host counts need per-property
    counts anyway, so both of those are exact.
    """
    per_property = bookings_per_property(db.bookings)
    per_host = (
        per_property.join(db.properties.select("property_id", "host_id"), "property_id")
        .groupBy("host_id")
        .agg(F.sum("booking_count"))
    )
    counts_by_kind = {
        "property": per_property,
        "guest": _estimate_frequent_values(db.bookings, "guest_id", error=share / 4),
        "host": per_host,
    }
    estimates = union_all(
        counts.toDF("entity_id", "booking_estimate").select(
            F.lit(kind).alias("kind"), "*"
        )
        for kind, counts in counts_by_kind.items()
    )
    total_bookings = db.bookings.select(F.count("*")).scalar()
    return estimates.where(F.col("booking_estimate") >= total_bookings * (0.75 * share))


def column_profile(db: Database) -> DataFrame:
    """Compute exact row and null counts and approximate distinct counts in one pass per table."""
    return union_all(_profile_table(db[spec].rows, spec.name) for spec in TABLES)


def _merge_group() -> Column:
    return F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE).alias("_merge_group")


def _estimate_frequent_values(df: DataFrame, column: str, error: float) -> DataFrame:
    # The sketch's error is at most 3.5 / map size of the row count, and its load factor is 0.75.
    max_items = math.ceil(0.75 * 3.5 / error)
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items}), {max_items})"
    )
    return (
        df.select(_merge_group(), column)
        .groupBy("_merge_group")
        .agg(F.expr(f"approx_top_k_accumulate({column}, {max_items})").alias("sketch"))
        .groupBy(F.lit(column).alias("column_name"))
        .agg(top_k.alias("top"))
        .select(F.inline("top"))
    )


def _profile_table(df: DataFrame, table_name: str) -> DataFrame:
    columns = df.columns
    # Hash the values so that the sketch accepts every data type and does not skip empty strings.
    hashes = [
        F.when(F.col(name).isNotNull(), F.xxhash64(name)).alias(name)
        for name in columns
    ]
    partial_aggs = (
        df.select(_merge_group(), *hashes)
        .groupBy("_merge_group")
        .agg(
            F.count("*").alias("_rows"),
            *[F.count(name).alias(f"{name}_filled") for name in columns],
            *[
                F.hll_sketch_agg(name, DISTINCT_PRECISION).alias(name)
                for name in columns
            ],
        )
    )
    row_count = F.coalesce(F.sum("_rows"), F.lit(0))
    column_stats = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            row_count.alias("row_count"),
            (row_count - F.coalesce(F.sum(f"{name}_filled"), F.lit(0))).alias(
                "null_count"
            ),
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias("distinct_estimate"),
        )
        for name in columns
    ]
    return partial_aggs.agg(F.array(*column_stats).alias("findings")).select(
        F.inline("findings")
    )
