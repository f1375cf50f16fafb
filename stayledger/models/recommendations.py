"""Properties to recommend to each guest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.database import Database
from stayledger.functions.text import spelling_key
from stayledger.operators.groups import (
    apply_per_group,
    repartition_by_workload,
    top_per_group,
)
from stayledger.operators.ids import assign_ids
from stayledger.operators.joins import lookup, union_all
from stayledger.operators.ordering import OrderedGroups, position
from stayledger.session import get_shuffle_partitions
from stayledger.sources.scratch import scratch_table

# Everybody's bookings count as this many of the guest's own.
POPULARITY_WEIGHT = 2.0
# A single visit to a city may be chance, so this much is taken off the visits to each.
PRIOR_VISITS = 0.5
_RANKS_PER_BLOCK = 1000
_TOP_RANKS = 1000


def recommend_properties(db: Database, cutoff: date, count: int) -> DataFrame:
    """``count`` stored properties, new to them, for each guest who arrived before ``cutoff``.

    Guests go back to cities they like, and pick among a city's properties as others do. So a
    property scores the guest's liking for its city times its share of that city's guests, plus
    the crowd's weight times its share of all guests.

    Guests are never paired with all properties. Scores fall along the popularity ranking of each
    city and of the whole market, so the best ones are certain to lie within ``count`` places of
    the top of those rankings, plus one place for each property that the guest knows already.
    """
    city = F.xxhash64(spelling_key(F.col("city"))).alias("city")
    homes = db.properties.select("property_id", city)
    past = db.bookings.where(F.col("check_in") < cutoff).select(
        "guest_id", "property_id"
    )
    past = repartition_by_workload(past, past.count(), "guest_id", "property_id")
    visits = scratch_table(past.distinct().join(homes, "property_id"))
    n_visits = visits.count()
    ranking = _rank_by_popularity(homes, visits)

    by_city = repartition_by_workload(visits, n_visits, "guest_id", "city").groupBy(
        "guest_id", "city"
    )
    cities = scratch_table(by_city.agg(F.count("*").alias("known")))
    n_cities = cities.count()
    by_guest = repartition_by_workload(cities, n_cities, "guest_id").groupBy("guest_id")
    guests = scratch_table(by_guest.agg(F.sum("known").alias("known")))
    n_nearby = n_visits + count * n_cities
    n_popular = n_visits + count * guests.count()
    reach = F.col("known") + count

    crowd = POPULARITY_WEIGHT * F.col("market_share")
    taste = (F.col("known") - PRIOR_VISITS) * F.col("city_share")
    nearby = lookup(
        _explode_ranks(cities, reach, "city_place"),
        ranking,
        ["city", "city_place"],
        "inner",
    )
    # Every guest asks for the first places, so a fixed number of them is broadcast.
    wanted = _explode_ranks(guests, reach, "market_place")
    leads = F.col("market_place") <= _TOP_RANKS
    popular = union_all(
        [
            wanted.where(leads).join(F.broadcast(ranking.where(leads)), "market_place"),
            lookup(wanted.where(~leads), ranking, "market_place", "inner"),
        ]
    )
    candidates = union_all(
        [
            nearby.select("guest_id", "property_id", (crowd + taste).alias("score")),
            popular.select("guest_id", "property_id", crowd.alias("score")),
            visits.select("guest_id", "property_id", F.lit(True).alias("is_known")),
        ]
    )

    def best(rows: DataFrame) -> DataFrame:
        fresh = (
            rows.groupBy("guest_id", "property_id")
            .agg(F.max("score").alias("score"), F.max("is_known").alias("is_known"))
            .where(F.col("is_known").isNull())
        )
        top = top_per_group(fresh, "guest_id", [F.desc("score"), "property_id"], count)
        return top.select("guest_id", "position", "property_id")

    n_candidates = n_nearby + n_popular + n_visits
    return apply_per_group(
        candidates, "guest_id", best, sized_by=visits, work=n_candidates
    )


def _rank_by_popularity(homes: DataFrame, visits: DataFrame) -> DataFrame:
    """Each property's place and share of guests, in its city and in the whole market."""
    guests = F.coalesce("count", F.lit(0))
    counted = homes.join(
        visits.groupBy("property_id").count(), "property_id", "left"
    ).select(
        "property_id",
        "city",
        guests.alias("guests"),
        F.struct(-guests, "property_id").alias("order"),
    )
    market = assign_ids(counted, "market_place", 0, "order").rows
    ranked = OrderedGroups.by(market, "city", ["market_place"]).with_running(
        city_place=position()
    )
    city_guests = market.groupBy("city").agg(F.sum("guests").alias("city_guests"))
    return scratch_table(
        lookup(ranked.rows, city_guests, "city").select(
            "property_id",
            "city",
            "city_place",
            "market_place",
            (F.col("guests") / F.greatest("city_guests", F.lit(1))).alias("city_share"),
            (F.col("guests") / max(visits.count(), 1)).alias("market_share"),
        )
    )


def _explode_ranks(rows: DataFrame, last: Column, name: str) -> DataFrame:
    """Repeats each row for the places from 1 to ``last``, an agency's blocks in different tasks."""
    starts = F.sequence(F.lit(1), last, F.lit(_RANKS_PER_BLOCK))
    blocks = rows.withColumn("_start", F.explode(starts)).repartition(
        get_shuffle_partitions(rows.sparkSession), "guest_id", "_start"
    )
    block = F.sequence("_start", F.least(F.col("_start") + _RANKS_PER_BLOCK - 1, last))
    return blocks.withColumn(name, F.explode(block))
