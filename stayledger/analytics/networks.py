"""User graph analytics: duplicate accounts, mutual bookings, referral paths and trust scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.analytics.summaries import (
    join_bookings_to_properties,
    reviews_per_booking,
)
from stayledger.database import Database
from stayledger.functions.text import ascii_lower
from stayledger.operators.graphs import (
    connected_components,
    link_by_shared_value,
    page_rank,
    shortest_paths,
)
from stayledger.sources.scratch import truncate_lineage, scratch_table

MIN_PHONE_DIGITS = 7
GOOD_RATINGS = (4, 5)
DAMPING = 0.85


def duplicate_accounts(db: Database) -> DataFrame:
    """Assign each user a ``person_id``, the lowest id in its connected component of accounts.

    Accounts are linked if their emails match after trimming and ASCII lowercasing, or their
    phone numbers have the same digits. Blank emails and short phone numbers are ignored.
    """
    email = ascii_lower(F.trim("email"))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    contacts = F.array(
        F.when(F.trim("email") != "", F.concat(F.lit("email "), email)),
        F.when(F.length(digits) >= MIN_PHONE_DIGITS, F.concat(F.lit("phone "), digits)),
    )
    user_contacts = db.users.select("user_id", F.explode(contacts).alias("contact"))
    components = connected_components(
        link_by_shared_value(user_contacts, "user_id", "contact")
    )
    return db.users.join(components, F.col("user_id") == F.col("node"), "left").select(
        "user_id",
        F.coalesce("component", "user_id").alias("person_id"),
        F.coalesce("size", F.lit(1)).alias("account_count"),
    )


def mutual_booking_rings(db: Database) -> DataFrame:
    """Find rings: connected components of users who have booked each other's properties."""
    guest, host = F.col("guest_id"), F.col("host_id")
    mutual_edges = truncate_lineage(
        join_bookings_to_properties(db, "host_id")
        .where(guest != host)
        .groupBy(
            F.least(guest, host).alias("one"), F.greatest(guest, host).alias("other")
        )
        .agg((F.bool_or(guest < host) & F.bool_or(guest > host)).alias("mutual"))
        .where("mutual")
        .drop("mutual")
    )
    by_node = mutual_edges.select(
        F.explode(F.array("one", "other")).alias("node")
    ).groupBy("node")
    rings = connected_components(mutual_edges).join(by_node.count(), "node")
    return rings.toDF("user_id", "ring_id", "ring_size", "partner_count")


def referral_paths(db: Database, start_user_id: int | None = None) -> DataFrame:
    """Return the shortest path from the start user to every user, or null if unreachable.

    Two existing users share an edge if either has booked with the other. The start defaults to
    the existing user who hosts the most properties, with ties broken by lowest id.
    """
    users = db.users.select("user_id")
    if start_user_id is None:
        property_counts = db.properties.groupBy(
            F.col("host_id").alias("user_id")
        ).count()
        ranked = users.join(property_counts, "user_id", "left").orderBy(
            F.desc("count"), "user_id"
        )
        start_user = ranked.limit(1).select("user_id")
    else:
        start_user = users.where(F.col("user_id") == start_user_id)
        if start_user.isEmpty():
            raise ValueError(f"there is no user {start_user_id}")

    guest, host = F.col("guest_id"), F.col("host_id")
    edges = (
        join_bookings_to_properties(db, "host_id")
        .where(guest != host)
        .select(
            F.least(guest, host).alias("one"), F.greatest(guest, host).alias("other")
        )
        .distinct()
        .join(users.toDF("one"), "one")
        .join(users.toDF("other"), "other")
    )
    paths = shortest_paths(edges, start_user).toDF(
        "user_id", "hops", "via_user_id", "path"
    )
    path_string = F.array_join(F.col("path").cast("array<string>"), ",")
    return users.join(paths.withColumn("path", path_string), "user_id", "left")


def host_trust_scores(db: Database, iterations: int) -> DataFrame:
    """Run PageRank over all users, weighting guest-to-host edges by positive review count."""
    users = db.users.select(F.col("user_id").alias("node"))
    edges = scratch_table(
        reviews_per_booking(db.reviews.where(F.col("rating").isin(*GOOD_RATINGS)))
        .join(db.bookings, "booking_id")
        .join(db.properties, "property_id")
        .where(F.col("guest_id") != F.col("host_id"))
        .groupBy(F.col("guest_id").alias("source"), F.col("host_id").alias("target"))
        .agg(F.sum("review_count").alias("weight"))
        .join(users.toDF("source"), "source")
        .join(users.toDF("target"), "target")
    )
    in_weights = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("votes")
    )
    scores = page_rank(users, edges, iterations, DAMPING).join(
        in_weights, "node", "left"
    )
    return scores.select(
        F.col("node").alias("user_id"),
        F.coalesce("votes", F.lit(0)).alias("votes_received"),
        "score",
    )
