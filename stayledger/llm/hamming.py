"""Cluster 64-bit fingerprints by Hamming distance with locality-sensitive hashing.

Fingerprints that are equal under a bit mask share a bucket in that mask's hash table. Covering
masks guarantee that any two fingerprints within the radius share a bucket in at least one table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm.components import compose_labels, label_components, relabel
from stayledger.llm.frames import broadcast_if_small, stored, bloom_prefilter
from stayledger.operators.groups import repartition_by_workload
from stayledger.operators.joins import lookup
from stayledger.sources.scratch import scratch_table

BITS = 64
# Buckets with more members than this are split into slices to spread the search across tasks.
SLICE_MEMBERS = 256


def covering_masks(radius: int) -> list[int]:
    """Return the 2^(radius + 1) - 1 covering masks for ``radius``.

    See Pagh, "Locality-sensitive hashing without false negatives". Each bit position maps to a
    non-zero vector of radius + 1 bits, and the mask for a vector v keeps the positions that are not
    orthogonal to v. Any ``radius`` vectors share a non-zero orthogonal vector, whose mask therefore
    clears every position in which a pair within the radius differs.
    """
    vectors = range(1, 2 ** (radius + 1))
    vector_by_bit = [vectors[bit % len(vectors)] for bit in range(BITS)]
    return [
        sum(
            1 << bit
            for bit in range(BITS)
            if (vector_by_bit[bit] & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def cluster_by_hamming_distance(
    fingerprints_df: DataFrame,
    masks: Sequence[int],
    radius: int,
    verify_pairs: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the ``component`` of every ``node`` that is connected to another node.

    ``fingerprints_df`` is a materialised table with a long ``node`` and one ``fingerprint`` per
    row. Two nodes share an edge if any pair of their fingerprints differs in at most ``radius``
    bits and ``verify_pairs`` accepts them. That callback takes a materialised table of node pairs
    ``a`` and ``b``, and returns a materialised subset of its rows.

    The components are exact, but a large cluster of near-duplicates is never expanded into all its
    pairs. Each bucket member is first compared only with the bucket's pivot, which connects nearly
    all of such a cluster. Only members that are still in different components are then compared.
    Without ``verify_pairs``, only one edge is materialised for each such pair of components.
    """
    members_df = _shared_buckets(fingerprints_df, masks, radius)
    n_members = members_df.count()
    near_pivot_df = members_df.where(
        _hamming_distance("fingerprint", "pivot_fingerprint") <= radius
    )
    pivot_edges_df = near_pivot_df.select(
        F.col("pivot").alias("a"), F.col("node").alias("b")
    ).distinct()
    pivot_edges_df = stored(pivot_edges_df, n_members)
    initial_labels_df = label_components(
        verify_pairs(pivot_edges_df) if verify_pairs else pivot_edges_df
    )
    label_lookup_df = broadcast_if_small(initial_labels_df)

    # In a bucket of two, the only pair has already been compared through the pivot.
    unresolved_df = members_df.where(F.col("size") > 2).withColumn(
        "component", F.col("node")
    )
    unresolved_df = relabel(unresolved_df, "component", label_lookup_df)
    cross_edges_df = _find_cross_component_pairs(
        unresolved_df, n_members, masks, radius
    )
    endpoint_cols = ["a_component", "b_component"]
    if verify_pairs:
        cross_edges_df = verify_pairs(scratch_table(cross_edges_df.distinct()))
    else:
        cross_edges_df = scratch_table(cross_edges_df.select(endpoint_cols).distinct())
    merged_labels_df = label_components(
        cross_edges_df.select(endpoint_cols).toDF("a", "b")
    )
    new_labels_df = merged_labels_df.join(label_lookup_df, "node", "left_anti")
    return scratch_table(
        compose_labels(
            initial_labels_df, broadcast_if_small(merged_labels_df)
        ).unionByName(new_labels_df)
    )


def _hamming_distance(left: str, right: str) -> Column:
    return F.bit_count(F.col(left).bitwiseXOR(F.col(right)))


def _bucket_key(fingerprint_col: str, mask: int) -> Column:
    """Combine a hash table's mask and the masked fingerprint bits into a single long key.

    Key collisions between tables only cause extra comparisons.
    """
    signed_mask = F.lit(mask - (mask >> (BITS - 1) << BITS)).cast("long")
    return (
        F.col(fingerprint_col)
        .bitwiseAND(signed_mask)
        .bitwiseXOR(F.xxhash64(signed_mask))
    )


def _shared_buckets(
    fingerprints_df: DataFrame, masks: Sequence[int], radius: int
) -> DataFrame:
    """Return each ``bucket``'s non-pivot members, with its ``size`` and ``pivot`` (lowest node)."""
    bucket_keys = F.array(*(_bucket_key("fingerprint", mask) for mask in masks))
    entries_df = fingerprints_df.select(
        "node", "fingerprint", F.explode(bucket_keys).alias("bucket")
    )
    # Most buckets of two are false positives, which the XOR of their fingerprints reveals. Folding
    # it to 32 bits makes the shuffle cheaper and never overestimates the distance.
    folded = (
        F.shiftright("fingerprint", 32)
        .bitwiseXOR(F.col("fingerprint"))
        .bitwiseAND(2**32 - 1)
    )
    # With radius 0, buckets hold only equal fingerprints, so there are no false positives.
    distance_bound = F.bit_count(F.bit_xor(folded)) if radius else F.lit(0)
    n_entries = fingerprints_df.count() * len(masks)
    # Full fingerprints are mostly unique, so map-side aggregation would only waste memory.
    agg_input_df = (
        entries_df
        if radius
        else repartition_by_workload(entries_df.select("bucket"), n_entries, "bucket")
    )
    bucket_stats_df = agg_input_df.groupBy("bucket").agg(
        F.count("*").alias("size"), distance_bound.alias("differences")
    )
    candidates_df = bucket_stats_df.where(
        f"size > 2 OR (size = 2 AND differences <= {radius:d})"
    )
    buckets_df = stored(candidates_df.drop("differences"), n_entries)
    members_df = scratch_table(
        bloom_prefilter(entries_df, buckets_df, "bucket").join(buckets_df, "bucket")
    )
    pivots_df = members_df.groupBy("bucket").agg(
        F.min("node").alias("pivot"),
        F.min_by("fingerprint", "node").alias("pivot_fingerprint"),
    )
    return stored(
        lookup(members_df, pivots_df, "bucket").where("node != pivot"),
        members_df.count(),
    )


def _find_cross_component_pairs(
    members_df: DataFrame, max_rows: int, masks: Sequence[int], radius: int
) -> DataFrame:
    """Find pairs ``a``, ``b`` within ``radius`` that share a bucket but not a component.

    Every such pair has an endpoint outside its bucket's largest component, so only those members
    are used as probes. Each bucket is split into slices, and each probe is replicated to all of
    them. A pair is emitted only for the first hash table in which it shares a bucket.
    """
    component_sizes_df = members_df.groupBy("bucket", "component").count()
    largest_df = component_sizes_df.groupBy("bucket").agg(
        F.max(F.struct("count", "component")).alias("largest")
    )
    n_slices = F.ceil(F.col("size") / SLICE_MEMBERS)

    def prepare_join_side(df: DataFrame, side: str, slice_id: Column) -> DataFrame:
        projected_df = df.select("bucket", slice_id, "node", "fingerprint", "component")
        return projected_df.toDF(
            "bucket", "slice", side, f"{side}_fingerprint", f"{side}_component"
        )

    outside_largest_df = lookup(members_df, largest_df, "bucket").where(
        "component != largest.component"
    )
    probes_df = prepare_join_side(
        stored(outside_largest_df, max_rows),
        "a",
        F.explode(F.sequence(F.lit(0), n_slices - 1)),
    )
    candidates_df = prepare_join_side(
        members_df, "b", F.pmod(F.xxhash64("node"), n_slices)
    )
    bucket_keys = [
        [_bucket_key(f"{side}_fingerprint", mask) for side in "ab"] for mask in masks
    ]
    pairs_df = probes_df.join(candidates_df, ["bucket", "slice"]).where(
        (F.col("a_component") != F.col("b_component"))
        & (_hamming_distance("a_fingerprint", "b_fingerprint") <= radius)
        & (F.coalesce(*(F.when(a == b, a) for a, b in bucket_keys)) == F.col("bucket"))
    )
    return pairs_df.select(
        F.least("a", "b").alias("a"),
        F.greatest("a", "b").alias("b"),
        F.least("a_component", "b_component").alias("a_component"),
        F.greatest("a_component", "b_component").alias("b_component"),
    )
