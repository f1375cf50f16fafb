"""Components, shortest paths and PageRank over edge lists, safe for hubs and long chains."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.database import broadcast_if_small
from stayledger.operators.joins import lookup, union_all
from stayledger.sources.scratch import truncate_lineage, scratch_table

# Maximum number of Arrow batches (10,000 edges each by default) a task holds in memory.
BATCHES_IN_MEMORY = 200
# Prune edges to visited nodes once the visits since the last pruning reach this multiple of the
# frontier size.
PASSED_PER_PRUNING = 16


def link_by_shared_value(rows: DataFrame, node: str, value: str) -> DataFrame:
    """Build edges that connect all nodes with the same non-null value.

    Each node links only to the lowest node with that value, so n nodes give n edges, not n^2.
    """
    rows = rows.where(F.col(value).isNotNull()).select(node, value)
    groups = rows.groupBy(value).agg(
        F.min(node).alias("_lowest"), F.count("*").alias("_size")
    )
    linked = lookup(rows, groups.where(F.col("_size") > 1), value, "inner")
    return linked.select(node, "_lowest")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (the lowest node id in it) and component ``size``.

    ``edges`` has two id columns; nodes with no edge to another node are omitted. Uses the
    alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), in which a chain needs logarithmically many passes. A component
    is excluded from further passes once it has converged to a star.
    """
    id_cols = edges.columns
    edges = edges.select(
        F.greatest(*id_cols).alias("high"), F.least(*id_cols).alias("low")
    )
    edges = scratch_table(edges.where(F.col("high") != F.col("low")).distinct())
    stars = []
    while True:
        active_nodes = scratch_table(_non_star_nodes(edges))
        if active_nodes.isEmpty():
            break
        stars.append(lookup(edges, active_nodes, "low", "left_anti"))
        edges = scratch_table(
            _local_stars(_small_star(_large_star(edges, active_nodes)))
        )

    members = union_all([*stars, edges]).toDF("node", "component")
    if stars:
        members = scratch_table(members)
    sizes = members.groupBy("component").agg((F.count("*") + 1).alias("size"))
    roots = sizes.withColumn("node", F.col("component"))
    return lookup(members, sizes, "component").unionByName(roots)


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return a shortest path to each ``node`` reachable from ``sources`` over undirected ``edges``.

    ``hops`` is the distance in edges, ``via`` the lowest neighbour that is one hop closer, and
    ``path`` the resulting sequence of nodes. Both inputs contain only id columns.

    Runs a breadth-first search with no depth limit. A neighbour of the frontier is either
    unvisited or in one of the last two levels, so earlier levels never need to be checked.
    """
    src, dst = edges.columns
    directions = F.array(
        F.struct(src, dst), F.struct(F.col(dst).alias(src), F.col(src).alias(dst))
    )
    adjacency = scratch_table(edges.select(F.inline(directions)).toDF("via", "node"))
    source_nodes = (
        sources.toDF("node").distinct().withColumn("via", F.lit(None).cast("long"))
    )
    frontier = scratch_table(source_nodes.withColumn("path", F.array("node")))
    prev_frontier, prev_count = frontier.limit(0), 0
    pruned = []
    visited = []
    visited_count = 0
    path_length = 1

    while count := frontier.count():
        if visited_count >= PASSED_PER_PRUNING * count:
            pruned.append(scratch_table(union_all(visited)))
            pruned_nodes = broadcast_if_small(pruned[-1].select("node"), visited_count)
            adjacency = scratch_table(adjacency.join(pruned_nodes, "node", "left_anti"))
            visited, visited_count = [], 0
        paths = broadcast_if_small(
            frontier.drop("via").toDF("via", "path"), count * path_length
        )
        seen = broadcast_if_small(
            frontier.union(prev_frontier).select("node"), count + prev_count
        )
        expanded = adjacency.join(paths, "via").join(seen, "node", "left_anti")
        path = F.array_append(F.min_by("path", "via"), F.col("node")).alias("path")
        reached = scratch_table(
            expanded.groupBy("node").agg(F.min("via").alias("via"), path)
        )
        visited = [*visited, frontier]
        visited_count = visited_count + count
        prev_frontier = frontier
        prev_count = count
        frontier = reached
        path_length = path_length + 1

    all_paths = union_all([*pruned, *visited, frontier])
    return all_paths.select("node", (F.size("path") - 1).alias("hops"), "via", "path")


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` after ``iterations`` from uniform scores.

    ``edges`` has one row per ``source`` and ``target``, with a ``weight``, and is read several
    times. A dangling node (one with no outgoing edges) distributes its score over all nodes.

    Each iteration gives every node the same base score, which then propagates along the edges. A
    final score is therefore the last base plus all earlier ones, each propagated one hop per
    iteration since, so the loop only has to propagate a uniform amount. After the first hop, this
    skips the many edges from nodes with no incoming edges, and no iteration waits for a global sum.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    share = (damping * F.col("weight") / F.col("total")).alias("share")
    transitions = lookup(edges, out_weights, "source").select("source", "target", share)

    def propagate(scored_edges: DataFrame) -> DataFrame:
        inflow = F.sum(F.col("share") * F.col("amount")).alias("amount")
        return truncate_lineage(
            scored_edges.groupBy("target").agg(inflow).toDF("source", "amount")
        )

    hop_dfs = [propagate(transitions.withColumn("amount", F.lit(1.0)))]
    # Not cached by source: a fixed partitioning would pin all edges of a hub to one task.
    active_edges = scratch_table(lookup(transitions, hop_dfs[0], "source", "left_semi"))
    while len(hop_dfs) < iterations:
        hop_dfs.append(propagate(active_edges.join(hop_dfs[-1], "source")))
    contributions = union_all(
        df.withColumn("hops", F.lit(n)) for n, df in enumerate(hop_dfs, 1)
    )

    mass_by_hop = dict(contributions.groupBy("hops").agg(F.sum("amount")).collect())
    bases = F.lit(
        _base_scores_by_iteration(mass_by_hop, max(nodes.count(), 1), iterations)
    )
    inflows = contributions.groupBy(F.col("source").alias("node")).agg(
        F.sum(F.col("amount") * F.get(bases, "hops")).alias("inflow")
    )
    score = bases[0] + F.coalesce("inflow", F.lit(0.0))
    return nodes.join(inflows, "node", "left").select(
        *nodes.columns, score.alias("score")
    )


def _base_scores_by_iteration(
    mass_by_hop: dict[int, float], node_count: int, iterations: int
) -> list[float]:
    """Return the base score of each iteration, latest first.

    ``mass_by_hop`` is the total score that a base of 1 yields after each hop. Scores sum to 1, so
    each base evenly distributes the mass that does not arrive along an edge.
    """
    bases = []
    for _ in range(iterations + 1):
        inflow = sum(
            base * mass_by_hop.get(hops, 0) for hops, base in enumerate(bases, start=1)
        )
        bases.insert(0, (1 - inflow) / node_count)
    return bases


def _non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that keep their component from being a star, as ``low``, with ``lowest``.

    In a star, every high endpoint has degree 1. ``lowest`` is the minimum id among a node and its
    neighbours.
    """
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("high"))
    non_leaves = (
        endpoints.groupBy("high").count().where(F.col("count") > 1).select("high")
    )
    non_star = lookup(edges, non_leaves, "high", "left_semi")
    nodes = non_star.select(
        F.explode(F.array("high", "low")).alias("node"), "low"
    ).groupBy("node")
    return nodes.agg(F.min("low")).toDF("low", "lowest")


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return edges whose low endpoint is in ``nodes``, rewired to that node's lowest neighbour."""
    return lookup(edges, nodes, "low", "inner").select(
        "high", F.col("lowest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the lowest of them."""
    with_lowest = lookup(
        edges, edges.groupBy("high").agg(F.min("low").alias("lowest")), "high"
    )
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return with_lowest.select(
        high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _local_stars(edges: DataFrame) -> DataFrame:
    """Collapse edges within a partition into stars using union-find, preserving connectivity.

    The remaining edges span fewer partitions as the loop proceeds, so this saves most late passes.
    """

    def collapse_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_IN_MEMORY)):
            table = pa.Table.from_batches(chunk)
            nodes, endpoints = np.unique(
                np.concatenate(table.columns), return_inverse=True
            )
            endpoints = endpoints.reshape(2, -1)
            root = np.arange(len(nodes))
            while (root[endpoints[0]] != root[endpoints[1]]).any():
                np.minimum.at(
                    root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
                )
                while (root != root[root]).any():
                    root = root[root]
            is_leaf = nodes != nodes[root]
            yield pa.record_batch(
                [nodes[is_leaf], nodes[root][is_leaf]], names=table.column_names
            )

    return edges.mapInArrow(collapse_edges, edges.schema)
