"""Connected components using only joins and aggregations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm.frames import broadcast_if_small, stored

# Edges mostly form stars around their lowest node, which these first passes contract immediately.
PASSES_BY_NODE_ORDER = 3


def label_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component``, identified by a member node.

    ``edges_df`` is a materialised table with long columns ``a`` and ``b``. Uses the randomised
    contraction of Bögeholz, Brand and Todor, "In-database connected component analysis" (2020):
    each node merges into the lowest-ranked of itself and its neighbours, with a new random ranking
    in each pass. Chains need a logarithmic number of passes, and the edges of a high-degree node
    are reduced before the shuffle.
    """
    return _contract_graph(edges_df.select("a", "b"), edges_df.count(), passes=0)


def relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unlabelled nodes unchanged."""
    joined_df = df.join(
        labels_df.toDF("_node", "_label"), F.col(column) == F.col("_node"), "left"
    )
    return joined_df.withColumn(column, F.coalesce("_label", column)).drop(
        "_node", "_label"
    )


def compose_labels(labels_df: DataFrame, next_labels_df: DataFrame) -> DataFrame:
    """Map the components in ``labels_df`` to their labels in ``next_labels_df``."""
    return relabel(labels_df, "component", next_labels_df)


def _contract_graph(edges_df: DataFrame, n_edges: int, passes: int) -> DataFrame:
    if not n_edges:
        return edges_df.toDF("node", "component").limit(0)
    leaders_df = stored(_select_leaders(edges_df, passes), 2 * n_edges)
    leader_lookup_df = broadcast_if_small(leaders_df, 2 * n_edges)
    contracted_df = relabel(
        relabel(edges_df, "a", leader_lookup_df), "b", leader_lookup_df
    ).where("a != b")
    contracted_df = contracted_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    remaining_df = stored(contracted_df.distinct(), n_edges)
    if not (n_remaining := remaining_df.count()):
        return leaders_df
    next_labels_df = broadcast_if_small(
        _contract_graph(remaining_df, n_remaining, passes + 1), 2 * n_remaining
    )
    return stored(compose_labels(leaders_df, next_labels_df), 2 * n_edges)


def _select_leaders(edges_df: DataFrame, passes: int) -> DataFrame:
    def rank(node: str) -> Column:
        # Hashing a single long is a bijection, so no two nodes tie.
        return (
            F.col(node)
            if passes < PASSES_BY_NODE_ORDER
            else F.xxhash64(F.lit(passes), node)
        )

    leader = F.when(rank("a") < rank("b"), F.col("a")).otherwise(F.col("b"))
    endpoints_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), leader.alias("leader")
    )
    return endpoints_df.groupBy("node").agg(
        F.min_by("leader", rank("leader")).alias("component")
    )
