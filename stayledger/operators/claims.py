"""Conflict resolution for atomic statements that compete for unique values.

A statement fails if an earlier *successful* one claimed any of its values, so each outcome can
depend on a chain of earlier ones. Conflicts are resolved in parallel passes, with the same result
as running the statements serially.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from stayledger.operators.graphs import connected_components, link_by_shared_value
from stayledger.operators.joins import lookup, union_all
from stayledger.operators.ordering import OrderedGroups, position
from stayledger.sources.scratch import scratch_table

# Maximum number of claims per conflict chain to scan sequentially in one pass.
WALK_LENGTH = 1_000_000


def find_conflicting_claims(
    claims: DataFrame, walk_length: int = WALK_LENGTH
) -> DataFrame:
    """Return, for each failed statement, at least one claim held by an earlier successful one.

    ``claims`` has one row per statement and value: the number ``turn`` identifies the statement and
    gives its execution order, and ``claim`` is the non-null value. Other columns pass through.

    In each pass, a statement that is the first claimant of all its values succeeds, and those that
    conflict with it fail and are removed. That resolves only two links of a chain, so whenever a
    pass fails to halve the pending claims, the next also scans the earliest ``walk_length`` claims
    of every chain sequentially. Chains share no values, so they are scanned in parallel.
    """
    conflict_dfs = [claims.limit(0)]
    previous_count = None
    chains = None
    while True:
        claim_stats = claims.groupBy("claim").agg(
            F.min("turn").alias("_first"), F.count("*").alias("_rivals")
        )
        first_claimants = claim_stats.where(F.col("_rivals") > 1).drop("_rivals")
        contested = scratch_table(lookup(claims, first_claimants, "claim", "inner"))
        pending_count = contested.count()
        if pending_count == 0:
            return union_all(conflict_dfs)

        claims = contested.drop("_first")
        failed = _conflicts_with_first_claimants(contested)
        if previous_count is not None and pending_count > previous_count / 2:
            # Claims are only removed, so disjoint chains stay disjoint and can be reused.
            chains = _conflict_components(claims) if chains is None else chains
            failed = failed.unionByName(
                _beaten_among_earliest(claims, chains, walk_length)
            ).distinct()
        conflict_dfs.append(scratch_table(failed))
        claims = lookup(
            claims, conflict_dfs[-1].select("turn").distinct(), "turn", "left_anti"
        )
        previous_count = pending_count


def _conflicts_with_first_claimants(contested: DataFrame) -> DataFrame:
    is_first = F.col("turn") == F.col("_first")
    outcomes = contested.groupBy("turn").agg(F.bool_and(is_first).alias("_wins"))
    successful = outcomes.where("_wins").select(F.col("turn").alias("_first"))
    return lookup(contested.where(~is_first), successful, "_first", "left_semi").drop(
        "_first"
    )


def _conflict_components(claims: DataFrame) -> DataFrame:
    """Map each ``turn`` to its ``_chain``: the earliest statement connected by shared values."""
    components = connected_components(link_by_shared_value(claims, "turn", "claim"))
    return scratch_table(components.select("node", "component").toDF("turn", "_chain"))


def _beaten_among_earliest(
    claims: DataFrame, chains: DataFrame, count: int
) -> DataFrame:
    """Return the conflicting claims among the earliest ``count`` claims of each chain.

    A statement depends only on earlier ones, so a chain's prefix can be resolved independently.
    """
    schema = to_arrow_schema(claims.schema)

    def find_conflicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, chain in groupby(rows, itemgetter("_chain")):
            claimed_values, chain_conflicts = set(), []
            for _, statement in groupby(chain, itemgetter("turn")):
                statement_rows = list(statement)
                conflicts = [
                    row for row in statement_rows if row["claim"] in claimed_values
                ]
                chain_conflicts.extend(conflicts)
                if not conflicts:
                    claimed_values.update(row["claim"] for row in statement_rows)
            yield pa.RecordBatch.from_pylist(chain_conflicts, schema)

    groups = OrderedGroups.by(
        lookup(claims, chains, "turn"), "_chain", ["turn", "claim"]
    )
    # Limit the rows a task receives per chain. The rest are deferred to the next pass, not dropped.
    earliest = groups.with_running(_place=position()).rows.where(
        F.col("_place") <= count
    )
    sorted_claims = earliest.repartition("_chain").sortWithinPartitions(
        "_chain", "turn"
    )
    return sorted_claims.mapInArrow(find_conflicts, claims.schema)
