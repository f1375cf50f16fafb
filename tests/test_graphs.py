import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stayledger.operators.graphs import (
    connected_components,
    link_by_shared_value,
    page_rank,
)
from stayledger.plans.insights import duplicate_accounts
from tests.rows import sorted_tuples, user


def reference_components(edges):
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    for src, dst in edges:
        if src != dst:
            min_root, max_root = sorted((find_root(src), find_root(dst)))
            parents[max_root] = min_root
    sizes = Counter(find_root(node) for node in parents)
    return sorted((node, find_root(node), sizes[find_root(node)]) for node in parents)


@pytest.mark.parametrize("edges_in_memory", [1, 50, 10_000])
def test_connected_components_on_path_star_and_random_graphs(
    spark, as_if_large, settings, monkeypatch, edges_in_memory
):
    monkeypatch.setattr(
        "stayledger.operators.graphs.BATCHES_IN_MEMORY", edges_in_memory
    )
    rng = random.Random(1)
    shuffled_nodes = rng.sample(range(200), 200)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *[(node, node + 1) for node in range(1000, 1200)],
        *[(2500, node) for node in range(2000, 2500)],
        *[(-rng.randint(1, 300), -rng.randint(1, 300)) for _ in range(150)],
        (5000, 5000),
    ]
    edge_table = pa.table(list(map(list, zip(*edges))), names=["one", "other"])
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        components_df = connected_components(spark.createDataFrame(edge_table))
    assert sorted_tuples(
        components_df, "node", "component", "size"
    ) == reference_components(edges)


@pytest.mark.parametrize("iterations", [0, 1, 5])
def test_page_rank_matches_power_iteration(spark, iterations):
    edges = {
        "source": [0, 1, 1, 2, 3],
        "target": [1, 2, 4, 1, 3],
        "weight": [1, 3, 1, 2, 7],
    }
    weights = np.zeros((6, 6))
    weights[edges["source"], edges["target"]] = edges["weight"]
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(6, 1 / 6)
    for _ in range(iterations):
        scores = 0.2 / 6 + 0.8 * scores @ (weights / weights.sum(axis=1, keepdims=True))

    nodes_df = spark.range(6).toDF("node")
    ranks_df = page_rank(
        nodes_df, spark.createDataFrame(pa.table(edges)), iterations, damping=0.8
    )
    assert [score for _, score in sorted_tuples(ranks_df)] == pytest.approx(
        scores, rel=1e-12
    )


def test_link_by_shared_value_emits_one_edge_per_row(spark):
    df = spark.range(1000).selectExpr("id", "'same' AS value")
    assert link_by_shared_value(df, "id", "value").count() == 1000


def test_duplicate_accounts_are_linked_transitively_by_email_and_phone(
    spark, make_input
):
    # Synthetic contact details.
    users = [
        user(5, email="ana@example.com"),
        user(4, email=" ANA@example.com", phone="999-0001"),
        user(9, phone="(999) 0001"),
        user(1, email="", phone="12 34 56"),
        user(2, email=" ", phone="123456"),
        user(3, email="9990001"),
        user(6, email="é@example.com"),
        user(7, email="É@example.com"),
    ]
    actual = sorted_tuples(duplicate_accounts(spark, make_input(users=users)))
    assert [row for row in actual if row[2] > 1] == [(4, 4, 3), (5, 4, 3), (9, 4, 3)]
    assert len(actual) == len(users)
