import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stayledger.llm import hamming
from stayledger.llm.components import label_components
from stayledger.llm.hamming import covering_masks, cluster_by_hamming_distance
from stayledger.sources.scratch import scratch_table
from tests.llm.corpus import reference_component_labels, table

EDGES_SCHEMA = pa.schema([("a", pa.int64()), ("b", pa.int64())])
ITEMS_SCHEMA = pa.schema([("node", pa.int64()), ("fingerprint", pa.int64())])


def canonicalize_labels(labels_df, num_nodes):
    label_by_node = dict(labels_df.select("node", "component").collect())
    min_node_by_label = {}
    assert labels_df.count() == len(label_by_node)
    return [
        min_node_by_label.setdefault(label_by_node.get(node, node), node)
        for node in range(num_nodes)
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_radius(radius):
    masks = covering_masks(radius)
    flips = [sum(1 << bit for bit in bits) for bits in combinations(range(64), radius)]
    masked_flips = np.array(flips, np.uint64)[:, None] & np.array(masks, np.uint64)
    assert (masked_flips == 0).any(axis=1).all()


def test_masks_keep_enough_bits_to_limit_collisions():
    assert len(covering_masks(3)) == 15
    assert min(mask.bit_count() for mask in covering_masks(3)) >= 32


def test_components_handle_chains_stars_duplicate_edges_and_self_loops(spark):
    edges = [(node, node + 1) for node in range(40)]
    edges += [(99, node) for node in range(50, 90)] + [
        (91, 92),
        (92, 91),
        (91, 92),
        (95, 95),
    ]
    labels_df = label_components(table(spark, edges, EDGES_SCHEMA))
    assert canonicalize_labels(labels_df, 100) == reference_component_labels(100, edges)


def test_dense_clusters_are_exact_without_verifying_all_pairs(
    spark, monkeypatch, nothing_is_few
):
    monkeypatch.setattr(hamming, "SLICE_MEMBERS", 16)
    rng, fingerprints = random.Random(3), []
    for size, variable_bits in ((600, 10), (60, 24), (30, 62)):
        centre = rng.getrandbits(64) - 2**63
        for _ in range(size):
            flipped_bits = rng.sample(range(variable_bits), rng.randint(0, 4))
            fingerprints.append(centre ^ sum(1 << bit for bit in flipped_bits))
    candidate_counts = []

    def verify_pairs(pairs_df):
        candidate_counts.append(pairs_df.count())
        return pairs_df.where("(a + b) % 7 != 0")

    items_df = scratch_table(table(spark, enumerate(fingerprints), ITEMS_SCHEMA))
    clusters_df = cluster_by_hamming_distance(
        items_df, covering_masks(3), 3, verify_pairs
    )
    pairs = combinations(range(len(fingerprints)), 2)
    close_pairs = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= 3
    ]
    expected = reference_component_labels(
        len(fingerprints), [pair for pair in close_pairs if sum(pair) % 7]
    )
    assert canonicalize_labels(clusters_df, len(fingerprints)) == expected
    assert sum(candidate_counts) < len(close_pairs) / 10


def test_edges_between_clusters_are_deduplicated_without_a_verifier(spark, monkeypatch):
    rng, edge_batches = random.Random(5), []
    fingerprints = list(
        {sum(1 << bit for bit in rng.sample(range(26), 6)) for _ in range(900)}
    )

    def label_components_spy(edges_df):
        edge_batches.append(edges_df.collect())
        return label_components(edges_df)

    monkeypatch.setattr(hamming, "label_components", label_components_spy)
    items_df = scratch_table(table(spark, enumerate(fingerprints), ITEMS_SCHEMA))
    clusters_df = cluster_by_hamming_distance(items_df, covering_masks(3), 3)
    pairs = combinations(range(len(fingerprints)), 2)
    close_pairs = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    assert canonicalize_labels(
        clusters_df, len(fingerprints)
    ) == reference_component_labels(len(fingerprints), close_pairs)
    assert len(set(edge_batches[-1])) == len(edge_batches[-1]) > 0
