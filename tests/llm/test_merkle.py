import hashlib
from collections import defaultdict

import pytest

from stayledger.llm.jobs import audit_copy
from stayledger.llm.merkle import MerkleLayout, Manifest, write_manifest
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_tuples,
    generate_text,
    table,
    with_colliding_columns,
)

# Group sizes cover a single leaf, a full tile, a full tile plus one, and a heavily skewed group.
SIZES = {None: 3, "": 1, "Z": 4, "de": 5, "en": 70, "é": 2, "ｚ": 1, "😀": 16}
LANGS = [lang for lang, size in SIZES.items() for _ in range(size)]
ROWS = [
    (50 - key * 7 % 103, generate_text(key, 3), "web", lang, key)
    for key, lang in enumerate(LANGS)
]
ROWS += [
    (200 + key, text, None, "odd", None) for key, text in enumerate(EDGE_CASE_TEXTS)
]
ROWS += [(300, generate_text("long", 100_000), "-", "odd", 1)]
ROWS += [
    (None, "no id", "", "en", 5),
    (None, "none either", "", "en", 11),
    ROWS[20],
    ROWS[20],
]


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf(doc_id, text, source, lang, n_chars):
    fields = (doc_id, source, lang, n_chars, text)
    return sha256(
        *("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)
    )


def reference_tree(nodes, fanout):
    """Return the Merkle root and each node's proof (its left and right siblings at each level)."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for proof, pos in zip(proofs, positions):
            siblings, offset = sibling_groups[pos // fanout], pos % fanout
            proof.append((siblings[:offset], siblings[offset + 1 :]))
        nodes, positions = [sha256(*siblings) for siblings in sibling_groups], [
            pos // fanout for pos in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows, fanout=2):
    """Return the Merkle root and a (doc_id, leaf, subroot, proof) entry for each row."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[3]].append((row[0] is None, row[0], reference_leaf(*row)))
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    leaves = [sorted(groups[lang]) for lang in langs]
    trees = [reference_tree([leaf for *_, leaf in group], fanout) for group in leaves]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in trees], fanout)
    return root, [
        (doc_id, leaf, subroot, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            leaves, trees, subroot_proofs
        )
        for (_, doc_id, leaf), proof in zip(group, proofs)
    ]


def reference_root_from_proof(leaf, proof):
    for left, right in proof:
        leaf = sha256(*left, leaf, *right)
    return leaf


def reference_audit(rows, copied_rows):
    """Yield the expected audit rows. Assumes ids are unique and the same in both inputs."""
    root, entries = reference_manifest(rows)
    copied_leaves = {row[0]: reference_leaf(*row) for row in copied_rows}
    for doc_id, leaf, subroot, proof in entries:
        digest = sha256(
            *(sibling for level in proof for side in level for sibling in side)
        )
        computed_root = reference_root_from_proof(copied_leaves[doc_id], proof)
        yield doc_id, leaf, subroot, root, digest, computed_root, computed_root == root


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("manifest"))
    write_manifest(with_colliding_columns(table(spark, ROWS)), output_dir)
    return Manifest(spark, output_dir)


def test_roots_and_proofs_match_reference_tree(manifest):
    root, entries = reference_manifest(ROWS)
    assert manifest.root == root
    assert sorted_tuples(manifest.proofs().collect()) == sorted_tuples(entries)


@pytest.mark.parametrize("fanout, tile_nodes", [(2, 4), (3, 10)])
def test_manifest_is_independent_of_tiling_and_partitioning(
    spark, tmp_path, nothing_is_few, fanout, tile_nodes
):
    docs = table(spark, ROWS[::-1]).repartition(3)
    tiled = write_manifest(
        docs, str(tmp_path), MerkleLayout(fanout=fanout, max_tile_nodes=tile_nodes)
    )
    root, entries = reference_manifest(ROWS, fanout)
    assert sorted_tuples(tiled.verify(docs).collect()) == sorted_tuples(
        (*e, root, True) for e in entries
    )


def test_only_modified_deleted_and_added_rows_fail_verification(spark, manifest):
    modified = (*ROWS[0][:4], 99)
    deleted = ROWS[1]
    added = (999, "new", "web", "en", 3)
    actual = manifest.verify(
        with_colliding_columns(table(spark, [modified, *ROWS[2:], added]))
    ).collect()
    failed = {row.doc_id: row for row in actual if not row.verified}
    assert len(actual) == len(ROWS) + 1 and failed.keys() == {
        modified[0],
        deleted[0],
        999,
    }
    proof = failed[modified[0]].proof
    assert failed[modified[0]].folded_root == reference_root_from_proof(
        reference_leaf(*modified), proof
    )
    assert (
        failed[deleted[0]].leaf == reference_leaf(*deleted)
        and failed[deleted[0]].folded_root is None
    )
    assert failed[999][1:] == (None, None, None, None, False)


def test_single_row_root_equals_leaf_hash(spark, tmp_path):
    docs = table(spark, ROWS[:1])
    leaf = reference_leaf(*ROWS[0])
    actual = audit_copy(write_manifest(docs, str(tmp_path)), docs).collect()
    assert sorted_tuples(actual) == [
        (ROWS[0][0], leaf, leaf, leaf, sha256(), leaf, True)
    ]


def test_empty_input_has_no_root(spark, tmp_path):
    empty = write_manifest(table(spark, []), str(tmp_path))
    assert empty.root is None and audit_copy(empty, table(spark, [])).collect() == []
    assert [row.verified for row in empty.verify(table(spark, ROWS[:1])).collect()] == [
        False
    ]


def test_rejects_fanout_below_two():
    with pytest.raises(ValueError, match="two children"):
        MerkleLayout(fanout=1)
