"""Merkle tree manifest: a root hash for a whole table and a short inclusion proof for each row.

Each tree level is built with a pivot: conditional aggregates put the children of each parent into
one column per slot. The parent is the hash of those columns concatenated, and a child's siblings
are the other columns. Several levels are built per shuffle and stored together as tiles, so
generating a proof takes one join per tier of tiles rather than one per level.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.llm.frames import broadcast_if_small, int_div, with_start_offset
from stayledger.operators.joins import lookup
from stayledger.operators.ordering import OrderedGroups, position
from stayledger.sources.files import Files
from stayledger.sources.scratch import scratch_table

LEAVES = "leaves"
SUBROOTS = "subroots"
SUMMARY = "summary.json"


@dataclass(frozen=True)
class MerkleLayout:
    """Tree settings: each leaf hashes ``fields``, and each ``grouped_by`` value gets a subtree."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    grouped_by: str = "lang"
    fanout: int = 2
    max_tile_nodes: int = 256

    def __post_init__(self) -> None:
        if not 2 <= self.fanout <= self.max_tile_nodes:
            raise ValueError(
                "a node needs at least two children, and they must fit in a tile"
            )

    @property
    def tile_levels(self) -> int:
        heights = range(1, self.max_tile_nodes.bit_length())
        return max(
            height for height in heights if self.fanout**height <= self.max_tile_nodes
        )

    @property
    def tile_nodes(self) -> int:
        return self.fanout**self.tile_levels

    def leaf(self) -> Column:
        """Return the SHA-256 of the fields, each as ``<byte length>:<text>``, or ``-`` if null."""
        texts = (F.col(name).cast("string") for name in self.fields)
        framed = (
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
            for text in texts
        )
        return _hash(*(F.coalesce(field, F.lit("-")) for field in framed))


def write_manifest(
    docs: DataFrame, folder: str, layout: MerkleLayout = MerkleLayout()
) -> Manifest:
    """Write the manifest of ``docs`` to a new ``folder``. Rows are hashed before any shuffle.

    Within a group, leaves are sorted by ascending ``doc_id``. Every ``fanout`` consecutive nodes
    (possibly fewer at the end) are combined into the SHA-256 of their hex digests until one node
    remains, the group's subroot. The subroots, sorted bytewise by group, are combined into the root
    in the same way. A task holds at most one tile of a group, regardless of group size.

    Null is a distinct value and forms its own group, which sorts first. Null, empty and very long
    texts are hashed as is. Null ids sort last, ties on id are broken by leaf hash, and duplicate
    rows each get a leaf. Other columns are ignored. An empty table has no leaves and a null root.
    """
    spark = docs.sparkSession
    fs = Files(spark, folder)

    def materialize(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(fs.location(name))
        return spark.read.schema(df.schema).parquet(fs.location(name))

    def build_trees(nodes: DataFrame, name: str) -> tuple[DataFrame, int]:
        """Write the nodes and the tiles above them. Return each tree's top tile and the tier count."""
        nodes, tiers = materialize(nodes, name), 0
        max_width = nodes.agg(F.max("width")).first()[0] or 1
        while not tiers or layout.tile_nodes**tiers < max_width:
            nodes = materialize(_build_tiles(nodes, layout), _tier_name(name, tiers))
            tiers = tiers + 1
        return nodes, tiers

    leaves = docs.select(
        F.col(layout.grouped_by).cast("string").alias("tree"),
        F.col("doc_id").isNull().alias("anonymous"),
        "doc_id",
        layout.leaf().alias("digest"),
    )
    top_tiles, leaf_tiers = build_trees(
        _with_positions(leaves, ["anonymous", "doc_id", "digest"]), LEAVES
    )
    subroots = top_tiles.select(
        F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"
    )
    root_tile, subroot_tiers = build_trees(
        _with_positions(subroots, ["group"]), SUBROOTS
    )

    summary = {
        "root": root_tile.agg(F.max("digest")).first()[0],
        "tiers": {LEAVES: leaf_tiers, SUBROOTS: subroot_tiers},
        "layout": asdict(layout),
    }
    fs.publish_text(SUMMARY, json.dumps(summary, indent=2))
    return Manifest(spark, folder)


class Manifest:
    """Reader for a completed ``write_manifest`` folder. ``root`` is the digest to publish."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._files = Files(spark, folder)
        summary = json.loads(self._files.read_text(SUMMARY))
        self.root = summary["root"]
        self.layout = MerkleLayout(**summary["layout"])
        self._tiers = summary["tiers"]

    def proofs(self) -> DataFrame:
        """Return each ``doc_id`` with its ``leaf``, group ``subroot`` and inclusion ``proof``.

        A proof has one step per level, from leaf to root, with the sibling digests ``before`` and
        ``after`` the node. Use ``compute_root_from_proof`` to check a proof without the manifest.
        """
        proofs_df = self._with_proofs(self._read(LEAVES))
        return proofs_df.select(
            "doc_id", F.col("digest").alias("leaf"), "subroot", "proof"
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return ``proofs`` with a ``folded_root`` recomputed from the matching row of ``docs``.

        A row is ``verified`` if its recomputed root equals the manifest root. Rows missing from
        ``docs`` have a null ``folded_root``; rows found only in ``docs`` also have no leaf or proof.
        Rows are matched by id, and those sharing an id, including null, are paired in leaf order.
        """

        def with_join_key(df: DataFrame, digest_col: str) -> DataFrame:
            ranked = OrderedGroups.by(df, "doc_id", [digest_col]).with_running(
                repeat=position()
            )
            return ranked.rows.withColumn("row", F.struct("doc_id", "repeat")).drop(
                "doc_id"
            )

        actual = scratch_table(docs.select("doc_id", self.layout.leaf().alias("claim")))
        expected = with_join_key(self._read(LEAVES), "digest").drop("repeat")
        joined = expected.join(
            with_join_key(actual, "claim").drop("repeat"), "row", "full"
        )
        recomputed = self._with_proofs(joined).select(
            "row.doc_id",
            F.col("digest").alias("leaf"),
            "subroot",
            "proof",
            compute_root_from_proof(F.col("claim"), F.col("proof")).alias(
                "folded_root"
            ),
        )
        root_matches = F.col("folded_root") == F.lit(self.root)
        return recomputed.withColumn("verified", F.coalesce(root_matches, F.lit(False)))

    def _read(self, name: str) -> DataFrame:
        return self._spark.read.parquet(self._files.location(name))

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        """Build proofs top-down from the root, so they are shuffled only once per tile."""
        subroot_tiers, leaf_tiers = (
            [
                self._read(_tier_name(name, tier))
                for tier in reversed(range(self._tiers[name]))
            ]
            for name in (SUBROOTS, LEAVES)
        )
        empty_proof = F.array().cast(
            "array<struct<before: array<string>, after: array<string>>>"
        )
        proofs_df = subroot_tiers[0].withColumns(
            {"proof": empty_proof, "subroot": F.col("digest")}
        )
        for nodes in (*subroot_tiers[1:], self._read(SUBROOTS)):
            proofs_df = _with_tile_proofs(proofs_df, nodes, self.layout)
        group_proofs = proofs_df.select(F.col("group").alias("tree"), "proof")
        proofs_df = lookup(leaf_tiers[0], group_proofs, "tree").withColumn(
            "subroot", F.col("digest")
        )
        for nodes in (*leaf_tiers[1:], leaves):
            proofs_df = _with_tile_proofs(proofs_df, nodes, self.layout)
        return proofs_df


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root hash from a leaf and its proof. Return null if either is null."""
    root = F.aggregate(
        proof, leaf, lambda node, step: _hash(step.before, node, step.after)
    )
    return F.when(leaf.isNotNull(), root)


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of a proof's sibling digests, ordered by level and then left to right."""
    return _hash(
        F.flatten(F.transform(proof, lambda step: F.concat(step.before, step.after)))
    )


def _hash(*parts: Column) -> Column:
    """Return the SHA-256 of the concatenated strings and string arrays, skipping nulls."""
    return F.sha2(F.concat_ws("", *parts), 256)


def _tier_name(table_name: str, tier: int) -> str:
    return f"tiles/{table_name}-{tier}"


def _with_positions(nodes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each node's ``position`` within its ``tree``, and the tree's node count as ``width``."""
    staged = scratch_table(nodes.withColumn("one", F.lit(1)))
    widths = scratch_table(staged.groupBy("tree").agg(F.count("*").alias("width")))
    tree_offsets = with_start_offset(widths, ["tree"], "width").withColumnRenamed(
        "start", "first"
    )
    indexed = with_start_offset(staged, ["tree", *order_by], "one")
    joined = lookup(indexed, broadcast_if_small(tree_offsets, widths.count()), "tree")
    return joined.select(
        *nodes.columns, (F.col("start") - F.col("first")).alias("position"), "width"
    )


def _build_tiles(nodes: DataFrame, layout: MerkleLayout) -> DataFrame:
    """Build the nodes ``tile_levels`` levels up, with each lower level's sibling groups in ``runs``.

    Every pivot has the tile in its grouping key, so only the first one needs a shuffle.
    """
    tile = int_div(F.col("position"), layout.tile_nodes).alias("tile")
    empty_runs = F.array().cast("array<array<array<string>>>").alias("runs")
    nodes = nodes.select("tree", "position", "width", "digest", tile, empty_runs)
    nodes = nodes.repartition("tree", "tile")
    for _ in range(layout.tile_levels):
        nodes = _build_parent_level(nodes, layout.fanout)
    return nodes.drop("tile")


def _build_parent_level(nodes: DataFrame, fanout: int) -> DataFrame:
    """Hash nodes into their parents. A single-node tree passes through unchanged."""
    slot = F.col("position") % fanout
    child = F.struct("digest", "runs")
    parent_position = int_div(F.col("position"), fanout).alias("position")
    pivoted = nodes.groupBy("tree", "tile", "width", parent_position).agg(
        *(
            F.first(F.when(slot == n, child), True).alias(f"slot_{n}")
            for n in range(fanout)
        )
    )
    children = [F.col(f"slot_{n}") for n in range(fanout)]
    child_digests = F.array(*(node.digest for node in children))
    first_child = children[0]

    def concat_child_runs(_: Column, level: Column) -> Column:
        return F.flatten(
            F.array_compact(F.array(*(node.runs[level] for node in children)))
        )

    runs = F.concat(
        F.transform(first_child.runs, concat_child_runs),
        F.array(F.array(child_digests)),
    )
    is_root = F.col("width") == 1
    return pivoted.select(
        "tree",
        "tile",
        "position",
        int_div(F.col("width") + fanout - 1, fanout).alias("width"),
        F.when(is_root, first_child.digest)
        .otherwise(_hash(child_digests))
        .alias("digest"),
        F.when(is_root, first_child.runs).otherwise(runs).alias("runs"),
    )


def _with_tile_proofs(
    tiles: DataFrame, nodes: DataFrame, layout: MerkleLayout
) -> DataFrame:
    """Join each node to its tile's ``subroot`` and ``proof``, prepending the steps in the tile."""

    def build_proof_step(runs: Column, level: Column) -> Column:
        strides = F.lit([layout.fanout**height for height in range(layout.tile_levels)])
        index = int_div(F.col("position") % layout.tile_nodes, strides[level])
        digests = runs[int_div(index, layout.fanout)]
        slot = (index % layout.fanout).cast("int")
        before = F.slice(digests, 1, slot)
        after = F.slice(digests, slot + 2, layout.fanout)
        return F.struct(before.alias("before"), F.array_compact(after).alias("after"))

    parents = tiles.select(
        "tree", F.col("position").alias("tile"), "runs", "proof", "subroot"
    )
    children = nodes.withColumn("tile", int_div(F.col("position"), layout.tile_nodes))
    joined = lookup(
        children, parents.withColumnRenamed("runs", "tile_runs"), ["tree", "tile"]
    )
    proof = F.concat(F.transform("tile_runs", build_proof_step), "proof")
    return joined.withColumn("proof", proof).drop("tile", "tile_runs")
