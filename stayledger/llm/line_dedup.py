"""Remove exact and near-duplicate lines across a corpus."""

from __future__ import annotations

import math
import random
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm.components import compose_labels, label_components, relabel
from stayledger.llm.frames import (
    broadcast_if_small,
    document_key,
    let,
    bloom_prefilter,
    text_or_empty,
)
from stayledger.llm.hamming import SLICE_MEMBERS, cluster_by_hamming_distance
from stayledger.operators.groups import repartition_by_workload
from stayledger.session import get_shuffle_partitions
from stayledger.sources.scratch import (
    dropping_shuffles,
    write_persistent_table,
    scratch_table,
    workspace,
)

# Vote counters are packed into a long, one per byte. The top byte is unused to prevent overflow.
BLOCK_BITS = 56
_ONE_PER_BYTE = sum(1 << offset for offset in range(0, BLOCK_BITS, 8))
# The low bits of a word's code store its length, capped at this value.
_LONGEST_WORD = 31
_TRIGRAM = "(?=(...))"

_CONTENT = r"\p{L}\p{M}\p{N}"
# Matches any word separator that is not already a single space.
_SEPARATOR = rf" [^{_CONTENT}]+|[^ {_CONTENT}][^{_CONTENT}]*"
# Length of the anchor substrings used to align two lines, and the minimum step between anchors.
_ANCHOR, _SHORTEST_STEP = 8, 24


@dataclass(frozen=True)
class SimHashConfig:
    """Parameters for a line's SimHash fingerprint, made up of blocks of ``BLOCK_BITS`` bits.

    Uses a sparse random projection (Li, Hastie and Church, 2006). Each of the first ``blocks``
    blocks samples words with probability at most ``max_chance``. The probability decreases with
    line length so that the sampled words total about ``letters`` letters, and an edit leaves most
    blocks unchanged. A block is dropped as uninformative if its sample reaches neither
    ``min_letters`` nor ``min_share`` of the line's letters. Lines with more than ``trigrams_above``
    characters per word, as in scripts without spaces, use character trigrams instead of words.

    Scattered substitutions, such as OCR errors, change most words but preserve character positions.
    To handle them, ``place_blocks`` additional blocks each hash the characters at ``places``
    positions together with the line length. Each extra position makes random collisions about ten
    times less likely.
    """

    blocks: int
    letters: int
    max_chance: float
    min_letters: int
    min_share: float
    trigrams_above: int
    place_blocks: int = 12
    places: int = 7

    def place_shares(self) -> list[list[float]]:
        """Return each positional block's sample positions as fractions of the line length.

        Sampling is stratified: the line is split into equal segments, and every block gets a
        distinct slot in each, so that a substitution affects as few blocks as possible.
        """
        rand = random.Random(0).random
        n_slots = self.place_blocks
        permutations = [
            sorted(range(n_slots), key=lambda _: rand()) for _ in range(self.places)
        ]
        return [
            [
                (segment + (slot + 0.5) / n_slots) / self.places
                for segment, slot in enumerate(slots)
            ]
            for slots in zip(*permutations)
        ]


# High recall: tolerates a typo in every other word, but generates many false candidate pairs.
THOROUGH = SimHashConfig(
    blocks=128,
    letters=12,
    max_chance=0.5,
    min_letters=9,
    min_share=0.3,
    trigrams_above=0,
)
# For large corpora: unrelated lines rarely collide, but most words or positions must be unchanged.
SELECTIVE = SimHashConfig(
    blocks=16,
    letters=26,
    max_chance=0.6,
    min_letters=18,
    min_share=0.65,
    trigrams_above=16,
)


def dedup_lines(
    docs: DataFrame,
    *,
    min_similarity: float = 0.8,
    signature: SimHashConfig = THOROUGH,
    exact: bool = False,
) -> DataFrame:
    """Deduplicate lines and return ``doc_id``, ``text``, ``n_lines`` and ``n_removed``.

    Lines are compared after ``normalize_line``. Two lines match if they are equal, or if their
    fingerprints share a block and their edit similarity (1 - edit distance / length of the longer
    line) is at least ``min_similarity``. Only the first occurrence in each connected component is
    kept, ordered by ``doc_id`` and then by position.

    By the pigeonhole principle, fingerprints share a block if their Hamming distance is less than
    the number of blocks populated in both. Most similar lines share one well beyond that bound.
    There are no false positives, but matches can be missed, mainly for very short lines or when
    many words have insertions or deletions. Setting ``exact`` eliminates false negatives by also
    comparing all lines in different components whose lengths allow a match, which takes quadratic
    time.

    Lines without a letter or digit are always kept, and lines are never truncated for comparison.
    Null text stays null and has no lines. Null ids sort last, and ties on id are broken by a hash
    of the text. Rows with the same id and text are treated as one document and returned once. Other
    columns are ignored, and empty input gives an empty result.
    """
    if not 0 <= min_similarity <= 1:
        raise ValueError("a similarity lies between 0 and 1")
    key = document_key(F.col("text").isNull())
    texts = docs.select(key.alias("doc"), F.col("text").cast("string"))
    with workspace(), dropping_shuffles(docs.sparkSession):
        retained = write_persistent_table(
            _find_retained_lines(texts, min_similarity, signature, exact)
        )
    return _rebuild_documents(texts, retained)


def normalize_line(line: Column) -> Column:
    """Lowercase the line and join its alphanumeric runs with single spaces."""
    return F.trim(F.regexp_replace(F.lower(line), _SEPARATOR, " "))


def fingerprint_blocks(occurrences: DataFrame, signature: SimHashConfig) -> DataFrame:
    """Compute a ``fingerprint`` per ``block`` and distinct ``line``, keyed by its lowest ``node``.

    A bit is set if it is set in more than half of the block's feature hashes. Each line is
    aggregated within a single task, and the number of tasks scales with the number of lines.
    """
    return _compute_blocks(
        occurrences,
        scratch_table(_aggregate_by_line(occurrences).select("node")),
        signature,
    )


def _find_retained_lines(
    texts: DataFrame, min_similarity: float, signature: SimHashConfig, exact: bool
) -> DataFrame:
    """Collect the line number of each component's first occurrence into ``kept``, per ``doc``."""
    occurrences = _extract_line_occurrences(texts)
    first_occurrence = F.min(F.struct("doc", "line_no")).alias("first")
    lines = scratch_table(
        _aggregate_by_line(occurrences, first_occurrence).select("node", "first")
    )

    blocks = scratch_table(
        _compute_blocks(occurrences, lines, signature).select("node", "fingerprint")
    )
    verify_pairs = partial(_filter_similar_pairs, occurrences, min_similarity)
    groups = cluster_by_hamming_distance(blocks, [2**BLOCK_BITS - 1], 0, verify_pairs)
    if exact:
        distinct_lines = _aggregate_by_line(
            occurrences, F.first("line").alias("line")
        ).select("node", "line")
        groups = _merge_groups_on_missed_links(groups, distinct_lines, min_similarity)
    groups = broadcast_if_small(groups)

    singletons = lines.join(groups, "node", "left_anti").select("first")
    representatives = (
        lines.join(groups, "node")
        .groupBy("component")
        .agg(F.min("first").alias("first"))
    )
    retained = singletons.unionByName(representatives.select("first")).select("first.*")
    return retained.groupBy("doc").agg(F.collect_list("line_no").alias("kept"))


def _compute_blocks(
    occurrences: DataFrame, nodes: DataFrame, signature: SimHashConfig
) -> DataFrame:
    """Compute blocks for the occurrences whose ``node`` is in the materialised table ``nodes``."""
    workload = nodes.count() * signature.blocks
    repartitioned = repartition_by_workload(
        occurrences.select("node", "line"), workload, "node"
    )
    # Avoid a semi join: Spark would push it below the repartition and shuffle the text three times.
    lines = repartitioned.join(
        repartition_by_workload(nodes.select("node"), workload, "node").hint(
            "shuffle_hash"
        ),
        "node",
    )
    blocks = _compute_word_blocks(lines, signature)
    return (
        blocks.union(_compute_positional_blocks(lines, signature))
        if signature.place_blocks
        else blocks
    )


def _compute_word_blocks(lines: DataFrame, signature: SimHashConfig) -> DataFrame:
    line, code = F.col("line"), F.col("code")

    def extract_features(words: Column) -> Column:
        use_trigrams = F.length(line) > signature.trigrams_above * F.size(words)
        return F.when(
            use_trigrams, F.regexp_extract_all(line, F.lit(_TRIGRAM))
        ).otherwise(words)

    def encode_word(word: Column) -> Column:
        length = F.least(F.length(word), F.lit(_LONGEST_WORD))
        return F.hash(word).bitwiseAND(~_LONGEST_WORD).bitwiseOR(length)

    codes = F.array_distinct(
        F.transform(let(F.split(line, " "), extract_features), encode_word)
    )
    n_letters = F.aggregate(
        "codes", F.lit(0), lambda acc, x: acc + x.bitwiseAND(_LONGEST_WORD)
    )
    sample_rate = F.least(
        F.lit(signature.max_chance), signature.letters / F.col("letters")
    )
    # Keep this non-nullable, or Spark would recompute all the codes for a null check.
    cutoff = F.coalesce(F.floor(sample_rate * 2**32) - 2**31, F.lit(0))
    votes = (
        lines.withColumn("codes", codes)
        .withColumn("letters", n_letters)
        .withColumn("cutoff", cutoff)
        .withColumn("block", F.explode(F.lit(list(range(signature.blocks)))))
        # Every line has a word. A plain explode would recompute the codes to check for that.
        .withColumn("code", F.explode_outer("codes"))
        .where(F.hash(code, "block") < F.col("cutoff"))
        .withColumn("vote", F.xxhash64(code, "block"))
    )
    required_letters = F.least(
        F.lit(signature.min_letters), signature.min_share * F.col("letters")
    )
    blocks = votes.groupBy("node", "letters", "block").agg(
        _majority_bits(
            F.count("*"), lambda get_bits: F.sum(get_bits(F.col("vote")))
        ).alias("fingerprint"),
        (F.sum(code.bitwiseAND(_LONGEST_WORD)) >= required_letters).alias("is_filled"),
    )
    return blocks.where("is_filled").select("node", "block", "fingerprint")


def _compute_positional_blocks(lines: DataFrame, signature: SimHashConfig) -> DataFrame:
    """Compute fingerprint blocks from the characters at sampled positions.

    UTF-32 allows indexing without a scan. Only the low byte of each character is hashed.
    """
    length = F.shiftright(F.octet_length("wide"), 2)
    sample_indices = range(signature.places)

    def hash_sample(index: int) -> Column:
        position = F.floor(F.col("shares")[index] * length).cast("int")
        return F.xxhash64(
            length, position, F.substr("wide", 4 * position + 4, F.lit(1))
        )

    fractions = F.posexplode(F.lit(signature.place_shares())).alias("block", "shares")
    line_blocks = lines.select("node", F.encode("line", "UTF-32").alias("wide")).select(
        "*", fractions
    )
    votes = {f"vote_{index}": hash_sample(index) for index in sample_indices}
    fingerprint = _majority_bits(
        F.lit(len(votes)), lambda get_bits: sum(get_bits(F.col(v)) for v in votes)
    )
    block = (F.col("block") + signature.blocks).alias("block")
    return line_blocks.withColumns(votes).select(
        "node", block, fingerprint.alias("fingerprint")
    )


def _majority_bits(
    n_votes: Column, total: Callable[[Callable[[Column], Column]], Column]
) -> Column:
    """Return the bitwise strict majority of the votes. ``total`` sums a function over the votes."""
    # Bias each counter so that its high bit is set exactly when it reaches a majority.
    bias = (127 - F.shiftright(n_votes, 1)) * _ONE_PER_BYTE

    def compute_majority_at(shift: int) -> Column:
        counters = bias + total(
            lambda vote: F.shiftright(vote, shift).bitwiseAND(_ONE_PER_BYTE)
        )
        return F.shiftleft(F.shiftright(counters, 7).bitwiseAND(_ONE_PER_BYTE), shift)

    return reduce(lambda a, b: a.bitwiseOR(b), map(compute_majority_at, range(8)))


def _lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _has_content(line: Column) -> Column:
    return line.rlike(f"[{_CONTENT}]")


def _extract_line_occurrences(texts: DataFrame) -> DataFrame:
    """Materialise every normalised ``line`` with a unique ``node`` id, without a shuffle."""
    lines = texts.select("doc", F.posexplode(_lines()).alias("line_no", "line"))
    line = F.col("line")
    normalized = lines.where(_has_content(line)).withColumn(
        "line", normalize_line(line)
    )
    # This table holds all the text, which Zstandard compresses much better than the default codec.
    return scratch_table(
        normalized.withColumn("node", F.monotonically_increasing_id()), "zstd"
    )


def _aggregate_by_line(occurrences: DataFrame, *summary: Column) -> DataFrame:
    """Group identical lines by a 96-bit hash, keeping the lowest ``node`` of each group."""
    by_hash = occurrences.groupBy(
        F.xxhash64("line").alias("digest"), F.crc32("line").alias("check")
    )
    return by_hash.agg(F.min("node").alias("node"), *summary)


def _filter_similar_pairs(
    occurrences: DataFrame, min_similarity: float, pairs: DataFrame
) -> DataFrame:
    """Keep the candidate pairs that reach ``min_similarity``, fetching only the lines they need."""
    pair_nodes = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    texts = bloom_prefilter(occurrences.select("node", "line"), pair_nodes, "node")
    # The comparison is expensive for its input size, so Spark would choose too few partitions.
    n_partitions = get_shuffle_partitions(pairs.sparkSession)
    with_a = pairs.join(texts.toDF("a", "a_line"), "a")
    line_pairs = with_a.join(texts.toDF("b", "b_line"), "b").repartition(
        n_partitions, "a", "b"
    )
    is_similar = _is_similar(F.col("a_line"), F.col("b_line"), min_similarity)
    flagged_pairs = line_pairs.select(*pairs.columns, is_similar.alias("similar"))
    return scratch_table(flagged_pairs).where("similar").drop("similar")


def _merge_groups_on_missed_links(
    groups: DataFrame, lines: DataFrame, min_similarity: float
) -> DataFrame:
    """Merge groups connected by similar ``lines`` that fingerprinting missed.

    Lines are bucketed into bands by length, and each band is split into slices. A line is joined to
    every slice of the bands that could contain a match of equal or shorter length, so a task only
    buffers one slice at a time.
    """

    def get_band(length: Column) -> Column:
        return F.floor(8 * F.log2(F.greatest(length, F.lit(1))))

    def prepare_join_side(df: DataFrame, name: str, slice_id: Column) -> DataFrame:
        sliced = df.join(F.broadcast(bands), "band").select(
            "band", slice_id, "component", "line"
        )
        renamed = sliced.toDF("band", "slice", name, f"{name}_line")
        return renamed.repartition(n_partitions, "band", "slice").hint("merge")

    length = F.length("line")
    n_slices = F.col("slices")
    labelled = relabel(
        lines.withColumn("component", F.col("node")), "component", groups
    )
    banded = scratch_table(labelled.withColumn("band", get_band(length)))
    bands = banded.groupBy("band").agg(
        F.ceil(F.count("*") / SLICE_MEMBERS).alias("slices")
    )
    n_partitions = max(
        get_shuffle_partitions(lines.sparkSession),
        math.ceil(banded.count() / SLICE_MEMBERS),
    )

    candidate_band = F.explode(
        F.sequence(get_band(length - _allowed_edits(length, min_similarity)), "band")
    )
    left = prepare_join_side(
        banded.withColumn("band", candidate_band),
        "a",
        F.explode(F.sequence(F.lit(1), n_slices)),
    )
    right = prepare_join_side(banded, "b", F.pmod("node", n_slices) + 1)
    a, b = F.col("a_line"), F.col("b_line")
    should_compare = F.when(
        F.length(a) == F.length(b), F.col("a") > F.col("b")
    ).otherwise((F.length(a) > F.length(b)) & (F.col("a") != F.col("b")))
    pairs = left.join(right, ["band", "slice"])
    edges = pairs.where(
        F.when(should_compare, _is_similar(a, b, min_similarity))
    ).select("a", "b")
    merged = label_components(scratch_table(edges.distinct()))
    newly_linked = merged.join(groups, "node", "left_anti")
    return scratch_table(compose_labels(groups, merged).unionByName(newly_linked))


def _allowed_edits(longer: Column, min_similarity: float) -> Column:
    return F.floor((1 - min_similarity) * longer + 1e-6).cast("int")


def _is_similar(a: Column, b: Column, min_similarity: float) -> Column:
    """Check whether the edit similarity of two lines is at least ``min_similarity``.

    The full edit distance takes quadratic time, so it is computed only when cheaper bounds are
    inconclusive.
    """
    longer = F.greatest(F.length(a), F.length(b))

    def is_within_limit(max_edits: Column) -> Column:
        upper_bound_ok = _piecewise_edit_distance(a, b, max_edits) <= max_edits
        length_diff_ok = F.abs(F.length(a) - F.length(b)) <= max_edits
        return length_diff_ok & (
            upper_bound_ok | (_bounded_edit_distance(a, b, max_edits) <= max_edits)
        )

    return let(_allowed_edits(longer, min_similarity), is_within_limit)


def _bounded_edit_distance(a: Column, b: Column, max_edits: Column) -> Column:
    """Return the Levenshtein distance, capped at ``max_edits + 1``."""
    return F.pmod(F.call_function("levenshtein", a, b, max_edits), max_edits + 2)


def _piecewise_edit_distance(a: Column, b: Column, max_edits: Column) -> Column:
    """Compute an upper bound on the edit distance by comparing segments between matching anchors.

    Nearby positions are searched first, because repeated phrases cause spurious anchor matches.
    """

    def add_segment(acc: Column, pos_a: Column, pos_b: Column) -> Column:
        left = F.substr(a, acc.a, pos_a - acc.a)
        right = F.substr(b, acc.b, pos_b - acc.b)
        edits = acc.edits + F.when(left == right, 0).otherwise(
            _bounded_edit_distance(left, right, max_edits)
        )
        return F.struct(pos_a.alias("a"), pos_b.alias("b"), edits.alias("edits"))

    def sum_segment_distances(step: Column) -> Column:
        def align_at_anchor(acc: Column, pos_a: Column) -> Column:
            anchor = F.substr(a, pos_a, F.lit(_ANCHOR))
            offset = pos_a - acc.a

            def find_anchor(radius: Column) -> Column:
                lookback = F.least(radius, offset)
                start = acc.b + offset - lookback
                match_pos = F.position(
                    anchor, F.substr(b, start, lookback + radius + _ANCHOR)
                )
                return let(match_pos, lambda pos: F.when(pos > 0, start + pos - 1))

            def advance_if_found(pos_b: Column) -> Column:
                return F.when(
                    pos_b.isNotNull(), add_segment(acc, pos_a, pos_b)
                ).otherwise(acc)

            search_radii = F.lit(0), F.lit(_SHORTEST_STEP), offset + step
            return let(F.coalesce(*map(find_anchor, search_radii)), advance_if_found)

        initial = F.struct(
            F.lit(1).alias("a"), F.lit(1).alias("b"), F.lit(0).alias("edits")
        )
        finish = partial(add_segment, pos_a=F.length(a) + 1, pos_b=F.length(b) + 1)
        anchor_positions = F.sequence(F.lit(1), F.length(a), step)
        return F.aggregate(
            anchor_positions, initial, align_at_anchor, lambda acc: finish(acc).edits
        )

    return let(
        F.greatest(F.sqrt(F.length(a)).cast("int"), F.lit(_SHORTEST_STEP)),
        sum_segment_distances,
    )


def _rebuild_documents(texts: DataFrame, retained: DataFrame) -> DataFrame:
    def rebuild(lines: Column) -> Column:
        blank_indices = F.transform(
            lines, lambda line, index: F.when(~_has_content(line), index)
        )
        retained_indices = F.sort_array(
            F.concat(F.coalesce("kept", F.array()), F.array_compact(blank_indices))
        )

        def build_result(retained_lines: Column) -> Column:
            has_text = F.col("text").isNotNull()
            return F.struct(
                F.when(has_text, F.concat_ws("\n", retained_lines)).alias("text"),
                F.when(has_text, F.size(lines))
                .otherwise(0)
                .cast("long")
                .alias("n_lines"),
                (F.size(lines) - F.size(retained_lines))
                .cast("long")
                .alias("n_removed"),
            )

        return let(
            F.transform(retained_indices, lambda index: lines[index]), build_result
        )

    documents = texts.dropDuplicates(["doc"]).join(
        retained.hint("merge"), "doc", "left"
    )
    return documents.select("doc.doc_id", F.inline(F.array(let(_lines(), rebuild))))
