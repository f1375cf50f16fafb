"""Group rare spelling variants under a frequent word at edit distance 1.

Neighbours (words at edit distance 1) are found with a bit-sliced positional index, which maps each
position and character to a bitset of the words with that character at that position. A word is
compared with 64 others per machine operation, without enumerating word pairs.

Spark partitions the vocabulary into blocks, and each block is indexed this way. Words in a block
share a prefix and suffix and differ only in a *middle* segment, which starts after ``skip``
characters and has length ``gap`` or ``gap + 1``. A single edit leaves one half of the segment
unchanged, so an oversized block can be split into blocks keyed on the first half and blocks keyed
on the second half without losing any matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.text import ascii_lower
from stayledger.llm.frames import broadcast_if_small, text_or_empty
from stayledger.operators.joins import lookup, union_all
from stayledger.sources.scratch import scratch_table

LETTERS = r"A-Za-zÀ-ÿ"
SHORTEST_WORD = 7
# Blocks with more words are split. Smaller blocks are batched into an index of about this size.
BLOCK_WORDS = 1024
# Approximate number of words a task holds in memory at once. A block never spans bins.
BIN_WORDS = 50_000

_FINDINGS = "word string, n_near long, best string, best_n long"


def extract_alphabetic_words(
    docs: DataFrame, min_length: int = SHORTEST_WORD
) -> DataFrame:
    """Return a ``doc_id`` and ``word`` row for each maximal run of at least ``min_length`` letters.

    Only ASCII letters are lowercased. Null and empty texts produce no rows, and long texts are not
    truncated. Input rows are not deduplicated. Other columns are ignored.
    """
    matches = F.regexp_extract_all(
        text_or_empty(), F.lit(f"[{LETTERS}]{{{min_length:d},}}"), 0
    )
    occurrences = docs.select("doc_id", F.explode(matches).alias("word"))
    return occurrences.withColumn("word", ascii_lower(F.col("word")))


def group_variants(
    occurrences: DataFrame,
    min_length: int = SHORTEST_WORD,
    min_count: int = 2,
    min_ratio: int = 10,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Map spelling variants to their canonical forms.

    Returns one row per ``word`` with at least ``min_length`` code points and ``min_count``
    occurrences:

    - ``n``: the number of occurrences.
    - ``n_near``: the number of these words that differ from it by one code point insertion,
      deletion or substitution.
    - ``form`` and ``form_n``: the most frequent neighbour and its count, if that count is at least
      ``min_ratio`` times ``n``; otherwise null. Ties go to the first word in code point order.
    - ``root``: the end of the chain of ``form`` links, or the word itself if it has no form.

    Null words are dropped, and long words are not truncated. Every row counts as an occurrence,
    other columns are ignored, and empty input returns an empty result.
    """
    if min_ratio <= 1 or min_length < 1:
        raise ValueError(
            "a form must be commoner than its variants, and a word needs a letter"
        )
    counts = occurrences.where(F.length("word") >= min_length).groupBy("word").count()
    vocabulary = scratch_table(counts.toDF("word", "n").where(F.col("n") >= min_count))

    block_matches = _search_blocks(
        _assign_blocks(vocabulary, min_length, block_words), block_words
    )
    best_matches = block_matches.groupBy("word").agg(
        F.sum("n_near").alias("n_near"),
        F.min(F.struct(-F.col("best_n"), "best", "best_n")).alias("nearest"),
    )
    meets_min_ratio = F.col("nearest.best_n") >= min_ratio * F.col("n")
    word_forms = vocabulary.join(best_matches, "word", "left").select(
        "word",
        F.when(meets_min_ratio, F.col("nearest.best")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(meets_min_ratio, F.col("nearest.best_n")).alias("form_n"),
    )
    word_forms = scratch_table(word_forms)
    with_roots = word_forms.join(_resolve_roots(word_forms), "word", "left")
    root = F.coalesce("root", "word").alias("root")
    return with_roots.select("word", "form", root, "n", "n_near", "form_n")


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a form.

    Uses pointer jumping, so each iteration doubles the number of links followed.
    """
    links = word_forms.where("form IS NOT NULL").select(
        "word", F.col("form").alias("root")
    )
    while True:
        next_hops = scratch_table(lookup(links, links.toDF("root", "further"), "root"))
        links = next_hops.select("word", F.coalesce("further", "root").alias("root"))
        if next_hops.where("further IS NOT NULL").isEmpty():
            return links


def _blocking_key() -> Column:
    """Build the blocking key from ``skip``, ``gap`` and the word's prefix and suffix.

    ``longer`` is 1 if the word's middle segment has one extra character.
    """
    word, prefix_length = F.col("word"), F.col("skip")
    suffix = F.substr(word, prefix_length + F.col("gap") + F.col("longer") + 1)
    return F.concat_ws(
        " ", prefix_length, "gap", F.left(word, prefix_length), suffix
    ).alias("block")


def _assign_blocks(
    vocabulary: DataFrame, min_length: int, block_words: int
) -> DataFrame:
    """Assign words to blocks, splitting oversized blocks. Return one row per word and block.

    Each initial block contains all words of two consecutive lengths. A block with a ``gap`` of 1
    cannot be split further, but its size is bounded by the alphabet.
    """
    assignments = vocabulary.withColumn("longer", F.explode(F.lit([0, 1])))
    assignments = assignments.withColumns(
        {"skip": F.lit(0), "gap": F.length("word") - F.col("longer")}
    )
    assignments = assignments.where(F.col("gap") >= min_length)
    finalized = []

    prefix_length = F.col("skip")
    middle_length = F.col("gap")
    half_length = F.shiftright("gap", 1)
    halves = F.array(
        F.struct(prefix_length, half_length.alias("gap")),
        F.struct(
            (prefix_length + half_length).alias("skip"),
            (middle_length - half_length).alias("gap"),
        ),
    )
    while True:
        keyed = assignments.select("*", _blocking_key())
        block_sizes = keyed.where(middle_length > 1).groupBy("block").count()
        oversized = scratch_table(
            block_sizes.where(F.col("count") > block_words).select("block")
        )
        if not (n_oversized := oversized.count()):
            return union_all([*finalized, assignments])
        oversized = broadcast_if_small(oversized, n_oversized)
        finalized.append(lookup(keyed, oversized, "block", "left_anti").drop("block"))
        to_split = lookup(keyed, oversized, "block", "left_semi")
        assignments = scratch_table(
            to_split.select("word", "n", "longer", F.inline(halves))
        )


def _search_blocks(assignments: DataFrame, block_words: int) -> DataFrame:
    """Return ``n_near`` and the most frequent neighbour (``best``) per matched word and block."""

    def search_bin(words: pa.Table) -> pa.Table:
        return pa.concat_tables(
            _summarize_near_words(batch)
            for batch in _iter_block_batches(words, block_words)
        )

    n_bins = math.ceil(max(assignments.count(), 1) / BIN_WORDS)
    middle = F.substr("word", F.col("skip") + 1, F.col("gap") + F.col("longer"))
    is_last = F.col("skip") + F.length(middle) == F.length("word")
    binned = assignments.withColumn(
        "bin", F.pmod(F.xxhash64(_blocking_key()), F.lit(n_bins))
    ).repartition("bin")
    segments = binned.select(
        "*", _blocking_key(), middle.alias("middle"), is_last.alias("is_last")
    )
    return segments.groupBy("bin").applyInArrow(search_bin, _FINDINGS)


def _iter_block_batches(words: pa.Table, block_words: int) -> Iterator[pa.Table]:
    """Return batches of complete blocks that have the same ``gap``.

    Blocking keys are replaced with integer ids, and each block is sorted by descending frequency.
    """
    sort_keys = {
        "gap": "ascending",
        "block": "ascending",
        "n": "descending",
        "word": "ascending",
    }
    words = words.sort_by(list(sort_keys.items())).combine_chunks()
    block_ids = words["block"].combine_chunks().dictionary_encode().indices.to_numpy()
    words = words.drop_columns("block").append_column("block", pa.array(block_ids))
    batch_ids = np.searchsorted(block_ids, block_ids) // block_words
    boundaries = (
        np.flatnonzero(np.diff(batch_ids) | np.diff(words["gap"].to_numpy())) + 1
    )
    return (
        words[start:stop]
        for start, stop in pairwise([0, *boundaries.tolist(), len(words)])
    )


def _bitsets(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a bitmap index: the sorted distinct values and a bitset of positions for each."""
    unique_values, rows = np.unique(values, return_inverse=True)
    positions = np.arange(len(values), dtype=np.uint64)
    bitsets = np.zeros((len(unique_values), -(-len(values) // 64)), np.uint64)
    np.bitwise_or.at(bitsets, (rows, positions // 64), np.uint64(1) << positions % 64)
    return unique_values, bitsets


def _lookup_bitsets(
    index: tuple[np.ndarray, np.ndarray], keys: np.ndarray
) -> np.ndarray:
    """Return the bitset for each key, or an empty bitset if the key is not in the index."""
    unique_values, bitsets = index
    rows = np.searchsorted(unique_values, keys).clip(max=len(unique_values) - 1)
    return bitsets[rows] * (unique_values[rows] == keys)[:, None]


def _match_single_edits(batch: pa.Table) -> np.ndarray:
    """Return, for each word, a bitset of words in its block whose middle segment is one edit away.

    All segments are scanned together, one position at a time. ``exact`` tracks the words that match
    so far. The other bitsets track words that needed one edit at the first mismatch and have since
    matched at the same, previous or next position. Shorter segments are padded with a sentinel.
    The scan exits early once all bitsets are empty, so long words with no neighbours are cheap.
    """
    middle_length = batch["gap"][0].as_py()
    extra_lengths = batch["longer"].to_numpy()
    middle_bytes = "".join(batch["middle"].to_pylist()).encode("utf-32-le")
    code_points = np.full((len(batch), middle_length + 1), -1)
    code_points[
        np.arange(middle_length + 1) < middle_length + extra_lengths[:, None]
    ] = np.frombuffer(middle_bytes, "<u4")

    block_ids = batch["block"].to_numpy()
    position_indexes = map(_bitsets, code_points.T)
    _, self_mask = _bitsets(np.arange(len(batch)))
    exact = _lookup_bitsets(_bitsets(block_ids), block_ids) & ~self_mask
    substituted = deleted = inserted = np.zeros_like(exact)
    for pos, (current_index, next_index) in enumerate(pairwise(position_indexes)):
        if not any(
            bitsets.any() for bitsets in (exact, substituted, deleted, inserted)
        ):
            break
        char_matches = _lookup_bitsets(current_index, code_points[:, pos])
        mismatched, exact = exact & ~char_matches, exact & char_matches
        substituted = substituted & char_matches | mismatched
        deleted = (deleted | mismatched) & _lookup_bitsets(
            current_index, code_points[:, pos + 1]
        )
        inserted = (inserted | mismatched) & _lookup_bitsets(
            next_index, code_points[:, pos]
        )

    # A trailing extra character belongs to the next segment, if any, to avoid double-counting.
    appended = exact * batch["is_last"].to_numpy()[:, None]
    # Pairs where both words have ``longer`` set are compared in the blocks for their own length.
    length_index, substituted = (
        _bitsets(extra_lengths),
        substituted * (extra_lengths == 0)[:, None],
    )
    return (
        substituted & _lookup_bitsets(length_index, extra_lengths)
        | (deleted | appended) & _lookup_bitsets(length_index, extra_lengths - 1)
        | (inserted | appended) & _lookup_bitsets(length_index, extra_lengths + 1)
    )


def _summarize_near_words(batch: pa.Table) -> pa.Table:
    bitsets = _match_single_edits(batch)
    matched_rows = np.flatnonzero(bitsets.any(axis=1))
    match_matrix = np.unpackbits(
        bitsets[matched_rows].astype("<u8").view(np.uint8), axis=1, bitorder="little"
    )
    best_match_rows = match_matrix.argmax(axis=1)
    return pa.table(
        {
            "word": batch["word"].take(matched_rows),
            "n_near": match_matrix.sum(axis=1, dtype=np.int64),
            "best": batch["word"].take(best_match_rows),
            "best_n": batch["n"].take(best_match_rows),
        }
    )
