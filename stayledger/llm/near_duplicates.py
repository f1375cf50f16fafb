"""Near-duplicate document detection using SimHash and covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm.components import relabel
from stayledger.llm.frames import (
    broadcast_if_small,
    document_key,
    deduplicate_by_key,
    stored,
    text_or_empty,
)
from stayledger.llm.hamming import BITS, covering_masks, cluster_by_hamming_distance
from stayledger.operators.joins import lookup
from stayledger.sources.scratch import scratch_table

HASH_SEED = 42
# Maximum number of hashes unpacked into bits at once, regardless of text length.
HASH_BATCH_SIZE = 60_000


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of every row in ``docs``.

    Documents are linked if their fingerprints are within Hamming distance ``radius``, with no
    false negatives. ``component_id`` is the smallest id in the document's connected component.
    Fingerprints are deduplicated first, so exact duplicates add no work to the search.

    Null and empty texts have fingerprint 0 and are matched normally. Duplicate rows and ids each
    get an output row. Documents with a null id still link others, but ``component_id`` is null only
    if every id in the component is null. Long texts are not truncated. Other columns are ignored,
    and an empty table produces an empty result.
    """
    return _with_group_representative(docs, shingle_words, radius).select(
        "doc.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep one row, with all its columns, per group from ``near_duplicate_groups``.

    The row with the smallest id is kept. Null ids sort last, and a hash of the text breaks ties.
    Rows with the same id and text are treated as the same row.
    """
    representatives = (
        _with_group_representative(docs, shingle_words, radius)
        .where("doc = first")
        .select("doc")
    )
    return (
        deduplicate_by_key(docs, document_key())
        .join(representatives.distinct(), "doc")
        .select("row.*")
    )


def simhash(text: Column, shingle_words: int) -> Column:
    """Return the SimHash as a long: the bitwise strict majority of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Shingles are weighted by
    frequency, and a text with fewer than ``shingle_words`` words is a single shingle.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(value.as_py(), shingle_words) for value in texts], pa.int64()
        )

    return compute_fingerprints(text.cast("binary"))


def _with_group_representative(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    if shingle_words < 1 or radius < 0:
        raise ValueError("a shingle needs a word, and the radius cannot be negative")
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints = scratch_table(docs.select(document_key().alias("doc"), fingerprint))
    distinct_df = stored(
        fingerprints.select("fingerprint").distinct(), fingerprints.count()
    )
    groups = cluster_by_hamming_distance(
        distinct_df.withColumn("node", F.col("fingerprint")),
        covering_masks(radius),
        radius,
    )
    fingerprints = fingerprints.withColumn("group", F.col("fingerprint"))
    grouped = relabel(fingerprints, "group", broadcast_if_small(groups))
    return lookup(
        grouped, grouped.groupBy("group").agg(F.min("doc").alias("first")), "group"
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    hashes = map(
        xxhash.xxh64_intdigest, _shingles(text, shingle_words), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, HASH_BATCH_SIZE), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little").reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(batch)
    return int(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").view("<i8")[0]
    )


def _shingles(text: bytes, shingle_words: int) -> Iterator[bytes]:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    return map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
