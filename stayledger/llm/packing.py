"""Split documents into sequences with power-of-two lengths, so no padding is needed.

Implements Pouransari et al., "Dataset Decomposition" (2024). A 5,000-token document yields
sequences of 4,096, 512, 256, 128 and 8 tokens. Sequences are bucketed by length and a trainer
samples each batch from one bucket, so attention never crosses document boundaries.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayledger.llm.frames import (
    broadcast_if_small,
    int_div,
    text_or_empty,
    with_start_offset,
)
from stayledger.llm.tokenizing import Encoder
from stayledger.session import get_shuffle_partitions
from stayledger.sources.files import Files
from stayledger.sources.scratch import scratch_table

SEQUENCES = "sequences"
INDEX = "index"
SUMMARY = "summary.json"

_PIECES_SCHEMA = (
    "doc_id long, digest long, start long, length long, doc_tokens long, ids binary"
)
_SEQUENCES_SCHEMA = "doc_id long, start long, doc_tokens long, ids binary, shard int, place long, length long"


def pack_documents(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    max_length: int = 4096,
    seed: int = 0,
) -> PackedCorpus:
    """Tokenize each ``text`` and write its sequences to a new ``folder``, bucketed by length.

    A document is split into as many full ``max_length`` sequences as fit, then one per set bit of
    the remaining length, longest first. Each bucket is written to the ``sequences/length=<n>``
    partition, in a pseudorandom order that depends only on the rows and ``seed``. Token ids are
    shuffled once, and every bucket is distributed across all tasks regardless of its size.

    A null or empty text yields one sequence containing the end token, and long texts are not
    truncated. Rows with a null or duplicate id, and duplicate rows, count as separate documents.
    Other columns are ignored. An empty table produces a corpus with no sequences.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"{max_length} is not a power of two")
    spark = docs.sparkSession
    fs = Files(spark, folder)
    id_type = "<u2" if encoder.bits <= 16 else "<u4"

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, end_offsets in encoder.chunks(batches):
            yield _split_into_pieces(
                batch, token_ids.astype(id_type), end_offsets, max_length
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    pieces = texts.withColumn("digest", F.xxhash64("text")).mapInArrow(
        tokenize_and_split, _PIECES_SCHEMA
    )
    _shuffle_into_shards(pieces, seed).write.partitionBy("length").parquet(
        fs.location(SEQUENCES)
    )

    counts = _read_stored_sequences(spark, fs).groupBy("length", "shard").count()
    counts = scratch_table(counts.withColumn("shortness", -F.col("length")))
    index = with_start_offset(
        counts, ["shortness", "shard"], "count"
    ).withColumnRenamed("start", "first_id")
    index.drop("shortness").write.parquet(fs.location(INDEX))
    fs.publish_text(SUMMARY, json.dumps({"id_type": id_type, "max_length": max_length}))
    return PackedCorpus(spark, folder)


class PackedCorpus:
    """Reader for a completed ``pack_documents`` folder. ``id_type`` is the token ids' NumPy dtype."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._files = Files(spark, folder)
        summary = json.loads(self._files.read_text(SUMMARY))
        self.id_type = summary["id_type"]
        self.max_length = summary["max_length"]

    def buckets(self) -> DataFrame:
        """Return ``n_sequences``, ``n_tokens`` and ``first_id`` for each sequence ``length``."""
        totals = F.sum("count").alias("n_sequences"), F.expr(
            "sum(count * length) AS n_tokens"
        )
        return (
            self._index()
            .groupBy("length")
            .agg(*totals, F.min("first_id").alias("first_id"))
        )

    def sequences(self) -> DataFrame:
        """Return each ``sequence_id`` with its ``length`` and its token ``ids`` as bytes.

        A sequence begins at offset ``start`` in document ``doc_id``, which has ``doc_tokens`` tokens
        in total. Sequence ids are contiguous from 0 and ordered by bucket, longest first.
        """
        sequences_df = _read_stored_sequences(self._spark, self._files)
        index = self._index()
        return sequences_df.join(broadcast_if_small(index), ["length", "shard"]).select(
            (F.col("first_id") + F.col("place")).alias("sequence_id"),
            *("length", "doc_id", "start", "doc_tokens", "ids"),
        )

    def batches(self, batch_tokens: int) -> DataFrame:
        """Return the sequences with a zero-based ``batch`` index within each ``length``.

        Every batch but a bucket's last has ``batch_tokens`` tokens, so training steps cost the same.
        """
        if batch_tokens < 1 or batch_tokens % self.max_length:
            raise ValueError(f"a batch must hold a multiple of {self.max_length} ids")
        # Safe to broadcast: there is only one bucket per power of two.
        bucket_offsets = F.broadcast(self.buckets().select("length", "first_id"))
        token_offset = (F.col("sequence_id") - F.col("first_id")) * F.col("length")
        joined = self.sequences().join(bucket_offsets, "length")
        return joined.withColumn("batch", int_div(token_offset, batch_tokens)).drop(
            "first_id"
        )

    def checksums(self) -> DataFrame:
        """Return the sequences with ``ids`` replaced by ``ids_crc32``, their CRC-32 as uint32."""
        id_type = self.id_type

        @F.arrow_udf("long")
        def crc32(sequences: pa.Array) -> pa.Array:
            unpacked = (np.frombuffer(ids, id_type) for ids in sequences.to_pylist())
            return pa.array(
                [zlib.crc32(ids.astype("<u4")) for ids in unpacked], pa.int64()
            )

        return self.sequences().withColumn("ids_crc32", crc32("ids")).drop("ids")

    def _index(self) -> DataFrame:
        return self._spark.read.parquet(self._files.location(INDEX))


def _split_into_pieces(
    batch: pa.RecordBatch,
    token_ids: np.ndarray,
    end_offsets: np.ndarray,
    max_length: int,
) -> pa.RecordBatch:
    """Split documents into power-of-two pieces, as contiguous zero-copy views of ``token_ids``."""
    doc_sizes = np.diff(end_offsets, prepend=0)
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    counts = doc_sizes[:, None] // bucket_lengths
    counts[:, 1:] %= 2
    doc_indices = np.repeat(np.arange(len(doc_sizes)), counts.sum(axis=1))
    lengths = np.repeat(np.tile(bucket_lengths, len(doc_sizes)), counts.ravel())
    offsets = np.append(0, np.cumsum(lengths))

    buffers = [
        None,
        pa.py_buffer((offsets * token_ids.itemsize).astype(np.int32)),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "digest": batch["digest"].take(doc_indices),
            "start": offsets[:-1] - (end_offsets - doc_sizes)[doc_indices],
            "length": lengths,
            "doc_tokens": doc_sizes[doc_indices],
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )


def _shuffle_into_shards(pieces: DataFrame, seed: int) -> DataFrame:
    """Add each piece's ``shard`` and its index (``place``) among same-length pieces in the shard.

    Pieces are range-partitioned by a seeded hash. The hashes are uniformly distributed, so shard
    boundaries are fixed and need no sampling. This avoids running the tokenizer a second time.
    """
    n_shards = get_shuffle_partitions(pieces.sparkSession)
    hashed = pieces.withColumn(
        "lot", F.xxhash64(F.lit(seed), "doc_id", "digest", "start")
    )
    shard = F.shiftright((F.shiftright("lot", 32) + 2**31) * n_shards, 32).cast("int")
    shard_window = Window.partitionBy("length", "shard").orderBy(
        "lot", "doc_id", "digest", "start"
    )
    return (
        hashed.withColumn("shard", shard)
        .repartitionById(n_shards, "shard")
        .withColumn("place", F.row_number().over(shard_window).cast("long") - 1)
        .drop("lot", "digest")
    )


def _read_stored_sequences(spark: SparkSession, fs: Files) -> DataFrame:
    return spark.read.schema(_SEQUENCES_SCHEMA).parquet(fs.location(SEQUENCES))
