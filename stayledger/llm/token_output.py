"""Tokenize a corpus into bit-packed files and read those files back."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.llm.frames import text_or_empty, with_start_offset
from stayledger.llm.token_files import TokenReader, TokenWriter, resolve_uri
from stayledger.llm.tokenizing import Encoder, chunk_ranges
from stayledger.session import get_shuffle_partitions
from stayledger.sources.files import Files
from stayledger.sources.scratch import scratch_table

MANIFEST = "manifest"
FILE_TOKENS = 2**27


def write_token_ids(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    file_tokens: int = FILE_TOKENS,
    keep_order: bool = False,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token ids in ``doc_id`` order.

    Ids use the smallest bit width that fits the vocabulary. ``output_dir`` must be new and
    accessible to both Spark and Arrow. Files roll over at about ``file_tokens`` ids. A manifest is
    written last, listing each file and its ``start`` offset in the corpus. Each task attempt uses
    unique file names, so orphaned files from a lost executor never appear in the manifest. See
    ``Encoder`` for ``by_word``. Set ``keep_order`` to preserve input file and row order instead.

    Null text is treated as empty and produces only ``end_id``. Long texts are never truncated or
    split. Null document ids sort last, ties are broken by text hash, and rows are not deduplicated.
    Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    output_fs = Files(spark, output_dir)
    if output_fs.exists(MANIFEST):
        raise FileExistsError(output_fs.location(MANIFEST))
    encoder = Encoder(spark, tokenizer_file, end_id, by_word)
    bits, root = encoder.bits, output_fs.root

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = encoder.chunks(batches)
        partition_id = TaskContext.get().partitionId()
        for file_index, first_chunk in enumerate(chunks):
            file_name = (
                f"ids/{partition_id:09d}-{file_index:05d}-{uuid.uuid4().hex}.bin"
            )
            counts = _write_file(
                f"{root}/{file_name}", chain([first_chunk], chunks), bits, file_tokens
            )
            yield pa.RecordBatch.from_pylist([{"file": file_name, **counts}])

    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    if keep_order:
        # Spark assigns files to partitions by size, so partition order does not reflect file order.
        source_position = (
            F.input_file_name(),
            F.input_file_block_start(),
            F.monotonically_increasing_id(),
        )
        texts = texts.withColumn("place", F.struct(*source_position))
        sort_keys = ["place"]
    file_stats = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, "file string, n_documents long, n_tokens long")
    )
    with_start_offset(scratch_table(file_stats), ["file"], "n_tokens").write.parquet(
        output_fs.location(MANIFEST)
    )


def read_token_ids(
    spark: SparkSession, input_dir: str, with_ids: bool = True
) -> DataFrame:
    """Read token files into rows of ``doc_id``, corpus ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids_crc32`` is the checksum of the ids as little-endian 32-bit integers. If ``with_ids`` is
    false, the ids are still unpacked and checksummed, but the ``ids`` column is omitted.
    """
    input_fs = Files(spark, input_dir)
    root = input_fs.root

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            filesystem, path = resolve_uri(f"{root}/{entry['file']}")
            with filesystem.open_input_file(path) as file:
                yield from _documents(TokenReader(file), entry["start"], with_ids)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    manifest = spark.read.parquet(input_fs.location(MANIFEST))
    return manifest.repartition(get_shuffle_partitions(spark), "file").mapInArrow(
        read_files, f"{schema}, ids array<long>" if with_ids else schema
    )


def _write_file(
    uri: str, chunks: Iterable[tuple], bits: int, file_tokens: int
) -> dict[str, int]:
    """Write chunks until ``file_tokens`` is reached, leaving the rest for the next file."""
    filesystem, path = resolve_uri(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(path) as stream:
        writer = TokenWriter(stream, bits)
        for rows, ids, end_offsets in chunks:
            writer.add(rows["doc_id"].to_pylist(), ids, end_offsets)
            if writer.n_tokens >= file_tokens:
                break
        writer.finish()
    return {"n_documents": writer.n_documents, "n_tokens": writer.n_tokens}


def _documents(
    reader: TokenReader, file_start: int, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    for start, stop in chunk_ranges(reader.bounds[1:]):
        bounds = reader.bounds[start : stop + 1]
        ids, local_offsets = reader.read(bounds[0], bounds[-1]), bounds - bounds[0]
        columns = {
            "doc_id": reader.doc_ids[start:stop],
            "start": file_start + bounds[:-1],
            "n_tokens": np.diff(bounds),
            "ids_crc32": [
                zlib.crc32(ids[begin:end])
                for begin, end in pairwise(local_offsets.tolist())
            ],
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(
                local_offsets.astype(np.int32), ids.astype(np.int64)
            )
        yield pa.record_batch(columns)
