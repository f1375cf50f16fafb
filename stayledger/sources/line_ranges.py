"""Spark data source that reads lines and their byte offsets from file byte ranges.

Spark's text source reads whole files and does not expose line offsets. Multi-section files need
offsets to locate the sections, and byte ranges to read each section independently.
"""

from __future__ import annotations

import io
import json
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from stayledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

SPLIT_BYTES = 2**26
# Bytes a task buffers at a time, excluding any extra bytes needed to complete the last line.
BLOCK_BYTES = 2**23
# File extensions that Spark treats as compressed text.
COMPRESSED = (".bz2", ".deflate", ".gz", ".gzip", ".lz4", ".snappy", ".zst", ".zstd")


class ByteRange(NamedTuple):
    """A byte range covering the lines of ``file`` that start in ``[begin, end)``."""

    file: str
    begin: int
    end: int


def can_read_ranges(files: Sequence[str]) -> bool:
    """Return whether all files are uncompressed and Arrow can access their shared filesystem."""
    if any(file.lower().endswith(COMPRESSED) for file in files):
        return False
    try:
        if files:
            _open(files[0]).close()
    except (pa.ArrowException, OSError):
        return False
    return True


def read_lines(
    spark: SparkSession,
    ranges: Sequence[ByteRange],
    split_bytes: int = SPLIT_BYTES,
    matching: str = "",
) -> DataFrame:
    """Read ranges as ``file``, ``offset`` and binary ``line`` columns, stripping LF or CRLF.

    Large ranges are split and small ones combined so each task reads about ``split_bytes``. If
    ``matching`` is set, the reader returns only lines that contain a match for that regex. The
    files must pass ``can_read_ranges``.
    """
    if split_bytes < 1:
        raise ValueError("a split needs at least one byte")
    spark.dataSource.register(LineRangeDataSource)
    options = {
        "ranges": json.dumps(ranges),
        "split_bytes": split_bytes,
        "matching": matching,
    }
    return spark.read.format(LineRangeDataSource.name()).options(**options).load()


class LineRangeDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "line_ranges"

    def schema(self) -> str:
        return "file string, offset long, line binary"

    def reader(self, schema: object) -> DataSourceReader:
        return _LineRangeReader(self.options)


class _LineRangeReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self._options = options

    def partitions(self) -> list[InputPartition]:
        split_bytes = int(self._options["split_bytes"])
        splits, remaining_bytes = [[]], split_bytes
        for file, begin, end in json.loads(self._options["ranges"]):
            while begin < end:
                if not remaining_bytes:
                    splits.append([])
                    remaining_bytes = split_bytes
                size = min(remaining_bytes, end - begin)
                splits[-1].append((file, begin, begin + size))
                begin = begin + size
                remaining_bytes = remaining_bytes - size
        return [InputPartition(split) for split in splits]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for file, begin, end in partition.value:
            for offset, block in _read_blocks(file, begin, end):
                lines = _lines(offset, block)
                if pattern := self._options["matching"]:
                    lines = lines.filter(
                        pc.match_substring_regex(lines["line"], pattern)
                    )
                yield lines.add_column(0, "file", pa.repeat(file, len(lines)))


def _open(file: str) -> io.BufferedReader:
    filesystem, path = fs.FileSystem.from_uri(quote(file, safe="/:@"))
    return io.BufferedReader(filesystem.open_input_file(path))


def _read_blocks(file: str, begin: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Yield line-aligned ``(offset, block)`` pairs. A line belongs to the split it starts in."""
    with _open(file) as stream:
        if begin:
            stream.seek(begin - 1)
            stream.readline(end - begin + 1)
        while (offset := stream.tell()) < end:
            block = stream.read(min(BLOCK_BYTES, end - offset))
            if not block:
                raise EOFError(f"{file} ends before byte {end}")
            yield offset, block if block.endswith(b"\n") else block + stream.readline()


def _lines(offset: int, block: bytes) -> pa.RecordBatch:
    newline_offsets = np.flatnonzero(np.frombuffer(block, np.uint8)[:-1] == ord("\n"))
    text = pa.array([block.replace(b"\r\n", b"\n").removesuffix(b"\n")], pa.binary())
    lines = pc.split_pattern(text, "\n").flatten()
    return pa.record_batch(
        {"offset": offset + np.append(0, newline_offsets + 1), "line": lines}
    )
