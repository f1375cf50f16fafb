"""Read lines and their offsets from files that do not support byte-range reads.

This covers compressed files and storage accessible only to Spark's built-in readers. Spark's text
source loads the files once into a scratch table, from which ranges can be read in parallel.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayledger.session import register_pickle_by_value
from stayledger.sources.line_ranges import ByteRange
from stayledger.sources.scratch import scratch_table

register_pickle_by_value(__name__)

_POSITIONED_LINE_SCHEMA = "file string, split long, within long, stop long, line binary"
_RANGE_SCHEMA = pa.schema({"file": pa.string(), "begin": pa.int64(), "end": pa.int64()})
_WILDCARD_PATTERN = re.compile(r"[][{}*?\\]")


class DecompressedLines:
    """The lines of ``files``, with offsets in decompressed bytes excluding any byte order mark.

    Plain and bzip2 files are read in parallel. Gzip and Zstandard files are not splittable, so each
    is read by a single task. Lines are not shuffled: tasks compute offsets within their splits, and
    only split sizes are aggregated. Truncated or corrupt files raise an error.
    """

    def __init__(self, spark: SparkSession, files: Sequence[str]):
        reader = spark.read.options(ignoreCorruptFiles=False, ignoreMissingFiles=False)
        escaped_paths = [_WILDCARD_PATTERN.sub(r"\\\g<0>", file) for file in files]
        lines_df = reader.text(escaped_paths, lineSep="\n").select(
            F.url_decode(
                F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
            ).alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.col("value").cast("binary").alias("line"),
        )
        self._spark = spark
        self._lines = scratch_table(
            lines_df.mapInArrow(_add_split_offsets, _POSITIONED_LINE_SCHEMA)
        )

        sizes_df = self._lines.groupBy("file", "split").agg(F.max("stop").alias("size"))
        cumulative_size = F.sum("size").over(
            Window.partitionBy("file").orderBy("split")
        )
        self._splits = scratch_table(
            sizes_df.withColumn("start", cumulative_size - F.col("size"))
        )

    def matching(self, pattern: str) -> DataFrame:
        """Return ``file``, ``offset`` and binary ``line`` for lines containing a regex match."""
        matched_df = self._lines.where(F.decode("line", "ISO-8859-1").rlike(pattern))
        return _with_offsets(matched_df, self._splits).select("file", "offset", "line")

    def read(self, ranges: Sequence[ByteRange]) -> DataFrame:
        """Return ``file``, ``offset`` and binary ``line`` for lines starting within ``ranges``."""
        range_table = pa.Table.from_pylist(
            [byte_range._asdict() for byte_range in ranges], _RANGE_SCHEMA
        )
        split_ranges_df = self._splits.join(
            self._spark.createDataFrame(range_table), "file"
        )
        lines_df = _with_offsets(
            self._lines, split_ranges_df.where("start < end AND start + size > begin")
        )
        return lines_df.where("offset >= begin AND offset < end").select(
            "file", "offset", "line"
        )


def _with_offsets(lines_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    joined_df = lines_df.join(splits_df, ["file", "split"])
    return joined_df.withColumn("offset", F.col("start") + F.col("within"))


def _add_split_offsets(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
    """Add each line's start and end offsets within its split, and strip a trailing CR."""
    current_split, offset = None, 0
    for batch in batches:
        file_ids = batch["file"].dictionary_encode().indices.to_numpy()
        split_boundaries = (
            np.flatnonzero(np.diff(file_ids) | np.diff(batch["split"].to_numpy())) + 1
        )
        for start, end in pairwise([0, *split_boundaries.tolist(), len(batch)]):
            chunk = batch[start:end]
            if (
                split := (chunk["file"][0].as_py(), chunk["split"][0].as_py())
            ) != current_split:
                current_split, offset = split, 0
            lines = chunk["line"].to_pylist()
            line_offsets = np.cumsum([offset, *(len(line) + 1 for line in lines)])
            offset = line_offsets[-1]
            yield pa.record_batch(
                {
                    "file": chunk["file"],
                    "split": chunk["split"],
                    "within": line_offsets[:-1],
                    "stop": line_offsets[1:],
                    "line": pa.array(
                        [line.removesuffix(b"\r") for line in lines], pa.binary()
                    ),
                }
            )
