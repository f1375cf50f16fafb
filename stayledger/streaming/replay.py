"""Replay exported rows through a streaming job to process a backlog in micro-batches."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stayledger.schema import TableSpec
from stayledger.session import map_concurrently
from stayledger.sources.files import Files
from stayledger.sources.inputs import Feed, get_source_path


def read_inbox(
    spark: SparkSession,
    inbox_dir: str,
    source: TableSpec | Feed,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``inbox_dir`` using the source's declared schema."""
    reader = spark.readStream.schema(source.schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(inbox_dir)


def catch_up(writer: DataStreamWriter) -> None:
    """Run a streaming job from its checkpoint until all available data is processed."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    spark: SparkSession,
    input_dir: str,
    source: TableSpec | Feed,
    job: Callable[[DataFrame], DataStreamWriter],
    work_dir: str,
    batches: int,
    in_order: bool = False,
    columns: Sequence[str] = ("*",),
) -> None:
    """Stream an exported table or feed through ``job`` in about ``batches`` micro-batches.

    Rerunning with the same ``work_dir`` resumes the replay and then picks up any new files, so
    each file is processed once. A replayed file whose size has changed raises ``ValueError``.

    A directory is streamed in place. A file source cannot stream a single file or deliver rows in
    key order (``in_order``), so in those cases the required ``columns`` are first staged,
    partitioned by key range.
    """
    for stream in _iter_replay_streams(
        spark, input_dir, source, work_dir, batches, in_order, columns
    ):
        catch_up(job(stream))


def replay_feeds(
    spark: SparkSession,
    input_dir: str,
    feeds: Sequence[Feed],
    job: Callable[..., DataStreamWriter],
    work_dir: str,
    batches: int,
    columns: Sequence[str] = ("*",),
) -> None:
    """Like :func:`replay`, but for a ``job`` that takes one stream per feed in ``feeds``."""
    stream_iterators = [
        _iter_replay_streams(
            spark, input_dir, feed, f"{work_dir}/{feed.name}", batches, False, columns
        )
        for feed in feeds
    ]
    catch_up(
        job(*map_concurrently(spark, lambda iterator: next(iterator), stream_iterators))
    )
    for iterator in stream_iterators:
        next(iterator, None)


def _iter_replay_streams(
    spark: SparkSession,
    input_dir: str,
    source: TableSpec | Feed,
    work_dir: str,
    num_batches: int,
    in_order: bool,
    columns: Sequence[str],
) -> Iterator[DataFrame]:
    """Yield the streams to process sequentially. There is only one unless ``in_order`` is set."""
    work_fs = Files(spark, work_dir)
    export_fs = Files(spark, get_source_path(input_dir, source))
    _bind_to_export(work_fs, export_fs.root)
    export_sizes = export_fs.sizes()

    def read_stream(directory: str, file_count: int = 0) -> DataFrame:
        return read_inbox(spark, directory, source, math.ceil(file_count / num_batches))

    if (
        not in_order
        and export_fs.root not in export_sizes
        and not work_fs.exists("taken")
    ):
        new_files = _find_unrecorded_files(work_fs, "_streamed", export_sizes)
        yield read_stream(export_fs.root, len(export_sizes))
        # Write the manifest last, so that a file that made the stream fail can still be replaced.
        if new_files:
            run_id = len(work_fs.names_in("_streamed"))
            work_fs.publish_text(
                f"_streamed/{run_id:06d}/_files.json", json.dumps(new_files)
            )
        return

    if new_files := _find_unrecorded_files(work_fs, "taken", export_sizes):
        temp_dir = f"_drafts/{uuid.uuid4().hex}"
        df = spark.read.schema(source.schema).parquet(*new_files)
        _write_ranges(df, source.key, columns, num_batches, work_fs.location(temp_dir))
        # Publish the range partitions and their manifest together in a single move.
        work_fs.publish_text(f"{temp_dir}/_files.json", json.dumps(new_files))
        work_fs.move(temp_dir, f"taken/{len(work_fs.names_in('taken')):06d}")

    inbox_fs = Files(spark, work_fs.make_folder("inbox"))
    staged_runs = work_fs.names_in("taken")
    pending = [
        f"{run}/{name}"
        for run in staged_runs
        for name in work_fs.names_in(f"taken/{run}")
    ]
    # The file source orders by modification time, so an ordered replay moves partitions into the
    # inbox one at a time, after processing anything left there by an interrupted run.
    partition_groups = [[name] for name in pending] if in_order else [pending]
    if in_order and (inbox_fs.sizes() or not partition_groups):
        partition_groups.insert(0, [])
    for partitions in partition_groups:
        existing_count = len(inbox_fs.sizes())
        for name in partitions:
            work_fs.move(f"taken/{name}", f"inbox/{name}")
        yield read_stream(
            inbox_fs.root, 0 if in_order else len(inbox_fs.sizes()) - existing_count
        )


def _find_unrecorded_files(
    work_fs: Files, manifest_dir: str, export_sizes: dict[str, int]
) -> dict[str, int]:
    """Return the path and size of each exported file not listed in an earlier run's manifest."""
    recorded = {}
    for run in work_fs.names_in(manifest_dir):
        if work_fs.exists(manifest_path := f"{manifest_dir}/{run}/_files.json"):
            recorded.update(json.loads(work_fs.read_text(manifest_path)))
    if changed := [
        path for path, size in export_sizes.items() if recorded.get(path, size) != size
    ]:
        raise ValueError(
            f"{changed[0]} has changed since it was replayed; add new files instead"
        )
    return {path: size for path, size in export_sizes.items() if path not in recorded}


def _bind_to_export(work_fs: Files, export_path: str) -> None:
    """Record the export path on the first run and reject a different path on later runs.

    A checkpoint is tied to one source, so a second export would be silently skipped.
    """
    if not work_fs.exists("export"):
        work_fs.publish_text("export", export_path)
    elif (bound_path := work_fs.read_text("export")) != export_path:
        raise ValueError(
            f"this stream replays {bound_path}; use read_inbox to follow new files"
        )


def _write_ranges(
    df: DataFrame, key: str, columns: Sequence[str], num_ranges: int, output_dir: str
) -> None:
    bounds = df.approxQuantile(
        key, [i / num_ranges for i in range(num_ranges)], 0.1 / num_ranges
    )
    if not bounds:
        df.write.parquet(f"{output_dir}/empty")
        return
    range_id = F.size(F.filter(F.lit(bounds), lambda bound: bound <= F.col(key)))
    batched_df = df.select(
        *columns, F.lpad(range_id.cast("string"), 6, "0").alias("batch")
    )
    batched_df.write.partitionBy("batch").parquet(output_dir)
