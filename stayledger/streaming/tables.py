"""Merge-on-read streaming tables whose update cost scales with batch size, not table size.

Each batch appends rows for the keys it changed, and reads merge them into one row per key. A table
is compacted once it has doubled in size, which keeps reads cheap and rewrites infrequent.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stayledger.operators.joins import lookup
from stayledger.sources.store import Append, Replace, TableStore, Write

MAX_UNFOLDED_BATCHES = 8


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per ``key``.

    If ``newest_by`` is set, the row with the highest values in those columns is kept. Otherwise,
    the rows for each key are summed.
    """

    name: str
    key: tuple[str, ...]
    newest_by: tuple[str, ...] = ()

    def read(self, store: TableStore, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, inner-joined to ``among`` if it is given.

        ``among`` must be unique on the key columns it contains, which are used as the join keys.
        """
        rows = store.read(self.name)
        if among is not None:
            join_keys = [name for name in self.key if name in among.columns]
            rows = lookup(rows, among, join_keys, "inner")
        return rows if store.write_count(self.name) == 1 else self._fold(rows)

    def merge(self, store: TableStore, changes: DataFrame) -> dict[str, Write]:
        """Return the write that merges ``changes`` (one row per key) into the table."""
        if store.write_count(self.name) < MAX_UNFOLDED_BATCHES or not self._has_doubled(
            store
        ):
            return {self.name: Append(changes)}
        return {
            self.name: Replace(self._fold(store.read(self.name).unionByName(changes)))
        }

    def _has_doubled(self, store: TableStore) -> bool:
        rows = store.read(self.name)
        base_rows = store.spark.read.schema(rows.schema).parquet(
            store.parts(self.name)[0]
        )
        return rows.count() >= 2 * base_rows.count()

    def _fold(self, rows: DataFrame) -> DataFrame:
        value_cols = [name for name in rows.columns if name not in self.key]
        grouped = rows.groupBy(*self.key)
        if self.newest_by:
            latest = F.max_by(F.struct(*value_cols), F.struct(*self.newest_by)).alias(
                "_newest"
            )
            merged = grouped.agg(latest).select(*self.key, "_newest.*")
        else:
            sums = [
                F.sum(name).cast(rows.schema[name].dataType).alias(name)
                for name in value_cols
            ]
            merged = grouped.agg(*sums)
        return merged.select(rows.columns)


def create_checkpointed_writer(
    stream: DataFrame, store: TableStore, name: str
) -> DataStreamWriter:
    """Create a stream writer that stores its checkpoint alongside its output tables."""
    location = store.files.location(
        f"streams/{store.of_this_generation(name)}/checkpoint"
    )
    return stream.writeStream.option("checkpointLocation", location)


def commit_each_batch(
    stream: DataFrame,
    store: TableStore,
    name: str,
    build_writes: Callable[[DataFrame, int], Mapping[str, object]],
) -> DataStreamWriter:
    """Commit each batch's writes exactly once. Non-``Write`` values are stored as metadata notes.

    Spark retries the last batch after a failure. The batch ID is committed with the writes, so a
    batch that was already committed is detected and skipped.
    """
    progress_key = f"streams/{store.of_this_generation(name)}"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.note(progress_key, -1):
            with store.lock:
                changes = {**build_writes(batch, batch_id), progress_key: batch_id}
                writes = {
                    key: value
                    for key, value in changes.items()
                    if isinstance(value, Write)
                }
                store.commit(
                    writes,
                    {key: changes[key] for key in changes.keys() - writes.keys()},
                )
        else:
            # Stateful operators only commit their state once their output is fully consumed.
            batch.write.format("noop").mode("append").save()

    return (
        create_checkpointed_writer(stream, store, name)
        .outputMode("update")
        .foreachBatch(process_batch)
    )
