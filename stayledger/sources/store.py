"""Parquet table store with atomic multi-table commits.

Data is always written to new folders. A commit then publishes a small versioned manifest listing
each table's folders, so a job that fails midway leaves the previous snapshot readable.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Mapping
from copy import copy
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayledger.session import map_concurrently
from stayledger.sources.files import Files

# Tiered compaction merges this many parts of one tier into a single part of the next. A stream
# therefore leaves a few dozen folders rather than one per batch, with low write amplification.
MERGE_FACTOR = 10
GENERATION = "generation"


@dataclass(frozen=True)
class Append:
    """Append rows to a table, creating it if needed. New columns are null in existing rows."""

    rows: DataFrame


@dataclass(frozen=True)
class Replace:
    """Overwrite a table with ``rows``, which may be derived from its current contents."""

    rows: DataFrame


@dataclass(frozen=True)
class Unregister:
    """Remove a table from the manifest, retaining its files for readers of earlier commits."""


Write = Append | Replace | Unregister


class TableStore:
    """Read a folder's latest snapshot and commit new versions.

    Only one writer is supported at a time. A writer with a stale snapshot fails with
    ``FileExistsError`` instead of overwriting a newer commit. Streams sharing this instance are
    serialized by holding ``lock`` from their first read until they commit.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.files = Files(spark, folder)
        self.lock = threading.RLock()
        self._state = {"version": 0, "tables": {}, "notes": {}}
        if commits := self.files.names_in("commits"):
            self._state = json.loads(self.files.read_text(f"commits/{commits[-1]}"))

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["version"]

    @property
    def table_names(self) -> list[str]:
        return sorted(self._state["tables"])

    def has(self, name: str) -> bool:
        return name in self._state["tables"]

    def parts(self, name: str) -> list[str]:
        """Return the table's Parquet folders, oldest first."""
        return [self.files.location(part["folder"]) for part in self._parts(name)]

    def write_count(self, name: str) -> int:
        """Return the number of writes that make up the table's current contents."""
        return sum(max(part["appends"], 1) for part in self._parts(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(self._schema(name)).parquet(*self.parts(name))

    def read_existing(self, *names: str) -> list[DataFrame]:
        return [self.read(name) for name in names if self.has(name)]

    def note(self, name: str, default: Any = None) -> Any:
        """Return a metadata value committed alongside the tables."""
        return self._state["notes"].get(name, default)

    def of_this_generation(self, name: str) -> str:
        """Scope a stream's progress name to the generation, which changes on every store reset."""
        generation = self.note(GENERATION)
        return f"{name}-{generation}" if generation else name

    def commit(
        self, writes: Mapping[str, Write], metadata: Mapping[str, Any] | None = None
    ) -> None:
        """Write all tables concurrently, then atomically publish them with the metadata."""
        self.publish(self.draft(writes), metadata)

    def draft(self, writes: Mapping[str, Write]) -> TableStore:
        """Stage the writes and return an uncommitted snapshot to validate before publishing."""
        tables = {
            name: entry
            for name, entry in self._state["tables"].items()
            if name not in writes
        }
        names_to_write = [
            name for name, write in writes.items() if not isinstance(write, Unregister)
        ]
        entries = map_concurrently(
            self.spark, lambda name: self._write(name, writes[name]), names_to_write
        )
        tables.update(zip(names_to_write, entries, strict=True))
        draft = copy(self)
        draft._state = {**self._state, "version": self.version + 1, "tables": tables}
        return draft

    def publish(
        self, draft: TableStore, metadata: Mapping[str, Any] | None = None
    ) -> None:
        state = {**draft._state, "notes": {**draft._state["notes"], **(metadata or {})}}
        self.files.publish_text(f"commits/{draft.version:012d}.json", json.dumps(state))
        self._state = state

    def _schema(self, name: str) -> StructType:
        if not self.has(name):
            raise KeyError(f"no table {name!r} in {self.files.location('')}")
        return StructType.fromJson(self._state["tables"][name]["schema"])

    def _parts(self, name: str) -> list[dict[str, Any]]:
        return self._state["tables"][name]["parts"] if self.has(name) else []

    def _write(self, name: str, write: Append | Replace) -> dict[str, Any]:
        """Write one part, recording its append count, and return the table's new manifest entry."""
        df, retained_parts, append_count = write.rows, [], 0
        if isinstance(write, Append):
            retained_parts, append_count = self._parts(name), 1
            existing_fields = self._schema(name).fields if retained_parts else []
            if not {
                (field.name, field.dataType.simpleString()) for field in existing_fields
            } <= set(df.dtypes):
                raise ValueError(
                    f"cannot append rows of {df.schema.simpleString()} to {name}"
                )
            merge_count = MERGE_FACTOR - 1
            while [part["appends"] for part in retained_parts[-merge_count:]] == [
                append_count
            ] * merge_count:
                retained_parts, append_count = (
                    retained_parts[:-merge_count],
                    append_count * MERGE_FACTOR,
                )
            if paths_to_compact := self.parts(name)[len(retained_parts) :]:
                existing_df = self.spark.read.schema(df.schema).parquet(
                    *paths_to_compact
                )
                df = existing_df.union(df).hint("rebalance")

        part = {"folder": f"data/{name}/{uuid.uuid4().hex}", "appends": append_count}
        df.write.parquet(self.files.location(part["folder"]))
        return {"schema": df.schema.jsonValue(), "parts": [*retained_parts, part]}
