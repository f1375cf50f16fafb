"""Folder-backed storage for a rental database and its last ids, receipts and quarantine tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from copy import copy
from dataclasses import replace
from itertools import chain
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.database import Database, Table, add_amounts, spec_from_description
from stayledger.operators.inserts import ENVELOPE_COLUMNS
from stayledger.operators.loading import create_table
from stayledger.operators.results import WriteResult
from stayledger.schema import TABLES, TableSpec
from stayledger.session import map_concurrently
from stayledger.sources.files import Files
from stayledger.sources.inputs import read_export, filter_unprocessed_messages
from stayledger.sources.scratch import truncate_lineage, new_scratch_path
from stayledger.sources.store import (
    GENERATION,
    Append,
    Unregister,
    Replace,
    TableStore,
    Write,
)

# Counter increments go to small delta files, compacted into the table after this many appends.
MAX_PENDING_INCREMENTS = 16

_HANDLED = ("receipts", "quarantine", "retired")


class Batch(NamedTuple):
    """A stage's delivered messages and the function that applies the new ones to a database."""

    stage: str
    deliveries: DataFrame
    change: Callable[[Database, DataFrame], WriteResult]


class DatabaseFolder(TableStore):
    """A table store that loads and saves a :class:`Database`.

    Tables are copy-on-write over ``base_dir``, an export or another database. A table is read from
    there until a job first modifies it. After that, the folder holds the full table and inserts
    write only the new rows.
    """

    def __init__(self, spark: SparkSession, folder: str, base_dir: str | None = None):
        super().__init__(spark, folder)
        self._base_dir = self.note("base_dir") or (
            base_dir and Files(spark, base_dir).root
        )
        self._watchers: list[Callable[[Database], None]] = []

    def load(self, batch_size: int | None = None) -> Database:
        """Return a snapshot of the database as of the last commit, isolated from later commits."""
        if self._base_dir in (None, self.files.root):
            base_db = read_export(self.spark, self.files.root)
        else:
            base_db = read_database(self.spark, self._base_dir)
        stored_tables = [self._open(spec) for spec in TABLES if self.has(spec.name)]
        return Database(base_db.tables, self._revision(), batch_size).with_tables(
            *stored_tables
        )

    def save(
        self,
        db: Database,
        also: Mapping[str, Write] | None = None,
        notes: Mapping[str, Any] | None = None,
        check: Callable[[TableStore], None] = lambda staged: None,
    ) -> None:
        """Commit changes to ``db`` since :meth:`load`, plus the writes in ``also`` and ``notes``.

        ``check`` receives the staged tables before they are published and may raise to abort.
        """
        if db.revision != self._revision():
            raise ValueError("this is not the folder's present database; load it again")
        writes, changed_tables = dict(also or {}), []
        for table in db.tables.values():
            if table_writes := self._writes(table):
                writes.update(table_writes)
                changed_tables.append(table)
        table_metadata = dict(
            map_concurrently(self.spark, _table_metadata_entry, changed_tables)
        )
        staged = self.draft(writes)
        check(staged)
        self.publish(staged, {**table_metadata, **(notes or {})})

    def start_over(
        self,
        db: Database,
        also: Mapping[str, Write] | None = None,
        notes: Mapping[str, Any] | None = None,
        keeping: Sequence[str] = (),
    ) -> None:
        """Save a database whose id sequences were reset, and drop state derived from the old ids.

        The same commit starts a new generation, in which every stream restarts from scratch.
        Receipts and quarantine tables are also dropped so that feeds can be replayed, unless they
        are listed in ``keeping``.
        """
        retained_prefixes = [*(spec.name for spec in TABLES), "increments", *keeping]
        stale_tables = [
            name
            for name in self.table_names
            if name.partition("/")[0] not in retained_prefixes
        ]
        writes = {**dict.fromkeys(stale_tables, Unregister()), **(also or {})}
        self.save(
            db, writes, {GENERATION: self.note(GENERATION, 0) + 1, **(notes or {})}
        )

    def save_truncation(
        self,
        db: Database,
        truncated_specs: Sequence[TableSpec],
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit a truncation as a new generation, preserving the record of processed messages.

        Receipts for the truncated tables reference ids that will be reused, so they are moved to
        ``retired/`` with only the envelope columns that identify each message.
        """
        writes = {}
        for name in [name for name in self.table_names if name.startswith("receipts/")]:
            receipts_df = self.read(name)
            if any(spec.key in receipts_df.columns for spec in truncated_specs):
                is_stale = F.lit(True)
            elif "row_id" in receipts_df.columns:
                is_stale = F.col("table_name").isin(
                    [spec.name for spec in truncated_specs]
                )
            else:
                continue
            envelope_columns = [
                column for column in ENVELOPE_COLUMNS if column in receipts_df.columns
            ]
            retired_table = f"retired/{name.removeprefix('receipts/')}"
            writes[retired_table] = Append(
                receipts_df.where(is_stale).select(envelope_columns)
            )
            writes[name] = Replace(receipts_df.where(~is_stale))
        self.start_over(db, writes, notes, keeping=_HANDLED)

    def create_tables(
        self,
        source: Database,
        specs: Sequence[TableSpec] = TABLES,
        also: Mapping[str, Write] | None = None,
    ) -> None:
        """Copy tables from ``source`` as is, committing none if :func:`create_table` rejects one.

        Validation runs on the staged data before it is published. Last ids are preserved.
        """
        if existing := [spec.name for spec in specs if self.has(spec.name)]:
            raise FileExistsError(f"{self.files.root} already holds {existing}")
        tables = [source[spec] for spec in specs]
        writes = {
            table.spec.name: Replace(table.rows.to(table.spec.schema))
            for table in tables
        }
        staged = self.draft({**writes, **(also or {})})

        def validate_and_get_metadata(spec: TableSpec) -> list[tuple[str, Any]]:
            table = create_table(staged.read(spec.name), source[spec].spec)
            table = table.with_last_id(max(table.last_id, source[spec].last_id))
            return [
                _table_metadata_entry(table),
                (f"rows_loaded/{spec.name}", table.rows.count()),
            ]

        self.publish(
            staged,
            dict(
                chain(*map_concurrently(self.spark, validate_and_get_metadata, specs))
            ),
        )

    def rows_loaded(self, spec: TableSpec) -> int | None:
        """Return a table's initial row count, or ``None`` if it was not created in this folder."""
        return self.note(f"rows_loaded/{spec.name}")

    def publish(
        self, staged: TableStore, notes: Mapping[str, Any] | None = None
    ) -> None:
        super().publish(staged, {"base_dir": self._base_dir, **(notes or {})})
        for callback in self._watchers:
            callback(self.load())

    def watch(self, callback: Callable[[Database], None]) -> None:
        """Call ``callback`` with the current database immediately and after every commit."""
        self._watchers.append(callback)
        callback(self.load())

    def apply(self, *batches: Batch) -> None:
        """Apply each batch in order, skipping messages that its stage has already processed.

        Tables, receipts for accepted messages and quarantined rejections are committed atomically.
        Each message therefore takes effect exactly once across redeliveries and job reruns, and
        each table is written once even if several batches modify it.
        """
        if len({batch.stage for batch in batches}) < len(batches):
            raise ValueError("a commit takes one batch per stage")

        def get_new_messages(batch: Batch) -> tuple[DataFrame, int]:
            messages_df = truncate_lineage(
                filter_unprocessed_messages(batch.deliveries, self.handled(batch.stage))
            )
            return messages_df, messages_df.count()

        new_messages = map_concurrently(self.spark, get_new_messages, batches)
        db, writes = self.load(), {}
        for batch, (messages_df, count) in zip(batches, new_messages, strict=True):
            if count or not self.has(f"receipts/{batch.stage}"):
                result = batch.change(replace(db, batch_size=count), messages_df)
                writes[f"receipts/{batch.stage}"] = Append(result.accepted)
                writes.update(quarantined(batch.stage, result.rejected))
                db = result.db
        if writes:
            self.save(db, writes)

    def handled(self, stage: str) -> list[DataFrame]:
        """Return the tables that together contain every ``seq`` that ``stage`` has processed."""
        return self.read_existing(*(f"{prefix}/{stage}" for prefix in _HANDLED))

    def receipts(self, stage: str) -> DataFrame:
        """Return the rows accepted by ``stage`` in all runs since its table was last truncated."""
        return self.read(f"receipts/{stage}")

    def quarantine(self, stage: str) -> DataFrame:
        """Return the raw rows rejected by ``stage``, each with a ``reason``."""
        return self.read(f"quarantine/{stage}")

    def _revision(self) -> tuple[str, ...]:
        names = [
            name for spec in TABLES for name in (spec.name, _increments_path(spec))
        ]
        return (self.files.root, *chain(*map(self.parts, names)))

    def _open(self, spec: TableSpec) -> Table:
        metadata = self.note(f"tables/{spec.name}")
        spec, snapshot = spec_from_description(spec, metadata), copy(self)

        def read() -> DataFrame:
            df, *increment_dfs = snapshot.read_existing(
                spec.name, _increments_path(spec)
            )
            return add_amounts(df, *increment_dfs, spec.key) if increment_dfs else df

        return Table.open(spec, read, metadata["last_id"])

    def _writes(self, table: Table) -> dict[str, Write]:
        name = table.spec.name
        increments_path = _increments_path(table.spec)
        pending = {name: table.added, increments_path: table.increments}
        appends = {
            target: Append(df) for target, df in pending.items() if df is not None
        }
        can_append = (
            self.has(name)
            and self.write_count(increments_path) < MAX_PENDING_INCREMENTS
        )
        if table.rewritten or (appends and not can_append):
            return {name: Replace(table.rows), increments_path: Unregister()}
        return appends


def open_database(
    spark: SparkSession, input_dir: str, database_dir: str | None = None
) -> DatabaseFolder:
    """Open a database based on ``input_dir``, in ``database_dir`` or a new scratch folder."""
    return DatabaseFolder(
        spark, database_dir or new_scratch_path(spark, "database"), input_dir
    )


def read_database(spark: SparkSession, folder: str) -> Database:
    """Read the tables in ``folder``, which may be an export or a database folder."""
    return DatabaseFolder(spark, folder).load()


def quarantined(stage: str, rejected: DataFrame) -> dict[str, Write]:
    """Build the write that appends rejected rows to a stage's quarantine table."""
    return {f"quarantine/{stage}": Append(rejected.withColumn("stage", F.lit(stage)))}


def _increments_path(spec: TableSpec) -> str:
    return f"increments/{spec.name}"


def _table_metadata_entry(table: Table) -> tuple[str, dict[str, Any]]:
    return f"tables/{table.spec.name}", table.description()
