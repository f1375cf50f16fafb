"""Immutable snapshots of the rental database. Every change returns a new snapshot."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping
from dataclasses import dataclass, replace
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from stayledger.functions.logic import any_of
from stayledger.functions.numbers import increment
from stayledger.schema import (
    BOOKINGS,
    ID,
    PROPERTIES,
    REVIEWS,
    TABLES,
    USERS,
    Field,
    TableSpec,
    get_table_spec,
)

# Maximum number of rows whose keys are broadcast. A key is an id or an email of bounded length.
MAX_BROADCAST_BATCH = 500_000
# A batch's ids are grouped into blocks of 2^16, then merged into a few ranges for filter pushdown.
ID_BLOCK_BITS = 16
MAX_ID_BLOCKS = 10_000
MAX_ID_RANGES = 16


@dataclass(frozen=True)
class Table:
    """A table and its uncommitted changes.

    The rows and last id are loaded lazily, so a job never reads tables it does not use.
    ``added``, ``increments`` and ``rewritten`` let a database folder write only what changed.
    """

    spec: TableSpec
    fetch_rows: Callable[[], DataFrame]
    fetch_last_id: Callable[[], int]
    added: DataFrame | None = None
    increments: DataFrame | None = None
    rewritten: bool = False

    @classmethod
    def open(
        cls,
        spec: TableSpec,
        reader: Callable[[], DataFrame],
        last_id: int | None = None,
    ) -> Table:
        """Open a table with no pending changes. ``last_id`` defaults to its maximum id."""
        fetch_rows = cache(reader)

        def resolve_last_id() -> int:
            if last_id is not None:
                return last_id
            return fetch_rows().agg(F.max(spec.key)).first()[0] or 0

        return cls(spec, fetch_rows, cache(resolve_last_id))

    @property
    def rows(self) -> DataFrame:
        return self.fetch_rows()

    @property
    def last_id(self) -> int:
        """The highest id ever assigned. Deletes do not lower it, so ids are never reused."""
        return self.fetch_last_id()

    def description(self) -> dict[str, Any]:
        """Return the JSON-serialisable table metadata: the last id and the added columns."""
        declared_columns = get_table_spec(self.spec.name).columns
        added_columns = [
            (field.name, field.dtype.simpleString(), _default_to_string(field.default))
            for field in self.spec.fields
            if field.name not in declared_columns
        ]
        return {"last_id": self.last_id, "added_columns": added_columns}

    def with_last_id(self, last_id: int) -> Table:
        return replace(self, fetch_last_id=lambda: last_id)

    def with_rows(self, rows: DataFrame, spec: TableSpec | None = None) -> Table:
        """Return a copy with all rows replaced."""
        spec = spec or self.spec
        rows = rows.select(spec.columns)
        return Table(spec, lambda: rows, self.fetch_last_id, rewritten=True)

    def with_added(self, new_rows: DataFrame) -> Table:
        new_rows = new_rows.select(self.spec.columns)
        rows = self.rows.unionByName(new_rows)
        return replace(
            self, fetch_rows=lambda: rows, added=_union_optional(self.added, new_rows)
        )

    def with_increments(self, deltas: DataFrame) -> Table:
        """Return a copy with counters incremented. ``deltas`` holds the key and counter columns."""
        rows = add_amounts(self.rows, deltas, self.spec.key)
        return replace(
            self,
            fetch_rows=lambda: rows,
            increments=_union_optional(self.increments, deltas),
        )


@dataclass(frozen=True)
class Database:
    """A snapshot of the users, properties, bookings and reviews tables.

    ``revision`` identifies the database folder version this snapshot is based on. ``batch_size`` is
    the row count of the batch about to be validated against the tables, if known.
    """

    tables: Mapping[str, Table]
    revision: Hashable = None
    batch_size: int | None = None

    @classmethod
    def of(
        cls,
        users: DataFrame,
        properties: DataFrame,
        bookings: DataFrame,
        reviews: DataFrame,
    ) -> Database:
        """Create a database backed by DataFrames from any source."""
        pairs = zip(TABLES, (users, properties, bookings, reviews), strict=True)
        return cls(
            {
                spec.name: Table.open(spec, lambda rows=rows: rows)
                for spec, rows in pairs
            }
        )

    def __getitem__(self, spec: TableSpec) -> Table:
        return self.tables[spec.name]

    def with_tables(self, *updated: Table) -> Database:
        return replace(
            self,
            tables={**self.tables, **{table.spec.name: table for table in updated}},
        )

    def rows_for(self, spec: TableSpec, column: str, keys: DataFrame) -> DataFrame:
        """Return a superset of the stored rows whose ``column`` matches a batch's ``keys``."""
        return prefilter_by_keys(self[spec].rows, column, keys, self.batch_size)

    def values_for(self, spec: TableSpec, column: str, keys: DataFrame) -> DataFrame:
        """Like :meth:`rows_for`, but select only ``column``."""
        return self.rows_for(spec, column, keys).select(column)

    @property
    def users(self) -> DataFrame:
        return self[USERS].rows

    @property
    def properties(self) -> DataFrame:
        return self[PROPERTIES].rows

    @property
    def bookings(self) -> DataFrame:
        return self[BOOKINGS].rows

    @property
    def reviews(self) -> DataFrame:
        return self[REVIEWS].rows


def spec_from_description(spec: TableSpec, description: Mapping[str, Any]) -> TableSpec:
    """Extend ``spec`` with the added columns recorded by :meth:`Table.description`."""
    for name, dtype, default in description["added_columns"]:
        spec = spec.with_field(Field(name, DataType.fromDDL(dtype), default=default))
    return spec


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to narrow rows if ``count``, an upper bound on row count, is small."""
    return F.broadcast(rows) if count <= MAX_BROADCAST_BATCH else rows


def broadcast_or_merge(rows: DataFrame, count: int) -> DataFrame:
    """Like :func:`broadcast_if_small`, but hint a sort-merge join above the threshold.

    By default Spark decides by compressed size, and ids take many times that in memory.
    """
    return rows.hint("broadcast" if count <= MAX_BROADCAST_BATCH else "merge")


def prefilter_by_keys(
    rows: DataFrame, column: str, keys: DataFrame, count: int | None
) -> DataFrame:
    """Return a superset of the ``rows`` whose ``column`` is in ``keys``.

    Files outside the requested id ranges are skipped. If there are few keys, a broadcast semi join
    drops unmatched rows during the scan, so a small batch never shuffles a large table. ``count``
    is an upper bound on the number of keys. If it is None, no filter is applied.
    """
    if count is None:
        return rows
    keys = keys.toDF(column)
    if rows.schema[column].dataType == ID and len(rows.inputFiles()) > 1:
        rows = rows.where(_build_id_range_filter(keys, column))
    if count > MAX_BROADCAST_BATCH:
        return rows
    return rows.join(F.broadcast(keys), column, "left_semi")


def add_amounts(rows: DataFrame, deltas: DataFrame, key: str) -> DataFrame:
    """Increment columns of ``rows`` by the per-key sums of the same columns in ``deltas``."""
    columns = [name for name in deltas.columns if name != key]
    sums = deltas.groupBy(key).agg(*[F.sum(name).alias(f"_{name}") for name in columns])
    incremented = {name: increment(F.col(name), F.col(f"_{name}")) for name in columns}
    return rows.join(sums, key, "left").withColumns(incremented).select(rows.columns)


def _build_id_range_filter(ids: DataFrame, column: str) -> Column:
    """Build a range predicate that covers all ``ids`` and excludes the widest gaps between them."""
    per_block = ids.dropna().groupBy(F.shiftright(column, ID_BLOCK_BITS))
    block_bounds = per_block.agg(F.min(column), F.max(column)).take(MAX_ID_BLOCKS + 1)
    if not block_bounds or len(block_bounds) > MAX_ID_BLOCKS:
        return F.lit(bool(block_bounds))
    _, lows, highs = zip(*sorted(block_bounds), strict=True)
    blocks_by_gap = sorted(
        range(1, len(lows)), key=lambda block: highs[block - 1] - lows[block]
    )
    splits = [0, *sorted(blocks_by_gap[: MAX_ID_RANGES - 1]), len(lows)]
    return any_of(
        F.col(column).between(lows[a], highs[b - 1]) for a, b in zip(splits, splits[1:])
    )


def _default_to_string(default: object) -> str | None:
    return None if default is None else str(default)


def _union_optional(rows: DataFrame | None, new_rows: DataFrame) -> DataFrame:
    return new_rows if rows is None else rows.unionByName(new_rows)
