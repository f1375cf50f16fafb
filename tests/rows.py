"""Helpers for building small test datasets. All people, addresses and texts are synthetic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from stayledger.schema import TABLES
from stayledger.sources.inputs import FEEDS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(14,3)": pa.decimal128(14, 3),
}
_COLUMNS = {
    **{
        spec.name: [(f.name, f.dtype.simpleString()) for f in spec.fields]
        for spec in TABLES
    },
    **{
        feed.name: [column.split() for column in feed.schema.split(", ")]
        for feed in FEEDS
    },
}
SCHEMAS = {
    name: pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    for name, columns in _COLUMNS.items()
}


def arrow_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), SCHEMAS[name])


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write the given tables and feeds as Parquet, filling omitted columns with nulls."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def write_input(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all tables and feeds as Parquet, leaving omitted ones empty."""
    return write_tables(folder, **{**dict.fromkeys(SCHEMAS, ()), **tables})


def read_rows(input_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{input_dir}/{name}.parquet").to_pylist()


def read_ordered_messages(input_dir: str, feed: str) -> list[dict]:
    """Return a feed's messages, deduplicated and sorted by `seq`."""
    by_seq = {row["seq"]: row for row in read_rows(input_dir, feed)}
    return [by_seq[seq] for seq in sorted(by_seq)]


def sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def day(offset: int) -> date:
    return date(2025, 6, 1) + timedelta(days=offset)


def minute(offset: float) -> datetime:
    return datetime(2026, 1, 1) + timedelta(minutes=offset)


def user(user_id: int, **values) -> dict:
    return {
        "user_id": user_id,
        "name": f"U{user_id}",
        "email": f"u{user_id}@example.com",
        **values,
    }


def home(property_id: int, host_id: int, price: str | int = 80, **values) -> dict:
    row = {
        "property_id": property_id,
        "host_id": host_id,
        "title": f"Home {property_id}",
    }
    return {**row, "price_per_night": Decimal(price), **values}


def stay(
    booking_id: int, property_id: int, guest_id: int, start=0, end=1, **values
) -> dict:
    ids = {"booking_id": booking_id, "property_id": property_id, "guest_id": guest_id}
    return {**ids, "check_in": day(start), "check_out": day(end), **values}


def review(
    review_id: int, booking_id: int | None, rating: int | None, **values
) -> dict:
    return {
        "review_id": review_id,
        "booking_id": booking_id,
        "rating": rating,
        **values,
    }


def request(
    seq: int, guest_id: int | None, property_id: int | None, start=0, end=1, **values
):
    ids = {"seq": seq, "guest_id": guest_id, "property_id": property_id}
    return {
        **ids,
        "sent_at": minute(seq),
        "check_in": day(start),
        "check_out": day(end),
        **values,
    }
