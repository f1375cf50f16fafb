"""Helpers for comparing job output against a reference DuckDB query."""

from __future__ import annotations

import importlib.util
import math
from pathlib import Path

import duckdb
import pyarrow as pa

from stayledger.jobs import JOBS


def get_reference_sql(name: str) -> str | None:
    """Return the job's reference query from its sibling ``*_sql`` module, or None if absent."""
    module_name = f"{JOBS[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


def run_sql(sql: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and float rounding differences."""
    assert [(f.name, str(f.type)) for f in actual.schema] == [
        (f.name, str(f.type)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        for name in float_cols:
            if None not in (actual_row[name], expected_row[name]) and math.isclose(
                actual_row[name], expected_row[name]
            ):
                actual_row[name] = expected_row[name]
        assert actual_row == expected_row, f"{actual_row} != {expected_row}"
