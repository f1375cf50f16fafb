"""Declarative update, delete and truncate statements with SQL conditions and values."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger import reasons
from stayledger.database import Database
from stayledger.operators.deletes import (
    delete_where,
    truncate_cascade,
    with_descendants,
)
from stayledger.operators.results import REASON, Mode
from stayledger.operators.updates import update_where
from stayledger.operators.validation import stored_values
from stayledger.schema import SQL_NAMES
from stayledger.sources.scratch import scratch_table

UPDATE = "update"
DELETE = "delete"
TRUNCATE = "truncate"
APPLIED = "applied"
# SQLSTATE class for data exceptions, such as division by zero or a failed cast.
_DATA_EXCEPTION = "22"
_TABLE_NAMES = {
    alias: name for name, sql_name in SQL_NAMES.items() for alias in (name, sql_name)
}


@dataclass(frozen=True)
class Statement:
    """An atomic change to a table.

    ``condition`` and the column ``values`` are deterministic SQL expressions evaluated against the
    original row. Subqueries may reference any of the four tables by name. Use the condition
    ``true`` to match every row; a null condition matches nothing. As in SQL, identifiers are
    case-insensitive. The properties table is also available under the alias ``properties``.
    """

    action: str
    table: str
    condition: str | None = None
    values: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.action not in (UPDATE, DELETE, TRUNCATE):
            raise ValueError(f"unknown action {self.action!r}")
        if bool(self.values) != (self.action == UPDATE):
            raise ValueError(f"an update, and nothing else, must give values: {self}")
        if bool(self.condition) == (self.action == TRUNCATE):
            raise ValueError(
                f"every statement but a truncation must give a condition: {self}"
            )
        if not all(isinstance(value, str) for value in self.values.values()):
            raise ValueError(
                f"write each value as a SQL expression in a string: {self}"
            )
        if len({name.lower() for name in self.values}) < len(self.values):
            raise ValueError(f"a column is given two values: {self}")

    @property
    def target(self) -> str | None:
        """The canonical name of ``table``, or ``None`` if the table is unknown."""
        return _TABLE_NAMES.get(self.table.lower())


@dataclass(frozen=True)
class StatementResult:
    """The database after a statement and the number of matched rows per table.

    A rejected statement leaves ``db`` unchanged. ``offending`` holds the rows that caused the
    rejection.
    """

    db: Database
    outcome: str
    matched: Mapping[str, int]
    offending: DataFrame | None = None


def read_statements(json_text: str) -> list[Statement]:
    """Parse a JSON array of objects, each with the fields of :class:`Statement`."""
    return [Statement(**fields) for fields in json.loads(json_text)]


def resolve_columns(db: Database, statement: Statement) -> Statement:
    """Return the statement with its assigned column names normalized to the schema's casing."""
    columns = db.tables[statement.target].spec.columns if statement.target else []
    schema_names = {name.lower(): name for name in columns}
    values = {
        schema_names.get(name.lower(), name): sql
        for name, sql in statement.values.items()
    }
    return replace(statement, values=values)


def static_rejection_reason(db: Database, statement: Statement) -> str | None:
    """Return the rejection reason for an unresolved name or type mismatch, without reading rows.

    Any other invalid SQL raises an exception.
    """
    if not statement.target:
        return reasons.UNKNOWN_TABLE
    statement, spec = resolve_columns(db, statement), db.tables[statement.target].spec
    if not set(statement.values) <= set(spec.columns):
        return reasons.UNKNOWN_COLUMN
    try:
        if statement.action != TRUNCATE:
            matched = _flag_matched_rows(db, statement).where("_matched")
            matched.select(
                *stored_values(matched, spec, _new_values(statement)).values()
            )
    except AnalysisException as error:
        error_class = error.getCondition() or ""
        if error_class == "TABLE_OR_VIEW_NOT_FOUND":
            return reasons.UNKNOWN_TABLE
        if error_class.startswith(("UNRESOLVED_COLUMN", "UNRESOLVED_USING_COLUMN")):
            return reasons.UNKNOWN_COLUMN
        if error_class.startswith("DATATYPE_MISMATCH"):
            return reasons.INVALID_VALUE
        raise
    return None


def execute(db: Database, statement: Statement) -> StatementResult:
    """Apply a statement atomically, or reject it with the most common row-level rejection reason.

    If a condition or value fails to evaluate for any row, the outcome is ``invalid_value``. Spark
    does not identify the failing row, so no counts or rows are returned. Other errors propagate.
    """
    statement = resolve_columns(db, statement)
    if reason := static_rejection_reason(db, statement):
        return StatementResult(db, reason, {})
    table = db.tables[statement.target]
    spec = table.spec
    if statement.action == TRUNCATE:
        row_counts = {
            target.name: db[target].rows.count() for target in with_descendants(spec)
        }
        return StatementResult(truncate_cascade(db, spec), APPLIED, row_counts)

    flagged = _flag_matched_rows(db, statement)
    is_match = F.col("_matched")
    try:
        match_counts = {
            spec.name: _evaluate_and_count(flagged.where(is_match), statement)
        }
    except PySparkException as error:
        if not (error.getSqlState() or "").startswith(_DATA_EXCEPTION):
            raise
        return StatementResult(db, reasons.INVALID_VALUE, {})
    if not match_counts[spec.name]:
        return StatementResult(db, APPLIED, match_counts)

    flagged_db = db.with_tables(replace(table, fetch_rows=lambda: flagged))
    if statement.action == UPDATE:
        result = update_where(
            flagged_db, spec, is_match, _new_values(statement), Mode.QUARANTINE
        )
    else:
        result = delete_where(flagged_db, spec, is_match, Mode.QUARANTINE)
    rejected = scratch_table(result.rejected.select(*spec.columns, REASON))
    top_reason = (
        rejected.groupBy(REASON).count().orderBy(F.desc("count"), REASON).first()
    )
    if top_reason is None:
        return StatementResult(result.db, APPLIED, match_counts)
    return StatementResult(db, top_reason[REASON], match_counts, rejected)


def _new_values(statement: Statement) -> dict[str, Column]:
    return {name: F.col(f"_new_{name}") for name in statement.values}


def _evaluate_and_count(matched: DataFrame, statement: Statement) -> int:
    """Count the rows, hashing their new values to surface evaluation errors before the write."""
    values_hash = F.xxhash64("_matched", *_new_values(statement).values())
    return matched.agg(F.count("*"), F.max(values_hash)).first()[0]


def _flag_matched_rows(db: Database, statement: Statement) -> DataFrame:
    """Return the table's rows with a ``_matched`` flag and, for matches, each ``_new_<column>``.

    Table names are bound as CTEs, so the session's own views are neither read nor modified.
    """
    condition = f"({statement.condition})"
    columns = [f"{condition} AS _matched"] + [
        f"CASE WHEN {condition} THEN ({value}) END AS `_new_{name}`"
        for name, value in statement.values.items()
    ]
    # Escape braces in the statement so that they are not parsed as format placeholders.
    select_list = ", ".join(columns).replace("{", "{{").replace("}", "}}")
    tables = {name: table.rows for name, table in db.tables.items()}
    aliases = _TABLE_NAMES.items()
    ctes = ", ".join(
        f"{alias} AS (SELECT * FROM {{{name}}})" for alias, name in aliases
    )
    spark = tables[statement.target].sparkSession
    return spark.sql(
        f"WITH {ctes} SELECT *, {select_list} FROM {statement.table}", **tables
    )
