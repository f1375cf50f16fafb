"""Validated inserts. Incoming rows are ordered by ``seq``, a unique sequence number."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger import reasons
from stayledger.database import Database, prefilter_by_keys
from stayledger.operators.claims import find_conflicting_claims
from stayledger.operators.counter import update_booking_count
from stayledger.operators.ids import assign_ids
from stayledger.operators.joins import lookup, union_all
from stayledger.operators.results import REASON, Mode, WriteResult, raise_if_strict
from stayledger.operators.validation import (
    Values,
    classify_rejects,
    inserted_values,
    stored_values,
)
from stayledger.schema import BOOKINGS, SEQ, TableSpec
from stayledger.sources.scratch import truncate_lineage

# Feed columns that hold message metadata rather than row data.
ENVELOPE_COLUMNS = (SEQ, "sent_at", "batch_id", "proposed_id")


def insert_rows(
    db: Database,
    spec: TableSpec,
    rows: DataFrame,
    mode: Mode = Mode.STRICT,
    now: datetime | None = None,
) -> WriteResult:
    """Insert rows that supply a subset of a table's columns, in any convertible type.

    Accepted rows get column defaults and consecutive ids in ``seq`` order; rejected rows consume
    no id. Explicit ids are allowed only in strict mode, and advance the table's last id.
    Strict mode raises on columns that are not in the table or in ``ENVELOPE_COLUMNS``.
    In other modes, unknown columns are not stored but are retained on the rejected rows.
    """
    spec = db[spec].spec
    if spec.key in rows.columns and Mode(mode) is not Mode.STRICT:
        raise ValueError(
            f"rows with their own {spec.key} can only be inserted in strict mode"
        )
    unknown = {name.removesuffix("_given") for name in rows.columns} - {
        *spec.columns,
        *ENVELOPE_COLUMNS,
    }
    if unknown and Mode(mode) is Mode.STRICT:
        raise ValueError(f"{spec.name} has no columns {sorted(unknown)}")
    values = inserted_values(rows, spec, now)
    return store_accepted(
        db, spec, classify_rejects(db, spec, rows, values), values, mode
    )


def insert_statements(
    db: Database,
    spec: TableSpec,
    rows: DataFrame,
    statement: str,
    now: datetime | None = None,
    decided: Sequence[DataFrame] = (),
) -> WriteResult:
    """Atomically insert each group of rows that share a value in the ``statement`` column.

    Statements run in order of their lowest ``seq``. A failed one stores nothing, so its unique
    values remain available to later ones. Its valid rows are rejected as ``rolled_back``. Each
    statement is processed once: if it appears in a ``decided`` table, its rows are rejected as
    ``statement_closed``.
    """
    spec = db[spec].spec
    if spec.key in rows.columns:
        raise ValueError(
            f"rows with their own {spec.key} can only be inserted in strict mode"
        )
    values = inserted_values(rows, spec, now)
    classified = classify_rejects(db, spec, rows, values, order=None)
    if decided:
        processed = union_all(table.select(statement) for table in decided)
        closed = prefilter_by_keys(
            processed, statement, rows.select(statement), db.batch_size
        ).distinct()
        classified = _reject_matching(
            classified, closed, reasons.STATEMENT_CLOSED, overrule=True
        )
    classified = truncate_lineage(classified)
    # Besides its generated id, no table has more than one unique column.
    for name, value in stored_values(rows, spec, values).items():
        if spec.field(name).unique:
            classified = truncate_lineage(
                _reject_unique_conflicts(classified, statement, value)
            )

    failed = classified.where(F.col(REASON).isNotNull()).select(statement).distinct()
    classified = _reject_matching(classified, failed, reasons.ROLLED_BACK)
    return store_accepted(
        db, spec, classified, values, Mode.QUARANTINE, keep=[statement]
    )


def store_accepted(
    db: Database,
    spec: TableSpec,
    classified: DataFrame,
    values: Values,
    mode: Mode,
    keep: Sequence[str] = (),
) -> WriteResult:
    """Assign ids to rows with no rejection ``reason`` and append their ``values`` to the table.

    The accepted rows are returned as stored, with their ``seq`` and the columns in ``keep``.
    """
    table, is_valid = db[spec], F.col(REASON).isNull()
    stored = stored_values(classified, table.spec, values)
    if spec.key in values:
        numbered = truncate_lineage(classified)
        max_id = F.greatest(F.max(stored[spec.key]), F.lit(table.last_id))
        last_id = numbered.where(is_valid).agg(max_id).first()[0]
    else:
        numbered, last_id = assign_ids(
            classified, spec.key, table.last_id, SEQ, where=is_valid
        )

    rejected = numbered.where(~is_valid).select(classified.columns)
    raise_if_strict(mode, spec.name, rejected, SEQ)
    accepted = (
        numbered.where(is_valid)
        .withColumns(stored)
        .select(SEQ, *keep, *table.spec.columns)
    )
    return WriteResult(append_rows(db, spec, accepted, last_id), accepted, rejected)


def append_rows(
    db: Database, spec: TableSpec, rows: DataFrame, last_id: int
) -> Database:
    """Append complete, already validated rows and keep the booking counter in sync."""
    db = db.with_tables(db[spec].with_added(rows).with_last_id(last_id))
    return update_booking_count(db, rows) if spec.name == BOOKINGS.name else db


def _reject_unique_conflicts(
    classified: DataFrame, statement: str, value: Column
) -> DataFrame:
    """Reject unique values duplicated within a statement or held by an earlier successful one."""
    rows = classified.withColumn("claim", value)
    claims = truncate_lineage(
        rows.groupBy(statement, "claim").agg(
            F.min(SEQ).alias("first_seq"),
            F.bool_or(F.col(REASON).isNotNull()).alias("failed"),
            (F.count("claim") > 1).alias("repeated"),
        )
    )
    candidates = (
        claims.groupBy(statement)
        .agg(
            F.min("first_seq").alias("turn"),
            F.bool_or(F.col("failed") | F.col("repeated")).alias("failed"),
        )
        .where(~F.col("failed"))
        .select(statement, "turn")
    )
    non_null_claims = claims.where(F.col("claim").isNotNull()).select(
        statement, "claim"
    )
    conflicts = find_conflicting_claims(
        lookup(non_null_claims, candidates, statement, "inner")
    )
    duplicates = (
        claims.where("repeated")
        .select(statement, "claim")
        .unionByName(conflicts.drop("turn"))
    )
    return _reject_matching(rows, duplicates, reasons.DUPLICATE_KEY).drop("claim")


def _reject_matching(
    classified: DataFrame, keys: DataFrame, reason: str, overrule: bool = False
) -> DataFrame:
    """Set ``reason`` on rows matching ``keys``, keeping any existing reason unless ``overrule``."""
    flagged = lookup(
        classified, keys.withColumn("_reason", F.lit(reason)), keys.columns
    )
    final_reason = (
        F.coalesce("_reason", REASON) if overrule else F.coalesce(REASON, "_reason")
    )
    return flagged.withColumn(REASON, final_reason).drop("_reason")
