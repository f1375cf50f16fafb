"""Validated updates: conditional updates, change feeds and schema changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from stayledger import reasons
from stayledger.database import Database
from stayledger.functions.logic import is_true
from stayledger.operators.deletes import flag_referenced
from stayledger.operators.joins import flag_existing, union_all
from stayledger.operators.results import REASON, Mode, WriteResult, raise_if_strict
from stayledger.operators.validation import (
    Values,
    check_keys,
    stored_values,
    value_reason,
)
from stayledger.schema import SEQ, Field, TableSpec, get_child_tables
from stayledger.sources.scratch import scratch_table

UPDATED = "updated"
UNMATCHED = "unmatched"


def add_column(
    db: Database, spec: TableSpec, name: str, dtype: DataType, default: object = None
) -> Database:
    """Add a column if missing. The constant default applies to existing rows and future inserts."""
    table = db[spec]
    if name in table.spec.columns:
        return db
    df = table.rows.withColumn(name, F.lit(default).cast(dtype))
    new_spec = table.spec.with_field(Field(name, dtype, default=default))
    return db.with_tables(table.with_rows(df, new_spec))


def preview_update(
    db: Database, spec: TableSpec, condition: Column, values: Values
) -> DataFrame:
    """Dry-run :func:`update_where`, returning every row with ``old_<column>`` and ``outcome``.

    The outcome is ``unmatched``, ``updated`` or a rejection reason; rejected rows are unchanged.
    Unless a key column is assigned, this is a single pass with no shuffle.
    """
    spec, df = db[spec].spec, db[spec].rows
    is_match = is_true(condition)
    values = {name: F.when(is_match, expr) for name, expr in values.items()}
    stored = stored_values(df, spec, values)
    validated = df.withColumn(REASON, F.when(is_match, value_reason(df, spec, values)))

    # Only revalidate keys whose values change.
    changed = {
        name: F.when(~expr.eqNullSafe(F.col(name)), expr)
        for name, expr in stored.items()
    }
    orphans_children = None
    if spec.key in values:
        validated = flag_referenced(db, spec, validated, "_referenced")
        orphans_children = F.col("_referenced") & changed[spec.key].isNotNull()
    validated = check_keys(db, spec, validated, changed, spec.key, orphans_children)

    is_accepted = is_match & F.col(REASON).isNull()
    outcome = (
        F.when(is_accepted, UPDATED).when(is_match, F.col(REASON)).otherwise(UNMATCHED)
    )
    return validated.select(
        *[
            (
                F.when(is_accepted, stored[name]).otherwise(F.col(name)).alias(name)
                if name in stored
                else name
            )
            for name in spec.columns
        ],
        *[F.col(name).alias(f"old_{name}") for name in values],
        outcome.alias("outcome"),
    )


def update_where(
    db: Database,
    spec: TableSpec,
    condition: Column,
    values: Values,
    mode: Mode = Mode.STRICT,
) -> WriteResult:
    """Update the rows that match ``condition``, validating the new values.

    All expressions are evaluated against the original row. A unique value cannot be reused if any
    row had it before the update, and a primary key cannot change while another row references it.
    """
    table, outcome = db[spec], F.col("outcome")
    preview = preview_update(db, spec, condition, values)
    accepted = preview.where(outcome == UPDATED).select(table.spec.columns)
    rejected = preview.where(~outcome.isin(UPDATED, UNMATCHED))
    rejected = rejected.select(*table.spec.columns, outcome.alias(REASON))
    raise_if_strict(mode, spec.name, rejected, spec.key)

    updated_table = table.with_rows(preview)
    if spec.key in values:
        max_id_df = accepted.agg(F.greatest(F.max(spec.key), F.lit(table.last_id)))
        updated_table = updated_table.with_last_id(max_id_df.first()[0])
    return WriteResult(db.with_tables(updated_table), accepted, rejected)


def apply_updates(
    db: Database,
    spec: TableSpec,
    updates: DataFrame,
    values: Values,
    applied_updates: DataFrame | None = None,
) -> WriteResult:
    """Apply a feed of update messages, matched by primary key, in ``seq`` order.

    An invalid message is rejected entirely. The latest valid message for a row wins, so the feed is
    deduplicated by key before it is joined to the table. ``applied_updates`` holds the ``seq`` and
    id of previously accepted messages. A late-arriving message is accepted but does not overwrite
    a newer update.
    """
    table = db[spec]
    if unique_cols := [name for name in values if table.spec.field(name).unique]:
        raise ValueError(
            f"a feed cannot update the unique columns {unique_cols}; use update_where"
        )
    stored = stored_values(updates, table.spec, values)
    existing_ids = db.values_for(spec, spec.key, updates.select(spec.key))
    validated = flag_existing(
        updates, F.col(spec.key), existing_ids, spec.key, "_found"
    )
    reason = F.when(~F.col("_found"), reasons.NOT_FOUND).otherwise(
        value_reason(updates, table.spec, values)
    )
    validated = validated.select(*updates.columns, reason.alias(REASON))
    validated = scratch_table(check_keys(db, table.spec, validated, stored, order=None))

    is_valid = F.col(REASON).isNull()
    accepted = (
        validated.where(is_valid).withColumns(stored).select(SEQ, spec.key, *values)
    )
    candidates = accepted.select(SEQ, spec.key, F.struct(*values).alias("_new"))
    if applied_updates is not None:
        # If a previously applied update is the latest, its null `_new` leaves the row unchanged.
        newer_updates = applied_updates.where(
            F.col(SEQ) > accepted.agg(F.min(SEQ)).first()[0]
        )
        candidates = union_all([candidates, newer_updates.select(SEQ, spec.key)])
    latest_updates = candidates.groupBy(spec.key).agg(
        F.max_by("_new", SEQ).alias("_new")
    )
    df = overwrite_from(table.rows.join(latest_updates, spec.key, "left"), "_new")
    return WriteResult(
        db.with_tables(table.with_rows(df)), accepted, validated.where(~is_valid)
    )


def merge_rows(db: Database, spec: TableSpec, id_mapping: DataFrame) -> Database:
    """Delete merged rows and remap their children's foreign keys to the surviving rows.

    ``id_mapping`` has two columns: the id to delete, which must be unique, and the surviving id.
    """
    id_mapping = id_mapping.toDF("_old_id", "_new_id")
    remaining = db[spec].rows.join(
        id_mapping, F.col(spec.key) == F.col("_old_id"), "left_anti"
    )
    db = db.with_tables(db[spec].with_rows(remaining))
    for child, field in get_child_tables(spec):
        joined = db[child].rows.join(
            id_mapping, F.col(field.name) == F.col("_old_id"), "left"
        )
        remapped = joined.withColumn(field.name, F.coalesce("_new_id", field.name))
        db = db.with_tables(db[child].with_rows(remapped))
    return db


def overwrite_from(df: DataFrame, struct_col: str) -> DataFrame:
    """Overwrite columns with the same-named fields of ``struct_col`` where it is not null."""
    values = F.col(struct_col)
    names = df.schema[struct_col].dataType.names
    return df.withColumns(
        {
            name: F.when(values.isNotNull(), values[name]).otherwise(F.col(name))
            for name in names
        }
    ).drop(struct_col)
