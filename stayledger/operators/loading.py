"""Bulk loading of tables into a database, preserving or reassigning their ids."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger import reasons
from stayledger.database import Database, Table
from stayledger.functions.logic import any_of, first_matching_label
from stayledger.operators.deletes import truncate_cascade
from stayledger.operators.ids import assign_ids
from stayledger.operators.inserts import append_rows
from stayledger.operators.results import REASON, ConstraintViolation
from stayledger.operators.validation import apply_defaults
from stayledger.schema import TABLES, TableSpec


class ReloadResult(NamedTuple):
    """The reloaded database and each table's source rows with their newly assigned ids.

    The new ids are in ``new_<key>`` and ``new_<foreign key>``. The former is null for skipped rows.
    """

    db: Database
    renumbered: dict[str, DataFrame]


def create_table(df: DataFrame, spec: TableSpec) -> Table:
    """Create a table from ``df``, preserving its ids and casting to the declared schema.

    Raises :class:`ConstraintViolation` for a null in a required column or a duplicate primary key.
    Foreign keys are not validated, because tables are exported one at a time and may contain
    dangling references.
    """
    df = df.to(spec.schema)
    is_incomplete = any_of(
        F.col(field.name).isNull() for field in spec.fields if field.required
    )
    reason = first_matching_label(
        {
            reasons.NOT_NULL: F.bool_or(is_incomplete),
            reasons.DUPLICATE_KEY: F.count("*") > 1,
        }
    )
    violation = F.when(F.col(REASON).isNotNull(), F.struct(spec.key, REASON))
    validated_ids = df.groupBy(spec.key).agg(reason.alias(REASON))
    first_violation, last_id = validated_ids.agg(
        F.min(violation), F.max(spec.key)
    ).first()
    if first_violation is not None:
        raise ConstraintViolation(spec.name, first_violation[REASON], first_violation)
    return Table.open(spec, lambda: df, last_id or 0).with_rows(df)


def reload(db: Database, source: Database) -> ReloadResult:
    """Truncate ``db`` and load ``source`` into it, reassigning ids from 1 in the original order.

    Parent tables are loaded first and foreign keys are remapped to the new ids. Orphaned rows,
    whose parent was not loaded, are skipped.
    """
    db = truncate_cascade(db, *TABLES)
    renumbered = {}
    id_mappings = {}
    for spec in TABLES:
        df, is_orphan = source[spec].rows, F.lit(False)
        for field in spec.foreign_keys:
            parent_ids = id_mappings[field.refers_to].toDF(
                "_old_id", f"new_{field.name}"
            )
            df = df.join(
                parent_ids, F.col(field.name) == F.col("_old_id"), "left"
            ).drop("_old_id")
            is_orphan |= (
                F.col(field.name).isNotNull() & F.col(f"new_{field.name}").isNull()
            )

        new_key = f"new_{spec.key}"
        renumbered[spec.name], last_id = assign_ids(
            df, new_key, 0, spec.key, where=~is_orphan
        )
        loaded = renumbered[spec.name].where(F.col(new_key).isNotNull())
        id_mappings[spec.name] = loaded.select(spec.key, new_key)
        id_columns = [spec.key, *[field.name for field in spec.foreign_keys]]
        loaded = loaded.withColumns({name: F.col(f"new_{name}") for name in id_columns})
        loaded = apply_defaults(loaded.select(spec.columns), db[spec].spec)
        db = append_rows(db, spec, loaded, last_id)
    return ReloadResult(db, renumbered)
