"""Row-level diff of two table snapshots, computed from the snapshots alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.database import Table
from stayledger.functions.logic import first_matching_label

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"


def changed_rows(before: Table, after: Table) -> DataFrame:
    """Return one row per changed id: ``row_id``, ``change``, ``changed_columns``, ``old``, ``new``.

    ``old`` and ``new`` are full-row structs, or null. ``changed_columns`` is a comma-separated list
    of the columns that differ in an updated row, in schema order. Comparisons are exact and
    null-safe. A column present in only one snapshot is treated as null in the other.

    Each snapshot is shuffled once, by primary key. Snapshots of the same files are not scanned.
    """
    types = {
        field.name: field.dtype for field in (*before.spec.fields, *after.spec.fields)
    }
    may_differ = F.lit(not before.rows.sameSemantics(after.rows))

    def to_row_structs(table: Table, alias: str) -> DataFrame:
        columns = [
            (
                F.col(name)
                if name in table.spec.columns
                else F.lit(None).cast(dtype).alias(name)
            )
            for name, dtype in types.items()
        ]
        row_id = F.col(table.spec.key).alias("row_id")
        return table.rows.where(may_differ).select(
            row_id, F.struct(*columns).alias(alias)
        )

    old, new = F.col("old"), F.col("new")
    change = first_matching_label(
        {INSERTED: old.isNull(), DELETED: new.isNull(), UPDATED: F.lit(True)}
    )
    changed_columns = [F.when(~old[name].eqNullSafe(new[name]), name) for name in types]
    return (
        to_row_structs(before, "old")
        .join(to_row_structs(after, "new"), "row_id", "full")
        .where(~old.eqNullSafe(new))
        .select(
            "row_id",
            change.alias("change"),
            F.when(change == UPDATED, F.concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            old,
            new,
        )
    )
