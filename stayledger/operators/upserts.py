"""Upserts on a unique column: matched rows are updated and unmatched rows are inserted."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.database import Database
from stayledger.operators.ids import assign_ids
from stayledger.operators.inserts import append_rows
from stayledger.operators.results import REASON, WriteResult
from stayledger.operators.updates import overwrite_from
from stayledger.operators.validation import (
    check_keys,
    inserted_values,
    stored_values,
    value_reason,
)
from stayledger.schema import SEQ, TableSpec
from stayledger.sources.scratch import scratch_table


def upsert_rows(
    db: Database,
    spec: TableSpec,
    df: DataFrame,
    on: str,
    update_cols: Sequence[str],
    now: datetime | None = None,
) -> WriteResult:
    """Upsert ``df`` into a table as if its rows were applied one at a time in ``seq`` order.

    The first valid message for a new value of the merge key ``on`` inserts the row and determines
    its id. Later messages overwrite ``update_cols``, even with null, so the last write wins.
    """
    table = db[spec]
    spec = table.spec
    if not spec.field(on).unique or spec.key in (on, *df.columns):
        raise ValueError(
            f"{spec.name} can only be merged on a unique column other than its id"
        )
    values = inserted_values(df, spec, now)
    stored = stored_values(df, spec, values)
    other_values = {name: value for name, value in stored.items() if name != on}
    validated = df.withColumn(REASON, value_reason(df, spec, values))
    validated = scratch_table(check_keys(db, spec, validated, other_values, order=None))

    is_valid = F.col(REASON).isNull()
    accepted = validated.where(is_valid).withColumns(stored).select(SEQ, *stored)
    # A null merge key never matches, so each such message inserts a separate row.
    null_key_seq = F.when(F.col(on).isNull(), F.col(SEQ)).alias("_apart")
    deduped = accepted.groupBy(on, null_key_seq).agg(
        F.min_by(F.struct(SEQ, *other_values), SEQ).alias("_first"),
        F.max_by(F.struct(*update_cols), SEQ).alias("_last"),
    )
    updated = table.rows.join(deduped.select(on, "_last"), on, "left")
    new_rows = deduped.join(table.rows, on, "left_anti").select(on, "_first.*", "_last")
    inserted, last_id = assign_ids(
        overwrite_from(new_rows, "_last"), spec.key, table.last_id, SEQ
    )

    db = db.with_tables(table.with_rows(overwrite_from(updated, "_last")))
    return WriteResult(
        append_rows(db, spec, inserted, last_id), accepted, validated.where(~is_valid)
    )
