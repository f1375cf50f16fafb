"""Deletes with ON DELETE RESTRICT semantics. Only truncation cascades automatically."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger import reasons
from stayledger.database import Database, Table, broadcast_or_merge
from stayledger.functions.logic import any_of, is_true
from stayledger.operators.joins import flag_existing, lookup, union_all
from stayledger.operators.results import REASON, Mode, WriteResult, raise_if_strict
from stayledger.schema import SEQ, TABLES, TableSpec, get_child_tables
from stayledger.sources.scratch import scratch_table


def flag_referenced(
    db: Database, spec: TableSpec, rows: DataFrame, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, indicating whether each row is referenced by any stored row."""
    if not get_child_tables(spec):
        return rows.withColumn(flag_column, F.lit(False))
    referenced_ids = union_all(
        db[child].rows.select(F.col(field.name).alias("id"))
        for child, field in get_child_tables(spec)
    )
    return flag_existing(
        rows, F.col(spec.key), referenced_ids.distinct(), "id", flag_column
    )


def delete_where(
    db: Database, spec: TableSpec, condition: Column, mode: Mode = Mode.STRICT
) -> WriteResult:
    """Delete rows where ``condition`` is true, unless another row references them."""
    table = db[spec]
    matched = flag_referenced(db, spec, table.rows.where(condition), "_referenced")
    if get_child_tables(spec):
        matched = scratch_table(matched)
    deleted = matched.where(~F.col("_referenced")).drop("_referenced")
    referenced = matched.where("_referenced").drop("_referenced")
    rejected = referenced.withColumn(REASON, F.lit(reasons.STILL_REFERENCED))
    raise_if_strict(mode, spec.name, rejected, spec.key)

    remaining = table.rows.where(~is_true(condition)).unionByName(referenced)
    return WriteResult(db.with_tables(table.with_rows(remaining)), deleted, rejected)


def delete_requested(db: Database, requests: DataFrame) -> WriteResult:
    """Apply delete requests as if run serially in ``seq`` order, children first within a request.

    ``requests`` has ``seq`` and the id columns of any of the tables; each non-null id is one
    delete. Accepted and rejected deletes are listed by ``seq``, ``table_name`` and ``row_id``.

    A delete depends only on when the row's children were deleted, so tables are processed in
    reverse dependency order, each in one pass. Tables with no deleted rows are left unchanged.
    """
    specs = [spec for spec in reversed(TABLES) if spec.key in requests.columns]
    deleted_by_table = {}
    accepted = []
    rejected = []
    updated_tables = []
    for spec in specs:
        attempts = scratch_table(
            _evaluate_deletes(db, spec, requests, deleted_by_table)
        )
        fk_columns = [field.name for field in spec.foreign_keys]
        eligible_by_row = attempts.where("possible").groupBy("row_id", *fk_columns)
        deleted_by_table[spec.name] = eligible_by_row.agg(
            F.min(SEQ).alias("deleted_at")
        )
        deleted = deleted_by_table[spec.name].select("row_id", "deleted_at")

        table_name = F.lit(spec.name).alias("table_name")
        not_found = ~F.col("stored") | (F.col("deleted_at") < F.col(SEQ))
        reason = F.when(not_found, reasons.NOT_FOUND).otherwise(
            reasons.STILL_REFERENCED
        )
        failed = lookup(attempts, deleted, "row_id").where(
            ~F.col(SEQ).eqNullSafe(F.col("deleted_at"))
        )
        accepted.append(
            deleted.select(F.col("deleted_at").alias(SEQ), table_name, "row_id")
        )
        rejected.append(failed.select(SEQ, table_name, "row_id", reason.alias(REASON)))
        if not attempts.where("possible").isEmpty():
            updated_tables.append(_delete_ids(db[spec], deleted))
    return WriteResult(
        db.with_tables(*updated_tables), union_all(accepted), union_all(rejected)
    )


def cascade_plan(db: Database, requests: DataFrame) -> DataFrame:
    """Return every stored row that cascading the requested deletes would remove (a dry run)."""
    plans_by_table = {}
    request_counts = requests.agg(
        *(F.count(spec.key).alias(spec.key) for spec in TABLES)
    ).first()
    for spec in TABLES:
        ids = broadcast_or_merge(
            requests.select(spec.key).distinct(), request_counts[spec.key]
        )
        rows = flag_existing(db[spec].rows, F.col(spec.key), ids, spec.key, "requested")
        flag_columns = ["requested"]
        for field in spec.foreign_keys:
            flag_columns.append(f"_loses_{field.name}")
            parent_plan = plans_by_table[field.refers_to]
            parent_plan = broadcast_or_merge(parent_plan, parent_plan.count())
            rows = flag_existing(
                rows, F.col(field.name), parent_plan, "row_id", flag_columns[-1]
            )
        plan = rows.where(any_of(map(F.col, flag_columns))).select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.key).alias("row_id"),
            "requested",
        )
        plans_by_table[spec.name] = scratch_table(plan)
    return union_all(plans_by_table.values())


def delete_planned(db: Database, plan: DataFrame) -> Database:
    """Delete the rows in a :func:`cascade_plan`. Tables with no deleted rows are left unchanged."""
    delete_counts = dict(plan.groupBy("table_name").count().collect())
    # Tables are written concurrently, so all of their broadcast ids would be in memory at once.
    total_deletes = sum(delete_counts.values())

    def apply_deletes(spec: TableSpec) -> Table:
        ids = plan.where(F.col("table_name") == spec.name)
        return _delete_ids(db[spec], broadcast_or_merge(ids, total_deletes))

    return db.with_tables(
        *(apply_deletes(spec) for spec in TABLES if spec.name in delete_counts)
    )


def with_descendants(*specs: TableSpec) -> list[TableSpec]:
    """Return the given tables and all tables that transitively reference them, parents first."""
    names = {spec.name for spec in specs}
    for spec in TABLES:
        if any(key.refers_to in names for key in spec.foreign_keys):
            names.add(spec.name)
    return [spec for spec in TABLES if spec.name in names]


def truncate_cascade(db: Database, *specs: TableSpec) -> Database:
    """Truncate the given tables and their descendants, and reset their id sequences."""
    for spec in with_descendants(*specs):
        db = db.with_tables(db[spec].with_rows(db[spec].rows.limit(0)).with_last_id(0))
    return db


def _delete_ids(table: Table, ids: DataFrame) -> Table:
    delete_keys = ids.select(F.col("row_id").alias(table.spec.key))
    return table.with_rows(table.rows.join(delete_keys, table.spec.key, "left_anti"))


def _evaluate_deletes(
    db: Database,
    spec: TableSpec,
    requests: DataFrame,
    deleted_by_table: Mapping[str, DataFrame],
) -> DataFrame:
    """Flag a table's deletes as ``stored`` (row exists) and ``possible`` (allowed at ``seq``)."""
    deletes = requests.select(SEQ, F.col(spec.key).alias("row_id")).where(
        "row_id IS NOT NULL"
    )
    ids = deletes.select("row_id")
    fk_columns = [field.name for field in spec.foreign_keys]
    existing = db.rows_for(spec, spec.key, ids).select(spec.key, *fk_columns)
    attempts = deletes.join(existing, F.col("row_id") == F.col(spec.key), "left")
    attempts = attempts.withColumn("stored", F.col(spec.key).isNotNull()).drop(spec.key)
    if not get_child_tables(spec):
        return attempts.withColumn("possible", F.col("stored"))

    blocked = (F.col("children_left") > 0) | (
        F.col("last_child_deleted_at") > F.col(SEQ)
    )
    attempts = lookup(
        attempts, _count_remaining_children(db, spec, ids, deleted_by_table), "row_id"
    )
    attempts = attempts.withColumn("possible", F.col("stored") & ~is_true(blocked))
    return attempts.drop("children_left", "last_child_deleted_at")


def _count_remaining_children(
    db: Database,
    spec: TableSpec,
    ids: DataFrame,
    deleted_by_table: Mapping[str, DataFrame],
) -> DataFrame:
    """Count children as +1 per stored and -1 per deleted row, avoiding a join on the child id."""
    deltas = []
    for child, field in get_child_tables(spec):
        parent_id = F.col(field.name).alias("row_id")
        null_deleted_at = F.lit(None).cast("long").alias("deleted_at")
        children = db.rows_for(child, field.name, ids)
        deltas.append(
            children.select(parent_id, F.lit(1).alias("change"), null_deleted_at)
        )
        if child.name in deleted_by_table:
            deltas.append(
                deleted_by_table[child.name].select(
                    parent_id, F.lit(-1).alias("change"), "deleted_at"
                )
            )
    return (
        union_all(deltas)
        .groupBy("row_id")
        .agg(
            F.sum("change").alias("children_left"),
            F.max("deleted_at").alias("last_child_deleted_at"),
        )
    )
