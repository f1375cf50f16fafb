"""Individual constraint checks. Each takes any DataFrame and returns the violating rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger import reasons
from stayledger.functions.conversions import (
    is_too_long,
    is_unconvertible,
    stored_length,
)
from stayledger.functions.logic import any_of, first_matching_label
from stayledger.operators.joins import flag_existing, lookup
from stayledger.schema import Field


def not_null_violations(rows: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return each row once per required column that is null, named in ``column_name``."""
    null_columns = F.array(*[F.when(F.col(name).isNull(), name) for name in required])
    incomplete = rows.where(any_of(F.col(name).isNull() for name in required))
    violations = incomplete.withColumn("column_name", F.explode(null_columns))
    return violations.where(F.col("column_name").isNotNull())


def primary_key_violations(
    rows: DataFrame, column: str, table: DataFrame | None = None, key: str | None = None
) -> DataFrame:
    """Return rows whose ``column`` is null, duplicated or already a ``key`` of ``table``.

    ``problem`` is the first match among ``null_key``, ``already_stored`` and ``repeated``.
    ``uses`` is the number of input rows with that value.
    """
    value = F.col(column)
    counts = (
        rows.where(value.isNotNull()).groupBy(column).agg(F.count("*").alias("uses"))
    )
    if table is None:
        counts = counts.withColumn("_stored", F.lit(False))
    else:
        counts = flag_existing(counts, value, table, key or column, "_stored")
    stored = F.col("_stored")
    duplicate = F.col("uses") > 1
    problem = first_matching_label(
        {"null_key": value.isNull(), "already_stored": stored, "repeated": duplicate}
    )
    labeled = lookup(rows, counts.where(stored | duplicate), column).withColumn(
        "problem", problem
    )
    return labeled.where(F.col("problem").isNotNull()).select(
        *rows.columns, "problem", "uses"
    )


def unique_violations(rows: DataFrame, column: str) -> DataFrame:
    """Return all rows with a duplicate non-null value, with the number of ``occurrences``."""
    non_null = rows.where(F.col(column).isNotNull())
    counts = non_null.groupBy(column).agg(F.count("*").alias("occurrences"))
    return lookup(non_null, counts.where(F.col("occurrences") > 1), column, "inner")


def missing_references(
    rows: DataFrame, column: str, parent: DataFrame, key: str
) -> DataFrame:
    """Return rows whose ``column`` has no matching key in ``parent``, including nulls."""
    parent_keys = parent.select(F.col(key).alias("_parent_key"))
    return rows.join(parent_keys, F.col(column) == F.col("_parent_key"), "left_anti")


def foreign_key_violations(
    rows: DataFrame, column: str, parent: DataFrame, key: str
) -> DataFrame:
    """Like :func:`missing_references`, except that null is allowed."""
    return missing_references(
        rows.where(F.col(column).isNotNull()), column, parent, key
    )


def restrict_violations(
    to_delete: DataFrame, key: str, child: DataFrame, column: str
) -> DataFrame:
    """Return rows whose deletion is blocked by ``child`` references, with their ``child_count``."""
    references = child.select(F.col(column).alias(key)).where(F.col(key).isNotNull())
    counts = references.groupBy(key).agg(F.count("*").alias("child_count"))
    return to_delete.join(counts, key).select(*to_delete.columns, "child_count")


def check_violations(rows: DataFrame, condition: Column) -> DataFrame:
    """Return rows where ``condition`` is false. A null result passes the check."""
    return rows.where(~condition)


def type_bound_violations(
    rows: DataFrame, target_fields: Mapping[str, Field]
) -> DataFrame:
    """Return each row once per column whose value does not fit its target field.

    Adds ``column_name``, ``problem`` and, for text that is too long, ``text_length``.
    """
    checks = []
    for name, field in target_fields.items():
        value = F.col(name)
        too_long = is_too_long(value, field)
        invalid = is_unconvertible(value, rows.schema[name].dataType, field)
        problem = first_matching_label(
            {reasons.INVALID_VALUE: invalid, reasons.TOO_LONG: too_long}
        )
        checks.append(
            F.struct(
                F.lit(name).alias("column_name"),
                problem.alias("problem"),
                F.when(too_long, stored_length(value)).alias("text_length"),
            )
        )
    failing = rows.where(any_of(check["problem"].isNotNull() for check in checks))
    return failing.select("*", F.inline(F.array(*checks))).where(
        F.col("problem").isNotNull()
    )
