"""Consecutive id assignment in arrival order, without moving all rows to a single partition."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.logic import is_true
from stayledger.sources.scratch import truncate_lineage


class IdAssignment(NamedTuple):
    rows: DataFrame
    last_id: int


def assign_ids(
    rows: DataFrame,
    id_column: str,
    last_id: int,
    order_by: str,
    where: Column | None = None,
) -> IdAssignment:
    """Assign consecutive ids from ``last_id + 1`` to rows matching ``where``; others get null.

    ``order_by`` must be a unique column. Rows are range-partitioned in one shuffle, and each task
    numbers its own partition. The partitions are checkpointed before their sizes are read, so ids
    cannot change when an executor is lost, and the result is cheap to reuse.
    """
    needs_id = F.lit(True) if where is None else is_true(where)
    indexed = truncate_lineage(
        rows.withColumn("_wanted", needs_id)
        .repartitionByRange(order_by)
        .sortWithinPartitions(F.desc("_wanted"), order_by)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    # One row per shuffle partition.
    stats = (
        indexed.where("_wanted")
        .groupBy("_slice")
        .agg(F.min("_place"), F.count("*"))
        .collect()
    )

    offsets = [0] * (max((row[0] for row in stats), default=0) + 1)
    for partition_id, first_index, row_count in sorted(stats):
        offsets[partition_id] = last_id + 1 - first_index
        last_id += row_count
    offset = F.get(
        F.expr(f"array({', '.join(f'{value}L' for value in offsets)})"), "_slice"
    )
    numbered = indexed.withColumn(
        id_column, F.when(F.col("_wanted"), F.col("_place") + offset)
    )
    return IdAssignment(numbered.drop("_wanted", "_slice", "_place"), last_id)
