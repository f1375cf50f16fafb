"""Skew handling: separate the few groups that are too large for one task from the rest."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.operators.joins import lookup
from stayledger.session import get_shuffle_partitions

# A group is large if its row count exceeds both this and the average shuffle partition size.
LARGE_GROUP_MIN_ROWS = 10_000
# Session config key that replaces the rule above with a fixed row threshold.
LARGE_GROUP_SETTING = "spark.stayledger.largeGroupRows"
# Target number of rows for one task to aggregate or sort, and the config key that overrides it.
ROWS_PER_TASK = 1_000_000
ROWS_PER_TASK_SETTING = "spark.stayledger.rowsPerTask"


def repartition_by_workload(rows: DataFrame, work: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into enough partitions to process ``work`` rows downstream.

    Spark sizes tasks by shuffle bytes, a poor estimate when rows compress well or are exploded
    later, and it never creates more tasks than there are shuffle partitions.
    """
    spark = rows.sparkSession
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))
    min_partitions = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return rows.repartition(max(math.ceil(work / rows_per_task), min_partitions), *keys)


def split_large_groups(
    rows: DataFrame, key: str, sized_by: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of regular groups and of large groups (``None`` if there are none).

    Pass ``sized_by`` to count group sizes from a DataFrame that is cheaper to read than ``rows``.
    The number of large keys is capped at the shuffle partition count, which bounds the broadcast.
    Any group beyond that cap is no larger than an average partition, so one task can handle it.
    """
    spark = rows.sparkSession
    sizes = (rows if sized_by is None else sized_by).groupBy(key).count()
    num_partitions = get_shuffle_partitions(spark)
    if fixed_threshold := spark.conf.get(LARGE_GROUP_SETTING, None):
        threshold = F.lit(int(fixed_threshold))
    else:
        avg_partition_size = sizes.agg(F.sum("count")).scalar() / num_partitions
        threshold = F.greatest(avg_partition_size, F.lit(LARGE_GROUP_MIN_ROWS))
    largest = sizes.where(F.col("count") > threshold).orderBy(F.desc("count"))
    keys = largest.limit(num_partitions).select(key).toArrow()
    if keys.num_rows == 0:
        return rows, None
    skewed_keys = F.broadcast(spark.createDataFrame(keys))
    return lookup(rows, skewed_keys, key, "left_anti"), lookup(
        rows, skewed_keys, key, "left_semi"
    )


def apply_per_group(
    rows: DataFrame,
    key: str,
    reduce_groups: Callable[[DataFrame], DataFrame],
    sized_by: DataFrame,
    work: int | None = None,
) -> DataFrame:
    """Run a series of aggregations and top-N steps that each operate within ``key`` groups.

    Regular groups are repartitioned once, so the steps need no further shuffles. Large groups stay
    distributed and rely on each step's partial aggregation. ``work`` estimates the total rows the
    steps process. When it is given, the task count scales with the data instead of the task size.
    """
    regular, large = split_large_groups(rows, key, sized_by)
    colocated = (
        regular.repartition(key)
        if work is None
        else repartition_by_workload(regular, work, key)
    )
    reduced = reduce_groups(colocated)
    return reduced if large is None else reduced.unionByName(reduce_groups(large))


def top_per_group(
    rows: DataFrame, key: str, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their ``position``.

    For a ``limit`` of up to 1,000, Spark applies the group limit in every task before the shuffle,
    so this is safe for groups of any size.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return rows.withColumn("position", row_number).where(F.col("position") <= limit)
