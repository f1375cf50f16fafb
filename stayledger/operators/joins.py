"""Join and union helpers that tolerate key skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(
    df: DataFrame, agg_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to an aggregate grouped by ``on``, using null-safe equality as grouping does.

    Adaptive query execution only splits a skewed key across tasks if both sides of the join come
    directly from a shuffle. A plain equi-join would reuse the aggregate's partitioning and send all
    rows for that key to one task. The null-safe condition changes the join keys, forcing a shuffle.
    """
    aliases = {
        name: f"_summary_{name}" for name in ([on] if isinstance(on, str) else on)
    }
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return df.join(agg_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def flag_existing(
    df: DataFrame, value: Column, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``: whether ``value`` is a primary key in ``lookup_df`` (false for null)."""
    joined = df.join(
        lookup_df.select(F.col(key).alias(flag_col)), value == F.col(flag_col), "left"
    )
    return joined.withColumn(flag_col, F.col(flag_col).isNotNull())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
