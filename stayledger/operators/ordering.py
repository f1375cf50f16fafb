"""Skew-tolerant window functions over ordered groups.

A window sends each group to a single task, which becomes a straggler when one guest or property
has a third of the rows. Skewed groups are therefore range-partitioned into slices of consecutive
rows. The window is evaluated per slice, then adjusted using a one-row aggregate of each other slice
in the group. Non-skewed groups use a plain window with a single shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stayledger.operators.groups import split_large_groups
from stayledger.operators.joins import lookup, union_all
from stayledger.sources.scratch import truncate_lineage

_SLICE = "_slice"
_GLOBAL_GROUP = "_only_group"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed so that it can be evaluated per slice."""

    within: Callable[[WindowSpec], Column]
    """Computes the local result within one slice."""
    summary: Callable[[Column], Column]
    """Aggregates a slice to a single value, given the sort key of its rows."""
    carried: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carry-in value from the group's ordered slice aggregates."""
    merge: Callable[[Column, Column], Column]
    """Combines the local result and the carry-in value into the final result."""


def position() -> SlicedWindowFunction:
    """Return the 1-based row number within the group."""
    return SlicedWindowFunction(
        within=lambda window: F.row_number().over(window).cast("long"),
        summary=lambda _: F.count("*"),
        carried=lambda row_count, window: F.sum(row_count).over(
            _preceding_rows(window)
        ),
        merge=_null_safe_add,
    )


def running_sum(value: Column) -> SlicedWindowFunction:
    """Return the sum of non-null values through the current row, or null if there are none."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(_through_current_row(window)),
        summary=lambda _: F.sum(value),
        carried=lambda slice_sum, window: F.sum(slice_sum).over(
            _preceding_rows(window)
        ),
        merge=_null_safe_add,
    )


def running_max(value: Column) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        within=lambda window: F.max(value).over(_through_current_row(window)),
        summary=lambda _: F.max(value),
        carried=lambda slice_max, window: F.max(slice_max).over(
            _preceding_rows(window)
        ),
        merge=F.greatest,
    )


def last_non_null(value: Column) -> SlicedWindowFunction:
    """Return the last non-null value through the current row (forward fill)."""
    return SlicedWindowFunction(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _through_current_row(window)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        carried=lambda last, window: F.last(last, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        merge=F.coalesce,
    )


def lag(value: Column) -> SlicedWindowFunction:
    """Return the previous row's value, or null for the first row."""
    return _offset_function(value, F.lag, F.max_by)


def lead(value: Column) -> SlicedWindowFunction:
    """Return the next row's value, or null for the last row."""
    return _offset_function(value, F.lead, F.min_by)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``key`` and sorted ascending by ``order``. Tie order is nondeterministic."""

    key: str
    order: tuple[str, ...]
    ordinary: DataFrame | None
    sliced: DataFrame | None

    @classmethod
    def whole(cls, df: DataFrame, order_by: Sequence[str]) -> OrderedGroups:
        """Treat all rows as a single global group."""
        return cls.few(df.withColumn(_GLOBAL_GROUP, F.lit(0)), _GLOBAL_GROUP, order_by)

    @classmethod
    def few(cls, df: DataFrame, key: str, order_by: Sequence[str]) -> OrderedGroups:
        """Group by a ``key`` with low, fixed cardinality, slicing every group."""
        return cls(key, tuple(order_by), None, _range_partition(df, [key, *order_by]))

    @classmethod
    def by(cls, df: DataFrame, key: str, order_by: Sequence[str]) -> OrderedGroups:
        """Group by ``key``. Detecting skewed groups takes an extra scan of ``df``."""
        regular, skewed = split_large_groups(df, key)
        sliced = None if skewed is None else _range_partition(skewed, [key, *order_by])
        return cls(key, tuple(order_by), regular, sliced)

    @property
    def rows(self) -> DataFrame:
        dfs = (self.ordinary, self.sliced)
        return union_all(df.drop(_SLICE, _GLOBAL_GROUP) for df in dfs if df is not None)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows, so that subsequent window functions only see those that match."""

        def apply_filter(df: DataFrame) -> DataFrame:
            return df.where(condition)

        return self._mapped(apply_filter, apply_filter)

    def with_running(self, **window_fns: SlicedWindowFunction) -> OrderedGroups:
        """Add a column for each window function."""

        def transform_regular(df: DataFrame) -> DataFrame:
            window, null_carry = self._window(), F.lit(None)
            return df.withColumns(
                {
                    name: fn.merge(fn.within(window), null_carry)
                    for name, fn in window_fns.items()
                }
            )

        def transform_sliced(df: DataFrame) -> DataFrame:
            window = self._window(_SLICE)
            # Safe to broadcast: slices are contiguous, so there are fewer carry rows than slices
            # plus skewed groups, and neither count exceeds the number of shuffle partitions.
            carry_df = F.broadcast(self._carries(df, window_fns))
            merged_cols = {
                name: fn.merge(fn.within(window), F.col("_carry")[name])
                for name, fn in window_fns.items()
            }
            return (
                lookup(df, carry_df, [self.key, _SLICE])
                .withColumns(merged_cols)
                .drop("_carry")
            )

        return self._mapped(transform_regular, transform_sliced)

    def with_repeat_flag(self, flag_col: str, column: str) -> OrderedGroups:
        """Add ``flag_col``: whether an earlier row in the group has the same ``column`` value."""

        def transform_regular(df: DataFrame) -> DataFrame:
            return df.withColumn(
                flag_col, F.row_number().over(self._window(column)) > 1
            )

        def transform_sliced(df: DataFrame) -> DataFrame:
            first_slices = df.groupBy(self.key, column).agg(
                F.min(_SLICE).alias("_first_slice")
            )
            seen_locally = F.row_number().over(self._window(_SLICE, column)) > 1
            joined = lookup(
                df.withColumn(flag_col, seen_locally), first_slices, [self.key, column]
            )
            seen_earlier = F.col("_first_slice") < F.col(_SLICE)
            return joined.withColumn(flag_col, F.col(flag_col) | seen_earlier).drop(
                "_first_slice"
            )

        return self._mapped(transform_regular, transform_sliced)

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(self.key, *extra_keys).orderBy(*self.order)

    def _carries(
        self, df: DataFrame, window_fns: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        sort_key = F.struct(*self.order)
        slice_aggs = df.groupBy(self.key, _SLICE).agg(
            *[fn.summary(sort_key).alias(name) for name, fn in window_fns.items()]
        )
        window = Window.partitionBy(self.key).orderBy(_SLICE)
        carry_cols = [
            fn.carried(F.col(name), window).alias(name)
            for name, fn in window_fns.items()
        ]
        return slice_aggs.select(
            self.key, _SLICE, F.struct(*carry_cols).alias("_carry")
        )

    def _mapped(
        self,
        transform_regular: Callable[[DataFrame], DataFrame],
        transform_sliced: Callable[[DataFrame], DataFrame],
    ) -> OrderedGroups:
        return replace(
            self,
            ordinary=(
                None if self.ordinary is None else transform_regular(self.ordinary)
            ),
            sliced=None if self.sliced is None else transform_sliced(self.sliced),
        )


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to give every downstream read the same slices.
    return truncate_lineage(
        df.repartitionByRange(*order_by).withColumn(_SLICE, F.spark_partition_id())
    )


def _offset_function(
    value: Column,
    offset_fn: Callable[[Column], Column],
    agg_fn: Callable[[Column, Column], Column],
) -> SlicedWindowFunction:
    # The struct distinguishes an adjacent row with a null value from one in another slice.
    wrapped = F.struct(value.alias("value"))
    return SlicedWindowFunction(
        within=lambda window: offset_fn(wrapped).over(window),
        summary=lambda sort_key: agg_fn(wrapped, sort_key),
        carried=lambda boundary_value, window: offset_fn(boundary_value).over(window),
        merge=lambda own, received: F.coalesce(own, received)["value"],
    )


def _through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _null_safe_add(own: Column, received: Column) -> Column:
    return F.coalesce(own + received, own, received)
