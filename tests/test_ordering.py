"""Assigned IDs and running values match a standard window regardless of partitioning."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stayledger.operators import ordering
from stayledger.operators.groups import split_large_groups
from stayledger.operators.ids import assign_ids
from tests.rows import sorted_tuples


@pytest.fixture(params=[1, 3, 17])
def rows(request, spark, settings, as_if_large):
    rng = random.Random(request.param)
    table = pa.table(
        {
            "key": rng.choices(["hot", None, "a", "b", "c"], [40, 20, 3, 1, 1], k=300),
            "at": rng.sample([*range(1, 300), *range(-(2**63), 2**63, 2**57)], 300),
            "value": rng.choices([None, -2, 0, 5, 7], [30, 1, 1, 1, 1], k=300),
        }
    )
    with settings({"spark.sql.shuffle.partitions": str(request.param)}):
        yield spark.createDataFrame(table)


def test_assigns_consecutive_ids_in_sort_order(rows):
    result, last_id = assign_ids(rows, "id", 2**40, "at", where=F.col("key") == "hot")
    sort_keys = [at for key, at in sorted_tuples(rows, "key", "at") if key == "hot"]
    expected_ids = {
        at: 2**40 + position for position, at in enumerate(sort_keys, start=1)
    }
    assert sorted_tuples(result, "at", "id") == [
        (at, expected_ids.get(at)) for (at,) in sorted_tuples(rows, "at")
    ]
    assert last_id == 2**40 + len(sort_keys)


@pytest.mark.parametrize("grouped", [True, False])
def test_running_values_match_window_functions(rows, grouped):
    value = F.col("value")
    keys = ["key"] if grouped else []
    if grouped:
        groups = ordering.OrderedGroups.by(rows, "key", ["at"])
    else:
        groups = ordering.OrderedGroups.whole(rows, ["at"])
    result = groups.with_running(
        place=ordering.position(),
        total=ordering.running_sum(value),
        highest=ordering.running_max(value),
        latest=ordering.last_non_null(value),
        before=ordering.lag(value),
        after=ordering.lead(value),
    ).with_repeat_flag("again", "value")

    window = Window.partitionBy(*keys).orderBy("at")
    functions = [
        F.sum(value),
        F.max(value),
        F.last(value, True),
        F.lag(value),
        F.lead(value),
    ]
    expected_df = rows.select(
        "*",
        *[function.over(window) for function in [F.row_number(), *functions]],
        F.row_number().over(Window.partitionBy(*keys, "value").orderBy("at")) > 1,
    )
    assert sorted_tuples(result.rows) == sorted_tuples(expected_df)


def test_running_values_propagate_across_partitions_emptied_by_filter(rows):
    predicate = F.col("value") == 7
    groups = ordering.OrderedGroups.by(rows, "key", ["at"]).where(predicate)
    result = groups.with_running(
        place=ordering.position(), after=ordering.lead(F.col("at"))
    )
    window = Window.partitionBy("key").orderBy("at")
    expected_df = rows.where(predicate).select(
        "*", F.row_number().over(window), F.lead("at").over(window)
    )
    assert sorted_tuples(result.rows) == sorted_tuples(expected_df)


def test_group_is_large_when_it_exceeds_average_partition_size(spark):
    row_id = F.col("id")
    key = F.when(row_id < 15_000, -1).when(row_id < 60_000, row_id).alias("key")
    regular_df, large_df = split_large_groups(spark.range(90_000).select(key), "key")
    assert (regular_df.count(), sorted_tuples(large_df.groupBy("key").count())) == (
        60_000,
        [(None, 30_000)],
    )
    assert split_large_groups(spark.range(900).select(key), "key")[1] is None
