"""Tests that constraint checks accept any DataFrame and follow SQL null semantics."""

import pytest
from pyspark.sql import functions as F

from stayledger.operators import constraints
from stayledger.sources.inputs import create_literal_df
from tests.rows import sorted_tuples


@pytest.fixture
def rows(spark):
    return create_literal_df(
        spark, [{"value": value} for value in (None, None, 1, 7, 7)]
    )


def test_nulls_violate_primary_key_but_not_unique_constraint(rows):
    assert sorted_tuples(constraints.primary_key_violations(rows, "value")) == [
        (1, None, "null_key", None),
        (2, None, "null_key", None),
        (4, 7, "repeated", 2),
        (5, 7, "repeated", 2),
    ]
    assert sorted_tuples(constraints.unique_violations(rows, "value")) == [
        (4, 7, 2),
        (5, 7, 2),
    ]


def test_nulls_are_missing_references_but_not_foreign_key_violations(spark, rows):
    relationship = (rows, "value", spark.range(3), "id")
    assert sorted_tuples(constraints.missing_references(*relationship), "seq") == [
        (1,),
        (2,),
        (4,),
        (5,),
    ]
    assert sorted_tuples(constraints.foreign_key_violations(*relationship), "seq") == [
        (4,),
        (5,),
    ]


def test_nulls_pass_check_constraint_and_do_not_restrict_parent_deletes(rows):
    assert sorted_tuples(constraints.check_violations(rows, F.col("value") > 5)) == [
        (3, 1)
    ]
    deleted_df = rows.select(F.col("value").alias("id")).distinct()
    assert sorted_tuples(
        constraints.restrict_violations(deleted_df, "id", rows, "value")
    ) == [(1, 1), (7, 2)]
