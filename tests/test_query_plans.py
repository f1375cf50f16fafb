"""Physical plans use shuffles, scans and join strategies that scale to large tables."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from stayledger import database
from stayledger.analytics.guests import also_booked_properties
from stayledger.jobs import JOBS
from stayledger.models.recommendations import recommend_properties
from stayledger.operators import deletes
from stayledger.operators.groups import ROWS_PER_TASK_SETTING
from stayledger.operators.joins import lookup
from stayledger.schema import BOOKINGS, TABLES
from stayledger.sources.database_folder import open_database
from stayledger.sources.scratch import scratch_table

SCALED_DOWN_SKEW_SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.fixture
def plan_of(capsys):
    def get_executed_plan(df, mode="simple"):
        df.collect()
        df.explain(mode)
        return capsys.readouterr().out

    return get_executed_plan


def extract_final_plan(plan):
    return plan.partition("\n+- == Initial Plan ==")[0]


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("confirmed_stays_in_period", 0),
        ("latest_booking", 0),
        ("raise_prices_where", 0),
        ("city_avg_price", 1),
        ("double_bookings", 1),
        ("is_user_active", 2),
        ("guest_booking_count", 2),
        ("vacancy_gaps", 2),
        ("monthly_occupancy", 2),
        ("available_properties", 2),
        ("property_revenue", 3),
        ("booking_reviews", 3),
        ("get_avg_rating", 4),
        ("property_ratings", 5),
        ("restrict_violations", 10),
    ],
)
def test_shuffle_count_with_broadcast_disabled(
    spark, small_dir, as_if_large, plan_of, name, shuffles
):
    assert (
        len(
            re.findall(
                r"- Exchange ",
                extract_final_plan(plan_of(JOBS[name](spark, small_dir))),
            )
        )
        == shuffles
    )


@pytest.mark.parametrize("name", ["guest_booking_history", "double_bookings"])
def test_unskewed_groups_use_single_shuffle(spark, small_dir, plan_of, name):
    assert (
        extract_final_plan(plan_of(JOBS[name](spark, small_dir))).count("Exchange ")
        == 1
    )


def test_scans_prune_unused_columns(spark, small_dir, plan_of):
    plan = plan_of(JOBS["property_ratings"](spark, small_dir), "formatted")
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "property_id:bigint,title:string",
        "booking_id:bigint,rating:int",
        "booking_id:bigint,property_id:bigint",
    }


def test_search_predicates_are_pushed_down(spark, small_dir, plan_of):
    plan = plan_of(JOBS["available_properties"](spark, small_dir), "formatted")
    pushed_filters = " ".join(re.findall(r"PushedFilters: (.*)", plan))
    assert "LessThan(check_in,2025-06-10)" in pushed_filters
    assert "GreaterThanOrEqual(max_guests,2)" in pushed_filters


@pytest.mark.parametrize(
    "name, keys",
    [
        ("top_properties_per_city", {"city"}),
        ("also_booked_properties", {"guest_id", "property_id"}),
        ("recommend_properties", {"guest_id"}),
    ],
)
def test_window_group_limit_is_applied_before_shuffle(
    spark, small_dir, as_if_large, plan_of, name, keys
):
    plan = extract_final_plan(plan_of(JOBS[name](spark, small_dir)))
    assert set(re.findall(r"WindowGroupLimit \[(\w+)#.* Partial", plan)) == keys


@pytest.mark.parametrize(
    "name",
    [
        "register_functions",
        "request_conflicts",
        "quote_requests",
        "recommend_properties",
    ],
)
def test_plans_avoid_cartesian_joins_nested_loops_and_python_udfs(
    spark, small_dir, plan_of, name
):
    assert not re.search(
        "Cartesian|NestedLoop|Python", plan_of(JOBS[name](spark, small_dir))
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_uses_skew_join_for_hot_key(spark, settings, as_if_large, plan_of, how):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 50)
    skewed_df = spark.range(60_000, numPartitions=8).select(
        key.alias("key"), F.md5(F.hex("id"))
    )
    stored_df = scratch_table(skewed_df)
    with settings(SCALED_DOWN_SKEW_SETTINGS):
        counts_df = stored_df.groupBy("key").count().where("count > 1000")
        assert "skew=true" in plan_of(lookup(stored_df, counts_df, "key", how))


def test_batch_is_broadcast_only_when_known_to_be_small(
    spark, small_dir, as_if_large, plan_of
):
    def is_broadcast(batch_size):
        db = open_database(spark, small_dir).load(batch_size)
        return "Broadcast" in plan_of(
            db.values_for(BOOKINGS, "booking_id", spark.range(5))
        )

    sizes = [5, None, database.MAX_BROADCAST_BATCH + 1]
    assert list(map(is_broadcast, sizes)) == [True, False, False]


@pytest.mark.parametrize(
    "asked", [[], [None], [7, -1, None, 3_000_007], range(7, 10**8, 10**6)]
)
def test_scan_is_prefiltered_by_batch_ids(spark, plan_of, asked):
    stored_df = scratch_table(spark.range(7, 10**8, 10**5, numPartitions=8))
    ids = spark.range(1).select(F.explode(F.lit(list(asked)).cast("array<long>")))
    for batch_size in (100, database.MAX_BROADCAST_BATCH + 1):
        filtered_df = database.prefilter_by_keys(stored_df, "id", ids, batch_size)
        assert {row.id for row in filtered_df.collect()} >= {
            key for key in asked if key and key > 0
        }
    assert filtered_df.count() < (900 if len(asked) > 4 else 3)
    assert (
        len(asked) < 2
        or "Or(" in plan_of(filtered_df, "formatted").partition("PushedFilters")[2]
    )


def test_large_cascade_delete_does_not_broadcast_ids(spark, monkeypatch, plan_of):
    monkeypatch.setattr(database, "MAX_BROADCAST_BATCH", 5)
    keys = ["user_id", "host_id", "guest_id", "property_id", "booking_id", "review_id"]
    ids = scratch_table(
        spark.range(30).select(*(F.col("id").alias(key) for key in keys))
    )
    non_key_columns = {
        name: F.lit("") for spec in TABLES for name in spec.columns if name not in keys
    }
    db = database.Database.of(
        *(ids.withColumns(non_key_columns).select(spec.columns) for spec in TABLES)
    )
    delete_plan = deletes.cascade_plan(db, ids.where("user_id < 20"))
    updated_db = deletes.delete_planned(db, delete_plan)
    assert "Broadcast" not in plan_of(delete_plan)
    for spec in TABLES:
        assert "Broadcast" not in plan_of(updated_db[spec].rows)
        assert sorted(row[spec.key] for row in updated_db[spec].rows.collect()) == list(
            range(20, 30)
        )


def max_shuffle_partitions(key, plan):
    """Return the largest partition count requested by a repartition on ``key`` alone, or 0."""
    counts = re.findall(
        rf"hashpartitioning\({key}#\w+, (\d+)\), REPARTITION_BY_NUM", plan
    )
    return max(map(int, counts), default=0)


def make_db_with_five_stays_per_guest(spark, n_guests):
    properties = spark.range(20).selectExpr("id AS property_id", "'Town' AS city")
    bookings = spark.range(5 * n_guests).selectExpr(
        "id div 5 AS guest_id",
        "id % 20 AS property_id",
        "DATE '2024-01-01' AS check_in",
    )
    return database.Database.of(None, properties, bookings, None)


@pytest.mark.parametrize("n_guests", [8, 24])
def test_partition_count_scales_with_property_pairs(spark, settings, plan_of, n_guests):
    with settings({ROWS_PER_TASK_SETTING: "25"}):
        result = also_booked_properties(
            make_db_with_five_stays_per_guest(spark, n_guests), 5, 100
        )
        assert max_shuffle_partitions("property_id", plan_of(result)) == n_guests
    assert [row.shared_guests for row in result.collect()] == [n_guests // 4] * 80


def test_partition_count_accounts_for_all_recommendation_candidates(
    spark, settings, plan_of
):
    with settings({ROWS_PER_TASK_SETTING: "21"}):
        result = recommend_properties(
            make_db_with_five_stays_per_guest(spark, 12), date(2025, 1, 1), 3
        )
        # Each guest has five booked properties, plus eight candidates from each of two rankings.
        assert max_shuffle_partitions("guest_id", plan_of(result)) == 12
    assert len(result.collect()) == 36
