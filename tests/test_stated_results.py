"""Check that every job with a reference SQL query matches that query's result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stayledger.jobs import JOBS
from tests.comparison import assert_same_table, run_sql, get_reference_sql
from tests.tuning import LARGE_DATA_SETTINGS

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if get_reference_sql(name)]

# Jobs that return rows even for empty input, or that read back intermediate results.
EMPTY_INPUT_JOBS = [
    "create_database",
    "truncate_cascade",
    "dump_and_restore_csv",
    "full_database_run",
    "run_change_script",
    "feed_health",
    "total_revenue",
    "latest_booking",
    "revenue_by_city_and_month",
    "duplicate_accounts",
    "stream_booking_count",
    "stream_rating_gate",
    "stream_demand_surges",
    "stream_price_change_response",
    "stream_feed_silences",
    "write_sql_dump",
    "erase_personal_data",
]
CASES = [
    *[
        (tables, name)
        for tables in ("medium_dir", "awkward_dir")
        for name in JOBS_WITH_REFERENCE_SQL
    ],
    *[("empty_dir", name) for name in EMPTY_INPUT_JOBS],
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently in separate Spark sessions and yield their futures."""

    def run_job(name, input_dir, settings):
        session = spark.newSession()
        for setting in settings.items():
            session.conf.set(*setting)
        return JOBS[name](session, input_dir).toArrow()

    selected_tests = {item.name for item in request.session.items}
    pool = ThreadPoolExecutor(4)
    yield {
        (tables, name): pool.submit(
            run_job,
            name,
            request.getfixturevalue(tables),
            LARGE_DATA_SETTINGS if "awkward" in tables else {},
        )
        for tables, name in CASES
        if f"test_result[{tables}-{name}]" in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables, name", CASES)
def test_result(request, results, tables, name):
    expected = run_sql(get_reference_sql(name), request.getfixturevalue(tables))
    assert_same_table(results[tables, name].result(), expected)


def test_cities_are_sorted_by_property_count_descending(spark, medium_dir):
    cities = JOBS["cities_by_property_count"](spark, medium_dir).collect()
    counts = [city.property_count for city in cities]
    assert counts == sorted(counts, reverse=True)
