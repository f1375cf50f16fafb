from __future__ import annotations

import itertools
import os
from contextlib import contextmanager

import pytest

from stayledger.session import build_session
from stayledger.sources.inputs import read_export
from tests.awkward import generate_edge_case_tables
from tests.rows import arrow_table, write_input
from tests.tuning import LARGE_DATA_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with DST to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "3g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def settings(spark):
    """Return a context manager that temporarily overrides Spark session config."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {name: spark.conf.get(name, None) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                spark.conf.unset(name) if value is None else spark.conf.set(name, value)

    return override_conf


@pytest.fixture
def as_if_large(settings):
    with settings(LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def samples_dir():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(samples_dir):
    return os.path.join(samples_dir, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(samples_dir):
    return os.path.join(samples_dir, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_input(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_input(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_input(tmp_path):
    """Return a factory that writes the given tables to a new input directory."""
    counter = itertools.count()
    return lambda **tables: write_input(tmp_path / f"input-{next(counter)}", **tables)


@pytest.fixture
def make_db(spark, make_input):
    return lambda **tables: read_export(spark, make_input(**tables))


@pytest.fixture
def make_feed(spark):
    return lambda name, rows: spark.createDataFrame(arrow_table(name, rows))


@pytest.fixture
def database_dir(tmp_path):
    return str(tmp_path / "database")
