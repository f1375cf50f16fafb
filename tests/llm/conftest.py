import os
import re

import pytest
from pyspark.sql import DataFrameWriter

from stayledger.llm.frames import MAX_BROADCAST_SETTING
from tests.tuning import LARGE_DATA_SETTINGS


@pytest.fixture
def nothing_is_few(settings):
    """Disable broadcasting so small tables use the same shuffle joins as large ones."""
    with settings({**LARGE_DATA_SETTINGS, MAX_BROADCAST_SETTING: "-1"}):
        yield


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def assert_native(monkeypatch):
    """Assert that plans for a result and its intermediate writes use no Python or cross joins."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    def check_plans(result_df):
        for df in [*written_dfs, result_df]:
            plan = df._jdf.queryExecution().sparkPlan().toString()
            assert not re.search(
                "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plan
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return check_plans
