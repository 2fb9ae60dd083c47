import re

import pytest
from pyspark.sql import DataFrameWriter


@pytest.fixture
def sample(test_data):
    """Return the directory containing 1,000 sample documents and their related tables."""
    return test_data / "sf0.01"


@pytest.fixture
def assert_native(monkeypatch):
    """Return a function asserting that a result and its intermediate writes use no Python UDFs or cross joins."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def capture_write(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    def check_plans(result):
        plans = [
            df._jdf.queryExecution().executedPlan().toString()
            for df in (*written_dfs, result)
        ]
        assert len(plans) > 1
        assert not re.search(
            "Python|InPandas|InArrow|CartesianProduct|NestedLoopJoin", "".join(plans)
        )

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_write)
    return check_plans
