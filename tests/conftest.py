import os
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from quadrangle.session import build_session
from tests.messy import generate_messy_extracts
from tests.support import MULTI_PARTITION_SETTINGS, write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir}/derby.log",
            "spark.checkpoint.dir": f"{tmp_dir}/shared",
            "spark.sql.warehouse.dir": f"{tmp_dir}/warehouse",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.maxMetadataStringLength": "1000",
            # Checksum files would double the number of small files that the tests write.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            # With artifact isolation, every stream gets its own class loader and recompiles the same code.
            "spark.sql.artifact.isolation.enabled": "false",
            # Use a time zone with daylight saving in the study period to expose time-zone-dependent results.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the sample extracts for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Write the messy extracts to a temporary directory and return its path."""
    return write_extracts(tmp_path_factory.mktemp("messy"), **generate_messy_extracts())


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def spread_out(configure):
    """Apply the multi-partition settings so that small inputs are processed like large ones."""
    configure(MULTI_PARTITION_SETTINGS)


@pytest.fixture
def broadcast_joins(monkeypatch):
    """Return a function that lists the broadcast joins in the physical plans of a result and all intermediate writes."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def capture_write(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    def find_broadcast_joins(result):
        plans = (
            df._jdf.queryExecution().executedPlan().toString()
            for df in (*written_dfs, result)
        )
        return re.findall(r"Broadcast\w+Join.*", "\n".join(plans))

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_write)
    return find_broadcast_joins
