from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pulsegrid.session import build_session
from pulsegrid.sources.schemas import TABLES
from pulsegrid.staging import BROADCAST_SETTING
from tests.awkward import EDGE_CASE_ROWS
from tests.comparison import connect


@pytest.fixture(scope="session")
def spark():
    # Use a zone with daylight saving time and a large UTC offset to expose session time zone dependencies.
    settings = {
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseSerialGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_test_data_dir(scale_factor: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(get_test_data_dir("sf0.001"))


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    """Return a temporary directory containing the sf0.01 tables with edge-case rows appended."""
    output_dir = tmp_path_factory.mktemp("tables")
    for name in TABLES:
        base_table = pq.read_table(get_test_data_dir("sf0.01") / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            EDGE_CASE_ROWS.get(name, []), base_table.schema
        )
        pq.write_table(
            pa.concat_tables([base_table, edge_cases]),
            output_dir / f"{name}.parquet",
            write_statistics=False,
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def sql(data_dir):
    """Yield a function that runs DuckDB SQL on the test tables and returns a pandas DataFrame."""
    with connect(data_dir) as connection:
        yield lambda statement: connection.sql(statement).df()


@pytest.fixture
def nothing_broadcast(spark):
    """Disable broadcast joins to exercise the code path used when both sides are large."""
    config_keys = (BROADCAST_SETTING, "spark.sql.autoBroadcastJoinThreshold")
    for key in config_keys:
        spark.conf.set(key, "-1")
    yield
    for key in config_keys:
        spark.conf.unset(key)
