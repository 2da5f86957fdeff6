"""Shared fixtures for the Spark session and sample tables."""

import os
from pathlib import Path

import duckdb
import pytest

from affinery import build_session
from affinery.operators.joins import BROADCAST_LIMIT_KEY
from affinery.session import LOCAL_DISK_CONFIG
from affinery.sources.checkpoints import ensure_checkpoint_folder


@pytest.fixture(scope="session")
def spark():
    config = {
        **LOCAL_DISK_CONFIG,
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with daylight saving exposes code that treats stored timestamps as local time.
        "spark.sql.session.timeZone": "America/New_York",
        # Lets streaming queries, which clone the session, reuse generated code.
        "spark.sql.artifact.isolation.enabled": "false",
    }
    # Allow one retry per task, since a cluster would also retry failed tasks.
    session = build_session("local[*,2]", config)
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_folder(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def duck(data_dir):
    """Yield a DuckDB connection with a view for each sample table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        yield connection


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcast joins for lookup tables."""
    spark.conf.set(BROADCAST_LIMIT_KEY, "-1")
    yield
    spark.conf.unset(BROADCAST_LIMIT_KEY)


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request):
    """Run a test once per lookup join strategy."""
    if request.param == "salted":
        request.getfixturevalue("no_broadcast")
