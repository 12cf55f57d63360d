import os
from pathlib import Path

import pytest

from phenoloom.operators import joins
from phenoloom.session import build_session
from phenoloom.sources.tables import create_local_dataframe
from tests.awkward_data import EDGE_CASE_TABLES
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # A large UTC offset and DST expose any dependence on the time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
            # Small memory pages and fast JIT compilation suit many short queries on tiny datasets.
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_local_dataframe(spark, rows, schema)


class _DataFolders(dict):
    """Mapping of dataset names to directories that resolves generated sample paths lazily."""

    def __missing__(self, name):
        return str(
            Path(os.environ["TEST_DATA_DIR"])
            / {"small": "sf0.001", "medium": "sf0.01", "large": "sf0.1"}[name]
        )


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return data directories by name: the edge-case and empty datasets written here, plus the generated samples."""
    return _DataFolders(
        awkward=write_tables(tmp_path_factory.mktemp("awkward"), **EDGE_CASE_TABLES),
        empty=write_tables(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable broadcast joins so that every join uses the code path for large lookup tables."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    # With so few rows, the default sample fraction would detect no hot keys and salting would be skipped.
    monkeypatch.setattr(joins, "_HOT_KEY_SAMPLE", 1.0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
