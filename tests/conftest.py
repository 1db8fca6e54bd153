import os

import pytest

from ledgerlake.session import build_session
from tests.oracle import duckdb_for


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("spark")
    session = build_session(
        master="local[4]",
        app_name="ledgerlake-tests",
        shuffle_partitions=8,
        extra={
            "spark.sql.warehouse.dir": str(root / "warehouse"),
            "spark.checkpoint.dir": str(root / "checkpoints"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def duck():
    cache = {}

    def get(source_dir):
        if source_dir not in cache:
            cache[source_dir] = duckdb_for(source_dir)
        return cache[source_dir]

    return get
