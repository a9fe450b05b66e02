import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from navwright.session import build_session

    session = build_session("navwright-tests", master="local[4]", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g", "spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    from support import data_root

    return data_root("sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    from support import data_root

    return data_root("odd")


@pytest.fixture(scope="session")
def duck_small(small_root):
    from support import duckdb_over

    return duckdb_over(small_root)


@pytest.fixture(scope="session")
def duck_odd(odd_root):
    from support import duckdb_over

    return duckdb_over(odd_root)
