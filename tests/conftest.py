import os
import tempfile

import duckdb
import pytest

from refectory.session import build_session

TABLES = [
    "access_log", "people", "tariff_sheet", "readers", "exempt_people", "log_export",
    "group_members", "account_lookup",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", 4, "refectory-tests")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="refectory-tests-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


def duck_for(base: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck_for(sf001)
