import os
import tempfile

import duckdb
import pytest

from martcraft.session import build_session

RAW_TABLES = (
    "shoppers", "merchants", "product_catalog", "purchases", "order_lines",
    "order_payments", "order_reviews", "category_lookup",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="martcraft-tests-")
    session = build_session(
        app_name="martcraft-tests",
        master="local[4]",
        shuffle_partitions=8,
        extra_conf={
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="martcraft-scratch-")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck_cache():
    cache: dict[str, duckdb.DuckDBPyConnection] = {}

    def get(folder: str) -> duckdb.DuckDBPyConnection:
        if folder not in cache:
            cache[folder] = duck_for(folder)
        return cache[folder]

    return get
