"""Shared fixtures: one local Spark session, the test tables and a DuckDB connection over them."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from table_rows import data_dir

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
TABLES = ["api_responses", "raw_product_lines", "processed_products", "warehouse_products", "part"]


@pytest.fixture(scope="session")
def spark():
    # Python workers import the library from the repository; DuckDB's
    # timestamps and Spark's are both read in UTC.
    os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")
    if ROOT not in sys.path:
        sys.path.insert(0, ROOT)
    from pyspark.sql import SparkSession

    shared = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[4]").appName("batchflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", shared)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(sf_dir):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con
