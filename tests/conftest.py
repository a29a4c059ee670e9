"""Shared fixtures: one local Spark session and DuckDB comparisons.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="eventide-tests-")
    builder = (SparkSession.builder.master("local[8]")
               .appName("eventide-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "8g")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    from eventide.runtime import ship_package
    ship_package(session)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duckdb_rows(sql: str, data_dir: str, tables: list[str] | None = None) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    names = tables or [f[:-len(".parquet")] for f in os.listdir(data_dir) if f.endswith(".parquet")]
    for t in names:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def as_multiset(rows) -> list[tuple]:
    normed = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(normed, key=lambda r: repr(r))


def assert_same_rows(df, sql: str, data_dir: str, drop: tuple[str, ...] = ()) -> None:
    """The Spark result and the SQL statement give the same multiset of rows
    over the same columns."""
    cols, expected = duckdb_rows(sql, data_dir)
    keep = [c for c in df.columns if c not in drop]
    assert [c for c in cols if c not in drop] == keep, (cols, df.columns)
    idx = [cols.index(c) for c in keep]
    got = as_multiset(df.select(*keep).collect())
    exp = as_multiset([tuple(r[i] for i in idx) for r in expected])
    assert len(got) == len(exp), (len(got), len(exp))
    if got != exp:
        diff_g = [r for r in got if r not in set(exp)][:5]
        diff_e = [r for r in exp if r not in set(got)][:5]
        raise AssertionError(f"rows differ; only in Spark: {diff_g}; only in SQL: {diff_e}")
