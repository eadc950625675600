"""Shared fixtures: one local Spark session and the folders of test tables.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1
table folders; the small "odd" copy (nulls, repeated rows and keys) sits
beside them.
"""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from panelforge.config import SESSION_DEFAULTS


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_dir: str) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_dir: str) -> str:
    path = os.path.join(os.path.dirname(os.path.normpath(data_dir)), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables beside the test data")
    return path


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from pyspark.sql import SparkSession

    builder = (
        SparkSession.builder.master("local[4]")
        .appName("panelforge-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.panelforge.output.dir", str(tmp_path_factory.mktemp("outputs")))
    )
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return str(v.tz_convert(None) if v.tzinfo is not None else v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (bool, str)):
        return v
    try:
        return float(v)
    except (TypeError, ValueError):
        return str(v)


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_value(v) for v in r) for r in df.itertuples(index=False)]

    def key(r):
        return tuple((0, "") if v is None else (1, round(v, 4)) if isinstance(v, float) else (2, str(v)) for v in r)

    return sorted(rows, key=key)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6, abs_tol: float = 1e-9) -> None:
    """Order-free comparison of two tables; doubles compare with a relative tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, b = _rows(actual), _rows(expected)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            if isinstance(va, float) and isinstance(vb, float):
                assert math.isclose(va, vb, rel_tol=rel, abs_tol=abs_tol), (ra, rb)
            else:
                assert va == vb, (ra, rb)


def duckdb_tables(folder: str):
    import duckdb

    con = duckdb.connect()
    for name in ("adoption_panel", "panel_corrections", "zone_registry", "states"):
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
