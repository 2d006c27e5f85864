"""Shared fixtures: one Spark session, the test-data folder, DuckDB views and row comparison."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from laneform.session import build_session

TABLE_NAMES = ["race_results", "race_programmes", "payouts", "daily_reports", "race_pages", "venues"]


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and the copy with odd rows."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    extra = {"spark.driver.memory": "8g", "spark.checkpoint.dir": tempfile.mkdtemp(prefix="run-ckpt-")}
    session = build_session("local[4]", "laneform-tests", 4, extra)
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the stored tables of ``base_dir`` as views."""
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (int, float)) or type(v).__module__ == "numpy" and hasattr(v, "item"):
        v = float(v)
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    rows = [tuple(_norm(x) for x in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(round(x, 6) if isinstance(x, float) else x))
                                             for x in r))


def _same(a, b, tol=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_rows_equal(got: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-9) -> None:
    """Same columns and the same multiset of rows, floats within ``tol``."""
    assert sorted(got.columns) == sorted(expected.columns), (list(got.columns), list(expected.columns))
    expected = expected[list(got.columns)]
    g, e = _rows(got), _rows(expected)
    assert len(g) == len(e), (len(g), len(e))
    bad = [(a, b) for a, b in zip(g, e) if not _same(a, b, tol)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:2]}"
