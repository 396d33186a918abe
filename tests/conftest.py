"""Shared fixtures: one local Spark session, data folders and a DuckDB oracle."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from shelfwise.session import ensure_checkpoint_dir

SOURCE_TABLES = ("customers", "products", "purchases", "segment_assignments", "purchase_baskets")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("shelfwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(root: str, name: str) -> str:
    return os.path.join(root, name)


def duck_for(folder: str, tables=SOURCE_TABLES) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with each raw table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_frame(con: duckdb.DuckDBPyConnection, sql: str) -> pd.DataFrame:
    return _normalise(con.sql(sql).to_arrow_table().to_pandas())


def spark_frame(df) -> pd.DataFrame:
    return _normalise(df.toPandas())


def _normalise(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for col in out.columns:
        series = out[col]
        if isinstance(series.dtype, pd.DatetimeTZDtype):
            out[col] = series.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[col]):
            out[col] = out[col].astype("datetime64[us]")
    return out


def _cell_key(value):
    if value is None or (isinstance(value, float) and np.isnan(value)):
        return (0, "")
    if isinstance(value, (list, np.ndarray)):
        return (1, repr([_cell_key(v) for v in value]))
    if isinstance(value, Decimal):
        return (1, float(value))
    if isinstance(value, pd.Timestamp):
        return (1, value.value)
    return (1, value)


def _sorted(pdf: pd.DataFrame) -> pd.DataFrame:
    keys = pdf.apply(lambda row: tuple(_cell_key(v) for v in row), axis=1) if len(pdf) else pd.Series([], dtype=object)
    order = sorted(range(len(pdf)), key=lambda i: keys.iloc[i])
    return pdf.iloc[order].reset_index(drop=True)


def _same(a, b, rel: float) -> bool:
    a_null = a is None or (isinstance(a, float) and np.isnan(a)) or a is pd.NaT
    b_null = b is None or (isinstance(b, float) and np.isnan(b)) or b is pd.NaT
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= rel * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, (list, np.ndarray)) or isinstance(b, (list, np.ndarray)):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Equal as multisets of rows; doubles compared with a relative tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = _sorted(actual), _sorted(expected)
    for col in a.columns:
        for i, (x, y) in enumerate(zip(a[col].tolist(), e[col].tolist())):
            assert _same(x, y, rel), f"{col} row {i}: {x!r} != {y!r}\n{a.iloc[i].to_dict()}\n{e.iloc[i].to_dict()}"
