"""Shared fixtures: one local Spark session, the test-data folder and DuckDB views."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from snapmetrics.schemas import SCHEMAS
from snapmetrics.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="snapmetrics-tests", shuffle_partitions=4,
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="snapmetrics-test-"))
    yield session


def duck(location: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per social table stored under ``location``."""
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{location}/{name}.parquet')")
    return con


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (pd.Timestamp, dt.datetime, dt.date, np.datetime64)):
        if pd.isna(value):
            return None
        return pd.Timestamp(value).isoformat()
    if isinstance(value, (bool, np.bool_)):
        return bool(value)
    if isinstance(value, (int, float, np.integer, np.floating)):
        return round(float(value), 6)
    return value


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in row) for row in pdf.astype(object).itertuples(index=False)]
    return sorted(rows, key=repr)


def assert_same_rows(spark_df, expected: pd.DataFrame):
    actual = spark_df.toPandas()
    assert list(actual.columns) == list(expected.columns)
    got, want = rows_of(actual), rows_of(expected)
    assert len(got) == len(want)
    assert got == want
