import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from sleighstream.session import configure


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("sleighstream-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    configure(session)
    yield session


def duck(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ["delivery_events", "delivery_backlog", "city_directory"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}/{table}.parquet')")
    return con


def _plain(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if str(df[c].dtype).startswith("datetime64"):
            df[c] = df[c].astype("datetime64[us]")
    return df


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same columns, and the same multiset of rows (doubles within ``rel``)."""
    actual, expected = _plain(actual), _plain(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    if len(actual) == 0:
        return
    cols = list(actual.columns)
    key = cols
    a = actual.astype({c: "object" for c in cols}).map(_hashable)
    e = expected.astype({c: "object" for c in cols}).map(_hashable)
    a = a.sort_values(key, key=lambda s: s.map(_sort_key)).reset_index(drop=True)
    e = e.sort_values(key, key=lambda s: s.map(_sort_key)).reset_index(drop=True)
    for c in cols:
        for i, (x, y) in enumerate(zip(a[c], e[c])):
            assert _close(x, y, rel), f"column {c} row {i}: {x!r} != {y!r}"


def _hashable(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and v != v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _sort_key(v):
    if v is None:
        return (1, "")
    if isinstance(v, float):
        return (0, f"{v:.6e}")
    return (0, str(v))


def _close(x, y, rel):
    x, y = _hashable(x), _hashable(y)
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, float) or isinstance(y, float):
        x, y = float(x), float(y)
        return abs(x - y) <= rel * max(1.0, abs(y))
    return x == y
