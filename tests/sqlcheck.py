"""Compare a DataFrame with the result of SQL run by DuckDB, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd


def tables_dir(scale: str = "sf0.01") -> str:
    """The folder of test tables at one scale, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


_CONNECTIONS: dict[str, object] = {}


def duck_over(folder: str):
    """A DuckDB connection with one view per Parquet table of ``folder`` (kept for reuse)."""
    import duckdb

    if folder not in _CONNECTIONS:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for name in sorted(os.listdir(folder)):
            if name.endswith(".parquet"):
                con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{os.path.join(folder, name)}'")
        _CONNECTIONS[folder] = con
    return _CONNECTIONS[folder]


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        return v.date().isoformat() if v.time() == dt.time() else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float) and v == int(v):
        return int(v)
    return v


def rows_of(pdf: pd.DataFrame, cols) -> list[tuple]:
    return sorted((tuple(_norm(r[c]) for c in cols) for _, r in pdf.iterrows()), key=repr)


def assert_matches_sql(df, con, sql: str) -> None:
    """The DataFrame holds exactly the rows of the SQL result, as a multiset, on its own columns."""
    got = df.toPandas()
    want = con.execute(sql).df()
    cols = list(got.columns)
    assert set(cols) <= set(want.columns), f"SQL lacks columns {set(cols) - set(want.columns)}"
    a, b = rows_of(got, cols), rows_of(want, cols)
    assert len(a) == len(b), f"{len(a)} rows, SQL has {len(b)}"
    assert a == b
