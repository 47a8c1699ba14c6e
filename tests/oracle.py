"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import decimal
import math

import duckdb
import pandas as pd

from palestra.sources.tables import SCHEMAS, table_path


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in [*SCHEMAS, "taught_sessions"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, keys: list[str] | None = None, limit_report: int = 5):
    """Rows of ``spark_df`` equal ``expected`` as multisets, floats compared with tolerance."""
    columns = list(spark_df.columns)
    got = spark_df.toPandas()
    assert list(expected.columns) == columns, f"columns differ: {list(expected.columns)} vs {columns}"
    assert len(got) == len(expected), f"row counts differ: spark {len(got)} vs sql {len(expected)}"
    order = [columns.index(k) for k in keys] if keys else list(range(len(columns)))
    a = sorted(_rows(got, columns), key=lambda r: _key(tuple(r[i] for i in order)))
    b = sorted(_rows(expected, columns), key=lambda r: _key(tuple(r[i] for i in order)))
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(u, v) for u, v in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:limit_report]}"
