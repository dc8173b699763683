"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd

PROJECT_TABLES = [
    "covid_deaths",
    "covid_vaccinations",
    "housing_sales",
    "order_lines",
    "movies",
    "clinic_monthly",
    "clinic_yearly",
    "pages",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_result(sql: str, base: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        path = f"{base}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits) if v == v else None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day).isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def _rows(df: pd.DataFrame, digits: int) -> list[tuple]:
    out = []
    for rec in df.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (isinstance(x, float) and math.isnan(x)) or x is pd.NaT or x is pd.NA else x, digits) for x in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v) for v in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = [tuple(r) for r in df.collect()]
    return df.columns, rows


def compare(spark_df, sql: str, base: str, digits: int = 9, ordered: bool = False) -> None:
    """Assert equal column names, row counts and values (floats to ``digits`` significant digits)."""
    cols, srows = spark_rows(spark_df)
    expected = duckdb_result(sql, base)
    assert list(cols) == list(expected.columns), (cols, list(expected.columns))
    got = _rows(pd.DataFrame(srows, columns=cols, dtype=object), digits) if srows else []
    want = _rows(expected, digits)
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:5]
