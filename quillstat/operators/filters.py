"""Row filters: missing values, blank and header rows, snapshots and period labels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_with_nulls(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows with at least one null among ``cols`` (default: every column)."""
    cols = list(cols or df.columns)
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def drop_blank_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows whose ``cols`` are all null; partly filled rows stay."""
    return df.dropna(how="all", subset=list(cols or df.columns))


def drop_header_rows(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Drop repeated header rows, found by ``col`` starting with ``prefix``; a null ``col`` stays."""
    head = F.substring(F.col(col), 1, len(prefix))
    return df.where(~head.eqNullSafe(F.lit(prefix)))


def latest_snapshot(df: DataFrame, time_col: str, over: DataFrame | None = None) -> DataFrame:
    """Rows of ``df`` dated on the greatest ``time_col`` of ``over`` (default ``df`` itself).

    The maximum is one scalar subquery over the whole table, taken before any other filter,
    so an entity without a row on that day drops out.
    """
    source = df if over is None else over
    latest = source.select(F.max(time_col)).scalar()
    return df.where(F.col(time_col) == latest)


def label_period(time_col: str | Column, cutoff: date | str, before: str = "before", after: str = "after") -> Column:
    """``before`` when the time is earlier than ``cutoff``, ``after`` from it on, null when unknown."""
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    c = F.lit(cutoff).cast("date") if isinstance(cutoff, str) else F.lit(cutoff)
    return F.when(t < c, F.lit(before)).when(t >= c, F.lit(after))
