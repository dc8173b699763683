"""Column-level table changes: conditional updates, time parts and splitting a table by value."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update(df: DataFrame, exprs: Mapping[str, Column], where: Column | None = None) -> DataFrame:
    """Overwrite columns for every row, or only for rows matching ``where`` (as ``UPDATE ... SET
    ... WHERE``); other rows keep their values. Missing columns are added."""
    changes = {}
    for name, value in exprs.items():
        old = F.col(name) if name in df.columns else F.lit(None)
        changes[name] = value if where is None else F.when(where, value).otherwise(old)
    return df.withColumns(changes)


def with_time_parts(df: DataFrame, col: str, prefix: str = "") -> DataFrame:
    """Add ``hour`` and ``minute`` of a timestamp column."""
    return df.withColumns({f"{prefix}hour": F.hour(col), f"{prefix}minute": F.minute(col)})


def split_by(df: DataFrame, col: str, values: Iterable) -> dict:
    """One filtered table per listed value of ``col`` (exact match)."""
    return {v: df.where(F.col(col) == F.lit(v)) for v in values}
