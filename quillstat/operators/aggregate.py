"""Grouped measures, ratios and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the numeric columns of ``df``, in column order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def group_sum(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str] | None = None,
    zero_if_empty: bool = False,
    drop_null_keys: bool = False,
) -> DataFrame:
    """Sum ``cols`` (default: every numeric non-key column) per ``keys``.

    SQL semantics by default: a null key is a group and an all-null group sums to null. With
    ``drop_null_keys`` and ``zero_if_empty`` the result follows data-frame semantics instead.
    """
    keys = list(keys)
    cols = list(cols) if cols is not None else numeric_columns(df, keys)
    src = df
    if drop_null_keys:
        for k in keys:
            src = src.where(F.col(k).isNotNull())
    aggs = []
    for c in cols:
        s = F.sum(c)
        if zero_if_empty:
            s = F.coalesce(s, F.lit(0).cast(df.schema[c].dataType))
        aggs.append(s.alias(c))
    return src.groupBy(*keys).agg(*aggs)


def ratio_of_sums(num: str | Column, den: str | Column, scale: float = 100.0) -> Column:
    """``sum(num) / sum(den) * scale`` as an aggregate; a zero or null divisor gives null."""
    return F.try_divide(F.sum(num), F.sum(den)) * F.lit(scale)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; Spark plans a per-partition top-k, never a full sort."""
    return df.orderBy(*order).limit(k)


def most_common(counts: DataFrame, count_col: str, tiebreak: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest ``count_col``, ties broken by ``tiebreak`` ascending."""
    return top_k(counts, [F.desc(count_col), *[F.asc(c) for c in tiebreak]], k)


def group_count(df: DataFrame, keys: Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """Non-missing count of each of ``cols`` (default: every non-key column) per ``keys``."""
    keys = list(keys)
    cols = list(cols) if cols is not None else [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*[F.count(F.col(c)).alias(c) for c in cols])


def group_mean(df: DataFrame, keys: Sequence[str], col: str, out: str | None = None) -> DataFrame:
    """Unweighted mean of ``col`` per ``keys``, nulls skipped, as a double. The sum is exact for
    decimals (a decimal average would keep only six places)."""
    mean = F.try_divide(F.sum(col).cast("double"), F.count(col))
    return df.groupBy(*keys).agg(mean.alias(out or col))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of ``col``; null is one value when present."""
    return df.select(col).distinct()


def preview(df: DataFrame, n: int = 100, order: Sequence[Column | str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order`` the choice is repeatable."""
    return (df.orderBy(*order) if order else df).limit(n)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name; a column absent from an input is null in its rows."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out
