"""Filling missing values from sibling rows that share a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def groups_with_missing(df: DataFrame, key: str, col: str) -> DataFrame:
    """Every row whose ``key`` equals the key of at least one row with a null ``col``; each row once."""
    missing = df.where(F.col(col).isNull()).select(key)
    return df.join(missing, key, "left_semi").select(*df.columns)


def donor_candidates(df: DataFrame, key: str, id_col: str, col: str) -> DataFrame:
    """Every (row with null ``col``, other row of the same ``key``) pair.

    Columns: ``id_col``, ``key``, ``col`` of the row to fill, ``donor_<id_col>``,
    ``donor_<col>`` and ``<col>_fixed`` = the row's value if present, else the donor's. Output
    size is (null rows) x (siblings) per key, which the equi-join produces in parallel.
    """
    a = df.where(F.col(col).isNull()).select(id_col, key, col).alias("a")
    b = df.select(F.col(id_col).alias("_bid"), F.col(key).alias("_bkey"), F.col(col).alias("_bcol"))
    joined = a.join(b, (F.col(key) == F.col("_bkey")) & (F.col(id_col) != F.col("_bid")), "inner")
    return joined.select(
        F.col(id_col),
        F.col(key),
        F.col(col),
        F.col("_bid").alias(f"donor_{id_col}"),
        F.col("_bcol").alias(f"donor_{col}"),
        F.coalesce(F.col(col), F.col("_bcol")).alias(f"{col}_fixed"),
    )


def impute_from_siblings(df: DataFrame, key: str, id_col: str, col: str) -> DataFrame:
    """Fill a null ``col`` from the lowest-``id_col`` other row of the same ``key`` that has a value.

    Row count and every other value are unchanged; with no donor, or a null key, the value
    stays null; applying it twice changes nothing. One donor per key is found by a partial
    aggregate (safe under key skew), and only the rows that need a value take part in the join.
    """
    needs = F.col(col).isNull() & F.col(key).isNotNull()
    donors = (
        df.where(F.col(col).isNotNull() & F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min_by(F.col(col), F.col(id_col)).alias("_donor"))
    )
    filled = (
        df.where(needs)
        .join(donors, key, "left")
        .withColumn(col, F.coalesce(F.col(col), F.col("_donor")))
        .select(*df.columns)
    )
    return df.where(~needs).unionByName(filled)
