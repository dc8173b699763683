"""Numbering and removing repeated records."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _window(keys: Sequence[str], order: Sequence[str]):
    return Window.partitionBy(*keys).orderBy(*order)


def number_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    out: str = "row_number",
    block_size: int | None = None,
) -> DataFrame:
    """Number rows 1, 2, ... within each group equal in ``keys`` (nulls equal), by ``order``.

    With ``block_size`` (for a single unique integer ``order`` column) each group is numbered
    within blocks of ``block_size`` consecutive order values, in parallel, and offset by the
    row counts of its earlier blocks; no group, however large, is numbered by one task.
    """
    keys, order = list(keys), list(order)
    if block_size is None:
        return df.withColumn(out, F.row_number().over(_window(keys, order)))
    if len(order) != 1:
        raise ValueError("block numbering needs one integer order column")
    tagged = df.withColumn("_blk", F.floor(F.col(order[0]) / F.lit(block_size)))
    sizes = tagged.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_blk", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_off"))
    local = tagged.withColumn("_local", F.row_number().over(_window([*keys, "_blk"], order)))
    cond = None
    for k in [*keys, "_blk"]:
        c = local[k].eqNullSafe(offsets[k])
        cond = c if cond is None else cond & c
    joined = local.join(offsets, cond, "left").select(local["*"], offsets["_off"])
    return joined.withColumn(out, (F.col("_off") + F.col("_local")).cast("int")).drop("_blk", "_local", "_off")


def list_duplicates(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str = "row_number", block_size: int | None = None
) -> DataFrame:
    """Rows numbered above 1 by :func:`number_duplicates`: those a deduplication deletes."""
    return number_duplicates(df, keys, order, out, block_size).where(F.col(out) > 1)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the first row of each group equal in ``keys`` (nulls equal), by ``order``.

    Written as ``row_number() = 1`` so Spark plans a partial per-group limit before the
    shuffle: a heavily repeated group sends at most one row per input partition.
    """
    rn = "_keep_rn"
    return df.withColumn(rn, F.row_number().over(_window(keys, order))).where(F.col(rn) == 1).drop(rn)


def repeated_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row of a group equal in ``keys`` (nulls equal) that occurs twice or more.

    Keys are counted first and rows then joined with the repeated ones, so that no task has to
    hold the rows of a large group.
    """
    repeated = df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).count().where(F.col("count") > 1)
    same = [df[k].eqNullSafe(repeated[f"_k{i}"]) for i, k in enumerate(keys)]
    return df.join(repeated, reduce(and_, same), "left_semi")
