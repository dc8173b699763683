"""Panel (entity by time) operators: joins, running totals and prefix sums.

Running totals are computed in two levels so that no entity's whole history has to sit in
one task: rows are cut into ordered blocks (for example months), each block is summed and
scanned on its own, and the totals of earlier blocks are added as an offset. The result is
exactly the single-window running total with the default RANGE frame.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_panels(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join two panels on ``keys``; the keys appear once in the result."""
    return left.join(right, list(keys), how)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    joined = left.join(right, cond, "left")
    return joined.select(left["*"], *[right[c] for c in right.columns if c not in keys])


def running_total(
    df: DataFrame,
    value: str | Column,
    by: Sequence[str],
    order: str,
    out: str,
    block: Column | None = None,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the same ``by`` whose ``order`` is at most this row's.

    Rows tied in ``order`` share one total; nulls are skipped, so the total is null until the
    first non-null value and then carries forward. ``block`` must be a non-decreasing function
    of ``order`` (such as the month of a date); with it, each entity is scanned block by block
    in parallel instead of in one task.
    """
    v = F.col(value) if isinstance(value, str) else value
    by = list(by)
    if block is None:
        w = Window.partitionBy(*by).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumn(out, F.sum(v).over(w))

    tagged = df.withColumn("_v", v).withColumn("_blk", block)
    within = Window.partitionBy(*by, "_blk").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole_block = Window.partitionBy(*by, "_blk")
    # Both windows share one partitioning, so one shuffle serves the scan and the block totals.
    scanned = tagged.withColumn("_in", F.sum("_v").over(within)).withColumn("_bs", F.sum("_v").over(whole_block))
    block_sums = scanned.groupBy(*by, "_blk").agg(F.first("_bs").alias("_bs"))
    earlier = Window.partitionBy(*by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = block_sums.select(*by, "_blk", F.sum("_bs").over(earlier).alias("_off"))
    joined = _null_safe_join(scanned.drop("_bs"), offsets, [*by, "_blk"])
    total = F.when(
        F.col("_off").isNull() & F.col("_in").isNull(), F.lit(None)
    ).otherwise(F.coalesce(F.col("_off"), F.lit(0)) + F.coalesce(F.col("_in"), F.lit(0)))
    return joined.withColumn(out, total.cast(joined.schema["_in"].dataType)).drop("_v", "_blk", "_in", "_off")


def rolling_total(
    df: DataFrame, values: Mapping[str, str | Column], by: Sequence[str], date: str, days: int, block_days: int = 366
) -> DataFrame:
    """Add the sum of each of ``values`` (output name to value) over the rows of the same ``by``
    that are dated within the ``days`` days up to this row's.

    The frame counts calendar days, so a missing day adds nothing and none before the frame takes
    its place. Rows of one day share their sums; a sum without any non-null value is null. Each
    group is cut into blocks of ``block_days`` days that run in parallel, and a block also gets the
    rows of the last ``days - 1`` days before it.
    """
    if not 0 < days <= block_days:
        raise ValueError("the frame must be at least one day and no longer than a block")
    day, block = F.unix_date(date), F.floor(F.unix_date(date) / F.lit(block_days))
    reaches_on = F.floor((day + F.lit(days - 1)) / F.lit(block_days)) > block
    tagged = df.withColumns({f"_v{i}": F.col(v) if isinstance(v, str) else v for i, v in enumerate(values.values())}).withColumns({
        "_day": day, "_own": block, "_blk": F.explode(F.when(reaches_on, F.array(block, block + 1)).otherwise(F.array(block)))})
    frame = Window.partitionBy(*by, "_blk").orderBy("_day").rangeBetween(1 - days, Window.currentRow)
    summed = tagged.withColumns({name: F.sum(f"_v{i}").over(frame) for i, name in enumerate(values)})
    return summed.where("_blk <=> _own").select(*[c for c in df.columns if c not in values], *values)


def earlier_known(df: DataFrame, value: str | Column, by: Sequence[str], order: Sequence[str], out: str, block: Column) -> DataFrame:
    """Add ``out`` = ``value`` of the nearest earlier row of the same ``by`` where it is not null.

    ``order`` must be unique within ``by``, and ``block`` a non-decreasing function of it. Blocks
    are scanned in parallel; each passes its last known value on to the later ones, so a group
    with very many rows is never scanned by one task.
    """
    by, order = list(by), list(order)
    tagged = df.withColumns({"_v": F.col(value) if isinstance(value, str) else value, "_blk": block})
    within = Window.partitionBy(*by, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    last = F.max_by("_v", F.when(F.col("_v").isNotNull(), F.struct(*order)))
    earlier = Window.partitionBy(*by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = tagged.groupBy(*by, "_blk").agg(last.alias("_last")).select(*by, "_blk", F.last("_last", ignorenulls=True).over(earlier).alias("_off"))
    scanned = tagged.withColumn("_in", F.last("_v", ignorenulls=True).over(within))
    return _null_safe_join(scanned, carried, [*by, "_blk"]).withColumn(out, F.coalesce("_in", "_off")).drop("_v", "_blk", "_in", "_off")
