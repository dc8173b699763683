"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillstat.session import reliable_checkpoint

#: Up to this many known values, a group's are gathered for its median.
GATHERED = 100_000
#: Ranges into which those of a larger group are counted at a time.
_BINS = 512
#: Rows of a few numbers each that may be broadcast.
_BROADCAST_ROWS = 1_000_000


def group_medians(df: DataFrame, by: Sequence[str], value: str, gathered: int = GATHERED) -> DataFrame:
    """The number of rows ``n_rows`` and the exact ``median`` of ``value`` for each group equal in
    ``by`` (nulls equal): the middle value, or the mean of the two middle ones. Nulls and NaN are
    rows without a value; a group without values has a null median. Values compare as doubles.

    The values of a large group are never brought together. They are counted in equal ranges
    between their least and greatest, the range that holds the wanted rank is divided again, and so
    on until one value is left.
    """
    key = F.struct(*by)
    rows = reliable_checkpoint(df.select(key.alias("_key"), F.nanvl(F.col(value).cast("double"), F.lit(None)).alias("_v")))
    sizes = reliable_checkpoint(rows.groupBy("_key").agg(
        F.count("*").alias("n_rows"), F.count("_v").alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")))
    large = sizes.where(F.col("_n") > gathered)
    n_large = large.count()
    names = [F.col("_key")[c].alias(c) for c in by]
    if not n_large:
        return rows.groupBy("_key").agg(F.count("*").alias("n_rows"), F.percentile("_v", F.lit(0.5)).alias("median")).select(*names, "n_rows", "median")
    apart = F.broadcast(large.select("_key")) if n_large <= _BROADCAST_ROWS else large.select("_key")
    small = rows.join(apart, "_key", "left_anti").groupBy("_key").agg(F.percentile("_v", F.lit(0.5)).alias("median"))
    medians = small.unionByName(_selected(rows, large))
    return sizes.join(medians, "_key").select(*names, "n_rows", "median")


def _selected(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Medians of ``groups`` by narrowing, for each middle rank (from 0), the range of its value."""
    n = F.col("_n")
    ranks = F.array_distinct(F.array(F.floor((n - 1) / 2), F.floor(n / 2)))
    targets = reliable_checkpoint(groups.select("_key", F.explode(ranks).alias("_rank"), "_lo", "_hi", F.lit(0).cast("bigint").alias("_below")))
    within = F.col("_v").between(F.col("_lo"), F.col("_hi"))
    # Halved, so that the widest ranges of doubles do not overflow.
    place = (F.col("_v") / 2 - F.col("_lo") / 2) / (F.col("_hi") / 2 - F.col("_lo") / 2)
    upto = F.sum("_c").over(Window.partitionBy("_key", "_rank").orderBy("_bin"))
    while True:
        still = targets.where("_lo < _hi")
        n_still = still.count()
        if not n_still:
            return targets.groupBy("_key").agg(F.avg("_lo").alias("median"))
        bins = (
            rows.join(F.broadcast(still) if n_still <= _BROADCAST_ROWS else still, "_key").where(within)
            .groupBy("_key", "_rank", "_below", F.least(F.floor(place * _BINS), F.lit(_BINS - 1)).alias("_bin"))
            .agg(F.count("*").alias("_c"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
        )
        before = bins.withColumn("_below", F.col("_below") + upto - F.col("_c"))
        chosen = before.where("_rank >= _below AND _rank < _below + _c").select(targets.columns)
        targets = reliable_checkpoint(targets.where("_lo = _hi").unionByName(chosen))
