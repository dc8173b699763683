"""Approximate most frequent items with a guaranteed error (Misra-Gries summaries).

Each partition keeps at most ``capacity`` counters: whenever more are held, the
(capacity+1)-th largest count is subtracted from all and non-positive counters are dropped.
Per-partition summaries are merged by summing. Every reported count is at most the exact
count and at least the exact count minus W / (capacity + 1), W being the total weight, and
every item whose exact count exceeds that bound is reported.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions to Python workers by value, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reduce(counts: pd.Series, capacity: int) -> pd.Series:
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def frequent_items(df: DataFrame, cols: Sequence[str], weight: str | None = None, capacity: int = 2000) -> DataFrame:
    """Misra-Gries estimates ``(cols..., n)`` of the heaviest item tuples of ``df``."""
    cols = list(cols)
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    items = df.select(*[F.col(c).cast("string").alias(c) for c in cols], w.alias("_w"))
    out_schema = T.StructType([*[T.StructField(c, T.StringType()) for c in cols], T.StructField("_w", T.LongType())])

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.Series(dtype="int64")
        for batch in batches:
            if batch.empty:
                continue
            part = batch.groupby(cols, dropna=False)["_w"].sum()
            held = part if held.empty else held.add(part, fill_value=0)
            if len(held) > 2 * capacity:
                held = _reduce(held, capacity)
        held = _reduce(held, capacity)
        if not held.empty:
            frame = held.astype("int64").reset_index()
            frame.columns = [*cols, "_w"]
            yield frame

    summaries = items.mapInPandas(summarise, out_schema)
    return summaries.groupBy(*cols).agg(F.sum("_w").cast("bigint").alias("n"))
