"""Pairwise co-moments of many columns in one scan.

Each partition summarises its rows per column pair (i, j), over the rows where both values
are present: count, means, centred sums of squares and cross products, and value ranges. The
summaries are merged with the exact parallel formulas (Chan et al.), so the result equals a
single pass over all rows, and the data never leaves its partition: only p x p small rows per
partition are shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FIELDS = ["n", "mx", "my", "m2x", "m2y", "c", "minx", "maxx", "miny", "maxy"]
SUMMARY_SCHEMA = T.StructType(
    [T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType())]
    + [T.StructField(f, T.DoubleType()) for f in _FIELDS]
)


def _batch_moments(x: np.ndarray) -> dict[str, np.ndarray]:
    """Per-pair moments of one batch; ``x`` is rows x columns with NaN for missing values."""
    present = ~np.isnan(x)
    m = present.astype(np.float64)
    n = m.T @ m
    z = np.where(present, x, 0.0)
    with np.errstate(invalid="ignore", divide="ignore"):
        sx = z.T @ m
        mx = np.where(n > 0, sx / n, 0.0)
        my = mx.T.copy()
        # Centre each column once per pair-mean: d_ij = x_i - mean_i(over rows with j).
        m2x = np.zeros_like(n)
        c = np.zeros_like(n)
        minx = np.full_like(n, np.inf)
        maxx = np.full_like(n, -np.inf)
        for j in range(x.shape[1]):
            rows = present[:, j]
            if not rows.any():
                continue
            sub = np.where(present[rows], x[rows], np.nan)
            dx = sub - mx[:, j]
            dy = x[rows, j][:, None] - my[:, j]
            both = ~np.isnan(sub)
            m2x[:, j] = np.nansum(np.where(both, dx * dx, np.nan), axis=0)
            c[:, j] = np.nansum(np.where(both, dx * dy, np.nan), axis=0)
            minx[:, j] = np.where(both.any(axis=0), np.nanmin(np.where(both, sub, np.inf), axis=0), np.inf)
            maxx[:, j] = np.where(both.any(axis=0), np.nanmax(np.where(both, sub, -np.inf), axis=0), -np.inf)
    return {
        "n": n, "mx": mx, "my": my, "m2x": m2x, "m2y": m2x.T.copy(), "c": c,
        "minx": minx, "maxx": maxx, "miny": minx.T.copy(), "maxy": maxx.T.copy(),
    }


def _merge(a: dict[str, np.ndarray] | None, b: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    if a is None:
        return b
    n = a["n"] + b["n"]
    with np.errstate(invalid="ignore", divide="ignore"):
        wb = np.where(n > 0, b["n"] / n, 0.0)
        dx = b["mx"] - a["mx"]
        dy = b["my"] - a["my"]
        cross = np.where(n > 0, a["n"] * b["n"] / n, 0.0)
    return {
        "n": n,
        "mx": a["mx"] + dx * wb,
        "my": a["my"] + dy * wb,
        "m2x": a["m2x"] + b["m2x"] + dx * dx * cross,
        "m2y": a["m2y"] + b["m2y"] + dy * dy * cross,
        "c": a["c"] + b["c"] + dx * dy * cross,
        "minx": np.minimum(a["minx"], b["minx"]),
        "maxx": np.maximum(a["maxx"], b["maxx"]),
        "miny": np.minimum(a["miny"], b["miny"]),
        "maxy": np.maximum(a["maxy"], b["maxy"]),
    }


def partition_summaries(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One summary row per (partition, i, j): the pair's moments over that partition's rows."""
    cols = list(cols)
    p = len(cols)
    values = df.select(*[F.col(c).cast("double").alias(f"_x{k}") for k, c in enumerate(cols)])

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = None
        for batch in batches:
            if len(batch):
                acc = _merge(acc, _batch_moments(batch.to_numpy(dtype=np.float64, na_value=np.nan)))
        if acc is None:
            return
        ii, jj = np.meshgrid(np.arange(p), np.arange(p), indexing="ij")
        out = {"i": ii.ravel().astype("int32"), "j": jj.ravel().astype("int32")}
        out.update({f: acc[f].ravel() for f in _FIELDS})
        yield pd.DataFrame(out)

    return values.mapInPandas(summarise, SUMMARY_SCHEMA)


def merged_moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per ordered pair (i, j) of ``cols`` with the moments over all rows where both are
    present; none when ``df`` is empty."""
    s = partition_summaries(df, cols)
    w = Window.partitionBy("i", "j")
    total_n = F.sum("n").over(w)
    s = s.select(
        "*",
        total_n.alias("_n"),
        F.try_divide(F.sum(F.col("n") * F.col("mx")).over(w), total_n).alias("_mx"),
        F.try_divide(F.sum(F.col("n") * F.col("my")).over(w), total_n).alias("_my"),
    )
    return s.groupBy("i", "j").agg(
        F.first("_n").alias("n"),
        F.first("_mx").alias("mx"),
        F.sum(F.col("m2x") + F.col("n") * (F.col("mx") - F.col("_mx")) ** 2).alias("m2x"),
        F.sum(F.col("m2y") + F.col("n") * (F.col("my") - F.col("_my")) ** 2).alias("m2y"),
        F.sum(F.col("c") + F.col("n") * (F.col("mx") - F.col("_mx")) * (F.col("my") - F.col("_my"))).alias("c"),
        F.min("minx").alias("minx"),
        F.max("maxx").alias("maxx"),
        F.min("miny").alias("miny"),
        F.max("maxy").alias("maxy"),
    )


def pair_correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(i, j, r)`` for every ordered pair of ``cols``: Pearson r over rows where both are
    present, null with fewer than two such rows or when either value is constant on them."""
    merged = merged_moments(df, cols)
    defined = (F.col("n") >= 2) & (F.col("minx") < F.col("maxx")) & (F.col("miny") < F.col("maxy"))
    r = F.when(defined, F.try_divide(F.col("c"), F.sqrt(F.col("m2x") * F.col("m2y"))))
    return merged.select("i", "j", r.alias("r"))
