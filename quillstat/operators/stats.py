"""Statistics: correlation matrices, ordered category codes, least squares, bootstrap.

Everything is an aggregate or a window over the whole table; bootstrap replicates are rows,
so thousands of resamples run as one distributed job instead of a loop of jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillstat.operators.resample import resampled_sums
from quillstat.session import reliable_checkpoint


# ---------------------------------------------------------------- correlation


def corr_matrix(df: DataFrame, cols: Sequence[str], label: str = "variable") -> DataFrame:
    """Pearson correlation matrix of ``cols`` with pairwise deletion.

    One scan: every partition summarises its rows per column pair, and the small summaries
    are merged exactly (see :mod:`quillstat.operators.comoments`). r is null for fewer than
    two complete rows or a constant column. Result: one row per variable (``label`` = its
    name) and one double column per variable.
    """
    from quillstat.operators.comoments import pair_correlations

    cols = list(cols)
    p = len(cols)
    grid = df.sparkSession.range(p * p).select(
        (F.col("id") / p).cast("int").alias("i"), (F.col("id") % p).cast("int").alias("j"), F.lit(None).cast("double").alias("r")
    )
    pairs = pair_correlations(df, cols).unionByName(grid)
    wide = pairs.groupBy("i").pivot("j", list(range(p))).agg(F.first("r", ignorenulls=True))
    names = F.array(*[F.lit(c) for c in cols])
    return wide.select(
        F.get(names, F.col("i")).alias(label), *[F.col(str(j)).cast("double").alias(c) for j, c in enumerate(cols)]
    )


def corr_pairs(matrix: DataFrame, label: str = "variable") -> DataFrame:
    """Unstack a correlation matrix into ``(col_a, col_b, corr)``, ascending by corr, nulls last."""
    value_cols = [c for c in matrix.columns if c != label]
    long = matrix.unpivot([label], value_cols, "col_b", "corr")
    return long.select(F.col(label).alias("col_a"), "col_b", F.col("corr").cast("double").alias("corr")).orderBy(
        F.asc_nulls_last("corr"), "col_a", "col_b"
    )


def strong_pairs(pairs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Pairs with corr strictly above ``threshold`` (signed), ascending by corr."""
    return pairs.where(F.col("corr") > F.lit(threshold)).orderBy(F.asc("corr"), "col_a", "col_b")


# ---------------------------------------------------------------- category codes


def category_dictionary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column, value, code)``: each non-null value's 0-based rank among the distinct values of
    its column in binary code-point order.

    The distinct values are dealt to tasks by ranges of (column, value) and sorted there, so a
    value's rank is its place in its range after the sizes of the earlier ranges. No range depends
    on how values begin, and no column's values are sorted in one task.
    """
    cols = list(cols)
    stacked = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols]))
    )
    distinct = stacked.where(F.col("value").isNotNull()).distinct()
    dealt = distinct.repartitionByRange("column", "value").sortWithinPartitions("column", "value")
    placed = reliable_checkpoint(dealt.select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_place")))
    sizes = placed.groupBy("column", "_range").agg(F.count(F.lit(1)).alias("_size"), F.min("_place").alias("_first"))
    earlier = Window.partitionBy("column").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("column", "_range", (F.coalesce(F.sum("_size").over(earlier), F.lit(0)) - F.col("_first")).alias("_off"))
    # One row for each column and range.
    return placed.join(F.broadcast(offsets), ["column", "_range"]).select("column", "value", (F.col("_place") + F.col("_off")).cast("int").alias("code"))


def category_codes(df: DataFrame, cols: Sequence[str], broadcast_limit_bytes: int = 64 << 20) -> DataFrame:
    """Replace each of ``cols`` by its code from :func:`category_dictionary`; null becomes -1.

    Column order and all other columns are unchanged. The dictionary is computed once,
    and its size per column is measured (one small row per column). The smallest
    slices, up to ``broadcast_limit_bytes`` in total, are coded by broadcast joins, map-side.
    Columns with larger dictionaries are coded together in one long-format pass: each row's
    values of those columns become (row id, column, value) entries, joined once to the
    dictionary and pivoted back, so the wide table is shuffled once rather than once per column.
    """
    cols = list(cols)
    dictionary = category_dictionary(df, cols)
    measured = {
        r["column"]: r["_bytes"]
        for r in dictionary.groupBy("column")
        .agg((F.sum(F.octet_length("value")) + F.count(F.lit(1)) * F.lit(32)).alias("_bytes"))
        .collect()
    }
    # Broadcast the smallest dictionaries while their measured total stays under the limit.
    small, total = [], 0
    for c in sorted(cols, key=lambda name: measured.get(name, 0)):
        if total + measured.get(c, 0) <= broadcast_limit_bytes:
            small.append(c)
            total += measured.get(c, 0)
    large = [c for c in cols if c not in small]
    out = df
    if large:
        keyed = reliable_checkpoint(df.withColumn("_rid", F.monotonically_increasing_id()))
        entries = F.array(
            *[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in large]
        )
        coded = keyed.select("_rid", F.inline(entries)).join(dictionary, ["column", "value"], "left")
        wide = coded.groupBy("_rid").pivot("column", large).agg(F.first("code"))
        out = keyed.join(wide.select("_rid", *[F.col(c).alias(f"_c_{c}") for c in large]), "_rid", "left")
    for c in small:
        slice_ = F.broadcast(
            dictionary.where(F.col("column") == F.lit(c)).select(
                F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}")
            )
        )
        out = out.join(slice_, out[c] == slice_[f"_v_{c}"], "left")
    return out.select(
        *[
            (F.coalesce(F.col(f"_c_{c}"), F.lit(-1)).cast("int").alias(c) if c in cols else F.col(c))
            for c in df.columns
        ]
    )


# ---------------------------------------------------------------- least squares


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: ``n``, ``slope``, ``intercept`` and ``r`` of the least-squares line y = a + b x over
    rows where both are non-null; null when n < 2 or x is constant (r also when y is constant).
    """
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    one = df.agg(
        F.regr_count(yd, xd).alias("n"),
        F.regr_sxx(yd, xd).alias("_sxx"),
        F.regr_syy(yd, xd).alias("_syy"),
        F.regr_sxy(yd, xd).alias("_sxy"),
        F.regr_avgx(yd, xd).alias("_ax"),
        F.regr_avgy(yd, xd).alias("_ay"),
    )
    slope = F.try_divide(F.col("_sxy"), F.col("_sxx"))
    return one.select(
        F.col("n").cast("bigint").alias("n"),
        slope.alias("slope"),
        (F.col("_ay") - slope * F.col("_ax")).alias("intercept"),
        F.try_divide(F.col("_sxy"), F.sqrt(F.col("_sxx") * F.col("_syy"))).alias("r"),
    )


# ---------------------------------------------------------------- row numbering


def number_rows(df: DataFrame, by: Sequence[str] = (), out: str = "_idx") -> DataFrame:
    """Number rows 0..n-1 within each group of ``by`` (the order is arbitrary but fixed).

    The frame is checkpointed (reliably, to the session's checkpoint folder) so the numbering
    survives lost executors. Rows are ranked within (group, input partition) and offset by the
    sizes of earlier partitions, so no group is numbered in a single task.
    """
    by = list(by)
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    tagged = reliable_checkpoint(tagged)
    sizes = tagged.groupBy(*by, "_pid").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*by, "_pid", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_off"))
    local = tagged.withColumn("_local", F.row_number().over(Window.partitionBy(*by, "_pid").orderBy("_mid")) - 1)
    return local.join(offsets, [*by, "_pid"]).withColumn(out, F.col("_off") + F.col("_local")).drop(
        "_pid", "_mid", "_local", "_off"
    )


# ---------------------------------------------------------------- bootstrap


def _period_rows(df: DataFrame, value: str, group: str, after: str, before: str) -> DataFrame:
    """Rows of both groups, coded 1 (after) and 0, with their value and whether it is known."""
    v = F.col(value).cast("double")
    return df.where(F.col(group).isin(after, before)).select(
        (F.col(group) == F.lit(after)).cast("long").alias("_g"), F.coalesce(v, F.lit(0.0)).alias("_v"), v.isNotNull().cast("double").alias("_n"))


def _difference(sums: DataFrame) -> DataFrame:
    """Mean of group 1 minus that of group 0 in each replicate."""

    def mean(g: int) -> Column:
        return F.try_divide(F.sum(F.when(F.col("_g") == g, F.col("_v"))), F.sum(F.when(F.col("_g") == g, F.col("_n"))))

    return sums.groupBy("replicate").agg((mean(1) - mean(0)).alias("diff"))


def bootstrap_mean_difference(
    df: DataFrame,
    value: str,
    group: str,
    after: str,
    before: str,
    n_boot: int = 3000,
    seed: int = 0,
) -> DataFrame:
    """``(replicate, diff)``: each replicate redraws every group's rows with replacement at the
    group's own size; diff = mean of drawn non-null ``value`` in ``after`` minus that in ``before``.
    """
    return _difference(resampled_sums(_period_rows(df, value, group, after, before), "_g", ["_v", "_n"], n_boot, seed))


def poisson_bootstrap_mean_difference(
    df: DataFrame,
    value: str,
    group: str,
    after: str,
    before: str,
    n_boot: int = 3000,
    seed: int = 0,
) -> DataFrame:
    """``(replicate, diff)`` with independent Poisson(1) row weights instead of resampling.

    A replicate whose weights in a period sum to 0 has no mean there and is left out.
    """
    rows = _period_rows(df, value, group, after, before).where(F.col("_n") == 1)
    return _difference(resampled_sums(rows, "_g", ["_v", "_n"], n_boot, seed, poisson=True)).where(F.col("diff").isNotNull())


def quantiles(df: DataFrame, col: str, probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """One row of exact, linearly interpolated quantiles of ``col`` (position p x (m - 1))."""
    q = F.percentile(F.col(col), F.array(*[F.lit(float(p)) for p in probs]))
    return df.agg(q.alias("_q")).select(*[F.get(F.col("_q"), i).alias(n) for i, n in enumerate(names)])


def mean_difference(df: DataFrame, value: str, group: str, after: str, before: str) -> DataFrame:
    """One row: ``mean_before``, ``mean_after`` and ``mean_diff`` = after minus before (nulls skipped)."""
    v = F.col(value).cast("double")
    return df.agg(
        F.avg(F.when(F.col(group) == before, v)).alias("mean_before"),
        F.avg(F.when(F.col(group) == after, v)).alias("mean_after"),
    ).withColumn("mean_diff", F.col("mean_after") - F.col("mean_before"))


def bootstrap_fit_band(
    df: DataFrame,
    x: str,
    y: str,
    grid_points: int = 100,
    n_boot: int = 1000,
    seed: int = 0,
    level: float = 0.95,
) -> DataFrame:
    """The least-squares line of ``y`` on ``x`` with a bootstrap band on an even grid of x.

    Complete rows are resampled with replacement at full size ``n_boot`` times; each resample
    is refit and evaluated on the grid, and the band is the (1-level)/2 and (1+level)/2
    quantiles of those fitted values per grid point. Result ``(x, fitted, lower, upper)``.
    """
    complete = reliable_checkpoint(df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")))
    base = linear_fit(complete, "_x", "_y")
    span = complete.agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"), F.avg("_x").alias("_mx"), F.avg("_y").alias("_my"))
    # Sums of squares around the overall means stay accurate however large the values are.
    dx, dy = F.col("_x") - span.select("_mx").scalar(), F.col("_y") - span.select("_my").scalar()
    terms = complete.select(F.lit(0).alias("_g"), F.lit(1.0).alias("_n"), dx.alias("_sx"), dy.alias("_sy"), (dx * dx).alias("_sxx"), (dx * dy).alias("_sxy"))
    sums = resampled_sums(terms, "_g", ["_n", "_sx", "_sy", "_sxx", "_sxy"], n_boot, seed)
    # A resample of equal x has no line; what is left of its spread is rounding.
    spread = F.col("_sxx") - F.col("_sx") * F.col("_sx") / F.col("_n")
    slope_ = F.when(spread > F.col("_sxx") * 1e-12, (F.col("_sxy") - F.col("_sx") * F.col("_sy") / F.col("_n")) / spread)
    fits = sums.select(
        slope_.alias("_b"), (F.col("_sx") / F.col("_n") + span.select("_mx").scalar()).alias("_ax"),
        (F.col("_sy") / F.col("_n") + span.select("_my").scalar()).alias("_ay"))
    lo = span.select("_lo").scalar()
    hi = span.select("_hi").scalar()
    step = (hi - lo) / F.lit(grid_points - 1)
    curves = fits.select(
        "_b", "_ax", "_ay", F.explode(F.sequence(F.lit(0), F.lit(grid_points - 1))).alias("_gi")
    ).select("_gi", (F.col("_ay") + F.col("_b") * ((lo + step * F.col("_gi")) - F.col("_ax"))).alias("_fit"))
    half = (1.0 - level) / 2.0
    band = curves.groupBy("_gi").agg(
        F.percentile("_fit", F.array(F.lit(half), F.lit(1.0 - half))).alias("_q")
    )
    slope = base.select("slope").scalar()
    intercept = base.select("intercept").scalar()
    xs = F.when(F.col("_gi") == grid_points - 1, hi).otherwise(lo + step * F.col("_gi"))
    return band.select(
        xs.alias("x"),
        (intercept + slope * xs).alias("fitted"),
        F.get("_q", 0).alias("lower"),
        F.get("_q", 1).alias("upper"),
    ).orderBy("x")
