"""Several explanatory columns at once: least squares, and the variation that groups explain."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstat.operators.comoments import merged_moments

#: A column counts as dependent on others when they leave less than this share of its variance.
_INDEPENDENT = 1e-12

MODEL_SCHEMA = "term string, coefficient double, standardized double, r_squared double, n bigint"


def linear_model(df: DataFrame, predictors: Sequence[str], target: str) -> DataFrame:
    """Ordinary least squares of ``target`` on several ``predictors`` with an intercept, over the
    rows where all of them are known.

    One row per term, the intercept first: ``coefficient``; ``standardized`` = the coefficient in
    standard deviations of the term and the target; ``r_squared`` and the number of rows ``n``, the
    same on each row. Where the fit is not unique (too few rows, a constant or a linearly dependent
    predictor) or the target is constant, all but term and n are null.

    Every task reduces its rows to centred cross products; only these are merged, and the equations
    for as many unknowns as there are predictors are solved from their sum.
    """
    columns = [*predictors, target]
    known = df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(c) for c in columns]).dropna()
    size = len(columns)
    means, cross, constant, n = np.zeros(size), np.zeros((size, size)), np.ones(size, dtype=bool), 0
    for row in merged_moments(known, columns).collect():  # one for each pair of columns
        cross[row["i"], row["j"]] = row["c"]
        if row["i"] == row["j"]:
            means[row["i"]], constant[row["i"]], n = row["mx"], row["minx"] == row["maxx"], int(row["n"])
    terms = ["intercept", *predictors]
    empty = [(term, None, None, None, n) for term in terms]
    spark = df.sparkSession
    if n < size or constant.any():
        return spark.createDataFrame(empty, MODEL_SCHEMA)
    spread = np.sqrt(np.diag(cross))
    r = cross / np.outer(spread, spread)
    values, vectors = np.linalg.eigh(r[:-1, :-1])
    if values[0] < _INDEPENDENT:
        return spark.createDataFrame(empty, MODEL_SCHEMA)
    standardized = vectors @ (vectors.T @ r[:-1, -1] / values)
    coefficients = standardized * spread[-1] / spread[:-1]
    explained = float(standardized @ r[:-1, -1])
    intercept = float(means[-1] - coefficients @ means[:-1])
    rows = [(term, float(c), float(s), explained, n) for term, c, s in zip(predictors, coefficients, standardized)]
    return spark.createDataFrame([("intercept", intercept, None, explained, n), *rows], MODEL_SCHEMA)


def explained_by_groups(df: DataFrame, columns: Sequence[str], value: str) -> DataFrame:
    """How much of the variation of ``value`` each of ``columns`` explains when rows are grouped by it.

    One row per column: ``column_name``; ``n_rows`` where it and the value are known; ``n_values`` =
    its different values; ``explained`` = 1 - W / T, where T sums the squared differences of the
    value from its mean and W those from the mean of the row's group; ``adjusted`` = the same with
    both sums divided by their degrees of freedom, so that columns with few and with many values
    compare. Both are null where T is 0, ``adjusted`` also where every row is a group of its own.

    Sums of squares come from merged moments of groups, not from sums of large squares.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("_value")) for c in columns]))
    long = df.select(F.col(value).cast("double").alias("_y"), pairs.alias("_p")).select("_y", "_p.*").dropna()
    levels = long.groupingSets([["column_name", "_value"], ["column_name"]], "column_name", "_value").agg(
        F.count("*").alias("_n"), (F.var_pop("_y") * F.count("*")).alias("_squares"), F.grouping("_value").alias("_whole"))
    whole = F.col("_whole") == 1
    sums = levels.groupBy("column_name").agg(
        F.max(F.when(whole, F.col("_n"))).alias("n_rows"), F.count_if(~whole).alias("n_values"),
        F.max(F.when(whole, F.col("_squares"))).alias("_t"), F.sum(F.when(~whole, F.col("_squares"))).alias("_w"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    within = F.try_divide(F.col("_w"), F.col("n_rows") - F.col("n_values"))
    return names.join(sums, "column_name", "left").select(
        "column_name", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.coalesce("n_values", F.lit(0)).alias("n_values"),
        (1 - F.try_divide("_w", "_t")).alias("explained"),
        (1 - F.try_divide(within, F.try_divide(F.col("_t"), F.col("n_rows") - 1))).alias("adjusted"))
