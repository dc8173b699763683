"""Clinic study: maternal deaths before and after a hygiene rule.

``clinic_yearly`` and ``clinic_monthly`` hold births and maternal deaths per clinic and year
or month. The study computes death proportions, labels months before and after the cutoff
(1847-06-01, when the rule started in every clinic), measures the difference of the mean
monthly proportions and gives it a 95% bootstrap interval. All clinics are pooled unless a
per-clinic result is asked for.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillstat.functions import ratio
from quillstat.operators.filters import label_period
from quillstat.operators.stats import (
    bootstrap_mean_difference,
    mean_difference,
    poisson_bootstrap_mean_difference,
    quantiles,
)
from quillstat.session import work_dir
from quillstat.sources import read_table, write_version
from quillstat.sources.csv_files import read_csv

MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("births", T.IntegerType()),
        T.StructField("deaths", T.IntegerType()),
        T.StructField("clinic", T.StringType()),
    ]
)

YEARLY_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("births", T.IntegerType()),
        T.StructField("deaths", T.IntegerType()),
        T.StructField("clinic", T.StringType()),
    ]
)

CUTOFF = datetime.date(1847, 6, 1)
BEFORE, AFTER = "before", "after"
REPLICATES = 3000
INTERVAL = (0.025, 0.975)


def read_monthly(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "clinic_monthly", MONTHLY_SCHEMA)


def read_yearly(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "clinic_yearly", YEARLY_SCHEMA)


def yearly_proportions(yearly: DataFrame) -> DataFrame:
    """Deaths over births per clinic and year; null on zero or missing counts."""
    return yearly.select("year", "births", "deaths", "clinic", ratio("deaths", "births").alias("proportion_deaths"))


def yearly_effect(yearly: DataFrame, first: str = "clinic 1", second: str = "clinic 2") -> DataFrame:
    """Difference of the yearly death proportions of two clinics, first minus second.

    One row per year in which either has a row; a proportion is null where its clinic has no row
    or no usable counts, and so is the difference. Repeated rows count once.
    """

    def proportion(clinic: str):
        return F.max(F.when(F.col("clinic") == clinic, ratio("deaths", "births")))

    both = yearly.where(F.col("clinic").isin(first, second)).groupBy("year").agg(
        proportion(first).alias("proportion_first"), proportion(second).alias("proportion_second")
    )
    return both.withColumn("difference", F.col("proportion_first") - F.col("proportion_second"))


def monthly_proportions(monthly: DataFrame) -> DataFrame:
    """Deaths over births per clinic and month, every row kept."""
    return monthly.select("date", "births", "deaths", "clinic", ratio("deaths", "births").alias("proportion_deaths"))


def before_after(monthly: DataFrame, cutoff: datetime.date = CUTOFF) -> DataFrame:
    """Dated monthly proportions labelled before (earlier than the cutoff) or after (from it on)."""
    return monthly_proportions(monthly.where(F.col("date").isNotNull())).withColumn(
        "period", label_period("date", cutoff, BEFORE, AFTER)
    )


def effect(labelled: DataFrame) -> DataFrame:
    """Mean monthly proportion after minus before, all clinics pooled."""
    return mean_difference(labelled, "proportion_deaths", "period", AFTER, BEFORE)


def effect_by_clinic(labelled: DataFrame) -> DataFrame:
    """The same difference for each clinic separately."""
    v = F.col("proportion_deaths")
    return (
        labelled.groupBy("clinic")
        .agg(
            F.avg(F.when(F.col("period") == BEFORE, v)).alias("mean_before"),
            F.avg(F.when(F.col("period") == AFTER, v)).alias("mean_after"),
        )
        .withColumn("mean_diff", F.col("mean_after") - F.col("mean_before"))
        .orderBy("clinic")
    )


def bootstrap_replicates(labelled: DataFrame, n_boot: int = REPLICATES, seed: int = 0) -> DataFrame:
    """Bootstrap differences: each period resampled with replacement at its own size."""
    return bootstrap_mean_difference(labelled, "proportion_deaths", "period", AFTER, BEFORE, n_boot, seed)


def _interval(labelled: DataFrame, replicates: DataFrame) -> DataFrame:
    bounds = quantiles(replicates, "diff", INTERVAL, ["lower", "upper"])
    mean_diff = effect(labelled).select("mean_diff").scalar()
    return bounds.select(mean_diff.alias("mean_diff"), "lower", "upper")


def effect_interval(labelled: DataFrame, n_boot: int = REPLICATES, seed: int = 0) -> DataFrame:
    """Mean difference with the 2.5% and 97.5% quantiles of its bootstrap replicates."""
    return _interval(labelled, bootstrap_replicates(labelled, n_boot, seed))


def effect_interval_poisson(labelled: DataFrame, n_boot: int = REPLICATES, seed: int = 0) -> DataFrame:
    """The interval from Poisson(1) row weights: no resampling join, for very long series."""
    reps = poisson_bootstrap_mean_difference(labelled, "proportion_deaths", "period", AFTER, BEFORE, n_boot, seed)
    return _interval(labelled, reps)


def clinic_study(
    spark: SparkSession, source: str, output: str, source_format: str = "parquet", seed: int = 0
) -> DataFrame:
    """The whole study: read yearly and monthly counts (Parquet tables under ``source``, or CSV
    files ``source/clinic_yearly.csv`` and ``source/clinic_monthly.csv`` with yyyy-MM-dd dates)
    under declared schemas, write the proportion tables, the labelled months and the mean effect under
    ``output`` and return the effect with its 95% bootstrap interval."""
    if source_format == "csv":
        yearly = read_csv(spark, f"{source.rstrip('/')}/clinic_yearly.csv", YEARLY_SCHEMA)
        monthly = read_csv(spark, f"{source.rstrip('/')}/clinic_monthly.csv", MONTHLY_SCHEMA, "yyyy-MM-dd")
    else:
        yearly, monthly = read_yearly(spark, source), read_monthly(spark, source)
    out = output.rstrip("/")
    write_version(yearly_proportions(yearly), f"{out}/yearly_proportions")
    write_version(monthly_proportions(monthly), f"{out}/monthly_proportions")
    labelled_path = write_version(before_after(monthly), f"{out}/before_after")
    labelled = spark.read.parquet(labelled_path)
    write_version(effect(labelled), f"{out}/effect")
    return effect_interval(labelled, REPLICATES, seed)


# ------------------------------------------------------------------ entry points (spark, folder)


def run_yearly_proportions(spark: SparkSession, base: str) -> DataFrame:
    return yearly_proportions(read_yearly(spark, base))


def run_yearly_effect(spark: SparkSession, base: str) -> DataFrame:
    return yearly_effect(read_yearly(spark, base))


def run_monthly_proportions(spark: SparkSession, base: str) -> DataFrame:
    return monthly_proportions(read_monthly(spark, base))


def run_before_after(spark: SparkSession, base: str) -> DataFrame:
    return before_after(read_monthly(spark, base))


def run_effect(spark: SparkSession, base: str) -> DataFrame:
    return effect(before_after(read_monthly(spark, base)))


def run_effect_by_clinic(spark: SparkSession, base: str) -> DataFrame:
    return effect_by_clinic(before_after(read_monthly(spark, base)))


def run_bootstrap_replicates(spark: SparkSession, base: str) -> DataFrame:
    return bootstrap_replicates(before_after(read_monthly(spark, base)))


def run_effect_interval(spark: SparkSession, base: str) -> DataFrame:
    return effect_interval(before_after(read_monthly(spark, base)))


def run_effect_interval_poisson(spark: SparkSession, base: str) -> DataFrame:
    return effect_interval_poisson(before_after(read_monthly(spark, base)))


def run_clinic_study(spark: SparkSession, base: str) -> DataFrame:
    return clinic_study(spark, base, work_dir(spark, "clinic_study"))


# ------------------------------------------------------------------ reference SQL (DuckDB)

YEARLY_PROPORTIONS_SQL = """
SELECT year, births, deaths, clinic, CAST(deaths AS DOUBLE) / NULLIF(births, 0) AS proportion_deaths FROM clinic_yearly
"""

YEARLY_EFFECT_SQL = """
WITH pair AS (
  SELECT DISTINCT year, clinic, CAST(deaths AS DOUBLE) / NULLIF(births, 0) AS p
  FROM clinic_yearly WHERE clinic IN ('clinic 1', 'clinic 2')
)
SELECT year, a.p AS proportion_first, b.p AS proportion_second, a.p - b.p AS difference
FROM (SELECT * FROM pair WHERE clinic = 'clinic 1') a FULL JOIN (SELECT * FROM pair WHERE clinic = 'clinic 2') b USING (year)
"""

MONTHLY_PROPORTIONS_SQL = """
SELECT date, births, deaths, clinic, CAST(deaths AS DOUBLE) / NULLIF(births, 0) AS proportion_deaths FROM clinic_monthly
"""

_LABELLED_CTE = """
WITH labelled AS (
  SELECT date, births, deaths, clinic, CAST(deaths AS DOUBLE) / NULLIF(births, 0) AS proportion_deaths,
         CASE WHEN date < DATE '1847-06-01' THEN 'before' ELSE 'after' END AS period
  FROM clinic_monthly WHERE date IS NOT NULL
)
"""

BEFORE_AFTER_SQL = _LABELLED_CTE + "SELECT * FROM labelled"

EFFECT_SQL = (
    _LABELLED_CTE
    + """SELECT AVG(proportion_deaths) FILTER (WHERE period = 'before') AS mean_before,
       AVG(proportion_deaths) FILTER (WHERE period = 'after') AS mean_after,
       mean_after - mean_before AS mean_diff
FROM labelled"""
)

EFFECT_BY_CLINIC_SQL = (
    _LABELLED_CTE
    + """SELECT clinic, AVG(proportion_deaths) FILTER (WHERE period = 'before') AS mean_before,
       AVG(proportion_deaths) FILTER (WHERE period = 'after') AS mean_after,
       mean_after - mean_before AS mean_diff
FROM labelled GROUP BY clinic ORDER BY clinic"""
)
