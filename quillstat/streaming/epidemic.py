"""Streaming epidemic reports: world daily sums, running vaccinations, and a keyed deaths panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.functions import ratio
from quillstat.plans import epidemic
from quillstat.streaming.changes import current_rows, keep_changes, read_batches


def global_daily_stream(spark: SparkSession, batches: str, state: str) -> DataFrame:
    """World daily sums over country rows, updated as deaths rows stream in from ``batches``.

    A streaming aggregation keeps one running row per date (no watermark, so a late row still
    counts in its own date); each micro-batch appends the sums of the dates it changed.
    Returns the result after every available batch has been applied.
    """
    rows = epidemic.type_deaths(read_batches(spark, batches, epidemic.DEATHS_SCHEMA))
    sums = (
        rows.where(F.col("continent").isNotNull())
        .groupBy("date")
        .agg(
            F.sum("new_cases").alias("world_new_cases"),
            F.sum("new_deaths").alias("world_new_deaths"),
            F.sum("total_cases").alias("world_total_cases"),
            F.sum("total_deaths").alias("world_total_deaths"),
        )
    )
    keep_changes(sums, f"{state}/result", f"{state}/checkpoint")
    final = current_rows(spark, f"{state}/result", ["date"], sums.schema)
    return final.select(
        "date",
        "world_new_cases",
        "world_new_deaths",
        ratio("world_new_deaths", "world_new_cases", 100.0).alias("daily_death_percentage"),
        "world_total_cases",
        "world_total_deaths",
        ratio("world_total_deaths", "world_total_cases", 100.0).alias("total_death_percentage"),
    ).orderBy("date")


def running_vaccinations_stream(spark: SparkSession, deaths: DataFrame, batches: str, state: str) -> DataFrame:
    """Cumulative doses per country kept current while vaccination rows stream in.

    ``deaths`` is the fixed (raw) deaths panel. The streaming state holds, per location and day,
    which daily counts were reported and how often, without a time limit, so a late row counts.
    Running totals are read off these days, so it also changes every later total.
    """
    rows = epidemic.type_vaccinations(read_batches(spark, batches, epidemic.VACCINATIONS_SCHEMA))
    keys = ["location", "date", "new_vaccinations"]
    reported = rows.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("n"))
    keep_changes(reported, f"{state}/days", f"{state}/checkpoint")
    days = current_rows(spark, f"{state}/days", keys, reported.schema)
    days = days.select(*keys, F.explode(F.array_repeat(F.lit(0), F.col("n")))).drop("col")
    vaccinations = epidemic.type_vaccinations(spark.createDataFrame([], epidemic.VACCINATIONS_SCHEMA)).unionByName(days, allowMissingColumns=True)
    return epidemic.running_vaccinations(epidemic.type_deaths(deaths), vaccinations).orderBy("location", "date")


def deaths_upsert(spark: SparkSession, batches: str, state: str) -> DataFrame:
    """Maintain a typed deaths panel keyed by (location, date), merging each arriving batch: new keys
    are inserted and existing keys replaced by the later row, also within a batch.

    A row is later if its file is, or its place in the same file.
    """
    keys = ["location", "date"]
    place = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index").alias("_place")
    rows = epidemic.type_deaths(read_batches(spark, batches, epidemic.DEATHS_SCHEMA).select("*", place))
    typed = epidemic.type_deaths(spark.createDataFrame([], epidemic.DEATHS_SCHEMA)).schema
    latest = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.max_by(F.struct(*typed.names), "_place").alias("_row")).select("_row.*")
    keep_changes(latest, f"{state}/panel", f"{state}/checkpoint")
    return current_rows(spark, f"{state}/panel", keys, typed)
