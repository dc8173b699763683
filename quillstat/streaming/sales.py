"""Streaming sales roll-ups: lines per hour, monthly sums and the top product pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.operators.aggregate import most_common
from quillstat.plans import sales
from quillstat.session import reliable_checkpoint
from quillstat.streaming.changes import append_changes, current_rows, keep_changes, read_backlog, read_batches, read_changes, run_stream, with_earlier_rows


def _kept(spark: SparkSession, sums: DataFrame, key: str, state: str) -> DataFrame:
    """Run a streaming aggregation by ``key`` and return its current rows."""
    keep_changes(sums, f"{state}/result", f"{state}/checkpoint")
    return current_rows(spark, f"{state}/result", [key], sums.schema)


def by_hour_stream(spark: SparkSession, batches: str, state: str) -> DataFrame:
    """Order lines per hour of day, updated as export lines stream in."""
    clean = sales.clean_lines(read_batches(spark, batches, sales.LINES_SCHEMA))
    counts = clean.where(F.col("hour").isNotNull()).groupBy("hour").agg(F.count("order_id").alias("line_count"))
    return _kept(spark, counts, "hour", state).orderBy("hour")


def by_month_stream(spark: SparkSession, batches: str, state: str) -> DataFrame:
    """Monthly sums of the clean lines, updated as export lines stream in."""
    clean = sales.clean_lines(read_batches(spark, batches, sales.LINES_SCHEMA))
    sums = clean.where(F.col("month").isNotNull()).groupBy("month").agg(
        F.sum("quantity_ordered").alias("quantity_ordered"),
        F.sum("price_each").alias("price_each"),
        F.sum("revenue").alias("revenue"),
        F.sum("hour").alias("hour"),
        F.sum("minute").alias("minute"),
    )
    return _kept(spark, sums, "month", state).select(
        "month",
        F.coalesce("quantity_ordered", F.lit(0).cast("bigint")).alias("quantity_ordered"),
        F.coalesce("price_each", F.lit(0).cast("decimal(22,2)")).alias("price_each"),
        F.coalesce("revenue", F.lit(0).cast("decimal(32,2)")).alias("revenue"),
        F.coalesce("hour", F.lit(0).cast("bigint")).alias("hour"),
        F.coalesce("minute", F.lit(0).cast("bigint")).alias("minute"),
    ).orderBy("month")


def top_pairs_stream(spark: SparkSession, batches: str, state: str, k: int = sales.TOP_K) -> DataFrame:
    """The most common product pairs, kept current while export lines stream in.

    An order's basket can grow across batches, so each batch recounts only the orders it touches and
    appends by how much their pair counts have changed. The counts are the sums of these changes.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        lines = batch.where(F.col("order_id").isNotNull()).select("order_id", "product", *sales.ORDER)
        lines = reliable_checkpoint(with_earlier_rows(lines, batch_id, f"{state}/lines", "order_id", sales.ORDER))
        before = sales.pair_counts(lines.where(F.col("_batch") < batch_id)).withColumn("n", -F.col("n"))
        change = sales.pair_counts(lines).unionByName(before).groupBy("product_1", "product_2").agg(F.sum("n").alias("n"))
        append_changes(change.where(F.col("n") != 0), batch_id, f"{state}/pairs")

    run_stream(sales.clean_lines(read_backlog(spark, batches, sales.LINES_SCHEMA)), apply, f"{state}/checkpoint")
    schema = spark.createDataFrame([], "product_1 string, product_2 string, n bigint").schema
    changes = read_changes(spark, f"{state}/pairs", schema).dropDuplicates(["product_1", "product_2", "_batch"])
    counts = changes.groupBy("product_1", "product_2").agg(F.sum("n").alias("n"))
    return most_common(counts.where(F.col("n") > 0), "n", ["product_1", "product_2"], k)
