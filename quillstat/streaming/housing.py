"""Streaming and incremental property-records cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.plans import housing
from quillstat.streaming.changes import append_changes, current_rows, keep_changes, read_backlog, read_batches, read_changes, run_stream, with_earlier_rows


def dedupe_stream(spark: SparkSession, batches: str, state: str) -> DataFrame:
    """Keep the lowest-id sale of each group of repeated records while sales stream in.

    A streaming aggregation holds, per group, the row with the smallest id seen so far; when a
    lower id arrives the group's row is replaced in the result.
    """
    keys = [F.col(k).alias(f"_{k}") for k in housing.DUPLICATE_KEY]
    lowest = F.min_by(F.struct(*housing.SALES_SCHEMA.names), "unique_id").alias("_row")
    kept = read_batches(spark, batches, housing.SALES_SCHEMA).groupBy(*keys).agg(lowest).select("_row.*")
    keep_changes(kept, f"{state}/sales", f"{state}/checkpoint")
    return current_rows(spark, f"{state}/sales", housing.DUPLICATE_KEY, housing.SALES_SCHEMA)


def clean_incremental(spark: SparkSession, batches: str, state: str) -> DataFrame:
    """Keep the cleaned property table current as batches of sales arrive.

    Imputation and deduplication only relate sales of the same parcel, so each batch recleans
    exactly the parcels it touches, from all their sales so far, and their rows replace the earlier
    ones: a later sale can fill an earlier row's address or displace its kept row, and the result
    equals cleaning the whole table at once.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        sales = with_earlier_rows(batch, batch_id, f"{state}/sales", "parcel_id", ["unique_id"])
        append_changes(housing.clean(sales.drop("_batch")), batch_id, f"{state}/cleaned")

    run_stream(read_backlog(spark, batches, housing.SALES_SCHEMA), apply, f"{state}/checkpoint")
    schema = housing.clean(spark.createDataFrame([], housing.SALES_SCHEMA)).schema
    rows = read_changes(spark, f"{state}/cleaned", schema)
    last = rows.groupBy(F.col("parcel_id").alias("_parcel")).agg(F.max("_batch").alias("_last"))
    latest = rows.join(last, F.col("parcel_id").eqNullSafe(F.col("_parcel")) & (F.col("_batch") == F.col("_last")), "left_semi")
    return latest.drop("_batch").dropDuplicates(["unique_id"])
