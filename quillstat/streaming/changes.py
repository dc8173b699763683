"""Streams whose result is a table kept current by key.

What a stream has seen is held by Spark's own streaming state. Each micro-batch appends the rows it
changed, with its number, to a plain Parquet table, and of each key the row with the highest number
counts. A micro-batch that runs again after a failure appends equal rows, which changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quillstat.sources.versions import list_tables

#: Folders that a table of arrived rows is dealt to by its key, so that later reads open only some.
_BUCKETS = 64
#: Micro-batches that a backlog of files is taken in.
_BACKLOG = 6


def read_batches(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Stream the Parquet files of ``folder`` in arrival order, ``files_per_batch`` per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def read_backlog(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Stream the Parquet files of ``folder`` in arrival order, in at most ``_BACKLOG`` micro-batches
    however many files wait. For streams whose micro-batches look up earlier rows: the rows they
    read then grow with the input, not with its square."""
    files = len(spark.read.schema(schema).parquet(folder).inputFiles())
    return read_batches(spark, folder, schema, max(1, -(-files // _BACKLOG)))


def run_stream(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Apply every micro-batch that is available now; ``checkpoint`` keeps the progress for restarts."""
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer.foreachBatch(apply).trigger(availableNow=True).start().awaitTermination()


def append_changes(rows: DataFrame, batch_id: int, location: str) -> None:
    rows.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(location)


def keep_changes(changes: DataFrame, location: str, checkpoint: str) -> None:
    """Run a streaming aggregation and append each micro-batch's changed rows to ``location``."""
    run_stream(changes, lambda batch, batch_id: append_changes(batch, batch_id, location), checkpoint, "update")


def read_changes(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """All rows appended to ``location``, none if no micro-batch has run yet."""
    whole = StructType([*schema.fields, StructField("_batch", LongType())])
    root, _, name = location.rstrip("/").rpartition("/")
    if name not in list_tables(spark, root):
        return spark.createDataFrame([], whole)
    return spark.read.schema(whole).parquet(location)


def current_rows(spark: SparkSession, location: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """The current row of each key (nulls equal)."""
    last = F.max_by(F.struct(*schema.names), "_batch").alias("_row")
    return read_changes(spark, location, schema).groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(last).select("_row.*")


def with_earlier_rows(batch: DataFrame, batch_id: int, location: str, group: str, key: Sequence[str]) -> DataFrame:
    """Append a micro-batch's rows to ``location``, and return all rows up to it of the groups that
    it touches, with the number ``_batch`` of the micro-batch that brought them.

    ``key`` tells rows apart. Rows lie in folders by a hash of ``group``, and only those of the
    touched groups are read.
    """
    spark = batch.sparkSession
    bucket = F.pmod(F.xxhash64(group), F.lit(_BUCKETS)).cast("int").alias("_bucket")
    tagged = batch.select("*", F.lit(batch_id).cast("bigint").alias("_batch"), bucket)
    tagged.repartition("_bucket").write.partitionBy("_bucket").mode("append").parquet(location)
    touched = batch.select(F.col(group).alias("_g"), bucket).distinct()
    folders = [row[0] for row in touched.select("_bucket").distinct().collect()]
    if not folders:
        return tagged.drop("_bucket")
    rows = spark.read.schema(tagged.schema).parquet(location).where(F.col("_bucket").isin(folders) & (F.col("_batch") <= batch_id))
    return rows.join(touched.select("_g"), F.col(group).eqNullSafe(F.col("_g")), "left_semi").drop("_bucket").dropDuplicates(list(key))
