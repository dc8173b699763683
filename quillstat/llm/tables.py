"""Reading inputs, and intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillstat.session import work_dir
from quillstat.sources.tables import read_table


#: Rows up to which a table of a few numbers a row may be broadcast.
BROADCAST_ROWS = 1_000_000


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back: later jobs read the
    files, so a lost executor costs no recomputation of what came before."""
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(nullable(df.schema)).parquet(path)


def small(df: DataFrame) -> DataFrame:
    """``df``, a stored table of a few numbers a row, marked for broadcast if its row count
    allows; otherwise joins with it shuffle."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema])


def text_key(column: str = "text"):
    """A 64-bit key of a text's content; rows with equal texts share it, null has none."""
    return F.when(F.col(column).isNotNull(), F.xxhash64(F.col(column)))


def fold(column: str, folds: int):
    """The crc32 remainder that deals rows into training and held-out folds."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, keep, per_class: int, id_column: str = "doc_id"
) -> DataFrame:
    """At most ``per_class`` labelled documents of each class, chosen by a hash of the id.

    ``keep`` is a condition on the id that admits rows for learning. The result has the
    columns text and label.
    """
    usable = labels.filter(F.col(label).isin(0, 1) & F.col(id_column).isNotNull() & keep)
    usable = usable.groupBy(id_column).agg(F.max(label).cast("int").alias("label"))
    chosen = None
    for value in (0, 1):
        part = usable.filter(F.col("label") == value).orderBy(F.xxhash64(id_column), id_column).limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select(F.col(id_column), F.col("text"))
    return texts.join(F.broadcast(chosen), id_column).select("text", "label")
