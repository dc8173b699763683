"""Table profiles: missing values, row and column counts, types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``n_missing`` (null, or NaN in float columns) and
    ``fraction`` = n_missing / rows. All columns are counted in a single pass.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        missing = F.col(f"`{f.name}`").isNull()
        if isinstance(f.dataType, (DoubleType, FloatType)):
            missing = missing | F.isnan(F.col(f"`{f.name}`"))
        aggs.append(F.count_if(missing).alias(f"_m{i}"))
    counts = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i}").alias("n_missing"))
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return counts.select("_rows", F.inline(entries)).select(
        "column_name",
        F.col("n_missing").cast("bigint").alias("n_missing"),
        F.try_divide(F.col("n_missing"), F.col("_rows")).cast("double").alias("fraction"),
    )


def table_profile(df: DataFrame, stage: str) -> DataFrame:
    """One row per column: ``stage``, ``column_name``, ``data_type`` (Spark's simple type name),
    ``n_rows`` and ``n_columns``.
    """
    entries = F.array(
        *[
            F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"))
            for f in df.schema.fields
        ]
    )
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(stage).alias("stage"),
        F.inline(entries),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
    ).select("stage", "column_name", "data_type", "n_rows", "n_columns")
