"""Parquet tables addressed by folder and name."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def is_inside(path: str, folder: str) -> bool:
    """Whether ``path`` is ``folder`` or lies in it; a ``file:`` scheme makes no difference."""
    plain = [re.sub(r"^file:/+", "/", p).rstrip("/") + "/" for p in (path, folder)]
    return plain[0].startswith(plain[1])


def read_table(spark: SparkSession, base: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` stored as Parquet under folder ``base``.

    With ``schema`` the declared types are applied by the reader (columns are matched by
    name), so a file with a drifted layout fails instead of being silently reinterpreted.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))
