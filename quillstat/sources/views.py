"""Staged tables and published views."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quillstat.sources.versions import latest_version, list_tables, write_version


def stage_table(df: DataFrame, name: str, schema: StructType, location: str | None = None) -> DataFrame:
    """Stage ``df`` as a typed table called ``name``.

    Columns are taken by position, renamed and cast to ``schema`` (as ``INSERT ... SELECT``
    does). With ``location`` the rows are written as a new version there and read back, which
    cuts the lineage and survives lost executors; the temp view is replaced on every rerun.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"staging {name}: {len(df.columns)} columns for {len(schema.fields)} fields")
    typed = df.select(
        *[df[src].try_cast(field.dataType).alias(field.name) for src, field in zip(df.columns, schema.fields)]
    )
    if location is not None:
        path = write_version(typed, location)
        typed = typed.sparkSession.read.schema(schema).parquet(path)
    typed.createOrReplaceTempView(name)
    return typed


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` under ``name`` for this session, replacing an earlier view of that name, and
    read it back. :func:`store_views` publishes for later sessions."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def store_views(views: Mapping[str, DataFrame], location: str) -> None:
    """Publish views that outlast the session.

    The rows of each view are written as a new version of the table ``location/<name>``, and the
    catalog gets a view of that name over them, in place of an earlier one. All rows are written
    before the first view changes. Where the catalog itself ends with the application, as Spark's
    built-in one does, :func:`open_views` brings the views back from what is stored.
    """
    spark = None
    for name, df in views.items():
        spark = df.sparkSession
        write_version(df, f"{location.rstrip('/')}/{name}")
    if spark is not None:
        open_views(spark, location, list(views))


def open_views(spark: SparkSession, location: str, names: list[str] | None = None) -> list[str]:
    """Define the views stored under ``location`` (only ``names``, if given) in the session's
    catalog, each over its newest complete version, and return their names."""
    opened = []
    for name in names or list_tables(spark, location):
        path = latest_version(spark, f"{location.rstrip('/')}/{name}")
        if path:
            view, file = name.replace("`", "``"), path.replace("`", "``")
            spark.sql(f"CREATE OR REPLACE VIEW `{view}` AS SELECT * FROM parquet.`{file}`")
            opened.append(name)
    return opened
