"""Exchanging tables as CSV: any number of files of any size, with line breaks inside fields.

A line break inside double quotes belongs to the field, so whether a line begins a record depends
on all quotes before it in its file. Files are nevertheless read in splits, not whole: a first pass
counts the lines and quotes of each split, adding these up along a file tells for every split
whether it begins inside a field, and a second pass then puts the records of each split together.
Only a record that crosses a split's border is gathered from its pieces.

Each file's first record is its header, and columns are found by name, not by position.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillstat.session import reliable_checkpoint
from quillstat.sources.versions import latest_version, write_version

#: Quotes are doubled inside quoted fields, blanks belong to the values, and line breaks stay as they are.
_DIALECT = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "multiLine": "true"}


#: Text bytes of lines that a Python worker takes apart at once; a longer line is taken alone.
_PART_BYTES = 1 << 20


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The parts of a batch that come from one split each, with about ``_PART_BYTES`` of text at most."""
    parts = np.cumsum(pc.binary_length(batch.column("value")).to_numpy(zero_copy_only=False), dtype=np.int64) // _PART_BYTES
    changes = parts[1:] != parts[:-1]
    for name in ("_file", "_block"):
        values = batch.column(name)
        changes |= pc.not_equal(values.slice(1), values.slice(0, len(changes))).to_numpy(zero_copy_only=False)
    cuts = [0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def _inside(lines: pa.Array, odd: int) -> tuple[np.ndarray, int]:
    """1 for each line that begins inside a quoted field, and whether the next one would;
    ``odd`` tells it of the first."""
    quotes = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)
    after = (odd + np.cumsum(quotes)) % 2
    return np.append(odd, after[:-1]), int(after[-1])


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each split its number of lines, whether its quotes are odd in number, and the last line
    that begins a record if the split begins outside (``last0``) or inside (``last1``) a field.
    The split at a file's beginning also gives the file's first record."""
    now = None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([now], pa.schema(
            [("_file", pa.string()), ("_block", pa.int64()), ("n", pa.int64()), ("odd", pa.int32()), ("last0", pa.int64()), ("last1", pa.int64()), ("header", pa.string())]))

    for batch in batches:
        for run in _runs(batch):
            file, block = run.column("_file")[0].as_py(), run.column("_block")[0].as_py()
            if now is None or (now["_file"], now["_block"]) != (file, block):
                if now:
                    yield row()
                now, open_header = {"_file": file, "_block": block, "n": 0, "odd": 0, "last0": None, "last1": None, "header": None}, block == 0
            inside, odd = _inside(run.column("value"), now["odd"])
            for kind in (0, 1):
                at = np.flatnonzero(inside == kind)
                if len(at):
                    now[f"last{kind}"] = now["n"] + int(at[-1])
            if open_header:
                begins = np.flatnonzero(inside == 0)
                begins = begins[begins + now["n"] > 0]
                more = run.column("value").slice(0, int(begins[0]) if len(begins) else run.num_rows).to_pylist()
                now["header"] = "\n".join(([] if now["header"] is None else [now["header"]]) + more)
                open_header = not len(begins)
            now["n"] += run.num_rows
            now["odd"] = odd
    if now:
        yield row()


def _splits(lines: DataFrame) -> DataFrame:
    """For each split: a short name of its file (``_short``), the lines before it in that file
    (``before``), whether it begins inside a field (``odd``) or ends so (``cut``), and the line
    where the record open at its begin starts (``origin``)."""
    schema = "_file string, _block long, n long, odd int, last0 long, last1 long, header string"
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    placed = lines.mapInArrow(_summarise, schema).select(
        "_file", F.monotonically_increasing_id().alias("_id"), "_block", "n", "last0", "last1", "header", F.col("odd").alias("_quotes"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), (F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2).cast("int").alias("odd"))
    last = placed.withColumn("_last", F.col("before") + F.when(F.col("odd") == 0, F.col("last0")).otherwise(F.col("last1")))
    return reliable_checkpoint(last.select(
        "_file", F.min("_id").over(Window.partitionBy("_file")).cast("string").alias("_short"), "_block", "before", "odd", ((F.col("odd") + F.col("_quotes")) % 2 == 1).alias("cut"),
        F.last("_last", ignorenulls=True).over(earlier).alias("origin"), "header"))


def _joined(lines: pa.Array, cuts: np.ndarray) -> pa.Array:
    """The lines from each of ``cuts`` to the next as one text."""
    if cuts[-1] - cuts[0] == len(cuts) - 1:
        return lines.slice(cuts[0], len(cuts) - 1)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), lines), "\n")


def _assemble(crossing: bool):
    """Put the lines of each split together to records, as (file, line, block, record).

    ``crossing`` chooses between the records that lie in their split and the pieces of others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # ``held`` has the lines of a record that goes on in the next part, ``piece`` tells that it began in an earlier split.
        split, inside_now, at, start, held, piece = None, 0, 0, 0, [], False

        def found(starts: np.ndarray, records: pa.Array) -> pa.RecordBatch:
            file, block = (pa.repeat(value, len(starts)) for value in split)
            return pa.RecordBatch.from_arrays([file, pa.array(starts + 1), block, records.cast(pa.string())], ["_file", "_line", "_block", "_record"])

        def done(is_piece: bool) -> Iterator[pa.RecordBatch]:
            if held and is_piece == crossing:
                yield found(np.array([start], np.int64), pa.array(["\n".join(held)]))
            held.clear()

        for batch in batches:
            for part in _runs(batch):
                first = {n: part.column(n)[0].as_py() for n in ("_file", "_block", "before", "odd", "origin")}
                if first["before"] is None:
                    raise ValueError("the files or the size of their splits changed while they were read")
                if split != (first["_file"], first["_block"]):
                    yield from done(True)
                    split, inside_now, at = (first["_file"], first["_block"]), first["odd"], first["before"]
                    start, piece = (first["origin"], True) if inside_now else (at, False)
                lines = part.column("value")
                inside, inside_now = _inside(lines, inside_now)
                begins = np.flatnonzero(inside == 0)
                held += lines.slice(0, begins[0] if len(begins) else len(lines)).to_pylist()
                if len(begins) or not inside_now:
                    yield from done(piece)
                    piece = False
                if len(begins):
                    ends = begins if inside_now else np.append(begins, len(lines))
                    if len(ends) > 1 and not crossing:
                        yield found(at + ends[:-1] if inside_now else at + begins, _joined(lines, ends))
                    if inside_now:
                        start = at + int(begins[-1])
                        held += lines.slice(begins[-1]).to_pylist()
                at += len(lines)
        yield from done(True)

    return run


def read_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The records of the CSV files under ``path`` as text, and the files' headers.

    Records have the columns _file, _line (that of the record's first line, from 1) and _record,
    headers _file and _header. Records end with a line feed, with or without a carriage return
    before it. No file is read by one task.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"))
    splits = _splits(lines)
    schema = "_file string, _line long, _block long, _record string"
    # One row for each split. The short name stands for the file's path, which can be longer than a line, until records are complete.
    placed = lines.join(F.broadcast(splits.drop("header")), ["_file", "_block"], "left").select(
        "value", F.coalesce("_short", "_file").alias("_file"), "_block", "before", "odd", "origin", "cut")
    records = placed.drop("cut").mapInArrow(_assemble(False), schema).drop("_block")
    if not splits.filter("cut").isEmpty():
        pieces = placed.filter("cut OR odd = 1").drop("cut").mapInArrow(_assemble(True), schema)
        joined = pieces.groupBy("_file", "_line").agg(F.array_sort(F.collect_list(F.struct("_block", "_record"))).alias("_pieces"))
        records = records.unionByName(joined.select("_file", "_line", F.array_join("_pieces._record", "\n").alias("_record")))
    paths = splits.filter("header IS NOT NULL").select("_file", "_short")
    records = records.withColumnRenamed("_file", "_short").join(F.broadcast(paths), "_short").select("_file", "_line", "_record")

    def ended(name: str) -> Column:
        text = F.col(name)
        return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)

    headers = splits.filter("header IS NOT NULL").select("_file", F.regexp_replace(ended("header"), "^\ufeff", "").alias("_header"))
    return records.withColumn("_record", ended("_record")), headers


def _fields(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Every record but the headers as (_file, _line, _values), and for each file the position of
    each name in its header."""
    records, headers = read_records(spark, path)
    commas = F.length("_header") - F.length(F.replace("_header", F.lit(","), F.lit("")))
    width = (headers.agg(F.max(commas)).first()[0] or 0) + 1
    schema = ", ".join(f"_c{i} string" for i in range(width))

    def values(text: str) -> Column:
        parsed = F.from_csv(text, schema, _DIALECT)
        return F.array(*[parsed[f"_c{i}"] for i in range(width)])

    named = F.filter(F.transform(values("_header"), lambda v, i: F.struct(v.alias("k"), i.alias("v"))), lambda e: e["k"].isNotNull())
    # Of columns with the same name, the first counts.
    first = F.filter(named, lambda e: e["v"] == F.array_position(F.transform(values("_header"), lambda v: F.coalesce(v, F.lit(""))), e["k"]) - 1)
    return records.where("_line > 1").select("_file", "_line", values("_record").alias("_values")), headers.select("_file", F.map_from_entries(first).alias("_positions"))


def _places(columns: Sequence[str]) -> Column:
    """The positions of ``columns`` in a file, looked up once for the file and not for every record."""
    return F.array(*[F.col("_positions")[F.lit(c)] for c in columns]).alias("_places")


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    file_name_col: str = "source_file",
    line_col: str = "line_no",
) -> DataFrame:
    """Read every CSV file under ``folder``, aligning ``columns`` by each file's header.

    Returns the target ``columns`` as text (empty fields are null, and columns that a file
    lacks), the file name and the number of the record's first line in the file (the header is
    line 1). Repeated header lines and blank lines are ordinary records.
    """
    values, positions = _fields(spark, folder)
    name = F.url_decode(F.replace(F.substring_index("_file", "/", -1), F.lit("+"), F.lit("%2B")))
    files = positions.select("_file", _places(columns), name.alias("_name"))  # one row for each file
    picked = [F.get("_values", F.col("_places")[i]).alias(c) for i, c in enumerate(columns)]
    return values.join(F.broadcast(files), "_file").select(*picked, F.col("_name").alias(file_name_col), F.col("_line").alias(line_col))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, date_format: str | None = None) -> DataFrame:
    """Read CSV files with headers under a declared schema.

    Every file must have all columns of ``schema``, in any order. Empty fields, and text that a
    column's type cannot hold, are null.
    """
    values, positions = _fields(spark, path)
    names = F.array(*[F.lit(c) for c in schema.names])
    lacking = positions.select("_file", F.array_except(names, F.map_keys("_positions")).alias("missing")).filter(F.size("missing") > 0).first()
    if lacking:
        raise ValueError(f"{lacking['_file']} has no column {', '.join(lacking['missing'])}")

    def typed(place: int, field: T.StructField) -> Column:
        text = F.get("_values", F.col("_places")[place])
        if date_format and isinstance(field.dataType, T.DateType):
            return F.try_to_date(text, date_format).alias(field.name)
        return text.try_cast(field.dataType).alias(field.name)

    files = positions.select("_file", _places(schema.names))
    return values.join(F.broadcast(files), "_file").select(*[typed(i, field) for i, field in enumerate(schema.fields)])


def write_csv_table(df: DataFrame, location: str) -> str:
    """Write ``df``, whose columns have simple types, as a CSV table in a new version folder.

    All tasks write part files in parallel, each with a header line; readers treat the folder as
    one table. Fields with a comma, a double quote, a line break or a blank at an end stand in
    double quotes, and nulls are empty fields.
    """

    def quoted(text: Column) -> Column:
        return F.when(text.rlike(r'[,"\r\n]|^\s|\s\z'), F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)

    header = F.concat_ws(",", *[quoted(F.lit(c)) for c in df.columns])
    texts = [df[c].cast("string") for c in df.columns]
    # Spark's own writer leaves blanks at a field's end without quotes. Other records are left to it, as it is much faster.
    blank_ends = [reduce(or_, [end(F.lit(blank)) for blank in " \t\v\f" for end in (text.startswith, text.endswith)])
                  for text, field in zip(texts, df.schema) if not isinstance(field.dataType, T.NumericType)]
    record = F.when(F.greatest(F.lit(False), F.lit(False), *blank_ends), F.concat_ws(",", F.transform(F.array(*texts), lambda text: F.coalesce(quoted(text), F.lit(""))))).otherwise(
        F.to_csv(F.struct(*[text.alias(f"_c{i}") for i, text in enumerate(texts)]), _DIALECT | {"nullValue": "", "emptyValue": "", "comment": "\0"}))
    is_first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0  # of its task, which writes one file
    lines = df.select(F.concat(F.when(is_first, F.concat(header, F.lit("\n"))).otherwise(F.lit("")), record).alias("value"))
    spark = df.sparkSession
    path = write_version(lines, location, fmt="text", lineSep="\n", maxRecordsPerFile="0")
    if spark.read.text(path).isEmpty():
        spark.range(1).select(header.alias("value")).write.mode("append").text(path)
    return path


def read_csv_table(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Read the newest CSV table written by :func:`write_csv_table` under ``location``."""
    path = latest_version(spark, location)
    if path is None:
        raise FileNotFoundError(f"no complete version under {location}")
    return read_csv(spark, path, schema)


def import_csv(spark: SparkSession, folder: str, location: str, schema: T.StructType) -> DataFrame:
    """Take over the CSV files that another tool wrote to ``folder``: write their rows as a CSV
    table under ``location`` and read that back."""
    write_csv_table(read_csv(spark, folder, schema), location)
    return read_csv_table(spark, location, schema)
