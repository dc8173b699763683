"""Dropping lines that many documents share, without moving their text.

Every long line becomes a row of its hash, its document and its place. These rows are dealt by
ranges of (hash, document from the latest, place), so equal lines follow each other, and a very
common line spans as many ranges as it fills. Each task streams through its range: the first
document of a hash keeps the line, the places in all others are returned. Only the first and last
hash of a range can go on in another one; for these the ranges' first documents are compared.
What results is a compressed bitmap for each document that loses lines.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillstat.llm.blocks import row_blocks
from quillstat.llm.tables import nullable, small, stored, text_key

_BLANKS = " \t\n\v\f\r"


def _hashed_lines(docs: DataFrame, least_length: int) -> DataFrame:
    """A row for each line with a long enough key. ``docs`` has doc, text_key and text."""
    fields = docs.select("doc", "text_key").selectExpr("*", "0 AS n_lines", "0 AS line", "0L AS hash", "0L AS hash2")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch, "text"):
                rows, sizes, places, digests = [], [], [], []
                for row, text in enumerate(part.column("text").to_pylist()):
                    lines = text.split("\n")
                    sizes.append(len(lines))
                    for place, line in enumerate(lines):
                        key = line.strip(_BLANKS)
                        if len(key) >= least_length:
                            rows.append(row)
                            places.append(place)
                            digests.append(blake2b(key.encode().lower(), digest_size=16).digest())
                hashes = np.frombuffer(b"".join(digests), dtype=np.int64).reshape(-1, 2)
                at = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc").take(at), part.column("text_key").take(at), pa.array(sizes, pa.int32()).take(at),
                     pa.array(places, pa.int32()), pa.array(hashes[:, 0]), pa.array(hashes[:, 1])],
                    ["doc", "text_key", "n_lines", "line", "hash", "hash2"],
                )

    return docs.mapInArrow(run, nullable(fields.schema))


def _differs(values: pa.Array) -> np.ndarray:
    """Whether each value but the first differs from the one before; null equals null."""
    here, before = values.slice(1), values.slice(0, len(values) - 1)
    unlike = pc.fill_null(pc.not_equal(here, before), pc.xor(pc.is_null(here), pc.is_null(before)))
    return unlike.to_numpy(zero_copy_only=False)


def _later_documents(least: int):
    """A pass over one sorted range that returns the lines to drop.

    Rows of the range's first hash, and those of the last one while it has fewer than ``least``
    documents, are marked ``open``. Rows without a line name the first documents of these two.
    """

    def rows(batch: pa.RecordBatch, chosen: np.ndarray, is_open: bool, name_only: bool = False) -> pa.RecordBatch:
        part = batch.filter(pa.array(chosen))
        line = pa.nulls(part.num_rows, pa.int32()) if name_only else part.column("line")
        flag = pa.array(np.full(part.num_rows, is_open))
        kept = [part.column(n) for n in ("doc", "text_key", "n_lines")]
        return pa.RecordBatch.from_arrays([*kept, line, part.column("hash"), part.column("hash2"), flag], [*batch.schema.names, "open"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first, count = None, True, 0
        names: list[pa.RecordBatch] = []
        waiting: list[tuple[pa.RecordBatch, np.ndarray]] = []
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            columns = {c: pa.concat_arrays([(last or batch.slice(0, 1)).column(c), batch.column(c)]) for c in ("hash", "hash2", "doc")}
            new = _differs(columns["hash"]) | _differs(columns["hash2"])
            change = new | _differs(columns["doc"])
            change[0] |= last is None
            starts = np.flatnonzero(new)
            group = np.cumsum(new)
            seen = np.cumsum(change)
            nth = seen - np.maximum.accumulate(np.where(new, seen - 1, -count))
            known = nth[np.append(starts, n)[group] - 1] >= least
            edge = (group == 0) & first
            going_on = group == len(starts)
            if waiting and (known[0] or len(starts)):
                if known[0]:
                    yield from (rows(*held, False) for held in waiting)
                waiting = []
            if len(starts):
                names = []
            yield rows(batch, edge, True)
            yield rows(batch, ~edge & known & (nth > 1), False)
            waiting.append((batch, ~edge & going_on & ~known & (nth > 1)))
            named = change & (nth <= least)
            yield rows(batch, named & edge, True, True)
            names.append(rows(batch, named & going_on & ~edge, True, True))
            first, count, last = first and not len(starts), int(nth[-1]), batch.slice(n - 1)
        yield from names
        yield from (rows(*held, True) for held in waiting)

    return run


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for size, lines in zip(batch.column("n_lines").to_pylist(), batch.column("lines").to_pylist()):
            bits = np.ones(size, dtype=bool)
            bits[lines] = False
            keep.append(zlib.compress(np.packbits(bits).tobytes()))
        dropped = pc.cast(pc.list_value_length(batch.column("lines")), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), batch.column("text_key"), dropped, pa.array(keep, pa.binary())], ["doc", "text_key", "n_dropped", "keep"])


def keep_bitmaps(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", least_length: int = 40, least_documents: int = 5
) -> DataFrame:
    """Which lines stay, for each document that loses any, as (doc, text_key, n_dropped, keep).

    A line's key is the line without blanks at its ends and with A-Z in lower case. A key of at
    least ``least_length`` characters found in ``least_documents`` documents or more stays only in
    the one with the largest id. ``keep`` is a zlib-compressed bitmap, most significant bit first,
    with a set bit for each line that stays; ``text_key`` is a hash of the text.

    Rows with the same id are one document: a line repeated among them counts once and stays in all
    of them or none. A null id is an id of its own, below all others. A null text is an empty line.
    """
    texts = docs.select(F.col(id_column).alias("doc"), F.coalesce(text, F.lit("")).alias("text")).withColumn("text_key", text_key())
    lines = stored(_hashed_lines(texts, least_length), "lines")
    order = [F.col("hash"), F.col("hash2"), F.col("doc").desc_nulls_last(), F.col("text_key"), F.col("line")]
    dealt = lines.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = nullable(lines.withColumn("open", F.lit(True)).schema)
    found = stored(dealt.mapInArrow(_later_documents(least_documents), schema), "repeated-lines")
    edges = (
        found.filter("line IS NULL").groupBy("hash", "hash2")
        .agg(F.max("doc").alias("latest"), F.count_distinct(F.struct("doc")).alias("n"))
        .filter(F.col("n") >= least_documents)
    )
    # Two hashes for each range at most.
    settled = found.filter("open AND line IS NOT NULL").join(F.broadcast(edges), ["hash", "hash2"]).filter("NOT doc <=> latest")
    columns = ["doc", "text_key", "n_lines", "line"]
    dropped = found.filter("NOT open").select(columns).unionByName(settled.select(columns))
    lists = dropped.groupBy("doc", "text_key").agg(F.max("n_lines").alias("n_lines"), F.collect_set("line").alias("lines"))
    schema = lists.selectExpr("doc", "text_key", "0L AS n_dropped", "CAST('' AS binary) AS keep").schema
    return stored(lists.mapInArrow(_bitmaps, nullable(schema)), "keep-bitmaps")


@F.pandas_udf(T.StringType())
def _kept_lines(texts: pd.Series, keep: pd.Series) -> pd.Series:
    kept = []
    for text, bitmap in zip(texts, keep):
        if bitmap is not None:
            lines = text.split("\n")
            bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), dtype=np.uint8), count=len(lines))
            text = "\n".join([lines[i] for i in np.flatnonzero(bits)])
        kept.append(text)
    return pd.Series(kept, dtype=object)


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text: str = "text", **limits: int) -> DataFrame:
    """``docs`` with only the lines that stay in ``text``, and how many there were (``n_lines``)
    and went (``n_dropped``). Other columns stay, unless they have these two names.

    The lines and ``limits`` are those of ``keep_bitmaps``. A null text becomes an empty one.
    """
    keep = small(keep_bitmaps(docs, id_column, text, **limits).toDF("_doc", "_text_key", "_n_dropped", "_keep"))
    whole = docs.drop("n_lines", "n_dropped").withColumn(text, F.coalesce(text, F.lit("")))
    joined = whole.join(keep, F.col(id_column).eqNullSafe(F.col("_doc")) & (text_key(text) == F.col("_text_key")), "left")
    changed = _kept_lines(F.when(F.col("_keep").isNotNull(), F.col(text)), "_keep")
    return joined.select(
        *[F.coalesce(changed, text).alias(text) if c == text else F.col(c) for c in whole.columns],
        (F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.coalesce("_n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )
