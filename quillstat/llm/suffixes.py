"""Long repeated passages through a sparse suffix array.

Only the suffixes that start at content-selected places are kept. Sorted by what follows, the
suffix that agrees longest with a given one stands next to it; a match is then extended to the
left of the two places as far as the words agree. Neighbours that agree longer on one side, but
too little in all, can hide a match of others; where that is possible, every passage around the
common beginning is compared with all others by its hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstat.llm.blocks import row_blocks, words_of
from quillstat.llm.repeats import anchors, listed, repeated_anchors
from quillstat.llm.tables import stored, text_key

_SUFFIX = "anchor long, following binary, preceding binary, text_key long, place int"


def _suffixes(texts: DataFrame, text: str, k: int, span: int) -> DataFrame:
    """The suffixes at repeated anchors with the words around them as 32-bit codes, at most
    ``span - k`` on each side; passages longer than that are joined from overlapping matches."""
    reach = span - k

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch, text):
                block = words_of(part.column(text))
                _, _, places, hashes = anchors(block, k, span)
                codes = (block.hashes >> np.uint64(32)).astype(">u4")
                edges = np.searchsorted(places, block.first)
                columns: list[list] = [[], [], [], [], []]
                keys = part.column("text_key").to_pylist()
                for row, own in enumerate(listed(part.column("hashes"))):
                    first, last = int(block.first[row]), int(block.first[row + 1])
                    at = slice(edges[row], edges[row + 1])
                    good = np.isin(hashes[at], own)
                    for place, value in zip(places[at][good].tolist(), hashes[at][good].view(np.int64).tolist()):
                        new = (value, codes[place + k : min(last, place + k + reach)].tobytes(), codes[max(first, place - reach) : place][::-1].tobytes(), keys[row], place - first)
                        for column, item in zip(columns, new):
                            column.append(item)
                kinds = [pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int32()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["anchor", "following", "preceding", "text_key", "place"])

    return texts.mapInArrow(run, _SUFFIX)


def common_prefix(a: bytes, b: bytes) -> int:
    """How many leading 32-bit codes agree."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size // 4
    x, y = np.frombuffer(a, ">u4", size // 4), np.frombuffer(b, ">u4", size // 4)
    return int(np.argmax(x != y))


_COMPARED = {
    "anchor": pa.int64(), "following": pa.binary(), "preceding": pa.binary(), "text_key": pa.int64(), "place": pa.int32(),
    "before": pa.int32(), "after": pa.int32(), "start": pa.int32(), "end": pa.int32(),
}


def _neighbours(k: int, span: int):
    """Compare each suffix with those beside it. Yields for each how many words before and after
    the anchor agree at most, and the span that matches, if any; then the first and last suffix
    of the task, which have their words set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        best = (0, 0, None, None)
        for batch in batches:
            found = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                new = (0, 0, None, None)
                if last is None:
                    first = row
                else:
                    if last[0] == row[0]:
                        after, before = common_prefix(last[1], row[1]), common_prefix(last[2], row[2])
                        long = before + k + after >= span
                        left, right = (before, after) if long else (None, None)
                        new = (before, after, left, right)
                        best = (max(best[0], before), max(best[1], after), *((max(best[2] or 0, left), max(best[3] or 0, right)) if long else best[2:]))
                    found.append(_compared(last, best, k))
                last, best = row, new
            yield _rows(found)
        if first is not None:
            ends = (first,) if last is first else (first, last)
            yield _rows([_compared(last, best, k), *((*row, None, None, None, None) for row in ends)])

    return run


def _compared(row: tuple, best: tuple, k: int) -> tuple:
    before, after, left, right = best
    place = row[4]
    span = (None, None) if left is None else (place - left, place + k + right)
    return (row[0], None, None, row[3], place, before, after, *span)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(_COMPARED)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _COMPARED.values())], list(_COMPARED))


def _matches(suffixes: DataFrame, order: tuple[str, str], k: int, span: int) -> DataFrame:
    """What neighbours have in common when sorted by anchor and ``order``.

    Suffixes are dealt by ranges of the whole sort key, so one very common anchor is spread over
    many tasks. Neighbours in different tasks are the tasks' first and last suffixes, two of
    each task, which are compared in the end.
    """
    keys = ["anchor", *order, "text_key", "place"]
    kinds = "anchor long, following binary, preceding binary, text_key long, place int, before int, after int, start int, end int"
    dealt = suffixes.repartitionByRange(*keys).sortWithinPartitions(*keys)
    found = stored(dealt.mapInArrow(_neighbours(k, span), kinds), f"matches-by-{order[0]}")
    ends = found.filter("following IS NOT NULL").select(*suffixes.columns)
    across = ends.repartition(1).sortWithinPartitions(*keys).mapInArrow(_neighbours(k, span), kinds)
    return found.unionByName(across).filter("following IS NULL").drop("following", "preceding")


def _hidden(suffixes: DataFrame, compared: DataFrame, k: int, span: int) -> DataFrame:
    """The spans of matches between suffixes that are neighbours in neither order.

    No match of a suffix reaches further than its neighbours agree on each side. Where that
    leaves room for more than the neighbours' own matches, every run of ``span`` words within
    that reach is compared by its hash with those of all suffixes of the anchor.
    """
    reach = span - k
    possible = compared.filter(f"before + after >= {reach}").withColumn(
        "open", F.expr(f"start IS NULL OR place - start < before OR end - place - {k} < after"))
    anchors_left = possible.filter("open").select("anchor").distinct()
    limits = possible.join(anchors_left, "anchor", "left_semi").select("text_key", "place", "before", "after", "open")
    left = F.explode(F.sequence(F.greatest(F.lit(0), reach - F.col("after")), F.least(F.lit(reach), F.col("before"))))
    runs = suffixes.join(limits, ["text_key", "place"]).select("*", left.alias("left")).select(
        F.expr(f"xxhash64(anchor, substring(preceding, 1, 4 * left), substring(following, 1, 4 * ({reach} - left)))").alias("hash"),
        "text_key", "place", (F.col("place") - F.col("left")).alias("start"), "open")
    source = F.col("text_key").bitwiseXOR(F.col("start").cast("long"))
    common = runs.select("hash", source.alias("source")).groupBy("hash").agg(F.min("source").alias("x"), F.max("source").alias("y"))
    found = runs.filter("open").drop("open").join(common.filter("x <> y").select("hash"), "hash", "left_semi")
    return found.groupBy("text_key", "place").agg(F.min("start").alias("start"), (F.max("start") + span).alias("end")).drop("place")


def repeated_passages(docs: DataFrame, text: str = "text", words: int = 50, k: int = 12) -> DataFrame:
    """Add ``passages``: the word spans (start, end) of at least ``words`` words that occur more
    than once in the corpus; overlapping spans are joined. Only documents with any are returned,
    with all their columns but the text.

    Suffixes are compared twice, sorted by the words that follow and by those that precede, and
    then run by run where neighbours can hide a match.
    Texts that occur in several rows are repeated as a whole. Null and empty texts have no
    passages.
    """
    source = docs.drop("text_key", "hashes", "passages").withColumn("text_key", text_key(text))
    texts = source.select("text_key", text)
    common = repeated_anchors(texts, text, k, words)
    once = texts.dropDuplicates(["text_key"]).join(common, "text_key")
    rows = stored(_suffixes(once, text, k, words), "suffixes")
    both = _matches(rows, ("following", "preceding"), k, words).unionByName(_matches(rows, ("preceding", "following"), k, words))
    most = [f(c).alias(c) for f, c in ((F.max, "before"), (F.max, "after"), (F.min, "start"), (F.max, "end"))]
    compared = stored(both.groupBy("anchor", "text_key", "place").agg(*most), "compared")
    spans = compared.filter("start IS NOT NULL").select("text_key", "start", "end").unionByName(_hidden(rows, compared, k, words))
    length = F.size(F.expr(rf"regexp_extract_all({text}, '[^\\x20\\x09-\\x0D]+', 0)"))
    copied = texts.groupBy("text_key").agg(F.count("*").alias("n"), F.any_value(length).alias("end"))
    whole = copied.filter(F.col("text_key").isNotNull() & (F.col("n") > 1) & (F.col("end") >= words)).select("text_key", F.lit(0).alias("start"), "end")
    grouped = spans.unionByName(whole).distinct().groupBy("text_key").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    merged = F.expr("""
        aggregate(spans, CAST(array() AS array<struct<start:int,end:int>>), (done, s) ->
            CASE WHEN size(done) > 0 AND element_at(done, -1).end >= s.start
                 THEN concat(slice(done, 1, size(done) - 1),
                             array(struct(element_at(done, -1).start AS start, greatest(element_at(done, -1).end, s.end) AS end)))
                 ELSE concat(done, array(s)) END)""")
    return source.drop(text).join(grouped.select("text_key", merged.alias("passages")), "text_key").drop("text_key")
