"""Dropping shared lines, against a plain version. All texts are made up for the tests."""

import collections
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quillstat.llm import repeated_lines


def plain(rows, least_length, least_documents):
    """The expected (id, text, lines, dropped) of every row."""

    def key(line):
        line = line.strip(" \t\n\v\f\r")
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line)

    holders = collections.defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if doc is None else doc)
    result = collections.Counter()
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [
            x for x in lines
            if len(key(x)) < least_length or len(holders[key(x)]) < least_documents or max(holders[key(x)]) == (-1 if doc is None else doc)
        ]
        result[doc, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    return result


@pytest.mark.parametrize("ranges", [1, 7, 40])
def test_matches_the_plain_version(spark, ranges):
    rng = random.Random(ranges)
    pool = [f"Shared line number {i} É" + "x" * rng.randrange(20) for i in range(60)] + ["short", "", "  "]
    rows = []
    for doc in range(300):
        lines = rng.choices(pool, weights=range(1, len(pool) + 1), k=rng.randrange(1, 9))
        lines = [rng.choice((x, x.upper() if x.isascii() else x, f" {x}\t\r")) for x in lines]
        rows.append((doc, "\n".join([*lines, *["A very common line of all documents"] * rng.randrange(3)])))
    rows += [(None, rows[5][1]), (None, None), (300, ""), (301, None), (302, "\n\n"), rows[7], rows[7], (9, "Another text\nA very common line of all documents")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = repeated_lines.remove_repeated_lines(docs, least_length=20).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert collections.Counter(map(tuple, found)) == plain(rows, 20, 5)


@pytest.mark.parametrize("size", [1, 2, 3, 50])
def test_a_range_gives_the_same_however_its_rows_are_batched(size):
    rows = [(h, 100 - d, place) for h, n in ((1, 6), (2, 1), (3, 4), (4, 5), (5, 9), (6, 3)) for d in range(n) for place in range(1 + d % 2)]
    arrays = [pa.array(x) for x in zip(*[(d, 0, 2, p, h, 0) for h, d, p in rows])]
    arrays[2], arrays[3] = arrays[2].cast("int32"), arrays[3].cast("int32")
    whole = pa.RecordBatch.from_arrays(arrays, ["doc", "text_key", "n_lines", "line", "hash", "hash2"])
    parts = [whole.slice(i, size) for i in range(0, len(rows), size)]
    found = pa.Table.from_batches(repeated_lines._later_documents(5)(parts)).to_pylist()
    dropped = {(r["hash"], r["doc"], r["line"]) for r in found if not r["open"]}
    assert dropped == {(h, d, p) for h, d, p in rows if h in (4, 5) and d < 100}
    assert {(r["hash"], r["doc"]) for r in found if r["line"] is None} == {(1, d) for d in range(96, 101)} | {(6, d) for d in range(98, 101)}
    assert {(r["hash"], r["doc"], r["line"]) for r in found if r["open"] and r["line"] is not None} == {
        (h, d, p) for h, d, p in rows if h == 1 or h == 6 and d < 100}


def test_other_columns_stay_and_empty_tables_work(spark):
    rows = [(str(i), "the same long line", i, "kept") for i in range(6)]
    docs = spark.createDataFrame(rows, "name string, body string, hash long, keep string")
    found = repeated_lines.remove_repeated_lines(docs, "name", "body", least_length=5)
    assert found.columns == ["name", "body", "hash", "keep", "n_lines", "n_dropped"]
    assert {r["name"] for r in found.filter("n_dropped = 0").collect()} == {"5"}
    assert repeated_lines.remove_repeated_lines(docs.filter(F.lit(False)), "name", "body").count() == 0
