"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstat.llm.tables import stored

#: Edges that a task ties to stars at once.
_TASK_EDGES = 1 << 18


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the edges (a, b) but the smallest of each component, and that smallest node."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = places[: len(a)], places[len(a) :]
    root = np.arange(len(nodes))
    while len(x):
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(root, root[root]):
            root = root[root]
        x, y = root[x], root[y]
        x, y = x[x != y], y[x != y]
    tied = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[tied], nodes[root[tied]]


def _tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of a task by stars that connect the same nodes."""
    a, b = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    held = 0
    for batch in batches:
        a, b = (np.concatenate([old, batch.column(n).to_numpy()]) for old, n in ((a, "a"), (b, "b")))
        if len(a) >= 2 * held + _TASK_EDGES:
            a, b = stars(a, b)
            held = len(a)
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in stars(a, b)], ["a", "b"])


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches, as (node, component).

    ``edges`` has the long columns a and b. Tasks first tie the edges they hold to stars, each with
    its share of them; where one share holds all, this is the result. Otherwise every round ties the
    larger neighbours of a node to its smallest neighbour and then the smaller ones, until each
    component is a star around its smallest node; each round's edges are written to the shared
    folder. Nodes without edges to others, and the smallest nodes themselves, are not in the result.
    """
    found = stored(edges.select("a", "b").filter("a <> b"), "edges")
    shares = -(-found.count() // _TASK_EDGES)
    current = stored(found.coalesce(max(1, shares)).mapInArrow(_tie, "a long, b long"), "edges")
    if shares <= 1:
        return current.selectExpr("a AS node", "b AS component")
    mark = _mark(current)
    while True:
        both = current.unionByName(current.selectExpr("b AS a", "a AS b"))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.filter("b > a").join(nearest, "a").selectExpr("b AS a", "m AS b").distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, "a").selectExpr("explode(array(struct(b AS a, m AS b), struct(a AS a, m AS b))) AS e")
        current = stored(smaller.select("e.*").filter("a <> b").distinct(), "edges")
        before, mark = mark, _mark(current)
        if mark == before:
            return current.selectExpr("a AS node", "b AS component")


def _mark(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)
