"""Exact search for the vectors with the highest inner products, as a Voronoi join.

One more component makes all data vectors equally long, so the highest inner product is the
smallest distance. Pivots divide queries and data into Voronoi cells. From each cell's summary
(the widest query distance, the closest data distances) follows how far the wanted neighbours of
its queries can lie, and so which data can matter to a group of cells: only those are sent to
it. Each group meets its data in blocks of bounded size and the blocks' best are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillstat.llm.tables import stored


def whole_vectors(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """Turn the components into floor(scale * x); vectors that are null or hold null or
    non-finite components are left out."""
    good = F.forall(column, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vectors.filter(F.col(column).isNotNull() & good).withColumn(
        column, F.transform(column, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long")))


def _matrix(rows, size: int) -> np.ndarray:
    """Vectors as rows of whole numbers, shorter ones filled with zeros."""
    out = np.zeros((len(rows), size), dtype=np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def _with_cells(df: DataFrame, pivots: np.ndarray, longest: float, is_query: bool) -> DataFrame:
    """Add the nearest pivot (``cell``) and the distance to it."""
    size = pivots.shape[1] - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("vector").to_pylist(), size).astype(np.float64)
            squares = (points**2).sum(axis=1)
            extra = np.zeros(len(points)) if is_query else np.sqrt(np.maximum(longest - squares, 0))
            points = np.column_stack([points, extra])
            apart = (points**2).sum(axis=1)[:, None] - 2 * points @ pivots.T + (pivots**2).sum(axis=1)
            cells = apart.argmin(axis=1) if len(points) else np.empty(0, dtype=np.int64)
            distance = np.sqrt(np.maximum(apart[np.arange(len(points)), cells], 0))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int32()), pa.array(distance)], [*batch.schema.names, "cell", "distance"])

    schema = df.select("*", F.lit(0).alias("cell"), F.lit(0.0).alias("distance")).schema
    return df.mapInArrow(run, schema)


def _reach(pivots: np.ndarray, widest: dict[int, float], closest: list[tuple[int, int, float]], wanted: int) -> dict[int, np.ndarray]:
    """For each query cell, the least distance from its own pivot that data of every cell must
    have to be able to matter. ``closest`` has (cell, id, distance) of data near their pivots;
    ``wanted`` different ids must lie within the bound, as rows with a query's id are no result."""
    apart = np.sqrt(((pivots[:, None, :] - pivots[None]) ** 2).sum(axis=2))
    slack = 1e-6 * (1 + apart.max())
    limits = {}
    for cell, radius in widest.items():
        nearest: dict[int, float] = {}
        for other, own, distance in closest:
            nearest[own] = min(nearest.get(own, np.inf), radius + apart[cell, other] + distance)
        upper = sorted(nearest.values())
        bound = upper[wanted - 1] if len(upper) >= wanted else np.inf
        limits[cell] = apart[cell] - radius - bound - slack
    return limits


def _best(queries: pd.DataFrame, data: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best rows of a block of data for each query of a group, ties to smaller ids."""
    none = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
    if not len(queries) or not len(data):
        return none
    data = data.sort_values("id", ignore_index=True)
    size = max(map(len, [*queries.vector, *data.vector]))
    q, x = _matrix(queries.vector, size), _matrix(data.vector, size)
    exact = float(np.abs(q).max(initial=0)) * float(np.abs(x).max(initial=0)) * size < 2**52
    ids, found = data.id.to_numpy(), []
    for query, own in zip(q, queries.id):
        scores = (x.astype(np.float64) @ query if exact else x @ query).astype(np.int64)
        scores, places = scores[ids != own], np.flatnonzero(ids != own)
        if len(scores) > k:
            least = np.partition(scores, len(scores) - k)[len(scores) - k]
            keep = np.concatenate([np.flatnonzero(scores > least), np.flatnonzero(scores == least)])[:k]
            scores, places = scores[keep], places[keep]
        found.append(pd.DataFrame({"query_id": own, "vec_id": ids[places], "score": scores}))
    return pd.concat(found, ignore_index=True).astype("int64")


def highest_products(
    vectors: DataFrame, is_query, k: int = 5, id_column: str = "vec_id", column: str = "embedding", pivots: int = 64, group: int = 1024, block: int = 20_000
) -> DataFrame:
    """The ``k`` other vectors with the highest inner products for each query vector.

    ``vectors`` holds whole-number vectors; ``is_query`` is the condition that selects queries.
    Returns query_id, rank (from 1), vec_id and score, ties to the smaller id, fewer rows where
    there are fewer vectors. A shorter vector counts as filled up with zeros. Rows with an id
    of null are left out; rows that repeat a query's id are one query and never its result.
    """
    spark = vectors.sparkSession
    rows = vectors.filter(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(column).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = stored(rows, "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    total, size, longest = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    chosen = _matrix([r["vector"] for r in rows.orderBy(F.xxhash64("id"), "id").limit(pivots).collect()], size).astype(np.float64)
    chosen = np.unique(np.column_stack([chosen, np.sqrt(np.maximum(longest - (chosen**2).sum(axis=1), 0))]), axis=0)
    queries = rows.filter("is_query").groupBy("id").agg(F.min("vector").alias("vector"))
    queries = stored(_with_cells(queries, chosen, longest, True), "query-cells")
    data = stored(_with_cells(rows.select("id", "vector"), chosen, longest, False), "data-cells")

    cells = {r["cell"]: (r["r"], r["n"]) for r in queries.groupBy("cell").agg(F.max("distance").alias("r"), F.count("*").alias("n")).collect()}
    near = data.groupBy("cell", "id").agg(F.min("distance").alias("distance"))
    near = near.withColumn("at", F.row_number().over(Window.partitionBy("cell").orderBy("distance"))).filter(F.col("at") <= k + 1)
    closest = [(r["cell"], r["id"], r["distance"]) for r in near.collect()]
    limits = _reach(chosen, {c: r for c, (r, _) in cells.items()}, closest, k + 1)
    groups, of_cell, filled = [np.full(len(chosen), np.inf)], [], 0
    for cell, (_, count) in sorted(cells.items()):
        if filled and filled + count > group:
            groups.append(np.full(len(chosen), np.inf))
            filled = 0
        groups[-1] = np.minimum(groups[-1], limits[cell])
        of_cell.append((cell, len(groups) - 1, -(-count // group)))
        filled += count
    reach = [(c, g, float(least[c])) for g, least in enumerate(groups) for c in range(len(chosen)) if np.isfinite(least[c]) or least[c] < 0]
    wide = spark.createDataFrame(reach, "cell int, part int, least double")
    homes = spark.createDataFrame(of_cell, "cell int, part int, splits int")
    blocks = -(-total // block)
    most = max((s for _, _, s in of_cell), default=1)
    sent = data.withColumn("block", F.pmod(F.monotonically_increasing_id(), F.lit(blocks))).join(F.broadcast(wide), "cell").filter("distance >= least")
    sent = sent.select("part", "block", F.explode(F.sequence(F.lit(0), F.lit(most - 1))).alias("split"), "id", "vector")
    asked = queries.join(F.broadcast(homes), "cell").select(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), F.pmod(F.xxhash64("id"), "splits").cast("int").alias("split"), "id", "vector")
    keys = ["part", "block", "split"]
    found = asked.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInPandas(lambda q, x: _best(q, x, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
