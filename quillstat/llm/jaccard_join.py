"""Documents linked by the Jaccard similarity of their word shingles.

Two documents with many shingles in common must share some within short prefixes of their
shingles in a common order, rarest first. Each document has a prefix of its own length: where
its shingles are frequent, a longer prefix that demands more shared shingles yields fewer
candidates to verify, and the length with the least estimated cost is taken. Candidates are
verified on the whole shingle sets.

Documents with equal sets form one class and are compared once. Candidates come in three steps,
so that a large group of near copies is never expanded into all its pairs. Each shingle has two
hubs, the classes with the lowest and the highest id, and every class is first compared with the
hubs it meets most often. Then the classes of frequent shingles are compared with further hubs,
one of each component that their hubs belong to, for as long as this links many. At last,
wherever classes that share a shingle are not connected yet, they are compared with all those of
other components. Short bit signatures of the sets rule out most pairs that merely share a common
passage as soon as they meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillstat.llm.blocks import mix, row_blocks, words_of
from quillstat.llm.components import connected_components
from quillstat.llm.tables import nullable, small, stored, text_key

#: Cost of verifying a candidate, in shingles emitted.
_VERIFY = 20.0
_MOST_MATCHES = 4
#: Bits of a set's signature: enough to tell apart sets of up to twice as many shingles.
_BITS = 1024
#: Classes a shingle must have to get further hubs, how many it gets at a time, and by what share
#: they must add to the links known to be followed by others.
_FREQUENT, _HUBS, _WORTHWHILE = 24, 8, 0.01
#: Counters for the shingles of all documents, four bytes each, and how many are summed together.
_COUNTERS, _SLICE = 1 << 22, 1 << 12


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    block = words_of(texts, lower=True)
    hashes, at = block.windows(size)
    edges = np.searchsorted(at, block.first)
    counts = block.counts()
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = dict(zip(short.tolist(), block.whole(short)))
    for row in range(len(texts)):
        if edges[row] < edges[row + 1]:
            yield np.unique(hashes[edges[row] : edges[row + 1]])
        else:
            yield np.array([whole[row]] if row in whole else [], dtype=np.uint64)


def shingle_counts(docs: DataFrame, text: str, size: int) -> np.ndarray:
    """How many documents' shingles fall on each of ``_COUNTERS`` counters, over all documents.

    A shingle that many documents have stands out from what else shares its counter. The counters
    order shingles and estimate costs; they never decide a link. Tasks sum them in slices, so that
    no task holds more than its own and the slices it sums.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_COUNTERS, dtype=np.uint32)
        for batch in batches:
            for part in row_blocks(batch, text):
                shingles = np.concatenate(list(shingle_sets(part.column(text), size)))
                counts += np.bincount((shingles % np.uint64(_COUNTERS)).astype(np.int64), minlength=_COUNTERS).astype(np.uint32)
        used = [(i, part.tobytes()) for i, part in enumerate(counts.reshape(-1, _SLICE)) if part.any()]
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in used], pa.int32()), pa.array([part for _, part in used], pa.binary())], ["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, part in zip(*[batch.column(n).to_pylist() for n in ("slice", "counts")]):
                sums[i] = sums.get(i, 0) + np.frombuffer(part, dtype=np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([c.tobytes() for c in sums.values()], pa.binary())], ["slice", "counts"])

    schema = "slice int, counts binary"
    table = docs.select(text).mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema).toArrow()
    counts = np.zeros((_COUNTERS // _SLICE, _SLICE), dtype=np.uint32)
    for i, part in zip(table["slice"].to_pylist(), table["counts"].to_pylist()):
        counts[i] = np.frombuffer(part, dtype=np.uint32)
    return counts.ravel()


def prefix_of(shingles: np.ndarray, counts: np.ndarray, usual: int, percent: int) -> tuple[np.ndarray, int]:
    """The prefix of a set with the least estimated cost, and how many matches it demands; ``usual``
    is what a counter holds on average."""
    often = counts[shingles % np.uint64(_COUNTERS)].astype(np.int64)
    order = np.argsort(often, kind="stable")  # equal counts stay in the order of the shingles
    shingles, others = shingles[order], np.maximum(often[order] - 1 - usual, 0)
    needed = -(-percent * len(shingles) // 100)
    choices = np.arange(1, min(_MOST_MATCHES, needed) + 1)
    lengths = len(shingles) - needed + choices
    expected = np.cumsum(others)[lengths - 1]
    best = int(np.argmin(lengths + _VERIFY * expected / choices))
    return shingles[: lengths[best]], int(choices[best])


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit id of a set of shingles."""
    total = np.add.reduce(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)))
    return int(mix(np.array([total + np.uint64(len(shingles))], dtype=np.uint64)).view(np.int64)[0])


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """``_BITS`` bits, each the parity of how many shingles fall on it. Two sets differ in at least
    as many shingles as their bits differ in places."""
    return np.packbits(np.bincount((shingles % np.uint64(_BITS)).astype(np.int64), minlength=_BITS) % 2 == 1).view(np.int64)


def _described(docs: DataFrame, text: str, size: int, percent: int, counts: np.ndarray) -> DataFrame:
    """Per row its set id and size; the prefix once for each set and task."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)
    usual = int(counts.mean())
    keep = [c for c in docs.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in row_blocks(batch, text):
                ids, sizes, matches, prefixes, bits = [], [], [], [], []
                for shingles in shingle_sets(part.column(text), size):
                    own = set_id(shingles) if len(shingles) else None
                    prefix, demand, parity = None, None, None
                    if own is not None and own not in seen:
                        seen.add(own)
                        prefix, demand = prefix_of(shingles, shared.value, usual, percent)
                        prefix, parity = prefix.view(np.int64), parity_bits(shingles)
                    ids.append(own)
                    sizes.append(len(shingles))
                    matches.append(demand)
                    prefixes.append(prefix)
                    bits.append(parity)
                found = [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(matches, pa.int32()), *(pa.array(x, pa.list_(pa.int64())) for x in (prefixes, bits))]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), *found], [*keep, "set_id", "n_shingles", "matches", "prefix", "bits"])

    more = T.StructType.fromDDL("set_id long, n_shingles long, matches int, prefix array<long>, bits array<long>")
    return docs.mapInArrow(run, nullable(T.StructType([*docs.drop(text).schema, *more])))


def _verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose sets are similar enough."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("set_id"))
    texts = small(stored(classes.join(needed, "set_id", "left_semi").select("text_key"), "texts-to-verify"))
    chosen = docs.select("text_key", text).join(texts, "text_key").select(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in row_blocks(batch, text):
                found = {set_id(s): s for s in shingle_sets(part.column(text), size) if len(s)}
                new = [i for i in found if i not in seen]
                seen.update(new)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(new, pa.int64()), pa.array([found[i].view(np.int64) for i in new], pa.list_(pa.int64()))], ["set_id", "shingles"])

    once = chosen.mapInArrow(run, "set_id long, shingles array<long>")
    sets = stored(once.groupBy("set_id").agg(F.any_value("shingles").alias("shingles")), "shingle-sets")
    both = pairs.join(sets.selectExpr("set_id AS a", "shingles AS s"), "a").join(sets.selectExpr("set_id AS b", "shingles AS t"), "b")
    common = both.select("a", "b", F.size(F.array_intersect("s", "t")).alias("i"), (F.size("s") + F.size("t")).alias("n"))
    return common.filter(F.lit(100) * F.col("i") >= F.lit(percent) * (F.col("n") - F.col("i"))).select("a", "b")


def link_similar(docs: DataFrame, text: str = "text", id_column: str = "doc_id", size: int = 5, percent: int = 75) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id that a document is linked with,
    directly or through others, itself included. The text column is dropped, other columns stay.

    Two documents are linked when their sets of ``size``-word shingles have a Jaccard similarity
    of ``percent`` / 100 or more. Null and empty texts have no shingles and no links. Repeated
    rows are linked with each other.
    """
    # Other columns get names of their own meanwhile, so that none clashes with those of the work.
    own_names = {c: f"_kept_{i}" for i, c in enumerate(docs.columns) if c not in (text, id_column, "n_shingles", "component_id")}
    source = docs.drop("n_shingles", "component_id").withColumnsRenamed(own_names).withColumn("text_key", text_key(text))
    described = stored(_described(source, text, size, percent, shingle_counts(source, text, size)), "described")
    classes = described.filter("prefix IS NOT NULL").groupBy("set_id").agg(
        F.max("n_shingles").alias("n"), F.max("matches").alias("matches"), F.max(F.col("n_shingles") - F.size("prefix")).alias("rest"), F.max("bits").alias("bits"), F.min("text_key").alias("text_key"))
    signed = stored(classes, "classes")
    classes = signed.drop("bits", "text_key")
    places = described.select("set_id", F.explode("prefix").alias("shingle")).repartition("shingle")
    ends = places.groupBy("shingle").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"))
    shared = stored(places.join(ends.filter("low <> high").hint("shuffle_hash"), "shingle").distinct(), "shared-shingles")
    met = shared.select("set_id", F.explode(F.array("low", "high")).alias("hub")).filter("set_id <> hub").groupBy("set_id", "hub").agg(F.count("*").alias("met"))
    hubs = met.groupBy("set_id", (F.col("hub") < F.col("set_id")).alias("below")).agg(F.max(F.struct("met", "hub")).alias("best"))
    hubs = hubs.select(F.least("set_id", "best.hub").alias("a"), F.greatest("set_id", "best.hub").alias("b")).distinct()
    own = shared.select("set_id", "shingle")
    near = hubs.join(own.withColumnRenamed("set_id", "b"), "b").join(own.withColumnRenamed("set_id", "a"), ["a", "shingle"])

    def candidates(pairs: DataFrame) -> DataFrame:
        """Pairs with as many matches as the smaller demand of the two, and with enough of them
        for the wanted similarity even if all shingles behind one of the prefixes match."""
        found = pairs.groupBy("a", "b").agg(F.count("*").alias("met"))
        found = found.join(classes.toDF("a", "na", "ma", "ra"), "a").join(classes.toDF("b", "nb", "mb", "rb"), "b")
        return found.filter(
            (F.col("met") >= F.least("ma", "mb"))
            & (F.lit(100 + percent) * (F.col("met") + F.greatest("ra", "rb")) >= F.lit(percent) * (F.col("na") + F.col("nb")))
            & (F.lit(100) * F.least("na", "nb") >= F.lit(percent) * F.greatest("na", "nb"))
        ).select("a", "b")

    tried = stored(candidates(near.select("a", "b")), "first-candidates")
    links = stored(_verified(tried, signed, source, text, size, percent), "first-links")
    differ = sum(F.bit_count(F.col("x")[i].bitwiseXOR(F.col("y")[i])) for i in range(_BITS // 64))
    alike = (F.lit(100) * F.least("na", "nb") >= F.lit(percent) * F.greatest("na", "nb")) & (F.lit(100 + percent) * differ <= F.lit(100 - percent) * (F.col("na") + F.col("nb")))

    def unconnected(places: DataFrame, step: int) -> DataFrame:
        """The places whose shingle has classes of several components, with further hubs if these
        are many; every ``step`` chooses others."""
        joined = connected_components(links).withColumnRenamed("node", "set_id")
        parts = places.select("set_id", "shingle").join(joined, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
        chosen = F.array(*[F.min(F.struct(F.xxhash64("set_id", F.lit(step * _HUBS + i)), "set_id", "component")) for i in range(_HUBS)])
        mixed = parts.groupBy("shingle").agg(
            F.min("component").alias("x"), F.max("component").alias("y"), F.when(F.count("*") >= _FREQUENT, F.array_distinct(chosen)).alias("hubs"))
        return stored(parts.join(mixed.filter("x <> y").drop("x", "y"), "shingle"), "unconnected")

    apart, step = unconnected(own, 0), 0
    while True:
        # Near copies share most shingles, and these have the same hubs: a class opens each such list once.
        lists = apart.filter("hubs IS NOT NULL").groupBy(F.col("set_id").alias("a")).agg(F.first("component").alias("ca"), F.collect_set("hubs").alias("hubs"))
        met = lists.select("a", "ca", F.explode(F.array_distinct(F.flatten("hubs"))).alias("h")).filter("ca <> h.component")
        met = met.select("a", F.col("h.set_id").alias("b"), F.col("h.component").alias("cb"))
        met = met.join(signed.selectExpr("set_id AS a", "n AS na", "bits AS x"), "a").join(signed.selectExpr("set_id AS b", "n AS nb", "bits AS y"), "b").filter(alike)
        nearest = met.groupBy("a", "cb").agg(F.min(F.struct(differ.alias("differ"), "b")).alias("hub")).select("a", F.col("hub.b").alias("b"))
        nearest = stored(nearest.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct(), "hub-candidates")
        if nearest.isEmpty():
            break
        new = stored(_verified(nearest, signed, source, text, size, percent), "hub-links")
        enough = new.count() <= _WORTHWHILE * links.count()
        links, tried = links.unionByName(new), tried.unionByName(nearest)
        step += 1
        apart = unconnected(apart, step)
        if enough:
            break
    apart = apart.select("set_id", "shingle", "component").join(signed.select("set_id", "n", "bits"), "set_id")
    across = apart.toDF("a", "shingle", "ca", "na", "x").join(apart.toDF("b", "shingle", "cb", "nb", "y"), "shingle").filter("a < b AND ca <> cb").filter(alike)
    rest = candidates(across.select("a", "b")).join(tried, ["a", "b"], "left_anti")
    more = _verified(stored(rest, "second-candidates"), signed, source, text, size, percent)
    final = connected_components(links.unionByName(more)).selectExpr("node AS set_id", "component")
    rows = described.drop("prefix", "bits", "matches", "text_key").join(final, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = rows.filter("set_id IS NOT NULL").groupBy("component").agg(F.min(id_column).alias("component_id"))
    found = rows.join(smallest, "component", "left").withColumn("component_id", F.coalesce("component_id", id_column)).drop("component", "set_id")
    return found.withColumnsRenamed({new: old for old, new in own_names.items()})
