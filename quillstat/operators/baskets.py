"""Baskets: items of a group in a fixed order, and counts of positional combinations.

A basket of n items yields every choice of positions i < j (< k) as an ordered tuple of the
items at those positions, so (A, B) and (B, A) count apart and (A, A) is possible.

Two exact methods are combined:

* baskets of at most ``max_enumerated`` items are gathered into an ordered array and their
  C(n, k) tuples are enumerated with array functions;
* larger baskets are never gathered. They are cut into short blocks of successive lines, and each
  block is reduced to how often it holds each item, pair and triple. Blocks are then put together in
  order, ``PARTS`` at a time, until one is left: what two hold together is what each holds, and for
  the pairs that begin in one and end in the other the product of their item counts. Every step
  runs on all blocks of all baskets at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillstat.session import reliable_checkpoint

#: Lines of a large basket that are enumerated together.
BLOCK_LINES = 64
#: Blocks that are put together at a time.
PARTS = 32


def ordered_items(lines: DataFrame, key: str, item: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: ``items`` = its items in ``order`` (nulls kept) and ``n_lines``."""
    gathered = lines.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(*[F.col(o) for o in order], F.col(item).alias("_item")))).alias("_l"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    return gathered.select(key, F.transform("_l", lambda s: s["_item"]).alias("items"), "n_lines")


def _pairs(a: Column) -> Column:
    n = F.size(a)
    return F.flatten(
        F.transform(
            F.sequence(F.lit(0), n - 2),
            lambda i: F.transform(F.sequence(i + 1, n - 1), lambda j: F.struct(F.get(a, i).alias("p1"), F.get(a, j).alias("p2"))),
        )
    )


def _triples(a: Column) -> Column:
    n = F.size(a)
    return F.flatten(
        F.flatten(
            F.transform(
                F.sequence(F.lit(0), n - 3),
                lambda i: F.transform(
                    F.sequence(i + 1, n - 2),
                    lambda j: F.transform(
                        F.sequence(j + 1, n - 1),
                        lambda k: F.struct(F.get(a, i).alias("p1"), F.get(a, j).alias("p2"), F.get(a, k).alias("p3")),
                    ),
                ),
            )
        )
    )


def enumerate_combinations(baskets: DataFrame, items: str, k: int) -> DataFrame:
    """Explode every positional k-combination (k = 2 or 3) of each basket's ``items`` array."""
    if k not in (2, 3):
        raise ValueError("k must be 2 or 3")
    a = F.col(items)
    combos = _pairs(a) if k == 2 else _triples(a)
    names = ["p1", "p2"] if k == 2 else ["p1", "p2", "p3"]
    return baskets.where(F.size(a) >= k).select(F.inline(combos)).select(*names)


def _over_parts(blocks: DataFrame, key: str, names: Sequence[str]) -> DataFrame:
    """Counts ``n`` of each block as arrays over the parts of the larger block that they will form."""
    entries = F.map_from_entries(F.collect_list(F.struct(F.col("_block") % PARTS, F.col("n"))))
    found = blocks.groupBy(key, F.floor(F.col("_block") / PARTS).alias("_block"), *names).agg(entries.alias("_n"))
    return found.withColumn("_n", F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: F.coalesce(F.col("_n")[i.cast("bigint")], F.lit(0).cast("bigint"))))


def _total(a: Column) -> Column:
    return F.aggregate(a, F.lit(0).cast("bigint"), lambda x, y: x + y)


def _before(a: Column) -> Column:
    """For each part, the sum over the parts before it."""
    return F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: _total(F.slice(a, F.lit(1), i)))


def _times(a: str | Column, b: str | Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x * y)


def _large_basket_counts(lines: DataFrame, key: str, item: str, order: Sequence[str], k: int) -> DataFrame:
    """Exact counts of each large basket's combinations, as (key, p1, p2 (, p3), n), without
    gathering it (see module notes)."""
    place = [F.col(o).alias(f"_o{i}") for i, o in enumerate(order[:-1])] + [F.floor(F.col(order[-1]) / BLOCK_LINES).alias("_o")]
    at = [key, *[f"_o{i}" for i in range(len(order) - 1)], "_o"]
    placed = lines.select(key, F.col(item).alias("_item"), *[F.col(o).alias(f"_p{i}") for i, o in enumerate(order)], *place)
    numbers = placed.select(at).distinct().withColumn("_block", F.row_number().over(Window.partitionBy(key).orderBy(*at[1:])).cast("bigint") - 1)
    gathered = F.sort_array(F.collect_list(F.struct(*[f"_p{i}" for i in range(len(order))], "_item")))
    blocks = reliable_checkpoint(placed.groupBy(at).agg(gathered.alias("_l")).join(numbers, at).select(key, "_block", F.transform("_l", lambda x: x["_item"]).alias("_items")))

    def counted(rows: DataFrame, names: Sequence[str]) -> DataFrame:
        return rows.groupBy(key, "_block", *names).agg(F.count(F.lit(1)).alias("n"))

    def summed(frames: Sequence[DataFrame], names: Sequence[str]) -> DataFrame:
        rows = reduce(DataFrame.unionByName, [f.select(key, "_block", *names, "n") for f in frames])
        return reliable_checkpoint(rows.groupBy(key, "_block", *names).agg(F.sum("n").alias("n")).where(F.col("n") > 0))

    two, three = ["p1", "p2"], ["p1", "p2", "p3"]
    single = counted(blocks.select(key, "_block", F.explode("_items").alias("p")), ["p"])
    pairs = counted(blocks.where(F.size("_items") >= 2).select(key, "_block", F.inline(_pairs(F.col("_items")))), two)
    triples = counted(blocks.where(F.size("_items") >= 3).select(key, "_block", F.inline(_triples(F.col("_items")))), three) if k == 3 else None
    last = blocks.agg(F.max("_block")).first()[0] or 0
    while last:
        joined = [key, "_block"]
        items = reliable_checkpoint(_over_parts(single, key, ["p"]))
        earlier = items.select(*joined, F.col("p").alias("p1"), _before(F.col("_n")).alias("_a"))
        crossing = earlier.join(items.select(*joined, F.col("p").alias("p2"), "_n"), joined).select(*joined, *two, _times("_a", "_n").alias("_w"))
        up = F.floor(F.col("_block") / PARTS).alias("_block")
        if k == 3:
            inner = _over_parts(pairs, key, two)
            both = F.when(F.col("_n").isNull(), F.col("_w")).otherwise(F.zip_with("_w", "_n", lambda x, y: x + y))
            whole = reliable_checkpoint(crossing.join(inner, [*joined, *two], "left").select(*joined, *two, both.alias("_w")))
            first = earlier.join(inner.select(*joined, F.col("p1").alias("p2"), F.col("p2").alias("p3"), "_n"), joined)
            final = whole.withColumn("_a", _before(F.col("_w"))).join(items.select(*joined, F.col("p").alias("p3"), "_n"), joined)
            ends = [f.select(*joined, *three, _total(_times("_a", "_n")).alias("n")) for f in (first, final)]
            triples = summed([triples.select(key, up, *three, "n"), *ends], three)
            pairs = whole.select(*joined, *two, _total(F.col("_w")).alias("n")).where(F.col("n") > 0)
        else:
            pairs = summed([pairs.select(key, up, *two, "n"), crossing.withColumn("n", _total(F.col("_w")))], two)
        single = items.select(*joined, "p", _total(F.col("_n")).alias("n"))
        last //= PARTS
    return (pairs if k == 2 else triples).drop("_block")


def _split_baskets(lines: DataFrame, key: str, item: str, min_lines: int, max_enumerated: int) -> tuple[DataFrame, DataFrame | None]:
    """Lines of baskets with at least ``min_lines`` lines, without null items, split into baskets of
    at most / more than ``max_enumerated`` items; None if there are none of the latter."""
    sizes = (
        lines.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n_lines"), F.count(F.col(item)).alias("_n_items"))
        .where(F.col("_n_lines") >= min_lines)
        .select(key, "_n_items")
    )
    tagged = lines.where(F.col(item).isNotNull()).join(sizes, key)
    if (sizes.agg(F.max("_n_items")).first()[0] or 0) <= max_enumerated:
        return tagged.drop("_n_items"), None
    small = tagged.where(F.col("_n_items") <= max_enumerated).drop("_n_items")
    return small, tagged.where(F.col("_n_items") > max_enumerated).drop("_n_items")


def small_basket_pairs(
    lines: DataFrame, key: str, item: str, order: Sequence[str], max_enumerated: int = 64, min_lines: int = 2
) -> DataFrame:
    """Every positional pair ``(p1, p2)`` of baskets with at most ``max_enumerated`` items, one row each."""
    small, _ = _split_baskets(lines, key, item, min_lines, max_enumerated)
    return enumerate_combinations(ordered_items(small, key, item, list(order)), "items", 2)


def large_basket_pair_weights(
    lines: DataFrame, key: str, item: str, order: Sequence[str], max_enumerated: int = 64, min_lines: int = 2
) -> DataFrame:
    """``(p1, p2, _w)``: exact pair counts per large basket (more than ``max_enumerated`` items)."""
    _, large = _split_baskets(lines, key, item, min_lines, max_enumerated)
    if large is None:
        return lines.select(F.col(item).alias("p1"), F.col(item).alias("p2"), F.lit(0).cast("bigint").alias("_w")).limit(0)
    return _large_basket_counts(large, key, item, list(order), 2).select("p1", "p2", F.col("n").alias("_w"))


def combination_counts(
    lines: DataFrame,
    key: str,
    item: str,
    order: Sequence[str],
    k: int,
    min_lines: int = 2,
    max_enumerated: int = 64,
) -> DataFrame:
    """Counts of positional k-combinations of items over all baskets with at least ``min_lines`` lines.

    ``lines`` holds one row per basket line; null items are left out of the basket (a basket
    of n non-null items yields C(n, k) tuples), while ``min_lines`` counts every line. Result
    columns ``p1``, ``p2`` (, ``p3``) and ``n``; only tuples that occur are listed.
    """
    order = list(order)
    small_lines, large_lines = _split_baskets(lines, key, item, min_lines, max_enumerated)
    small = ordered_items(small_lines, key, item, order)
    names = ["p1", "p2"] if k == 2 else ["p1", "p2", "p3"]
    small_counts = enumerate_combinations(small, "items", k).groupBy(*names).agg(F.count(F.lit(1)).alias("n"))
    if large_lines is None:
        return small_counts
    large_counts = _large_basket_counts(large_lines, key, item, order, k)
    combined = small_counts.unionByName(large_counts.select(*names, "n"))
    return combined.groupBy(*names).agg(F.sum("n").alias("n"))


def group_concat(df: DataFrame, keys: Sequence[str], col: str, order: Sequence[str], out: str, sep: str = ",") -> DataFrame:
    """Put on every row the group's non-null ``col`` values joined by ``sep`` in ``order``; null
    when the group has no non-null value."""
    gathered = F.sort_array(F.collect_list(F.struct(*[F.col(o) for o in order], F.col(col).alias("_v"))))
    joined = df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(join_present(F.transform(gathered, lambda s: s["_v"]), sep).alias("_joined"))
    same = [df[k].eqNullSafe(joined[f"_k{i}"]) for i, k in enumerate(keys)]
    return df.join(joined, reduce(and_, same), "left").select(*[df[c] for c in df.columns if c != out], F.col("_joined").alias(out))


def join_present(items: Column, sep: str = ",") -> Column:
    """Join the non-null items of an array with ``sep``; null when there are none."""
    present = F.filter(items, lambda x: x.isNotNull())
    return F.when(F.size(present) > 0, F.array_join(present, sep))
