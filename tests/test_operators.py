"""Operators on small invented rows, checked against brute force where no SQL states the result."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quillstat.operators import baskets
from quillstat.operators.baskets import combination_counts
from quillstat.operators.dedupe import keep_first, number_duplicates
from quillstat.operators.filters import drop_header_rows, label_period, latest_snapshot
from quillstat.operators.heavy_hitters import frequent_items
from quillstat.operators.impute import impute_from_siblings
from quillstat.operators.panel import running_total
from quillstat.operators.profile import null_profile
from quillstat.operators.stats import category_codes, corr_matrix, linear_fit, number_rows, quantiles


def test_latest_snapshot_uses_one_global_maximum(spark):
    df = spark.createDataFrame([("A", 1), ("A", 2), ("B", 1)], "loc string, day int")
    assert [tuple(r) for r in latest_snapshot(df, "day").collect()] == [("A", 2)]


def test_impute_from_lowest_id_sibling(spark):
    rows = [(1, "p", None), (2, "p", None), (3, "p", "X"), (4, "p", "Y"), (5, "q", None), (6, None, None)]
    df = spark.createDataFrame(rows, "id long, parcel string, addr string")
    once = impute_from_siblings(df, "parcel", "id", "addr")
    got = {r.id: r.addr for r in once.collect()}
    assert got == {1: "X", 2: "X", 3: "X", 4: "Y", 5: None, 6: None}
    twice = {r.id: r.addr for r in impute_from_siblings(once, "parcel", "id", "addr").collect()}
    assert twice == got


def test_running_total_range_frame_with_and_without_blocks(spark):
    rows = [("a", 1, None), ("a", 2, 5), ("a", 2, 6), ("a", 3, None)]
    df = spark.createDataFrame(rows, "loc string, day int, v long")
    plain = sorted((r.day, r.t) for r in running_total(df, "v", ["loc"], "day", "t").collect())
    blocked = sorted(
        (r.day, r.t) for r in running_total(df, "v", ["loc"], "day", "t", block=F.floor(F.col("day") / 2)).collect()
    )
    assert plain == [(1, None), (2, 11), (2, 11), (3, 11)]
    assert blocked == plain


def test_running_total_blocks_match_single_window_on_random_rows(spark):
    rng = random.Random(7)
    rows = [(f"l{rng.randrange(3)}", rng.randrange(60), rng.choice([None, rng.randrange(-5, 20)])) for _ in range(400)]
    df = spark.createDataFrame(rows, "loc string, day int, v long")
    def key(row):
        return tuple((v is None, v if v is not None else 0) for v in row)

    plain = sorted((tuple(r) for r in running_total(df, "v", ["loc"], "day", "t").collect()), key=key)
    blocked = running_total(df, "v", ["loc"], "day", "t", block=F.floor(F.col("day") / 7))
    assert sorted((tuple(r) for r in blocked.collect()), key=key) == plain


def test_keep_first_groups_nulls_together(spark):
    df = spark.createDataFrame([(7, "k", None), (3, "k", None), (5, "m", "x")], "id long, a string, b string")
    assert sorted(r.id for r in keep_first(df, ["a", "b"], ["id"]).collect()) == [3, 5]
    numbered = {r.id: r.row_number for r in number_duplicates(df, ["a", "b"], ["id"]).collect()}
    assert numbered == {3: 1, 7: 2, 5: 1}


def test_drop_header_rows_keeps_null(spark):
    df = spark.createDataFrame([("Order Date",), (None,), ("04/19/19 08:46",)], "d string")
    assert drop_header_rows(df, "d", "Or").count() == 2


def test_label_period_cutoff_is_after(spark):
    df = spark.createDataFrame([("1847-06-01",), (None,), ("1847-05-01",)], "d string").select(
        F.col("d").cast("date").alias("d")
    )
    assert [r[0] for r in df.select(label_period("d", "1847-06-01")).collect()] == ["after", None, "before"]


def _brute_combinations(baskets, k):
    counts = Counter()
    for items in baskets.values():
        present = [i for i in items if i is not None]
        if len(items) >= 2:
            counts.update(itertools.combinations(present, k))
    return counts


def test_combination_counts_positional(spark):
    lines = spark.createDataFrame([("o", "B", 1), ("o", "A", 2), ("o", "B", 3)], "o string, p string, pos long")
    got = {(r.p1, r.p2): r.n for r in combination_counts(lines, "o", "p", ["pos"], 2).collect()}
    assert got == {("B", "A"): 1, ("B", "B"): 1, ("A", "B"): 1}


def test_large_basket_path_matches_enumeration(spark):
    rng = random.Random(3)
    rows, baskets = [], {}
    for o in range(12):
        n = rng.randrange(1, 14)
        items = [rng.choice(["a", "b", "c", None]) for _ in range(n)]
        baskets[f"o{o}"] = items
        rows += [(f"o{o}", f"f{pos // 5}", pos, item) for pos, item in enumerate(items)]
    lines = spark.createDataFrame(rows, "o string, f string, pos long, p string")
    for k in (2, 3):
        want = _brute_combinations(baskets, k)
        for limit in (64, 3):
            got = combination_counts(lines, "o", "p", ["f", "pos"], k, max_enumerated=limit).collect()
            got = {tuple(r[:k]): r.n for r in got}
            assert got == dict(want), (k, limit)


@pytest.mark.parametrize(("block_lines", "parts"), [(2, 3), (5, 2), (64, 32)])
def test_blocks_of_a_large_basket_are_put_together(spark, monkeypatch, block_lines, parts):
    monkeypatch.setattr(baskets, "BLOCK_LINES", block_lines)
    monkeypatch.setattr(baskets, "PARTS", parts)
    rng = random.Random(7)
    orders = {"long": rng.choices("abc", k=70), "same": ["a"] * 40, "many": [str(i) for i in range(30)], "short": ["a", "b"]}
    rows = [(o, f"f{pos // 33}", pos, item) for o, items in orders.items() for pos, item in enumerate(items)]
    lines = spark.createDataFrame(rows, "o string, f string, pos long, p string").repartition(4)
    for k in (2, 3):
        got = combination_counts(lines, "o", "p", ["f", "pos"], k, max_enumerated=20).collect()
        assert {tuple(r[:k]): r.n for r in got} == dict(_brute_combinations(orders, k)), k


def test_category_codes_binary_order(spark):
    df = spark.createDataFrame([("b",), ("B",), (None,), ("a",)], "c string")
    assert [r.c for r in category_codes(df, ["c"]).collect()] == [2, 0, -1, 1]


def test_corr_matrix_pairwise_and_constant(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0, 5.0), (2.0, 3.0, 5.0), (3.0, None, 5.0), (4.0, 4.0, 5.0)], "x double, y double, z double"
    )
    m = {r.variable: r for r in corr_matrix(df, ["x", "y", "z"]).collect()}
    assert abs(m["x"].y - 0.928571) < 1e-6 and abs(m["y"].x - 0.928571) < 1e-6
    assert m["x"].z is None and m["z"].z is None and abs(m["x"].x - 1.0) < 1e-12


def test_linear_fit(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 5.0), (3.0, 7.0), (None, 1.0)], "x double, y double")
    r = linear_fit(df, "x", "y").collect()[0]
    assert (r.n, round(r.slope, 9), round(r.intercept, 9), round(r.r, 9)) == (3, 2.0, 1.0, 1.0)


def test_quantiles_linear_interpolation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    r = quantiles(df, "v", [0.025, 0.975], ["lo", "hi"]).collect()[0]
    assert abs(r.lo - 1.075) < 1e-9 and abs(r.hi - 9.475) < 1e-9


def test_number_rows_dense_per_group(spark):
    df = spark.range(0, 500).select((F.col("id") % 3).alias("g"), "id").repartition(7)
    got = number_rows(df, ["g"]).groupBy("g").agg(F.min("_idx"), F.max("_idx"), F.count_distinct("_idx"), F.count("*"))
    for g, lo, hi, distinct, n in got.collect():
        assert lo == 0 and hi == n - 1 and distinct == n


def test_frequent_items_error_bound(spark):
    rng = random.Random(11)
    items = [(f"i{min(int(rng.paretovariate(1.2)), 400)}",) for _ in range(20000)]
    df = spark.createDataFrame(items, "a string").repartition(6)
    capacity = 50
    est = {r.a: r.n for r in frequent_items(df, ["a"], capacity=capacity).collect()}
    exact = Counter(a for (a,) in items)
    bound = len(items) / (capacity + 1)
    for item, n in est.items():
        assert exact[item] - bound <= n <= exact[item]
    for item, n in exact.items():
        if n > bound:
            assert item in est


def test_null_profile_counts_nan(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "")], "x double, s string")
    got = {r.column_name: (r.n_missing, round(r.fraction, 6)) for r in null_profile(df).collect()}
    assert got == {"x": (2, 0.666667), "s": (1, 0.333333)}


def test_corr_matrix_keeps_all_null_and_empty_columns(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (4.0, None)], "x double, y double")
    m = {r.variable: r for r in corr_matrix(df, ["x", "y"]).collect()}
    assert set(m) == {"x", "y"} and m["y"].y is None and m["x"].y is None
    empty = corr_matrix(df.limit(0), ["x", "y"]).collect()
    assert len(empty) == 2 and all(r.x is None and r.y is None for r in empty)


def test_corr_matrix_matches_pandas_on_random_rows(spark):
    import numpy as np
    import pandas as pd

    rng = np.random.default_rng(5)
    a = rng.normal(1e8, 3e7, 3000)
    b = 0.7 * a + rng.normal(0, 2e7, 3000)
    c = rng.integers(0, 5, 3000).astype(float)
    frame = pd.DataFrame({"a": a, "b": b, "c": c})
    frame.loc[rng.random(3000) < 0.2, "a"] = np.nan
    frame.loc[rng.random(3000) < 0.1, "c"] = np.nan
    df = spark.createDataFrame(frame).repartition(5)
    got = {r.variable: r for r in corr_matrix(df, ["a", "b", "c"]).collect()}
    want = frame.corr()
    for x in "abc":
        for y in "abc":
            assert abs(getattr(got[x], y) - want.loc[x, y]) < 1e-9


def test_update_only_matching_rows(spark):
    from quillstat.operators.columns import update

    df = spark.createDataFrame([(1, "Y"), (2, "N"), (3, None)], "id int, flag string")
    got = update(df, {"flag": F.lit("Yes")}, where=F.col("flag") == "Y").orderBy("id").collect()
    assert [r.flag for r in got] == ["Yes", "N", None]


def test_union_all_by_name_fills_missing(spark):
    from quillstat.operators.aggregate import union_all

    a = spark.createDataFrame([(1, "x")], "k int, a string")
    b = spark.createDataFrame([("y", 2)], "b string, k int")
    got = sorted(tuple(r) for r in union_all([a, b]).select("k", "a", "b").collect())
    assert got == [(1, "x", None), (2, None, "y")]


def test_to_double_nan_text_is_null(spark):
    from quillstat.functions import to_double

    df = spark.createDataFrame([("11.95",), ("NaN",), ("x",), (" 700 ",)], "v string")
    assert [r[0] for r in df.select(to_double("v")).collect()] == [11.95, None, None, 700.0]


def test_split_by_value(spark):
    from quillstat.operators.columns import split_by

    df = spark.createDataFrame([("clinic 1", 1), ("clinic 2", 2), ("clinic 1", 3)], "c string, v int")
    parts = split_by(df, "c", ["clinic 1", "clinic 2"])
    assert parts["clinic 1"].count() == 2 and parts["clinic 2"].count() == 1


def test_one_huge_basket_is_counted_exactly_without_enumeration(spark):
    n = 2000
    lines = spark.range(n).select(F.lit("hot").alias("o"), F.lit("a").alias("p"), F.col("id").alias("pos"))
    lines = lines.unionByName(spark.createDataFrame([("o2", "a", 0), ("o2", "b", 1)], "o string, p string, pos long"))
    pairs = {(r.p1, r.p2): r.n for r in combination_counts(lines, "o", "p", ["pos"], 2).collect()}
    triples = {(r.p1, r.p2, r.p3): r.n for r in combination_counts(lines, "o", "p", ["pos"], 3).collect()}
    assert pairs == {("a", "a"): n * (n - 1) // 2, ("a", "b"): 1}
    assert triples == {("a", "a", "a"): n * (n - 1) * (n - 2) // 6}


def test_category_codes_long_pass_equals_broadcast_pass(spark, sf01):
    from quillstat.plans import film

    cleaned = film.clean(film.read_movies(spark, sf01))
    broadcast = category_codes(cleaned, film.TEXT_COLUMNS)
    long_pass = category_codes(cleaned, film.TEXT_COLUMNS, broadcast_limit_bytes=0)
    assert broadcast.columns == long_pass.columns
    assert broadcast.exceptAll(long_pass).count() == 0 and long_pass.exceptAll(broadcast).count() == 0


def test_block_numbering_equals_single_window(spark):
    rng = random.Random(9)
    rows = [(i * 7 + rng.randrange(7), rng.choice(["a", "b", None]), rng.choice([1, 2])) for i in range(3000)]
    rows += [(100000 + i, "hot", 1) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, k string, m int")
    plain = sorted(tuple(r) for r in number_duplicates(df, ["k", "m"], ["id"]).collect())
    blocked = sorted(tuple(r) for r in number_duplicates(df, ["k", "m"], ["id"], block_size=64).collect())
    assert blocked == plain
