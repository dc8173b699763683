"""Frames of days, earlier values, exact medians, date patterns, several predictors and stored
views, against plain versions. All rows are made up for the tests."""

import datetime
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillstat.functions import parse_timestamp
from quillstat.operators.medians import group_medians
from quillstat.operators.panel import earlier_known, rolling_total
from quillstat.operators.regression import explained_by_groups, linear_model
from quillstat.sources import open_views, store_views

START = datetime.date(2019, 12, 1)


@pytest.fixture(scope="module")
def panel(spark):
    rng = random.Random(2)
    rows = []
    for place in ("a", "b", None):
        for day in rng.sample(range(400), 150):
            for _ in range(rng.choice((1, 1, 1, 2))):
                rows.append((len(rows), place, START + datetime.timedelta(day), rng.choice((None, None, 1, 5, -2)), "x"))
    rng.shuffle(rows)
    return rows, spark.createDataFrame(rows, "id int, place string, day date, n int, _more string").repartition(4)


@pytest.mark.parametrize("block_days", [7, 30, 366])
def test_rolling_totals_count_days_not_rows(panel, block_days):
    rows, df = panel
    found = rolling_total(df, {"week": "n"}, ["place"], "day", 7, block_days)
    assert found.columns == ["id", "place", "day", "n", "_more", "week"]
    expected = {}
    for i, place, day, _, _ in rows:
        inside = [n for _, p, d, n, _ in rows if p == place and 0 <= (day - d).days < 7 and n is not None]
        expected[i] = sum(inside) if inside else None
    found = found.collect()
    assert len(found) == len(rows) and {r["id"]: r["week"] for r in found} == expected


def test_earlier_known_value_crosses_blocks(panel):
    rows, df = panel
    found = earlier_known(df, F.when(F.col("n") != 5, F.col("n")), ["place"], ["day", "id"], "before", F.trunc("day", "month")).collect()
    expected, last = {}, {}
    for i, place, _, n, _ in sorted(rows, key=lambda r: (r[2], r[0])):
        expected[i] = last.get(place)
        if n not in (None, 5):
            last[place] = n
    assert len(found) == len(rows) and {r["id"]: r["before"] for r in found} == expected


@pytest.mark.parametrize("gathered", [0, 40, 100_000])
def test_medians_are_exact_however_large_the_group(spark, gathered):
    rng = random.Random(6)
    groups = {
        ("x", 1): [rng.lognormvariate(0, 9) for _ in range(301)], ("x", None): [rng.randrange(5) for _ in range(200)],
        (None, 1): [-1e308, 1e308, 0.5, 2.0], ("", 2): [7.0] * 50, ("one", 1): [3.5], ("none", 1): []}
    rows = [(a, b, float(v)) for (a, b), values in groups.items() for v in values] + [("none", 1, None), ("x", 1, None), ("x", 1, float("nan"))]
    found = group_medians(spark.createDataFrame(rows, "a string, b int, v double").repartition(5), ["a", "b"], "v", gathered).collect()
    expected = {k: statistics.median(v) if v else None for k, v in groups.items()}
    assert {(r["a"], r["b"]): r["median"] for r in found} == expected and len(found) == len(groups)
    assert {(r["a"], r["b"]): r["n_rows"] for r in found} == {k: len(v) + (2 if k == ("x", 1) else k == ("none", 1)) for k, v in groups.items()}


def test_timestamps_under_declared_patterns(spark):
    patterns = ["MM/dd/yy HH:mm", "yyyy-MM-dd HH:mm:ss", "dd.MM.yyyy"]
    texts = {
        "04/19/19 08:46": (2019, 4, 19, 8, 46), " 2019-12-31 23:59:58 ": (2019, 12, 31, 23, 59, 58), "01.02.2003": (2003, 2, 1),
        "02/30/19 10:00": None, "04/19/19 24:00": None, "04/19/2019 08:46": None, "2019-12-31 23:59": None, "01x02x2003": None,
        "04/19/19 08:46 x": None, "04/19/19 08:46\n": None, "Order Date": None, "": None, None: None, "٠٤/19/19 08:46": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            found = {r["t"]: r["at"] for r in df.select("t", parse_timestamp("t", patterns).alias("at")).collect()}
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert found == {t: v and datetime.datetime(*v) for t, v in texts.items()}
    with pytest.raises(ValueError, match="does not state a date"):
        parse_timestamp("t", ["HH:mm"])


def test_several_predictors_match_a_dense_solver(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(200, 3)) * [1, 1e6, 1e-3] + [5, 1e9, 0]
    y = x @ [2.0, -3e-6, 4e3] + rng.normal(size=200) + 7
    rows = [(*map(float, a), float(b)) for a, b in zip(x, y)]
    schema = "a double, b double, c double, y double"
    df = spark.createDataFrame([*rows, (None, 1.0, 1.0, 1.0), (1.0, 1.0, 1.0, None), (float("nan"), 1.0, 1.0, 1.0)], schema).repartition(6)
    found = linear_model(df, ["a", "b", "c"], "y").collect()
    centred = x - x.mean(axis=0)
    beta = np.linalg.lstsq(centred, y - y.mean(), rcond=None)[0]
    residual = y - y.mean() - centred @ beta
    assert [r["term"] for r in found] == ["intercept", "a", "b", "c"]
    assert np.allclose([r["coefficient"] for r in found], [y.mean() - beta @ x.mean(axis=0), *beta], rtol=1e-8)
    assert np.allclose([r["standardized"] for r in found[1:]], beta * x.std(axis=0) / y.std(), rtol=1e-8)
    assert np.allclose([r["r_squared"] for r in found], 1 - residual @ residual / ((y - y.mean()) ** 2).sum()) and found[0]["n"] == 200
    dependent = df.withColumn("c", F.col("a") * 3 - F.col("b") / 7e5)
    constant = df.withColumn("b", F.lit(1.5))
    for unclear, n in ((dependent, 200), (constant, 200), (df.withColumn("y", F.lit(2)), 201), (df.dropna().limit(3), 3), (df.limit(0), 0)):
        assert [tuple(r) for r in linear_model(unclear, ["a", "b", "c"], "y").collect()] == [(t, None, None, None, n) for t in ("intercept", "a", "b", "c")]


def test_variation_explained_by_groups(spark):
    rng = random.Random(9)
    rows = [(rng.choice("abcd"), str(i), None, "k", 1e9 + rng.random() * 10) for i in range(60)] + [("a", "z", None, "k", None), (None, "y", None, "k", 5e8)]
    df = spark.createDataFrame(rows, "few string, all string, none string, one string, y double")
    found = {r["column_name"]: r for r in explained_by_groups(df, df.columns[:4], "y").collect()}
    known = [(g, y) for g, *_, y in rows if g and y]
    mean = statistics.fmean(y for _, y in known)
    t = sum((y - mean) ** 2 for _, y in known)
    means = {g: statistics.fmean(y for h, y in known if h == g) for g in "abcd"}
    w = sum((y - means[g]) ** 2 for g, y in known)
    few = found["few"]
    assert (few["n_rows"], few["n_values"]) == (60, 4)
    assert few["explained"] == pytest.approx(1 - w / t, rel=1e-6) and few["adjusted"] == pytest.approx(1 - w / 56 / (t / 59), rel=1e-6)
    assert found["all"]["explained"] == 1 and found["all"]["adjusted"] is None
    assert (found["none"]["n_rows"], found["none"]["n_values"], found["none"]["explained"]) == (0, 0, None)
    assert found["one"]["explained"] == pytest.approx(0, abs=1e-9)


def test_stored_views_open_in_other_sessions(spark, tmp_path):
    location = str(tmp_path / "views")
    store_views({"view_of_numbers": spark.range(3), "view_without_rows": spark.range(0)}, location)
    later = spark.newSession()
    assert later.table("view_of_numbers").count() == 3 and later.table("view_without_rows").count() == 0
    store_views({"view_of_numbers": spark.range(7)}, location)
    assert spark.newSession().table("view_of_numbers").count() == 7
    spark.sql("DROP VIEW view_of_numbers")
    assert open_views(later, location) == ["view_of_numbers", "view_without_rows"]
    assert later.table("view_of_numbers").count() == 7
    spark.sql("DROP VIEW view_of_numbers")
    spark.sql("DROP VIEW view_without_rows")
