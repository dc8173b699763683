"""Resamples: exact sizes and the right spread. All values are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillstat.operators.resample import resampled_sums, share_of_part
from quillstat.operators.stats import category_codes


def test_shares_add_up_and_follow_the_sizes():
    sizes = np.array([10, 0, 5, 1, 400, 84])
    shares = np.array([share_of_part(sizes, i, 4000, [3]) for i in range(len(sizes))])
    assert (shares.sum(axis=0) == 500).all() and (shares[1] == 0).all()
    assert np.allclose(shares.mean(axis=1), sizes, rtol=0.05, atol=0.1)
    spread = 500 * (sizes / 500) * (1 - sizes / 500)
    assert np.allclose(shares.var(axis=1), spread, rtol=0.15, atol=0.1)


@pytest.mark.parametrize("poisson", [False, True])
def test_resampled_sums_have_group_size_and_spread(spark, poisson):
    n, n_boot = 3000, 2000
    values = np.random.default_rng(1).normal(5, 2, n)
    rows = [(int(i % 3 == 0), float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "g int, v double").repartition(7).withColumn("one", F.lit(1.0))
    found = resampled_sums(df, "g", ["v", "one"], n_boot, seed=5, poisson=poisson).toPandas()
    assert len(found) == 2 * n_boot
    for g, part in found.groupby("g"):
        own = np.array([v for h, v in rows if h == g])
        if not poisson:
            assert (part["one"] == len(own)).all()
        means = part["v"] / part["one"]
        assert abs(means.mean() - own.mean()) < 0.01 and means.std() == pytest.approx(own.std() / len(own) ** 0.5, rel=0.1)
    again = resampled_sums(df, "g", ["v", "one"], n_boot, seed=5, poisson=poisson).toPandas()
    assert np.allclose(np.sort(found["v"]), np.sort(again["v"]))


def test_codes_follow_binary_order_over_many_ranges(spark):
    titles = [f"The same beginning {i}" for i in range(500)] + ["é", "Z", "a", "", "the", "𝄞", "～"]
    df = spark.createDataFrame([(t, t[:3] or None, i) for i, t in enumerate(titles * 2)], "a string, b string, i int").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = category_codes(df, ["a", "b"]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ranks = [{t: i for i, t in enumerate(sorted(set(values), key=str.encode))} for values in (titles, [t[:3] for t in titles if t])]
    assert {r["i"]: (r["a"], r["b"]) for r in found} == {i: (ranks[0][t], ranks[1].get(t[:3], -1)) for i, t in enumerate(titles * 2)}
