"""Randomised analyses checked by their acceptance rules: independent runs must agree."""

import math

from quillstat.plans import clinic, film, sales


def test_clinic_replicates_and_intervals(spark, sf01):
    labelled = clinic.before_after(clinic.read_monthly(spark, sf01))
    effect = clinic.effect(labelled).collect()[0]
    reps = clinic.bootstrap_replicates(labelled, seed=1).toPandas()
    assert sorted(reps.replicate) == list(range(3000))
    v = labelled.toPandas()
    after = v[(v.period == "after") & v.proportion_deaths.notna()].proportion_deaths
    before = v[(v.period == "before") & v.proportion_deaths.notna()].proportion_deaths
    se = math.sqrt(after.var(ddof=0) / len(after) + before.var(ddof=0) / len(before))
    assert abs(reps["diff"].mean() - effect.mean_diff) < 4 * se
    assert abs(reps["diff"].std(ddof=0) - se) < 0.1 * se

    a = clinic.effect_interval(labelled, seed=2).collect()[0]
    b = clinic.effect_interval(labelled, seed=3).collect()[0]
    width = a.upper - a.lower
    assert a.mean_diff == effect.mean_diff and a.lower < a.upper
    assert abs(a.lower - b.lower) < 0.1 * width and abs(a.upper - b.upper) < 0.1 * width

    p = clinic.effect_interval_poisson(labelled, seed=4).collect()[0]
    assert p.mean_diff == effect.mean_diff
    assert abs(p.lower - a.lower) < 0.15 * width and abs(p.upper - a.upper) < 0.15 * width


def test_regression_band_agrees_between_runs(spark, sf01):
    cleaned = film.clean(film.read_movies(spark, sf01))
    one = film.regression_band(cleaned, seed=5).toPandas()
    two = film.regression_band(cleaned, seed=6).toPandas()
    fit = film.budget_gross_fit(cleaned).collect()[0]
    assert len(one) == 100 and (one.lower <= one.upper).all()
    assert ((one.fitted - (fit.intercept + fit.slope * one.x)).abs() <= 1e-6 * one.fitted.abs().max()).all()
    width = one.upper - one.lower
    assert ((one.lower - two.lower).abs() <= 0.2 * width).all()
    assert ((one.upper - two.upper).abs() <= 0.2 * width).all()


def test_approximate_top_pairs_within_stated_error(spark, sf01):
    cleaned = sales.clean_lines(sales.read_lines(spark, sf01))
    approx = sales.top_pairs_approx(cleaned).toPandas()
    exact = sales.pair_counts(cleaned).toPandas().sort_values("n", ascending=False)
    e = 0.001 * exact.n.sum()
    tenth = exact.n.iloc[9]
    merged = approx.merge(exact, on=["product_1", "product_2"], suffixes=("", "_exact"))
    assert len(merged) == len(approx) <= 10
    assert ((merged.n - merged.n_exact).abs() <= e).all()
    assert (merged.n_exact >= tenth - 2 * e).all()
    high = set(map(tuple, exact[exact.n > tenth + 2 * e][["product_1", "product_2"]].values))
    assert high <= set(map(tuple, approx[["product_1", "product_2"]].values))
