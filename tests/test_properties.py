"""Properties: results do not depend on how rows are partitioned, and cleaning steps are
idempotent. Inputs are random rows built here, with nulls and repeated keys."""

import random

from pyspark.sql import functions as F

from quillstat.operators.baskets import combination_counts
from quillstat.operators.dedupe import keep_first
from quillstat.operators.impute import impute_from_siblings
from quillstat.operators.panel import running_total
from quillstat.operators.stats import category_codes, corr_matrix
from quillstat.plans import film, housing


def rows(seed=0, n=600):
    rng = random.Random(seed)
    return [
        (
            i,
            rng.choice(["p1", "p2", "p3", "p4", None]),
            rng.choice([None, "A", "B", "b", "a"]),
            rng.choice([None] + list(range(5))),
            rng.randrange(40),
        )
        for i in range(n)
    ]


def frame(spark, parts):
    df = spark.createDataFrame(rows(), "id long, key string, val string, num long, day int")
    return df.repartition(parts) if parts else df.coalesce(1)


def as_set(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_operators_ignore_partitioning(spark):
    results = []
    for parts in (None, 3, 11):
        df = frame(spark, parts)
        results.append(
            (
                as_set(keep_first(df, ["key", "val"], ["id"])),
                as_set(impute_from_siblings(df, "key", "id", "val")),
                as_set(running_total(df, "num", ["key"], "day", "t", block=F.floor(F.col("day") / 9))),
                as_set(combination_counts(df.where(F.col("key").isNotNull()), "key", "val", ["id"], 2, max_enumerated=50)),
                as_set(category_codes(df, ["val", "key"])),
                as_set(corr_matrix(df, ["num", "day", "id"]).select("variable", *[F.round(c, 9) for c in ["num", "day", "id"]])),
            )
        )
    assert results[0] == results[1] == results[2]


def test_imputation_is_idempotent_and_keeps_rows(spark):
    df = frame(spark, 4)
    once = impute_from_siblings(df, "key", "id", "val")
    assert once.count() == df.count()
    assert as_set(impute_from_siblings(once, "key", "id", "val")) == as_set(once)


def test_cleaning_is_idempotent(spark, sf01):
    films = film.clean(film.read_movies(spark, sf01))
    assert as_set(films.dropDuplicates()) == as_set(films)
    sales = housing.read_sales(spark, sf01)
    cleaned_keys = housing.prepared(sales)
    assert cleaned_keys.groupBy(*housing.DUPLICATE_KEY).count().where("count > 1").count() == 0
