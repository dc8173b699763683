"""Physical plan checks: no row-at-a-time Python UDFs, no window without partition keys, and
filters and column pruning reaching the Parquet scan."""

import re

import pytest

from quillstat.plans import clinic, epidemic, film, housing, sales
from tests.test_plans import CASES

UNPARTITIONED_WINDOW = re.compile(r"windowspecdefinition\([^,()]+ (ASC|DESC) NULLS")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("run", [r for r, _ in CASES], ids=[f"{r.__module__.split('.')[-1]}.{r.__name__}" for r, _ in CASES])
def test_no_python_udf_and_partitioned_windows(spark, sf01, run):
    plan = physical_plan(run(spark, sf01))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert not UNPARTITIONED_WINDOW.search(plan), plan


def test_filters_and_columns_reach_the_scan(spark, sf01):
    plan = physical_plan(epidemic.run_fatality_ranking(spark, sf01))
    assert "PushedFilters: [IsNotNull(date), IsNotNull(total_cases)" in plan or "GreaterThanOrEqual(total_cases,100.0)" in plan
    assert "ReadSchema: struct<continent:string,location:string,date:date,total_cases:double,total_deaths:string>" in plan


def test_deduplication_limits_before_the_shuffle(spark, sf01):
    plan = physical_plan(housing.clean(housing.read_sales(spark, sf01)))
    assert plan.count("WindowGroupLimit") >= 2


def test_top_k_is_not_a_full_sort(spark, sf01):
    assert "TakeOrderedAndProject" in physical_plan(sales.run_top_pairs(spark, sf01))
    assert "TakeOrderedAndProject" in physical_plan(film.run_top_grossing(spark, sf01))


def test_effect_is_one_aggregate(spark, sf01):
    plan = physical_plan(clinic.run_effect(spark, sf01))
    assert plan.count("HashAggregate") == 2


def test_detector_finds_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert UNPARTITIONED_WINDOW.search(physical_plan(df))
