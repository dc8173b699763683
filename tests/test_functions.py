"""Column functions on small invented rows, including dirty and edge values."""

import datetime

from pyspark.sql import functions as F

from quillstat.functions import (
    city_label,
    month_prefix,
    parse_month_day_year_time,
    ratio,
    recode,
    recode_with_default,
    split_at_first,
    split_from_right,
    split_words,
    whole_number,
    whole_or_null,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_whole_number_accepts_sign_and_digits_only(spark):
    values = [" 12 ", "-3", "+4", "12.0", "", "abc", None, "99999999999999999999"]
    got = [r[0] for r in one_col(spark, values).select(whole_number("v")).collect()]
    assert got == [12, -3, 4, None, None, None, None, None]


def test_whole_or_null_keeps_only_whole_values(spark):
    got = [r[0] for r in one_col(spark, [3.0, 2.5, None, float("nan")], "double").select(whole_or_null("v")).collect()]
    assert got == [3, None, None, None]


def test_ratio_guards_zero_and_null(spark):
    df = spark.createDataFrame([(1.0, 4.0), (1.0, 0.0), (None, 4.0)], "a double, b double")
    assert [r[0] for r in df.select(ratio("a", "b", 100.0)).collect()] == [25.0, None, None]


def test_split_at_first_comma(spark):
    df = one_col(spark, ["1 ELM ST, AVON", "1 ELM ST,AVON", "1 ELM ST", None, "1 ELM ST, AVON  "])
    street, city = split_at_first("v")
    got = [tuple(r) for r in df.select(street, city).collect()]
    assert got == [("1 ELM ST", "AVON"), ("1 ELM ST", "VON"), (None, None), (None, None), ("1 ELM ST", "ON  ")]


def test_split_from_right_counts_parts_from_the_right(spark):
    df = one_col(spark, ["1 ELM ST, AVON, TN", "AVON, TN", "1 N. ELM ST., AVON, TN"])
    state, city, street = split_from_right("v", 3)
    got = [tuple(r) for r in df.select(street, city, state).collect()]
    assert got == [("1 ELM ST", " AVON", " TN"), (None, "AVON", " TN"), (None, None, None)]


def test_city_label_keeps_leading_blank_and_state(spark):
    df = one_col(spark, ["9 Oak St, Salem, OR 97301", "9 Oak St, Salem, MA 01970", "no commas"])
    assert [r[0] for r in df.select(city_label("v")).collect()] == [" Salem OR", " Salem MA", None]


def test_split_words_pads_with_null(spark):
    df = one_col(spark, ["May 5, 1990 (New Zealand)", "1990 (Peru)"])
    got = [tuple(r) for r in df.select(*split_words("v", 4)).collect()]
    assert got == [("May", "5,", "1990", "(New Zealand)"), ("1990", "(Peru)", None, None)]


def test_recode_forms(spark):
    df = one_col(spark, ["Y", "N", "Yes", "?", None])
    kept = [r[0] for r in df.select(recode("v", {"Y": "Yes", "N": "No"})).collect()]
    defaulted = [r[0] for r in df.select(recode_with_default("v", {"Yes": "Yes", "Y": "Yes"}, "No")).collect()]
    assert kept == ["Yes", "No", "Yes", "?", None]
    assert defaulted == ["Yes", "No", "Yes", "No", "No"]


def test_parse_month_day_year_time(spark):
    df = one_col(spark, ["01/22/19 16:49", "13/45/19 10:00", "Order Date", None, "02/30/19 10:00"])
    got = [r[0] for r in df.select(parse_month_day_year_time("v")).collect()]
    assert got == [datetime.datetime(2019, 1, 22, 16, 49), None, None, None, None]


def test_month_prefix(spark):
    df = one_col(spark, ["04/19/19 08:46", "Order Date", None, "1/"])
    assert [r[0] for r in df.select(month_prefix("v")).collect()] == [4, None, None, None]


def test_whole_number_is_null_safe_inside_sums(spark):
    df = one_col(spark, ["1", "", None, "2"])
    assert df.agg(F.sum(whole_number("v"))).collect()[0][0] == 3
