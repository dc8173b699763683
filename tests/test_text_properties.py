"""Column functions against plain-Python statements of the same rules, on random short texts
made of blanks, commas, periods, signs, digits and letters (all generated here)."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quillstat.functions import city_label, split_at_first, split_from_right, split_words, whole_number

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet=" ,.aZé1-+0", max_size=14)), min_size=1, max_size=25)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def py_whole(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


def py_first_split(s):
    if s is None or "," not in s:
        return (None, None)
    p = s.index(",") + 1
    keep = len(s.rstrip(" ")) - p - 1
    tail = None if keep < 0 else (s[len(s) - keep:] if keep > 0 else "")
    return (s[: p - 1], tail)


def py_from_right(s):
    if s is None:
        return (None, None, None)
    parts = s.replace(",", ".").split(".")
    if len(parts) > 4:
        return (None, None, None)
    pick = [parts[-k] if len(parts) >= k and parts[-k] != "" else None for k in (1, 2, 3)]
    return tuple(pick)


def py_city(s):
    if s is None:
        return None
    parts = s.split(",")
    if len(parts) < 3:
        return None
    return parts[1] + " " + parts[2].lstrip(" ").split(" ")[0]


def py_words(s):
    if s is None:
        return (None, None, None, None)
    parts = s.split(" ", 3)
    return tuple(parts + [None] * (4 - len(parts)))


@SETTINGS
@given(values=TEXTS)
def test_whole_number_rule(spark, values):
    got = [r[0] for r in frame(spark, values).select(whole_number("v")).collect()]
    assert got == [py_whole(v) for v in values]


@SETTINGS
@given(values=TEXTS)
def test_first_comma_rule(spark, values):
    head, tail = split_at_first("v")
    got = [tuple(r) for r in frame(spark, values).select(head, tail).collect()]
    assert got == [py_first_split(v) for v in values]


@SETTINGS
@given(values=TEXTS)
def test_from_right_rule(spark, values):
    got = [tuple(r) for r in frame(spark, values).select(*split_from_right("v", 3)).collect()]
    assert got == [py_from_right(v) for v in values]


@SETTINGS
@given(values=TEXTS)
def test_city_label_rule(spark, values):
    got = [r[0] for r in frame(spark, values).select(city_label("v")).collect()]
    assert got == [py_city(v) for v in values]


@SETTINGS
@given(values=TEXTS)
def test_split_words_rule(spark, values):
    got = [tuple(r) for r in frame(spark, values).select(*split_words("v", 4)).collect()]
    assert got == [py_words(v) for v in values]


def py_stamp(s):
    import datetime

    if s is None or not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}", s.strip(" ")):
        return None
    t = s.strip(" ")
    try:
        return datetime.datetime(2000 + int(t[6:8]), int(t[0:2]), int(t[3:5]), int(t[9:11]), int(t[12:14]))
    except ValueError:
        return None


TWO = st.integers(0, 99).map(lambda i: f"{i:02d}")
STAMPS = st.lists(
    st.one_of(st.none(), st.builds(lambda a, b, c, d, e: f"{a}/{b}/{c} {d}:{e}", TWO, TWO, TWO, TWO, TWO)),
    min_size=1,
    max_size=25,
)


@SETTINGS
@given(values=STAMPS)
def test_timestamp_rule(spark, values):
    from quillstat.functions import parse_month_day_year_time

    got = [r[0] for r in frame(spark, values).select(parse_month_day_year_time("v")).collect()]
    assert got == [py_stamp(v) for v in values]
