"""Column expressions used across the analyses. All are built-in Spark expressions."""

from quillstat.functions.numbers import decimal_text, ratio, to_double, whole_number, whole_or_null
from quillstat.functions.text import (
    city_label,
    recode,
    recode_with_default,
    split_at_first,
    split_from_right,
    split_words,
)
from quillstat.functions.dates import month_prefix, parse_month_day_year_time, parse_timestamp

__all__ = [
    "whole_number",
    "whole_or_null",
    "decimal_text",
    "ratio",
    "to_double",
    "split_at_first",
    "split_from_right",
    "split_words",
    "city_label",
    "recode",
    "recode_with_default",
    "month_prefix",
    "parse_month_day_year_time",
    "parse_timestamp",
]
