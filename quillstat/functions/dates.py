"""Date and time parsing from text."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quillstat.functions._col import as_col

#: ``MM/dd/yy HH:mm`` as written in the order export files.
MONTH_DAY_YEAR_TIME = "MM/dd/yy HH:mm"

_FIELDS = re.compile("yyyy|yy|MM|dd|HH|mm|ss")


def parse_timestamp(c: Column | str, patterns: Sequence[str], century: int = 2000) -> Column:
    """Read text as ``timestamp_ntz`` under the first of ``patterns`` that fits all of it.

    A pattern holds the fields yyyy or yy, MM, dd, HH, mm and ss, each as many digits as letters,
    and any other characters as they stand; a time field that it lacks is zero. Two-digit years
    fall in ``century``. Outer blanks are ignored. Text that no pattern fits, impossible dates and
    null give null; no other format is guessed. The wall-clock value is built directly, so the
    result never depends on the session time zone.
    """
    text = F.trim(as_col(c))
    stamps = []
    for pattern in patterns:
        # Every field has a fixed place, so it is read by position.
        part = {m[0]: F.substring(text, m.start() + 1, len(m[0])).try_cast("int") for m in _FIELDS.finditer(pattern)}
        if not {"MM", "dd"} <= part.keys() or not {"yyyy", "yy"} & part.keys():
            raise ValueError(f"{pattern} does not state a date")
        year = part["yyyy"] if "yyyy" in part else part["yy"] + F.lit(century)
        time = [part.get(f, F.lit(0)) for f in ("HH", "mm", "ss")]
        written = "".join(f"[0-9]{{{len(p)}}}" if _FIELDS.fullmatch(p) else re.escape(p) for p in re.split(f"({_FIELDS.pattern})", pattern))
        stamps.append((text.rlike(rf"^{written}\z"), F.try_make_timestamp_ntz(year, part["MM"], part["dd"], *time)))
    chosen = F.when(*stamps[0])
    for fits, stamp in stamps[1:]:
        chosen = chosen.when(fits, stamp)
    return chosen


def parse_month_day_year_time(c: Column | str, century: int = 2000) -> Column:
    """Read ``MM/dd/yy HH:mm`` text as ``timestamp_ntz``, as :func:`parse_timestamp` does."""
    return parse_timestamp(c, [MONTH_DAY_YEAR_TIME], century)


def month_prefix(c: Column | str) -> Column:
    """The first two characters of a date text as an integer; null unless they are digits."""
    head = F.substring(as_col(c), 1, 2)
    return F.when(head.rlike(r"^[0-9]+$"), head.try_cast("int"))
