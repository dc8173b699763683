"""Splitting and recoding text columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from quillstat.functions._col import as_col


def split_at_first(c: Column | str, sep: str = ",") -> tuple[Column, Column]:
    """Split text around its first ``sep`` into (head, tail), as a left-and-right substring would.

    With ``p`` the position of the separator and ``n`` the length without trailing blanks,
    head is the text before the separator and tail the last ``n - p - 1`` characters of the
    full text: exactly one character after the separator is skipped, and trailing blanks shift
    the cut. Tail is empty when that count is 0 and null when it is negative. Without a
    separator, or for null text, both are null.
    """
    s = as_col(c)
    p = F.instr(s, sep)
    keep = F.length(F.rtrim(s)) - p - F.lit(1)
    found = p > 0
    head = F.when(found, F.substring(s, F.lit(1), p - F.lit(1)))
    tail = F.when(found & (keep >= 0), F.right(s, keep))
    return head, tail


def split_from_right(c: Column | str, n_parts: int = 3, max_parts: int = 4) -> list[Column]:
    """Parts of dotted text counted from the right, after commas become periods.

    Returns ``[part 1, part 2, ..., part n_parts]`` counted from the right. More than
    ``max_parts`` parts make every part null; an absent or empty part is null. Blanks are kept.
    """
    parts = F.split(F.replace(as_col(c), F.lit(","), F.lit(".")), r"[.]", -1)
    size_ok = F.size(parts) <= max_parts
    out = []
    for k in range(1, n_parts + 1):
        piece = F.try_element_at(parts, F.lit(-k))
        out.append(F.when(size_ok & (F.length(piece) > 0), piece))
    return out


def split_words(c: Column | str, n: int = 4, sep: str = " ") -> list[Column]:
    """Split at single ``sep`` characters into at most ``n`` parts; the last keeps the rest.

    Absent parts are null; doubled separators give empty parts.
    """
    parts = F.split(as_col(c), F.lit(sep) if sep != " " else F.lit(" "), n)
    return [F.get(parts, i) for i in range(n)]


def city_label(c: Column | str) -> Column:
    """City label of a ``number street, city, ST zip`` address: second comma field, a blank,
    then the first blank-separated word of the third field, blanks kept (`` Salem OR``).
    Null when the address has fewer than three comma fields.
    """
    parts = F.split(as_col(c), ",", -1)
    third = F.get(parts, 2)
    first_word = F.get(F.split(F.ltrim(third), " ", -1), 0)
    return F.when(F.size(parts) >= 3, F.concat(F.get(parts, 1), F.lit(" "), first_word))


def recode(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace exact matches by their mapped value; anything else, null included, is unchanged."""
    x = as_col(c)
    out = None
    for src, dst in mapping.items():
        out = F.when(x == F.lit(src), F.lit(dst)) if out is None else out.when(x == F.lit(src), F.lit(dst))
    return x if out is None else out.otherwise(x)


def recode_with_default(c: Column | str, mapping: Mapping[str, str], default: str) -> Column:
    """Replace exact matches by their mapped value; anything else, null included, becomes ``default``."""
    x = as_col(c)
    out = None
    for src, dst in mapping.items():
        out = F.when(x == F.lit(src), F.lit(dst)) if out is None else out.when(x == F.lit(src), F.lit(dst))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))
