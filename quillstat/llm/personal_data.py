"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Plain identifiers are found by pattern and checksum. Disguised ones are found by small
transducers that rewrite look-alike letters, digits of other scripts, spelled-out digits and
"at"/"dot" phrases into plain characters while keeping, for every character written, the span
of the source it came from. The same detectors then run on the rewritten text and their
matches are mapped back to source positions.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstat.llm.blocks import row_blocks

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

#: Cyrillic and Greek letters that look like Latin ones, and the Latin letters.
_LOOK_ALIKES = str.maketrans(
    "авеорсухіјѕԁһАВЕКМНОРСТХІЈЅαονρικΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "abeopcyxijsdhABEKMHOPCTXIJSaovpikABEZHIKMNOPTYX",
)
#: Names of the digits in the languages of the texts.
_SPELLED = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
    "zéro": "0", "un": "1", "une": "1", "deux": "2", "trois": "3", "quatre": "4",
    "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "null": "0", "eins": "1", "zwei": "2", "zwo": "2", "drei": "3", "vier": "4",
    "fünf": "5", "fuenf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4",
    "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
}
#: Longer names first, as some begin with others.
_NAME = "(?:" + "|".join(sorted(_SPELLED, key=len, reverse=True)) + ")"
_PLUS = "(?:plus|más|mas)"
_DIGIT_RUN = re.compile(rf"(?i)(?<![^\W_])(?:{_PLUS}[ ,-]+)?{_NAME}(?:[ ,-]+{_NAME}){{3,}}(?![^\W_])")
_DIGIT_WORD = re.compile(rf"(?i){_PLUS}|{_NAME}")
#: A sign in brackets; the blanks before it belong to it as well.
_BRACKETED = re.compile(r"(?i)[\[({<][ \t]*(at|dot|@|\.)[ \t]*[\])}>][ \t]*")
_BARE = re.compile(
    r"(?i)(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+(?: +(at) +| *@ *)[A-Za-z0-9-]+(?:(?: +dot +|\.)[A-Za-z0-9-]+)*(?: +dot +)[A-Za-z]{2,}(?![A-Za-z0-9])"
)
_BARE_PART = re.compile(r"(?i) +(at|dot) +| *(@) *")


def luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers written plainly, leftmost and non-overlapping within each kind."""
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text, start - 1):
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            end = match.end()
            found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    if _DIGIT.search(text):
        for match in _IP.finditer(text):
            if all(len(part.lstrip("0")) < 4 and int(part[-3:]) <= 255 for part in match[0].split(".")):
                found.append(("ip", *match.span()))
        for match in _CARD.finditer(text):
            digits = match[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *match.span()))
        for match in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, match[0])) <= 15:
                found.append(("phone", *match.span()))
    return found


def _plain_character(char: str) -> str:
    """The ASCII character that a single character stands for, or itself."""
    code = ord(char)
    if 0xFF01 <= code <= 0xFF5E:
        return chr(code - 0xFEE0)
    digit = unicodedata.decimal(char, None)
    return str(digit) if digit is not None else char.translate(_LOOK_ALIKES)


class _Disguise(dict):
    """Translation table filled as characters are met."""

    def __missing__(self, code: int) -> int:
        self[code] = ord(_plain_character(chr(code)))
        return self[code]


#: Characters beyond the Latin letters and general punctuation.
_FOREIGN = re.compile("[^\\x00-\u024f\u2000-\u206f]")
_disguise = _Disguise({code: code for code in range(128)})


def rewritten(text: str) -> tuple[str, list[tuple[int, int, int, int]]]:
    """The text with disguises undone, and the edits as (start, end in the result, start, end in
    the source) in order. Characters replaced one by one are edits too."""
    plain = text.translate(_disguise) if not text.isascii() and _FOREIGN.search(text) else text
    changes: list[tuple[int, int, str]] = []
    if plain is not text and plain != text:
        changes += [(i, i + 1, b) for i, (a, b) in enumerate(zip(text, plain)) if a != b]
    low = plain.lower()
    phrases: list[tuple[int, int, str]] = []
    for match in _DIGIT_RUN.finditer(plain):
        place = match.start()
        for word in _DIGIT_WORD.finditer(plain, *match.span()):
            phrases.append((place, word.end(), _SPELLED.get(word[0].lower(), "+")))
            place = word.end()
    signs = {"at": "@", "dot": ".", "@": "@", ".": "."}
    end = 0
    for match in _BRACKETED.finditer(plain):
        start = match.start()
        while start > end and plain[start - 1] in " \t":
            start -= 1
        end = match.end()
        phrases.append((start, end, signs[match[1].lower()]))
    if " dot " in low:
        for match in _BARE.finditer(plain):
            for part in _BARE_PART.finditer(plain, *match.span()):
                if part[0] != "@":
                    phrases.append((*part.span(), signs[(part[1] or part[2]).lower()]))
    phrases.sort()
    edits, pieces, done, written, single = [], [], 0, 0, 0
    for start, end, new in [*phrases, (len(text), len(text), "")]:
        if start < done:
            continue
        while single < len(changes) and changes[single][0] < start:
            place = changes[single][0]
            if place >= done:
                edits.append((written + place - done, written + place - done + 1, place, place + 1))
            single += 1
        pieces.append(plain[done:start])
        written += start - done
        if end > start:
            edits.append((written, written + len(new), start, end))
            pieces.append(new)
            written += len(new)
        done = end
    return "".join(pieces), edits


def disguised_spans(text: str) -> list[Span]:
    """Identifiers that appear only once disguises are undone, as spans of the source text."""
    changed, edits = rewritten(text)
    if not edits:
        return []
    starts = [e[0] for e in edits]

    def source(place: int, end: bool) -> int:
        i = bisect_right(starts, place - end) - 1
        if i < 0:
            return place
        first, last, start, stop = edits[i]
        if place - end < last:
            return stop if end else start
        return stop + place - last

    found = []
    for kind, start, end in plain_spans(changed):
        i = bisect_right(starts, end - 1) - 1
        if i >= 0 and edits[i][1] > start:
            begin, stop = source(start, False), source(end, True)
            found.append((kind, begin, stop))
    return found


def all_spans(text: str | None) -> tuple[list[Span], list[Span]]:
    """Plain spans, and those with disguised ones added, both by start and kind. A disguised
    identifier of which a plain pattern sees only a part is added as a whole beside that part."""
    text = text or ""
    order = lambda span: (span[1], KINDS.index(span[0]), span[2])
    plain = sorted(plain_spans(text), key=order)
    own = {kind: [s for s in plain if s[0] == kind] for kind in KINDS}
    starts = {kind: [s[1] for s in spans] for kind, spans in own.items()}

    def known(span: Span) -> bool:
        """Whether a plain span of its kind, of which no two overlap, covers the span."""
        i = bisect_right(starts[span[0]], span[1]) - 1
        return i >= 0 and span[2] <= own[span[0]][i][2]

    more = [s for s in disguised_spans(text) if not known(s)]
    return plain, sorted(plain + more, key=order) if more else plain


def masked(text: str | None, spans: list[Span]) -> str | None:
    """The text with every span replaced by its kind in brackets; touching spans merge."""
    if text is None or not spans:
        return text
    pieces, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            pieces += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(pieces) + text[done:]


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``plain_spans`` and ``spans`` (kind, start, end in code points) and ``masked_text``.

    ``spans`` holds the plain spans and the disguised ones. All rows and other columns stay; a
    null text has no spans and stays null.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    names = ["plain_spans", "spans", "masked_text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch, text):
                texts = part.column(text).to_pylist()
                found = [all_spans(t) for t in texts]
                lists = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in f[i]] for f in found], kind) for i in (0, 1)]
                hidden = pa.array([masked(t, f[1]) for t, f in zip(texts, found)], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, *lists, hidden], [*part.schema.names, *names])

    out = docs.drop(*names)
    spans = F.expr("array(struct('' AS kind, 1 AS start, 1 AS end))")
    schema = out.select("*", spans.alias(names[0]), spans.alias(names[1]), F.lit("").alias(names[2])).schema
    return out.mapInArrow(run, schema)
