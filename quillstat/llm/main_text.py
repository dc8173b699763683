"""Main text of web pages by composite text density.

Every element of the page gets a density: its characters per tag, lowered as links hold more of
its characters and tags. The element whose children's densities add up to most is the core of
the article. The lowest density on the way from it up to the body is the threshold that
elements beside that way must reach to belong to the article as well.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstat.llm.blocks import row_blocks

#: Elements that never close.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var".split()
)
#: Elements that hold no article text.
_NEVER = frozenset(
    "head script style noscript template nav footer aside form button select textarea iframe object svg canvas audio video dialog menu".split()
)
#: Whole class names, ids and roles that mark what stands around an article.
_AROUND = re.compile(
    r"(?i)(?:^|\s)(?:site[_-])?(?:ads?|advert\w*|banner|breadcrumbs?|comments?|replies|cookies?|consent|notice|disclaimer|footer|header|masthead|menu|nav|navbar|navigation|"
    r"newsletter|pagination|pager|popup|modal|promo\w*|related|recommended|share|sharing|social|side-?bar|sponsor\w*|subscribe|toolbar|widget|complementary|contentinfo|search)"
    r"(?:[_-](?:area|bar|box|container|left|links|list|right|section|wrapper))?(?=$|\s)"
)
#: Those of them that may hold more text than the article does.
_READERS = re.compile(r"(?i)(?:^|\s)(?:comments?|replies)(?=$|[\s_-])")
#: Elements that end an open paragraph when they start.
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
_SAME_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


_PARAGRAPH_LIMITS = _ENDS_PARAGRAPH - {"p"} | {"li", "td", "th"}
_INLINE_LIMITS = _ENDS_PARAGRAPH | {"li", "td", "th"}
_IN_HEAD = _VOID | {"title", "script", "style", "noscript", "template"}
#: Elements whose content is not markup and is never article text.
_RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|</(?P<close>[A-Za-z][^\s/>]*)[^>]*>?|<(?P<open>[A-Za-z][^\s/>]*)",
    re.S,
)
#: The end of a tag, or the start of a quoted value in it.
_IN_TAG = re.compile(r""">|=\s*(["'])""")
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")


class _Node:
    __slots__ = ("tag", "parent", "parts", "around", "chars", "tags", "link_chars", "link_tags", "density", "total", "marked")

    def __init__(self, tag: str, parent: _Node | None, around: bool, marked: bool = False):
        self.tag, self.parent, self.around, self.marked = tag, parent, around, marked
        self.parts: list[_Node | str] = []


class _Page:
    """Builds the element tree of a page, closing what the page leaves open."""

    def __init__(self, source: str) -> None:
        self.root = self.at = _Node("body", None, False)
        self.open: Counter[str] = Counter()
        self.quotes = True
        done = 0
        while done < len(source):
            mark = _MARKUP.search(source, done)
            text = source[done : mark.start() if mark else len(source)]
            if text:
                self.at.parts.append(unescape(text) if "&" in text else text)
            if mark is None:
                break
            done = mark.end()
            if mark["close"]:
                self._end(mark["close"].lower())
            elif mark["open"]:
                tag = mark["open"].lower()
                end = self._tag_end(source, done)
                self._start(tag, source[done:end])
                done = end + 1
                if tag in _RAW:
                    end = re.compile(rf"(?i)</{tag}(?=[\s/>])[^>]*>?").search(source, done)
                    done = end.end() if end else len(source)
                    self._end(tag)

    def _tag_end(self, source: str, at: int) -> int:
        """Where the tag ends whose name ends at ``at``. Quoted values may hold any character; once
        a quote is never closed, quotes count as plain characters in the rest of the page."""
        start = at
        while self.quotes:
            mark = _IN_TAG.search(source, at)
            if mark and not mark[1]:
                return mark.start()
            at = source.find(mark[1], mark.end()) + 1 if mark else 0
            self.quotes = at > 0
        end = source.find(">", start)
        return end if end >= 0 else len(source)

    def _start(self, tag: str, rest: str) -> None:
        if tag in ("html", "body"):
            return
        if self.at.tag == "head" and tag not in _IN_HEAD:
            self._close({"head"}, set())
        if tag in _VOID:
            self.at.parts.append(" " if tag in ("br", "hr") else "")
            return
        if tag in _ENDS_PARAGRAPH:
            self._close({"p"}, _PARAGRAPH_LIMITS)
        elif tag in _SAME_ENDS:
            self._close(_SAME_ENDS[tag], {"ul", "ol", "dl", "table", "select"})
        around, marked = tag in _NEVER or tag == "header" and not self.open["article"], False
        if rest and not around and not rest.isspace():
            values = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(rest)}
            marks = " ".join(values.get(k, "") for k in ("class", "id", "role"))
            around = "hidden" in values or values.get("aria-hidden") == "true"
            if not around and tag not in ("article", "main") and _AROUND.search(marks):
                around, marked = True, not _READERS.search(marks)
        node = _Node(tag, self.at, around, marked)
        self.at.parts.append(node)
        self.at = node
        self.open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag not in ("html", "body") and tag not in _VOID:
            self._close({tag}, _INLINE_LIMITS if tag in _INLINE else set())

    def _close(self, tags: set[str], limits: set[str]) -> None:
        """Leave the nearest open element of ``tags``, unless one of ``limits`` is nearer."""
        if not any(self.open[tag] for tag in tags):
            return
        node = self.at
        while node.tag not in tags:
            if node.tag in limits:
                return
            node = node.parent
        while self.at is not node.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent


def _keep_largest(root: _Node) -> None:
    """Let elements back in that only their names mark, if they hold most of the text of a page on
    which no element is declared to be the article."""
    if any(n.tag in ("article", "main") for n in _ordered(root)):
        return
    nodes, at = [root], 0
    while at < len(nodes):
        nodes += [p for p in nodes[at].parts if isinstance(p, _Node) and (p.marked or not p.around)]
        at += 1
    if not any(n.marked for n in nodes):
        return
    for node in reversed(nodes):
        node.chars = sum(len(p) - p.count(" ") if isinstance(p, str) else p.chars if p.marked or not p.around else 0 for p in node.parts)
    for node in nodes:
        if node.marked and 2 * node.chars > root.chars:
            node.around = False


def _ordered(root: _Node) -> list[_Node]:
    """All elements that may hold article text, parents first."""
    nodes, at = [root], 0
    while at < len(nodes):
        nodes += [p for p in nodes[at].parts if isinstance(p, _Node) and not p.around]
        at += 1
    return nodes


def _measure(nodes: list[_Node]) -> None:
    for node in reversed(nodes):
        children = [p for p in node.parts if isinstance(p, _Node) and not p.around]
        own = sum(len(" ".join(p.split())) for p in node.parts if isinstance(p, str))
        node.chars = own + sum(c.chars for c in children)
        node.tags = len(children) + sum(c.tags for c in children)
        node.link_chars = node.chars if node.tag == "a" else sum(c.link_chars for c in children)
        node.link_tags = sum(c.link_tags + (c.tag == "a") for c in children)
    body = nodes[0]
    share = body.link_chars / max(1, body.chars)
    for node in nodes:
        c, t, lc, lt = node.chars, max(1, node.tags), max(1, node.link_chars), max(1, node.link_tags)
        base = math.log(c / max(1, c - node.link_chars) * lc + share * c + math.e)
        node.density = c / t * math.log(c / lc * t / lt + 1) / math.log(base + 1) if c else 0.0
    for node in nodes:
        children = [p for p in node.parts if isinstance(p, _Node) and not p.around and p.tag not in _INLINE]
        node.total = sum(c.density for c in children) or node.density


def _text(root: _Node, path: set[_Node], threshold: float) -> str:
    """Text below ``root`` in page order, blocks kept apart by white space. Right below elements of
    ``path``, those of less density than the threshold are left out."""
    pieces: list[str] = []
    stack: list[_Node | str] = [root]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            pieces.append(part)
            continue
        gap = [] if part.tag in _INLINE else [" "]
        inside = part.parts
        if part.around:
            inside = []
        elif part in path:
            inside = [p if isinstance(p, str) or p.around or p in path or p.tag in _INLINE or p.density >= threshold or _heading(p) else " " for p in inside]
        stack += [*gap, *reversed(inside), *gap]
    return "".join(pieces)


def _heading(node: _Node) -> bool:
    return node.tag in ("h1", "h2", "h3", "h4", "h5", "h6", "p")


def main_text(html: str | None) -> str:
    """The article of a page as one line of text; empty if the page has none."""
    root = _Page(html or "").root
    _keep_largest(root)
    nodes = _ordered(root)
    _measure(nodes)
    best = max((n for n in nodes if n.tag not in _INLINE), key=lambda n: n.total)
    above, node = set(), best.parent
    while node is not None:
        above.add(node)
        node = node.parent
    threshold = min(n.density for n in (best, *above))
    return " ".join(_text(root, above, threshold).split())


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace the page source by ``text``, the article without what stands around it.

    All rows and other columns stay. A null, empty or textless page gives an empty text.
    """
    out = pages.drop("text") if html != "text" else pages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch, html):
                texts = pa.array([main_text(h) for h in part.column(html).to_pylist()], pa.string())
                names = [n for n in part.schema.names if n != html]
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), texts], [*names, "text"])

    return out.mapInArrow(run, out.drop(html).select("*", F.lit("").alias("text")).schema)
