"""The visible text of web pages, laid out in lines and blocks.

``parse_page`` builds a tree with the tags that HTML lets authors leave out.
``page_text`` walks it as a text browser would: hidden parts are skipped, blocks
stand on lines of their own with the spacing of their kind, list items get marks
and indents, and table cells line up in columns.
"""

from __future__ import annotations

import re
import textwrap
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NEVER_SHOWN = frozenset("head title script style template noscript iframe object audio video canvas datalist".split())
#: What may stand in a head; anything else ends it.
IN_HEAD = frozenset("base basefont bgsound link meta title style script noscript noframes template".split())
#: Parts of drawings and formulas that are not drawn.
UNDRAWN = frozenset("defs desc metadata symbol clippath mask pattern marker annotation annotation-xml".split())
#: Blocks with an empty line around them, and those that only begin a line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure fieldset hr menu".split())
PLAIN = frozenset(
    "html body div section article nav aside header footer main address li dt dd form figcaption details summary dialog legend"
    " caption tr td th thead tbody tfoot center search optgroup option".split()
)
#: An opening tag ends these open elements, unless one of the second kind lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "caption", "colgroup"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}),
    "body": ({"head"}, set()),
}
ENDS_PARAGRAPH = (SPACED | PLAIN) - {"html", "body", "tr", "td", "th", "thead", "tbody", "tfoot", "caption", "option", "optgroup", "legend"}
#: Elements that hold rows or cells, and what may stand in them; anything else goes in front of the table.
ROW_HOLDERS = frozenset("table thead tbody tfoot tr".split())
TABLE_PARTS = frozenset("caption colgroup col thead tbody tfoot tr td th".split())
IN_TABLE = TABLE_PARTS | {"table", "style", "script", "template"}
SCOPE = {"td", "th", "table", "caption", "button", "object"}
#: Deeper elements become siblings, as in browsers.
_DEEPEST = 200
#: Fields whose value browsers do not show as text.
VALUE_UNSEEN = frozenset("password checkbox radio file range color".split())
_CELL = 60
_SPACE = re.compile(r"[ \t\n\r\f]+")
_INTEGER = re.compile(r"[ \t\n\r\f]*([+-]?[0-9]{1,10})(?![0-9])")
_UNSEEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_VISIBILITY = re.compile(r"visibility\s*:\s*(hidden|collapse|visible)", re.IGNORECASE)


class Element:
    __slots__ = ("attributes", "children", "tag")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag, self.attributes, self.children = tag, attributes, []


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.open = [self.root]
        self.at: dict[str, list[int]] = defaultdict(list)  # places in ``open`` by tag
        self.places: list[Element] = []  # for open elements below the deepest level: what takes their content

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)

    def innermost(self, tags: Iterable[str]) -> int:
        """The place in ``open`` of the innermost element among ``tags``; 0 if there is none."""
        return max((self.at[t][-1] for t in tags if self.at.get(t)), default=0)

    def close_from(self, place: int) -> None:
        for element in self.open[place:]:
            self.at[element.tag].pop()
        del self.open[place:]
        del self.places[max(0, place - _DEEPEST) :]

    def end(self, tags: set[str], barriers: set[str]) -> None:
        """Close the innermost open element among ``tags``, and all within it."""
        place = self.innermost(tags)
        if place and place >= self.innermost(barriers):
            self.close_from(place)

    def add(self, child: Element | str) -> None:
        """Put ``child`` into the innermost open element, or in front of the table if it cannot stand there."""
        if self.places:
            self.add_below(child)
            return
        stray = bool(child.strip(" \t\n\r\f")) if isinstance(child, str) else child.tag not in IN_TABLE
        table = self.innermost(["table"])
        if stray and table and self.open[-1].tag in ROW_HOLDERS:
            siblings = self.open[table - 1].children
            siblings.insert(len(siblings) - 1, child)
        else:
            self.open[-1].children.append(child)

    def add_below(self, child: Element | str) -> None:
        """Put ``child`` where the content of the innermost element goes, or after what has come since."""
        siblings, place = self.open[_DEEPEST - 1].children, self.places[-1]
        if isinstance(child, Element) and child.tag not in VOID:
            siblings.append(_as_within(place, child))
            return
        if not siblings or siblings[-1] is not place:
            place = _as_within(place, Element("pre" if place.tag in ("pre", "textarea") else "div", {}))
            siblings.append(place)
            self.places[-1] = place
        place.children.append(child)

    def enter(self, element: Element) -> None:
        """Add ``element`` and open it."""
        below = len(self.open) >= _DEEPEST
        if below and self.places and not _has_own_look(element):
            self.places.append(self.places[-1])
        else:
            self.add(element)
            if below:
                self.places.append(element)
        self.at[element.tag].append(len(self.open))
        self.open.append(element)

    def end_strays(self) -> None:
        """Close what stands in front of the innermost table, as its next part begins."""
        holder = self.innermost(ROW_HOLDERS)
        if holder > self.innermost(("td", "th", "caption")):
            self.close_from(holder + 1)

    def drawn(self) -> bool:
        return bool(self.at.get("svg") or self.at.get("math"))

    def handle_starttag(self, tag, attrs):
        if tag == "html":
            return
        if tag in TABLE_PARTS:
            self.end_strays()
        if tag in ENDS_PARAGRAPH:
            self.end({"p"}, SCOPE)
        if tag in ENDS:
            self.end(*ENDS[tag])
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.close_from(len(self.open) - 1)
        element = Element(tag, dict(attrs))
        if tag in UNDRAWN and self.drawn():
            element.attributes["hidden"] = None
        elif tag == "text" and self.drawn():
            self.add(" ")  # each text of a drawing has a place of its own
        if tag in VOID:
            self.add(element)
        else:
            self.enter(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if self.open[-1].tag == tag and tag not in ("svg", "math") and self.drawn():
            self.close_from(len(self.open) - 1)

    def handle_endtag(self, tag):
        if tag == "br":
            self.handle_starttag("br", [])
        elif tag not in ("html", "body"):
            self.end({tag}, {"table"} if tag not in ("table", "td", "th", "tr", "tbody", "thead", "tfoot") else set())

    def handle_data(self, data):
        if self.open[-1].tag in ("pre", "textarea") and not self.open[-1].children:
            data = data.removeprefix("\r").removeprefix("\n")
        if self.open[-1].tag == "head" and data.strip(" \t\n\r\f"):
            self.close_from(len(self.open) - 1)
        self.add(data)


def parse_page(html: str) -> Element:
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return builder.root


class _Lines:
    """Lines of text; breaks take effect when text follows, the widest one asked for."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap, self.space, self.indent, self.mark = 0, False, "", ""

    def text(self, data: str, keep: bool) -> None:
        if keep:
            first, *rest = data.replace("\r\n", "\n").split("\n")
            self.put(first)
            for line in rest:
                self.newline()
                self.put(line)
            return
        words = [w for w in _SPACE.split(data) if w]
        if not words:
            self.space = self.space or bool(data)
            return
        if self.space or data[0] in " \t\n\r\f":
            self.put(" " if self.line else "")
        self.put(" ".join(words))
        self.space = data[-1] in " \t\n\r\f"

    def put(self, text: str) -> None:
        if not text:
            return
        if not self.line:
            if self.lines and self.gap > 1:
                self.lines.append("")
            self.gap = 0
            self.line.append(self.indent[: len(self.indent) - len(self.mark)] + self.mark if self.mark else self.indent)
            self.mark = ""
        self.line.append(text)

    def newline(self) -> None:
        self.lines.append("".join(self.line).rstrip())
        self.line, self.space = [], False

    def block(self, gap: int) -> None:
        if self.line:
            self.newline()
        self.space = False
        self.gap = max(self.gap, gap)

    def done(self) -> list[str]:
        self.block(1)
        return self.lines


def _number(value: str | None, usual: int, most: int = 1000) -> int:
    return min(int(value), most) if value and value.strip().isdecimal() else usual


def _ordinal(value: str | None, usual: int) -> int:
    """The number of a list item; one that is no 32-bit number or missing is the usual one."""
    found = _INTEGER.match(value or "")
    return int(found[1]) if found and -(2**31) <= int(found[1]) < 2**31 else usual


def _hidden(element: Element) -> bool:
    a = element.attributes
    return (
        element.tag in NEVER_SHOWN or "hidden" in a or bool(_UNSEEN.search(a.get("style") or ""))
        or (element.tag == "input" and (a.get("type") or "").lower() == "hidden") or (element.tag == "dialog" and "open" not in a)
    )


def _has_own_look(element: Element) -> bool:
    """Whether an element shows its content in another way than the one around it."""
    return element.tag in SPACED or element.tag in PLAIN or element.tag == "textarea" or "style" in element.attributes or _hidden(element)


def _as_within(outer: Element, child: Element) -> Element:
    """``child``, to stand beside ``outer``, with what it would inherit within it."""
    if _hidden(outer) or (outer.tag == "details" and "open" not in outer.attributes and child.tag != "summary"):
        child.attributes["hidden"] = None
    said = _VISIBILITY.search(outer.attributes.get("style") or "")
    own = child.attributes.get("style") or ""
    if said and not _VISIBILITY.search(own):
        child.attributes["style"] = f"{own};{said[0]}"
    return child


def _walk(element: Element, out: _Lines, seen: bool, keep: bool, level: int) -> None:
    closed = element.tag == "details" and "open" not in element.attributes
    number = _ordinal(element.attributes.get("start"), 1) if element.tag == "ol" else None
    for child in element.children:
        if isinstance(child, str):
            if seen and not closed:
                out.text(child, keep)
            continue
        if _hidden(child) or (closed and child.tag != "summary"):
            continue
        tag = child.tag
        said = _VISIBILITY.search(child.attributes.get("style") or "")
        shown = said[1].lower() == "visible" if said else seen
        if tag == "br":
            if out.line:
                out.newline()
            else:
                out.gap = max(out.gap, 2 if out.lines else 0)
            continue
        if tag in ("img", "input"):
            kind = (child.attributes.get("type") or "").strip().lower() if tag == "input" else "image"
            label = child.attributes.get("alt" if kind == "image" else "value")
            if shown and label and kind not in VALUE_UNSEEN:
                out.text(label, False)
            continue
        gap = 2 if tag in SPACED and not (level and tag in ("ul", "ol", "menu")) else 1 if tag in SPACED or tag in PLAIN else 0
        if gap:
            out.block(gap)
        indent = out.indent
        if tag == "table":
            for line in _table(child, shown, level):
                out.text(line, True)
                out.block(1)
        else:
            if tag == "li":
                mark = "- "
                if number is not None:
                    number = _ordinal(child.attributes.get("value"), number)
                    mark = f"{number}. "
                    number += 1
                out.mark = mark
                out.indent += " " * len(mark)
            elif tag in ("dd", "blockquote"):
                out.indent += "  "
            _walk(child, out, shown, keep or tag in ("pre", "textarea"), level + (tag in ("ul", "ol", "menu")))
            out.indent = indent
            out.mark = "" if tag == "li" else out.mark
        if gap:
            out.block(gap)


def _table(table: Element, seen: bool, level: int) -> list[str]:
    """The lines of a table: captions, then rows whose cells begin in the same column."""
    above, rows = _Lines(), []
    parts = [table]
    while parts:
        part = parts.pop(0)
        for child in part.children:
            if isinstance(child, str) or _hidden(child):
                continue
            if child.tag in ("thead", "tbody", "tfoot"):
                parts.append(child)
            elif child.tag == "tr":
                rows.append(child)
            elif child.tag in ("td", "th"):
                row = Element("tr", {})
                row.children.append(child)
                rows.append(row)
            else:
                holder = Element("div", {})
                holder.children.append(child)
                _walk(holder, above, seen, False, level)
                above.block(1)
    grid: list[list[tuple[int, int, list[str]]]] = []
    taken: dict[int, int] = {}
    for row in rows:
        line, column = [], 0
        for cell in row.children:
            if isinstance(cell, str) or _hidden(cell):
                continue
            while taken.get(column, 0) > 0:
                column += 1
            inside = _Lines()
            _walk(cell, inside, seen, False, level)
            lines = [w for text in inside.done() for w in (textwrap.wrap(text, _CELL, break_long_words=False, subsequent_indent=" " * (len(text) - len(text.lstrip()))) or [""])]
            span = max(1, _number(cell.attributes.get("colspan"), 1, 100))
            down = max(1, _number(cell.attributes.get("rowspan"), 1))
            line.append((column, span, lines))
            for k in range(column, column + span):
                taken[k] = down
            column += span
        grid.append(line)
        taken = {k: n - 1 for k, n in taken.items() if n > 1}
    width: dict[int, int] = {}
    for line in grid:
        for column, span, lines in line:
            if span == 1:
                width[column] = max([width.get(column, 0), *(min(len(t), _CELL) for t in lines)])
    start, at = {}, 0
    for column in range(max([c for line in grid for c, _, _ in line], default=-1) + 1):
        start[column] = at
        at += width[column] + 2 if width.get(column) else 0
    out = above.done()
    for line in grid:
        for texts in zip_longest(*(lines for _, _, lines in line), fillvalue=""):
            made = ""
            for (column, _, _), text in zip(line, texts, strict=True):
                if text:
                    made = made.ljust(start[column]) + ("  " if len(made) > start[column] and made else "") + text
            if made.strip():
                out.append(made)
    return out


def page_text(html: str | None) -> str:
    """The visible text of a page; nothing for a null or empty one."""
    if not html:
        return ""
    out = _Lines()
    _walk(parse_page(html), out, True, False, 0)
    return "\n".join(out.done()).replace("\xa0", " ").strip("\n")


def visible_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` for every row of ``pages``; repeated rows each get their text."""

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                texts = pa.array([page_text(html.as_py()) for html in part.column(2)], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), texts], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(render, f"page_id {kind}, url string, text string")
