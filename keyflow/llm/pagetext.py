"""The visible text of web pages, laid out as a reader sees it.

Tags build a stack of open elements, with the end tags that HTML lets authors
leave out.  Hidden elements say nothing; blocks stand apart; list items get
their marks; table cells line up in columns.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.texts import map_texts

#: Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup and never shown.
RAW = set("script style".split())
#: Elements whose content is text without markup.
PLAIN = set("title textarea".split())
#: Elements that show nothing, or show something else than their text.
UNSEEN = set("head title template noscript noframes iframe video audio canvas datalist annotation annotation-xml rp progress meter".split())
#: Elements of drawings that show nothing where they stand.
UNDRAWN = set("desc defs metadata symbol clippath mask pattern marker".split())
#: Elements of drawings whose own text is not drawn.
SHAPES = set("svg g switch".split())
#: Elements of formulas whose parts stand apart.
FORMULA = set("mfrac msup msub msubsup munder mover munderover mroot mtable mtr".split())
#: Elements with an empty line around them.
APART = set("p h1 h2 h3 h4 h5 h6 blockquote ul ol dl table pre figure article section hr fieldset".split())
#: Elements on lines of their own.
LINES = set("html body div header footer nav main aside address form li dt dd figcaption details summary caption legend tr center".split())
#: An open element that a start tag ends, by that tag, and the elements beyond which it ends nothing.
ENDS = ({tag: ({"p"}, {"table", "td", "th", "li", "div", "body"}) for tag in (APART | LINES) - {"body", "html", "li", "dt", "dd", "tr", "caption"}}
        | {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
           "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
           "thead": ({"thead", "tbody", "tfoot", "tr"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot", "tr"}, {"table"}), "tfoot": ({"thead", "tbody", "tfoot", "tr"}, {"table"})})
#: A cell wider than this doesn't widen its column.
WIDEST = 40

# A quote that is never closed is part of an unquoted value; only the page's last quote of a kind can be one.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^=>]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+(?:>|\Z))""", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s=/>]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?+""")
_MAY_HIDE = re.compile("hidden|style", re.IGNORECASE)
_UNSHOWN = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))", re.IGNORECASE)
_SPAN = re.compile(r"""\b(col|row)span\s*=\s*["']?\s*(\d{1,9})""", re.IGNORECASE)
_VALUE = re.compile(r"""\bvalue\s*=\s*["']?\s*(\d{1,9})""", re.IGNORECASE)
_START = re.compile(r"""\bstart\s*=\s*["']?(\d{1,9})""", re.IGNORECASE)


def hides(attributes: str) -> bool:
    """Whether an element's own attributes hide it."""
    if not _MAY_HIDE.search(attributes):
        return False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if (name == "hidden" and value.strip().lower() != "until-found") or (name == "style" and _UNSHOWN.search(unescape(value))):
            return True
    return False


def has(attributes: str, name: str) -> bool:
    """Whether an element has an attribute of that name."""
    return any(found[0].lower() == name for found in _ATTRIBUTE.findall(attributes))


class Lines:
    """Text in the making: white space runs together, and gaps come only between texts."""

    def __init__(self):
        self.parts: list[str] = []
        self.gap = 0
        self.space = False
        self.indent = ""

    def add(self, text: str, kept: bool = False) -> None:
        if kept:
            words = text.replace("\n", "\n" + self.indent)
        else:
            words = " ".join(text.split())
            if not words:
                self.space |= bool(text)
                return
            self.space |= text[0].isspace()
        if self.gap and self.parts:
            self.parts.append("\n" * self.gap + self.indent)
        elif self.space and self.parts:
            self.parts.append(" ")
        elif not self.parts:
            self.parts.append(self.indent)
        self.parts.append(words)
        self.gap, self.space = 0, not kept and text[-1].isspace()

    def apart(self, lines: int) -> None:
        self.gap, self.space = max(self.gap, lines), False

    def text(self) -> str:
        return "".join(self.parts)


@dataclass
class Element:
    tag: str
    hidden: bool
    to: Lines
    indent: str = ""
    number: int = 0
    marked: bool = False
    rows: list = field(default_factory=list)
    #: How many columns and rows a cell takes.
    columns: int = 1
    deep: int = 1
    #: In a table: the next column, and where cells from above stand, as first column: (column behind, last row).
    at: int = 0
    held: dict[int, tuple[int, int]] = field(default_factory=dict)

    def place(self, text: str, cell: "Element") -> None:
        """Put a cell into the current row, right of its last cell and of those that reach down from above."""
        if not self.rows:
            self.rows.append({})
        now = len(self.rows) - 1
        while (above := self.held.get(self.at)) and above[1] >= now:
            self.at = above[0]
        self.rows[-1][self.at] = text, cell.columns
        if cell.deep > 1:
            self.held[self.at] = self.at + cell.columns, now + cell.deep - 1
        self.at += cell.columns


def told(rows: list[dict[int, tuple[str, int]]]) -> list[dict[int, tuple[str, int]]]:
    """The rows that have any text."""
    return [row for row in rows if any(text for text, _ in row.values())]


def aligned(rows: list[dict[int, tuple[str, int]]]) -> str:
    """Table rows, as column: (text, columns taken), with each cell at the start of its column."""
    widths: dict[int, int] = {}
    for row in rows:
        for i, (cell, columns) in row.items():
            widths[i] = max(widths.get(i, 0), len(cell) if columns == 1 and len(cell) <= WIDEST else 0)
    starts, start = {}, 0
    for i in sorted(widths):
        starts[i], start = start, start + widths[i] + 2
    lines = []
    for row in rows:
        parts, behind = [], None
        for i, (cell, _) in row.items():
            parts += [" " * (starts[i] if behind is None else max(2, starts[i] - behind)), cell]
            behind = starts[i] + len(cell)
        lines.append("".join(parts).rstrip())
    return "\n".join(lines)


class Page:
    """One page on its way from markup to text."""

    def __init__(self):
        self.open = [Element("", False, Lines())]
        self.count: dict[str, int] = {}

    def start(self, tag: str, attributes: str) -> None:
        ends, beyond = ENDS.get(tag, ((), ()))
        if any(self.count.get(t) for t in ends):
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k].tag in ends:
                    self.close(k)
                    break
                if self.open[k].tag in beyond:
                    break
        above = self.open[-1]
        drawn, chosen = bool(self.count.get("svg")), tag == "option" and bool(self.count.get("select"))
        hidden = above.hidden or tag in UNSEEN or (drawn and tag in UNDRAWN) or (len(attributes) > 6 and hides(attributes))
        hidden = hidden or (tag == "dialog" and not has(attributes, "open")) or (above.tag == "details" and above.marked and tag != "summary")
        if not hidden:
            if tag == "br":
                above.to.apart(min(2, above.to.gap + 1))
            elif drawn and tag == "text":
                above.to.apart(1)
            elif above.tag in FORMULA:
                above.to.space = True
            elif tag in APART or tag in LINES:
                above.to.apart(1 if tag in LINES or (tag in ("ul", "ol") and self.count.get("li")) else 2)
        if tag in VOID or (attributes.endswith("/>") and (drawn or tag in ("svg", "math") or self.count.get("math"))):
            return
        new = Element(tag, hidden, above.to, above.to.indent)
        if tag == "ol" and (first := _START.search(attributes)):
            new.number = int(first[1]) - 1
        elif not hidden and tag == "li":
            mark = "- "
            around = next((e for e in reversed(self.open) if e.tag in ("ul", "ol")), None) if self.count.get("ol") else None
            if around and around.tag == "ol":
                around.number = int(given[1]) if (given := _VALUE.search(attributes)) else around.number + 1
                mark = f"{around.number}. "
            new.to.add(mark, kept=True)
            new.to.indent += " " * len(mark)
        elif not hidden and tag == "tr":
            table = self._table()
            table.rows.append({})
            table.at = 0
        elif tag in ("thead", "tbody", "tfoot"):
            self._table().held.clear()
        elif tag == "details":
            new.marked = not has(attributes, "open")
        elif not hidden and (tag in ("td", "th", "select") or chosen):
            new.to = Lines()
            new.marked = tag in ("select", "option") and has(attributes, "multiple" if tag == "select" else "selected")
            for way, n in _SPAN.findall(attributes) if tag in ("td", "th") else ():
                if way.lower() == "col":
                    new.columns = min(max(1, int(n)), 1000)
                else:
                    new.deep = int(n) or 65_534  # 0: all rows below
        self.open.append(new)
        self.count[tag] = self.count.get(tag, 0) + 1

    def _table(self) -> Element:
        return next((e for e in reversed(self.open) if e.tag == "table"), self.open[0])

    def end(self, tag: str) -> None:
        if self.count.get(tag):
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k].tag == tag:
                    return self.close(k)
                if self.open[k].tag in ("td", "th", "table") and tag not in ("table", "tr", "tbody", "thead", "tfoot"):
                    return None
        elif tag in ("p", "br") and not self.open[-1].hidden:
            self.open[-1].to.apart(1 if tag == "br" else 2)
        return None

    def close(self, to: int) -> None:
        """End an element and all that are open inside it."""
        while len(self.open) > to:
            old = self.open.pop()
            self.count[old.tag] -= 1
            if old.hidden:
                continue
            if old.tag in ("td", "th"):
                self._table().place(" ".join(old.to.text().split()), old)
                continue
            if old.tag == "option" and (choice := next((e for e in reversed(self.open) if e.tag == "select"), None)):
                text = " ".join(old.to.text().split())
                if choice.marked or old.marked or not choice.rows:  # a list shows all options, a menu the last selected or else the first
                    choice.rows = [*choice.rows, [text]] if choice.marked else [[text]]
                continue
            if old.tag == "select":
                for k, (text,) in enumerate(old.rows):
                    self.open[-1].to.apart(1) if k else None
                    self.open[-1].to.add(text)
                continue
            old.to.indent = old.indent
            if old.tag == "table" and (rows := told(old.rows)):
                old.to.apart(2)
                old.to.add(aligned(rows), kept=True)
            if old.tag in APART or old.tag in LINES:
                old.to.apart(1 if old.tag in LINES or (old.tag in ("ul", "ol") and self.count.get("li")) else 2)

    def say(self, text: str) -> None:
        top = self.open[-1]
        if text and not top.hidden and top.tag not in SHAPES and not (top.tag == "details" and top.marked):
            if top.tag in ("table", "tr", "tbody", "thead", "tfoot") and text.isspace():
                return
            top.to.add(unescape(text) if "&" in text else text, kept=bool(self.count.get("pre")) and not text.isspace())


def visible_text(html: str) -> str:
    """All text that a page shows, with its blocks, lists and tables laid out."""
    page, at = Page(), 0
    while tag := _TAG.search(html, at):
        page.say(html[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            page.end(name)
        elif name in RAW:
            end = re.compile(f"</{name}", re.IGNORECASE).search(html, at)
            at = end.start() if end else len(html)
        else:
            page.start(name, tag[3])
            if name in PLAIN and not page.count.get("svg"):
                end = re.compile(f"</{name}", re.IGNORECASE).search(html, at)
                stop = end.start() if end else len(html)
                page.say(html[at:stop])
                at = stop
    page.say(html[at:])
    page.close(1)
    root = page.open[0]
    if rows := told(root.rows):  # cells outside any table
        root.to.apart(1)
        root.to.add(aligned(rows), kept=True)
    return root.to.text()


def page_texts(pages: DataFrame) -> DataFrame:
    """Per page: its visible text and that text's number of lines.  A null or blank page has empty text and no lines."""

    def work(html: pa.Array) -> dict:
        texts = [visible_text(h) if h else "" for h in html.to_pylist()]
        return {"text": texts, "lines": [t.count("\n") + 1 if t else 0 for t in texts]}

    mapped = map_texts(pages, lambda: work, "text string, lines int", text="html", keep=["page_id"])
    return mapped.select(F.col("row.c0").alias("page_id"), "result.text", "result.lines")
