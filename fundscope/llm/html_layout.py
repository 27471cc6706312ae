"""Visible text of web pages, laid out as a browser would read it.

A small tree builder closes the tags that authors leave open and drops what is
hidden. The renderer then writes every visible text: blocks on lines of their
own with a blank line around paragraphs, list items with their marks, and table
cells in aligned columns.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Generator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from unicodedata import east_asian_width

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.common import read_documents

VOID = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = set("script style template noscript title datalist iframe object audio "
             "video canvas".split())
#: Parts of formulas and drawings that are not shown.
HIDDEN_PARTS = set("annotation annotation-xml mphantom defs desc metadata symbol clippath mask "
                   "pattern marker".split())
#: Opening one of these ends a formula or drawing that was left open, except in its text parts.
OUTSIDE = set("b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 hr i img "
              "li listing menu meta nobr ol p pre ruby s small span strong strike sub sup table tt u "
              "ul var".split())
TEXT_PARTS = set("mi mo mn ms mtext annotation-xml desc title".split())
#: Blocks with a blank line before and after them.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
BLOCKS = SPACED | set("html body div article section nav header footer main aside address form "
                      "fieldset li dt dd tr td th caption thead tbody tfoot figcaption details "
                      "summary legend".split())
#: Opening one of these closes an open element of the listed names, up to the given scope.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "option": ({"option"}, {"select"}),
}
#: A paragraph ends where another block starts, but not outside these.
PARAGRAPH_SCOPE = {"td", "th", "li", "table", "caption", "button"}
NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(hidden|collapse|visible)", re.I)
#: Form fields that show no text, and what a button says if the page gives it no label.
TEXTLESS_FIELDS = set("hidden checkbox radio password file range color".split())
BUTTON_LABELS = {"submit": "Submit", "reset": "Reset"}
#: The start of a tag; browsers drop one that the page never ends.
TAG_START = re.compile("<[a-zA-Z/!?]")
SPACE = re.compile(r"[ \t\n\r\f]+")

#: Lines are moved in by at most this many columns, or the blanks of a page of nested lists
#: would grow with the square of its length. Marks and texts are kept at any depth.
MAX_INDENT = 1_000

#: A table column is at most this wide and a gap in a row at most this long, or one long cell
#: would fill every other row with blanks. Longer cells are kept and push the next ones on.
MAX_COLUMN = 50
MAX_GAP = 100
#: Cells that reach over several rows hold their place in this many columns.
HELD_COLUMNS = 100


@dataclass
class Element:
    """A node of the page: its tag, attributes and, in order, its texts and elements."""

    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    children: list = field(default_factory=list)
    #: "math", "svg" or, for the texts of a drawing, "text"; empty for all other elements.
    inside: str = ""
    #: Takes its place but shows no text. Elements inside can be visible again.
    invisible: bool = False

    def hidden(self) -> bool:
        a = self.attributes
        return (self.tag in HIDDEN or "hidden" in a or bool(
            a.get("style") and NOT_DISPLAYED.search(a["style"]))
            or bool(self.inside) and (self.tag in HIDDEN_PARTS or a.get("display") == "none"
                                      or a.get("visibility") == "hidden"))


class TreeBuilder(HTMLParser):
    """Builds the element tree and supplies end tags that the page leaves out."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]
        self.places = defaultdict(list)  # of the open elements of each tag

    def _innermost(self, tags: set[str]) -> int:
        return max((self.places[t][-1] for t in tags if self.places[t]), default=0)

    def _close(self, names: set[str], scope: set[str]) -> None:
        place = self._innermost(names)
        if place > self._innermost(scope):
            for element in self.open[place:]:
                self.places[element.tag].pop()
            del self.open[place:]

    def handle_starttag(self, tag, attrs):
        # Authors may leave out the end of the head and the start of the body. All that belongs
        # in a head is hidden by itself, so the head needs no element that could stay open.
        if tag in ("html", "head"):
            return
        if self.open[-1].inside and tag in OUTSIDE and self.open[-1].tag not in TEXT_PARTS:
            self._close({"svg", "math"}, {"foreignobject"})
        if tag in BLOCKS:
            self._close({"p"}, PARAGRAPH_SCOPE)
        if tag in IMPLIED:
            self._close(*IMPLIED[tag])
        if tag in ("td", "th") and self.open[-1].tag in ("table", "thead", "tbody", "tfoot"):
            self.handle_starttag("tr", [])
        inside = self.open[-1].inside
        if tag in ("svg", "math"):
            inside = tag
        elif tag == "foreignobject":
            inside = ""
        elif inside == "svg" and tag == "text":
            inside = "text"
        element = Element(tag, dict(attrs), inside=inside)
        stated = VISIBILITY.findall(element.attributes.get("style") or "")
        element.invisible = (stated[-1].lower() != "visible" if stated
                             else self.open[-1].invisible)
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            self.open.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        # Only formulas and drawings have elements that end in their start tag.
        if self.open[-1].inside and self.open[-1].tag == tag:
            self._close({tag}, set())

    def handle_endtag(self, tag):
        scope = {"table"} if tag in ("td", "th", "li", "p", "b", "i", "span") else set()
        self._close({tag}, scope)

    def handle_data(self, data):
        # Drawings show the texts of their text elements only.
        if self.open[-1].inside != "svg" and not self.open[-1].invisible:
            self.open[-1].children.append(data)


class Layout:
    """Collects lines; white space inside a line is folded, blank lines never repeat."""

    def __init__(self):
        self.lines: list[str] = []
        self.inline: list[str] = []
        self.start = 0  # of the innermost indented block
        self.indent = 0
        self.marks: list[str] = []  # that wait for the first line of their block

    def text(self, data: str) -> None:
        self.inline.append(SPACE.sub(" ", data))

    def add(self, line: str) -> None:
        if line:
            marks = "".join(self.marks)
            line = " " * min(self.indent, MAX_INDENT) + marks + line
            self.indent += len(marks)
            self.marks = []
        self.lines.append(line)

    def end_line(self, folded: bool = True) -> None:
        line = "".join(self.inline)
        line = re.sub(" +", " ", line).strip(" ") if folded else line.rstrip()
        self.inline = []
        if line:
            self.add(line)

    def blank(self) -> None:
        self.end_line()
        if len(self.lines) > self.start and self.lines[-1]:
            self.lines.append("")

    def result(self) -> list[str]:
        self.end_line()
        while len(self.lines) > self.start and not self.lines[-1]:
            self.lines.pop()
        return self.lines


#: A step of the renderer: it yields the steps that it needs and is sent their results.
Step = Generator["Step", object, object]


def finished(step: Step) -> object:
    """The result of a step. Open steps are kept in a list, so pages may nest to any depth."""
    steps, result = [step], None
    while steps:
        try:
            steps.append(steps[-1].send(result))
            result = None
        except StopIteration as end:
            steps.pop()
            result = end.value
    return result


def shown_options(select: Element) -> list[Element]:
    """The options that can be read: all of a list box, the chosen one of a menu."""
    a = select.attributes
    listed = "multiple" in a or (a.get("size") or "1").strip() not in ("0", "1")
    options, open_ = [], [select]
    while open_:
        element = open_.pop()
        if element.tag == "option":
            options.append(element)
        else:
            open_.extend(c for c in reversed(element.children) if isinstance(c, Element)
                         and not (listed and c.hidden()))
    if listed:
        return options
    return ([o for o in options if "selected" in o.attributes][-1:]
            or [o for o in options if "disabled" not in o.attributes][:1])


def field_text(field: Element) -> str:
    """What a form field shows before anyone fills it in."""
    a = field.attributes
    kind = (a.get("type") or "text").strip().lower()
    if kind in TEXTLESS_FIELDS:
        return ""
    if kind == "image":
        return a.get("alt") or ""
    return a.get("value") or a.get("placeholder") or BUTTON_LABELS.get(kind, "")


def apart(element: Element, parent: Element) -> bool:
    """Whether an element is a button or text field, or a part of a formula or drawing that
    stands at a place of its own."""
    a = element.attributes
    return element.tag in ("button", "textarea") or bool(element.inside) and (
        element.tag in ("text", "mtd") or parent.tag == "mfrac"
        or element.tag == "tspan" and "x" in a and ("y" in a or "dy" in a))


def render(element: Element, layout: Layout, preformatted: bool = False) -> Step:
    """Write the visible text below an element."""
    number = 0
    for child in element.children:
        if isinstance(child, str):
            if preformatted:
                *before, last = child.split("\n")
                for line in before:
                    layout.add("".join([*layout.inline, line]).rstrip())
                    layout.inline = []
                layout.inline.append(last)
            else:
                layout.text(child)
            continue
        tag = child.tag
        if child.hidden():
            continue
        if tag == "br":
            layout.end_line()
        elif tag == "img":
            layout.text("" if child.invisible else child.attributes.get("alt") or "")
        elif tag == "input":
            layout.text("" if child.invisible else f" {field_text(child)} ")
        elif tag == "select":
            for option in shown_options(child):
                layout.text(" ")
                if (label := option.attributes.get("label")) and not option.invisible:
                    layout.text(label)
                else:
                    yield render(option, layout)
                layout.text(" ")
        elif apart(child, element):
            layout.text(" ")
            yield render(child, layout, preformatted)
            layout.text(" ")
        elif tag == "table":
            layout.blank()
            for line in (yield table_lines(child)):
                layout.add(line)
            layout.blank()
        elif tag == "li":
            number += 1
            yield indented(child, layout, f"{number}. " if element.tag == "ol" else "- ")
        elif tag in ("dd", "blockquote"):
            yield indented(child, layout, "  ")
        elif tag in BLOCKS:
            around = layout.blank if tag in SPACED and element.tag != "li" else layout.end_line
            around()
            yield render(child, layout, preformatted or tag == "pre")
            layout.end_line(folded=not (preformatted or tag == "pre"))
            around()
        else:
            yield render(child, layout, preformatted)


def lines_of(element: Element) -> Step:
    layout = Layout()
    yield render(element, layout)
    return layout.result()


def indented(element: Element, layout: Layout, mark: str) -> Step:
    """Write an element's lines, the first behind ``mark`` and the others under it."""
    layout.end_line()
    start, layout.start = layout.start, len(layout.lines)
    layout.marks.append(mark)
    yield render(element, layout)
    layout.result()
    layout.start = start
    if layout.marks:
        layout.marks.pop()
    else:
        layout.indent -= len(mark)


def width(text: str) -> int:
    """Columns that a text takes; wide East Asian characters take two."""
    return len(text) if text.isascii() else sum(1 + (east_asian_width(c) in "WF") for c in text)


def span(cell: Element, direction: str) -> int:
    """How many columns or rows a cell reaches over."""
    stated = (cell.attributes.get(direction) or "").strip()
    return min(max(int(stated), 1), 1_000) if stated.isascii() and stated.isdigit() else 1


def row_cells(row: Element, held: dict[int, int]) -> Step:
    """The texts of a row by column. ``held`` has the rows that cells above still reach into."""
    cells, place, new = {}, 0, {}
    for child in row.children:
        if isinstance(child, str):
            text, columns, rows = child.strip(), 1, 1
            if not text:
                continue
        elif child.hidden():
            continue
        else:
            text = " ".join(filter(None, (yield lines_of(child))))
            columns, rows = span(child, "colspan"), span(child, "rowspan")
        while place in held:
            place += 1
        cells[place] = text
        for column in range(place, min(place + columns, HELD_COLUMNS) if rows > 1 else place):
            new[column] = rows
        place += columns
    for column, rows in [*held.items(), *new.items()]:
        held[column] = rows - 1
        if rows == 1:
            del held[column]
    return cells


def table_lines(table: Element) -> Step:
    """Rows with their cells in aligned columns; other texts of the table come first."""
    rows, before = [], []

    def visit(element, held):
        for child in element.children:
            if isinstance(child, str):
                before.extend([SPACE.sub(" ", child).strip()] if child.strip() else [])
            elif child.hidden():
                continue
            elif child.tag in ("thead", "tbody", "tfoot"):
                yield visit(child, {})
            elif child.tag == "tr":
                rows.append((yield row_cells(child, held)))
            else:
                before.extend((yield lines_of(Element("div", {}, [child]))))

    yield visit(table, {})
    widths: dict[int, int] = defaultdict(int)
    for row in rows:
        for column, cell in row.items():
            widths[column] = max(widths[column], min(width(cell), MAX_COLUMN))
    starts, start = {}, 0
    for column in sorted(widths):
        starts[column] = start
        start += widths[column] + 2
    return before + [aligned(row, starts) for row in rows if any(row.values())]


def aligned(row: dict[int, str], starts: dict[int, int]) -> str:
    """The cells of a row, each at the start of its column or behind a cell that is longer."""
    parts, end = [], 0
    for column, cell in row.items():
        if cell:
            gap = min(max(starts[column] - end, 2 if parts else 0), MAX_GAP)
            parts += [" " * gap, cell]
            end += gap + width(cell)
    return "".join(parts)


def visible_text(html: str | None) -> str:
    """All visible text of a page in reading order; null and empty pages give ''."""
    html = html or ""
    unfinished = TAG_START.search(html, html.rfind(">") + 1)
    builder = TreeBuilder()
    builder.feed(html[:unfinished.start()] if unfinished else html)
    builder.close()
    return "\n".join(finished(lines_of(builder.root)))


def extract_text(pages: DataFrame, html_col: str = "html", output: str = "text") -> DataFrame:
    """Add the visible text of each page; other columns and repeated rows pass through."""
    rendered = F.pandas_udf(lambda pages: pages.map(visible_text).astype(object), "string")
    return pages.withColumn(output, rendered(F.coalesce(F.col(html_col), F.lit(""))))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every page."""
    pages = extract_text(read_documents(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").alias("n_chars"))
