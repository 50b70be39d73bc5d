"""Visible text of web pages, laid out as a browser shows it.

The markup is built into a tree with the end tags that HTML lets authors leave
out.  Invisible elements are skipped; blocks, lists and tables keep their shape.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import zip_longest

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INVISIBLE = frozenset(
    "area audio base canvas datalist head iframe link meta noembed noframes noscript object param"
    " script source style template title track video".split()
)
# Blocks set apart by an empty line, and blocks that only start on a line of their own.
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 hr ol p pre table ul".split())
BLOCKS = SPACED | frozenset(
    "address article aside body caption center dd details dialog div dt fieldset figcaption footer form"
    " header html legend li main menu nav optgroup option search section summary tbody tfoot thead tr".split()
)
# A start tag ends an open element of these kinds, unless one of the borders lies between.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}),
    "thead": ({"caption", "colgroup"}, {"table"}),
    "tfoot": ({"thead", "tbody"}, {"table"}),
    "body": ({"head"}, set()),
}
P_BORDERS = frozenset("td th table button caption object foreignobject".split())
HEAD_CONTENT = frozenset("base link meta noscript script style template title".split())
# What an svg drawing holds without showing it, and its parts that hold HTML.
UNDRAWN = frozenset(
    "clippath defs desc filter lineargradient marker mask metadata pattern radialgradient symbol title".split()
)
HTML_IN_SVG = frozenset("desc foreignobject title".split())
# Start tags that end an open drawing.
ENDS_SVG = BLOCKS | frozenset(IMPLIED_ENDS) | frozenset(
    "b big br code em embed i img listing meta nobr ruby s small span strike strong sub sup tt u var".split()
)
DEEPEST = 200  # elements nested deeper are shown beside each other, as in browsers
WIDEST_COLUMN = 80  # longer cells move the rest of their line
MOST_COLUMNS = 1000  # that one cell may span, as in browsers

# Elements whose content is not markup, up to their end tag; only the text of the last is shown.
RAW = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.I)
    for tag in ("iframe", "noembed", "noframes", "script", "style", "title", "textarea")
}
TAG = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+|["'])*+)>"""
)
ATTRIBUTE = re.compile(r"""([^\s=/"'][^\s=/]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?+""")
LEADING_ZEROS = re.compile(r"&#([xX]?)0++(?=[0-9a-fA-F])")
NO_CHARACTER = re.compile(r"&#(?:[xX][0-9a-fA-F]{7,}|[0-9]{8,});?")
BLANKS = re.compile(r"[ \t\n\r\f]+")
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)


class Element:
    """``content`` says what it holds: html, svg (shapes without text of their own) or label (text in an svg)."""

    __slots__ = ("attributes", "beside", "children", "content", "tag")

    def __init__(self, tag: str, attributes: dict[str, str | None], content: str = "html"):
        self.tag, self.attributes, self.content = tag, attributes, content
        self.children: list[Element | str] = []
        self.beside = self.children  # where elements below that set their visibility go, see _place_deep


def _unescaped(text: str) -> str:
    if "&" not in text:
        return text
    return html.unescape(NO_CHARACTER.sub("\ufffd", LEADING_ZEROS.sub(r"&#\1", text)))


class TreeBuilder:
    """Builds the tree of a page; misplaced end tags are ignored.

    The page is read once from start to end: what never ends, such as a comment
    or a tag, takes the rest of the page with it.
    """

    def __init__(self, page: str) -> None:
        self.root = Element("html", {})
        self.open = [self.root]
        self.places: dict[str, list[int]] = defaultdict(list)  # of open elements in ``open``, by tag
        self._read(page)

    def _read(self, page: str) -> None:
        place = text_from = 0
        while (place := page.find("<", place)) >= 0:
            following = page[place + 1 : place + 2]
            if following in ("!", "?") or (following == "/" and page[place + 2 : place + 3] not in ("", " ")):
                tag = TAG.match(page, place) if following == "/" else None
            elif following.isascii() and following.isalpha():
                tag = TAG.match(page, place)
            else:
                place += 1
                continue
            self._text(page[text_from:place])
            if tag:
                place = text_from = self._tag(page, tag)
                continue
            # A comment, or a tag that never ends.
            ends = "-->" if page.startswith("<!--", place) else ">"
            end = page.find(ends, place + 2)
            if end < 0:
                return
            place = text_from = end + len(ends)
        self._text(page[text_from:])

    def _tag(self, page: str, tag: re.Match) -> int:
        """Handles a tag and returns where to read on."""
        name = tag[2].lower()
        if tag[1]:
            self.handle_endtag(name)
            return tag.end()
        closed = tag[3].endswith("/")
        in_svg = self.open[-1].content != "html"
        if name in RAW and not (closed and in_svg):
            end = RAW[name].search(page, tag.end())
            stop = end.start() if end else len(page)
            if name == "textarea":
                self.handle_starttag(name, self._attributes(tag[3]))
                self._text(page[tag.end() : stop])
            return stop
        self.handle_starttag(name, self._attributes(tag[3]), closed)
        return tag.end()

    @staticmethod
    def _attributes(text: str) -> dict[str, str | None]:
        found: dict[str, str | None] = {}
        for name, double, single, plain in ATTRIBUTE.findall(text):
            found.setdefault(name.lower(), _unescaped(double or single or plain))
        return found

    def _push(self, element: Element) -> None:
        self.places[element.tag].append(len(self.open))
        self.open.append(element)

    def _close(self, place: int) -> None:
        while len(self.open) > place:
            self.places[self.open.pop().tag].pop()

    def _end(self, tags: set[str], borders: frozenset[str] | set[str]) -> None:
        """Closes the last open element with one of the tags, unless a border was opened after it."""
        last, border = (max((self.places[t][-1] for t in x if self.places[t]), default=0) for x in (tags, borders))
        if last > border or (last and last == border):
            self._close(last)

    def _end_svg(self) -> None:
        while self.open[-1].content != "html":
            self._close(len(self.open) - 1)

    def _svg_element(self, tag: str, attributes: dict[str, str | None]) -> Element:
        parent = self.open[-1]
        # A switch shows the first of its alternatives.
        other = parent.tag == "switch" and parent.content == "svg" and parent.children
        if tag in UNDRAWN or other or attributes.get("display") == "none":
            attributes["hidden"] = ""
        if visibility := attributes.get("visibility"):
            attributes["style"] = f"{attributes.get('style') or ''};visibility:{visibility}"
        if tag in HTML_IN_SVG:
            return Element(tag, attributes)
        return Element(tag, attributes, "label" if tag == "text" or parent.content == "label" else "svg")

    def _place_deep(self, element: Element) -> None:
        """Shows the content of a deeply nested element in the list of the element around it.

        Hidden elements keep their content to themselves; those that set their
        visibility stand beside the others.
        """
        outer = self.open[-1]
        if not _is_shown(element):
            return
        if VISIBILITY.search(element.attributes.get("style") or ""):
            outer.beside.append(element)
        else:
            if element.tag in BLOCKS:
                outer.children.append(Element("div", {}))  # ends the line
            element.children = outer.children
        element.beside = outer.beside

    def handle_starttag(self, tag: str, attributes: dict[str, str | None], closed: bool = False) -> None:
        if tag == "html":
            return
        if tag in ENDS_SVG:
            self._end_svg()
        if self.open[-1].tag == "head" and tag not in HEAD_CONTENT:
            self._close(len(self.open) - 1)
        if tag in BLOCKS:
            self._end({"p"}, P_BORDERS)
        if tag in IMPLIED_ENDS:
            self._end(*IMPLIED_ENDS[tag])
        in_svg = tag == "svg" or self.open[-1].content != "html"
        element = self._svg_element(tag, attributes) if in_svg else Element(tag, attributes)
        if len(self.open) < DEEPEST:
            self.open[-1].children.append(element)
        else:
            self._place_deep(element)
        if tag not in VOID and not (closed and in_svg):  # the slash has a meaning in svg only
            self._push(element)

    def handle_endtag(self, tag: str) -> None:
        if tag == "p":
            self._end_svg()
        if tag == "br":
            self.handle_starttag("br", {})
            return
        deep = len(self.open) > DEEPEST and tag in BLOCKS
        self._end({tag}, {"table"} if tag != "table" else set())
        if deep:
            self.open[-1].children.append(Element("div", {}))

    def _text(self, data: str) -> None:
        if not data:
            return
        if self.open[-1].tag == "head" and data.strip():
            self._close(len(self.open) - 1)
        if self.open[-1].content != "svg":
            self.open[-1].children.append(_unescaped(data))


class _Page:
    """Lines of text under construction."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.blank = True  # the line ends in a blank or is empty
        self.gap = 0  # empty lines wanted before the next text
        self.indent = ""
        self.marker = ""

    def text(self, data: str) -> None:
        data = BLANKS.sub(" ", data)
        if self.blank:
            data = data.removeprefix(" ")
        if data:
            self.line.append(data)
            self.blank = data[-1] == " "

    def end_line(self, keep_empty: bool = False) -> None:
        line = "".join(self.line).rstrip(" ")
        if line or keep_empty:
            if self.lines:
                self.lines += [""] * self.gap
            lead = self.indent
            if self.marker and line:
                lead = self.indent[: -len(self.marker)] + self.marker
                self.marker = ""
            self.lines.append((lead + line).rstrip(" "))
            self.gap = 0
        self.line, self.blank = [], True

    def space(self, lines: int) -> None:
        self.end_line()
        self.gap = max(self.gap, lines)


def _is_shown(element: Element) -> bool:
    attributes = element.attributes
    return not (
        element.tag in INVISIBLE
        or "hidden" in attributes
        or (element.tag == "dialog" and "open" not in attributes)
        or NOT_SHOWN.search(attributes.get("style") or "")
    )


def _render(element: Element, page: _Page, visible: bool = True, pre: bool = False) -> None:
    if setting := VISIBILITY.search(element.attributes.get("style") or ""):
        visible = setting[1].lower() == "visible"
    number = 0
    pre = pre or element.tag in ("pre", "textarea")
    for child in element.children:
        if isinstance(child, str):
            if visible and pre:
                first, *others = child.replace("\r\n", "\n").split("\n")
                page.line.append(first)
                for line in others:
                    page.end_line(keep_empty=True)
                    page.line.append(line)
                page.blank = False
            elif visible:
                page.text(child)
            continue
        if not _is_shown(child):
            continue
        tag = child.tag
        if tag == "br":
            page.end_line(keep_empty=True)
        elif tag == "table":
            page.space(1)
            _render_table(child, page, visible)
            page.space(1)
        elif tag == "li":
            number += 1
            page.end_line()
            outer, page.marker = page.indent, f"{number}. " if element.tag == "ol" else "- "
            page.indent += " " * len(page.marker)
            _render(child, page, visible)
            page.end_line()
            page.indent, page.marker = outer, ""
        elif tag in BLOCKS or tag == "foreignobject" or (tag == "text" and child.content == "label"):
            # Lists inside list items follow without an empty line.
            apart = int(tag in SPACED and not (tag in ("ul", "ol") and page.indent))
            page.space(apart)
            _render(child, page, visible, pre)
            page.space(apart)
        else:
            if tag == "tspan" and {"x", "dy"} <= child.attributes.keys():
                page.end_line()  # a label of several lines
            _render(child, page, visible, pre)


def _span(cell: Element, attribute: str, most: int) -> int:
    digits = re.match(r"\s*+0*+([0-9]{0,6})", cell.attributes.get(attribute) or "")[1]
    return min(max(1, int(digits or 1)), most)


def _render_table(table: Element, page: _Page, visible: bool) -> None:
    """Rows as lines, with cells padded to the width of their column.

    A cell of several lines makes its row as high.  A cell that spans rows or
    columns stands in the first of them.
    """
    rows: list[dict[int, list[str]]] = []
    taken: dict[int, int] = {}  # by column, up to which row a cell above reaches
    waiting = list(reversed(table.children))
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            if visible:
                page.text(part)  # text between cells comes before the table
        elif not _is_shown(part):
            continue
        elif part.tag in ("thead", "tbody", "tfoot"):
            waiting += reversed(part.children)
        elif part.tag == "tr":
            cells: dict[int, list[str]] = {}
            column = 0
            for cell in part.children:
                if isinstance(cell, Element) and _is_shown(cell):
                    inner = _Page()
                    _render(cell, inner, visible)
                    inner.end_line()
                    while taken.get(column, 0) > len(rows):
                        column += 1
                    if inner.lines:
                        cells[column] = inner.lines
                    below = len(rows) + _span(cell, "rowspan", 65534)
                    width = _span(cell, "colspan", MOST_COLUMNS)
                    if below > len(rows) + 1:
                        taken |= dict.fromkeys(range(column, column + width), below)
                    column += width
                elif isinstance(cell, str) and visible:
                    page.text(cell)
            rows.append(cells)
        else:
            _render(part, page, visible)
            page.end_line()
    page.end_line()
    widths: dict[int, int] = defaultdict(int)
    for cells in rows:
        for column, lines in cells.items():
            widths[column] = max(widths[column], *(len(x) if len(x) <= WIDEST_COLUMN else 0 for x in lines))
    # Columns without text take no room.  A sparse table is not padded: it would be mostly blanks.
    places = {column: k for k, column in enumerate(sorted(widths))}
    text = sum(len(line) for cells in rows for lines in cells.values() for line in lines)
    padded = len(rows) * (sum(widths.values()) + 2 * len(widths)) <= 20 * text + 2000
    for cells in rows:
        columns = list(places) if padded else list(cells)
        for parts in zip_longest(*(cells.get(c, []) for c in columns[: 1 + max(map(columns.index, cells), default=-1)])):
            aligned = ((x or "").ljust(widths[c] if padded else 0) for c, x in zip(columns, parts))
            page.line.append("  ".join(aligned))
            page.end_line(keep_empty=True)


def visible_text(markup: str | None) -> str:
    """All visible text of a page; empty for a null or empty one.

    Any text is a page: broken markup is read as browsers do, in time that grows
    with its length, and numbers too large for a character or a table are cut
    to what HTML allows.
    """
    page = _Page()
    _render(TreeBuilder(markup or "").root, page)
    page.end_line()
    return "\n".join(page.lines).strip("\n")


def extracted_text(markup: Column) -> Column:
    """The visible text of every page, see ``visible_text``; one row per page, repeated ones too."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(visible_text)

    return extract(markup)
