"""The visible text of HTML pages, laid out as a browser would show it.

A page becomes a tree in which missing end tags are filled in; hidden parts are
left out, and the rest is written with block spacing, list marks and aligned
table columns:

* paragraphs, headings, lists and tables stand apart by an empty line, other
  blocks by a line end; white space is one space, but ``pre`` is kept as it is
  between its first and last line;
* list items start with ``- `` or their number, indented by depth, and their first block stands beside it;
* cells of a table row stand side by side, line by line, and begin where their
  column does, also next to cells that span rows or columns. Beside other cells, text is wrapped at 40 characters. Long words,
  ``pre`` and inner tables stay whole; where such a line is wider, the cells to
  its right go on below it. A row with one cell is written as it is, and the
  last cell of a row is not wrapped. Columns that begin beyond 1000 characters go on
  below the others, and so do the cells of tables more than 20 deep.

Scripts, styles, comments, the head, templates and elements hidden by the
``hidden`` attribute or an inline style are not visible, but parts of an element without
visibility that are made visible again are. A null or empty page
has empty text. Broken markup never fails: what is no tag is text, but a comment
or tag in which the page ends is not.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Set
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.llm.common import slices, table

WIDEST_COLUMN = 40
WIDEST_TABLE = 1000
DEEPEST_TABLE = 20

_MARKUP = re.compile(r"<(?:(!--)|[!?]|(/?)([A-Za-z][^\s/>]*+))")
_ATTRIBUTE = re.compile(r"""[\s/]*+([^\s/>][^\s/>=]*+)\s*+(?:=\s*+(?:(["'])|([^\s>]*+)))?+""")
_TAG_END = re.compile(r"[\s/]*+>")
_USED_ATTRIBUTES = frozenset(("hidden", "style", "start", "value", "colspan", "rowspan"))
_COMMENT_END = re.compile(r"-->|(?<!<!)--!>")
_NUMBER = re.compile(r"\s*(-?\d{1,9})")
_MOST_COLUMNS, _MOST_ROWS = 1000, 65534  # that a cell may span
_WRAPPED = re.compile(rf"(?:^ +)?(?:[^ ](?:.{{0,{WIDEST_COLUMN - 2}}}[^ ])?(?= |$)|[^ ]+)")
_SPACES = re.compile(r"[ \t\r\n\f]+")

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
_HIDDEN = frozenset("head script style title template noscript iframe noembed noframes object audio video datalist meta link".split())
_APART = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
_BLOCK = _APART | frozenset(
    "html body div section article aside header footer nav main address form fieldset li dt dd tr figcaption details summary caption center legend option optgroup".split()
)
_CELLS = frozenset(("td", "th"))
_SECTIONS = frozenset(("thead", "tbody", "tfoot"))
# Blocks that begin below the mark of a list item.
_BELOW_MARK = frozenset(("ul", "ol", "li", "table", "pre"))
_FOREIGN = ("svg", "math")  # in which a tag can end itself
# What a start tag ends, and the elements that this does not reach beyond.
_IMPLIED = (
    {tag: (frozenset("p"), frozenset("button table td th caption object".split())) for tag in _BLOCK - {"html", "body", "tr", "caption"}}
    | {"li": (frozenset(("li", "p")), frozenset("ul ol table td th".split()))}
    | dict.fromkeys(("dt", "dd"), (frozenset(("dt", "dd", "p")), frozenset("dl table td th".split())))
    | dict.fromkeys(_CELLS, (_CELLS, frozenset(("table", "tr"))))
    | {"tr": (_CELLS | {"tr", "caption"}, frozenset(("table",)))}
    | dict.fromkeys(_SECTIONS, (_CELLS | _SECTIONS | {"tr", "caption"}, frozenset(("table",))))
    | {"option": (frozenset(("option",)), frozenset(("select",))), "optgroup": (frozenset(("option", "optgroup")), frozenset(("select",)))}
    | {"body": (frozenset(("head",)), frozenset())}
)

# Elements that an end tag does not reach beyond; for all others, table cells.
_SHIELDS = dict.fromkeys(("table", "body", "html"), frozenset()) | dict.fromkeys(_CELLS | _SECTIONS | {"tr"}, frozenset(("table",)))


class Element:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str] | None = None):
        self.tag, self.attributes, self.children = tag, attributes or {}, []

    def style(self, name: str) -> str:
        """The value of a property in the inline style; the last one counts."""
        found = ""
        for declaration in self.attributes.get("style", "").lower().split(";"):
            own, _, value = declaration.partition(":")
            if own.strip() == name:
                found = value.replace("!important", "").strip()
        return found

    def hidden(self) -> bool:
        return self.tag in _HIDDEN or "hidden" in self.attributes or self.style("display") == "none"

    def number(self, name: str, default: int) -> int:
        found = _NUMBER.match(self.attributes.get(name, ""))
        return int(found[1]) if found else default


def read_tag(html: str, at: int, open_quotes: set[int]) -> tuple[int, dict[str, str]]:
    """Where the tag ends whose attributes begin at ``at`` (-1: nowhere), and those that matter.

    A quoted value may have any length. If its quote never closes, the tag ends
    at its first ``>`` if more markup follows; else the page ends in the value.
    ``open_quotes`` collects the places after quotes from which no tag's end is
    reached, so that none is followed twice.
    """
    first, quotes, attributes, ends = at, [], {}, {}
    while (m := _ATTRIBUTE.match(html, at)) is not None:
        at, value = m.end(), m[3] or ""
        if m[2]:
            quotes.append(at)
            close = -1 if at in open_quotes else html.find(m[2], at)
            if close < 0:
                open_quotes.update(quotes)
                end = html.find(">", first) + 1
                if not end or not _MARKUP.search(html, end):
                    return -1, {}
                return end, {name: value for name, value in attributes.items() if ends[name] < end}
            value, at = html[at:close], close + 1
        name = m[1].lower()
        if name in _USED_ATTRIBUTES and name not in attributes:
            attributes[name], ends[name] = unescape(value), at
    end = _TAG_END.match(html, at)
    return end.end() if end else -1, attributes


def parse(html: str) -> Element:
    """The tree of a page; texts are strings among an element's children."""
    html = html.replace("\r\n", "\n").replace("\r", "\n")
    root = Element("html")
    stack, at = [root], 0
    open_tags: Counter[str] = Counter()

    def end(tags: Set[str], limits: frozenset, outermost: bool = True) -> None:
        """Close the outermost, or else the innermost, of ``tags`` that no element of ``limits`` shields."""
        if tags.isdisjoint(open_tags):
            return
        found = 0
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in tags:
                found = i
                if not outermost:
                    break
            elif stack[i].tag in limits:
                break
        while found and len(stack) > found:
            tag = stack.pop().tag
            open_tags[tag] -= 1
            if not open_tags[tag]:
                del open_tags[tag]

    open_quotes: set[int] = set()
    while (m := _MARKUP.search(html, at)) is not None:
        comment, closing, name = m.groups()
        attributes = {}
        if comment:
            close = _COMMENT_END.search(html, m.start() + 2)
            stop = close.end() if close else -1
        elif name:
            stop, attributes = read_tag(html, m.end(), open_quotes)
        else:
            stop = html.find(">", m.end()) + 1 or -1
        if m.start() > at:
            stack[-1].children.append(unescape(html[at : m.start()]))
        if stop < 0:  # the page ends in this comment or tag
            return root
        at = stop
        if not name:
            continue
        tag = name.lower()
        if closing:
            end({tag}, _SHIELDS.get(tag, _CELLS), outermost=False)
            continue
        if tag in _IMPLIED:
            end(*_IMPLIED[tag])
        element = Element(tag, attributes)
        stack[-1].children.append(element)
        if html[stop - 2] == "/" and any(map(open_tags.__contains__, _FOREIGN)):
            continue
        if tag in _RAW:
            close = re.compile(f"</{tag}", re.IGNORECASE).search(html, at)
            stop = close.start() if close else len(html)
            element.children.append(unescape(html[at:stop]))
            at = (html.find(">", stop) + 1 or len(html)) if close else stop
        elif tag not in _VOID:
            stack.append(element)
            open_tags[tag] += 1
            at += tag == "pre" and html.startswith("\n", at)  # not part of the text
    stack[-1].children.append(unescape(html[at:]))
    return root


class Lines:
    """Text being laid out: pending line ends and spaces are written before the next word.

    ``kept`` counts the pending line ends that stood in preformatted text; the
    first break of a block after them is the last of these. ``whole`` has the
    numbers of the lines that must not be wrapped.
    """

    def __init__(self):
        self.parts: list[str] = []
        self.line, self.whole = 0, set()
        self.breaks, self.kept, self.space = 0, 0, False
        self.marked = False  # whether the last thing written is the mark of a list item

    def block(self, lines: int) -> None:
        self.breaks, self.space = max(self.breaks, lines), False

    def line_ends(self) -> int:
        breaks = self.breaks if self.parts else 0
        return self.kept + max(breaks - 1, 0) if self.kept else breaks

    def write(self, text: str, whole: bool = False) -> None:
        self.line += self.line_ends()
        if whole:
            first, self.line = self.line, self.line + text.count("\n")
            self.whole.update(range(first, self.line + 1))
        self.parts.append("\n" * self.line_ends() or " " * (self.space and bool(self.parts)))
        self.parts.append(text)
        self.breaks, self.kept, self.space, self.marked = 0, 0, False, False

    def exact(self, text: str) -> None:
        """Preformatted text; its last line ends wait for what follows."""
        lines = text.rstrip("\n")
        if lines:
            self.write(lines, whole=True)
        self.breaks, self.kept = 0, self.line_ends() + len(text) - len(lines)

    def flow(self, text: str) -> None:
        words = _SPACES.sub(" ", text)
        if words.strip(" "):
            self.space = self.space or words[0] == " "
            self.write(words.strip(" "))
            self.space = words[-1] == " "
        elif words:
            self.space = not self.breaks

    def text(self) -> str:
        return "".join(self.parts)

    def wrapped(self) -> list[str]:
        """The lines, those of running text no wider than a column."""
        lines = []
        for i, line in enumerate(self.text().split("\n")):
            lines += [line] if i in self.whole or len(line) <= WIDEST_COLUMN else _WRAPPED.findall(line)
        return lines


def placed(rows: list[list[tuple[Lines, int, int]]]) -> list[list[tuple[int, int, Lines]]]:
    """Column, columns spanned and content of each filled cell; cells give way to those that reach down from above."""
    taken: dict[int, int] = {}  # columns, and how many more rows they are taken for
    table = []
    for cells in rows:
        row, column, below = [], 0, {c: n - 1 for c, n in taken.items() if n > 1}
        for cell, columns, down in cells:
            while column in taken:
                column += 1
            if cell.parts:
                row.append((column, columns, cell))
            if down > 1:
                below |= dict.fromkeys(range(column, column + columns), down - 1)
            column += columns
        taken = below
        table.append(row)
    return table


def aligned(rows: list[list[tuple[Lines, int, int]]]) -> str:
    """Rows of cells as lines, each column at its own place in all rows."""
    table = []
    for row in placed(rows):
        if len(row) > 1 or (row and row[0][0]):
            first = [(column, columns, [line.expandtabs() for line in cell.wrapped()]) for column, columns, cell in row[:-1]]
            table.append([*first, (*row[-1][:2], row[-1][2].text().expandtabs().split("\n"))])
        elif row:
            table.append([(0, 1, row[0][2].text().split("\n"))])
    widths: dict[int, int] = {}
    for row in table:
        for column, columns, cell in row[:-1]:
            if columns == 1:
                widths[column] = max(widths.get(column, 0), min(max(map(len, cell)), WIDEST_COLUMN))
    used = sorted({column for row in table for column, _, _ in row} | widths.keys())
    # A cell over several columns widens the last of them if it needs more room.
    for row in table:
        for column, columns, cell in row[:-1]:
            if columns > 1:
                inside = used[bisect_left(used, column) : bisect_left(used, column + columns)]
                room = sum(widths.get(c, 0) + 2 * (widths.get(c, 0) > 0) for c in inside) - 2
                missing = min(max(map(len, cell)), WIDEST_COLUMN) - max(room, 0)
                if missing > 0:
                    widths[inside[-1]] = widths.get(inside[-1], 0) + missing
    places, place = {}, 0
    for column in used:
        places[column] = place if place <= WIDEST_TABLE else 0
        place = places[column] + widths.get(column, 0) + 2 * (widths.get(column, 0) > 0)
    lines = []
    for row in table:
        top = len(lines)
        for column, _, cell in row:
            place = places[column]
            if not place:
                top = len(lines)
            at = top
            for line in cell if any(cell) else ():
                while at < len(lines) and place and len(lines[at]) > place - 2:
                    at += 1
                if at == len(lines):
                    lines.append("")
                if line:
                    lines[at] = lines[at].ljust(place) + line
                at += 1
    return "\n".join(lines)


def render(root: Element) -> str:
    """Lay out a tree. Works with its own stack, so that depth is no limit."""
    out, tables, lists = Lines(), [], []
    pre = 0
    stack: list[tuple[Element, Iterator, bool]] = [(root, iter(root.children), True)]
    while stack:
        element, children, visible = stack[-1]
        child = next(children, None)
        if isinstance(child, str):
            if not visible:
                continue
            if pre:
                out.exact(child)
            else:
                out.flow(child)
        elif child is not None:
            tag = child.tag
            if child.hidden():
                continue
            if tag == "br" and pre:
                out.exact("\n")
                continue
            if tag == "br":
                out.breaks, out.space = min(out.breaks + 1, 2), False
                continue
            visible = {"hidden": False, "collapse": False, "visible": True}.get(child.style("visibility"), visible)
            if tag in _BLOCK and not (out.marked and tag not in _BELOW_MARK):
                out.block(1 + (tag in _APART and not (lists and tag in ("ul", "ol"))))
            if tag == "table":
                tables.append((out, [], len(lists)))
                out = Lines()
            elif tag == "tr" and tables:
                tables[-1][1].append([])
            elif tag in _CELLS and tables:
                tables[-1][1] or tables[-1][1].append([])
                out = Lines()
            elif tag in ("ul", "ol"):
                lists.append([tag, child.number("start", 1)])
            elif tag == "li" and visible:
                kind = lists[-1] if lists else ["ul", 1]
                kind[1] = child.number("value", kind[1])
                out.write("  " * (len(lists) - 1) + ("- " if kind[0] == "ul" else f"{kind[1]}. "))
                out.marked = True
                kind[1] += 1
            pre += tag == "pre"
            stack.append((child, iter(child.children), visible))
        else:
            stack.pop()
            tag = element.tag
            if tag == "pre":
                pre -= 1
                out.kept = 0
            if tag in _CELLS and tables:
                columns, down = element.number("colspan", 1), element.number("rowspan", 1)
                tables[-1][1][-1].append((out, min(max(columns, 1), _MOST_COLUMNS), min(max(down, 1), _MOST_ROWS)))
                out = Lines()
            elif tag == "table":
                around, rows, depth = tables.pop()
                loose, out = out.text(), around  # text between the cells comes first
                del lists[depth:]
                shallow = len(tables) < DEEPEST_TABLE
                for text in (loose, aligned(rows) if shallow else "\n".join(cell.text() for row in rows for cell, _, _ in row if cell.parts)):
                    if text:
                        out.write(text, whole=True)
                        out.block(1)
            elif tag in ("ul", "ol") and lists:
                lists.pop()
            if tag in _BLOCK and not (out.marked and tag not in _BELOW_MARK):
                out.block(1 + (tag in _APART and not (lists and tag in ("ul", "ol"))))
    return out.text()


def visible_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``page_id, text``: the visible text of each page, one row per input row."""

    def run(batches):
        for part in slices(batches):
            texts = [render(parse(h)) if h else "" for h in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["page_id", "text"])

    return pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(html_col).alias("html")).mapInArrow(run, "page_id long, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return visible_text(table(spark, tables_dir, "pages"))
