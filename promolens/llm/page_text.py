"""Visible text of web pages, laid out as a reader sees it.

A tree builder closes tags that authors leave out; the renderer walks the tree, leaves out
what is not shown, and keeps blocks apart, marks list items and lines up table cells.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("head script style template noscript title datalist iframe object video audio canvas desc defs metadata symbol".split())
#: Blocks that stand apart from their surroundings by an empty line, and those that only start a new line.
SPACED = frozenset("article aside blockquote dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
BLOCKS = SPACED | frozenset("address body caption dd details div dt figcaption html legend li option summary text".split())
#: An opening tag that ends an open element, up to the nearest element that holds such parts.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
} | {part: ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}) for part in ("thead", "tbody", "tfoot")}
#: What decides in a style whether an element is shown, and the rules of a style sheet that name a tag, classes or ids.
SHOWN_BY = re.compile(r"(?:^|[;\s])(display|visibility)\s*:\s*([\w-]+)", re.I)
RULE = re.compile(r"([^{}]+)\{([^{}]*)\}")
SELECTOR = re.compile(r"([\w-]*)((?:[.#][\w-]+)*)")
COMMENT = re.compile(r"/\*.*?\*/", re.S)
SPACE = re.compile(r"[ \t\n\f\r]+")


@dataclass
class Element:
    tag: str
    attrs: dict[str, str | None] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)

    def names(self) -> set[str]:
        """Its classes and id, as a style sheet writes them."""
        return {f".{c}" for c in (self.attrs.get("class") or "").split()} | {f"#{self.attrs.get('id')}"}

    def number(self, name: str) -> int:
        value = (self.attrs.get(name) or "")[:4]
        return max(1, min(int(value), 1000)) if value.isascii() and value.isdigit() else 1


class StyleRules:
    """The rules of a page's style sheets that show or hide elements; later ones win, and an element's own style over all."""

    def __init__(self, sheets: list[str]):
        self.rules: list[tuple[str, set[str], dict[str, str]]] = []
        for selectors, body in RULE.findall(COMMENT.sub("", "".join(sheets))):
            if found := {k.lower(): v.lower() for k, v in SHOWN_BY.findall(body)}:
                for selector in selectors.split(","):
                    if (match := SELECTOR.fullmatch(selector.strip())) and match[0]:
                        self.rules.append((match[1].lower(), set(re.findall(r"[.#][\w-]+", match[2])), found))

    def of(self, element: Element) -> dict[str, str]:
        """The `display` and `visibility` that the element has of its own."""
        found: dict[str, str] = {}
        if self.rules:
            names = element.names()
            for tag, needed, values in self.rules:
                if tag in ("", element.tag) and needed <= names:
                    found |= values
        if "hidden" in element.attrs:
            found["display"] = "none"
        return found | {k.lower(): v.lower() for k, v in SHOWN_BY.findall(element.attrs.get("style") or "")}


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("")
        self.open = [self.root]
        self.count: Counter[str] = Counter()
        self.sheets: list[str] = []

    def end(self, tags: set[str], within: set[str]) -> None:
        """Close the outermost open element of `tags` that lies inside the nearest of `within`."""
        if not any(self.count[t] for t in tags):
            return
        first = 0
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in within:
                break
            if self.open[i].tag in tags:
                first = i
        if first:
            self.close_from(first)

    def close_from(self, first: int) -> None:
        self.count.subtract(e.tag for e in self.open[first:])
        del self.open[first:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end({"p"}, {"td", "th", "li", "div", "table"})
        if tag == "body" or tag in BLOCKS and tag != "html":
            self.end({"head"}, set())
        if tag in CLOSES:
            self.end(*CLOSES[tag])
        if tag == "option":
            self.end({"option"}, {"select"})
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)
            self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if not self.count[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self.close_from(i)
                return
            if self.open[i].tag in ("td", "th", "table") and tag not in ("table", "tr", "tbody", "thead", "tfoot", "body", "html"):
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "style":
            self.sheets.append(data)
        self.open[-1].children.append(data)


class Page:
    """Text under construction: white space collapses, and breaks count only between texts."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks, self.blank = 0, False

    def put(self, text: str) -> None:
        if self.parts and self.breaks:
            self.parts.append("\n" * self.breaks)
        elif self.parts and self.blank:
            self.parts.append(" ")
        self.breaks, self.blank = 0, False
        self.parts.append(text)

    def words(self, text: str) -> None:
        plain = SPACE.sub(" ", text)
        self.blank |= plain.startswith(" ")
        if inner := plain.strip(" "):
            self.put(inner)
            self.blank = plain.endswith(" ")

    def lines(self, text: str) -> None:
        """Text whose blanks and line breaks stand as they are."""
        inner = text.strip("\n")
        self.breaks += len(text) - len(text.lstrip("\n"))
        if inner:
            self.put(inner)
            self.breaks = len(text) - len(text.rstrip("\n"))

    def apart(self, lines: int) -> None:
        self.breaks = max(self.breaks, lines)

    def text(self) -> str:
        return "".join(self.parts)


@dataclass
class Cell:
    """A table cell from column `column` on, over `columns` columns, with its text in lines."""

    column: int
    columns: int
    lines: list[str]


class Table:
    """Rows of cells; a cell over several rows keeps its columns free in those below."""

    def __init__(self):
        self.rows: list[list[Cell]] = []
        self.taken: dict[int, int] = {}

    def row(self) -> None:
        self.taken = {column: rows - 1 for column, rows in self.taken.items() if rows > 1}
        self.rows.append([])

    def cell(self, element: Element, text: str) -> None:
        if not self.rows:
            self.row()
        last = self.rows[-1][-1] if self.rows[-1] else Cell(0, 0, [])
        column, columns = last.column + last.columns, element.number("colspan")
        while column in self.taken:
            column += 1
        if element.number("rowspan") > 1:
            self.taken |= dict.fromkeys(range(column, column + columns), element.number("rowspan"))
        self.rows[-1].append(Cell(column, columns, re.sub(r"\n+", "\n", text).split("\n")))

    def text(self) -> str:
        """Lines in which the cells of a column start at the same place."""
        cells = [cell for row in self.rows for cell in row]
        widths: Counter[int] = Counter()
        for cell in sorted(cells, key=lambda c: c.columns):
            own = range(cell.column, cell.column + cell.columns)
            lack = max(map(len, cell.lines)) - sum(widths[i] for i in own) - 2 * (cell.columns - 1)
            widths[own[-1]] += max(0, lack)
        starts = [0]
        for column in range(max((c.column for c in cells), default=0)):
            starts.append(starts[-1] + widths[column] + 2)
        lines = []
        for row in self.rows:
            for i in range(max((len(cell.lines) for cell in row), default=0)):
                line = ""
                for cell in row:
                    line = line.ljust(starts[cell.column]) + (cell.lines[i] if i < len(cell.lines) else "")
                lines.append(line.rstrip())
        return "\n".join(filter(None, lines))


def shown_options(select: Element) -> list[Element]:
    """The options that a closed list shows: the chosen ones or else the first. An open list shows all."""
    waiting, options = select.children[::-1], []
    while waiting:
        child = waiting.pop()
        if isinstance(child, Element):
            options += [child] if child.tag == "option" else []
            waiting += child.children[::-1]
    if "multiple" in select.attrs or select.number("size") > 1:
        return options
    return [o for o in options if "selected" in o.attrs][-1:] or options[:1]


def visible_text(html: str | None) -> str:
    """The text a reader sees; null and pages without visible text give an empty text."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    rules = StyleRules(builder.sheets)
    pages, tables, lists, seen = [Page()], [], [], [True]
    steps: list[tuple[Element | str, bool]] = [(builder.root, True)]
    kept_lines = 0
    while steps:
        node, opening = steps.pop()
        page = pages[-1]
        if isinstance(node, str):
            if seen[-1]:
                page.lines(node) if kept_lines else page.words(node)
            continue
        tag = node.tag
        if opening:
            style = rules.of(node)
            if tag in UNSEEN or style.get("display") == "none":
                continue
            seen.append(style["visibility"] not in ("hidden", "collapse") if style.get("visibility", "inherit") != "inherit" else seen[-1])
            steps.append((node, False))
            children = shown_options(node) if tag == "select" else node.children
            steps += [(child, True) for child in reversed(children)]
        else:
            seen.pop()
        if tag == "br" and opening:
            page.breaks += 1
        elif tag in BLOCKS:
            page.apart(2 if tag in SPACED and not (tag in ("ul", "ol") and len(lists) > (not opening)) else 1)
        if tag in ("pre", "textarea"):
            kept_lines += 1 if opening else -1
            if opening and node.children and isinstance(node.children[0], str) and node.children[0].startswith("\n"):
                steps[-1] = (node.children[0][1:], True)
        if tag in ("ul", "ol"):
            lists.append([tag, 0]) if opening else lists.pop()
        elif tag == "li" and opening and seen[-1]:
            kind = lists[-1] if lists else ["ul", 0]
            kind[1] += 1
            page.put("  " * (len(lists) - 1) + (f"{kind[1]}." if kind[0] == "ol" else "-"))
            page.blank = True
        elif tag == "table":
            if opening:
                tables.append(Table())
            elif text := tables.pop().text():
                page.put(text)
                page.apart(2)
        elif tag == "tr" and tables and opening:
            tables[-1].row()
        elif tag in ("td", "th") and tables:
            if opening:
                pages.append(Page())
            else:
                text = pages.pop().text()
                tables[-1].cell(node, text)
    return pages[0].text()


def extract_page_text(pages: DataFrame) -> DataFrame:
    """Replace `html` by `text`, the visible text of the page; a column `text` that is there already is replaced too."""

    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return html.map(visible_text)

    return pages.withColumn("text", text(F.coalesce("html", F.lit("")))).drop("html")
