"""Visible text of HTML pages, laid out much as a browser shows it.

A tree builder turns markup into balanced start and end events: it supplies the
end tags that HTML implies, drops stray ones and closes what the page leaves
open.  A renderer follows the events.  Hidden elements are left out, blocks and
paragraphs get their line breaks and blank lines, lists their bullets, numbers
and indents, and table cells are aligned in columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
IN_HEAD = frozenset("head title meta link base script style".split())
HIDDEN = frozenset("head title datalist dialog audio video object".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
BLOCKS = PARAGRAPHS | frozenset(
    "address article aside body center details dd dialog div dt fieldset figcaption footer form header hr html legend li main nav "
    "option search section summary tr caption thead tbody tfoot".split()
)
CLOSED_BY = {  # start tags before which an open element ends, and the elements beyond which that doesn't reach
    "li": (frozenset(["li"]), frozenset(["ul", "ol"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "option": (frozenset(["option"]), frozenset(["select", "datalist"])),
    "td": (frozenset(["td", "th"]), frozenset(["table", "tr"])),
    "th": (frozenset(["td", "th"]), frozenset(["table", "tr"])),
    "tr": (frozenset(["tr", "td", "th", "caption"]), frozenset(["table"])),
    **{t: (frozenset(["thead", "tbody", "tfoot", "tr", "td", "th", "caption"]), frozenset(["table"])) for t in ("thead", "tbody", "tfoot")},
}
_ENDS_PARAGRAPH = BLOCKS - frozenset("body html dd dt li option tr caption thead tbody tfoot summary legend".split())
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+(?<=/)>"  # an empty drawing
    r"|<(script|style|template|noscript|iframe|canvas|svg)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(/?)([a-z][^\s/>]*)([^>]*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"([^\s/>=][^\s/>=]*)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"'][^\s>]*)))?")
_MAY_HIDE = re.compile("hidden|style", re.I)


def _attributes(source: str) -> dict[str, str]:
    """Values by lower-case name; of repeated attributes the first counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(source):
        found.setdefault(name.lower(), unescape("".join(values)))
    return found


def _whole_number(attributes: dict[str, str], name: str, default: int) -> int:
    value = attributes.get(name, "").strip()
    return int(value) if re.fullmatch("[+-]?[0-9]{1,9}", value) else default


def _hides(tag: str, source: str) -> bool:
    """Whether an element with these attributes is hidden together with all it holds."""
    if tag in HIDDEN and (tag != "dialog" or "open" not in _attributes(source)):
        return True
    if not _MAY_HIDE.search(source):
        return False
    attributes, style = _attributes(source), {}
    for declaration in attributes.get("style", "").lower().split(";"):
        name, _, value = declaration.partition(":")
        value, _, important = value.partition("!")
        if important or not style.get(name.strip(), ("", ""))[1]:
            style[name.strip()] = value.strip(), important
    return (
        attributes.get("hidden", "until-found").strip().lower() != "until-found"
        or style.get("display", ("",))[0] == "none"
        or style.get("visibility", ("",))[0] == "hidden"
    )


def tree_events(page: str) -> Iterator[tuple[str, str, str]]:
    """Balanced events ``(kind, tag, value)`` of kinds start, end and text; a start's value is its attributes."""
    stack: list[str] = []
    open_tags: dict[str, int] = {}

    def close(tags: frozenset | tuple, limits: frozenset | tuple = ()) -> Iterator[tuple[str, str, str]]:
        """End the outermost open element of ``tags`` above the innermost of ``limits``, and all within it."""
        if not any(open_tags.get(t) for t in tags):
            return
        at = None
        for i in range(len(stack) - 1, -1, -1):
            if stack[i] in limits:
                break
            if stack[i] in tags:
                at = i
                if not limits:
                    break
        while at is not None and len(stack) > at:
            open_tags[stack[-1]] -= 1
            yield "end", stack.pop(), ""

    position = 0
    for found in _MARKUP.finditer(page):
        if found.start() > position:
            text = page[position : found.start()]
            if open_tags.get("head") and stack[-1] == "head" and not text.isspace():
                yield from close(("head",))
            yield "text", "", text
        position = found.end()
        ending, tag, attributes = (found[2], found[3], found[4]) if found[3] else (found[5], found[6], found[7])
        if not tag:
            continue
        tag = tag.lower()
        if ending:
            yield from close((tag,), ("table",) if tag not in CLOSED_BY and tag != "table" and open_tags.get("td") else ())
            continue
        if tag not in IN_HEAD:
            yield from close(("head",))
        if tag in _ENDS_PARAGRAPH:
            yield from close(("p",), ("table", "button"))
        if tag in CLOSED_BY:
            yield from close(*CLOSED_BY[tag])
        yield "start", tag, attributes
        if tag in VOID:
            yield "end", tag, ""
        else:
            stack.append(tag)
            open_tags[tag] = open_tags.get(tag, 0) + 1
    if position < len(page):
        yield "text", "", page[position:]
    while stack:
        yield "end", stack.pop(), ""


class _Flow:
    """Text of one block or table cell, with collapsed spaces and line breaks kept until text follows."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks, self.space, self.indent, self.label = 0, False, "", ""

    def newline(self, n: int) -> None:
        self.breaks, self.space = max(self.breaks, n), False

    def text(self, value: str, literal: bool = False) -> None:
        words = value if literal else " ".join(value.split())
        if not words:
            self.space |= bool(value)
            return
        if self.parts and self.breaks:
            self.parts.append("\n" * self.breaks)
        if self.breaks or not self.parts:
            self.parts.append(self.indent[: len(self.indent) - len(self.label)] + self.label)
            self.label = ""
        elif self.space or not literal and value[0].isspace():
            self.parts.append(" ")
        self.parts.append(words.replace("\n", "\n" + self.indent) if literal else words)
        self.breaks, self.space = 0, not literal and value[-1].isspace()


class _Grid:
    """Cells of a table in rows and columns; merged cells keep later ones in their own column."""

    def __init__(self):
        self.rows: list[list[str | None]] = []  # None goes on with the cell to its left
        self.taken: dict[int, int] = {}  # the row up to which a cell from above fills a column

    def add(self, cell: str, wide: int, high: int) -> None:
        if not self.rows:
            self.rows.append([])
        row, number = self.rows[-1], len(self.rows)
        while self.taken.get(len(row), 0) >= number:
            row.append("")
        if high != 1:  # 0 reaches to the end
            self.taken.update((len(row) + k, number + high - 1 if high > 0 else 1 << 30) for k in range(wide))
        row += [cell] + [None] * (wide - 1)

    def text(self) -> str:
        """Cells padded to the widest of their column; cells of several lines take several lines."""
        cells = []  # of each row: first column, number of columns, lines
        for row in self.rows:
            if any(row):
                starts = [k for k, cell in enumerate(row) if cell is not None]
                cells.append([(k, end - k, row[k].split("\n")) for k, end in zip(starts, [*starts[1:], len(row)])])
        widths = [0] * max((row[-1][0] + row[-1][1] for row in cells), default=0)
        for first, wide, lines in sorted((cell for row in cells for cell in row), key=lambda cell: cell[1]):
            own = sum(widths[first : first + wide]) + 2 * (wide - 1)
            widths[first + wide - 1] += max(0, max(map(len, lines)) - own)
        out = []
        for row in cells:
            room = [sum(widths[first : first + wide]) + 2 * (wide - 1) for first, wide, _ in row]
            for i in range(max(len(lines) for *_, lines in row)):
                line = (lines[i] if i < len(lines) else "" for *_, lines in row)
                out.append("  ".join(part.ljust(width) for part, width in zip(line, room)).rstrip())
        return "\n".join(out)


def visible_text(page: str) -> str:
    """The visible text of one page."""
    flow, outer, lists, hidden, literal = _Flow(), [], [], 0, 0
    tables: list[_Grid] = []
    folded: list[bool] = []  # for each open element, whether it shows only its summary
    invisible: list[bool] = []
    indents: list[int] = []
    for kind, tag, value in tree_events(page):
        if kind == "text":
            if not hidden and not (folded and folded[-1]):
                flow.text(unescape(value) if "&" in value else value, bool(literal))
            continue
        starts = kind == "start"
        if starts:
            invisible.append(_hides(tag, value) or bool(folded) and folded[-1] and tag != "summary")
            hidden += invisible[-1]
            folded.append(tag == "details" and "open" not in _attributes(value))
        else:
            folded.pop()
        if hidden:
            if not starts:
                hidden -= invisible.pop()
            continue
        if not starts:
            invisible.pop()
        if tag == "br":
            if starts:
                flow.newline(flow.breaks + 1)
        elif tag in ("td", "th"):
            if starts:
                outer.append((flow, lists, _attributes(value) if "span" in value.lower() else {}))
                flow, lists = _Flow(), []
            else:
                cell = "".join(flow.parts)
                flow, lists, spans = outer.pop()
                if tables:
                    tables[-1].add(cell, min(1000, max(1, _whole_number(spans, "colspan", 1))), _whole_number(spans, "rowspan", 1))
                else:
                    flow.text(" " + cell + " ")
        elif tag == "tr" and tables:
            if starts:
                tables[-1].rows.append([])
        elif tag == "table":
            flow.newline(2)
            if starts:
                tables.append(_Grid())
            else:
                flow.text(tables.pop().text(), literal=True)
                flow.newline(2)
        elif tag in BLOCKS:
            nested = tag in ("ul", "ol") and len(lists) > (not starts)
            flow.newline(2 if tag in PARAGRAPHS and not nested else 1)
            if tag in ("ul", "ol"):
                if starts:
                    lists.append([tag, _whole_number(_attributes(value), "start", 1) - 1])
                elif lists:
                    lists.pop()
            elif tag == "li":
                if starts:
                    here = lists[-1] if lists else ["ul", 0]
                    here[1] = _whole_number(_attributes(value), "value", here[1] + 1)
                    flow.label = "- " if here[0] == "ul" else f"{here[1]}. "
                    flow.indent += " " * len(flow.label)
                    indents.append(len(flow.label))
                else:
                    flow.indent = flow.indent[: len(flow.indent) - indents.pop()]
                    flow.label = ""
            elif tag == "pre":
                literal += 1 if starts else -1
    return "".join(flow.parts)


def extract_text(page: Column) -> Column:
    """Visible text of each whole page; NULL stays NULL, and a page without visible text gives an empty one."""

    @F.arrow_udf("string")
    def run(pages: pa.Array) -> pa.Array:
        return pa.array((None if p is None else visible_text(p) for p in pages.to_pylist()), pa.string())

    return run(page)
