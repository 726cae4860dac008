"""Visible text of web pages, laid out as a reader sees it.

A tree builder keeps the open elements of a page, closing those whose end tags
are implied. Visibility rules hide what browsers do not show. Text is laid out
as elements close: blocks on lines of their own, paragraphs apart, list items
with their marks, and table cells in columns.
"""

from __future__ import annotations

import html
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import text_udf

LETTER, NAME_END, SIGN = re.compile("[a-zA-Z]"), re.compile(r"[\s/>]"), re.compile("""[>"']""")
ATTRIBUTE = re.compile(r"""([^ \t\n\r\f/=][^ \t\n\r\f/=]*)(?:[ \t\n\r\f]*=[ \t\n\r\f]*("[^"]*"|'[^']*'|[^ \t\n\r\f]*))?""")
COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
WHOLE_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*"|'[^']*')*+)>""")
SPACE = re.compile(r"[ \t\n\r\f]+")
GREATER = re.compile(">")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head title script style template noscript iframe object audio video canvas datalist".split())
# What may stand in a head; any other tag, and text, ends it.
IN_HEAD = frozenset("title meta link base style script noscript template".split())
RAW = frozenset("script style textarea title".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr".split())
BLOCKS = PARAGRAPHS | frozenset(
    "address article aside body caption center details dd div dt fieldset figcaption footer form header html legend li "
    "main nav optgroup option section summary".split())

# Inside svg and math: what is not shown, what holds HTML again, and the HTML tags that end them.
FOREIGN_UNSEEN = frozenset("annotation annotation-xml mphantom desc metadata defs symbol clippath mask pattern marker".split())
HOLDS_HTML = frozenset("foreignobject mi mo mn ms mtext".split())
ENDS_FOREIGN = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol "
    "p pre ruby s small span strong strike sub sup table tt u ul var".split())

# Elements that a start tag closes, and those beyond which it closes nothing.
IMPLIED_ENDS = {
    "li": ("li", ("ul", "ol")),
    "dt": ("dt dd", ("dl",)),
    "dd": ("dt dd", ("dl",)),
    "td": ("td th", ("table",)),
    "th": ("td th", ("table",)),
    "tr": ("tr", ("table",)),
    "thead": ("thead tbody tfoot caption", ("table",)),
    "tbody": ("thead tbody tfoot caption", ("table",)),
    "tfoot": ("thead tbody tfoot caption", ("table",)),
    "option": ("option", ("select", "datalist")),
    "optgroup": ("option optgroup", ("select",)),
    "body": ("head", ()),
}


class Tags:
    """Finds the tags of a page in time that grows with its length.

    Tags that never end are common on broken pages. What each sign leads to is
    remembered, so no part of the page is searched again for the next of them.
    """

    def __init__(self, page: str):
        self.page = page
        self.broken = False  # whether some tag does not end; until then one pattern reads them faster
        self.ends: dict[int, int] = {}
        self.ahead: dict[re.Pattern, tuple[int, int]] = {}

    def next(self, sign: re.Pattern, at: int) -> int:
        """Place of the first ``sign`` from ``at`` on; the page's length if there is none."""
        low, found = self.ahead.get(sign, (0, -1))
        if not low <= at <= found:
            match = sign.search(self.page, at)
            found = match.start() if match else len(self.page)
            self.ahead[sign] = at, found
        return found

    def end(self, at: int) -> int:
        """Place of the ``>`` that ends the attributes from ``at`` on, or -1. Those in quotes do not count."""
        passed = []
        while True:
            at = self.next(SIGN, at)
            if at == len(self.page) or at in self.ends:
                end = self.ends.get(at, -1)
                break
            passed.append(at)
            if self.page[at] == ">":
                end = at
                break
            close = self.page.find(self.page[at], at + 1)
            if close < 0:
                end = -1
                break
            at = close + 1
        self.ends.update(dict.fromkeys(passed, end))
        return end

    def read(self, at: int) -> tuple[int, bool, str, str] | None:
        """The markup that begins at ``at``: its end, whether it is an end tag, its
        name (none for comments) and attributes. None if it is text."""
        page = self.page
        if page.startswith("<!--", at):
            end = page.find("-->", at + 4)
            return (end + 3 if end >= 0 else len(page)), False, "", ""
        if page[at + 1: at + 2] in ("!", "?"):
            end = self.next(GREATER, at)
            return (end + 1, False, "", "") if end < len(page) else None
        closing = page[at + 1: at + 2] == "/"
        name = at + 1 + closing
        if not LETTER.match(page, name):
            return None
        if not self.broken:
            if match := WHOLE_TAG.match(page, at):
                return match.end(), closing, match[2].lower(), match[3]
            self.broken = True
        attributes = self.next(NAME_END, name)
        end = self.end(attributes)
        return (end + 1, closing, page[name: attributes].lower(), page[attributes: end]) if end >= 0 else None


def hides(attributes: str) -> bool:
    """Whether an element's own attributes keep it from being shown."""
    lower = attributes.lower()
    if "hidden" not in lower and "style" not in lower:
        return False
    values: dict[str, str] = {}
    for name, value in ATTRIBUTE.findall(lower):
        # Of repeated attributes the first counts, of repeated declarations the last.
        values.setdefault(name, value[1:-1] if value[:1] in ("'", '"') else value)
    style = COMMENT.sub("", html.unescape(values.get("style", "")))
    declared = {name.strip(): value.replace("!", " ").split()[:1] for name, _, value in (part.partition(":") for part in style.split(";"))}
    return "hidden" in values or declared.get("display") == ["none"] or declared.get("visibility") == ["hidden"]


class Element:
    """An open element: what it adds to the text so far, and whether it is seen."""

    __slots__ = ("tag", "hidden", "pre", "pieces", "rows", "count", "foreign", "drawing")

    def __init__(self, tag: str, parent: Element | None, hidden: bool):
        self.tag = tag
        self.hidden = hidden or (parent is not None and parent.hidden)
        self.pre = tag == "pre" or (parent is not None and parent.pre)
        own = tag in ("table", "td", "th", "caption")
        self.pieces = [] if parent is None or own else parent.pieces
        self.rows = [] if tag == "table" else None
        self.count = 0
        # Whether svg or math rules hold inside, and whether text there is no label of a drawing.
        inside = parent is not None and parent.foreign
        self.foreign = tag in ("svg", "math") or (inside and tag not in HOLDS_HTML)
        self.drawing = tag == "svg" or (parent is not None and parent.drawing and not (inside and tag in ("text", "foreignobject")))


def layout(pieces: list) -> str:
    """Join texts and line breaks; a break is the number of line ends it needs at least."""
    out, line, needed = [], [], 0

    def end_line() -> None:
        nonlocal needed
        joined = "".join(line)
        # Text in marks of \\x00 keeps its white space.
        parts = joined.split("\0")
        text = "".join(part if i % 2 else SPACE.sub(" ", part) for i, part in enumerate(parts))
        text = text if len(parts) > 1 else text.strip(" ")
        line.clear()
        if text.strip(" \n"):
            if out:
                out.append("\n" * max(1, needed))
            out.append(text)
            needed = 0

    for piece in pieces:
        if isinstance(piece, int):
            end_line()
            needed = max(needed, piece)
        else:
            line.append(piece)
    end_line()
    return "".join(out)


def aligned(rows: list[list[str]], widest: int) -> str:
    widths: list[int] = []
    for row in rows:
        for i, cell in enumerate(row):
            widths[i:i + 1] = [max(widths[i] if i < len(widths) else 0, len(cell) if len(cell) <= widest else 0)]
    return "\n".join("  ".join(cell.ljust(width) for cell, width in zip(row, widths)).rstrip() for row in rows if any(row))


class Page:
    """Builds the tree of one page and lays out its text."""

    def __init__(self, widest: int):
        self.widest = widest
        self.open = [Element("", None, False)]
        self.seen: dict[str, int] = {}

    def text(self, text: str) -> None:
        if self.open[-1].tag == "head" and text.strip(" \t\n\r\f"):
            self.end()
        top = self.open[-1]
        if top.hidden or top.drawing or not text:
            return
        if "&" in text:
            text = html.unescape(text)
        text = text.replace("\0", "")
        if top.rows is not None or top.tag in ("tr", "thead", "tbody", "tfoot"):
            if not text.strip():
                return
        top.pieces.append(f"\0{text}\0" if top.pre else text)

    def start(self, tag: str, attributes: str) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.end()
        while self.open[-1].foreign and tag in ENDS_FOREIGN:
            self.end()
        if (self.open[-1].foreign or tag in ("svg", "math")) and ATTRIBUTE.sub("", attributes).endswith("/"):
            return
        if tag in BLOCKS and self.seen.get("p"):
            self.close(("p",), ("td", "th", "table", "li", "button", "blockquote", "div"))
        ends = IMPLIED_ENDS.get(tag)
        if ends:
            self.close(ends[0].split(), ends[1])
        top = self.open[-1]
        if tag == "br":
            top.pieces.append(1)
        elif tag in VOID:
            if tag == "hr":
                top.pieces.append(2)
        else:
            hidden = tag in UNSEEN or (top.foreign and tag in FOREIGN_UNSEEN) or hides(attributes)
            element = Element(tag, top, hidden)
            self.open.append(element)
            self.seen[tag] = self.seen.get(tag, 0) + 1
            if element.hidden:
                return
            if tag in BLOCKS and tag not in ("table", "caption"):
                nested = tag in ("ul", "ol") and self.seen.get("li", 0) > 0
                element.pieces.append(2 if tag in PARAGRAPHS and not nested else 1)
            if tag == "text" and top.foreign:
                element.pieces.append(" ")
            if tag == "li":
                self.mark()
            elif tag == "tr":
                table = self.table()
                if table is not None:
                    table.rows.append([])

    def mark(self) -> None:
        """Write a list item's bullet or number, indented by its depth."""
        depth = self.seen.get("ul", 0) + self.seen.get("ol", 0)
        lists = next((e for e in reversed(self.open) if e.tag in ("ul", "ol")), self.open[0])
        lists.count += 1
        mark = f"{lists.count}. " if lists.tag == "ol" else "- "
        self.open[-1].pieces.append("\0" + "  " * max(0, depth - 1) + mark + "\0")

    def table(self) -> Element | None:
        return next((e for e in reversed(self.open) if e.rows is not None), None)

    def close(self, tags, barriers: tuple[str, ...] = ()) -> None:
        """Close the innermost open element of ``tags``, and all inside it."""
        if not any(self.seen.get(tag) for tag in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                while len(self.open) > i:
                    self.end()
                return
            if self.open[i].tag in barriers:
                return

    def end(self) -> None:
        element = self.open.pop()
        self.seen[element.tag] -= 1
        if element.hidden:
            return
        parent, tag = self.open[-1], element.tag
        if tag in ("td", "th"):
            table, cell = self.table(), SPACE.sub(" ", layout(element.pieces))
            if table is None:
                parent.pieces += [cell, " "]
            else:
                if not table.rows:
                    table.rows.append([])
                table.rows[-1].append(cell)
        elif tag == "text" and parent.foreign:
            parent.pieces.append(" ")
        elif tag == "caption":
            parent.pieces += [layout(element.pieces), 1]
        elif tag == "table":
            outside = layout(element.pieces)
            parent.pieces += [2, outside, 1, f"\0{aligned(element.rows, self.widest)}\0", 2]
        elif tag in BLOCKS:
            nested = tag in ("ul", "ol") and self.seen.get("li", 0) > 0
            element.pieces.append(2 if tag in PARAGRAPHS and not nested else 1)


def render(page: str, widest: int = 40) -> str:
    """The visible text of an HTML page; see :func:`extract_text`."""
    tree, tags, at, look = Page(widest), Tags(page), 0, 0
    while (look := page.find("<", look)) >= 0:
        found = tags.read(look)
        if not found:
            look += 1
            continue
        tree.text(page[at: look])
        look, closing, tag, attributes = found
        at = look
        if not tag:
            continue
        if closing:
            tree.close((tag,), () if tag in ("table", "body", "html") else ("table",))
            continue
        tree.start(tag, attributes)
        if tag in RAW and not tree.open[-1].foreign:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            tree.text(page[at: end.start() if end else len(page)])
            tree.close((tag,))
            at = look = end.end() if end else len(page)
    tree.text(page[at:])
    while len(tree.open) > 1:
        tree.end()
    return layout(tree.open[0].pieces).strip("\n")


def extract_text(pages: DataFrame, widest: int = 40) -> DataFrame:
    """Add to ``pages`` the visible text of their ``html``.

    Returns ``row`` (the page, all its columns) and ``text``, which is empty
    for NULL, for empty pages and for those that show nothing. Broken markup is
    read as far as it can be; a tag that never ends is text. Table cells are
    padded to the width of their column's widest cell of up to ``widest``
    characters; longer ones stand unpadded and do not widen the column.
    """
    rendered = text_udf("text string", lambda: lambda page: (render(page.decode("utf-8", "replace"), widest),))
    return pages.select(F.struct("*").alias("row"), rendered(F.col("html")).alias("r")).select("row", "r.text")
