"""Per-page HTML reading, used inside ``mapInPandas`` over stored pages.

This is the only row-level Python in ingestion. It turns one page into a
small element tree with the standard library's ``html.parser`` and reports
plain facts about it: anchors in document order, the rows and cells of a
chosen table, the tables of a match report and the score block's elements.
Every rule about which rows, columns and links count is applied afterwards
with Spark column expressions.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}
# Tags closed implicitly when one of the keys opens (within the same table).
IMPLIED_END = {
    "td": {"td", "th"}, "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "thead": {"td", "th", "tr", "thead", "tbody", "tfoot"},
    "tbody": {"td", "th", "tr", "thead", "tbody", "tfoot"},
    "tfoot": {"td", "th", "tr", "thead", "tbody", "tfoot"},
}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def iter(self):
        """This element and its descendant elements in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))

    def raw_text(self) -> str:
        parts = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def text(self) -> str:
        """Text with tags removed and surrounding white space trimmed."""
        return self.raw_text().strip()

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        closes = IMPLIED_END.get(tag)
        if closes:
            while self.stack[-1].tag in closes and self.stack[-1].tag != "table":
                self.stack.pop()
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str | None) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def anchors(node: Node) -> list[dict]:
    """Every <a href> under node in document order: href and text."""
    return [{"href": a.attrs.get("href", ""), "text": a.text()}
            for a in node.iter() if a.tag == "a" and "href" in a.attrs]


def _rows_of(table: Node) -> tuple[list[Node], list[Node], list[Node]]:
    """(head rows, body rows, foot rows) of a table, nested tables excluded."""
    head, body, foot, loose = [], [], [], []

    def walk(node, section):
        for c in node.children:
            if not isinstance(c, Node) or c.tag == "table":
                continue
            if c.tag == "tr":
                {"thead": head, "tbody": body, "tfoot": foot, None: loose}[section].append(c)
            elif c.tag in ("thead", "tbody", "tfoot"):
                walk(c, c.tag)
            else:
                walk(c, section)

    walk(table, None)
    return head, body, foot, loose


def _cells(tr: Node) -> list[Node]:
    return [c for c in tr.children if isinstance(c, Node) and c.tag in ("td", "th")]


def _span(cell: Node) -> int:
    try:
        return max(1, int(cell.attrs.get("colspan", "1")))
    except ValueError:
        return 1


def header_names(row: Node | None) -> list[str]:
    """Column names from a header row; a repeated name gets '.1', '.2', ..."""
    if row is None:
        return []
    names, seen = [], {}
    for cell in _cells(row):
        base = cell.text()
        for _ in range(_span(cell)):
            n = seen.get(base, 0)
            names.append(base if n == 0 else f"{base}.{n}")
            seen[base] = n + 1
    return names


def table_contents(table: Node) -> dict:
    """Header names, and each body then foot row's cells (by name) and anchors."""
    head, body, foot, loose = _rows_of(table)
    if head:
        header = head[-1]
    else:
        first = loose[:1] or body[:1]
        header = first[0] if first else None
    if not body and not foot:
        body = [r for r in loose if r is not header]
    else:
        body = body
    names = header_names(header)
    rows = []
    for i, tr in enumerate(body + foot):
        values = []
        for cell in _cells(tr):
            values += [cell.text()] * _span(cell)
        cells = {n: (values[j] if j < len(values) else None) for j, n in enumerate(names)}
        rows.append({"row_index": i, "cells": cells, "anchors": anchors(tr)})
    return {"headers": names, "rows": rows, "anchors": anchors(table)}


def _contains_text(node: Node, needle: str) -> bool:
    if needle in node.raw_text():
        return True
    return any(needle in v for n in node.iter() for v in n.attrs.values()) or any(
        needle in k for n in node.iter() for k in n.attrs)


def choose_table(doc: Node, id_pattern: str, fallback: str) -> Node | None:
    """First table whose id contains id_pattern (any case); else by the fallback rule:
    'first' (the first table), 'none', or 'contains:<text>' (first table whose
    markup contains the text)."""
    tables = [n for n in doc.iter() if n.tag == "table"]
    pat = id_pattern.lower()
    for t in tables:
        if pat in t.attrs.get("id", "").lower():
            return t
    if fallback == "first":
        return tables[0] if tables else None
    if fallback.startswith("contains:"):
        needle = fallback.split(":", 1)[1]
        for t in tables:
            if _contains_text(t, needle):
                return t
    return None


def report_parts(doc: Node) -> dict:
    """The facts a match report's lineups and goals are read from.

    side_names: texts of the first two squad links in the element of class
    'scorebox'. tables: every table in document order with whether it has a
    tbody, its number of player links, its parent's text in lower case and,
    per body row, the first player link with an id. score_elements: the
    innermost div and small elements inside the score block's divs whose
    class contains 'score', each once, with their text and player links and
    their parent's player links.
    """
    box = next((n for n in doc.iter() if "scorebox" in n.classes()), None)
    side_names = []
    if box is not None:
        side_names = [a["text"] for a in anchors(box) if "/en/squads/" in a["href"]][:2]
    tables = []
    for t in (n for n in doc.iter() if n.tag == "table"):
        has_tbody = any(n.tag == "tbody" for n in t.iter())
        links = [a for a in anchors(t) if "/en/players/" in a["href"]]
        _, body, _, _ = _rows_of(t)
        rows = [{"row_index": i, "hrefs": [a["href"] for a in anchors(tr)
                                           if "/en/players/" in a["href"]]}
                for i, tr in enumerate(body)]
        parent_text = t.parent.raw_text().lower() if t.parent is not None else ""
        tables.append({"has_tbody": has_tbody, "player_links": len(links),
                       "parent_text": parent_text, "rows": rows})
    elements = []
    if box is not None:
        seen = set()
        score_divs = [n for n in box.iter()
                      if n is not box and n.tag == "div" and "score" in (n.attrs.get("class") or "").lower()]
        for d in score_divs:
            for e in d.iter():
                if e is d or e.tag not in ("div", "small") or id(e) in seen:
                    continue
                if any(x is not e and x.tag in ("div", "small") for x in e.iter()):
                    continue
                seen.add(id(e))
                parent = e.parent
                elements.append({
                    "text": e.raw_text(),
                    "hrefs": [a["href"] for a in anchors(e) if "/en/players/" in a["href"]],
                    "parent_hrefs": ([a["href"] for a in anchors(parent)
                                      if "/en/players/" in a["href"]] if parent else [])})
    return {"side_names": side_names, "tables": tables, "score_elements": elements}
