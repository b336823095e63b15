"""The main text of web pages, found by composite text density.

Page furniture that its tag or its class names is taken out first, however long it is. It stays only where
it holds the article itself: a form around the whole page, or a page that is nothing but widgets. A node's
density is its characters outside links for each tag inside it. The node whose children have the largest sum
of densities holds the main text. Everything beside it in the same article belongs to the text too. Further
out on its path from the body, a part must be as dense as the thinnest node of the path, or be a paragraph,
a headline or bare text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that are no running text wherever they stand.
UNREAD = frozenset("script style noscript template head title iframe object svg canvas nav footer aside button select "
                   "textarea dialog menu".split())
#: Elements that start and end a block of text.
BLOCKS = frozenset("address article blockquote body caption center dd details dialog div dl dt fieldset figcaption "
                   "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary "
                   "table tbody td tfoot th thead tr ul".split())
#: Tags, and words in an element's class, id or role, that mark page furniture.
FURNITURE = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs consent cookie cookies "
                      "footer form header login masthead menu modal nav navbar navigation newsletter notice "
                      "notices popup promo related share sharing sidebar signup social sponsor sponsored subscribe "
                      "toolbar widget".split())
#: Words that mark readers' comments, which may be longer than the text that they are about.
COMMENTS = frozenset("comment comments disqus".split())
#: Words that turn a name into a statement about the element: `has-sidebar` is no sidebar.
STATES = frozenset("has with without no is open closed enabled disabled".split())
HEADINGS = frozenset("h1 h2 h3".split())
#: Elements that mark an article.
ARTICLES = frozenset("article main".split())
#: Names of headers: with a headline inside an article, they belong to it.
HEADERS = frozenset("banner header masthead".split())
#: Names of link lists: mostly unlinked text inside an article, such as a list of dishes, belongs to it.
LINK_LISTS = frozenset("breadcrumb breadcrumbs menu nav navbar navigation toolbar".split())
#: A form that holds one of these is wrapped around the page.
PAGE_PARTS = frozenset("article aside footer h1 header main nav".split())
#: An element of the key ends open elements of the value.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
_LISTS = frozenset("ul ol dl table select article section div body".split())


class Node:
    """An element with its parts in page order: texts and further nodes."""

    __slots__ = ("tag", "names", "parts", "up", "chars", "linked", "tags", "total", "headed", "thin")

    def __init__(self, tag: str, names: frozenset[str], up: Node | None):
        self.tag, self.names, self.up = tag, names, up
        self.parts: list[str | Node] = []
        self.chars, self.linked, self.tags, self.total, self.headed = 0, 0, 1, 0.0, False
        self.thin = 0.0

    @property
    def density(self) -> float:
        return self.chars / self.tags


def _names(tag: str, attrs: list[tuple[str, str | None]]) -> frozenset[str]:
    """What furniture or comments an element calls itself."""
    found = {tag}
    for name in " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower().split():
        words = set(re.split(r"[^a-z]+", name))
        if STATES.isdisjoint(words):
            found |= words
    return frozenset(found & (FURNITURE | COMMENTS))


class PageTree(HTMLParser):
    """Builds the tree of a page, closing what its author left open."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", frozenset(), None)
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.at.parts.append(Node(tag, frozenset(), self.at) if tag in BLOCKS else " ")
            return
        if tag in BLOCKS:
            self._end("p", _LISTS | {"td", "th", "li", "blockquote"})
        for other in ENDS.get(tag, ()):
            self._end(other, _LISTS)
        node = Node(tag, _names(tag, attrs), self.at)
        self.at.parts.append(node)
        self.at = node

    def _end(self, tag: str, within: frozenset[str] = frozenset()) -> None:
        node = self.at
        while node.up and node.tag != tag:
            if node.tag in within:
                return
            node = node.up
        if node.up:
            self.at = node.up

    def handle_endtag(self, tag: str) -> None:
        self._end(tag)

    def handle_data(self, data: str) -> None:
        self.at.parts.append(data)


def _in_order(root: Node) -> list[Node]:
    """All nodes, parents before children."""
    found = [root]
    for node in found:
        found.extend(p for p in node.parts if isinstance(p, Node))
    return found


def _measure(root: Node) -> list[Node]:
    """Count tags, characters in and outside links and densities below every node; returns the nodes, parents first."""
    nodes, links = _in_order(root), set()
    for node in nodes:
        node.chars, node.linked, node.tags, node.total, node.headed = 0, 0, 1, 0.0, False
        if node.tag == "a" or id(node.up) in links:
            links.add(id(node))
    for node in reversed(nodes):
        own = sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        if id(node) in links:
            node.linked += own
        else:
            node.chars += own
        node.headed |= node.tag in HEADINGS and node.chars + node.linked > 0
        if node.up:
            node.up.chars += node.chars
            node.up.linked += node.linked
            node.up.tags += node.tags
            node.up.total += node.density
            node.up.headed |= node.headed
    return nodes


def _keep(nodes: list[Node], wanted: Callable[[Node], bool]) -> None:
    for node in nodes:
        node.parts = [p for p in node.parts if isinstance(p, str) or wanted(p)]


def _unwrap_forms(nodes: list[Node]) -> None:
    """Forms around a whole page are no furniture."""
    around = set()
    for node in reversed(nodes):
        if node.up and (node.tag in PAGE_PARTS or id(node) in around):
            around.add(id(node.up))
        if node.tag == "form" and id(node) in around:
            node.names -= {"form"}


def _strip_furniture(root: Node) -> None:
    """Take out unread elements, comments and page furniture, but not what holds the article itself."""
    nodes = _in_order(root)
    _unwrap_forms(nodes)
    _keep(nodes, lambda p: p.tag not in UNREAD)
    nodes = _measure(root)
    _keep(nodes, lambda p: COMMENTS.isdisjoint(p.names) or p.tag == "body" or p.chars == root.chars)
    nodes = _measure(root)
    marked = any(n.tag in ARTICLES and n.chars for n in nodes)
    inside, depth = set(), {}
    for node in nodes:
        # Without an article element, all that lies deeper than the body's own parts may be the article.
        if node.up and (id(node.up) in inside or (node.up.tag in ARTICLES if marked else
                                                  node.up.up and node.up.tag != "body")):
            inside.add(id(node))
            if node.headed:
                node.names -= HEADERS
            if node.chars > node.linked:
                node.names -= LINK_LISTS
        if node.tag == "body":
            node.names = frozenset()
        depth[id(node)] = depth.get(id(node.up), 0) + bool(node.names)
    # The article stands where the fewest names enclose an article element or, without one, any text.
    holders = [n for n in nodes if (n.tag in ARTICLES and n.chars if marked else
                                    any(isinstance(p, str) and p.strip() for p in n.parts) and n.chars)]
    least = min((depth[id(n)] for n in holders), default=0)
    freed = set()
    for node in holders if least else ():
        while depth[id(node)] and depth[id(node)] <= least and id(node) not in freed:
            freed.add(id(node))
            node = node.up
    _keep(nodes, lambda p: not p.names or id(p) in freed)


def densest(root: Node) -> Node:
    """The node whose children have the largest sum of densities; the first one of equals."""
    return max(_measure(root), key=lambda n: n.total if n.total else n.density)


def main_parts(root: Node) -> list[str | Node]:
    """The texts and nodes that hold the page's main text, in page order."""
    _keep(_in_order(root), lambda p: p.tag != "head")
    for node in _measure(root):
        node.thin = node.density
    _strip_furniture(root)
    best = densest(root)
    path = [best]
    while path[-1].up:
        path.append(path[-1].up)
    least = min(n.thin for n in path)
    # All parts up to the article's border, or beside the densest node if nothing marks the article.
    border = max((k for k, n in enumerate(path) if n.tag in ARTICLES), default=0 if best.up is None or best.up.tag == "body" else 1)
    found: list[str | Node] = [best]
    for level, (inner, outer) in enumerate(zip(path, path[1:]), 1):
        at = next(k for k, p in enumerate(outer.parts) if p is inner)
        wanted = [isinstance(p, str) or level <= border and p.chars >= p.linked
                  or p.chars > 0 and (p.density >= least or p.tag == "p" or p.tag in HEADINGS) for p in outer.parts]
        found = ([p for p, w in zip(outer.parts[:at], wanted) if w] + found
                 + [p for p, w in zip(outer.parts[at + 1:], wanted[at + 1:]) if w])
    return found


def page_text(html: str | None) -> str:
    """The main text of one page; its blocks are lines."""
    if not html:
        return ""
    blocks, line = [], []

    def flush() -> None:
        if text := " ".join("".join(line).split()):
            blocks.append(text)
        line.clear()

    stack: list[str | Node | None] = main_parts(PageTree(html).root)[::-1]
    while stack:
        part = stack.pop()
        if part is None:
            flush()
        elif isinstance(part, str):
            line.append(part)
        elif part.tag in BLOCKS:
            flush()
            stack += [None, *reversed(part.parts)]
        else:
            stack += reversed(part.parts)
    flush()
    return "\n".join(blocks)


def extract_text(df: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """Add `out`, the main text of the page in `html`; empty for null, empty or textless pages.

    Rows stay in their partitions. A column already called `out` is replaced.
    """
    df = df.drop(out) if out != html else df

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [page_text(h) for h in batch.column(batch.schema.get_field_index(html)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, out])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(out, T.StringType())]))
