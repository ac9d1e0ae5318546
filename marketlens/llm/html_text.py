"""Main text of web pages by composite text density.

A node's density is its characters per tag, lowered where the characters are
links.  Text nodes of an article are dense and lie side by side, so the nodes
whose children's densities have the largest sums hold the article.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.tables import read_table

VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split())
DROPPED_TAGS = frozenset(
    "aside button canvas dialog embed footer form head iframe input menu nav noscript object option script select "
    "style svg template textarea title".split())
DROPPED_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
DROPPED_NAMES = frozenset(
    "ad ads adbox advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disqus footer login masthead menu modal nav navbar navigation newsletter notice notices popup "
    "promo promoted related respond share sharing sidebar signup site-header social sponsor sponsored subscribe "
    "toolbar widget widgets".split())
"""Words of a ``class`` or ``id`` that mark what surrounds an article."""

CLOSED_BY = {
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "option": frozenset(["option"]),
    "tr": frozenset(["tr", "td", "th"]), "td": frozenset(["td", "th"]), "th": frozenset(["td", "th"]),
}
"""Open elements that a start tag ends, besides the paragraph that any block ends."""

SCOPES = frozenset("article aside blockquote body div footer header html main nav ol section table ul".split())


class Node:
    """An element with its text pieces and child nodes in page order."""

    __slots__ = ("tag", "parent", "parts", "dropped", "chars", "tags", "link_chars", "link_tags", "density", "density_sum")

    def __init__(self, tag: str, parent: Node | None, dropped: bool = False):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.parts: list[str | Node] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.density_sum = 0.0


class TreeBuilder(HTMLParser):
    """A tree of elements from mark-up that may leave tags open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.current = Node("html", None)
        self.nodes = [self.root]

    def _close(self, tags: frozenset[str]) -> None:
        """End the nearest open element of ``tags``, if it is in the present scope."""
        node = self.current
        while node.parent is not None and node.tag not in tags:
            if node.tag in SCOPES:
                return
            node = node.parent
        if node.parent is not None:
            self.current = node.parent

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body") and len(self.nodes) > 1 and tag == "html":
            return
        if tag not in INLINE_TAGS:
            self._close(frozenset(["p"]))
        if tag in CLOSED_BY:
            self._close(CLOSED_BY[tag])
        if tag == "body":
            self.current = self.root
        node = Node(tag, self.current, self._is_dropped(tag, attrs))
        self.current.parts.append(node)
        self.nodes.append(node)
        if tag not in VOID_TAGS:
            self.current = node

    def _is_dropped(self, tag: str, attrs) -> bool:
        if tag in DROPPED_TAGS:
            return True
        if tag == "header":
            return not self._inside(("article", "main"))
        if tag in ("html", "body", "article", "main"):
            return False
        for name, value in attrs:
            if name in ("class", "id") and value:
                names = value.lower().split()
                if not DROPPED_NAMES.isdisjoint(names) or not DROPPED_NAMES.isdisjoint(re.split(r"[^a-z]+", value.lower())):
                    return True
            elif name == "role" and value and value.lower() in DROPPED_ROLES or name == "hidden":
                return True
        return False

    def _inside(self, tags) -> bool:
        node = self.current
        while node is not None:
            if node.tag in tags:
                return True
            node = node.parent
        return False

    def handle_endtag(self, tag):
        node = self.current
        while node.parent is not None and node.tag != tag:
            node = node.parent
        if node.parent is not None:
            self.current = node.parent

    def handle_data(self, data):
        self.current.parts.append(data)


def measure(nodes: list[Node]) -> None:
    """Set the densities of all nodes, given in page order."""
    for node in reversed(nodes):
        if node.dropped:
            continue
        for part in node.parts:
            if isinstance(part, str):
                node.chars += len(part.strip())
            elif not part.dropped:
                node.chars += part.chars
                node.tags += part.tags + 1
                node.link_chars += part.link_chars
                node.link_tags += part.link_tags
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
    body = nodes[0]
    share = body.link_chars / body.chars if body.chars else 0.0
    for node in reversed(nodes):
        if node.dropped or not node.chars:
            continue
        plain = node.chars / max(node.tags, 1)
        links, linked = max(node.link_chars, 1), max(node.link_tags, 1)
        base = math.log(node.chars / max(node.chars - node.link_chars, 1) * node.link_chars + share * node.chars + math.e)
        ratio = node.chars / links * max(node.tags, 1) / linked
        # Without links, the ratio is that of a single character of link: links only lower a density.
        node.density = plain * math.log(max(ratio, 1.0)) / math.log(max(base, math.e))
        if node.parent is not None:
            node.parent.density_sum += node.density


def main_nodes(nodes: list[Node]) -> list[Node]:
    """The subtrees that hold the article, in page order; none lies in another.

    The sparsest node from the one with the page's largest density sum up to the body
    sets a threshold.  From the body down, every node that reaches it gives the part of
    it with the largest sum, so an article spread over several blocks is found whole.
    An ``article`` or ``main`` around such a part is taken whole, and if the page's
    largest sum lies in one, nothing outside of them is."""
    value = lambda node: max(node.density_sum, node.density)
    largest = {node: node for node in nodes}
    for node in reversed(nodes):
        if node.parent is not None and not node.dropped and value(largest[node]) > value(largest[node.parent]):
            largest[node.parent] = largest[node]
    best = node = largest[nodes[0]]
    threshold = best.density
    while node is not None:
        threshold = min(threshold, node.density)
        node = node.parent

    is_marked = _marked(best) is not None
    dense, chosen = set(), set()
    for node in nodes:
        if not node.dropped and node.density >= threshold and (node.parent is None or node.parent in dense):
            dense.add(node)
            part = largest[node]
            marked = _marked(part)
            if marked is not None or not is_marked:
                chosen.add(marked or part)
    inside, tops = set(), []
    for node in nodes:
        if node.parent in inside:
            inside.add(node)
        elif node in chosen:
            inside.add(node)
            tops.append(node)
    return tops


def _marked(node: Node | None) -> Node | None:
    """The outermost ``article`` or ``main`` that a node is or lies in."""
    found = None
    while node is not None:
        if node.tag in ("article", "main"):
            found = node
        node = node.parent
    return found


def block_texts(top: Node) -> list[str]:
    """Texts of the blocks under a node in page order, white space made single spaces."""
    blocks: list[list[str]] = [[]]
    waiting: list = [iter(top.parts)]
    borders = [True]
    while waiting:
        part = next(waiting[-1], None)
        if part is None:
            waiting.pop()
            if borders.pop():
                blocks.append([])
        elif isinstance(part, str):
            blocks[-1].append(part)
        elif part.tag == "br":
            blocks[-1].append(" ")
        elif not part.dropped:
            is_block = part.tag not in INLINE_TAGS
            if is_block:
                blocks.append([])
            waiting.append(iter(part.parts))
            borders.append(is_block)
    texts = (" ".join("".join(pieces).split()) for pieces in blocks)
    return [text for text in texts if text]


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    if not html:
        return ""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    nodes = [node for node in builder.nodes if not _under_dropped(node)]
    measure(nodes)
    return "\n".join(text for node in main_nodes(nodes) for text in block_texts(node))


def _under_dropped(node: Node) -> bool:
    """Whether a node is dropped or lies in one that is; parents are settled first."""
    if node.parent is not None and node.parent.dropped:
        node.dropped = True
    return node.dropped


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The main text of every page: the id, the URL, ``text`` and ``n_chars`` (code points).

    Character references are decoded.  A null or empty page, and one with nothing
    but menus and the like, has an empty text.  Repeated rows each get a row."""

    def run(batches):
        for batch in batches:
            texts = [main_text(html) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(text) for text in texts], pa.int64())],
                ["id", "url", "text", "n_chars"])

    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).cast("string").alias("url"), F.col(html_column).alias("html"))
    found = rows.mapInArrow(run, "id long, url string, text string, n_chars long")
    return found.withColumnRenamed("id", id_column).withColumnRenamed("url", url_column)


def page_texts(spark, base_dir: str) -> DataFrame:
    """Main texts of the whole ``pages`` table."""
    return extract_text(read_table(spark, base_dir, "pages"))
