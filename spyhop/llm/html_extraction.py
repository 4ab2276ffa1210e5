"""Main content extraction from HTML using composite text density (Sun, Song and Liao, 2011).

Each node is scored by its characters per tag, with a penalty for links. The main container is the
one whose children have the highest total density. The minimum density on the path from the body to
that container is the threshold other nodes must reach to count as content. Semantic markup is used
when available: elements marked as boilerplate (such as menus, ads and comments) are removed first,
and an ``article`` or ``main`` element enclosing the main container bounds the content.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from spyhop.llm.batches import text_udf
from spyhop.llm.corpus import read_table
from spyhop.llm.html_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    TEXT_TAG,
    Node,
    parse_html,
)

# Elements that do not render body text.
IGNORED_TAGS = frozenset(
    "script style title template noscript iframe object svg canvas audio video button select "
    "textarea".split()
)
# Tags, ARIA roles and class/id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
BOILERPLATE_ROLES = frozenset(
    "navigation menu menubar banner contentinfo complementary search form dialog alert "
    "alertdialog".split()
)
BOILERPLATE_NAMES = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead footer copyright "
    "sidebar widget related share social notice cookie cookies consent popup modal newsletter "
    "subscribe ad ads advert adverts advertisement banner promo sponsor sponsored comment comments "
    "replies".split()
)
MENU_LINK_DENSITY = 0.8

_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MODIFIER_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")


def _collapse_whitespace(text: str) -> str:
    return b" ".join(text.encode().split()).decode()


def _is_ignored(node: Node) -> bool:
    style = node.attributes.get("style")
    is_hidden = "hidden" in node.attributes or bool(
        style and _HIDDEN_STYLE_PATTERN.search(style)
    )
    return is_hidden or node.tag in IGNORED_TAGS


def _get_boilerplate_markers(node: Node) -> set[str]:
    """Return the boilerplate markers in a node's tag, classes, id and role.

    Heading ids are skipped because they only repeat the heading text.
    """
    markers = {node.tag} & BOILERPLATE_TAGS
    if node.attributes:
        names = (node.attributes.get("class") or "").split()
        if node.tag in BLOCK_TAGS and node.tag not in HEADING_TAGS:
            names.append(node.attributes.get("id") or "")
        joined_names = " ".join(
            name for name in names if not name.startswith(_MODIFIER_PREFIXES)
        )
        markers |= {
            word.lower() for word in _WORD_PATTERN.findall(joined_names)
        } & BOILERPLATE_NAMES
        markers |= {node.attributes.get("role")} & BOILERPLATE_ROLES
    return markers


class _Page:
    """A page's candidate content nodes, with counts and text densities keyed by node index."""

    def __init__(self, html: str):
        self.all = parse_html(html)
        self._count(list(self._walk(self.all[0], _is_ignored)))
        self._in_article = self._within("article", "main")
        self._in_code = self._within("pre", "code")
        self._count(list(self._walk(self.all[0], self._is_furniture)))
        self.density = {
            node.index: self._composite_density(node.index) for node in self.nodes
        }
        self.density_sum = dict.fromkeys(self.density, 0.0)
        for node in self.nodes[1:]:
            self.density_sum[node.parent] += self.density[node.index]

    def _walk(self, root: Node, should_skip: Callable[[Node], bool]) -> Iterator[Node]:
        """Traverse ``root`` in document order, pruning the subtrees of skipped descendants."""
        yield root
        index = root.index + 1
        while index < root.end:
            node = self.all[index]
            if should_skip(node):
                index = node.end
            else:
                yield node
                index += 1

    def _within(self, *tags: str) -> set[int]:
        """Return the indices of nodes that have one of ``tags`` or an ancestor that does."""
        indices = set()
        for node in self.nodes:
            if node.tag in tags or node.parent in indices:
                indices.add(node.index)
        return indices

    def _count(self, nodes: Sequence[Node]) -> None:
        """Sum characters, tags, link characters, links and landmarks over each subtree."""
        self.nodes = nodes
        self.chars, self.tags, self.link_chars, self.links, self.landmarks = (
            [0] * len(self.all) for _ in range(5)
        )
        for node in reversed(nodes[1:]):
            index, parent = node.index, node.parent
            self.chars[index] += len(node.text.strip())
            self.landmarks[index] += node.tag in ("h1", "main")
            if node.tag == "a" and "href" in node.attributes:
                self.link_chars[index] = self.chars[index]
                self.links[index] += 1
            self.tags[parent] += self.tags[index] + (node.tag != TEXT_TAG)
            for counts in (self.chars, self.link_chars, self.links, self.landmarks):
                counts[parent] += counts[index]

    def _is_furniture(self, node: Node) -> bool:
        """Return whether a node is boilerplate. Code, the headline and page wrappers are kept."""
        if node.tag == TEXT_TAG or _is_ignored(node):
            return node.tag != TEXT_TAG
        markers = _get_boilerplate_markers(node)
        index = node.index
        if not markers or index in self._in_code:
            return False
        is_article_header = markers == {"header"} and index in self._in_article
        if self.landmarks[index] and (
            is_article_header or node.tag in ("article", "main")
        ):
            return False
        non_link_chars, page_non_link_chars = (
            self.chars[i] - self.link_chars[i] for i in (index, 0)
        )
        can_be_wrapper = node.tag == "form" or node.tag not in BOILERPLATE_TAGS
        return not (
            can_be_wrapper
            and self.landmarks[index]
            and 2 * non_link_chars > page_non_link_chars
        )

    def _composite_density(self, index: int) -> float:
        """Compute characters per tag, penalised for links. Zero counts become 1, per the paper."""
        chars = self.chars[index]
        if not chars:
            return 0.0
        tags, link_chars, links = (
            c[index] or 1 for c in (self.tags, self.link_chars, self.links)
        )
        non_link_chars = max(chars - self.link_chars[index], 1)
        base = log(
            chars / non_link_chars * link_chars
            + self.link_chars[0] / self.chars[0] * chars
            + e
        )
        return max(chars / tags * log(chars / link_chars * tags / links, base), 0.0)

    def _subtree(self, root: Node) -> Iterator[Node]:
        return self._walk(root, lambda node: node.index not in self.density)

    def _heart(self, root: Node) -> Node:
        """Return the container under ``root`` with the highest density sum (the first if tied)."""
        containers = (
            node for node in self._subtree(root) if node.tag in CONTAINER_TAGS
        )
        return max(
            containers, key=lambda node: self.density_sum[node.index], default=root
        )

    def content(self) -> list[Node]:
        """Return the roots of the content subtrees in document order."""
        path = [main_container := self._heart(self.all[0])]
        while path[-1].index:
            path.append(self.all[path[-1].parent])
        outer_articles = [node for node in path if node.tag == "article"]
        inner_articles = [
            n
            for n in self._subtree(main_container)
            if n.tag == "article" and self.landmarks[n.index]
        ]
        if outer_articles or len(inner_articles) == 1:
            return outer_articles[-1:] or inner_articles

        threshold = min(self.density[node.index] for node in path)
        scope = next((node for node in path if node.tag == "main"), path[-1])
        ancestors = {node.index for node in path[1:]}
        content = [
            node
            for node in self._subtree(scope)
            if node.parent in ancestors
            and node.index not in ancestors
            and self.density[node.index] >= threshold
        ] or [main_container]
        # A headline is too short to reach the threshold, but belongs with the content after it.
        preceding = (
            node for node in self._subtree(scope) if node.end <= content[0].index
        )
        headlines = [node for node in preceding if node.tag == "h1"]
        has_headline = any(self.landmarks[node.index] for node in content)
        return content if has_headline else headlines[-1:] + content

    def _is_left_out(self, node: Node) -> bool:
        """Return whether a node is boilerplate or a link-heavy container within the content."""
        index = node.index
        is_menu = (
            self.links[index] > 1
            and self.link_chars[index] >= MENU_LINK_DENSITY * self.chars[index]
        )
        return index not in self.density or (node.tag in CONTAINER_TAGS and is_menu)

    def text(self) -> str:
        """Return the content as plain text, one block per line."""
        roots = [root for root in self.content() if not self._is_left_out(root)]
        text_nodes = (
            n
            for root in roots
            for n in self._walk(root, self._is_left_out)
            if n.tag == TEXT_TAG
        )
        blocks = (
            "".join(node.text for node in block)
            for _, block in groupby(text_nodes, lambda node: node.block)
        )
        return "\n".join(
            _collapse_whitespace(block) for block in blocks if block.strip()
        )


def main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    return _Page(html).text()


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, extracted from the full ``html``, and ``n_chars``, its length in code points.

    Character references are decoded, ASCII whitespace within a block is collapsed to one space, and
    blocks are joined with newlines. Pages that are null, empty or have no content yield an empty
    string. Malformed markup and arbitrarily deep nesting are supported. Rows are processed
    independently, so duplicates get the same result and empty input gives empty output. Existing
    ``text`` and ``n_chars`` columns are overwritten; other columns pass through.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(main_text, html_batch.to_pylist()), pa.string())

    extracted = pages.withColumn(
        "text", text_udf(pages.sparkSession, extract_batch, "string")("html")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def query_html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main content of each page as plain text."""
    extracted = extract_text(read_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")
