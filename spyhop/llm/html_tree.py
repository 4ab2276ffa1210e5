"""Lenient HTML parser that produces a flat list of element and text nodes in document order."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

TEXT_TAG = "#text"

# HTML elements grouped by their role in text layout.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre li dt dd caption figcaption summary legend".split()
)
CONTAINER_TAGS = frozenset(
    "address article aside blockquote body center details dialog div dl fieldset figure footer "
    "form header hgroup main menu nav ol section table tbody td tfoot th thead tr ul".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
FORMATTING_TAGS = frozenset(
    "b big code em font i s small span strike strong tt u".split()
)

# Open elements that each start tag implicitly closes. Any block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "p": HEADING_TAGS,
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})
# Numeric character references far outside the Unicode range, which can exceed int()'s digit limit.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{1000,}")


@dataclass
class Node:
    """An element or text node, whose subtree spans the indices ``[index, end)``.

    Text nodes with the same ``block`` number have no block boundary or line break between them.
    """

    tag: str
    index: int
    parent: int
    end: int
    attributes: dict[str, str | None] = field(default_factory=dict)
    text: str = ""
    block: int = 0


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("body", 0, 0, 1)]
        self._open, self._open_blocks = self.nodes[:], self.nodes[:]
        self._open_tags, self._block = Counter(), 0

    def _add(self, tag: str, **node_fields) -> Node:
        index = len(self.nodes)
        self.nodes.append(
            Node(tag, index, self._open[-1].index, index + 1, **node_fields)
        )
        return self.nodes[-1]

    def _close_through(self, tag: str) -> None:
        while True:
            node = self._open.pop()
            node.end = len(self.nodes)
            self._open_tags[node.tag] -= 1
            if node.tag in BLOCK_TAGS:
                self._open_blocks.pop()
                self._block += 1
            if node.tag == tag:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag in BLOCK_TAGS:
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_through(open_tag)
        elif tag == "a":
            self.handle_endtag(tag)
        self._block += tag in BLOCK_TAGS or tag in ("br", "hr")
        node = self._add(tag, attributes=dict(attrs))
        if tag not in VOID_TAGS:
            self._open.append(node)
            self._open_tags[tag] += 1
        if tag in BLOCK_TAGS:
            self._open_blocks.append(node)

    def handle_endtag(self, tag: str) -> None:
        # A formatting tag opened outside a block and closed inside it must not close the block.
        if self._open_tags[tag] and not (
            tag in FORMATTING_TAGS and self._open[-1].tag in BLOCK_TAGS
        ):
            self._close_through(tag)

    def handle_data(self, data: str) -> None:
        self._add(TEXT_TAG, text=data, block=self._block)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Discard a truncated trailing tag or comment, which would otherwise be emitted as text.
        if re.match("<[a-zA-Z/!?]", self.rawdata):
            self.reset()
        super().close()
        self._close_through("body")


def parse_html(html: str) -> list[Node]:
    """Parse a page into a list of nodes. The first is the root, which represents the body."""
    builder = _TreeBuilder()
    builder.feed(_OVERSIZED_CHARREF_PATTERN.sub("&#0", html.removeprefix("\ufeff")))
    builder.close()
    return builder.nodes
