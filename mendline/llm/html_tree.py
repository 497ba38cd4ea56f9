"""Parse an HTML page into a tree of block elements and text blocks, and extract features for each node."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import Any

from mendline.llm.page_cues import (
    MAIN_CUES,
    Attributes,
    is_comments_heading,
    extract_element_cues,
    is_hidden,
    drop_heading_anchor_id,
)

TEXT_TAG = "#text"
# Inline elements, elements with no readable text, and void elements (no end tag).
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes. Every block element also closes an open paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"tr", "td", "th"}}
_HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
# Synthetic elements that wrap the content after a heading, up to the next heading of the same or higher rank.
_SECTION_TAG_BY_HEADING = {f"h{level}": f"#under-h{level}" for level in range(2, 7)}
_IMPLICITLY_CLOSED_BY |= {
    f"h{level}": {f"#under-h{sublevel}" for sublevel in range(level, 7)}
    for level in range(1, 7)
}
# Elements that contain prose. Custom elements inside them are treated as inline.
_PROSE_TAGS = _HEADING_TAGS | {"p"}
_TRUNCATED_MARKUP_PATTERN = re.compile("<[A-Za-z/!?]")
# Python refuses to parse integers with thousands of digits, and no number that long is a valid code point.
_OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")


@dataclass(slots=True)
class Node:
    """An element or a text block. Counts include all descendants, and ``context`` includes the cues of all ancestors.

    ``plain_chars`` excludes subtrees that have non-content cues and contain no title.
    """

    tag: str
    parent: int
    depth: int
    cues: frozenset[str] = frozenset()
    context: frozenset[str] = frozenset()
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    plain_chars: int = 0
    blocks: int = 0
    has_title: bool = False


def parse_page(html: str) -> list[Node]:
    """Return the root (body) and all descendants that contain text, in document order. Malformed markup is repaired."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    builder.close()
    nodes = builder.nodes
    for node in nodes[1:]:
        # An element containing the title and most of the text is a wrapper, regardless of its other cues.
        if node.has_title and 2 * node.chars > nodes[0].chars:
            node.cues &= MAIN_CUES if node.tag != "header" else {"header"}
        # Comments can be longer than the article, so wrappers are also detected by their share of ``plain_chars``.
        elif node.has_title and 2 * node.plain_chars > nodes[0].plain_chars:
            node.cues &= MAIN_CUES | {"header"} | extract_element_cues(node.tag, [])
        node.context = nodes[node.parent].context | node.cues
    return nodes


def extract_node_features(nodes: list[Node]) -> list[list[str]]:
    """Return the list of feature names for each node."""
    page_chars, features = max(nodes[0].chars, 1), []
    content_cues = {
        cue for node in nodes if node.context <= MAIN_CUES for cue in node.cues
    }
    main_cue = "article" if "article" in content_cues else "main"
    for node, position in zip(nodes, _positions_relative_to_main(nodes)):
        node_type = TEXT_TAG if node.tag == TEXT_TAG else "element"
        chars = max(node.chars, 1)
        region = (
            ("in" if main_cue in node.context else "out")
            if content_cues
            else "unmarked"
        )
        features.append(
            [
                f"tag {node.tag}",
                f"{region} {node_type} {position}",
                f"{region} {node_type} links {-(-4 * node.link_chars // chars)}",
                f"{region} {node_type} block length {min((chars // max(node.blocks, 1)).bit_length(), 9)}",
                f"{region} {node_type} share {min(5 * node.chars // page_chars, 4)}",
                f"{position} title {node.has_title}",
                *(f"named {cue}" for cue in sorted(node.cues)),
                *(
                    f"within {cue} {region if cue == 'header' else ''}"
                    for cue in sorted(node.context - MAIN_CUES)
                ),
                f"{region} {position} plain {node.context - MAIN_CUES <= {'header'}}",
            ]
        )
    return features


def _positions_relative_to_main(nodes: list[Node]) -> list[str]:
    """Return each node's position relative to the element whose own paragraphs contain the most non-link text."""
    non_link_chars = [0] * len(nodes)
    for node in nodes:
        if node.tag == TEXT_TAG and node.context <= MAIN_CUES:
            parent = nodes[node.parent]
            non_link_chars[parent.parent if parent.blocks == 1 else node.parent] += (
                node.chars - node.link_chars
            )
    main_index = max(
        range(len(nodes)),
        key=lambda index: non_link_chars[index] * (1 + 2 * nodes[index].has_title),
    )
    ancestors, index = set(), main_index
    while index:
        ancestors.add(index := nodes[index].parent)
    positions: list[str] = []
    for index, node in enumerate(nodes):
        if index == main_index:
            positions.append("inside")
        elif index in ancestors:
            positions.append("above")
        elif node.parent in ancestors:
            order = "before" if index < main_index else "after"
            is_sibling = node.parent == nodes[main_index].parent
            positions.append(
                f"{order} sibling {is_sibling} titled {nodes[main_index].has_title}"
            )
        else:
            positions.append(positions[node.parent])
    return positions


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("#root", parent=0, depth=0)]
        self._path = [0]
        self._attributes: list[Attributes] = [[]]
        self._open: Counter[str] = Counter()
        self._unread = ""
        self._open_in_unread: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: Attributes) -> None:
        is_inline = tag in _INLINE_TAGS or (
            "-" in tag and self.nodes[self._path[-1]].tag in _PROSE_TAGS
        )
        if (
            self._unread
            or tag in _SKIPPED_TAGS
            or (is_inline and _is_hidden_or_ad(tag, attrs))
        ):
            self._unread = self._unread or tag
            self._open_in_unread[tag] += 1
        elif tag == "br":
            self._parts.append(" ")
        elif tag in ("hr", "html", "head", "body"):
            self._end_block()
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif not is_inline and tag not in _VOID_TAGS:
            self._end_block()
            while (
                current_tag := self.nodes[self._path[-1]].tag
            ) == "p" or current_tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._end_element()
            self._start(
                tag,
                attrs,
                cues=extract_element_cues(tag, attrs),
                has_title=tag in ("h1", "main"),
            )

    def handle_endtag(self, tag: str) -> None:
        if self._open_in_unread[tag]:
            self._open_in_unread[tag] -= 1
            if not self._open_in_unread[self._unread]:
                self._resume_reading()
        elif tag == "a":
            self._in_link = False
        elif self._open[tag]:
            self._resume_reading()
            self._end_block()
            self._in_link = False
            while (closed_node := self._end_element()).tag != tag:
                pass
            if tag in _SECTION_TAG_BY_HEADING and closed_node.blocks == 1:
                self._heed_heading(closed_node, self.nodes[-1].text)

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._parts.append(data)
            self._link_chars += len(data) if self._in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do. The standard library parser may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        if _TRUNCATED_MARKUP_PATTERN.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()
        while len(self._path) > 1:
            self._end_element()

    def _resume_reading(self) -> None:
        self._unread = ""
        self._open_in_unread.clear()

    def _heed_heading(self, heading: Node, text: str) -> None:
        """Start a comments section at a comments heading, or ignore a section id that is just the heading's anchor."""
        section = self.nodes[heading.parent]
        if is_comments_heading(text):
            heading.cues |= {"comments"}
            self._start(
                _SECTION_TAG_BY_HEADING[heading.tag], [], cues=frozenset({"comments"})
            )
        elif section.tag == "section" and section.blocks == 1:
            section.cues = extract_element_cues(
                section.tag, drop_heading_anchor_id(self._attributes[-1], text)
            )

    def _start(self, tag: str, attributes: Attributes, **details: Any) -> None:
        self.nodes.append(Node(tag, self._path[-1], len(self._path), **details))
        self._open[tag] += 1
        self._path.append(len(self.nodes) - 1)
        self._attributes.append(attributes)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            counts = {
                "chars": len(text),
                "plain_chars": len(text),
                "link_chars": min(self._link_chars, len(text)),
            }
            self._start(TEXT_TAG, [], text=text, blocks=1, **counts)
            self._end_element()
        self._parts, self._link_chars = [], 0

    def _end_element(self) -> Node:
        node = self.nodes[self._path.pop()]
        attributes = self._attributes.pop()
        self._open[node.tag] -= 1
        if not node.chars:
            return self.nodes.pop()
        if node.cues and node.blocks == 1 and node.tag in _HEADING_TAGS:
            node.cues = extract_element_cues(
                node.tag, drop_heading_anchor_id(attributes, self.nodes[-1].text)
            )
        parent = self.nodes[node.parent]
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.plain_chars += (
            node.plain_chars if node.has_title or node.cues <= MAIN_CUES else 0
        )
        parent.blocks += node.blocks
        parent.has_title |= node.has_title
        return node


def _is_hidden_or_ad(tag: str, attributes: Attributes) -> bool:
    """Check whether an inline element is hidden or an ad. Such elements are skipped without splitting the text block."""
    return bool(attributes) and (
        is_hidden(attributes) or "advert" in extract_element_cues(tag, attributes)
    )
