"""Parse an HTML page into the nodes and text blocks used to build a site style tree.

A node represents all elements with the same path of tags, classes and ids from the site root, so the same
template location has the same node ID on every page. Outside a declared article, sibling containers of the same kind
are also distinguished by position. Plain paragraphs, list items and headings belong to their container's node.
The parser tolerates malformed HTML as browsers do, and runs in linear time on any input.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Page zones inferred from markup, ordered from boilerplate to article content.
FURNITURE, FORM, UNMARKED, MAIN, ARTICLE = range(-2, 3)

# HTML elements grouped by layout role. All others are inline.
_UNRENDERED_TAGS = frozenset(
    "script style title textarea noscript template iframe noframes".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "p pre blockquote li dt dd tr td th thead tbody tfoot caption figcaption summary address legend".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | set(
    "article aside center details dialog div dl fieldset figure footer form header hgroup main menu nav ol section "
    "table ul".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}
_LAYOUT_TAGS = frozenset("div section center table tr td ul".split())
# Same-kind siblings beyond this position are indexed from the end, so a template's trailing containers stay aligned.
_POSITIONS = 6

# Tags, ARIA roles and class name tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer dialog menu button select label svg".split()
)
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search dialog alertdialog alert menu".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies share sidebar signup social sponsor sponsored subscribe topbar".split()
)
# Class names with these prefixes describe a state or a topic, as in "has-sidebar" or "tag-cookies".
_MODIFIERS = frozenset("has with without no is layout tag category".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_LETTER = re.compile(r"[^\W\d]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_CLOSING_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in _UNRENDERED_TAGS
}


def hash_text(text: str, seed: int = 0) -> int:
    """Return a 63-bit hash. Digits are ignored if the text has letters, since templates vary them between pages."""
    return (
        xxh3_64_intdigest(
            text.encode().translate(
                None, b"0123456789" if _LETTER.search(text) else b""
            ),
            seed,
        )
        >> 1
    )


@dataclass
class Node:
    """A site tree node as it appears on one page. ``style`` is a hash of the kinds of its children, in order.

    Nodes in the same ``family`` differ only in sibling positions.
    """

    number: int
    parent: int | None
    family: int
    zone: int
    has_title: bool = False
    children: dict[str, int] = field(default_factory=dict)

    @property
    def style(self) -> int:
        return hash_text(" ".join(self.children))


class Block(NamedTuple):
    node: int
    text: str
    link_chars: int


class _Element(NamedTuple):
    tag: str
    node: Node
    silent: bool


def _classify_zone(
    tag: str, attributes: dict[str, str], css_names: list[str], parent_zone: int
) -> int:
    """Classify an element's zone from its own markup and its parent's zone."""
    role = attributes.get("role")
    if tag == "main" or role == "main":
        return max(parent_zone, MAIN)
    words = set()
    for name in css_names:
        parts = [
            part.lower().rstrip(string.digits) for part in _NAME_WORD.findall(name)
        ]
        words.update(parts if parts and parts[0] not in _MODIFIERS else ())
    is_site_header = (
        (tag == "header" or "header" in words)
        and parent_zone != ARTICLE
        and not words & _ARTICLE_WORDS
    )
    if (
        parent_zone == FURNITURE
        or is_site_header
        or tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
    ):
        return FURNITURE
    # Per the HTML standard, a nested article is a user comment.
    if words & _BOILERPLATE_WORDS or (tag == "article" and parent_zone == ARTICLE):
        return FURNITURE
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        return ARTICLE
    return FORM if tag == "form" else parent_zone


class Outline:
    """A parsed page: its ``nodes`` keyed by ID, parents first, and its text ``blocks`` in document order."""

    def __init__(self, html: str, site: int):
        self._read_page(html, site, {})
        # A container's offset from the last sibling is only known after a first pass.
        if sibling_groups := [ids for ids in self._late_boxes.values() if len(ids) > 1]:
            self._read_page(
                html,
                site,
                {
                    box_id: pos
                    for ids in sibling_groups
                    for pos, box_id in enumerate(ids[::-1], _POSITIONS)
                },
            )

    def _read_page(
        self, html: str, site: int, position_overrides: dict[int, int]
    ) -> None:
        self._positions, self._boxes = position_overrides, 0
        self._late_boxes: dict[tuple[int, str], list[int]] = {}
        root = Node(site, None, site, UNMARKED)
        self.nodes = {site: root}
        self.blocks: list[Block] = []
        self._stack = [_Element("", root, False)]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._read(html.removeprefix("\ufeff"))

    @property
    def layout(self) -> int:
        """A layout fingerprint, shared by pages with the same nodes."""
        signature = sorted(
            (node.number, node.has_title) for node in self.nodes.values()
        )
        return xxh3_64_intdigest(repr(signature).encode()) >> 1

    def _read(self, html: str) -> None:
        position = 0
        while markup := _MARKUP.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            closing_slash, tag, attributes = markup.groups("")
            tag = tag.lower()
            if closing_slash:
                self._end(tag)
            elif tag in _UNRENDERED_TAGS and not attributes.endswith("/"):
                closing_tag = _CLOSING_TAG_PATTERNS[tag].search(html, position)
                position = closing_tag.start() if closing_tag else len(html)
            elif tag in ("br", "hr"):
                self._end_block()
            elif tag in _BLOCK_TAGS or not (
                tag in _VOID_TAGS
                or tag in ("", "html", "body")
                or attributes.endswith('"/')
            ):
                self._start(tag, attributes)
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._stack[-1].silent:
            self._pieces.append(unescape(text))
            self._link_chars += len(self._pieces[-1].strip()) if self._in_link else 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            node = self._stack[-1].node
            if node.zone in (UNMARKED, MAIN) and 2 * self._link_chars > len(text):
                node = self._child(node, "#links", node.zone)
            self.blocks.append(
                Block(node.number, text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0

    def _child(self, parent: Node, kind: str, zone: int, position: int = 0) -> Node:
        family = hash_text(kind, parent.family + zone - FURNITURE)
        node_id = hash_text(kind, (parent.number ^ family) + position)
        return self.nodes.setdefault(
            node_id, Node(node_id, parent.number, family, zone)
        )

    def _position(self, parent: Node, kind: str, sibling_index: int) -> int:
        self._boxes += 1
        if sibling_index >= _POSITIONS:
            self._late_boxes.setdefault((parent.number, kind), []).append(self._boxes)
        return self._positions.get(self._boxes, sibling_index)

    def _start(self, tag: str, raw_attributes: str) -> None:
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        css_names = sorted(
            f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
        )
        hidden = "hidden" in attributes or bool(
            _HIDING_STYLE.search(attributes.get("style", ""))
        )
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._stack[-1].tag == "p" or self._stack[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
        parent = self._stack[-1]
        # A heading's id is derived from its text, and syntax-highlighted code has classes such as "comment".
        layout_names = [] if tag in _HEADING_TAGS or self._open["pre"] else css_names
        node = parent.node
        zone = _classify_zone(tag, attributes, layout_names, parent.node.zone)
        skip_text = parent.silent or hidden
        if tag not in _BLOCK_TAGS:
            self._in_link |= tag == "a" and "href" in attributes
            skip_text |= zone == FURNITURE != node.zone
            if not skip_text:
                return
        elif not skip_text:
            kind = f"{tag} {' '.join(layout_names)}"
            node.children[kind] = sibling_index = node.children.get(kind, -1) + 1
            is_container = tag in _LAYOUT_TAGS and zone in (UNMARKED, MAIN)
            if (
                is_container
                or layout_names
                or zone != node.zone
                or tag not in _PARAGRAPH_TAGS
            ):
                node = self._child(
                    node,
                    kind,
                    zone,
                    self._position(node, kind, sibling_index) if is_container else 0,
                )
            node.has_title |= tag == "h1"
        self._stack.append(_Element(tag, node, skip_text))
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._in_link &= tag != "a" and tag not in _BLOCK_TAGS
        while self._open[tag] and self._pop() != tag:
            pass

    def _pop(self) -> str:
        if self._stack[-1].tag in _BLOCK_TAGS:
            self._end_block()
        tag = self._stack.pop().tag
        self._open[tag] -= 1
        return tag
