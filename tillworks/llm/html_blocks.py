"""Parse possibly malformed HTML into leaf text blocks, each with its path of ancestor elements."""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Elements that end a text block. All others are treated as inline.
_BLOCK_ELEMENTS = frozenset(
    """address article aside blockquote body br button caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre
    search section select summary table tbody td tfoot th thead tr ul""".split()
)

# Void elements, and document-level elements that wrap everything and so carry no information about a block.
_PATHLESS_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)

# Elements with optional end tags, mapped to (elements a new start tag closes, containers that limit the scope).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "a": ({"a"}, set()),
}

# Matches the nesting limit of browsers. Text in deeper elements is kept, under the truncated path.
_MAX_DEPTH = 512

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
        |(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)
        |(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)
        |[!?/][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Python refuses to parse integers with thousands of digits, and no code point needs more than seven.
_OVERLONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")
_NAMING_ATTRIBUTES = frozenset({"class", "id", "role", "itemprop"})

# Class names such as "has-sidebar" describe an element's neighbours, not the element.
_MODIFIER = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Block(NamedTuple):
    """A text block with collapsed whitespace. `path` holds its ancestor tags and their dot-prefixed class tokens."""

    text: str
    path: frozenset[str]
    linked_share: float
    closed_before: int
    opened_before: int


@lru_cache(maxsize=4096)
def _extract_element_features(name: str, attributes: str) -> frozenset[str]:
    words = _NAME_WORD.findall(name) if "-" in name else []
    for attribute, value in _ATTRIBUTE.findall(attributes):
        attribute = attribute.lower()
        if attribute in _NAMING_ATTRIBUTES:
            words += _NAME_WORD.findall(_MODIFIER.sub("", value))
        elif attribute == "hidden" or (
            attribute == "style" and _HIDDEN_STYLE.search(value)
        ):
            words.append("hidden")
    return frozenset([name, *(f".{word.lower()}" for word in words)])


class _PageParser:
    """Tracks the stack of open elements and the current block during a single pass over a page."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._names, self._paths = [""], [frozenset()]
        self._texts: list[str] = []
        self._linked_chars = 0
        self._outermost: tuple[int, frozenset[str]] | None = None
        self._last_depth = self._shallowest_since = 1

    def add_text(self, raw_text: str) -> None:
        text = (
            unescape(_OVERLONG_REFERENCE.sub(r"&#\1", raw_text))
            if "&" in raw_text
            else raw_text
        )
        self._texts.append(text)
        if text.strip():
            self._linked_chars += len(text) if "a" in self._paths[-1] else 0
            if self._outermost is None or len(self._paths) < self._outermost[0]:
                self._outermost = len(self._paths), self._paths[-1]

    def end_block(self) -> None:
        if self._outermost:
            text, (depth, path) = (
                " ".join("".join(self._texts).split()),
                self._outermost,
            )
            common_depth = min(self._shallowest_since, depth)
            link_density = min(self._linked_chars / len(text), 1)
            self.blocks.append(
                Block(
                    text,
                    path,
                    link_density,
                    self._last_depth - common_depth,
                    depth - common_depth,
                )
            )
            self._last_depth, self._shallowest_since = depth, min(
                depth, len(self._names)
            )
            self._outermost, self._linked_chars = None, 0
        self._texts.clear()

    def _close_nearest(
        self, names: set[str], scope_tags: set[str] = frozenset()
    ) -> None:
        if not self._paths[-1].isdisjoint(names):
            for depth in reversed(range(len(self._names))):
                if self._names[depth] in names:
                    del self._names[depth:], self._paths[depth:]
                    self._shallowest_since = min(self._shallowest_since, depth)
                    return
                if self._names[depth] in scope_tags:
                    return

    def close(self, name: str) -> None:
        # An unmatched inline end tag must not close its enclosing block.
        self._close_nearest(
            {name}, frozenset() if name in _BLOCK_ELEMENTS else _BLOCK_ELEMENTS
        )

    def open(self, name: str, attributes: str) -> None:
        if name in _BLOCK_ELEMENTS and name not in ("br", "button"):
            self._close_nearest({"p"})
        if name in _IMPLIED_END_TAGS:
            self._close_nearest(*_IMPLIED_END_TAGS[name])
        is_self_closing = attributes == "/" or attributes.endswith((" /", '"/', "'/"))
        if (
            name not in _PATHLESS_ELEMENTS
            and not is_self_closing
            and len(self._names) < _MAX_DEPTH
        ):
            self._names.append(name)
            self._paths.append(
                self._paths[-1] | _extract_element_features(name, attributes)
            )


def parse_blocks(html: str) -> list[Block]:
    """Return a page's non-empty blocks in order, stripping scripts, styles and comments and decoding entities."""
    parser, position = _PageParser(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        if name := (markup["name"] or "").lower():
            if name in _BLOCK_ELEMENTS:
                parser.end_block()
            if markup["end"]:
                parser.close(name)
            else:
                parser.open(name, markup["attributes"])
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks
