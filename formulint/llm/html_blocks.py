"""Parse an HTML page into leaf text blocks, each with its tag path."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from html import unescape
from typing import NamedTuple

from formulint.sources.html_links import shorten_char_refs

PATH_BITS = 64

# Bit flags for the page regions a tag path is in: boilerplate, main content and article.
FURNITURE, MAIN, ARTICLE = 1, 2, 4
# Boilerplate that some sites wrap around the whole page. A content region marked up inside such a
# wrapper is not treated as boilerplate.
_FRAME = 8

# Tags that hold text content; all other block tags are only containers.
TEXT_TAGS = (
    "p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote caption figcaption".split()
)
_CONTAINER_TAGS = """
    address article body center details div dl fieldset figure head header hgroup hr html main ol
    section summary table tbody tfoot thead tr ul
""".split()
_BOILERPLATE_BLOCKS = "aside dialog footer form menu nav".split()
_BOILERPLATE_TAGS = frozenset([*_BOILERPLATE_BLOCKS, "button", "label", "select"])
_BLOCK_TAGS = frozenset([*TEXT_TAGS, *_CONTAINER_TAGS, *_BOILERPLATE_BLOCKS])
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Maps a start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "body": ("head",),
}

# Keywords in class, id and role attributes that identify page regions.
_BOILERPLATE_WORDS = frozenset("""
    ad ads advert advertisement advertising alert aside banner breadcrumb breadcrumbs byline comment
    comments complementary consent contentinfo cookie cookies copyright crumbs dialog disclaimer
    discussion foot footer gdpr hidden login masthead menu modal nav navbar navigation newsletter
    notice overlay pagination paywall popup promo recommended related replies reply respond
    responses search share side sidebar signup social sponsor sponsored subscribe teaser toolbar
    topbar trending widget
    """.split())
_MAIN_WORDS = frozenset(["content", "main"])
_ARTICLE_WORDS = frozenset(["article", "entry", "post", "story"])

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(script|style|title|textarea|template|noscript|iframe|svg)(?=[\s>])(?![^>]*/>)
        .*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Modifiers such as "has-sidebar" do not identify the element's own role, so they yield no keywords.
_NAME_WORD = re.compile(
    r"\b(?:has|no|with|tag|category)[-_]\S*|comments-(?:open|closed)|([A-Z]?[a-z]+|[A-Z]+)"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Block(NamedTuple):
    """A text block with its tag, hashed path and role bitmasks, and container ID."""

    text: str
    tag: str
    path: int
    roles: int
    container: int
    link_chars: int


class _Element(NamedTuple):
    tag: str
    path: int
    roles: int
    container: int
    interrupted: list[tuple[str, bool]] | None = None


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return non-empty blocks in document order. Accepts any string, including malformed HTML."""
    html = shorten_char_refs(html)
    parser = _PageParser()
    offset = 0
    for match in _MARKUP.finditer(html):
        if match.start() > offset:
            parser.add_text(html[offset : match.start()])
        offset = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(html[offset:])
    return parser.finish()


class _PageParser:
    """Track open elements while parsing. Inline elements only matter if they are boilerplate."""

    def __init__(self) -> None:
        self._blocks: list[Block] = []
        self._stack = [_Element("", 0, 0, 0)]
        self._open: Counter[str] = Counter()
        self._pieces: list[tuple[str, bool]] = []
        self._in_link = False
        self._containers = 0

    def add_text(self, text: str) -> None:
        self._pieces.append((unescape(text), self._in_link))

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
            while self._stack[-1].tag in ("p", *_IMPLICITLY_CLOSED_TAGS.get(tag, ())):
                self._pop()
        elif tag == "a":
            self._in_link = True
        elif tag == "br":
            self.add_text(" ")
        if tag in _VOID_TAGS:
            return

        parent = self._stack[-1]
        keywords = _names(attributes) if attributes else set()
        roles = self._roles(tag, keywords)
        if not (is_block or roles & ~parent.roles & FURNITURE or self._open[tag]):
            return
        path = parent.path
        for name in (tag, *keywords):
            path |= 1 << zlib.crc32(name.encode()) % PATH_BITS
        self._containers += 1
        container = (
            parent.container if tag in TEXT_TAGS and tag != "td" else self._containers
        )
        self._stack.append(
            _Element(tag, path, roles, container, None if is_block else self._pieces)
        )
        self._open[tag] += 1
        self._pieces = []

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if self._open[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def finish(self) -> list[Block]:
        while self._stack:
            self._pop()
        return self._blocks

    def _roles(self, tag: str, keywords: set[str]) -> int:
        parent = self._stack[-1]
        if tag in ("html", "body"):
            return parent.roles
        if tag == "main":
            return parent.roles & ARTICLE | MAIN
        if tag == "h1" and parent.tag == "header" and parent.roles & MAIN:
            return self._stack[-2].roles
        if tag == "form" or "sidebar" in keywords and keywords & _MAIN_WORDS:
            return (
                parent.roles
                if parent.roles & FURNITURE
                else parent.roles | FURNITURE | _FRAME
            )
        is_header = tag == "header" or "header" in keywords and not parent.roles & MAIN
        if is_header or tag in _BOILERPLATE_TAGS or keywords & _BOILERPLATE_WORDS:
            return parent.roles & ~_FRAME | FURNITURE
        base_roles = (
            parent.roles & (MAIN | ARTICLE) if parent.roles & _FRAME else parent.roles
        )
        if tag == "article" or keywords & _ARTICLE_WORDS and tag not in TEXT_TAGS:
            return base_roles | MAIN | ARTICLE
        return base_roles | MAIN if keywords & _MAIN_WORDS else parent.roles

    def _pop(self) -> str:
        self._end_block()
        element = self._stack.pop()
        self._open[element.tag] -= 1
        self._pieces = element.interrupted or []
        return element.tag

    def _end_block(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(fragment for fragment, _ in self._pieces).split())
        if text:
            raw_link_chars = sum(
                len(fragment) for fragment, in_link in self._pieces if in_link
            )
            tag, path, roles, container, _ = self._stack[-1]
            link_chars = min(raw_link_chars, len(text))
            self._blocks.append(
                Block(text, tag, path, roles & ~_FRAME, container, link_chars)
            )
        self._pieces = []


def _names(attributes: str) -> set[str]:
    """Extract keywords from an element's attributes, adding ``hidden`` if it is not displayed."""
    keywords = set()
    for attribute, value in _ATTRIBUTE.findall(attributes):
        attribute = attribute.lower()
        if attribute in ("class", "id", "role", "itemprop"):
            keywords.update(word.lower() for word in _NAME_WORD.findall(value) if word)
        elif (
            attribute == "hidden"
            or attribute == "style"
            and _HIDDEN_STYLE.search(value)
        ):
            keywords.add("hidden")
    return keywords
