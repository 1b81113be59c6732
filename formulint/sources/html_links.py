"""Extract ingredient links from landed encyclopedia pages.

Spark has no HTML parser, so this is the only text-processing step that runs in Python. Pages are
processed independently in Arrow batches, with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import suppress
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from formulint.runtime import register_module_by_value

# The encyclopedia's markup conventions for sections and links.
SECTION_ID = "Common_ingredients"
SECTION_HEADING_CLASS = "mw-heading2"
ARTICLE_PREFIX = "/wiki/"
SPECIAL_PAGE_PREFIX = "/wiki/Special:"
BASE_URL = "https://encyclopedia.example"

MIN_NAME_LENGTH = 3
DESCRIPTION_LENGTH = 200
SOURCE_NAME = "page_scraping"

# HTML void elements, and elements whose content is code rather than text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CODE_TAGS = frozenset(["script", "style"])

_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{20})0*([0-9]{1,8})[0-9]*")


def ingredient_links(
    pages_df: DataFrame, section_id: str = SECTION_ID, base_url: str = BASE_URL
) -> DataFrame:
    """Return one row per page and ingredient linked from the given section's paragraphs.

    For duplicate names, the first link provides the URL and its paragraph the description.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                {"page_id": page_id.as_py(), **link}
                for page_id, html in zip(batch["page_id"], batch["html"])
                for link in _extract_page_links(html.as_py(), section_id)
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    html_df = pages_df.filter(col("html").isNotNull()).select("page_id", "html")
    links_df = html_df.mapInArrow(
        parse_batches,
        "page_id bigint, ingredient string, href string, description string",
    )
    return links_df.select(
        "page_id",
        "ingredient",
        concat(lit(base_url), "href").alias("link"),
        "description",
        lit(SOURCE_NAME).alias("source"),
    )


def shorten_char_refs(html: str) -> str:
    """Replace numeric character references too long for Python to parse with short equivalents."""
    return _LONG_CHAR_REF_PATTERN.sub(r"&#\1", html)


def _extract_page_links(html: str, section_id: str) -> list[dict[str, str]]:
    parser = _SectionLinkParser(section_id)
    with suppress(_StopParsing):
        parser.feed(shorten_char_refs(html))
        parser.close()

    links_by_name: dict[str, dict[str, str]] = {}
    for href, link_texts, paragraph_texts in parser.links:
        text = "".join(link_texts)
        is_article = href.startswith(ARTICLE_PREFIX) and not href.startswith(
            SPECIAL_PAGE_PREFIX
        )
        if (
            is_article
            and len(text) >= MIN_NAME_LENGTH
            and (name := text.upper()) not in links_by_name
        ):
            # Text nodes are non-empty, so the first N nodes always cover the first N characters.
            description = "".join(paragraph_texts[:DESCRIPTION_LENGTH])[
                :DESCRIPTION_LENGTH
            ]
            links_by_name[name] = {
                "ingredient": name,
                "href": href,
                "description": description,
            }
    return list(links_by_name.values())


class _StopParsing(Exception):
    """Raised to stop parsing at the end of the target section."""


class _SectionLinkParser(HTMLParser):
    """Collect links from the sibling paragraphs that follow a heading's wrapper element.

    ``links`` holds (href, link text nodes, paragraph text nodes) tuples. Text nodes are stripped
    and non-empty. The parser tracks only the stack of open elements, each with an optional text
    buffer.
    """

    def __init__(self, section_id: str) -> None:
        super().__init__()
        self.links: list[tuple[str, list[str], list[str]]] = []
        self._section_id = section_id
        self._open_tags: list[str] = []
        self._gathering: dict[int, list[str]] = {}
        self._sibling_depth: int | None = None
        self._text_node = ""

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_text_node()
        attributes = dict(attrs)
        depth = len(self._open_tags)
        if self._sibling_depth is None:
            if tag == "h2" and attributes.get("id") == self._section_id:
                self._sibling_depth = depth - 1
        elif depth == self._sibling_depth:
            if (
                tag == "div"
                and SECTION_HEADING_CLASS in (attributes.get("class") or "").split()
            ):
                raise _StopParsing
            if tag == "p":
                self._gathering[depth] = []
        elif tag == "a" and self._gathering:
            self._gathering[depth] = []
            paragraph_texts = self._gathering[self._sibling_depth]
            self.links.append(
                (attributes.get("href") or "", self._gathering[depth], paragraph_texts)
            )
        if tag not in _VOID_TAGS:
            self._open_tags.append(tag)

    def handle_endtag(self, tag: str) -> None:
        """Close the innermost matching element and any unclosed descendants."""
        self._end_text_node()
        if tag not in reversed(self._open_tags):
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open_tags.pop()
            self._gathering.pop(len(self._open_tags), None)
        if (
            self._sibling_depth is not None
            and len(self._open_tags) < self._sibling_depth
        ):
            raise _StopParsing

    def handle_data(self, data: str) -> None:
        if self._gathering and self._open_tags[-1] not in _CODE_TAGS:
            self._text_node += data

    def handle_comment(self, data: str) -> None:
        self._end_text_node()

    handle_pi = handle_decl = handle_comment

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat ``<![`` as a comment that ends at the next ``>``, as browsers do."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_text_node()

    def _end_text_node(self) -> None:
        if text := self._text_node.strip():
            for buffer in self._gathering.values():
                buffer.append(text)
        self._text_node = ""


register_module_by_value(__name__)
