"""Tests for parsing landed CSV files, feed pages and web pages.

All documents, including the deliberately corrupted ones, are synthetic test data.
"""

from __future__ import annotations

import csv
import io
import json
import re
from collections import Counter
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

import pytest

from formulint.plans import extraction, ingredients
from formulint.sources import feed, html_links, landed_csv, schemas
from tests.helpers import (
    SqlDefinitionRunner,
    assert_rows_equal,
    make_df,
    read_input_records,
)
from tests.samples import make_timestamp

HEADER = "Label,Brand,Name,Price,Rank,Ingredients"


def parse_texts(spark, texts):
    rows = [
        {"file_id": file_id, "csv_text": text} for file_id, text in enumerate(texts)
    ]
    return landed_csv.parse_files(make_df(spark, schemas.CATALOG_B_FILES, rows))


def read_with_csv_module(text):
    lines = io.StringIO((text or "").removeprefix("\ufeff"), newline="")
    try:
        header, *rows = [fields for fields in csv.reader(lines, strict=True) if fields]
    except (csv.Error, ValueError):
        return None
    if not set(HEADER.split(",")) <= set(header) or any(
        len(row) > len(header) for row in rows
    ):
        return None
    listings = []
    for fields in rows:
        record = dict(zip(header, fields))
        label, brand, name, price, rank, ingredient_text = (
            record.get(column) for column in HEADER.split(",")
        )
        price = int(price) if re.fullmatch(r"\d+", price or "") else None
        rank = float(rank) if re.fullmatch(r"\d+(\.\d+)?", rank or "") else None
        listings.append(
            (
                label or None,
                brand or None,
                name or None,
                price,
                rank,
                ingredient_text or None,
            )
        )
    return listings


def test_landed_csv_parsing_matches_csv_module(spark, medium_data):
    files = read_input_records(medium_data, schemas.CATALOG_B_FILES)
    parsed = {file["file_id"]: read_with_csv_module(file["csv_text"]) for file in files}
    expected = [
        (file_id, record_no, *listing)
        for file_id, listings in parsed.items()
        for record_no, listing in enumerate(listings or [], start=1)
    ]
    assert_rows_equal(extraction.read_catalog_files(spark, medium_data), expected)
    unreadable_df = extraction.unreadable_catalog_files(spark, medium_data).select(
        "file_id"
    )
    assert_rows_equal(
        unreadable_df, [(file_id,) for file_id in parsed if parsed[file_id] is None]
    )


def test_csv_preserves_text_and_parses_numbers_strictly(spark):
    texts = [
        '\ufeff\r\n"Name",Extra,Label,Brand,Price,Rank,Ingredients\r\n\r\n'
        '"a, ""b""\r\nc",x, pad ,5" jar,012,4.50,""\r\nshort',
        f"{HEADER}\n,,,12.0,nan,\n,,, 3,1e3,\n,,,99999999999999999999,-.5,a\\\n",
    ]
    assert_rows_equal(
        landed_csv.extract_listings(parse_texts(spark, texts)),
        [
            (0, 1, " pad ", '5" jar', 'a, "b"\r\nc', 12, 4.5, None),
            (0, 2, None, None, "short", None, None, None),
            (1, 1, None, None, None, None, None, None),
            (1, 2, None, None, None, None, None, None),
            (1, 3, None, None, None, None, -0.5, "a\\"),
        ],
    )


def test_unreadable_file_reports_reason_and_yields_no_rows(spark):
    reasons = {
        None: "no_content",
        "\ufeff\n": "no_content",
        f'{HEADER}\na,b\nc,"cut ""off': "open_quote",
        f"{HEADER.lower()}\na,b": "missing_column",
        f"{HEADER}\na,b\n1,2,3,4,5,6,": "long_record",
    }
    parsed_df = parse_texts(spark, [*reasons, HEADER])
    assert landed_csv.extract_listings(parsed_df).isEmpty()
    assert_rows_equal(
        landed_csv.get_unreadable_files(parsed_df).drop("file_name"),
        enumerate(reasons.values()),
    )


def test_large_file_with_long_field_is_not_truncated(spark):
    long_field = 'a, "b"\n' * 100_000
    text = (
        f"{HEADER}\n"
        + "a,b,c,1,2,d\n" * 20_000
        + ',,,,,"'
        + long_field.replace('"', '""')
        + '"'
    )
    last_row = (
        landed_csv.extract_listings(parse_texts(spark, [text]))
        .filter("record_no = 20001")
        .first()
    )
    assert last_row.ingredients == long_field


VALID_BODY = '{"products": [{"code": "1"}, {}]}'


def feed_pages(spark, pages):
    columns = ("feed_id", "page_no", "fetch_status", "body")
    rows = [dict(zip(columns, page), fetched_at=make_timestamp(0)) for page in pages]
    return feed.parse_distinct_pages(make_df(spark, schemas.FEED_PAGES, rows))


def test_feed_body_must_be_valid_json_with_product_objects(spark):
    invalid_bodies = [
        None,
        "",
        "null",
        "{}",
        "<html>",
        f"[{VALID_BODY}]",
        VALID_BODY[:-1],
        VALID_BODY[:-9],
    ]
    invalid_bodies += [
        VALID_BODY + suffix
        for suffix in (" x", ",{}", "]}", VALID_BODY, ', {"seal": "0"}]}')
    ]
    invalid_bodies += [
        VALID_BODY.replace('"', "'"),
        '{"products": [{}], "a": NaN}',
        '{"products": [{}],}',
    ]
    invalid_products = (
        "[]",
        "null",
        "{}",
        '"x"',
        '""',
        "[{}, 1]",
        "[{}, null]",
        "[[]]",
        '[{}, ""]',
    )
    invalid_bodies += [f'{{"products": {value}}}' for value in invalid_products]
    valid_bodies = [
        f" \n{VALID_BODY}\n",
        '{"seal": {"a": 1}, "malformed": 1, "products": [{}, {}]}',
    ]
    pages_df = feed_pages(
        spark,
        [(n, 1, "ok", body) for n, body in enumerate(valid_bodies + invalid_bodies)],
    )
    assert_rows_equal(
        pages_df.dropna().select("feed_id", "product_count"), [(0, 2), (1, 2)]
    )


def test_feed_values_are_converted_to_strings(spark):
    product = {
        "code": 12,
        "product_name": '00é"\n',
        "brands": None,
        "countries": ["a", True],
    }
    body = json.dumps(
        {"products": [{**product, "Categories": "x", "extra": {"brands": "y"}}]}
    )
    pages_df = feed_pages(spark, [(1, 1, "ok", body)] * 2 + [(1, 2, "timeout", body)])
    expected = (1, 1, 1, '00é"\n', "", "", "", '["a",true]', "12", "product_feed")
    assert_rows_equal(feed.explode_products(pages_df), [expected])


def test_feed_numbers_preserve_original_formatting(spark):
    product = '"code": 3012345678901.0, "brands":1.10, "categories": [1e999, "2.50"]'
    product += ', "countries": -0'
    texts = [
        f'{{{product}, "product_name": "a \\"code\\": 1.10"}}',
        '{"code": 01}',
        "{1.5: 2}",
    ]
    pages_df = feed_pages(
        spark, [(n, 1, "ok", f'{{"products": [{t}]}}') for n, t in enumerate(texts)]
    )
    expected_values = (
        'a "code": 1.10',
        "1.10",
        "",
        '[1e999,"2.50"]',
        "-0",
        "3012345678901.0",
    )
    assert_rows_equal(
        feed.explode_products(pages_df), [(0, 1, 1, *expected_values, "product_feed")]
    )


def test_pagination_skips_failed_pages_and_stops_at_first_empty_page(spark):
    expected_by_page = {
        (1, 0, "network_error", None): ("outside_limit", 0),
        (1, 1, "ok", VALID_BODY): ("used", 2),
        (1, 2, "timeout", VALID_BODY): ("skipped", 0),
        (1, 4, "ok", VALID_BODY): ("used", 2),
        (1, 5, "ok", '{"products": []}'): ("stop", 0),
        (1, 6, "network_error", None): ("after_stop", 0),
        (1, 7, "ok", VALID_BODY): ("after_stop", 0),
        (1, 8, "ok", VALID_BODY): ("outside_limit", 0),
        (2, 1, "OK", VALID_BODY): ("stop", 0),
        (3, 7, "ok", VALID_BODY): ("used", 2),
    }
    result_df = feed.with_paging_outcome(
        feed_pages(spark, [*reversed(expected_by_page), *expected_by_page]),
        page_limit=7,
    )
    assert_rows_equal(
        result_df.select("feed_id", "page_no", "outcome", "product_count"),
        [(*page[:2], *outcome) for page, outcome in expected_by_page.items()],
    )


HEADING_HTML = (
    '<div class="mw-heading mw-heading2"><h2 id="Common_ingredients">Title</h2></div>'
)
WAX = '<p><a href="/wiki/Wax">wax</a></p>'


def scrape(spark, html):
    pages_df = make_df(spark, schemas.HTML_PAGES, [{"page_id": 1, "html": html}])
    links = html_links.ingredient_links(pages_df, base_url="").collect()
    return [(link.ingredient, link.link, link.description) for link in links]


def test_link_and_paragraph_text_concatenates_stripped_nodes(spark):
    html = (
        f"<div>{HEADING_HTML}<P>Uses <A HREF='/wiki/A&amp;B'> bee <b>w&#97;x&nbsp;</b></A> a < b <br>"
        '<!-- <a href="/wiki/No">hidden</a> --> c <script>"</p>"</script>'
        '<a href="/wiki/Again">BeeWax</a><a href="/wiki/Special:X">special</a>'
        '<a href="/other">other</a><a href="/wiki/Ab">ab</a><a>'
        f"{'x' * 300}</div>{WAX}"
    )
    description = ("Usesbeewaxa < bcBeeWaxspecialotherab" + "x" * 300)[:200]
    assert scrape(spark, html) == [("BEEWAX", "/wiki/A&B", description)]


def test_processing_instructions_and_declarations_end_text_nodes(spark):
    html = f'{HEADING_HTML}<p><a href="/wiki/Abc">a <?pi?> b <!DOCTYPE x> c</a>'
    assert scrape(spark, html) == [("ABC", "/wiki/Abc", "abc")]


@pytest.mark.parametrize(
    ("html", "is_found"),
    [
        (HEADING_HTML + WAX, True),
        (
            f'{HEADING_HTML}<div class="mw-heading3"></div></span><ul><li>a<li>b</ul>{WAX}',
            True,
        ),
        (f'{HEADING_HTML}<p><a href="/wiki/Wax">wax', True),
        (f"{HEADING_HTML}{WAX}<![ x", True),
        (f"<![ x>{HEADING_HTML}<![bad]>{WAX}", True),
        pytest.param(
            f"&#{'9' * 5000};{HEADING_HTML}{WAX}", True, id="endless character code"
        ),
        (WAX + HEADING_HTML, False),
        (f"{HEADING_HTML}<div>{WAX}</div>", False),
        (f"{HEADING_HTML}{HEADING_HTML}{WAX}", False),
        (f'<div><h2 id="Common_ingredients"></h2>{WAX}</div>', False),
        (f'<h2 id="Common_ingredients"></h2>{WAX}', False),
        (HEADING_HTML.lower() + WAX, False),
        ("<![broken <<< &#99999999999; \x00", False),
        (None, False),
    ],
)
def test_scrapes_only_top_level_paragraphs_in_target_section(spark, html, is_found):
    assert scrape(spark, html) == [("WAX", "/wiki/Wax", "wax")] * is_found


class TreeBuilder(HTMLParser):
    """Reference parser that builds the full element tree, which the scraper avoids."""

    def __init__(self, html):
        super().__init__()
        self.path = [Element("document")]
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        element = SubElement(self.path[-1], tag, dict(attrs))
        if tag not in ("br", "img", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        self.path = self.path[: max(depths, default=None)]

    def handle_data(self, data):
        if self.path[-1].tag != "script":
            SubElement(self.path[-1], "text").text = data.strip()


def extract_links_from_tree(html):
    root = TreeBuilder(html or "").path[0]
    wrapper = root.find(".//h2[@id='Common_ingredients']/..")
    siblings = next(
        (list(parent) for parent in root.iter() if wrapper in parent), [wrapper]
    )
    for sibling in siblings[siblings.index(wrapper) + 1 :]:
        if "mw-heading2" in sibling.get("class", ""):
            return
        for link in sibling.iter("a") if sibling.tag == "p" else []:
            yield link.get("href", ""), "".join(link.itertext()), "".join(
                sibling.itertext()
            )


def test_scraper_matches_element_tree_traversal(spark, medium_data):
    expected = {}
    for page in read_input_records(medium_data, schemas.HTML_PAGES):
        for href, text, paragraph in extract_links_from_tree(page["html"]):
            if re.match("/wiki/(?!Special:)", href) and len(text) > 2:
                details = (html_links.BASE_URL + href, paragraph[:200], "page_scraping")
                expected.setdefault((page["page_id"], text.upper()), details)
    links_df = extraction.scrape_ingredient_links(spark, medium_data)
    assert_rows_equal(links_df, [(*key, *details) for key, details in expected.items()])


def test_scraped_names_are_joined_to_watchlist_and_both_catalogs(spark, medium_data):
    sql = SqlDefinitionRunner(medium_data)
    cmr_flags = dict(sql["watchlist_keys"].select("ingredient, is_cmr").fetchall())

    def count_products(query_name, key):
        rows = sql[query_name].select(f"ingredient, {key}").distinct().fetchall()
        return Counter(row[0] for row in rows if None not in row)

    counts_a = count_products("prepare_catalog_a", "product_id")
    counts_b = count_products("prepare_catalog_b", "brand, product_name")
    links = extraction.scrape_ingredient_links(spark, medium_data).collect()
    expected = [
        (
            name,
            page_count,
            int(name in cmr_flags),
            cmr_flags.get(name, 0),
            counts_a[name],
            counts_b[name],
        )
        for name, page_count in Counter(link.ingredient for link in links).items()
    ]
    assert_rows_equal(
        ingredients.scraped_ingredient_coverage(spark, medium_data), expected
    )
