"""Schemas for all input tables and for the outputs that downstream jobs read."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class InputTable:
    """An input table's name and schema.

    ``optional`` lists pass-through columns that may be missing from the input. ``headers``
    maps the headers in the supplier's files to internal column names.
    """

    name: str
    schema: StructType
    optional: tuple[str, ...] = ()
    headers: Mapping[str, str] = field(default_factory=dict)


_WATCHLIST_SCHEMA = build_schema(
    row_id=LONG, glossary_name=TEXT, chemical_name=TEXT, cmr=TEXT, permitted_uses=TEXT
)

# Column headers in the regulator's spreadsheet.
_WATCHLIST_HEADERS = {
    "Name of Common Ingredients Glossary": "glossary_name",
    "Chemical name / INN": "chemical_name",
    "CMR": "cmr",
    "Product Type, body parts": "permitted_uses",
}

_LISTING_A_FIELDS = {
    "product_id": TEXT,
    "product_name": TEXT,
    "brand_name": TEXT,
    "ingredients": TEXT,
    "price_usd": DOUBLE,
    "rating": DOUBLE,
    "reviews": DOUBLE,
    "loves_count": LONG,
    "primary_category": TEXT,
    "secondary_category": TEXT,
}

_LISTING_A_OPTIONAL_FIELDS = {
    "tertiary_category": TEXT,
    "store_exclusive": INT,
    "online_only": INT,
    "limited_edition": INT,
    "is_new": INT,
}

# Column headers in catalog B files.
_CATALOG_B_HEADERS = {
    "Label": "type_label",
    "Brand": "brand",
    "Name": "product_name",
    "Price": "price",
    "Rank": "rank_score",
    "Ingredients": "ingredients",
}

WATCHLIST = InputTable("watchlist_raw", _WATCHLIST_SCHEMA, headers=_WATCHLIST_HEADERS)

REVISED_WATCHLIST = InputTable(
    "watchlist_revised_raw", _WATCHLIST_SCHEMA, headers=_WATCHLIST_HEADERS
)

CATALOG_A = InputTable(
    "catalog_a_raw",
    build_schema(row_id=LONG, **_LISTING_A_FIELDS, **_LISTING_A_OPTIONAL_FIELDS),
    optional=tuple(_LISTING_A_OPTIONAL_FIELDS),
    headers={"new": "is_new"},
)

CATALOG_A_UPDATES = InputTable(
    "catalog_a_updates",
    build_schema(
        update_id=LONG,
        changed_at=TIMESTAMP,
        received_at=TIMESTAMP,
        change_kind=TEXT,
        **_LISTING_A_FIELDS,
        **_LISTING_A_OPTIONAL_FIELDS,
    ),
    optional=tuple(_LISTING_A_OPTIONAL_FIELDS),
)

CATALOG_B = InputTable(
    "catalog_b_raw",
    build_schema(
        row_id=LONG,
        type_label=TEXT,
        brand=TEXT,
        product_name=TEXT,
        price=LONG,
        rank_score=DOUBLE,
        ingredients=TEXT,
    ),
    headers=_CATALOG_B_HEADERS,
)

CATALOG_B_FILES = InputTable(
    "catalog_b_files",
    build_schema(file_id=LONG, file_name=TEXT, landed_at=TIMESTAMP, csv_text=TEXT),
)

FEED_PAGES = InputTable(
    "feed_pages",
    build_schema(
        feed_id=LONG, page_no=INT, fetch_status=TEXT, body=TEXT, fetched_at=TIMESTAMP
    ),
)

HTML_PAGES = InputTable(
    "html_pages", build_schema(page_id=LONG, url=TEXT, html=TEXT, fetched_at=TIMESTAMP)
)

API_REQUESTS = InputTable(
    "api_requests",
    build_schema(
        request_id=LONG,
        requested_at=TIMESTAMP,
        endpoint=TEXT,
        product_id=TEXT,
        type_filter=TEXT,
        brand_filter=TEXT,
        page_limit=INT,
        page_offset=INT,
    ),
)

SCORING_INPUT = InputTable(
    "scoring_input",
    build_schema(
        candidate_id=LONG,
        submitted_at=TIMESTAMP,
        price_usd=DOUBLE,
        planned_restricted_count=LONG,
        planned_cmr_count=LONG,
        product_type=TEXT,
        brand_name=TEXT,
    ),
)

_ITEM_KEY_FIELDS = {"row_id": LONG, "item_no": INT}
_MARKET_FIELDS_A = {
    "price_usd": DOUBLE,
    "rating": DOUBLE,
    "reviews": DOUBLE,
    "loves_count": LONG,
}
_MARKET_FIELDS_B = {"price": LONG, "rating": DOUBLE}
_IDENTITY_FIELDS_A = {
    "product_id": TEXT,
    "product_name": TEXT,
    "brand_name": TEXT,
    "product_type": TEXT,
}
_IDENTITY_FIELDS_B = {"brand": TEXT, "product_name": TEXT, "product_type": TEXT}
_RISK_FIELDS = {
    "restricted_ingredient_count": LONG,
    "cmr_count": LONG,
    "has_restricted_ingredient": INT,
    "has_cmr": INT,
    "restricted_pct": DOUBLE,
    "cmr_pct": DOUBLE,
}

CLEAN_OUTPUTS = {
    "watchlist_clean": build_schema(ingredient=TEXT, cmr=TEXT, product_type=TEXT),
    "catalog_a_clean": build_schema(
        **_ITEM_KEY_FIELDS, **_IDENTITY_FIELDS_A, ingredient=TEXT, **_MARKET_FIELDS_A
    ),
    "catalog_b_clean": build_schema(
        **_ITEM_KEY_FIELDS, **_IDENTITY_FIELDS_B, ingredient=TEXT, **_MARKET_FIELDS_B
    ),
}

PRODUCT_TABLES = {
    "products_a": build_schema(
        **_IDENTITY_FIELDS_A, **_MARKET_FIELDS_A, **_RISK_FIELDS
    ),
    "products_b": build_schema(
        **_IDENTITY_FIELDS_B, **_MARKET_FIELDS_B, **_RISK_FIELDS
    ),
}
