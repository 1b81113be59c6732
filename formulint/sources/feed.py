"""Parse landed JSON responses from a paginated product search API."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    forall,
    format_string,
    from_json,
    get,
    isnotnull,
    lit,
    regexp_replace,
    when,
    xxhash64,
)

from formulint.functions.generators import posexplode_computed
from formulint.functions.reuse import accepts_names

PAGE_KEY = ("feed_id", "page_no")
PRODUCT_KEY = (*PAGE_KEY, "product_no")
SOURCE_NAME = "product_feed"
PAGE_LIMIT = 3

# These failures skip a single page. Any other failure stops pagination for the feed.
SKIPPED_STATUSES = ("timeout", "http_error")

# Maps the feed's product JSON keys to output column names.
PRODUCT_FIELDS = {
    "product_name": "product_name",
    "brands": "brand",
    "ingredients_text": "ingredients_text",
    "categories": "categories",
    "countries": "country",
    "code": "barcode",
}

_PRODUCT_SCHEMA = f"struct<{', '.join(f'{key}: string' for key in PRODUCT_FIELDS)}>"
_WRAPPED_SCHEMA = f"parts array<struct<products: array<{_PRODUCT_SCHEMA}>, seal: string>>, malformed string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}

# Spark would reformat numbers such as 1.10, so parse them as sentinel-prefixed strings.
_NUMBER_SENTINEL = "~number-5f0c91~"
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*:)"
)


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Parse ``body`` into ``products`` and ``product_count``, both null for invalid pages.

    A page is valid if its fetch status is ``ok`` and its entire body is a JSON object whose
    ``products`` is a non-empty array of objects.
    """
    passthrough_cols = [*PAGE_KEY, "fetch_status", "fetched_at"]
    body = when(col("fetch_status") == "ok", col("body"))

    # Spark stops parsing after the first JSON value. To detect trailing content, wrap the body in
    # an array followed by its checksum (``seal``), which the body itself cannot contain.
    hashed_df = pages_df.select(
        *passthrough_cols, body.alias("body"), F.hex(xxhash64(body)).alias("seal")
    )
    encoded_body = regexp_replace(
        "body", _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_SENTINEL}$2"'
    )
    wrapped_json = format_string(
        '{"parts": [%s, {"seal": "%s"}]}', encoded_body, "seal"
    )
    parsed_df = hashed_df.withColumn(
        "parsed", from_json(wrapped_json, _WRAPPED_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    validated_df = parsed_df.select(
        *passthrough_cols, _products_if_valid("parsed", "seal").alias("products")
    )
    return validated_df.withColumn("product_count", array_size("products"))


@accepts_names
def _products_if_valid(parsed: Column, seal: Column) -> Column:
    products = get(parsed["parts"], 0)["products"]
    is_single_object = parsed["malformed"].isNull() & (
        get(parsed["parts"], 1)["seal"] == seal
    )
    has_products = (array_size(products) > 0) & forall(products, isnotnull)
    return when(is_single_object & has_products, products)


def parse_distinct_pages(pages_df: DataFrame) -> DataFrame:
    """Parse pages with ``parse_pages`` and deduplicate them by page key."""
    return parse_pages(pages_df).dropDuplicates(list(PAGE_KEY))


def explode_products(parsed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode valid pages into one row per product. Missing or null fields become empty strings."""
    exploded_df = parsed_df.select(
        *PAGE_KEY,
        *passthrough_cols,
        posexplode_computed("products").alias("place", "product"),
    )
    return exploded_df.select(
        *PAGE_KEY,
        (col("place") + 1).alias("product_no"),
        *(
            _restore_original_text(f"product.{key}").alias(name)
            for key, name in PRODUCT_FIELDS.items()
        ),
        lit(SOURCE_NAME).alias("source"),
        *passthrough_cols,
    )


@accepts_names
def _restore_original_text(value: Column) -> Column:
    decoded = regexp_replace(value, f'"?{_NUMBER_SENTINEL}([^"]++)"?', "$1")
    return coalesce(when(value.contains(_NUMBER_SENTINEL), decoded), value, lit(""))


def is_within_page_limit(page_limit: int = PAGE_LIMIT) -> Column:
    """Return a predicate for page numbers between 1 and ``page_limit``, inclusive."""
    return col("page_no").between(1, page_limit)


def with_paging_outcome(
    parsed_df: DataFrame, page_limit: int = PAGE_LIMIT
) -> DataFrame:
    """Classify pages from ``parse_distinct_pages`` as if each feed were read in page order.

    ``outcome`` is ``outside_limit``, ``after_stop``, ``skipped``, ``used`` or ``stop``.
    ``product_count`` is set to 0 unless the outcome is ``used``.
    """
    page_no = col("page_no")
    base_outcome = (
        when(col("fetch_status").isin(*SKIPPED_STATUSES), "skipped")
        .when(col("product_count").isNotNull(), "used")
        .otherwise("stop")
    )
    # Each out-of-range page gets its own window partition, capping partition size at the limit.
    feed_window = Window.partitionBy(
        "feed_id", when(~is_within_page_limit(page_limit), page_no)
    )
    first_stop_page = F.min(when(base_outcome == "stop", page_no)).over(feed_window)
    outcome = (
        when(~is_within_page_limit(page_limit), "outside_limit")
        .when(page_no > first_stop_page, "after_stop")
        .otherwise(base_outcome)
    )
    used_count = when(col("outcome") == "used", col("product_count")).otherwise(0)
    return parsed_df.withColumn("outcome", outcome).withColumn(
        "product_count", used_count
    )
