"""Build JSON responses to data requests.

Each distinct query is evaluated and serialized once, then joined back to the matching requests. A
response never exceeds its requested row limit. One that would not fit in a task's memory is
rejected with an error response rather than truncated.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
)

from formulint.functions.numbers import total
from formulint.operators import reports, search
from formulint.operators.catalogs import A, Catalog
from formulint.operators.joins import salted_join
from formulint.operators.ordering import with_position

MAX_DOCUMENT_ROWS = 500_000

ENDPOINTS = (
    "a_product",
    "a_products",
    "b_products",
    "a_brands",
    "a_by_type",
    "comparison",
    "b_cmr",
)

TOO_MANY_ROWS_MESSAGE = (
    "the answer has too many rows for one document; ask for a smaller limit"
)
NEGATIVE_PAGING_MESSAGE = "limit and offset must not be negative"
UNKNOWN_PRODUCT_MESSAGE = "no such product"


def as_json(*columns: Column | str) -> Column:
    """Serialize columns to one JSON object, including null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def build_envelope(rows: Column, **metadata: Column) -> Column:
    """Wrap an array of JSON rows as ``{"data": [...], "count": n}``, plus numeric ``metadata``."""
    parts = [lit('{"data":['), array_join(rows, ","), lit("]")]
    for name, value in {"count": array_size(rows), **metadata}.items():
        parts += [lit(f',"{name}":'), value.cast("string")]
    return concat(*parts, lit("}"))


def build_lookup_responses(requests: DataFrame, products_a: DataFrame) -> DataFrame:
    """Build one response per product lookup; ``outcome`` is ``ok`` or ``not_found``."""
    found = col("found")
    product_json = _product_document()
    return search.run_lookups(requests, products_a).select(
        "request_id",
        when(found, "ok").otherwise("not_found").alias("outcome"),
        when(found, product_json)
        .otherwise(json.dumps({"error": UNKNOWN_PRODUCT_MESSAGE}))
        .alias("body"),
    )


def build_search_responses(
    requests: DataFrame, index: DataFrame, catalog: Catalog
) -> DataFrame:
    """Build one response per catalog search, with the page's rows, count, limit and offset."""
    searches_df = search.parse_search_requests(requests, catalog).withColumns(
        {
            "asked_limit": col("page_limit"),
            "page_limit": _fetch_limit(col("page_limit")),
        }
    )
    pages_df = (
        search.with_products(
            search.resolve_page_positions(searches_df, index), index, catalog
        )
        .groupBy(*search.PAGE_COLUMNS)
        .agg(_collect_json_rows([col("place")], search.result_columns(catalog)))
    )
    limit = col("asked_limit")
    offset = col("page_offset")
    return salted_join(searches_df, pages_df, search.PAGE_COLUMNS, "left").select(
        "request_id",
        *_response_columns((limit < 0) | (offset < 0), limit=limit, offset=offset),
    )


def summary_responses(
    requests: DataFrame, products_a: DataFrame, products_b: DataFrame
) -> DataFrame:
    """Build one response per ``a_brands``, ``a_by_type`` and ``comparison`` request.

    ``products_a`` is scanned three times, so it should be persisted or checkpointed.
    """
    query_keys = ["endpoint", "page_limit"]
    endpoint = col("endpoint")
    limit = when(
        endpoint == "a_brands", coalesce("page_limit", lit(reports.TOP_BRANDS))
    )
    queries_df = requests.filter(
        endpoint.isin("a_brands", "a_by_type", "comparison")
    ).select(
        "request_id", endpoint, _fetch_limit(limit.otherwise(0)).alias("page_limit")
    )

    def serialize_report(
        endpoint_name: str, report: DataFrame, sort_col: str
    ) -> DataFrame:
        rows = _collect_json_rows([-col(sort_col), col("product_type")], report.columns)
        return report.agg(lit(endpoint_name), lit(0), rows).toDF(*query_keys, "rows")

    type_risk_df = reports.risk_by_type(products_a).drop(
        "avg_cmr", "max_restricted_ingredients"
    )
    comparison_df = reports.compare_by_type(products_a, products_b, reports.BROAD_TYPES)
    results_df = (
        _with_top_brand_rows(queries_df.select(query_keys).distinct(), products_a)
        .unionByName(serialize_report("a_by_type", type_risk_df, "pct_restricted"))
        .unionByName(serialize_report("comparison", comparison_df, "pct_restricted_a"))
    )
    return salted_join(queries_df, results_df, query_keys, "left").select(
        "request_id", endpoint, *_response_columns(col("page_limit") < 0)
    )


def _with_top_brand_rows(queries: DataFrame, products_a: DataFrame) -> DataFrame:
    """Add the top ``page_limit`` brands as ``rows`` to each query with a positive limit."""
    brands_df = reports.summarize_brands_at_risk(products_a)
    ranked_df, brand_count = with_position(brands_df, reports.brand_order())
    positions = sequence(lit(0), least("page_limit", lit(brand_count)) - 1)
    exploded_df = queries.filter(col("page_limit") > 0).withColumn(
        "position", explode(positions)
    )
    return (
        salted_join(exploded_df, ranked_df, ["position"])
        .groupBy(queries.columns)
        .agg(_collect_json_rows([col("position")], brands_df.columns))
    )


def paginate_cmr_report(
    products_b: DataFrame, page_size: int = search.DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Split catalog B's full CMR report into one JSON document per page, by descending price.

    The report grows with the catalog, so it cannot be returned as a single document.
    """
    report_df = reports.cmr_by_price(products_b)
    position = col("position")
    offset = col("page_offset")
    rows = col("rows")
    body = build_envelope(rows, limit=lit(page_size), offset=offset)
    return (
        with_position(report_df, reports.price_order())
        .rows.groupBy((position - position % page_size).alias("page_offset"))
        .agg(_collect_json_rows([position], report_df.columns))
        .select(
            offset, array_size(rows).cast("long").alias("row_count"), body.alias("body")
        )
    )


def render_lookup_response(products_a: DataFrame, product_id: str) -> str:
    """Return the same JSON body as ``build_lookup_responses`` for a single product ID."""
    row = (
        search.find_product(products_a, product_id).select(_product_document()).first()
    )
    return row[0] if row else json.dumps({"error": UNKNOWN_PRODUCT_MESSAGE})


def render_search_response(
    products: DataFrame,
    catalog: Catalog,
    product_type: str | None,
    brand: str | None,
    limit: int,
    offset: int,
) -> str:
    """Return the same JSON body as ``build_search_responses`` for one search, without an index."""
    if limit < 0 or offset < 0:
        return json.dumps({"error": NEGATIVE_PAGING_MESSAGE})
    capped_limit = min(limit, MAX_DOCUMENT_ROWS + 1)
    page_df = search.search_page(
        products, catalog, product_type, brand, capped_limit, offset
    )
    json_rows_df = page_df.withColumn("place", monotonically_increasing_id()).agg(
        _collect_json_rows([col("place")], page_df.columns)
    )
    response_cols = _response_columns(lit(False), limit=lit(limit), offset=lit(offset))
    return json_rows_df.select(response_cols).first().body


def summarize_request_outcomes(
    requests: DataFrame, responses: DataFrame, cmr_pages: DataFrame
) -> DataFrame:
    """Return the ``outcome``, ``row_count`` and ``page_count`` of each request.

    ``responses`` covers the requests that have their own response document. Every ``b_cmr`` request
    receives all of ``cmr_pages``, and requests to unknown endpoints receive no document.
    """
    row_count, page_count = cmr_pages.agg(total("row_count"), count("*")).first()
    key_cols = ["request_id", "endpoint"]
    endpoint = col("endpoint")
    cmr_requests_df = requests.filter(endpoint == "b_cmr")
    unknown_requests_df = requests.filter(~endpoint.isin(*ENDPOINTS).eqNullSafe(True))
    return (
        responses.selectExpr(*key_cols, "outcome", "row_count", "1L AS page_count")
        .union(
            cmr_requests_df.selectExpr(
                *key_cols, "'ok'", f"{row_count}L", f"{page_count}L"
            )
        )
        .union(
            unknown_requests_df.selectExpr(
                *key_cols, "'unknown_endpoint'", "NULL", "0L"
            )
        )
    )


def _product_document() -> Column:
    return as_json(struct(*search.result_columns(A)).alias("data"))


def _collect_json_rows(order_by: Sequence[Column], columns: Sequence[str]) -> Column:
    """Aggregate rows into ``rows``, an array of JSON objects sorted ascending by ``order_by``."""
    sort_keys = (key.alias(f"key{i}") for i, key in enumerate(order_by))
    keyed_rows = collect_list(struct(*sort_keys, as_json(*columns).alias("json")))
    return sort_array(keyed_rows)["json"].alias("rows")


def _fetch_limit(limit: Column) -> Column:
    """Cap ``limit`` at ``MAX_DOCUMENT_ROWS`` plus one extra row to detect oversized responses."""
    return least(limit, lit(MAX_DOCUMENT_ROWS + 1))


def _response_columns(has_negative_paging: Column, **metadata: Column) -> list[Column]:
    """Build the ``outcome``, ``row_count`` and ``body`` columns, treating null ``rows`` as empty."""
    rows = coalesce("rows", array())
    error_body = when(
        has_negative_paging, json.dumps({"error": NEGATIVE_PAGING_MESSAGE})
    ).when(
        array_size(rows) > MAX_DOCUMENT_ROWS,
        json.dumps({"error": TOO_MANY_ROWS_MESSAGE}),
    )
    return [
        when(error_body.isNull(), "ok").otherwise("error").alias("outcome"),
        when(error_body.isNull(), array_size(rows).cast("long")).alias("row_count"),
        coalesce(error_body, build_envelope(rows, **metadata)).alias("body"),
    ]
