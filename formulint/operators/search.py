"""Product lookup and search, for a single query or a batch of requests.

Filtering and sorting ignore case and accents. A null or empty filter matches all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    sequence,
    when,
)

from formulint.functions.reuse import accepts_names
from formulint.functions.text import fold, fold_constant
from formulint.operators.catalogs import A, Catalog
from formulint.operators.joins import salted_join, skew_aware_join
from formulint.operators.ordering import (
    keep_first,
    position_range_id,
    regroup_positions,
    with_position,
    with_running_total,
)
from formulint.operators.reports import REPORT_COLUMNS, sort_by_name, name_order
from formulint.operators.screening import COUNT_COLUMNS, FLAG_COLUMNS
from formulint.runtime import checkpoint

DEFAULT_PAGE_SIZE = 50

# Columns that identify a search after case and accents are normalized.
FILTER_COLUMNS = ("shelf", "fragment")
PAGE_COLUMNS = (*FILTER_COLUMNS, "page_limit", "page_offset")

# Each product is indexed under two ``shelf`` keys: its product type and this catch-all key.
_ALL_TYPES = "all"

# Bucket size, in result ranks, for the range join between pages and brand ranges.
_RANKS_PER_BUCKET = 256


def result_columns(catalog: Catalog) -> list[str]:
    """Return the product columns included in every lookup and search result."""
    return [*REPORT_COLUMNS[catalog], *COUNT_COLUMNS, *FLAG_COLUMNS]


def find_product(products_a: DataFrame, product_id: str) -> DataFrame:
    """Return the product matching the normalized ID, if any, breaking ties by smallest raw ID."""
    matches_df = products_a.filter(fold("product_id") == fold_constant(product_id))
    return matches_df.orderBy("product_id").limit(1).select(result_columns(A))


def search_page(
    products: DataFrame,
    catalog: Catalog,
    product_type: str | None = None,
    brand: str | None = None,
    limit: int = DEFAULT_PAGE_SIZE,
    offset: int = 0,
) -> DataFrame:
    """Return one page of products filtered by type and brand substring, sorted by brand and name."""
    if product_type:
        products = products.filter(fold("product_type") == fold_constant(product_type))
    if brand:
        products = products.filter(fold(catalog.brand).contains(fold_constant(brand)))
    return (
        sort_by_name(products, catalog)
        .offset(offset)
        .limit(limit)
        .select(result_columns(catalog))
    )


def run_lookups(requests: DataFrame, products_a: DataFrame) -> DataFrame:
    """Resolve all ``a_product`` requests as ``find_product`` does; ``found`` flags a match."""
    lookups_df = requests.filter(col("endpoint") == "a_product")
    lookup_ids_df = checkpoint(
        lookups_df.select("request_id", fold("product_id").alias("asked_id"))
    )
    products_df = products_a.select(
        fold("product_id").alias("asked_id"), *result_columns(A)
    )
    matches_df = products_df.join(
        lookup_ids_df.select("asked_id").distinct(), "asked_id", "left_semi"
    )
    deduplicated_df = keep_first(matches_df, ["asked_id"], ["product_id"])
    return salted_join(lookup_ids_df, deduplicated_df, ["asked_id"], "left").select(
        "request_id", col("product_id").isNotNull().alias("found"), *result_columns(A)
    )


def parse_search_requests(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Parse a catalog's searches into ``request_id`` and ``PAGE_COLUMNS``, applying defaults."""
    index_key = when(col("type_filter") != "", _type_index_key("type_filter"))
    return requests.filter(col("endpoint") == f"{catalog.label}_products").select(
        "request_id",
        index_key.otherwise(_ALL_TYPES).alias("shelf"),
        coalesce(fold("brand_filter"), lit("")).alias("fragment"),
        coalesce("page_limit", lit(DEFAULT_PAGE_SIZE)).alias("page_limit"),
        coalesce("page_offset", lit(0)).alias("page_offset"),
    )


def build_index(products: DataFrame, catalog: Catalog) -> DataFrame:
    """Build a search index that numbers products by brand and name within each ``shelf`` key.

    Products are shuffled and sorted once, and the per-type entries reuse that order. The index is
    worth persisting alongside the product table.
    """
    keyed_df = products.select(
        fold(catalog.brand).alias("brand_key"), *result_columns(catalog)
    )
    sorted_df, row_count = with_position(keyed_df, name_order(catalog))

    def with_index_key(index_key: Column) -> DataFrame:
        return sorted_df.select(*keyed_df.columns, index_key.alias("shelf"), "position")

    type_index_df = with_index_key(_type_index_key("product_type")).filter(
        col("product_type").isNotNull()
    )
    return with_index_key(lit(_ALL_TYPES)).unionByName(
        regroup_positions(type_index_df, "shelf", row_count)
    )


def run_searches(requests: DataFrame, index: DataFrame, catalog: Catalog) -> DataFrame:
    """Run a catalog's searches as ``search_page`` does, returning one row per request and product."""
    searches_df = parse_search_requests(requests, catalog)
    positions_df = salted_join(
        searches_df, resolve_page_positions(searches_df, index), PAGE_COLUMNS
    )
    return with_products(checkpoint(positions_df.drop(*PAGE_COLUMNS)), index, catalog)


def resolve_page_positions(searches: DataFrame, index: DataFrame) -> DataFrame:
    """Map each row number (``place``) of each distinct requested page to its index ``position``.

    This avoids joining searches to all matching products. In the output of ``build_index``, each
    brand occupies one contiguous position range per range partition. A filter's result is a
    sequence of these ranges, and a page is a slice of that sequence.
    """
    is_valid_page = (col("page_limit") > 0) & (col("page_offset") >= 0)
    pages_df = checkpoint(
        searches.filter(is_valid_page).select(*PAGE_COLUMNS).distinct()
    )
    return checkpoint(
        _join_pages_to_ranges(pages_df, _find_matching_ranges(pages_df, index))
    )


def with_products(
    positions: DataFrame, index: DataFrame, catalog: Catalog
) -> DataFrame:
    """Replace each ``position`` with its product columns from the index. Scans ``positions`` twice.

    Each product is fetched once regardless of how many rows reference it, and only hot keys are
    replicated across tasks. A shuffle hash join on the requested positions avoids sorting the
    index, which is larger and wider.
    """
    counts_df = (
        positions.groupBy("position")
        .agg(count("*").alias("group_size"))
        .hint("shuffle_hash")
    )
    products_df = index.select("position", *result_columns(catalog)).join(
        counts_df, "position"
    )
    return skew_aware_join(positions, products_df, ["position"]).drop(
        "position", "group_size"
    )


@accepts_names
def _type_index_key(product_type: Column) -> Column:
    return concat(lit("type "), fold(product_type))


def _compute_key_ranges(index: DataFrame, *keys: str) -> DataFrame:
    """Compute the start position and row count of each range that shares the leading sort keys."""
    range_aggs = (F.min("position").alias("start"), count("*").alias("size"))
    return (
        index.groupBy(*keys, position_range_id())
        .agg(*range_aggs)
        .select(*keys, "start", "size")
    )


def _find_matching_ranges(pages: DataFrame, index: DataFrame) -> DataFrame:
    """Find the index ranges matching each distinct filter, up to its last requested page.

    Each range covers the filter's result ranks from ``weight_before`` (inclusive) to ``end``
    (exclusive).
    """
    max_page_end = F.max(col("page_offset").cast("long") + col("page_limit")).alias(
        "depth"
    )
    filters_df = pages.groupBy(*FILTER_COLUMNS).agg(max_page_end)

    # Rewrite "contains" as an equi-join between the fragment and the brand's substrings. With an
    # empty fragment, each ``shelf`` key forms one contiguous range per ``position_range_id``.
    lengths = pages.agg(collect_set(length("fragment"))).scalar()
    brand_ranges_df = _with_substrings(
        _compute_key_ranges(index, "shelf", "brand_key"), lengths
    )
    type_ranges_df = _compute_key_ranges(index, "shelf").withColumn("fragment", lit(""))
    ranges_df = checkpoint(
        brand_ranges_df.unionByName(type_ranges_df).join(
            filters_df, list(FILTER_COLUMNS)
        )
    )

    start_rank = col("weight_before")
    return (
        with_running_total(ranges_df, FILTER_COLUMNS, ["start"], "size")
        .filter(start_rank < col("depth"))
        .select(
            *FILTER_COLUMNS,
            "start",
            start_rank,
            least(start_rank + col("size"), "depth").alias("end"),
        )
    )


def _with_substrings(brands: DataFrame, lengths: Column) -> DataFrame:
    """Explode ``brand_key`` into its distinct non-empty substrings of the given lengths."""
    starts_sql = "sequence(1, length(brand_key) - width + 1)"
    substrings_sql = (
        f"array_distinct(transform({starts_sql}, at -> substr(brand_key, at, width)))"
    )
    return (
        brands.withColumn("widths", lengths)
        .withColumn("width", explode("widths"))
        .filter("width BETWEEN 1 AND length(brand_key)")
        .withColumn("fragment", expr(f"explode({substrings_sql})"))
        .drop("brand_key", "widths", "width")
    )


def _join_pages_to_ranges(pages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Resolve the index position of each page row using a bucketed range join on result rank."""

    def explode_buckets(start_col: str, end_col: str) -> Column:
        size = _RANKS_PER_BUCKET
        return expr(
            f"explode(sequence({start_col} div {size}, ({end_col} - 1) div {size}))"
        )

    result_sizes_df = ranges.groupBy(*FILTER_COLUMNS).agg(
        F.max("end").alias("result_end")
    )
    page_end = least(col("page_offset").cast("long") + col("page_limit"), "result_end")
    page_buckets_df = (
        salted_join(pages, result_sizes_df, FILTER_COLUMNS)
        .filter(col("page_offset") < col("result_end"))
        .withColumn("page_end", page_end)
        .withColumn("bucket", explode_buckets("page_offset", "page_end"))
    )
    range_buckets_df = ranges.withColumn(
        "bucket", explode_buckets("weight_before", "end")
    )

    bucket_start = col("bucket") * _RANKS_PER_BUCKET
    overlap_start = greatest("page_offset", "weight_before", bucket_start)
    overlap_end = least("page_end", "end", bucket_start + _RANKS_PER_BUCKET)
    return (
        page_buckets_df.join(range_buckets_df, [*FILTER_COLUMNS, "bucket"])
        .filter(overlap_start < overlap_end)
        .withColumn("rank", explode(sequence(overlap_start, overlap_end - 1)))
        .selectExpr(
            *PAGE_COLUMNS,
            "int(rank - page_offset + 1) AS place",
            "start + rank - weight_before AS position",
        )
    )
