"""Standard reports over screened product tables.

The reports follow the semantics of a case-insensitive SQL database: grouping, joining and sorting
ignore case and accents, and ratios are rounded once from their exact value. Every sort uses the
row key as its final tiebreaker, so limits are deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, col, count, desc, lit, try_divide, when

from formulint.functions.numbers import rounded_ratio
from formulint.functions.reuse import built_once
from formulint.functions.text import alphabetical, fold, fold_constant
from formulint.operators.catalogs import A, B, Catalog
from formulint.operators.screening import COUNT_COLUMNS, FLAG_COLUMNS

# Product columns included in each catalog's reports.
REPORT_COLUMNS = {
    A: (
        "product_id",
        "product_name",
        "brand_name",
        "product_type",
        "price_usd",
        "rating",
    ),
    B: ("brand", "product_name", "product_type", "price", "rating"),
}

# Maps catalog A's broad product types to catalog B's subtypes.
BROAD_TYPES = {
    "Skincare": (
        "Moisturizer",
        "Cleanser",
        "Treatment",
        "Eye Cream",
        "Face Mask",
        "Sun Protect",
    ),
}

TOP_BRANDS = 10


def name_order(catalog: Catalog) -> list[Column | str]:
    """Return sort keys for brand and name. Requires the normalized brand in ``brand_key``.

    Brands that differ only in the type of space character are distinct and sort separately.
    """
    return [
        alphabetical("brand_key"),
        "brand_key",
        alphabetical("product_name"),
        *catalog.key,
    ]


def sort_by_name(products: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``brand_key`` and sort products by ``name_order``."""
    return products.withColumn("brand_key", fold(catalog.brand)).orderBy(
        name_order(catalog)
    )


def catalog_head(products_a: DataFrame, limit: int = 100) -> DataFrame:
    """Return the first ``limit`` products sorted by brand and name."""
    return sort_by_name(products_a, A).limit(limit).select(*REPORT_COLUMNS[A])


def most_restricted(products_a: DataFrame, limit: int = 50) -> DataFrame:
    """Return the products with the most occurrences of restricted ingredients."""
    restricted_df = products_a.filter(col("has_restricted_ingredient") == 1)
    return _get_riskiest_products(restricted_df, limit).select(
        *REPORT_COLUMNS[A], *COUNT_COLUMNS
    )


def above_average(products_a: DataFrame, limit: int = 30) -> DataFrame:
    """Return the riskiest products above the mean restricted count. Scans the input twice."""
    restricted_count = col("restricted_ingredient_count")
    above_avg_df = products_a.filter(
        restricted_count > products_a.agg(avg(restricted_count)).scalar()
    )
    return _get_riskiest_products(above_avg_df, limit).select(
        "product_id", "product_name", "brand_name", "product_type", *COUNT_COLUMNS
    )


def _get_riskiest_products(products_a: DataFrame, limit: int) -> DataFrame:
    return products_a.orderBy(desc("restricted_ingredient_count"), "product_id").limit(
        limit
    )


def high_risk(products_a: DataFrame, price_above: float = 50) -> DataFrame:
    """Return rated premium products with a CMR ingredient, by descending CMR count and price."""
    is_rated_premium = (col("price_usd") > price_above) & col("rating").isNotNull()
    return (
        products_a.filter((col("has_cmr") == 1) & is_rated_premium)
        .select(*REPORT_COLUMNS[A], *COUNT_COLUMNS)
        .orderBy(desc("cmr_count"), desc("price_usd"), *A.key)
    )


def price_order() -> list[Column | str]:
    """Return sort keys that order catalog B by descending price, nulls last."""
    return [desc("price"), *B.key]


def cmr_by_price(products_b: DataFrame) -> DataFrame:
    """Return all products with a CMR ingredient, sorted by descending price."""
    return (
        products_b.filter(col("has_cmr") == 1)
        .select(*REPORT_COLUMNS[B], *COUNT_COLUMNS)
        .orderBy(price_order())
    )


def get_named_products(products: DataFrame, catalog: Catalog) -> DataFrame:
    """Return all products with a non-null name, sorted by key."""
    return (
        products.filter(col("product_name").isNotNull())
        .select(*REPORT_COLUMNS[catalog], *FLAG_COLUMNS, *COUNT_COLUMNS)
        .orderBy(*map(alphabetical, catalog.key), *catalog.key)
    )


def risk_by_type(products_a: DataFrame, more_than: int = 10) -> DataFrame:
    """Compute risk metrics for each type with more than ``more_than`` products, riskiest first."""
    return (
        products_a.groupBy("product_type")
        .agg(*_risk_metrics())
        .filter(col("total_products") > more_than)
        .orderBy(desc("pct_restricted"), "product_type")
    )


@built_once
def _risk_metrics() -> tuple[Column, ...]:
    product_count = count("*")
    occurrence_count = F.sum("restricted_ingredient_count")
    restricted_products = F.sum("has_restricted_ingredient")
    cmr_products = F.sum("has_cmr")
    return (
        product_count.alias("total_products"),
        rounded_ratio(occurrence_count, product_count, 2).alias(
            "avg_restricted_ingredients"
        ),
        rounded_ratio(F.sum("cmr_count"), product_count, 2).alias("avg_cmr"),
        restricted_products.alias("nb_restricted_products"),
        cmr_products.alias("nb_cmr_products"),
        rounded_ratio(restricted_products * 100, product_count, 1).alias(
            "pct_restricted"
        ),
        rounded_ratio(cmr_products * 100, product_count, 1).alias("pct_cmr"),
        F.max("restricted_ingredient_count").alias("max_restricted_ingredients"),
    )


def summarize_brands_at_risk(products_a: DataFrame) -> DataFrame:
    """Compute counts and mean price per brand with a restricted product, including a null brand."""
    partial_agg_df = (
        _prepare_metric_inputs(products_a, A, A.brand)
        .groupBy("spelling")
        .agg(*_partial_aggregates())
    )
    brands_df = partial_agg_df.groupBy(fold("spelling").alias("folded")).agg(
        *_brand_metrics()
    )
    return brands_df.filter(col("nb_restricted_products") > 0).drop("folded")


@built_once
def _brand_metrics() -> tuple[Column, ...]:
    metrics = _group_metrics(A, lit(True))
    return (
        metrics["spelling"].alias("brand_name"),
        metrics["total"].alias("total_products"),
        metrics["restricted"].alias("nb_restricted_products"),
        metrics["cmr"].alias("nb_cmr_products"),
        metrics["price_avg"].alias("avg_price"),
    )


def brand_order() -> list[Column]:
    """Return ascending sort keys that put the brand with the most restricted products first."""
    return [-col("nb_restricted_products"), -col("total_products"), col("brand_name")]


def top_brands(products_a: DataFrame, limit: int = TOP_BRANDS) -> DataFrame:
    """Return the brands with the most products containing a restricted ingredient."""
    return summarize_brands_at_risk(products_a).orderBy(*brand_order()).limit(limit)


def compare_by_brand(products_a: DataFrame, products_b: DataFrame) -> DataFrame:
    """Compare product count, restricted share and mean price for each brand in both catalogs."""
    return _compare(products_a, products_b, A.brand, B.brand)


def compare_by_type(
    products_a: DataFrame,
    products_b: DataFrame,
    broad_types: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Compare the catalogs by product type, after remapping catalog B's types by ``broad_types``."""
    remapped_b = remap_category(products_b, "product_type", broad_types or {})
    return _compare(products_a, remapped_b, "product_type", "product_type")


def remap_category(
    df: DataFrame, category_col: str, broad_types: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replace each listed subtype with its broad type, ignoring case and accents."""
    remapped = col(category_col)
    for broad_type, subtypes in broad_types.items():
        is_subtype = fold(category_col).isin(*map(fold_constant, subtypes))
        remapped = when(is_subtype, broad_type).otherwise(remapped)
    return df.withColumn(category_col, remapped)


def _compare(
    products_a: DataFrame, products_b: DataFrame, key_a: str, key_b: str
) -> DataFrame:
    """Compare the catalogs by grouping their union on the normalized key, which avoids a join."""

    def prepare_catalog(products: DataFrame, catalog: Catalog, key: str) -> DataFrame:
        return _prepare_metric_inputs(products, catalog, key).withColumn(
            "catalog", lit(catalog.label)
        )

    combined_df = prepare_catalog(products_a, A, key_a).union(
        prepare_catalog(products_b, B, key_b)
    )
    return (
        combined_df.groupBy("catalog", "spelling")
        .agg(*_partial_aggregates())
        .filter(col("spelling").isNotNull())
        .groupBy(fold("spelling").alias("folded"))
        .agg(*_comparison_metrics(key_a))
        .filter("total_a > 0 AND total_b > 0")
        .drop("folded")
        .orderBy(desc("pct_restricted_a"), key_a)
    )


@built_once
def _comparison_metrics(key: str) -> tuple[Column, ...]:
    metrics = {
        catalog: _group_metrics(catalog, col("catalog") == catalog.label)
        for catalog in (A, B)
    }
    names = ("total", "pct_restricted", "price_avg")
    metric_cols = (
        metrics[catalog][name].alias(f"{name}_{catalog.label}")
        for catalog in metrics
        for name in names
    )
    return (metrics[A]["spelling"].alias(key), *metric_cols)


def _prepare_metric_inputs(
    products: DataFrame, catalog: Catalog, key: str
) -> DataFrame:
    """Select the metric inputs, adding a decimal price so half-cent means round correctly."""
    return products.selectExpr(
        f"{key} AS spelling",
        *FLAG_COLUMNS,
        f"double({catalog.price}) AS price",
        f"try_cast({catalog.price} AS decimal(24,10)) AS exact_price",
    )


@built_once
def _partial_aggregates() -> tuple[Column, ...]:
    """Return partial aggregates per raw key value, so each value is normalized only once."""
    return (
        count("*").alias("total"),
        F.sum("has_restricted_ingredient").alias("restricted"),
        F.sum("has_cmr").alias("cmr"),
        *(F.sum(price).alias(f"{price}_sum") for price in ("price", "exact_price")),
        *(count(price).alias(f"{price}_count") for price in ("price", "exact_price")),
    )


def _group_metrics(catalog: Catalog, condition: Column) -> dict[str, Column]:
    """Merge partial aggregates matching ``condition`` into minimum spelling, counts and mean price.

    As in SQL, catalog A's floating-point prices round half to even, and catalog B's integer prices
    round half away from zero.
    """

    def sum_matching(name: str) -> Column:
        return F.sum(when(condition, col(name)))

    price_count = sum_matching("price_count")
    exact_mean = rounded_ratio(
        sum_matching("exact_price_sum"), price_count, 2, halves_to_even=catalog == A
    )
    approx_mean = bround(try_divide(sum_matching("price_sum"), price_count), 2)
    all_fit_decimal = sum_matching("exact_price_count") == price_count
    return {
        "spelling": F.min(when(condition, col("spelling"))),
        **{name: sum_matching(name) for name in ("total", "restricted", "cmr")},
        "pct_restricted": rounded_ratio(
            sum_matching("restricted") * 100, sum_matching("total"), 1
        ),
        "price_avg": when(all_fit_decimal, exact_mean).otherwise(approx_mean),
    }
