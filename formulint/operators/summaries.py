"""Unrounded summaries of screened products. String keys match exactly; null keys are excluded."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, desc, get, lit, when

from formulint.functions.numbers import percent, total
from formulint.operators.statistics import cohort_means

MARKET_MEASURES = ("price_usd", "rating", "reviews", "loves_count")

# Inclusive upper bound of each price band in USD. The first band starts above 0.
PRICE_BANDS = {
    "Budget": 20,
    "Mid-Range": 40,
    "Premium": 60,
    "Luxury": 100,
    "Ultra-Luxury": 1000,
}


def compute_prevalence(products: DataFrame) -> DataFrame:
    """Return one row of counts and percentages of products with restricted or CMR ingredients."""
    count = F.count("*")
    restricted = total("has_restricted_ingredient")
    cmr = total("has_cmr")
    return products.agg(
        count.alias("total_products"),
        restricted.alias("restricted_products"),
        cmr.alias("cmr_products"),
        percent(restricted, count).alias("restricted_pct"),
        percent(cmr, count).alias("cmr_pct"),
        avg("restricted_ingredient_count").alias("avg_restricted_ingredients"),
    )


def count_flagged_products_by(products: DataFrame, key: str) -> DataFrame:
    """Count total, restricted and CMR products for each non-null value of ``key``."""
    return (
        products.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count("*").alias("total_products"),
            F.sum("has_restricted_ingredient").alias("restricted_count"),
            F.sum("has_cmr").alias("cmr_count"),
        )
    )


def type_shares(products: DataFrame) -> DataFrame:
    """Return restricted and CMR rates for product types of any size, most restricted first."""
    pct_columns = {
        f"{risk}_pct": percent(col(f"{risk}_count"), col("total_products"))
        for risk in ("restricted", "cmr")
    }
    by_type = count_flagged_products_by(products, "product_type").withColumns(
        pct_columns
    )
    return by_type.orderBy(desc("restricted_pct"), "product_type")


def most_restricted_brands(products_a: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top brands by restricted product count. Brand names are not normalized."""
    brand_counts = count_flagged_products_by(products_a, "brand_name")
    return brand_counts.orderBy(desc("restricted_count"), "brand_name").limit(limit)


def brands_by_items(listings_a: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top brands by ingredient occurrences, with their distinct product counts."""
    return (
        listings_a.filter(col("brand_name").isNotNull())
        .groupBy("brand_name")
        .agg(
            F.sum("item_count").alias("row_count"),
            count_distinct("product_id").alias("product_count"),
        )
        .orderBy(desc("row_count"), "brand_name")
        .limit(limit)
    )


def price_rating_points(listings_a: DataFrame) -> DataFrame:
    """Return the distinct (price, rating) pairs, weighted by ingredient occurrences."""
    keys = ["price_usd", "rating"]
    weight = F.sum("item_count").alias("row_count")
    return listings_a.dropna(subset=keys).groupBy(keys).agg(weight)


def summarize_market_segments(products_a: DataFrame) -> DataFrame:
    """Average the market measures for products with and without a restricted ingredient."""
    flag_column = "has_restricted_ingredient"
    segments = {value: col(flag_column) == value for value in (0, 1)}
    return cohort_means(products_a, flag_column, segments, MARKET_MEASURES)


def safety_cohort_ratings(rated_products: DataFrame) -> DataFrame:
    """Return the mean rating of unrestricted, restricted and CMR products. The last two overlap."""
    cohorts = {
        "unrestricted": col("has_restricted_ingredient") == 0,
        "restricted": col("has_restricted_ingredient") == 1,
        "cmr": col("has_cmr") == 1,
    }
    return cohort_means(rated_products, "cohort", cohorts, ["rating"])


def with_price_band(
    products: DataFrame,
    price_column: str = "price_usd",
    bands: Mapping[str, float] = PRICE_BANDS,
) -> DataFrame:
    """Add ``band_no`` and ``band``; both are null for a price outside all bands."""
    bucket: Column = when(col(price_column) <= 0, None)
    for band_no, upper_bound in enumerate(bands.values(), start=1):
        bucket = bucket.when(col(price_column) <= upper_bound, band_no)
    return products.withColumns(
        {"band_no": bucket, "band": get(lit([*bands]), bucket - 1)}
    )
