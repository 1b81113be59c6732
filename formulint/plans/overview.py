"""Risk prevalence summaries and datasets for the overview charts."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from formulint.functions.numbers import total
from formulint.operators import sketches, statistics, summaries, updates
from formulint.operators.catalogs import A
from formulint.plans.folders import Inputs, Outputs
from formulint.plans.publishing import exported_products
from formulint.runtime import checkpoint, map_concurrently, run_concurrently
from formulint.sources import csv_files

PRICE_BINS = 50


def risk_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products in each catalog that contain a restricted or a CMR ingredient."""
    inputs = Inputs(spark, data_dir)
    return inputs.for_both(
        lambda c: summaries.compute_prevalence(inputs.products(c)).select(c.tag(), "*")
    )


def type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded restricted and CMR shares for each product type in catalog A."""
    return summaries.type_shares(Inputs(spark, data_dir).products(A))


def brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog A's top ten brands by restricted product count, grouped by exact spelling."""
    return summaries.most_restricted_brands(Inputs(spark, data_dir).products(A))


def segment_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean price, rating, reviews and loves for restricted and unrestricted products."""
    return summaries.summarize_market_segments(Inputs(spark, data_dir).products(A))


def top_brands_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog A's top ten brands by ingredient occurrences, with their product counts."""
    return summaries.brands_by_items(Inputs(spark, data_dir).listings(A))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog A's ingredient occurrences and listings in 50 equal-width price bins."""
    return _price_bins(Inputs(spark, data_dir).listings(A))


def _price_bins(listings: DataFrame) -> DataFrame:
    weights = {"row_count": col("item_count"), "listing_count": lit(1)}
    return statistics.histogram(listings, "price_usd", PRICE_BINS, weights)


def build_chart_data(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build four chart datasets from catalog A's published CSV outputs and return their sizes.

    The charts show prices, the largest brands, risk by type and rating against price. Missing or
    stale outputs are published first, and merged updates are included.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    read_listings = partial(_read_published_listings, inputs, outputs)
    read_products = partial(exported_products, inputs, outputs, A)
    listings, products = run_concurrently(spark, [read_listings, read_products])
    charts = {
        "price_distribution": (partial(_price_bins, listings), "row_count"),
        "top_brands": (partial(summaries.brands_by_items, listings), "row_count"),
        "restricted_by_type": (
            partial(summaries.type_shares, products),
            "restricted_count",
        ),
        "price_vs_rating": (
            partial(summaries.price_rating_points, listings),
            "row_count",
        ),
    }

    def write_chart(name: str) -> DataFrame:
        build_points, weight_column = charts[name]
        points = build_points()
        path = outputs.path(f"charts/{name}")
        csv_files.write_csv(points, path)
        return csv_files.read_csv(spark, path, points.schema).agg(
            lit(name).alias("chart"),
            count("*").alias("point_count"),
            total(weight_column).alias("total"),
        )

    return reduce(DataFrame.unionByName, map_concurrently(spark, write_chart, charts))


def _read_published_listings(inputs: Inputs, outputs: Outputs) -> DataFrame:
    """Aggregate the published ingredient rows into listings, checkpointed to avoid reparsing."""
    name = "catalog_a_clean"
    if not outputs.is_current(name):
        outputs.write_clean(inputs.items(A), name)
    group_keys = ["row_id", "product_id", "brand_name", "price_usd", "rating"]
    listings = (
        outputs.read_clean(name).groupBy(group_keys).agg(count("*").alias("item_count"))
    )
    if outputs.applied_updates.exists():
        latest_updates = outputs.applied_updates.read()
        changed = updates.get_changed_listings(latest_updates).select(listings.columns)
        listings = listings.join(latest_updates, "product_id", "left_anti").unionByName(
            changed
        )
    return checkpoint(listings)


def approx_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate price and rating quartiles for each product type in catalog A."""
    products = Inputs(spark, data_dir).product_attributes(A)
    return sketches.approx_quartiles(products, "product_type", ["price_usd", "rating"])


def approx_ingredients_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct ingredient count for each brand in catalog A."""
    items = Inputs(spark, data_dir).items(A)
    valid_items = items.filter(
        col("brand_name").isNotNull() & (col("ingredient") != "")
    )
    return sketches.approx_distinct_counts(valid_items, "brand_name", "ingredient")


def approx_frequent_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts and exact flags for ingredients with at least 0.1% frequency."""
    inputs = Inputs(spark, data_dir)
    items = inputs.for_both(lambda catalog: inputs.items(catalog).select("ingredient"))
    frequent = sketches.approx_frequent_values(
        items.filter(col("ingredient") != ""), "ingredient"
    )
    return inputs.matcher.flag_items(frequent)
