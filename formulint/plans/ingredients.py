"""Queries for analyzing restricted ingredients and screening additional sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formulint.operators import exposure, screening, watchlist
from formulint.operators.catalogs import CATALOGS, A, Catalog
from formulint.operators.matching import build_matcher
from formulint.plans.folders import Inputs, SharedInputs
from formulint.runtime import map_concurrently
from formulint.sources import feed, landed_csv, schemas


def watchlist_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct restricted names with a CMR flag and the restricted and CMR totals."""
    return watchlist.with_name_counts(Inputs(spark, data_dir).names)


def flag_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ingredient occurrence in both catalogs with restricted and CMR flags."""
    inputs = Inputs(spark, data_dir)

    def select_items(catalog: Catalog) -> DataFrame:
        return inputs.items(catalog).select(
            catalog.tag(), "row_id", "item_no", "ingredient"
        )

    return inputs.matcher.flag_items(inputs.for_both(select_items))


def ingredient_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products and brands that use each restricted ingredient, per catalog."""
    inputs = Inputs(spark, data_dir)

    def compute_exposure(catalog: Catalog) -> DataFrame:
        df = exposure.compute_ingredient_exposure(
            inputs.listings(catalog), catalog, inputs.matcher
        )
        return df.select(catalog.tag(), "*")

    return inputs.for_both(compute_exposure)


def product_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restricted ingredients, hazard notes and uses behind catalog A's verdicts."""
    inputs = Inputs(spark, data_dir)
    return exposure.build_product_findings(
        inputs.listings(A), inputs.watchlist, inputs.matcher
    )


def restricted_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of restricted ingredient pairs that co-occur in catalog A's products."""
    inputs = Inputs(spark, data_dir)
    return exposure.compute_restricted_pair_lift(inputs.listings(A), inputs.matcher)


def substance_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group watchlist synonyms into substances and count catalog A's products per substance."""
    inputs = Inputs(spark, data_dir)
    return exposure.compute_substance_exposure(
        inputs.sheet, inputs.listings(A), inputs.matcher
    )


def scraped_ingredient_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scraped ingredient's restricted status and product count per catalog."""
    inputs = SharedInputs(spark, data_dir)
    listings = dict(zip(CATALOGS, map_concurrently(spark, inputs.listings, CATALOGS)))
    raw = {catalog: inputs.raw(catalog) for catalog in CATALOGS}
    return exposure.compute_link_coverage(
        inputs.ingredient_links(), listings, inputs.matcher, raw
    )


def watchlist_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products in both catalogs whose findings change under the revised watchlist."""
    inputs = Inputs(spark, data_dir)
    new_matcher = build_matcher(
        watchlist.restricted_names(inputs.table(schemas.REVISED_WATCHLIST))
    )

    def compute_impact(catalog: Catalog) -> DataFrame:
        listings = inputs.listings(catalog)
        return exposure.compute_revision_impact(
            listings, catalog, inputs.matcher, new_matcher
        )

    return inputs.for_both(compute_impact)


def screen_feed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feed product as CMR, restricted, clear or lacking a usable ingredient list."""
    inputs = Inputs(spark, data_dir)
    products = feed.explode_products(inputs.feed_pages())
    texts = products.select(*feed.PRODUCT_KEY, "barcode", "ingredients_text")
    return screening.screen_texts(
        texts, "ingredients_text", feed.PRODUCT_KEY, inputs.matcher
    )


def screen_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each listing in the landed catalog files before it is loaded into catalog B."""
    inputs = Inputs(spark, data_dir)
    key_columns = ("file_id", "record_no")
    listings = landed_csv.extract_listings(inputs.catalog_files())
    texts = listings.select(*key_columns, "brand", "product_name", "ingredients")
    return screening.screen_texts(texts, "ingredients", key_columns, inputs.matcher)
