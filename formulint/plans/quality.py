"""Data quality checks for input completeness, dropped records and possible false negatives."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from formulint.operators import (
    audit,
    catalogs,
    exposure,
    screening,
    statistics,
    updates,
    watchlist,
)
from formulint.operators.catalogs import A, B
from formulint.operators.matching import build_matcher
from formulint.plans.folders import Inputs
from formulint.runtime import map_concurrently
from formulint.sources import schemas


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile size, data types and null counts for the three raw inputs and screened catalog A."""
    inputs = Inputs(spark, data_dir)
    raw = {
        table.name: table
        for table in (schemas.WATCHLIST, schemas.CATALOG_A, schemas.CATALOG_B)
    }

    def profile(name: str) -> DataFrame:
        if name in raw:
            df = inputs.table(raw[name])
        else:
            df = screening.with_relative_risk(inputs.products(A))
        return statistics.null_counts(df).select(lit(name).alias("dataset"), "*")

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, profile, [*raw, "products_a"])
    )


def category_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List catalog A's raw categories with their sizes and screening coverage."""
    return audit.category_coverage(Inputs(spark, data_dir).table(schemas.CATALOG_A))


def dropped_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw listings excluded from the screened products, with the drop reason."""
    inputs = Inputs(spark, data_dir)
    drop_reasons = {A: catalogs.drop_reason_a(), B: catalogs.drop_reason_b()}
    return inputs.for_both(
        lambda c: audit.dropped_rows(inputs.raw(c), c, drop_reasons[c])
    )


def invalid_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog A updates that fail validation, with the rejection reason."""
    changes = Inputs(spark, data_dir).table(schemas.CATALOG_A_UPDATES)
    return updates.get_rejected_updates(changes).select(
        "update_id", "product_id", "change_kind", "reason"
    )


def missed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count possibly affected products per restricted name that catalog A's normalization masks."""
    inputs = Inputs(spark, data_dir)
    return audit.find_unmatchable_names(inputs.items(A), inputs.names)


def symmetric_matching_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog A products that gain matches if the watchlist uses the same normalization."""
    inputs = Inputs(spark, data_dir)
    revised_matcher = build_matcher(watchlist.normalize_to_letters_only(inputs.names))
    impact = exposure.compute_revision_impact(
        inputs.listings(A), A, inputs.matcher, revised_matcher
    )
    return impact.drop("catalog")


def near_miss_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unflagged ingredients at edit distance 1 from a restricted name, for review."""
    inputs = Inputs(spark, data_dir)
    items = inputs.for_both(lambda c: inputs.items(c).select(c.tag(), "ingredient"))
    return audit.find_near_misses(items, inputs.names)


def cross_catalog_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether products listed in both catalogs have consistent risk flags."""
    return audit.compare_flags_across_catalogs(*Inputs(spark, data_dir).both_products())
