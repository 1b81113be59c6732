"""Data quality checks for records that screening excludes or may misclassify."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    transform,
    xxhash64,
)

from formulint.functions.generators import select_where
from formulint.functions.ingredients import letters_only_name
from formulint.functions.reuse import accepts_names
from formulint.functions.text import fold
from formulint.operators.catalogs import (
    SCREENED_CATEGORIES,
    A,
    B,
    Catalog,
    CategoryScope,
)
from formulint.operators.joins import lookup_join, salted_join
from formulint.operators.screening import FLAG_COLUMNS
from formulint.runtime import checkpoint


def category_coverage(
    raw_a: DataFrame, scope: CategoryScope = SCREENED_CATEGORIES
) -> DataFrame:
    """Count catalog A listings per category pair and flag the pairs in scope for screening."""
    return (
        raw_a.groupBy("primary_category", "secondary_category")
        .agg(count("*").alias("listing_count"))
        .withColumn("in_scope", scope.keeps_primary() & scope.keeps_secondary())
    )


def dropped_rows(raw: DataFrame, catalog: Catalog, reason: Column) -> DataFrame:
    """Return the catalog, row ID and drop reason of each raw row with a non-null ``reason``."""
    return raw.select(catalog.tag(), "row_id", select_where(reason).alias("reason"))


def find_unmatchable_names(items_a: DataFrame, names: DataFrame) -> DataFrame:
    """Find restricted names whose normalized form occurs in catalog A but not in the watchlist."""
    names = checkpoint(names)
    normalized_df = names.select(
        col("ingredient").alias("watchlist_name"),
        letters_only_name("ingredient").alias("cleaned_name"),
        "is_cmr",
    )
    watchlist_df = names.select(col("ingredient").alias("cleaned_name"))
    unmatched_df = normalized_df.filter(col("cleaned_name") != "").join(
        watchlist_df, "cleaned_name", "left_anti"
    )

    items_df = items_a.filter(A.has_key()).selectExpr(
        "product_id", "ingredient AS cleaned_name"
    )
    counts_df = (
        lookup_join(
            items_df, unmatched_df.select("cleaned_name").distinct(), ["cleaned_name"]
        )
        .groupBy("cleaned_name")
        .agg(
            count("*").alias("occurrence_count"),
            count_distinct("product_id").alias("product_count"),
        )
    )
    return unmatched_df.join(counts_df, "cleaned_name").select(
        *normalized_df.columns, "occurrence_count", "product_count"
    )


def find_near_misses(items: DataFrame, names: DataFrame) -> DataFrame:
    """Find unmatched spellings at Levenshtein distance 1 from a watchlist name.

    Such strings become equal after deleting at most one character from each. Joining on these
    deletion variants finds every pair without a cross join.
    """
    names = checkpoint(
        names.filter(col("ingredient") != "").toDF("watchlist_name", "is_cmr")
    )
    max_name_length = names.agg(F.max(length("watchlist_name"))).first()[0] or 0
    spellings_df = (
        items.filter(length("ingredient").between(1, max_name_length + 1))
        .groupBy("catalog", "ingredient")
        .agg(count("*").alias("occurrence_count"))
        .join(
            names.select(col("watchlist_name").alias("ingredient")),
            "ingredient",
            "left_anti",
        )
    )
    candidates_df = lookup_join(
        spellings_df.withColumn(
            "variant", explode(_deletion_variant_hashes("ingredient"))
        ),
        names.withColumn(
            "variant", explode(_deletion_variant_hashes("watchlist_name"))
        ),
        ["variant"],
    )
    return (
        candidates_df.filter(levenshtein("ingredient", "watchlist_name") == 1)
        .select("catalog", "ingredient", "watchlist_name", "is_cmr", "occurrence_count")
        .distinct()
    )


@accepts_names
def _deletion_variant_hashes(text: Column) -> Column:
    """Hash each single-character deletion of ``text``, followed by the unmodified text."""
    positions = sequence(lit(1), length(text) + 1)
    return transform(positions, lambda pos: xxhash64(overlay(text, lit(""), pos, 1)))


def compare_flags_across_catalogs(
    products_a: DataFrame, products_b: DataFrame
) -> DataFrame:
    """Compare the flags of products matched on brand and name, ignoring case and accents."""

    def prepare_for_join(products: DataFrame, catalog: Catalog) -> DataFrame:
        return products.select(
            fold(catalog.brand).alias("any_brand"),
            fold("product_name").alias("any_name"),
            *catalog.key,
            col("restricted_ingredient_count").alias(
                f"restricted_count_{catalog.label}"
            ),
            col("cmr_count").alias(f"cmr_count_{catalog.label}"),
            array(*FLAG_COLUMNS).alias(f"flags_{catalog.label}"),
        )

    left_df = checkpoint(prepare_for_join(products_a, A))
    pairs_df = salted_join(
        left_df, prepare_for_join(products_b, B), ["any_brand", "any_name"]
    )
    return pairs_df.select(
        *A.key,
        *B.key,
        "restricted_count_a",
        "cmr_count_a",
        "restricted_count_b",
        "cmr_count_b",
        (col("flags_a") == col("flags_b")).alias("flags_agree"),
    )
