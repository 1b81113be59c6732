"""Parsers for the two product catalogs.

A *listing* is one raw row with its ingredient text parsed into the array ``ingredients``, whose
length is ``item_count``. An *item* is one element of that array, exploded into its own row.
Screening operates on listings to avoid shuffling the roughly 30x as many item rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    coalesce,
    col,
    lit,
    transform,
    when,
)

from formulint.functions.generators import posexplode_computed, select_where
from formulint.functions.ingredients import (
    is_placeholder_list,
    is_placeholder_name,
    letters_only_names,
    piece_count,
    plain_list_pieces,
    without_placeholders,
)
from formulint.functions.literals import is_empty_list, is_filled_list, join_list
from formulint.functions.numbers import nan_to_null
from formulint.functions.reuse import built_once
from formulint.functions.text import strip, title_case


@dataclass(frozen=True)
class Catalog:
    """The product key and attribute columns of a catalog."""

    label: str
    key: tuple[str, ...]
    attributes: tuple[str, ...]
    brand: str
    price: str

    @built_once
    def has_key(self) -> Column:
        """Return true for rows whose product key columns are all non-null."""
        return reduce(and_, (col(name).isNotNull() for name in self.key))

    def tag(self) -> Column:
        """Return the label as a ``catalog`` column, for results that combine both catalogs."""
        return lit(self.label).alias("catalog")


A = Catalog(
    label="a",
    key=("product_id",),
    attributes=(
        "product_name",
        "brand_name",
        "product_type",
        "price_usd",
        "rating",
        "reviews",
        "loves_count",
    ),
    brand="brand_name",
    price="price_usd",
)

B = Catalog(
    label="b",
    key=("brand", "product_name"),
    attributes=("product_type", "price", "rating"),
    brand="brand",
    price="price",
)

CATALOGS = (A, B)


@dataclass(frozen=True)
class CategoryScope:
    """The catalog A categories to screen. Category names must match exactly."""

    primary: tuple[str, ...]
    excluded_secondary: tuple[str, ...]

    @built_once
    def keeps_primary(self) -> Column:
        """Return false for a null or out-of-scope primary category."""
        return coalesce(col("primary_category").isin(*self.primary), lit(False))

    @built_once
    def keeps_secondary(self) -> Column:
        """Return false for an excluded secondary category. Nulls are kept."""
        secondary = col("secondary_category")
        return secondary.isNull() | ~secondary.isin(*self.excluded_secondary)

    @built_once
    def keeps(self) -> Column:
        """Combine both filters in a form that allows predicate pushdown. Null counts as false."""
        return col("primary_category").isin(*self.primary) & self.keeps_secondary()


# Primary categories of formulated products, excluding secondary categories that have no formulas.
SCREENED_CATEGORIES = CategoryScope(
    primary=(
        "Fragrance",
        "Bath & Body",
        "Hair",
        "Makeup",
        "Skincare",
        "Men",
        "Mini Size",
        "Gifts",
    ),
    excluded_secondary=(
        "Brushes & Applicators",
        "Candles & Home Scents",
        "Beauty Supplements",
        "Tools",
    ),
)


def listings_a(
    raw: DataFrame,
    scope: CategoryScope = SCREENED_CATEGORIES,
    carried: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Return the in-scope catalog A listings that have a parseable, non-empty ingredient list."""
    ingredient_text = select_where(join_list("ingredients"))
    return _parse_a(raw.filter(scope.keeps()), carried, ingredient_text)


def listings_a_with_unscreened(
    df: DataFrame, carried: Sequence[str], scope: CategoryScope = SCREENED_CATEGORIES
) -> DataFrame:
    """Like ``listings_a``, but keep rows that cannot be screened, with a null ``item_count``."""
    return _parse_a(df, carried, when(scope.keeps(), join_list("ingredients")))


def _parse_a(
    df: DataFrame, carried: Sequence[str], ingredient_text: Column
) -> DataFrame:
    projected_df = df.select(
        *carried,
        "product_id",
        "product_name",
        "brand_name",
        col("primary_category").alias("product_type"),
        *(nan_to_null(name).alias(name) for name in ("price_usd", "rating", "reviews")),
        "loves_count",
        ingredient_text.alias("ingredients"),
    )
    # Count commas rather than cleaned names so Spark can skip cleaning when only counts are used.
    return projected_df.withColumns(
        {
            "ingredients": letters_only_names("ingredients"),
            "item_count": piece_count("ingredients"),
        }
    )


def items_a(raw: DataFrame, scope: CategoryScope = SCREENED_CATEGORIES) -> DataFrame:
    """Explode catalog A into one row per ingredient occurrence, numbered within its listing."""
    exploded_names = posexplode_computed("ingredients").alias("place", "name")
    items_df = listings_a(raw, scope).select("*", exploded_names)
    return items_df.select(
        "row_id",
        (col("place") + 1).alias("item_no"),
        "product_id",
        "product_name",
        "brand_name",
        "product_type",
        col("name").alias("ingredient"),
        "price_usd",
        "rating",
        "reviews",
        "loves_count",
    )


def drop_reason_a(scope: CategoryScope = SCREENED_CATEGORIES) -> Column:
    """Return the reason a raw catalog A row is dropped, or null if it maps to a product."""
    text = col("ingredients")
    return (
        when(text.isNull(), "no_ingredients")
        .when(~scope.keeps_primary(), "primary_category")
        .when(~scope.keeps_secondary(), "secondary_category")
        .when(is_empty_list(text), "empty_list")
        .when(~is_filled_list(text), "bad_list")
        .when(~A.has_key(), "no_key")
    )


def listings_b(raw: DataFrame) -> DataFrame:
    """Return catalog B listings, excluding those with only placeholders that refer to a website.

    A blank list is kept as a single null ingredient, so the product counts as screened and clear.
    """
    valid_names = select_where(
        without_placeholders("pieces"), lambda names: array_size(names) > 0
    )
    return (
        _split_ingredients_b(raw)
        .withColumn("ingredients", valid_names)
        .withColumn("item_count", array_size("ingredients"))
        .drop("pieces")
    )


def items_b(raw: DataFrame) -> DataFrame:
    """Explode catalog B into ingredient occurrences. Placeholders leave gaps in ``item_no``."""
    items_df = _split_ingredients_b(raw).select(
        "*", posexplode_computed("pieces").alias("place", "name")
    )
    return items_df.filter(~is_placeholder_name("name")).select(
        "row_id",
        (col("place") + 1).alias("item_no"),
        "brand",
        "product_name",
        "product_type",
        col("name").alias("ingredient"),
        "price",
        "rating",
    )


def drop_reason_b() -> Column:
    """Return the reason a raw catalog B row is dropped, or null if it maps to a product."""
    text = col("ingredients")
    all_placeholders = array_min(
        transform(plain_list_pieces(text), is_placeholder_name)
    )
    has_no_items = is_placeholder_list(text) | all_placeholders
    return when(has_no_items, "placeholder").when(~B.has_key(), "no_key")


def parse_ingredient_lists(raw: DataFrame, catalog: Catalog) -> DataFrame:
    """Parse a catalog's ingredient text, the expensive step shared by its listings and items."""
    return listings_a(raw) if catalog == A else _split_ingredients_b(raw)


def _split_ingredients_b(raw: DataFrame) -> DataFrame:
    parsed_df = raw.filter(~is_placeholder_list("ingredients")).select(
        "row_id",
        "brand",
        "product_name",
        strip(title_case("type_label")).alias("product_type"),
        "price",
        nan_to_null("rank_score").alias("rating"),
        plain_list_pieces("ingredients").alias("pieces"),
    )
    tokens = col("pieces")
    fallback = array(lit(None).cast("string"))
    return parsed_df.withColumn(
        "pieces", when(array_size(tokens) > 0, tokens).otherwise(fallback)
    )
