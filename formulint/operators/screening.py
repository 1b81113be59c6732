"""Aggregate listings into one screened row per product.

Ingredient matches are counted per listing, and only those counts are aggregated. Screening a
catalog therefore takes one scan and one shuffle of narrow rows, with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit, min_by, when

from formulint.functions.ingredients import (
    is_placeholder_list,
    plain_list_pieces,
    without_placeholders,
)
from formulint.functions.numbers import flag_positive, percent, total
from formulint.functions.reuse import accepts_names
from formulint.operators.catalogs import Catalog
from formulint.operators.matching import Matcher
from formulint.runtime import checkpoint

COUNT_COLUMNS = ("restricted_ingredient_count", "cmr_count")
FLAG_COLUMNS = ("has_restricted_ingredient", "has_cmr")
RELATIVE_RISK_COLUMNS = ("restricted_pct", "cmr_pct")


def count_hits(
    listings: DataFrame,
    matcher: Matcher,
    id_cols: Sequence[str] = ("row_id",),
    names: Sequence[str] = COUNT_COLUMNS,
) -> DataFrame:
    """Add each listing's restricted and CMR occurrence counts as the columns given in ``names``."""
    hit_cols = ("restricted_hits", "cmr_hits")
    counts = {name: _size(hit_col) for name, hit_col in zip(names, hit_cols)}
    return matcher.find_hits(listings, id_cols).withColumns(counts).drop(*hit_cols)


@accepts_names
def _size(array: Column) -> Column:
    return array_size(array).cast("long")


@accepts_names
def first_known(value: Column) -> Column:
    """Aggregate to a column's first non-null value in file order."""
    return min_by(value, when(value.isNotNull(), col("row_id")))


def aggregate_listings(
    listings: DataFrame,
    catalog: Catalog,
    sum_cols: Sequence[str] = (),
    reviews_once: bool = False,
) -> DataFrame:
    """Aggregate listings into one row per product, summing ``sum_cols``.

    ``rating`` is averaged and ``reviews`` is summed over ingredient occurrences, so both are
    weighted by list length; set ``reviews_once`` for the unweighted review count. Every other
    attribute takes its first non-null value. Listings without a key are dropped.
    """
    agg_overrides = {"rating": _item_weighted_mean("rating")}
    if not reviews_once:
        agg_overrides["reviews"] = total(col("reviews") * col("item_count"))
    return (
        listings.filter(catalog.has_key())
        .groupBy(*catalog.key)
        .agg(
            *(
                agg_overrides.get(name, first_known(name)).alias(name)
                for name in catalog.attributes
            ),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
    )


@accepts_names
def _item_weighted_mean(value: Column) -> Column:
    """Compute the mean weighted by ``item_count``.

    If all listings have the same value, return it unchanged to avoid floating-point error.
    """
    weight = when(value.isNotNull(), col("item_count"))
    mean = F.sum(value * weight) / F.sum(weight)
    return when(F.min(value) == F.max(value), F.min(value)).otherwise(mean)


def screen(
    listings: DataFrame, catalog: Catalog, matcher: Matcher, reviews_once: bool = False
) -> DataFrame:
    """Return one row per product with its attributes, occurrence counts and 0/1 risk flags."""
    return with_flags(
        aggregate_listings(
            count_hits(listings, matcher), catalog, COUNT_COLUMNS, reviews_once
        )
    )


def with_flags(df: DataFrame) -> DataFrame:
    """Derive ``has_restricted_ingredient`` and ``has_cmr`` from the two count columns."""
    return df.withColumns(
        {
            name: flag_positive(count_col)
            for name, count_col in zip(FLAG_COLUMNS, COUNT_COLUMNS)
        }
    )


def with_relative_risk(products: DataFrame) -> DataFrame:
    """Add each count as a percentage of its column maximum, or null if the maximum is 0.

    The maxima are collected by an ``Observation`` during checkpointing to avoid an extra scan.
    """
    observation = Observation()
    checkpointed_df = checkpoint(
        products.observe(observation, *(F.max(c).alias(c) for c in COUNT_COLUMNS))
    )
    max_counts = observation.get
    return checkpointed_df.withColumns(
        {
            name: percent(col(count_col), lit(max_counts[count_col] or 0))
            for name, count_col in zip(RELATIVE_RISK_COLUMNS, COUNT_COLUMNS)
        }
    )


def classify_risk(restricted_count: Column, cmr_count: Column) -> Column:
    """Return the most severe applicable risk level: ``cmr``, ``restricted`` or ``clear``."""
    return (
        when(cmr_count > 0, "cmr")
        .when(restricted_count > 0, "restricted")
        .otherwise("clear")
    )


def screen_texts(
    df: DataFrame, text_col: str, id_cols: Sequence[str], matcher: Matcher
) -> DataFrame:
    """Screen each row's comma-separated ingredients independently, using catalog B's cleaning rules.

    Replaces ``text_col`` with ``ingredient_count``, the two risk counts and a ``verdict``. Rows with
    no usable ingredients get the verdict ``no_list``, so missing data is not reported as clear.
    """
    valid_text = when(~is_placeholder_list(text_col), col(text_col))
    passthrough_cols = [name for name in df.columns if name != text_col]
    listings_df = df.select(
        *passthrough_cols,
        without_placeholders(plain_list_pieces(valid_text)).alias("ingredients"),
    )
    ingredient_count = _size("ingredients")
    verdict = when(ingredient_count == 0, "no_list").otherwise(
        classify_risk(*map(col, COUNT_COLUMNS))
    )
    return count_hits(listings_df, matcher, id_cols).select(
        *passthrough_cols,
        ingredient_count.alias("ingredient_count"),
        *COUNT_COLUMNS,
        verdict.alias("verdict"),
    )
