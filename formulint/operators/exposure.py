"""Exposure metrics: which restricted ingredients drive verdicts and how widely they are used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    exists,
    explode,
    explode_outer,
    expr,
    flatten,
    isnotnull,
    lit,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from formulint.functions.generators import explode_computed
from formulint.functions.numbers import flag, percent
from formulint.operators.catalogs import A, Catalog
from formulint.operators.components import connected_components
from formulint.operators.cooccurrence import count_cooccurrences
from formulint.operators.joins import lookup_join
from formulint.operators.matching import Matcher
from formulint.operators.screening import (
    count_hits,
    first_known,
    aggregate_listings,
    classify_risk,
)
from formulint.operators.watchlist import explode_entry_names
from formulint.runtime import checkpoint

LIST_SEPARATOR = " | "

# A product is a hot key if its listing count exceeds the threshold and ranks in the top
# _MAX_HOT_PRODUCTS. Any other product has few listings, or at most 1/_MAX_HOT_PRODUCTS of them all.
_HOT_PRODUCT_LISTING_THRESHOLD = 64
_MAX_HOT_PRODUCTS = 20_000


def _match_keyed_listings(
    listings: DataFrame, catalog: Catalog, matcher: Matcher
) -> DataFrame:
    return matcher.find_hits(listings.filter(catalog.has_key()), ["row_id"])


def _explode_hits() -> Column:
    return explode_computed("restricted_hits").alias("ingredient")


def compute_ingredient_exposure(
    listings: DataFrame, catalog: Catalog, matcher: Matcher
) -> DataFrame:
    """Compute occurrence, product and brand counts and product share per matched ingredient."""
    hits_df = checkpoint(
        _match_keyed_listings(listings, catalog, matcher).select(
            "row_id",
            *catalog.key,
            col(catalog.brand).alias("listed_brand"),
            "restricted_hits",
        )
    )
    products_df = hits_df.groupBy(*catalog.key).agg(
        first_known("listed_brand").alias("product_brand")
    )
    counts_df = (
        hits_df.select(*catalog.key, _explode_hits())
        .groupBy(*catalog.key, "ingredient")
        .count()
    )
    exposure_df = (
        counts_df.join(products_df, list(catalog.key))
        .groupBy("ingredient")
        .agg(
            F.sum("count").alias("occurrence_count"),
            count("*").alias("product_count"),
            count_distinct("product_brand").alias("brand_count"),
        )
    )
    total_products = products_df.agg(count("*")).scalar()
    return matcher.flag_items(exposure_df).select(
        "ingredient",
        col("cmr").alias("is_cmr"),
        "occurrence_count",
        "product_count",
        "brand_count",
        percent(col("product_count"), total_products).alias("product_pct"),
    )


def build_product_findings(
    listings_a: DataFrame, watchlist: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return each product's restricted ingredients, with their hazard notes and permitted uses."""

    def concat_distinct(col_name: str) -> Column:
        values = array_join(sort_array(collect_set(col_name)), LIST_SEPARATOR)
        return when(count(col_name) > 0, values)

    details_df = watchlist.groupBy("ingredient").agg(
        flag(count("cmr") > 0).alias("is_cmr"),
        concat_distinct("cmr").alias("cmr_notes"),
        concat_distinct("product_type").alias("permitted_uses"),
    )
    counts_df = (
        _match_keyed_listings(listings_a, A, matcher)
        .select("product_id", _explode_hits())
        .groupBy("product_id", "ingredient")
        .agg(count("*").alias("occurrence_count"))
    )
    return lookup_join(counts_df, details_df, ["ingredient"]).select(
        *counts_df.columns, "is_cmr", "cmr_notes", "permitted_uses"
    )


def compute_restricted_pair_lift(listings_a: DataFrame, matcher: Matcher) -> DataFrame:
    """Compute ``lift`` for restricted names that co-occur in a product; 1 means independence."""
    hits_df = _match_keyed_listings(listings_a, A, matcher).select(
        "product_id",
        explode_outer(array_distinct("restricted_hits")).alias("ingredient"),
    )
    # Each set is bounded by the watchlist size, regardless of the product's listing count.
    products_df = checkpoint(
        hits_df.groupBy("product_id").agg(collect_set("ingredient").alias("names"))
    )
    matrix_df = checkpoint(
        count_cooccurrences(products_df, "names").toDF(
            "ingredient_a", "ingredient_b", "pair_count"
        )
    )
    on_diagonal = col("ingredient_a") == col("ingredient_b")
    marginals_df = matrix_df.filter(on_diagonal).select("ingredient_a", "pair_count")
    expected = col("count_a") / products_df.agg(count("*")).scalar() * col("count_b")
    return (
        matrix_df.filter(~on_diagonal)
        .join(marginals_df.toDF("ingredient_a", "count_a"), "ingredient_a")
        .join(marginals_df.toDF("ingredient_b", "count_b"), "ingredient_b")
        .select(
            *matrix_df.columns,
            "count_a",
            "count_b",
            (col("pair_count") / expected).alias("lift"),
        )
    )


def compute_substance_exposure(
    sheet: DataFrame, listings_a: DataFrame, matcher: Matcher
) -> DataFrame:
    """Group names transitively linked by watchlist entries, and count the products per group.

    Each group is a substance, identified by its lexicographically smallest name.
    """
    names_df = (
        explode_entry_names(sheet)
        .filter(col("ingredient") != "")
        .select("row_id", "ingredient")
    )
    names_df = checkpoint(names_df)

    # Entries are the graph nodes. Linking each to the first entry with the same name keeps the edge
    # count linear, whereas linking all entries that share a name would be quadratic.
    first_entries_df = names_df.groupBy("ingredient").agg(
        F.min("row_id").alias("first_entry")
    )
    edges_df = names_df.join(first_entries_df, "ingredient").select(
        "row_id", "first_entry"
    )
    components_df = connected_components(edges_df).toDF("row_id", "component")
    members_df = checkpoint(
        matcher.flag_items(names_df)
        .join(components_df, "row_id", "left")
        .withColumn("component", coalesce("component", "row_id"))
    )

    substances_df = members_df.groupBy("component").agg(
        F.min("ingredient").alias("substance"),
        count_distinct("ingredient").alias("name_count"),
        count_distinct("row_id").alias("entry_count"),
        F.max("cmr").alias("is_cmr"),
    )
    hits_df = _match_keyed_listings(listings_a, A, matcher).select(
        "product_id", _explode_hits()
    )
    exposure_df = (
        lookup_join(
            hits_df,
            members_df.select("ingredient", "component").distinct(),
            ["ingredient"],
        )
        .groupBy("component")
        .agg(count_distinct("product_id").alias("product_count"))
    )
    return (
        substances_df.join(exposure_df, "component", "left").drop("component").fillna(0)
    )


def count_products_per_ingredient(
    listings: DataFrame, catalog: Catalog, raw: DataFrame | None = None
) -> DataFrame:
    """Count the products containing each non-null ingredient, restricted or not.

    Lists are shuffled by product key as comma-separated strings rather than exploded rows, and each
    task then counts the names for its own products. The lists of a hot product are kept in separate
    groups to avoid skew, so only its names need a distinct count. Pass the ``raw`` catalog to
    detect hot products without parsing ingredient lists.
    """
    key = list(catalog.key)
    names = col("ingredients")
    ingredient_text = when(exists(names, isnotnull), array_join(names, ","))
    lists_df = listings.filter(catalog.has_key()).select(
        *key, ingredient_text.alias("text")
    )
    hot_products_df = broadcast(_find_hot_products(raw or listings, catalog))
    grouped_df = (
        lists_df.join(hot_products_df, key, "left")
        .groupBy(*key, when(col("is_hot"), xxhash64("text")).alias("part"))
        .agg(collect_set("text").alias("texts"))
    )
    all_names = flatten(transform("texts", lambda text: split(text, ",")))
    exploded_df = grouped_df.select(
        when(col("part").isNotNull(), struct(*key)).alias("hot_product"),
        explode(array_distinct(all_names)).alias("ingredient"),
    )
    product_count = count_if(col("hot_product").isNull()) + count_distinct(
        "hot_product"
    )
    return exploded_df.groupBy("ingredient").agg(
        product_count.alias(f"products_{catalog.label}")
    )


def _find_hot_products(df: DataFrame, catalog: Catalog) -> DataFrame:
    counts_df = df.filter(catalog.has_key()).groupBy(*catalog.key).count()
    hot_df = counts_df.filter(col("count") > _HOT_PRODUCT_LISTING_THRESHOLD).orderBy(
        desc("count"), *catalog.key
    )
    return hot_df.limit(_MAX_HOT_PRODUCTS).select(
        *catalog.key, lit(True).alias("is_hot")
    )


def compute_link_coverage(
    links: DataFrame,
    listings: dict[Catalog, DataFrame],
    matcher: Matcher,
    raw: dict[Catalog, DataFrame] | None = None,
) -> DataFrame:
    """Return each scraped ingredient's page count, watchlist status and product count per catalog.

    Each side is aggregated before joining, so common ingredients do not cause skew. ``raw`` holds
    the source catalogs of the listings, for ``count_products_per_ingredient``.
    """
    page_counts_df = links.groupBy("ingredient").agg(count("*").alias("page_count"))
    coverage_df = matcher.flag_items(page_counts_df).withColumnsRenamed(
        {"restricted_ingredient": "is_restricted", "cmr": "is_cmr"}
    )
    for catalog, df in listings.items():
        counts_df = count_products_per_ingredient(
            df, catalog, raw[catalog] if raw else None
        )
        coverage_df = coverage_df.join(counts_df, "ingredient", "left")
    return coverage_df.fillna(0)


def compute_revision_impact(
    listings: DataFrame, catalog: Catalog, old_matcher: Matcher, new_matcher: Matcher
) -> DataFrame:
    """Return products whose counts differ between two watchlist versions, parsing lists once."""
    old_cols = ["old_restricted_count", "old_cmr_count"]
    new_cols = ["new_restricted_count", "new_cmr_count"]
    counts_df = count_hits(
        count_hits(listings, old_matcher, names=old_cols), new_matcher, names=new_cols
    )
    changed_df = aggregate_listings(counts_df, catalog, [*old_cols, *new_cols]).filter(
        array(*old_cols) != array(*new_cols)
    )
    return changed_df.select(
        catalog.tag(),
        (
            "product_id"
            if "product_id" in catalog.key
            else expr("string(NULL) AS product_id")
        ),
        col(catalog.brand).alias("brand"),
        "product_name",
        *(name for pair in zip(old_cols, new_cols) for name in pair),
        classify_risk(*map(col, old_cols)).alias("old_verdict"),
        classify_risk(*map(col, new_cols)).alias("new_verdict"),
    )
