"""Tests for substance grouping, near misses, exposure and coverage against hand-computed results."""

from __future__ import annotations

from itertools import product

import pytest

from formulint.operators import audit, catalogs, exposure, watchlist
from formulint.operators.catalogs import A, B
from formulint.operators.matching import build_matcher
from formulint.sources import schemas
from tests.helpers import assert_rows_equal, make_df, collect_shuffle_metrics
from tests.samples import WATCHLIST_ROWS, make_listing_a, make_listing_b

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def make_listings_a_df(spark, *rows):
    return catalogs.listings_a(make_df(spark, schemas.CATALOG_A, rows))


@pytest.fixture(params=[10_000, 0], ids=["hash set", "join"])
def matcher(request, spark):
    names_df = watchlist.restricted_names(
        make_df(spark, schemas.WATCHLIST, WATCHLIST_ROWS)
    )
    return build_matcher(names_df, max_inline_names=request.param)


def test_substances_group_entries_transitively_ignoring_empty_names(spark):
    entries = [
        {"glossary_name": names} for names in ("e/d;", "a/b", "x;", "c/d", "b/c")
    ]
    watchlist_df = make_df(
        spark, schemas.WATCHLIST, [*entries, {"chemical_name": "f;e", "cmr": "note"}]
    )
    listings_df = make_listings_a_df(
        spark,
        make_listing_a("P", "['a, f']"),
        make_listing_a("P", "['c']"),
        make_listing_a(None, "['x']"),
    )
    matcher = build_matcher(watchlist.restricted_names(watchlist_df))
    substances_df = exposure.compute_substance_exposure(
        watchlist_df, listings_df, matcher
    )
    assert_rows_equal(substances_df, [("A", 6, 5, 1, 1), ("X", 1, 1, 0, 0)])


def test_near_misses_have_edit_distance_of_one_code_point(spark):
    names_df = spark.createDataFrame(
        [("AAB", 1), ("AAC", 0), ("", 0)], "ingredient string, is_cmr int"
    )
    near_misses = {
        "AB": ["AAB"],
        "AAAB": ["AAB"],
        "A😀B": ["AAB"],
        "AA": ["AAB", "AAC"],
        "AAB ": ["AAB"],
    }
    spellings = [*near_misses, "ABA", "AAB", "B", "", None, "AAB" * 1000] * 2
    ingredients_df = spark.createDataFrame(
        [("a", s) for s in spellings], "catalog string, ingredient string"
    )
    assert_rows_equal(
        audit.find_near_misses(ingredients_df, names_df),
        [
            ("a", text, name, int(name == "AAB"), 2)
            for text in near_misses
            for name in near_misses[text]
        ],
    )


def test_exposure_uses_product_brand_not_listing_brand(spark, matcher):
    listings_df = make_listings_a_df(
        spark,
        make_listing_a("P", "['Water']", brand_name="First"),
        make_listing_a("P", "['Zeta, Zeta']", brand_name="Later"),
        make_listing_a("Q", "['Zeta']", brand_name="First"),
        make_listing_a("R", "['Zeta']"),
        make_listing_a("S", "['Water']"),
    )
    assert_rows_equal(
        exposure.compute_ingredient_exposure(listings_df, A, matcher),
        [("ZETA", 1, 4, 3, 1, 75.0)],
    )


def test_pair_lift_combines_listings_of_same_product(spark, matcher):
    listings_df = make_listings_a_df(
        spark,
        make_listing_a("P", "['Beta, Beta']"),
        make_listing_a("P", "['Alpha']"),
        make_listing_a("Q", "['Alpha']"),
        make_listing_a("R", "['Water']"),
    )
    assert_rows_equal(
        exposure.compute_restricted_pair_lift(listings_df, matcher),
        [("ALPHA", "BETA", 1, 2, 1, 1.5)],
    )


def test_coverage_counts_distinct_products_and_zero_for_unmatched_names(spark, matcher):
    links_df = spark.createDataFrame(
        [("ZETA",), ("ZETA",), ("WAX",)], "ingredient string"
    )
    raw_b_df = make_df(
        spark,
        schemas.CATALOG_B,
        [make_listing_b("One", "zeta."), make_listing_b(None, "Zeta")],
    )
    listings_by_catalog = {
        A: make_listings_a_df(
            spark,
            *[make_listing_a("P", "['Zeta, Zeta']")] * 2,
            make_listing_a(None, "['Wax']"),
        ),
        B: catalogs.listings_b(raw_b_df),
    }
    coverage_df = exposure.compute_link_coverage(links_df, listings_by_catalog, matcher)
    assert_rows_equal(coverage_df, [("ZETA", 2, 1, 1, 1, 1), ("WAX", 1, 0, 0, 0, 0)])


INGREDIENT_NAMES = ["".join(letters) for letters in product("ABCDEFG", repeat=3)]


def test_product_counts_do_not_shuffle_exploded_ingredients(spark):
    rows = [make_listing_a(f"P{i}", str(INGREDIENT_NAMES[:30])) for i in range(1000)]
    counts_df = exposure.count_products_per_ingredient(
        make_listings_a_df(spark, *rows), A
    )
    assert max(size for _, size in collect_shuffle_metrics(counts_df)) <= len(rows)
    assert_rows_equal(counts_df, [(name, len(rows)) for name in INGREDIENT_NAMES[:30]])


@pytest.mark.parametrize("most_hot", [1, 20_000])
def test_products_with_many_ingredient_lists_are_counted_once(
    spark, monkeypatch, most_hot
):
    monkeypatch.setattr(exposure, "_MAX_HOT_PRODUCTS", most_hot)
    listing_counts = {"hottest": 300, "hot": 100, "repeated": 10, "single": 1}
    rows = [
        make_listing_a(key, f"['Wax, {name}']")
        for key in listing_counts
        for name in INGREDIENT_NAMES[: listing_counts[key]]
    ]
    raw_df = make_df(spark, schemas.CATALOG_A, rows)
    counts_df = exposure.count_products_per_ingredient(
        catalogs.listings_a(raw_df), A, raw_df
    )
    expected = [
        (INGREDIENT_NAMES[n], sum(n < count for count in listing_counts.values()))
        for n in range(300)
    ]
    assert_rows_equal(counts_df, [*expected, ("WAX", 4)])


def test_hot_key_ingredient_lists_are_not_aggregated_into_one_row(spark):
    rows = [make_listing_a("hot", f"['Wax, {name}']") for name in INGREDIENT_NAMES]
    counts_df = exposure.count_products_per_ingredient(
        make_listings_a_df(spark, *rows), A
    )
    product_shuffle_sizes = [
        size
        for columns, size in collect_shuffle_metrics(counts_df)
        if "product_id" in columns
    ]
    assert max(product_shuffle_sizes) == len(rows)


def test_coverage_distinguishes_blank_lists_from_empty_names(spark, matcher):
    links_df = spark.createDataFrame(
        [("",), (None,), ("WAX",), ("A B",)], "ingredient string"
    )
    rows_b = [
        make_listing_b("Blank", None),
        make_listing_b("One", " "),
        *[make_listing_b("One", "wax,,a b")] * 2,
    ]
    ingredient_lists_a = {
        "P": "['12']",
        "Q": "['Wax, 3,']",
        "R": "[]",
        "S": None,
        None: "['4']",
    }
    listings_by_catalog = {
        A: make_listings_a_df(
            spark, *(make_listing_a(*row) for row in ingredient_lists_a.items())
        ),
        B: catalogs.listings_b(make_df(spark, schemas.CATALOG_B, rows_b)),
    }
    coverage_df = exposure.compute_link_coverage(links_df, listings_by_catalog, matcher)
    assert_rows_equal(
        coverage_df.select("ingredient", "products_a", "products_b"),
        [("", 2, 0), (None, 0, 0), ("WAX", 1, 1), ("A B", 0, 1)],
    )


def test_revision_impact_includes_changed_counts_when_verdict_is_unchanged(
    spark, matcher
):
    revised_df = make_df(
        spark, schemas.WATCHLIST, [{"glossary_name": "Alpha; Zeta; Water"}]
    )
    ingredient_lists = {
        "fewer": "['Alpha, Beta']",
        "swapped": "['Beta, Water']",
        "milder": "['Zeta']",
    }
    listings_df = make_listings_a_df(
        spark, *(make_listing_a(*row) for row in ingredient_lists.items())
    )
    revised_matcher = build_matcher(watchlist.restricted_names(revised_df))
    impact_df = exposure.compute_revision_impact(
        listings_df, A, matcher, revised_matcher
    )
    assert_rows_equal(
        impact_df.drop("catalog", "brand", "product_name"),
        [
            ("fewer", 2, 1, 0, 0, "restricted", "restricted"),
            ("milder", 1, 1, 1, 0, "cmr", "restricted"),
        ],
    )
