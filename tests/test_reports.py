"""Tests for thresholds, tie-breaking, rounding and text normalization in the standard reports."""

from __future__ import annotations

from formulint.operators import audit, reports, summaries
from formulint.plans.reporting import register_views
from tests.helpers import assert_rows_equal, make_products_df


def test_risk_by_type_requires_more_than_ten_products_and_rounds_half_up(spark):
    small_group = [{"product_type": "Men"}] * 10
    large_group = [{"product_type": "Hair"}] * 15 + [
        {"product_type": "Hair", "cmr_count": 2}
    ]
    report_df = reports.risk_by_type(
        make_products_df(spark, "a", small_group + large_group)
    )
    assert_rows_equal(report_df, [("Hair", 16, 0.13, 0.13, 1, 1, 6.3, 6.3, 2)])


def test_high_risk_requires_rating_and_price_above_fifty(spark):
    cases = [(50.0, 4.0), (50.5, 4.0), (None, 4.0), (99.0, None)]
    rows = [
        {"cmr_count": 1, "price_usd": price, "rating": rating}
        for price, rating in cases
    ]
    assert_rows_equal(
        reports.high_risk(make_products_df(spark, "a", rows)).select("price_usd"),
        [(50.5,)],
    )


def test_brand_sort_ignores_case_and_accents_but_not_whitespace(spark):
    brands = [
        None,
        " z",
        "&Co",
        "9",
        "Acqua",
        "adwoa",
        "AÉRIN",
        "aerin",
        "aerin ",
        "Aerina",
    ]
    products_df = make_products_df(
        spark, "a", [{"brand_name": brand} for brand in brands]
    )
    head_df = reports.catalog_head(products_df.repartition(4))
    assert [row.brand_name for row in head_df.collect()] == brands


def test_top_n_reports_break_ties_by_product_id(spark):
    rows = [{"restricted_ingredient_count": count} for count in (0, 5, 5, 9, 5, 0)]
    products_df = make_products_df(spark, "a", rows).repartition(4)
    for report_fn in (reports.most_restricted, reports.above_average):
        assert [row.product_id for row in report_fn(products_df, 3).collect()] == [
            "P0003",
            "P0001",
            "P0002",
        ]


def test_above_average_is_empty_when_all_counts_are_equal(spark):
    assert reports.above_average(
        make_products_df(spark, "a", [{"cmr_count": 3}] * 4)
    ).isEmpty()


def test_compare_by_brand_merges_spelling_variants_and_rounds_by_price_type(spark):
    prices = [86] * 3 + [87] * 5
    spellings = ["Élan", "élan", "Elan", "ELAN"] * 2
    rows_a = [
        {"brand_name": name, "price_usd": float(p)}
        for name, p in zip(spellings, prices)
    ]
    a_df = make_products_df(
        spark, "a", [*rows_a, {"brand_name": "Elan "}, {"brand_name": None}]
    )
    b_df = make_products_df(
        spark, "b", [{"brand": "ÉLAN", "price": price} for price in prices]
    )
    assert_rows_equal(
        reports.compare_by_brand(a_df, b_df), [("ELAN", 8, 0.0, 86.62, 8, 0.0, 86.63)]
    )


def test_top_brands_keeps_null_brand_and_handles_extreme_prices(spark):
    rows = [
        {"brand_name": None, "cmr_count": 1},
        {"brand_name": "Huge", "cmr_count": 1, "price_usd": 1e30},
        {"brand_name": "Safe", "price_usd": 1.0},
    ]
    top_brands_df = reports.top_brands(make_products_df(spark, "a", rows))
    assert_rows_equal(
        top_brands_df, [(None, 1, 1, 1, None), ("Huge", 1, 1, 1, 1e30)], ordered=True
    )


def test_compare_by_type_matches_subtypes_only_when_mapped_to_broad_types(spark):
    a_df = make_products_df(spark, "a", [{"product_type": "Skincare"}])
    subtypes = ["Eye cream", "CLÉANSER", "Lip Balm", None]
    b_df = make_products_df(spark, "b", [{"product_type": name} for name in subtypes])
    assert reports.compare_by_type(a_df, b_df).isEmpty()
    comparison_df = reports.compare_by_type(a_df, b_df, reports.BROAD_TYPES)
    assert_rows_equal(comparison_df, [("Skincare", 1, 0.0, None, 2, 0.0, None)])


def test_price_band_upper_bounds_are_inclusive(spark):
    expected_bands = {
        None: None,
        -1.0: None,
        0.0: None,
        20.0: 1,
        20.01: 2,
        1000.0: 5,
        1001.0: None,
    }
    banded_df = summaries.with_price_band(
        make_products_df(spark, "a", [{"price_usd": p} for p in expected_bands])
    )
    assert_rows_equal(banded_df.select("price_usd", "band_no"), expected_bands.items())


def test_cross_catalog_check_matches_every_case_and_accent_variant(spark):
    a_df = make_products_df(
        spark, "a", [{"brand_name": "Élan", "product_name": "Gel", "cmr_count": 1}]
    )
    b_df = make_products_df(
        spark,
        "b",
        [
            {"brand": "ELAN", "product_name": "GEL", "cmr_count": 2},
            {"brand": "elan", "product_name": "gel"},
            {"brand": "ELAN", "product_name": "Gel "},
        ],
    )
    comparison_df = audit.compare_flags_across_catalogs(a_df, b_df).select(
        "brand", "flags_agree"
    )
    assert_rows_equal(comparison_df, [("ELAN", True), ("elan", False)])


def test_sql_views_ignore_case_and_accents(spark, small_data):
    register_views(spark, small_data)
    count_sql = "SELECT count(*) FROM products_a WHERE product_type = :name"
    variant_count, exact_count = (
        spark.sql(count_sql, {"name": name}).first()[0] for name in ("HÁIR", "Hair")
    )
    assert variant_count == exact_count > 0
