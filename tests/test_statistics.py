"""Test exact and approximate statistics against reference results and on edge cases."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from formulint.operators import sketches, statistics
from formulint.plans import overview, quality, ratings
from formulint.sources import schemas
from tests.helpers import (
    SqlDefinitionRunner,
    assert_rows_equal,
    dicts,
    make_df,
    pooled_t_statistic,
    read_input_records,
    two_sided_p_value,
)

POINTS_SCHEMA = schemas.build_schema(
    x=schemas.DOUBLE, y=schemas.DOUBLE, kind=schemas.TEXT
)


def column(spark, values):
    return make_df(
        spark, POINTS_SCHEMA, [{"x": value, "kind": "only"} for value in values]
    )


def make_points_df(spark, pairs):
    return make_df(spark, POINTS_SCHEMA, [{"x": x, "y": y} for x, y in pairs])


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (
            [1, 2, 3, 10, None],
            (4, 4.0, 2.5, 4.08248, 1.0, 10.0, 1.75, 4.75, 3.0, 1.76363),
        ),
        ([0.1] * 7, (7, 0.1, 0.1, 0.0, 0.1, 0.1, 0.1, 0.1, 0.0, 0.0)),
        ([1, 3], (2, 2.0, 2.0, 1.41421, 1.0, 3.0, 1.5, 2.5, 1.0, None)),
        ([5], (1, 5.0, 5.0, None, 5.0, 5.0, 5.0, 5.0, 0.0, None)),
        ([], (0, *[None] * 9)),
    ],
)
def test_describe(spark, values, expected):
    assert_rows_equal(
        statistics.describe(column(spark, values), "x"), [expected], tolerance=1e-5
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_box_stats_are_exact_across_partitions_with_skewed_data(spark):
    values = np.concatenate(
        [np.random.default_rng(5).normal(size=2001), np.full(1000, 0.25)]
    )
    q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
    inliers = values[np.abs(values - (q1 + q3) / 2) <= 2 * (q3 - q1)]
    summary_stats = map(float, (q1, median, q3, inliers.min(), inliers.max()))
    expected = (len(values), *summary_stats, len(values) - len(inliers))
    result_df = statistics.box_stats(column(spark, values), "x", by="kind")
    assert_rows_equal(result_df, [("only", *expected), ("All", *expected)])


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (
            [0, 0.3, 0.1 + 0.2, 0.9, float("inf"), None],
            [(0.0, 0.3, 1), (0.3, 0.6, 2), (0.6, 0.9, 1)],
        ),
        (
            [2, 2],
            [
                (1.5, 1.5 + 1 / 3, 0),
                (1.5 + 1 / 3, 2.5 - 1 / 3, 2),
                (2.5 - 1 / 3, 2.5, 0),
            ],
        ),
        ([None], []),
        ([], []),
    ],
)
def test_histogram_edges(spark, values, expected):
    result_df = statistics.histogram(column(spark, values), "x", 3, {"n": lit(1)})
    assert_rows_equal(result_df.drop("bin_no"), expected, ordered=True)


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 3), (2, 5), (3, 7), (None, 1)], (3, 2.0, 1.0, 1.0)),
        ([(0.1, 1), (0.1, 2), (0.1, 4)], (3, None, None, None)),
        ([(1, 4), (2, 4)], (2, 0.0, 4.0, None)),
        ([], (0, None, None, None)),
    ],
)
def test_trend_line(spark, pairs, expected):
    assert_rows_equal(
        statistics.fit_trend_line(
            make_points_df(spark, pairs).repartition(2), "x", "y"
        ),
        [expected],
    )


@pytest.mark.parametrize(
    ("pairs", "counts"), [([(1, 7), (2, 7), (None, 7)], (2, 3)), ([], (0, 0))]
)
def test_correlations_of_constant_or_empty_columns_are_null(spark, pairs, counts):
    x_count, y_count = counts
    assert_rows_equal(
        statistics.correlations(make_points_df(spark, pairs), ["x", "y"], target="y"),
        [
            ("x", "x", x_count, 1.0 if pairs else None, None),
            ("x", "y", x_count, None, None),
            ("y", "x", x_count, None, None),
            ("y", "y", y_count, None, None),
        ],
    )


@pytest.mark.parametrize(
    "pairs", [[], [(1, 2), (1, 3)], [(1, 2), (0, 3)], [(1, 0.1)] * 3 + [(0, 0.7)] * 3]
)
def test_t_test_returns_nulls_for_missing_group_or_zero_variance(spark, pairs):
    result_df = statistics.compare_means_by_flag(
        make_points_df(spark, pairs).repartition(2), ["x"], "y"
    )
    assert_rows_equal(
        result_df.select("t_statistic", "p_value", "significant"), [(None, None, None)]
    )


def test_safety_gap_matches_reference_pooled_t_test(spark, medium_data):
    products = SqlDefinitionRunner(medium_data).dicts("rated_products")
    expected = []
    for flag in ("has_restricted_ingredient", "has_cmr"):
        samples = [
            [p["rating"] for p in products if p[flag] == value] for value in (1, 0)
        ]
        group_stats = [stat for s in samples for stat in (len(s), float(np.mean(s)))]
        p_value = two_sided_p_value(pooled_t_statistic(*samples), len(products) - 2)
        expected.append(
            (flag, *group_stats, pooled_t_statistic(*samples), p_value, p_value <= 0.05)
        )
    assert_rows_equal(
        ratings.safety_gap_test(spark, medium_data), expected, tolerance=1e-7
    )


def test_null_profile_counts_nulls_and_nans_only(spark, medium_data):
    raw_tables = (schemas.WATCHLIST, schemas.CATALOG_A, schemas.CATALOG_B)
    datasets = {
        table.name: read_input_records(medium_data, table) for table in raw_tables
    }
    datasets["products_a"] = SqlDefinitionRunner(medium_data).dicts("screen_catalog_a")
    expected = []
    for name, rows in datasets.items():
        for col_name in rows[0]:
            missing_count = sum(
                row[col_name] is None or row[col_name] != row[col_name] for row in rows
            )
            expected.append(
                (
                    name,
                    col_name,
                    len(rows),
                    missing_count,
                    100 * missing_count / len(rows),
                )
            )
    assert_rows_equal(
        quality.null_profile(spark, medium_data).drop("data_type"), expected
    )


def test_approx_quartiles_have_rank_error_within_one_percent(spark, medium_data):
    values = defaultdict(list)
    for product in SqlDefinitionRunner(medium_data).dicts("screen_catalog_a"):
        for measure in ("price_usd", "rating"):
            if product[measure] is not None:
                values[product["product_type"], measure].append(product[measure])
    rows = overview.approx_quantiles_by_type(spark, medium_data).collect()
    assert {row[:3] for row in rows} == {
        (*key, quartile) for key in values for quartile in (1, 2, 3)
    }
    for product_type, measure, quartile, count, estimate in rows:
        sample = np.array(values[product_type, measure])
        assert count == len(sample)
        assert np.sum(sample < estimate - 1e-9) <= (quartile / 4 + 0.01) * count + 1
        assert np.sum(sample <= estimate + 1e-9) >= (quartile / 4 - 0.01) * count - 1


def test_approx_ingredients_per_brand_is_exact_at_low_cardinality(spark, medium_data):
    ingredients = SqlDefinitionRunner(medium_data)["prepare_catalog_a"]
    exact_counts = ingredients.filter(
        "brand_name IS NOT NULL AND ingredient <> ''"
    ).aggregate("brand_name, count(*), count(DISTINCT ingredient)")
    assert_rows_equal(
        overview.approx_ingredients_per_brand(spark, medium_data),
        exact_counts.fetchall(),
    )


def test_large_distinct_estimates_are_accurate_and_ignore_duplicates_and_partitioning(
    spark,
):
    unique_df = spark.range(200_000).selectExpr(
        "'brand' AS brand", "string(id) AS name"
    )
    duplicated_df = unique_df.union(unique_df.filter("name LIKE '7%'")).repartition(3)
    unique_result, duplicated_result = (
        sketches.approx_distinct_counts(df, "brand", "name").first()
        for df in (unique_df, duplicated_df)
    )
    assert (
        unique_result.distinct_estimate
        == duplicated_result.distinct_estimate
        == pytest.approx(200_000, rel=0.05)
    )


def assert_frequency_estimates(rows, exact_counts):
    total = exact_counts.total()
    assert {name for name in exact_counts if exact_counts[name] >= 0.001 * total} <= {
        row[0] for row in rows
    }
    for name, estimate, total_rows in rows:
        assert total_rows == total
        assert exact_counts[name] >= 0.0005 * total
        assert abs(estimate - exact_counts[name]) <= 0.00025 * total


@pytest.mark.usefixtures("like_a_cluster")
def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(600_000).selectExpr(
        "string(CASE WHEN id < 200000 THEN -1 WHEN id < 320000 THEN floor(sqrt(id - 200000))"
        " ELSE id END) AS name"
    )
    exact_counts = Counter(df.toArrow()["name"].to_pylist())
    assert_frequency_estimates(
        sketches.approx_frequent_values(df.repartition(20), "name").collect(),
        exact_counts,
    )
    assert dicts(sketches.approx_frequent_values(df.limit(0), "name")) == []
