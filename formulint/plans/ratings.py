"""Rating distributions and correlations for catalog A. Unrated products are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from formulint.operators import statistics, summaries
from formulint.operators.catalogs import A
from formulint.operators.screening import COUNT_COLUMNS, FLAG_COLUMNS
from formulint.plans.folders import Inputs

RATING_BINS = 30


def _load_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Inputs(spark, data_dir).product_attributes(A).filter(col("rating").isNotNull())
    )


def _load_rated_products_with_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).products(A).filter(col("rating").isNotNull())


def describe_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for ratings, including exact quartiles and skewness."""
    return statistics.describe(_load_rated_products(spark, data_dir), "rating")


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products in 30 equal-width rating bins."""
    weights = {"product_count": lit(1)}
    return statistics.histogram(
        _load_rated_products(spark, data_dir), "rating", RATING_BINS, weights
    )


def rating_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for ratings, per product type and overall."""
    return statistics.box_stats(
        _load_rated_products(spark, data_dir), "rating", by="product_type"
    )


def rating_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating mean and standard deviation per product type, highest mean first."""
    stats = statistics.group_stats(
        _load_rated_products(spark, data_dir), ["product_type"], "rating"
    )
    return stats.orderBy(desc("mean_rating"), "product_type")


def rating_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating for each of five price bands, from budget to ultra-luxury."""
    banded = summaries.with_price_band(_load_rated_products(spark, data_dir))
    stats = statistics.group_stats(banded, ["band_no", "band"], "rating")
    return stats.drop("std_rating").orderBy("band_no")


def price_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of rating on price and report their correlation."""
    return statistics.fit_trend_line(
        _load_rated_products(spark, data_dir), "price_usd", "rating"
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return correlations among price, risk and rating, ranked by correlation with rating."""
    columns = ["price_usd", *COUNT_COLUMNS, *FLAG_COLUMNS, "rating"]
    return statistics.correlations(
        _load_rated_products_with_risk(spark, data_dir), columns, target="rating"
    )


def rating_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating by each risk flag and by restricted ingredient occurrence count."""
    keys = ["risk_column", "risk_value"]
    measures = [*FLAG_COLUMNS, "restricted_ingredient_count"]
    unpivoted = _load_rated_products_with_risk(spark, data_dir).unpivot(
        "rating", measures, *keys
    )
    return statistics.group_stats(unpivoted, keys, "rating").drop("std_rating")


def safety_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean ratings across the unrestricted, restricted and CMR product cohorts."""
    return summaries.safety_cohort_ratings(
        _load_rated_products_with_risk(spark, data_dir)
    )


def safety_gap_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for a difference in mean rating between products with and without each risk flag."""
    return statistics.compare_means_by_flag(
        _load_rated_products_with_risk(spark, data_dir), FLAG_COLUMNS, "rating"
    )
