"""Run the standard reports individually or as a batch, and register views for ad hoc SQL."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from formulint.functions.text import alphabetical
from formulint.operators import reports
from formulint.operators.catalogs import CATALOGS, A, B
from formulint.operators.screening import COUNT_COLUMNS
from formulint.plans.folders import Inputs, Outputs, product_table_name
from formulint.plans.publishing import stored_products
from formulint.runtime import map_concurrently
from formulint.sources import csv_files


def run_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the eight standard reports on the stored product tables and save each as CSV.

    Returns each report's row and column counts, computed by reading the saved CSV back.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    df_a, df_b = map_concurrently(
        spark, partial(stored_products, inputs, outputs), CATALOGS
    )
    report_builders: dict[str, Callable[[], DataFrame]] = {
        "report_catalog_head": partial(reports.catalog_head, df_a),
        "report_most_restricted": partial(reports.most_restricted, df_a),
        "report_high_risk": partial(reports.high_risk, df_a),
        "report_risk_by_type": partial(reports.risk_by_type, df_a),
        "report_top_brands": partial(reports.top_brands, df_a),
        "report_compare_by_brand": partial(reports.compare_by_brand, df_a, df_b),
        "report_above_average": partial(reports.above_average, df_a),
        "report_cmr_by_price": partial(reports.cmr_by_price, df_b),
    }

    def write_report(name: str) -> DataFrame:
        report = report_builders[name]()
        path = outputs.path(f"reports/{name}")
        csv_files.write_csv(report, path)
        saved = csv_files.read_csv(spark, path, report.schema)
        return saved.agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            lit(len(saved.columns)).alias("column_count"),
        )

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, write_report, report_builders)
    )


def report_catalog_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 catalog A products, ordered by brand and name."""
    return reports.catalog_head(Inputs(spark, data_dir).product_attributes(A))


def report_most_restricted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 catalog A products by restricted ingredient occurrences."""
    return reports.most_restricted(Inputs(spark, data_dir).products(A))


def report_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rated catalog A products that cost over $50 and contain a CMR ingredient."""
    return reports.high_risk(Inputs(spark, data_dir).products(A))


def report_risk_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank catalog A's product types by regulatory risk."""
    return reports.risk_by_type(Inputs(spark, data_dir).products(A))


def report_top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog A's top ten brands by restricted product count, with their mean prices."""
    return reports.top_brands(Inputs(spark, data_dir).products(A))


def report_compare_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the catalogs on product types that have the same name in both."""
    return reports.compare_by_type(*Inputs(spark, data_dir).both_products())


def report_compare_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the catalogs on brands that appear in both."""
    return reports.compare_by_brand(*Inputs(spark, data_dir).both_products())


def compare_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the catalogs by type, rolling up catalog B's skincare subtypes into Skincare."""
    return reports.compare_by_type(
        *Inputs(spark, data_dir).both_products(), reports.BROAD_TYPES
    )


def report_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 highest-risk catalog A products with an above-average restricted count."""
    columns = (
        "product_id",
        "product_name",
        "brand_name",
        "product_type",
        *COUNT_COLUMNS,
    )
    return reports.above_average(Inputs(spark, data_dir).product_columns(A, *columns))


def report_cmr_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog B products that contain a CMR ingredient, ordered by price descending."""
    return reports.cmr_by_price(Inputs(spark, data_dir).products(B))


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register case- and accent-insensitive temp views ``products_a`` and ``products_b``."""
    for catalog, products in zip(CATALOGS, Inputs(spark, data_dir).both_products()):
        collated_columns = {
            c: alphabetical(c) for c, dtype in products.dtypes if dtype == "string"
        }
        products.withColumns(collated_columns).createOrReplaceTempView(
            product_table_name(catalog)
        )
