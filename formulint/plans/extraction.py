"""Ingest landed files, feed pages, web pages and stored tables, and write snapshots."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from formulint.operators import reports
from formulint.operators.catalogs import A, B, Catalog
from formulint.plans.folders import Inputs, Outputs, product_table_name
from formulint.plans.publishing import store_products
from formulint.runtime import checkpoint, create_local_dataframe, map_concurrently
from formulint.sources import csv_files, feed, landed_csv, schemas
from formulint.sources.database import Database
from formulint.sources.tables import UnreadableInputError, is_read_failure

log = logging.getLogger(__name__)

_REPORT_SCHEMA = schemas.build_schema(
    source=schemas.TEXT,
    row_count=schemas.LONG,
    status=schemas.TEXT,
    snapshot_name=schemas.TEXT,
)


def extract_all_sources(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Write a timestamped CSV snapshot of each of the seven sources and report their row counts.

    An unreadable source is logged and treated as empty. Any other error, such as a write failure,
    fails the job once the other sources have finished.
    """
    start_time = time.monotonic()
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    readers: dict[str, Callable[[], DataFrame]] = {
        "file_watchlist": partial(inputs.table, schemas.WATCHLIST),
        "file_catalog_a": partial(inputs.table, schemas.CATALOG_A),
        "file_catalog_b": partial(inputs.table, schemas.CATALOG_B),
        "feed": partial(_extract_paginated_products, inputs, outputs, feed.PAGE_LIMIT),
        "scraping": lambda: checkpoint(inputs.ingredient_links()),
        "db_catalog_a": partial(_read_named_products, inputs, outputs, A, database),
        "db_catalog_b": partial(_read_named_products, inputs, outputs, B, database),
    }

    def extract_source(source: str) -> tuple[str, int, str, str | None]:
        try:
            snapshot_name, row_count = outputs.snapshot(readers[source](), source)
        except Exception as error:
            if not is_read_failure(error):
                raise
            log.exception("%s cannot be extracted and counts as empty", source)
            snapshot_name, row_count = csv_files.NO_SNAPSHOT
        return source, row_count, "ok" if row_count else "empty", snapshot_name

    report = map_concurrently(spark, extract_source, readers)
    for source, row_count, status, _ in report:
        log.info("%s: %d rows (%s)", source, row_count, status)
    log.info("Extraction took %.1f s", time.monotonic() - start_time)
    return create_local_dataframe(spark, report, _REPORT_SCHEMA)


def read_catalog_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse landed catalog B files into typed listings.

    An unreadable file produces no rows and is reported in ``unreadable_files`` with the reason.
    """
    parsed = checkpoint(Inputs(spark, data_dir).catalog_files())
    path = Outputs(spark, out_dir).path("unreadable_files")
    if unreadable_count := csv_files.write_csv(
        landed_csv.get_unreadable_files(parsed), path
    ):
        log.warning("%d catalog files cannot be read; see %s", unreadable_count, path)
    return landed_csv.extract_listings(parsed)


def unreadable_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed catalog files that must be resent, with the failure reason for each."""
    return landed_csv.get_unreadable_files(Inputs(spark, data_dir).catalog_files())


def flatten_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all valid feed pages into one row per product, ignoring pagination rules."""
    return feed.explode_products(Inputs(spark, data_dir).feed_pages())


def feed_page_cutoff(
    spark: SparkSession, data_dir: str, page_limit: int = feed.PAGE_LIMIT
) -> DataFrame:
    """Classify each feed page as used, skipped, a stop page or past the cutoff."""
    classified = feed.with_paging_outcome(
        Inputs(spark, data_dir).feed_pages(), page_limit
    )
    return classified.select(*feed.PAGE_KEY, "outcome", "product_count")


def extract_feed_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    page_limit: int = feed.PAGE_LIMIT,
) -> DataFrame:
    """Extract and snapshot each feed's products, up to the page limit or the first stop page.

    Skipped pages and stop pages are reported in ``feed_incidents``.
    """
    outputs = Outputs(spark, out_dir)
    products = _extract_paginated_products(Inputs(spark, data_dir), outputs, page_limit)
    outputs.snapshot(products, "feed")
    return products


def _extract_paginated_products(
    inputs: Inputs, outputs: Outputs, page_limit: int
) -> DataFrame:
    pages = inputs.feed_pages().filter(feed.is_within_page_limit(page_limit))
    classified = checkpoint(feed.with_paging_outcome(pages, page_limit))
    incidents = classified.filter(col("outcome").isin("skipped", "stop"))
    path = outputs.path("feed_incidents")
    count = csv_files.write_csv(
        incidents.select(*feed.PAGE_KEY, "fetch_status", "outcome"), path
    )
    log.info("%d feed pages were skipped or ended their feed; see %s", count, path)
    return feed.explode_products(classified.filter(col("outcome") == "used"))


def scrape_ingredient_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract and snapshot the ingredient links on each encyclopedia page."""
    links = checkpoint(Inputs(spark, data_dir).ingredient_links())
    Outputs(spark, out_dir).snapshot(links, "scraping")
    return links


def extract_stored_products_a(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Snapshot the named products in catalog A's stored table, ordered by ID."""
    return _extract_stored_products(
        Inputs(spark, data_dir), Outputs(spark, out_dir), A, database
    )


def extract_stored_products_b(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Snapshot the products in catalog B's stored table, ordered by brand and name."""
    return _extract_stored_products(
        Inputs(spark, data_dir), Outputs(spark, out_dir), B, database
    )


def _extract_stored_products(
    inputs: Inputs, outputs: Outputs, catalog: Catalog, database: Database | None
) -> DataFrame:
    name = product_table_name(catalog)
    try:
        products = _read_named_products(inputs, outputs, catalog, database)
        outputs.snapshot(products, f"db_catalog_{catalog.label}")
    except Exception as error:
        if not is_read_failure(error):
            raise
        log.exception("%s counts as empty", name)
        empty_df = create_local_dataframe(
            inputs.spark, [], schemas.PRODUCT_TABLES[name]
        )
        return reports.get_named_products(empty_df, catalog)
    return products


def _read_named_products(
    inputs: Inputs, outputs: Outputs, catalog: Catalog, database: Database | None
) -> DataFrame:
    """Read all named products from the database if configured, else from the output directory."""
    name = product_table_name(catalog)
    table = outputs.product_table(catalog)
    database = database or Database.from_settings(inputs.spark)
    if database is None and not table.exists():
        store_products(inputs, outputs, catalog)
    try:
        products = (
            database.read_table(inputs.spark, name, "rating")
            if database
            else table.read()
        )
    except (PySparkException, Py4JJavaError) as error:
        raise UnreadableInputError(
            f"The stored table {name} cannot be opened"
        ) from error
    return reports.get_named_products(products, catalog)
