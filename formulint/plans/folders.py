"""Directory layout for job inputs and outputs."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable
from datetime import datetime, timezone
from functools import cached_property
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from formulint.operators import catalogs, screening, search, watchlist
from formulint.operators.catalogs import CATALOGS, A, B, Catalog
from formulint.operators.matching import Matcher, build_matcher
from formulint.runtime import (
    checkpoint,
    map_concurrently,
    new_run_folder,
    run_concurrently,
    spread,
)
from formulint.sources import (
    csv_files,
    feed,
    filesystem,
    html_links,
    landed_csv,
    schemas,
)
from formulint.sources.stored import StoredTable, write_parquet
from formulint.sources.tables import read_table

log = logging.getLogger(__name__)

GZIP_THRESHOLD_SETTING = "spark.formulint.csv.gzipAboveInputBytes"
GZIP_INPUT_THRESHOLD_BYTES = 8 * 2**20

RAW_TABLES = {A: schemas.CATALOG_A, B: schemas.CATALOG_B}
_LISTING_BUILDERS = {A: catalogs.listings_a, B: catalogs.listings_b}
_ITEM_BUILDERS = {A: catalogs.items_a, B: catalogs.items_b}


def product_table_name(catalog: Catalog) -> str:
    """Return the name of a catalog's screened table, used both on disk and in the database."""
    return f"products_{catalog.label}"


def dashboard_name(catalog: Catalog) -> str:
    """Return the name of a catalog's dashboard export."""
    return f"dashboard_{catalog.label}"


def _search_index_name(catalog: Catalog) -> str:
    return f"search_index_{catalog.label}"


class Inputs:
    """Expose a data directory's tables and the screening stages as lazy DataFrames."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self._matcher: Matcher | None = None
        self._matcher_lock = threading.Lock()

    def table(self, table: schemas.InputTable) -> DataFrame:
        """Read an input table with its declared schema."""
        return read_table(self.spark, self.data_dir, table)

    @cached_property
    def sheet(self) -> DataFrame:
        """The regulator's raw sheet."""
        return self.table(schemas.WATCHLIST)

    @cached_property
    def watchlist(self) -> DataFrame:
        """The cleaned watchlist."""
        return watchlist.clean_watchlist(self.sheet)

    @cached_property
    def names(self) -> DataFrame:
        """The watchlist's distinct names."""
        return watchlist.restricted_names(self.sheet)

    @property
    def matcher(self) -> Matcher:
        """The watchlist matcher, built once on first access and shared across threads."""
        with self._matcher_lock:
            self._matcher = self._matcher or build_matcher(self.names)
        return self._matcher

    def raw(self, catalog: Catalog) -> DataFrame:
        """Read a raw catalog, partitioned across cores for parallel parsing."""
        return spread(self.table(RAW_TABLES[catalog]), "row_id")

    def listings(self, catalog: Catalog) -> DataFrame:
        """Return a catalog's screenable rows with their parsed ingredient arrays."""
        return _LISTING_BUILDERS[catalog](self.raw(catalog))

    def items(self, catalog: Catalog) -> DataFrame:
        """Return one row per ingredient occurrence in a catalog."""
        return _ITEM_BUILDERS[catalog](self.raw(catalog))

    def screen(self, catalog: Catalog) -> DataFrame:
        """Screen a catalog's raw rows and return the resulting products."""
        matcher, listings = run_concurrently(
            self.spark, [lambda: self.matcher, lambda: self.listings(catalog)]
        )
        return screening.screen(listings, catalog, matcher)

    def products(self, catalog: Catalog) -> DataFrame:
        """Return a catalog's screened products.

        Reads the stored table if screening results have been published to the data directory.
        """
        table = self._stored(catalog)
        return table.read() if table.exists() else self.screen(catalog)

    def both_products(self) -> list[DataFrame]:
        """Return ``products`` for catalogs A and B."""
        return map_concurrently(self.spark, self.products, CATALOGS)

    def product_columns(self, catalog: Catalog, *columns: str) -> DataFrame:
        """Select columns from ``products``, checkpointing for reuse if there is no stored table."""
        products = self.products(catalog).select(*columns)
        return products if self._stored(catalog).exists() else checkpoint(products)

    def product_attributes(self, catalog: Catalog) -> DataFrame:
        """Return products without loading the watchlist, for queries that need no risk columns."""
        table = self._stored(catalog)
        if table.exists():
            return table.read()
        return screening.aggregate_listings(self.listings(catalog), catalog)

    def search_index(self, catalog: Catalog) -> DataFrame:
        """Read the stored search index if it matches the current table version, else build one."""
        table = self._stored(catalog)
        path = f"{self.data_dir}/{_search_index_name(catalog)}"
        if table.is_source_of(path):
            return self.spark.read.parquet(path)
        return search.build_index(self.products(catalog), catalog)

    def for_both(self, build_df: Callable[[Catalog], DataFrame]) -> DataFrame:
        """Call ``build_df`` for catalogs A and B concurrently and union the results by name."""
        return DataFrame.unionByName(*map_concurrently(self.spark, build_df, CATALOGS))

    def catalog_files(self) -> DataFrame:
        """Read and parse the landed catalog B files."""
        return landed_csv.parse_files(
            spread(self.table(schemas.CATALOG_B_FILES), "file_id")
        )

    def feed_pages(self) -> DataFrame:
        """Return the deduplicated feed pages with their parsed products."""
        return feed.parse_distinct_pages(spread(self.table(schemas.FEED_PAGES)))

    def ingredient_links(self) -> DataFrame:
        """Extract ingredient links from the landed encyclopedia pages."""
        return html_links.ingredient_links(
            spread(self.table(schemas.HTML_PAGES), "page_id")
        )

    def _stored(self, catalog: Catalog) -> StoredTable:
        return StoredTable(self.spark, f"{self.data_dir}/{product_table_name(catalog)}")


class SharedInputs(Inputs):
    """``Inputs`` that memoizes each raw DataFrame, for jobs that use a catalog more than once."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        super().__init__(spark, data_dir)
        self._raw: dict[Catalog, DataFrame] = {}

    def raw(self, catalog: Catalog) -> DataFrame:
        if catalog not in self._raw:
            self._raw[catalog] = super().raw(catalog)
        return self._raw[catalog]


class Outputs:
    """Manage the paths and file formats of the datasets in an output directory."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        self.spark = spark
        self.root = out_dir or new_run_folder(spark)
        self.run_time = datetime.now(timezone.utc)
        log.info("Outputs are in %s", self.root)

    def path(self, name: str) -> str:
        """Return the directory of the named output."""
        return f"{self.root}/{name}"

    @property
    def model_path(self) -> str:
        """The directory of the saved rating model."""
        return self.path("rating_model")

    def product_table(self, catalog: Catalog) -> StoredTable:
        """Return the stored table of a catalog's screened products."""
        return StoredTable(self.spark, self.path(product_table_name(catalog)))

    @property
    def applied_updates(self) -> StoredTable:
        """The latest change per product since catalog A was last screened, including deletes."""
        return StoredTable(self.spark, self.path("applied_updates"))

    def search_index(self, catalog: Catalog) -> DataFrame:
        """Return the stored table's search index, building it once per table version."""
        table = self.product_table(catalog)
        path = self.path(_search_index_name(catalog))
        if not table.is_source_of(path):
            table.derive(
                path, lambda df: write_parquet(search.build_index(df, catalog), path)
            )
        return self.spark.read.parquet(path)

    def write_clean(
        self, df: DataFrame, name: str, source: DataFrame | None = None
    ) -> None:
        """Overwrite a cleaned CSV output, gzipping it if the input exceeds the size threshold.

        Product columns repeat for every ingredient, so the CSV is about 20 times the size of a
        Parquet input. Small outputs stay uncompressed for manual inspection.
        Pass ``source`` if ``df`` is read from a cache, since it then reports no input files.
        """
        limit = int(
            self.spark.conf.get(GZIP_THRESHOLD_SETTING, str(GZIP_INPUT_THRESHOLD_BYTES))
        )
        sizes = (
            filesystem.file_size(self.spark, uri) for uri in (source or df).inputFiles()
        )
        should_compress = any(total > limit for total in accumulate(sizes))
        output_df = df.select(schemas.CLEAN_OUTPUTS[name].names)
        csv_files.write_csv(output_df, self.path(name), gzip=should_compress)

    def read_clean(self, name: str) -> DataFrame:
        """Read the output of ``write_clean``, keeping empty strings distinct from nulls."""
        schema = schemas.CLEAN_OUTPUTS[name]
        return csv_files.read_csv(
            self.spark, self.path(name), schema, keep_empty_text=True
        )

    def write_dashboard(self, catalog: Catalog) -> None:
        """Overwrite a catalog's dashboard export with the contents of its stored table."""
        columns = schemas.PRODUCT_TABLES[product_table_name(catalog)].names
        table = self.product_table(catalog)
        path = self.path(dashboard_name(catalog))
        table.derive(
            path, lambda df: csv_files.write_dashboard_csv(df.select(columns), path)
        )

    def read_dashboard(self, catalog: Catalog) -> DataFrame:
        """Read the output of ``write_dashboard``. Empty strings are read as null."""
        schema = schemas.PRODUCT_TABLES[product_table_name(catalog)]
        return csv_files.read_csv(
            self.spark, self.path(dashboard_name(catalog)), schema
        )

    def is_current(self, name: str) -> bool:
        """Check that a CSV output was fully written and has not since been marked as outdated."""
        markers = filesystem.file_sizes(
            self.spark, self.path(name), "{_SUCCESS,_outdated}"
        )
        return set(markers) == {"_SUCCESS"}

    def mark_outdated(self, name: str) -> None:
        """Invalidate a CSV output so that the next job that needs it rewrites it."""
        if self.is_current(name):
            filesystem.write_text(self.spark, f"{self.path(name)}/_outdated", "")

    def snapshot(self, df: DataFrame, source: str) -> csv_files.Snapshot:
        """Write a snapshot of a source with this run's timestamp, unless it is empty."""
        return csv_files.write_snapshot(
            df, self.path("snapshots"), source, self.run_time
        )
