"""Publish raw catalogs as cleaned files, product tables, dashboard exports and database tables."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from formulint.functions.numbers import total
from formulint.operators import screening, updates
from formulint.operators.catalogs import (
    CATALOGS,
    A,
    B,
    Catalog,
    listings_b,
    parse_ingredient_lists,
)
from formulint.plans.folders import (
    Inputs,
    Outputs,
    SharedInputs,
    dashboard_name,
    product_table_name,
)
from formulint.runtime import (
    checkpoint,
    computed_once,
    map_concurrently,
    run_concurrently,
    spread,
)
from formulint.sources import csv_files, landed_csv, schemas
from formulint.sources.database import Database
from formulint.sources.stored import StoredTable

log = logging.getLogger(__name__)

LOAD_ATTEMPTS = 3


class LoadMismatchError(RuntimeError):
    """Raised when a database table's control totals do not match those of its source export."""


def build_watchlist(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the regulator's sheet into one row per restricted name and use, and save it as CSV."""
    watchlist = Inputs(spark, data_dir).watchlist
    Outputs(spark, out_dir).write_clean(watchlist, "watchlist_clean")
    return watchlist


def prepare_catalog_a(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse catalog A's listings into one row per ingredient occurrence, and save them as CSV."""
    items = Inputs(spark, data_dir).items(A)
    Outputs(spark, out_dir).write_clean(items, "catalog_a_clean")
    return items


def prepare_catalog_b(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse catalog B's listings into one row per ingredient occurrence, and save them as CSV."""
    items = Inputs(spark, data_dir).items(B)
    Outputs(spark, out_dir).write_clean(items, "catalog_b_clean")
    return items


def screen_catalog_a(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Screen catalog A into one row per product ID and overwrite its stored table."""
    outputs = Outputs(spark, out_dir)
    outputs.mark_outdated("catalog_a_clean")
    return store_products(Inputs(spark, data_dir), outputs, A)


def screen_catalog_b(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Screen catalog B into one row per brand and name and overwrite its stored table."""
    return store_products(Inputs(spark, data_dir), Outputs(spark, out_dir), B)


def store_products(inputs: Inputs, outputs: Outputs, catalog: Catalog) -> DataFrame:
    """Screen a catalog, then overwrite and return its stored table, discarding applied updates."""
    table = outputs.product_table(catalog)
    applied_updates = outputs.applied_updates
    products = screening.with_relative_risk(inputs.screen(catalog))
    if catalog == A and applied_updates.exists():
        applied_updates.replace(applied_updates.read().limit(0))
    table.replace(products)
    return table.read()


def stored_products(inputs: Inputs, outputs: Outputs, catalog: Catalog) -> DataFrame:
    """Read a catalog's stored table, screening the catalog first if the table does not exist."""
    table = outputs.product_table(catalog)
    return table.read() if table.exists() else store_products(inputs, outputs, catalog)


def exported_products(inputs: Inputs, outputs: Outputs, catalog: Catalog) -> DataFrame:
    """Read a catalog's dashboard CSV export, refreshing it from the stored table if stale."""
    stored_products(inputs, outputs, catalog)
    if not outputs.product_table(catalog).is_source_of(
        outputs.path(dashboard_name(catalog))
    ):
        outputs.write_dashboard(catalog)
    return outputs.read_dashboard(catalog)


def screen_and_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Screen both catalogs, overwrite all seven outputs, then read back and summarize each.

    The outputs are the three cleaned inputs as CSV, and each catalog's products as a stored table
    with its search index and as a dashboard export. All inputs are validated before any output is
    written. Each catalog is read and parsed once for both its cleaned file and its products.
    """
    inputs = SharedInputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    cleaned = {
        "watchlist_clean": inputs.watchlist,
        "catalog_a_clean": inputs.items(A),
        "catalog_b_clean": inputs.items(B),
    }

    def publish_catalog(catalog: Catalog) -> dict[str, DataFrame]:
        raw = inputs.raw(catalog)
        name = f"catalog_{catalog.label}_clean"
        # Run sequentially: concurrent steps would both parse partitions that are not yet cached.
        with computed_once(parse_ingredient_lists(raw, catalog)):
            outputs.write_clean(cleaned[name], name, source=raw)
            products = store_products(inputs, outputs, catalog)
        outputs.write_dashboard(catalog)
        outputs.search_index(catalog)
        export = outputs.read_dashboard(catalog)
        return {dashboard_name(catalog): export, product_table_name(catalog): products}

    steps = [partial(publish_catalog, catalog) for catalog in CATALOGS]
    steps += [
        partial(outputs.write_clean, cleaned["watchlist_clean"], "watchlist_clean")
    ]
    outputs_a, outputs_b, _ = run_concurrently(spark, steps)
    published = (
        {name: outputs.read_clean(name) for name in cleaned} | outputs_a | outputs_b
    )
    return reduce(
        DataFrame.unionByName, (_output_summary(*item) for item in published.items())
    )


def _output_summary(name: str, df: DataFrame) -> DataFrame:
    flag_totals = (
        (total(flag) if flag in df.columns else lit(None).cast("long")).alias(alias)
        for flag, alias in zip(
            screening.FLAG_COLUMNS, ("restricted_products", "cmr_products")
        )
    )
    return df.agg(
        lit(name).alias("output_name"), F.count("*").alias("row_count"), *flag_totals
    )


def export_dashboard_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export both product tables as CSV for dashboards, then read back and union the exports."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)

    def export_catalog(catalog: Catalog) -> DataFrame:
        stored_products(inputs, outputs, catalog)
        outputs.write_dashboard(catalog)
        df = outputs.read_dashboard(catalog).select(catalog.tag(), "*")
        return df.withColumnsRenamed({catalog.brand: "brand", catalog.price: "price"})

    export_a, export_b = map_concurrently(spark, export_catalog, CATALOGS)
    id_columns = ["catalog", "product_id", "brand"]
    combined = export_a.unionByName(export_b, allowMissingColumns=True)
    return combined.select(
        *id_columns, *(c for c in combined.columns if c not in id_columns)
    )


def load_product_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Load both dashboard exports into database tables and return each table's control totals.

    ``database`` defaults to the one in the session config, falling back to an embedded database.
    The totals are computed by reading the tables back.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    database = database or Database.from_settings(spark) or Database.embedded(spark)
    exports = map_concurrently(
        spark, partial(exported_products, inputs, outputs), CATALOGS
    )
    names = map(product_table_name, CATALOGS)
    return reduce(
        DataFrame.unionByName,
        map(partial(_load_and_reconcile, database), exports, names),
    )


def _load_and_reconcile(database: Database, export: DataFrame, name: str) -> DataFrame:
    """Load an export into a table, retrying if their control totals do not match.

    If an executor is lost just after its task commits, Spark retries the task and inserts duplicate
    rows. The control totals detect this, and the table is overwritten again.
    """
    expected = _control_totals(export, name).first()
    for _ in range(LOAD_ATTEMPTS):
        database.replace_table(export, name)
        loaded = database.read_table(export.sparkSession, name, split_on="rating")
        totals = checkpoint(_control_totals(loaded, name))
        if (actual := totals.first()) == expected:
            return totals
        log.warning("The database holds %s, but %s was loaded", actual, expected)
    raise LoadMismatchError(
        f"{name} differs from its export after {LOAD_ATTEMPTS} loads"
    )


def _control_totals(products: DataFrame, name: str) -> DataFrame:
    return products.agg(
        lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.count("rating").alias("rated_count"),
        total(length("product_name")).alias("name_chars"),
        total("restricted_ingredient_count").alias("restricted_total"),
        total("cmr_count").alias("cmr_total"),
    )


def apply_catalog_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge listing upserts and deletes into catalog A's stored table and return it.

    Invalid updates are quarantined in ``rejected_updates``. The table is replaced atomically at the
    end and the merge is idempotent, so an interrupted run is safe to retry. Each product's latest
    change is kept in ``applied_updates``, so a run needs only the new updates, and a late-arriving
    update cannot overwrite a newer one.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    changes = inputs.table(schemas.CATALOG_A_UPDATES)
    read_current = partial(stored_products, inputs, outputs, A)
    quarantine_invalid = partial(_quarantine_invalid_updates, changes, outputs)
    current_products, _ = run_concurrently(spark, [read_current, quarantine_invalid])
    table = outputs.product_table(A)
    applied_updates = outputs.applied_updates
    screened_updates = updates.screen_each(spread(changes), inputs.matcher)
    if applied_updates.exists():
        screened_updates = screened_updates.unionByName(applied_updates.read())
    applied_updates.replace(updates.latest_per_product(screened_updates))
    table.replace(updates.merge_into(current_products, applied_updates.read()))
    return table.read()


def product_risk_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store and return the risk status history (SCD Type 2) of each catalog A product.

    The status is clear, restricted, cmr, unscreened or deleted. A period from the initial catalog
    snapshot has no ``update_id`` or start time, and the latest period has no end time. Invalid
    updates are quarantined in ``rejected_updates``.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    changes = inputs.table(schemas.CATALOG_A_UPDATES)
    _quarantine_invalid_updates(changes, outputs)
    screened_updates = updates.screen_each(spread(changes), inputs.matcher)
    history = StoredTable(spark, outputs.path("risk_history"))
    history.replace(updates.build_risk_periods(inputs.screen(A), screened_updates))
    return history.read()


def merge_catalog_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append all landed files to catalog B, screen the result and overwrite its stored table.

    Files are applied in arrival order. Unreadable files and files that duplicate an earlier file's
    content are listed in the ``skipped_files`` output. The table is rebuilt from the inputs alone,
    so the job is idempotent.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    files = inputs.table(schemas.CATALOG_B_FILES)
    deduped = checkpoint(landed_csv.deduplicate_files(files))
    parsed = checkpoint(landed_csv.parse_files(spread(deduped, "file_id"), "landed_at"))
    path = outputs.path("skipped_files")
    if skipped := csv_files.write_csv(
        landed_csv.get_skipped_files(files, deduped, parsed), path
    ):
        log.warning(
            "%d catalog files are unreadable or were sent again; see %s", skipped, path
        )

    listings = listings_b(landed_csv.append_to_catalog(inputs.raw(B), parsed))
    table = outputs.product_table(B)
    table.replace(
        screening.with_relative_risk(screening.screen(listings, B, inputs.matcher))
    )
    return table.read()


def _quarantine_invalid_updates(changes: DataFrame, outputs: Outputs) -> None:
    count = csv_files.write_csv(
        updates.get_rejected_updates(changes), outputs.path("rejected_updates")
    )
    log.info("Set %d invalid updates aside", count)
