"""Handle API requests for product data, in batch or individually."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from formulint.operators import responses, search
from formulint.operators.catalogs import CATALOGS, A, B, Catalog
from formulint.operators.screening import COUNT_COLUMNS, FLAG_COLUMNS
from formulint.plans.folders import Inputs, Outputs
from formulint.plans.publishing import stored_products
from formulint.runtime import map_concurrently, run_concurrently
from formulint.sources.schemas import API_REQUESTS
from formulint.sources.stored import StoredTable


def answer_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Serve requests to all endpoints from the stored tables and return each request's outcome.

    The JSON responses overwrite the ``answers`` table. The paginated CMR list is written once to
    ``cmr_pages`` and shared across requests. Invalid requests are flagged without failing the job.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    requests = inputs.table(API_REQUESTS)
    df_a, df_b = map_concurrently(
        spark, partial(stored_products, inputs, outputs), CATALOGS
    )
    answers, pages = (
        StoredTable(spark, outputs.path(name)) for name in ("answers", "cmr_pages")
    )

    def handle_searches(catalog: Catalog) -> DataFrame:
        results = responses.build_search_responses(
            requests, outputs.search_index(catalog), catalog
        )
        return results.withColumn("endpoint", lit(f"{catalog.label}_products"))

    def handle_lookups() -> DataFrame:
        metadata = {
            "endpoint": lit("a_product"),
            "row_count": expr("bigint(outcome = 'ok')"),
        }
        return responses.build_lookup_responses(requests, df_a).withColumns(metadata)

    steps = [partial(responses.summary_responses, requests, df_a, df_b), handle_lookups]
    steps += [partial(handle_searches, catalog) for catalog in CATALOGS]
    answers.replace(reduce(DataFrame.unionByName, run_concurrently(spark, steps)))
    pages.replace(responses.paginate_cmr_report(df_b))
    return responses.summarize_request_outcomes(requests, answers.read(), pages.read())


def ask_search(
    spark: SparkSession,
    data_dir: str,
    catalog: str = A.label,
    product_type: str | None = None,
    brand: str | None = None,
    limit: int = search.DEFAULT_PAGE_SIZE,
    offset: int = 0,
) -> str:
    """Search a catalog by type and brand and return one page of results as JSON."""
    selected = {c.label: c for c in CATALOGS}[catalog]
    products = Inputs(spark, data_dir).products(selected)
    return responses.render_search_response(
        products, selected, product_type, brand, limit, offset
    )


def ask_lookup(spark: SparkSession, data_dir: str, product_id: str) -> str:
    """Look up a catalog A product by ID and return the response as JSON."""
    return responses.render_lookup_response(
        Inputs(spark, data_dir).products(A), product_id
    )


def lookup_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results for all catalog A product ID lookups, including those with no match."""
    inputs = Inputs(spark, data_dir)
    return search.run_lookups(inputs.table(API_REQUESTS), inputs.products(A))


def search_catalog_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all paginated search requests for catalog A, filtering by type and brand."""
    inputs = Inputs(spark, data_dir)
    return search.run_searches(inputs.table(API_REQUESTS), inputs.search_index(A), A)


def search_catalog_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all paginated search requests for catalog B, filtering by type and brand."""
    inputs = Inputs(spark, data_dir)
    return search.run_searches(inputs.table(API_REQUESTS), inputs.search_index(B), B)


def lookup_responses_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a JSON response for each product lookup request."""
    inputs = Inputs(spark, data_dir)
    return responses.build_lookup_responses(
        inputs.table(API_REQUESTS), inputs.products(A)
    )


def search_responses_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a JSON response for each search request to either catalog."""
    inputs = Inputs(spark, data_dir)
    requests = inputs.table(API_REQUESTS)

    def handle_searches(catalog: Catalog) -> DataFrame:
        return responses.build_search_responses(
            requests, inputs.search_index(catalog), catalog
        )

    return inputs.for_both(handle_searches)


def summary_responses_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a JSON response for each brand, type or comparison report request."""
    inputs = Inputs(spark, data_dir)
    products_a = inputs.product_columns(
        A, "brand_name", "product_type", "price_usd", *COUNT_COLUMNS, *FLAG_COLUMNS
    )
    return responses.summary_responses(
        inputs.table(API_REQUESTS), products_a, inputs.products(B)
    )


def cmr_pages_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render catalog B's CMR products as JSON pages shared by all ``b_cmr`` requests."""
    return responses.paginate_cmr_report(Inputs(spark, data_dir).products(B))
