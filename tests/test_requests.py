"""Test lookups, searches and their JSON responses against brute-force reference results."""

from __future__ import annotations

import json
import random
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id
from formulint.operators import ordering, reports, responses, search
from formulint.operators.catalogs import A
from formulint.plans import requests
from formulint.runtime import checkpoint
from formulint.sources.schemas import API_REQUESTS
from tests.helpers import (
    SqlDefinitionRunner,
    assert_rows_equal,
    dicts,
    make_df,
    make_products_df,
    read_input_records,
    collect_shuffle_metrics,
)

MAX_INT32 = 2**31 - 1
BRANDS = [
    "Hot House",
    "HÔT HOUSE",
    "hot house ",
    "Élan",
    "E\u0301lan",
    "100%_pure",
    "",
    None,
]
BRANDS += ["A long name with a shared start one", "A long name with a shared start two"]
PRODUCT_TYPES = ["Hair", "HAIR", "Men", "", None]


def fold_case_and_accents(text):
    decomposed = unicodedata.normalize("NFD", text.lower())
    return "".join(c for c in decomposed if not unicodedata.combining(c))


def make_requests_df(spark, endpoint, request_params):
    rows = [
        {"request_id": i, "endpoint": endpoint, **params}
        for i, params in enumerate(request_params)
    ]
    return make_df(spark, API_REQUESTS, rows)


@pytest.fixture(scope="module")
def products(spark):
    rng = random.Random(4)
    rows = [
        {
            "brand_name": rng.choice(BRANDS + ["Hot House"] * 5),
            "product_type": rng.choice(PRODUCT_TYPES),
            "product_name": rng.choice(["Gel", "gél", "Balm", "Wax", None]),
        }
        for _ in range(1500)
    ]
    return make_products_df(spark, "a", rows)


def brute_force_page(rows, type_filter, brand_filter, page_limit, page_offset):
    def sort_key(row):
        texts = (row["brand_name"], row["product_name"])
        return [
            (text is not None, fold_case_and_accents(text or "")) for text in texts
        ], row["product_id"]

    if type_filter:
        rows = [
            row
            for row in rows
            if fold_case_and_accents(row["product_type"] or "")
            == fold_case_and_accents(type_filter)
        ]
    if brand_filter:
        rows = [
            row
            for row in rows
            if fold_case_and_accents(brand_filter)
            in fold_case_and_accents(row["brand_name"] or "")
        ]
    limit = 50 if page_limit is None else page_limit
    offset = page_offset or 0
    if limit < 0 or offset < 0:
        return []
    return [
        row["product_id"] for row in sorted(rows, key=sort_key)[offset : offset + limit]
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_batch_search_matches_brute_force(spark, products):
    brand_filters = [None, "", "o", " ", "HOUSE ", "t hous", "él", "%_", "_", "none"]
    brand_filters += ["a long name with a shared start", "name with a shared start TWO"]
    pages = [(None, None), (3, 255), (600, 200), (0, 0), (-1, 0), (5, -1), (5, 9999)]
    pages += [(MAX_INT32, 1490), (MAX_INT32, MAX_INT32)]
    request_params = [
        {
            "type_filter": type_filter,
            "brand_filter": brand_filter,
            "page_limit": limit,
            "page_offset": offset,
        }
        for type_filter in (None, "", "háir", "Men ")
        for brand_filter in brand_filters
        for limit, offset in pages
    ]
    request_params += request_params[:1] * 200
    requests_df = make_requests_df(spark, "a_products", request_params)
    results_df = search.run_searches(requests_df, search.build_index(products, A), A)

    rows = dicts(products)
    expected = [
        (request_id, rank, product_id)
        for request_id, params in enumerate(request_params)
        for rank, product_id in enumerate(brute_force_page(rows, **params), start=1)
    ]
    assert_rows_equal(results_df.select("request_id", "place", "product_id"), expected)


@pytest.mark.usefixtures("like_a_cluster")
def test_each_returned_product_is_shuffled_once_across_requests(spark, products):
    requests_df = make_requests_df(
        spark, "a_products", [{"page_limit": 10}, {"page_limit": 30}] * 20
    )
    results_df = search.run_searches(requests_df, search.build_index(products, A), A)
    assert [
        size
        for columns, size in collect_shuffle_metrics(results_df)
        if "product_name" in columns
    ] == [30]


@pytest.mark.usefixtures("like_a_cluster")
def test_search_spreads_hot_product_key_across_partitions(spark, products):
    requests_df = make_requests_df(spark, "a_products", [{"page_limit": 1}] * 20_000)
    results_df = search.run_searches(requests_df, search.build_index(products, A), A)
    partition_sizes = Counter(
        partition for [partition] in results_df.select(spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 20_000
    assert max(partition_sizes.values()) < 20_000 / 3


@pytest.mark.usefixtures("like_a_cluster")
def test_build_index_populates_all_posting_lists_with_one_shuffle(
    products, monkeypatch
):
    shuffle_sizes = []

    def checkpoint_spy(df):
        shuffle_sizes.extend(size for _, size in collect_shuffle_metrics(df))
        return checkpoint(df)

    monkeypatch.setattr(ordering, "checkpoint", checkpoint_spy)
    index_df = search.build_index(products, A)
    rows = dicts(products)
    assert shuffle_sizes == [len(rows)]

    posting_lists = defaultdict(list)
    expected = defaultdict(list)
    for entry in index_df.orderBy("position").collect():
        posting_lists[entry.shelf].append(entry.product_id)
    type_by_id = {row["product_id"]: row["product_type"] for row in rows}
    for product_id in brute_force_page(rows, None, None, len(rows), 0):
        expected["all"].append(product_id)
        if type_by_id[product_id] is not None:
            expected[f"type {type_by_id[product_id].upper()}"].append(product_id)
    assert posting_lists == expected
    assert index_df.select("position").distinct().count() == index_df.count()


@pytest.mark.usefixtures("like_a_cluster")
def test_index_with_contiguous_positions_returns_same_results(spark, products):
    index_df = search.build_index(products, A)
    entries_df = index_df.withColumnRenamed("position", "order")
    contiguous_df = ordering.with_position(entries_df, ["shelf", "order"]).rows.drop(
        "order"
    )
    request_params = [
        {"type_filter": "hair", "brand_filter": b, "page_limit": 400}
        for b in (None, "hot")
    ]
    requests_df = make_requests_df(spark, "a_products", request_params)
    assert_rows_equal(
        *(search.run_searches(requests_df, df, A) for df in (contiguous_df, index_df))
    )


def test_search_handles_duplicate_requests_nulls_and_empty_index(spark):
    products_df = make_products_df(
        spark, "a", [{"brand_name": "B", "product_type": "Hair"}, {}]
    )
    request_params = [{"request_id": 7}] * 2 + [
        {"request_id": None, "type_filter": "hair"}
    ]
    requests_df = make_requests_df(spark, "a_products", request_params)
    index_df = search.build_index(products_df, A)
    assert_rows_equal(
        search.run_searches(requests_df, index_df, A).select(
            "request_id", "place", "product_id"
        ),
        [(7, 1, "P0001"), (7, 2, "P0000")] * 2 + [(None, 1, "P0000")],
    )
    assert search.run_searches(
        requests_df, search.build_index(products_df.limit(0), A), A
    ).isEmpty()


def test_search_page_matches_brute_force(products):
    page_df = search.search_page(products, A, "hair", "HOUSE", limit=7, offset=30)
    expected = brute_force_page(dicts(products), "hair", "HOUSE", 7, 30)
    assert [row.product_id for row in page_df.collect()] == expected


def test_searches_and_reports_sort_brand_whitespace_variants_consistently(spark):
    names = [("La\xa0Mer", "A"), ("La Mer", "B"), ("LA MER", "A"), ("STRAẞE", "A")]
    products_df = make_products_df(
        spark, "a", [{"brand_name": b, "product_name": n} for b, n in names]
    )
    requests_df = make_requests_df(spark, "a_products", [{}])
    batch_df = search.run_searches(
        requests_df, search.build_index(products_df, A), A
    ).orderBy("place")
    for df in (
        batch_df,
        search.search_page(products_df, A),
        reports.catalog_head(products_df),
    ):
        assert [row.product_id for row in df.collect()] == [
            "P0002",
            "P0001",
            "P0000",
            "P0003",
        ]
    assert (
        search.search_page(products_df, A, brand="Straße").first().product_id == "P0003"
    )


def test_brand_filter_normalizes_ligatures_and_stroked_letters(spark):
    brands = {
        "strasse": "Die Straße",
        "oeil": "L'Œil",
        "søn": "Benson",
        "eß": "Essence",
    }
    products_df = make_products_df(
        spark, "a", [{"brand_name": brand} for brand in brands.values()]
    )
    requests_df = make_requests_df(
        spark, "a_products", [{"brand_filter": substring} for substring in brands]
    )
    results_df = search.run_searches(requests_df, search.build_index(products_df, A), A)
    assert_rows_equal(
        results_df.select("request_id", "brand_name"), enumerate(brands.values())
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_lookups_ignore_case_but_not_whitespace_and_prefer_smallest_id(spark):
    products_df = make_products_df(
        spark, "a", [{"product_id": product_id} for product_id in ("p1", "P1", "P2")]
    )
    cases = [("p1", "P1"), ("P1", "P1"), ("p2", "P2"), ("P2 ", None), (None, None)] * 3
    requests_df = make_requests_df(
        spark, "a_product", [{"product_id": lookup_id} for lookup_id, _ in cases]
    )
    assert_rows_equal(
        search.run_lookups(requests_df, products_df).select(
            "request_id", "found", "product_id"
        ),
        [
            (i, expected_id is not None, expected_id)
            for i, (_, expected_id) in enumerate(cases)
        ],
    )
    assert search.find_product(products_df, "p1").first().product_id == "P1"
    assert search.find_product(products_df, "P3").isEmpty()


def assert_response_body(response, rows, **extra_fields):
    body = json.loads(response["body"])
    assert (response["outcome"], response["row_count"]) == ("ok", len(rows))
    assert body == {
        "data": [pytest.approx(row) for row in rows],
        "count": len(rows),
        **extra_fields,
    }


def assert_error_response(response):
    assert (response["outcome"], response["row_count"]) == ("error", None)
    assert list(json.loads(response["body"])) == ["error"]


def read_endpoint_requests(data_dir, *endpoints):
    rows = read_input_records(data_dir, API_REQUESTS)
    return {row["request_id"]: row for row in rows if row["endpoint"] in endpoints}


def test_brand_responses_handle_edge_case_limits(spark):
    a_df = make_products_df(
        spark, "a", [{"brand_name": f"B{i}", "cmr_count": 1} for i in range(12)]
    )
    row_count_by_limit = {None: 10, 0: 0, -1: None, 3: 3, 10**9: 12, MAX_INT32: 12}
    requests_df = make_requests_df(
        spark, "a_brands", [{"page_limit": limit} for limit in row_count_by_limit]
    )
    responses_df = responses.summary_responses(
        requests_df, a_df, make_products_df(spark, "b", [])
    )
    assert_rows_equal(
        responses_df.select("request_id", "row_count"),
        enumerate(row_count_by_limit.values()),
    )


def test_lookup_responses_contain_product_or_error(spark, medium_data):
    expected = {
        row.pop("request_id"): row
        for row in SqlDefinitionRunner(medium_data).dicts("lookup_products")
    }
    for response in dicts(requests.lookup_responses_json(spark, medium_data)):
        product = expected.pop(response["request_id"])
        body = json.loads(response["body"])
        if product.pop("found"):
            assert (response["outcome"], body) == (
                "ok",
                {"data": pytest.approx(product)},
            )
        else:
            assert (response["outcome"], list(body)) == ("not_found", ["error"])
    assert not expected


def test_oversized_response_returns_error_instead_of_truncating(
    spark, products, monkeypatch
):
    monkeypatch.setattr(responses, "MAX_DOCUMENT_ROWS", 100)
    pages = [(100, 0), (101, 0), (MAX_INT32, 1400), (-1, 0)]
    requests_df = make_requests_df(
        spark,
        "a_products",
        [{"page_limit": limit, "page_offset": offset} for limit, offset in pages],
    )
    response_rows = sorted(
        responses.build_search_responses(
            requests_df, search.build_index(products, A), A
        ).collect()
    )
    assert [response.row_count for response in response_rows] == [100, None, 100, None]
    assert json.loads(response_rows[1].body) == {
        "error": responses.TOO_MANY_ROWS_MESSAGE
    }
    for response, page in zip(response_rows, pages):
        assert (
            responses.render_search_response(products, A, None, None, *page)
            == response.body
        )
