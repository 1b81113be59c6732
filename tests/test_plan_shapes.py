"""Tests for the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from formulint import runtime
from formulint.commands import COMMANDS
from formulint.operators import audit
from formulint.operators.catalogs import CATALOGS, A
from formulint.plans.folders import Inputs
from formulint.sources.database import Database
from tests.helpers import get_query_plan, make_products_df


@pytest.fixture
def large_input(spark, configure, medium_data):
    """Return inputs whose catalogs are read into more partitions than there are cores."""
    configure("spark.sql.files.maxPartitionBytes", "1k")
    return Inputs(spark, medium_data)


@pytest.mark.parametrize("catalog", CATALOGS)
def test_screening_is_jvm_only_with_one_scan_and_one_preaggregated_shuffle(
    large_input, catalog
):
    plan = get_query_plan(large_input.screen(catalog))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "partial_sum" in plan
    assert not re.search("Join|Python|Arrow", plan)


@pytest.mark.parametrize("catalog", CATALOGS)
def test_flag_items_does_not_shuffle(large_input, catalog):
    assert "Exchange" not in get_query_plan(
        large_input.matcher.flag_items(large_input.items(catalog))
    )


@pytest.mark.parametrize("catalog", CATALOGS)
def test_ingredient_text_is_cleaned_once(large_input, catalog):
    assert get_query_plan(large_input.screen(catalog)).count("upper(") == 1
    assert get_query_plan(large_input.items(catalog)).count("upper(") == 1


def test_product_attributes_skips_ingredient_cleaning(large_input):
    assert get_query_plan(large_input.product_attributes(A)).count("upper(") == 0


def test_scan_pushes_down_category_filter_and_prunes_columns(spark, medium_data):
    plan = get_query_plan(
        COMMANDS["report_risk_by_type"](spark, medium_data), "formatted"
    )
    assert re.search(r"PushedFilters: .*In\(primary_category", plan)
    scanned_columns = set(
        re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
    )
    assert scanned_columns == {
        "row_id",
        "product_id",
        "ingredients",
        "primary_category",
        "secondary_category",
    }


def test_feed_bodies_are_parsed_once(spark, medium_data):
    for name in ("flatten_feed_pages", "feed_page_cutoff", "screen_feed_products"):
        assert (
            get_query_plan(COMMANDS[name](spark, medium_data)).count("from_json(") == 1
        )


@pytest.mark.parametrize("name", ["unreadable_catalog_files", "screen_catalog_files"])
def test_landed_files_are_split_once(spark, medium_data, name):
    assert (
        get_query_plan(COMMANDS[name](spark, medium_data)).count("StartsWith(csv_text")
        == 1
    )


@pytest.mark.parametrize(
    "name", ["report_catalog_head", "report_most_restricted", "brand_summary"]
)
def test_top_n_reports_avoid_global_sort(spark, small_data, name):
    plan = get_query_plan(COMMANDS[name](spark, small_data))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "name",
    [
        "lookup_products",
        "search_catalog_b",
        "cross_catalog_check",
        "report_compare_by_brand",
    ],
)
def test_normalized_text_joins_are_equi_joins_without_forced_broadcast(
    spark, small_data, name
):
    assert not re.search(
        "Cartesian|Broadcast", get_query_plan(COMMANDS[name](spark, small_data))
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_cross_catalog_join_spreads_skewed_key_across_partitions(spark):
    names = [f"Gel {i if i % 3 else 0}" for i in range(3000)]
    a_df = make_products_df(
        spark, "a", [{"brand_name": "BRAND", "product_name": name} for name in names]
    )
    b_df = make_products_df(
        spark, "b", [{"product_name": name} for name in ("gel 0", "GEL 0", "Gel 1")]
    )
    pairs_df = audit.compare_flags_across_catalogs(a_df, b_df)
    partition_sizes = [
        row["count"] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2001
    assert max(partition_sizes) < 2001 / 3


def make_stub_session(master, conf):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_run_folder_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch"})
    assert runtime.new_run_folder(session).startswith("hdfs:///scratch/")
    assert session.sparkContext.getCheckpointDir() == "hdfs:///scratch"


def test_local_storage_fallbacks_require_local_mode():
    local_session = make_stub_session("local[2]", {})
    cluster_session = make_stub_session("yarn", {})
    assert runtime.ensure_shared_folder(local_session) == runtime.ensure_shared_folder(
        local_session
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.ensure_shared_folder(cluster_session)
    with pytest.raises(ValueError, match="embedded database"):
        Database.embedded(cluster_session)
