"""End-to-end tests for job outputs and rerun behavior."""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from itertools import groupby

import pandas as pd
import pytest

from formulint.__main__ import build_parser, main
from formulint.commands import COMMANDS
from formulint.operators.catalogs import A
from formulint.plans import extraction, ingredients, overview, publishing
from formulint.plans.folders import Inputs, Outputs
from formulint.sources import schemas
from formulint.sources.database import Database
from formulint.sources.tables import MissingColumnsError
from tests.helpers import (
    SqlDefinitionRunner,
    assert_matches_definition,
    assert_rows_equal,
    read_csv_records,
    append_input_file,
    read_input_records,
)
from tests.samples import (
    WATCHLIST_ROWS,
    get_latest_valid_updates,
    make_listing_a,
    make_listing_b,
    update,
    get_valid_updates,
)


@pytest.fixture(scope="module")
def published(spark, small_data, medium_data, tmp_path_factory):
    """Return the output directory and summary after overwriting medium data with small data."""
    out_dir = tmp_path_factory.mktemp("published")
    publishing.screen_and_publish(spark, medium_data, str(out_dir))
    summary = publishing.screen_and_publish(spark, small_data, str(out_dir)).collect()
    return out_dir, summary


def test_missing_column_fails_publishing_before_any_write(spark, tmp_path):
    append_input_file(tmp_path, schemas.WATCHLIST, WATCHLIST_ROWS)
    append_input_file(tmp_path, schemas.CATALOG_A, [make_listing_a("P", "['Alpha']")])
    (tmp_path / "catalog_b_raw.csv").write_text(
        "Label,Brand,Name,Price,Rank\nGel,X,One,1,2\n"
    )
    with pytest.raises(MissingColumnsError, match="ingredients"):
        publishing.screen_and_publish(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_database_extraction_returns_products_only_after_load(
    spark, small_data, tmp_path, caplog
):
    job_args = (
        spark,
        small_data,
        str(tmp_path),
        Database.embedded(spark, "extraction"),
    )
    assert extraction.extract_stored_products_a(*job_args).isEmpty()
    assert "products_a counts as empty" in caplog.text
    assert not (tmp_path / "snapshots").exists()

    publishing.load_product_tables(*job_args)
    extracted_df = extraction.extract_stored_products_a(*job_args)
    assert_matches_definition(
        extracted_df, SqlDefinitionRunner(small_data), "extract_stored_products_a"
    )


def test_extraction_continues_after_missing_corrupt_or_empty_sources(
    spark, tmp_path, caplog
):
    append_input_file(tmp_path, schemas.WATCHLIST, WATCHLIST_ROWS)
    append_input_file(tmp_path, schemas.CATALOG_B, [make_listing_b("One", "Alpha")])
    append_input_file(tmp_path, schemas.HTML_PAGES, [])
    # Deliberately corrupted for the test.
    (tmp_path / "feed_pages.parquet").write_text("not a Parquet file")
    with caplog.at_level(logging.INFO, "formulint"):
        report_df = extraction.extract_all_sources(
            spark, str(tmp_path), str(tmp_path / "out")
        )

    expected_counts = [
        ("file_watchlist", len(WATCHLIST_ROWS)),
        ("file_catalog_b", 1),
        ("db_catalog_b", 1),
    ]
    assert_rows_equal(
        report_df.where("status = 'ok'").select("source", "row_count"), expected_counts
    )
    assert_rows_equal(
        report_df.where("status <> 'ok'").drop("source"), [(0, "empty", None)] * 4
    )
    assert len(list((tmp_path / "out" / "snapshots").iterdir())) == len(expected_counts)
    assert "feed cannot be extracted" in caplog.text
    assert "Extraction took" in caplog.text


@pytest.mark.parametrize(
    "job", [extraction.extract_all_sources, extraction.extract_stored_products_b]
)
def test_snapshot_write_error_fails_job(spark, small_data, tmp_path, job):
    (tmp_path / "snapshots").write_text("a file where the folder should be")
    with pytest.raises(Exception, match="snapshots"):
        job(spark, small_data, str(tmp_path))


def test_failed_pages_and_unreadable_files_are_reported(spark, medium_data, tmp_path):
    extraction.extract_feed_products(spark, medium_data, str(tmp_path))
    failed_pages = SqlDefinitionRunner(medium_data)["feed_page_cutoff"].filter(
        "outcome IN ('skipped', 'stop')"
    )
    assert len(read_csv_records(tmp_path / "feed_incidents")) == len(failed_pages) > 0

    extraction.read_catalog_files(spark, medium_data, str(tmp_path))
    unreadable_count = extraction.unreadable_catalog_files(spark, medium_data).count()
    assert len(read_csv_records(tmp_path / "unreadable_files")) == unreadable_count > 0


def test_incremental_merge_matches_full_recompute(spark, medium_data, tmp_path):
    latest_updates = get_latest_valid_updates(
        read_input_records(medium_data, schemas.CATALOG_A_UPDATES)
    )
    listings = [
        r
        for r in read_input_records(medium_data, schemas.CATALOG_A)
        if r["product_id"] not in latest_updates
    ]
    listings += [
        {**change, "row_id": -change["update_id"]}
        for change in latest_updates.values()
        if change["change_kind"] == "upsert"
    ]
    append_input_file(tmp_path / "updated", schemas.CATALOG_A, listings)
    append_input_file(
        tmp_path / "updated",
        schemas.WATCHLIST,
        read_input_records(medium_data, schemas.WATCHLIST),
    )

    for _ in range(2):
        merged_df = publishing.apply_catalog_updates(
            spark, medium_data, str(tmp_path / "out")
        )
        assert_matches_definition(
            merged_df, SqlDefinitionRunner(tmp_path / "updated"), "screen_catalog_a"
        )
    rejected = read_csv_records(tmp_path / "out" / "rejected_updates")
    assert len(rejected) == len(SqlDefinitionRunner(medium_data)["invalid_updates"]) > 0


def test_updates_upsert_delete_and_recompute_percentages(spark, tmp_path):
    append_input_file(tmp_path, schemas.WATCHLIST, WATCHLIST_ROWS)
    ingredient_lists = {
        "kept": "['Alpha']",
        "deleted": "['Beta, Beta, Beta']",
        "emptied": "['a']",
        "tied": "['a']",
    }
    append_input_file(
        tmp_path,
        schemas.CATALOG_A,
        [make_listing_a(*row, brand_name="Old") for row in ingredient_lists.items()],
    )
    changes = [
        update(1, 9, "deleted", "['Alpha']", change_kind="delete"),
        update(2, 1, "deleted", "['Alpha']"),
        update(3, 1, "emptied", "[]"),
        update(5, 1, "tied", "['Alpha, Beta']"),
        update(4, 1, "tied", "['Zeta']"),
        update(6, 1, "new", "['Water']"),
        update(7, None, "kept", "['Zeta']"),
        update(8, 1, "kept", "['Zeta']", change_kind="UPSERT"),
    ]
    append_input_file(tmp_path, schemas.CATALOG_A_UPDATES, changes * 2)
    merged_df = publishing.apply_catalog_updates(spark, str(tmp_path))
    assert_rows_equal(
        merged_df.select("product_id", "brand_name", "restricted_pct", "cmr_pct"),
        [
            ("kept", "Old", 50.0, None),
            ("tied", None, 100.0, None),
            ("new", None, 0.0, None),
        ],
    )


def test_exports_stay_in_sync_and_late_update_does_not_undo_delete(spark, tmp_path):
    def stage_batch(name, table, rows):
        append_input_file(tmp_path / name, schemas.WATCHLIST, WATCHLIST_ROWS)
        append_input_file(tmp_path / name, table, rows)
        return spark, str(tmp_path / name), str(tmp_path / "out")

    def assert_exported_products(job_args, *product_ids):
        inputs = Inputs(spark, job_args[1])
        outputs = Outputs(spark, job_args[2])
        expected = [(product_id,) for product_id in product_ids]
        assert_rows_equal(
            publishing.exported_products(inputs, outputs, A).select("product_id"),
            expected,
        )
        assert_rows_equal(
            outputs.search_index(A).select("product_id").distinct(), expected
        )
        totals = {row.total for row in overview.build_chart_data(*job_args).collect()}
        assert totals == {len(product_ids)}

    display_fields = {"brand_name": "B", "price_usd": 5.0, "rating": 4.0}
    initial_args = stage_batch(
        "first",
        schemas.CATALOG_A,
        [make_listing_a(p, "['Alpha']", **display_fields) for p in "PQ"],
    )
    assert_exported_products(initial_args, "P", "Q")

    changes = [
        update(1, 9, "P", None, change_kind="delete"),
        update(2, 1, "P", "['Alpha']", **display_fields),
    ]
    for number, change in enumerate(changes):
        update_args = stage_batch(
            f"change{number}", schemas.CATALOG_A_UPDATES, [change]
        )
        publishing.apply_catalog_updates(*update_args)
    assert_exported_products(update_args, "Q")

    reload_args = stage_batch(
        "second",
        schemas.CATALOG_A,
        [make_listing_a(p, "['Alpha']", **display_fields) for p in "PQR"],
    )
    publishing.screen_catalog_a(*reload_args)
    assert_exported_products(reload_args, "P", "Q", "R")


@pytest.mark.usefixtures("like_a_cluster")
def test_risk_history_matches_per_product_update_replay(spark, medium_data, tmp_path):
    def get_verdicts(data_dir):
        risk_levels = SqlDefinitionRunner(data_dir)["screen_catalog_a"].select(
            "product_id, has_restricted_ingredient + has_cmr"
        )
        return {
            key: ("clear", "restricted", "cmr")[level]
            for key, level in risk_levels.fetchall()
        }

    changes = get_valid_updates(
        read_input_records(medium_data, schemas.CATALOG_A_UPDATES)
    )
    updates_as_products = [
        row | {"product_id": str(row["update_id"])} for row in changes
    ]
    append_input_file(tmp_path, schemas.CATALOG_A, updates_as_products)
    append_input_file(
        tmp_path, schemas.WATCHLIST, read_input_records(medium_data, schemas.WATCHLIST)
    )
    verdicts_by_update_id = get_verdicts(tmp_path)
    events = defaultdict(
        dict,
        {key: {None: (v, None, None)} for key, v in get_verdicts(medium_data).items()},
    )
    for row in changes:
        verdict = verdicts_by_update_id.get(str(row["update_id"]), "unscreened")
        event = (
            "deleted" if row["change_kind"] == "delete" else verdict,
            row["update_id"],
        )
        events[row["product_id"]][row["changed_at"]] = (*event, row["changed_at"])

    expected = []
    for key, timeline in events.items():
        periods = [
            next(group)
            for _, group in groupby(timeline.values(), key=lambda event: event[0])
        ]
        end_times = [period[2] for period in periods[1:]] + [None]
        expected += [
            (key, n + 1, *periods[n], end_time) for n, end_time in enumerate(end_times)
        ]
    history = publishing.product_risk_history(spark, medium_data).toArrow().to_pylist()
    assert_rows_equal((row.values() for row in history), expected)


@pytest.mark.usefixtures("spark")
def test_cli_passes_options_and_saves_result(small_data, tmp_path):
    options = [
        "--out-dir",
        str(tmp_path),
        "--page-limit",
        "1",
        "--csv",
        str(tmp_path / "result"),
    ]
    main(["extract_feed_products", small_data, *options])
    assert {record["page_no"] for record in read_csv_records(tmp_path / "result")} == {
        "1"
    }
    assert (tmp_path / "snapshots").exists()


def test_help_lists_every_command():
    help_tokens = build_parser().format_help().split()
    assert set(COMMANDS) <= set(help_tokens)
