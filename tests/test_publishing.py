"""Test that publishing reads each catalog once and matches the output of the standalone jobs."""

from __future__ import annotations

import pytest

from formulint.operators.catalogs import CATALOGS
from formulint.plans import folders, publishing
from formulint.sources import schemas
from formulint.sources.tables import read_table
from tests.helpers import assert_rows_equal, read_csv_records, append_input_file
from tests.samples import WATCHLIST_ROWS, make_listing_a, make_listing_b

ROWS_A = [
    *[make_listing_a("P", "['Alpha, 12, Zeta']", row_id=9)] * 2,
    make_listing_a("P", "['Water']", rating=float("nan")),
    make_listing_a(None, "['Zeta']"),
    make_listing_a("Q", None),
    make_listing_a("R", "[]"),
]
ROWS_B = [
    *[make_listing_b("One", "Alpha, visit us, Zeta.")] * 2,
    make_listing_b(None, "Zeta"),
    make_listing_b("Blank", None),
    make_listing_b("Pointer", "visit us"),
]
TABLES = [
    (schemas.CATALOG_A, ROWS_A),
    (schemas.CATALOG_B, ROWS_B),
    (schemas.WATCHLIST, WATCHLIST_ROWS),
]


@pytest.fixture
def odd_data(tmp_path):
    for table, rows in TABLES:
        append_input_file(tmp_path / "data", table, rows)
    return str(tmp_path / "data")


def test_each_catalog_row_is_read_once(spark, odd_data, tmp_path, monkeypatch):
    read_counters = {
        table.name: spark.sparkContext.accumulator(0) for table, _ in TABLES
    }

    def read_and_count_rows(session, data_dir, table):
        counter = read_counters[table.name]
        df = read_table(session, data_dir, table)
        return df.rdd.map(lambda row: counter.add(1) or row).toDF(df.schema)

    monkeypatch.setattr(folders, "read_table", read_and_count_rows)
    publishing.screen_and_publish(spark, odd_data, str(tmp_path / "out")).collect()
    assert read_counters["catalog_a_raw"].value == len(ROWS_A)
    assert read_counters["catalog_b_raw"].value == len(ROWS_B)


def test_combined_job_matches_standalone_jobs_on_edge_cases(spark, odd_data, tmp_path):
    combined_dir = tmp_path / "together"
    standalone_dir = tmp_path / "apart"
    publishing.screen_and_publish(spark, odd_data, str(combined_dir))
    for catalog in CATALOGS:
        name = f"catalog_{catalog.label}"
        getattr(publishing, f"prepare_{name}")(spark, odd_data, str(standalone_dir))
        csv_outputs = (
            read_csv_records(out_dir / f"{name}_clean")
            for out_dir in (combined_dir, standalone_dir)
        )
        assert_rows_equal(*([row.values() for row in rows] for rows in csv_outputs))
        published_df = (
            folders.Outputs(spark, str(combined_dir)).product_table(catalog).read()
        )
        assert_rows_equal(
            published_df,
            getattr(publishing, f"screen_{name}")(spark, odd_data, str(standalone_dir)),
        )
