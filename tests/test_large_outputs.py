"""Tests that the cleaned output of a large catalog is compressed without losing records."""

from __future__ import annotations

import csv
import gzip
import io
import random

import pytest

from formulint.plans import overview
from formulint.sources import schemas
from tests.helpers import (
    SqlDefinitionRunner,
    assert_matches_definition,
    append_input_file,
)
from tests.samples import WATCHLIST_ROWS, make_listing_a, make_listing_b


@pytest.fixture(scope="module")
def large_catalog(tmp_path_factory):
    """Write catalog A as two 5 MB files, plus a minimal catalog B and watchlist."""
    data_dir = tmp_path_factory.mktemp("large") / "two words"
    rng = random.Random(1)
    ingredient_text = "['" + ", ".join(["Alpha", "Water", "Zeta"] * 10) + "']"
    display_fields = {
        "product_name": 'Crème "Nuit",\n50 ml',
        "brand_name": "B",
        "rating": 4.0,
    }
    for start_id in (100, 200):
        row_ids = range(start_id + 1, start_id + 51)
        listings = [
            make_listing_a(
                f"P{n}", ingredient_text, row_id=n, price_usd=n / 2, **display_fields
            )
            for n in row_ids
        ]
        # Pad the file to the target size with synthetic random text.
        padding_row = make_listing_a(
            "Q", rng.randbytes(2_500_000).hex(), row_id=start_id, primary_category=None
        )
        append_input_file(data_dir, schemas.CATALOG_A, [*listings, padding_row])
    append_input_file(
        data_dir, schemas.CATALOG_B, [make_listing_b("One", "Alpha, Water")]
    )
    append_input_file(data_dir, schemas.WATCHLIST, WATCHLIST_ROWS)
    return data_dir


def read_compressed_records(out_dir):
    """Read gzipped CSV part files, asserting a compression ratio above 5:1 for non-empty parts."""
    all_records = []
    for part_file in sorted(out_dir.glob("part-*")):
        csv_bytes = gzip.decompress(part_file.read_bytes())
        records = list(csv.DictReader(io.StringIO(csv_bytes.decode(), newline="")))
        assert part_file.name.endswith(".csv.gz")
        assert not records or 5 * part_file.stat().st_size < len(csv_bytes)
        all_records += records
    return all_records


def test_charts_are_built_from_gzipped_ingredient_files(spark, large_catalog, tmp_path):
    for data_dir in (large_catalog, tmp_path / "no inputs"):
        charts_df = overview.build_chart_data(spark, str(data_dir), str(tmp_path))
        assert_matches_definition(
            charts_df, SqlDefinitionRunner(large_catalog), "build_chart_data"
        )
    assert len(read_compressed_records(tmp_path / "catalog_a_clean")) == 3000
