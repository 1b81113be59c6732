"""Synthetic tables of mostly edge-case values, skewed so that a third of the rows share one key."""

from __future__ import annotations

import json
import math
import random
from pathlib import Path

from formulint.sources import schemas
from tests.helpers import append_input_file
from tests.samples import make_timestamp

INGREDIENT_NAMES = [
    "Alpha",
    "ALPHA.",
    "alph",
    "Alpah",
    "Be ta",
    "Be\xa0 ta",
    "Gämma",
    "Gmma",
    "Straße",
    "A",
]
INGREDIENT_NAMES += [
    "B",
    "Oil (cold)",
    "Oil (a, b)",
    "((Oil)) x",
    "(\n)Oil",
    "3-Zeta",
    "Zeta",
    "",
    " ",
    ".",
]
INGREDIENT_NAMES += [
    "草😀",
    "草",
    "Visit us",
    "visitor",
    "Moved or deleted",
    "it's",
    '"q"',
    "back\\",
    "nan",
]
INGREDIENT_NAMES += ["x..", "a/b"]
BRANDS = [
    "Élan",
    "ELAN",
    "elan",
    "elan ",
    " Elan",
    "A & B",
    "Other",
    "",
    'Say "hi",\n',
    "#1",
    None,
]
PRODUCT_NAMES = ["Gel", "GÉL", "Gel ", "", "two\r\nlines", "back\\", "null", "😀", None]
PRODUCT_TYPES = ["Hair", "Skincare", "Men", "Hair", "hair", "Tools & Brushes", "", None]
LABELS = [
    "hair",
    " HÁIR\xa0",
    "eye cream",
    "Cleanser",
    "skincare",
    "2in1-men",
    " ",
    None,
]
NOTES = [None, None, None, "nan", "()", "", " equael\\n() ", "b", "a | c"]
PERMITTED_USES = [None, "nan", " ", ";", "(a) x-y (b) Z;z", "(é)l'eau\n(12) 3d"]


def write_edge_case_tables(data_dir: Path, seed: int = 8) -> Path:
    rng = random.Random(seed)
    pick = rng.choice

    def random_names(max_count: int, separators: str) -> str:
        return pick(separators).join(
            rng.choices(INGREDIENT_NAMES, k=rng.randint(1, max_count))
        )

    def random_product_id() -> str | None:
        return pick(["P1"] * 5 + ["p1", "", None] + [f"P{rng.randint(2, 300)}"] * 7)

    def random_entry() -> dict:
        return {
            "glossary_name": pick([random_names(2, "/;"), None]),
            "chemical_name": pick([random_names(2, "/;"), random_names(1, ";"), None]),
            "cmr": pick(NOTES),
            "permitted_uses": pick(PERMITTED_USES),
        }

    def random_listing_a() -> dict:
        literal = pick([repr, ascii])(
            [random_names(4, ",") for _ in range(rng.randint(0, 3))]
        )
        return {
            "product_id": random_product_id(),
            "product_name": pick(PRODUCT_NAMES),
            "brand_name": pick(BRANDS),
            "ingredients": pick(
                [literal] * 6 + [literal[:-1] + ", ]", literal[:-2], "", None]
            ),
            "price_usd": pick(
                [0.0, 20.0, 50.0, 50.01, 86.625, 2.675, 1001.0, math.nan, None]
            ),
            "rating": pick([1.0, 3.25, 4.0, 4.0, 4.5, 5.0, math.nan, None]),
            "reviews": pick([0.0, 7.0, math.nan, None]),
            "loves_count": pick([0, 2**40, None]),
            "primary_category": pick(PRODUCT_TYPES),
            "secondary_category": pick([None, "", "tools", "Face", "Face", "Tools"]),
        }

    def random_listing_b() -> dict:
        return {
            "type_label": pick(LABELS),
            "brand": pick(BRANDS),
            "product_name": pick(PRODUCT_NAMES),
            "price": pick([0, 86, 87, 10**9, None]),
            "rank_score": pick([0.0, 4.5, math.nan, None]),
            "ingredients": pick([random_names(6, ",")] * 5 + [", ,", None]),
        }

    def random_page(feed_id: int, page_no: int) -> dict:
        products = [
            {
                "code": pick(["007", 7, "7", "", None]),
                "ingredients_text": random_names(4, ","),
            }
            for _ in range(rng.randint(0, 3))
        ]
        body = json.dumps({"products": products})
        return {
            "feed_id": feed_id,
            "page_no": page_no,
            "fetch_status": pick(
                ["ok"] * 6 + ["timeout", "http_error", "network_error", "OK"]
            ),
            "body": pick([body] * 6 + [body[:-1], body + "x", None]),
            "fetched_at": make_timestamp(rng.randint(0, 2)),
        }

    def random_request(request_id: int) -> dict:
        return {
            "request_id": request_id,
            "endpoint": pick(
                ["a_product", "a_products", "b_products", "A_PRODUCT", None]
            ),
            "product_id": random_product_id(),
            "type_filter": pick([None, None, "", "háir", "Eye Cream", "Men ", " "]),
            "brand_filter": pick([None, None, "", "él", "N ", " ", "%", "&"]),
            "page_limit": pick([None, -1, 0, 3, 1000]),
            "page_offset": pick([None, None, -1, 2, 40]),
        }

    def random_update(update_id: int) -> dict:
        kind = pick(["upsert", "delete", "Delete", "", None])
        ts = pick([make_timestamp(1), make_timestamp(2), None])
        return {
            "update_id": update_id,
            "change_kind": kind,
            "changed_at": ts,
            **random_listing_a(),
        }

    def with_random_ids(rows: list[dict]) -> list[dict]:
        ids = rng.sample(range(-1000, 1000), len(rows))
        return [{**row, "row_id": row_id} for row, row_id in zip(rows, ids)]

    pages = [
        random_page(feed, page_no)
        for feed in range(20)
        for page_no in rng.sample(range(5), 4)
    ]
    append_input_file(
        data_dir,
        schemas.WATCHLIST,
        with_random_ids([random_entry() for _ in range(20)]),
    )
    append_input_file(
        data_dir,
        schemas.CATALOG_A,
        with_random_ids([random_listing_a() for _ in range(900)]),
    )
    append_input_file(
        data_dir,
        schemas.CATALOG_B,
        with_random_ids([random_listing_b() for _ in range(200)]),
    )
    append_input_file(data_dir, schemas.FEED_PAGES, pages + pages[:1] * 40)
    append_input_file(data_dir, schemas.API_REQUESTS, map(random_request, range(300)))
    append_input_file(
        data_dir, schemas.CATALOG_A_UPDATES, [*map(random_update, range(40))] * 2
    )
    return data_dir
