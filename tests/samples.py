"""A small synthetic watchlist and factories for test rows to screen against it."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

WATCHLIST_ROWS = [
    {
        "glossary_name": "Alpha / Beta;Gamma",
        "permitted_uses": "(a) rinse-off; (b) leave-on",
    },
    {"chemical_name": "delta/epsilon"},
    {"glossary_name": "Compound-3", "cmr": "equael to 2 ()", "permitted_uses": "Hair"},
    {"glossary_name": "Zeta", "cmr": "()"},
    {"glossary_name": "alpha", "cmr": "Category 2", "permitted_uses": "rinse-off"},
    {"glossary_name": "Moved or deleted"},
    {},
]


def make_timestamp(hours: float) -> datetime:
    return datetime(2025, 3, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def make_listing_a(
    product_id: str | None, ingredients: str | None, **columns: object
) -> dict:
    return {
        "product_id": product_id,
        "ingredients": ingredients,
        "primary_category": "Hair",
        **columns,
    }


def make_listing_b(
    product_name: str | None, ingredients: str | None, **columns: object
) -> dict:
    return {
        "brand": "X",
        "product_name": product_name,
        "ingredients": ingredients,
        **columns,
    }


def update(
    update_id: int,
    hours: float | None,
    product_id: str | None,
    ingredients: str | None,
    **columns,
) -> dict:
    """Build a change record dated ``hours`` into the month; ``change_kind`` defaults to upsert."""
    timestamps = {
        "changed_at": None if hours is None else make_timestamp(hours),
        "received_at": make_timestamp(500),
    }
    change_metadata = {"update_id": update_id, "change_kind": "upsert", **timestamps}
    return change_metadata | make_listing_a(product_id, ingredients, **columns)


def get_valid_updates(updates: list[dict]) -> list[dict]:
    """Return valid updates, deduplicated by ``update_id`` and sorted oldest change first."""
    deduplicated = {row["update_id"]: row for row in updates}.values()
    non_null_updates = [
        row
        for row in deduplicated
        if None not in (row["product_id"], row["changed_at"])
    ]
    valid_updates = [
        row for row in non_null_updates if row["change_kind"] in ("upsert", "delete")
    ]
    return sorted(valid_updates, key=lambda row: (row["changed_at"], row["update_id"]))


def get_latest_valid_updates(updates: list[dict]) -> dict[str, dict]:
    return {row["product_id"]: row for row in get_valid_updates(updates)}
