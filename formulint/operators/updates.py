"""Change data capture (CDC) for catalog A. Updates may be late, out of order or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from formulint.operators.catalogs import A, listings_a_with_unscreened
from formulint.operators.matching import Matcher
from formulint.operators.ordering import keep_last, with_position, with_running_total
from formulint.operators.screening import (
    COUNT_COLUMNS,
    count_hits,
    aggregate_listings,
    classify_risk,
    with_flags,
    with_relative_risk,
)
from formulint.runtime import checkpoint

UPSERT = "upsert"
DELETE = "delete"


def is_valid() -> Column:
    """Check that an update has a product ID, a timestamp and a known change kind."""
    has_required_fields = col("product_id").isNotNull() & col("changed_at").isNotNull()
    return has_required_fields & col("change_kind").isin(UPSERT, DELETE)


def is_valid_upsert() -> Column:
    """Check that an update is a valid upsert."""
    return is_valid() & (col("change_kind") == UPSERT)


def get_rejected_updates(updates: DataFrame) -> DataFrame:
    """Return the invalid updates, deduplicated by ``update_id``, with a rejection ``reason``."""
    reason = (
        when(col("product_id").isNull(), "no_product_id")
        .when(col("changed_at").isNull(), "no_change_time")
        .otherwise("unknown_kind")
    )
    invalid_updates = updates.filter(~is_valid().eqNullSafe(True))
    return invalid_updates.dropDuplicates(["update_id"]).withColumn("reason", reason)


def parse_updates(updates: DataFrame) -> DataFrame:
    """Parse valid updates into listings. ``item_count`` is null if there is nothing to screen."""
    ingredients = when(col("change_kind") == UPSERT, col("ingredients"))
    valid_updates = updates.filter(is_valid()).withColumn("ingredients", ingredients)
    return listings_a_with_unscreened(
        valid_updates, ["update_id", "changed_at", "change_kind"]
    )


def screen_each(updates: DataFrame, matcher: Matcher) -> DataFrame:
    """Screen each valid update independently, keeping rows narrow for downstream shuffles.

    ``state`` is ``deleted``, ``screened``, or ``unscreened`` for a listing that is out of scope or
    has no parsable ingredient list. The counts are only meaningful for ``screened`` rows.
    """
    state = (
        when(col("change_kind") == DELETE, "deleted")
        .when(col("item_count").isNull(), "unscreened")
        .otherwise("screened")
    )
    hit_counts = count_hits(parse_updates(updates), matcher, ["update_id"])
    return hit_counts.withColumn("state", state).drop("ingredients", "change_kind")


def latest_per_product(changes: DataFrame) -> DataFrame:
    """Return the latest change for each product, breaking ties by highest ``update_id``."""
    return keep_last(changes, ["product_id"], ["changed_at", "update_id"])


def get_changed_listings(latest: DataFrame) -> DataFrame:
    """Return the listings to upsert, given each product's latest row from ``screen_each``."""
    return latest.filter(col("state") == "screened").withColumnRenamed(
        "update_id", "row_id"
    )


def merge_into(products_a: DataFrame, latest: DataFrame) -> DataFrame:
    """Merge each product's latest change into the screened table. The merge is idempotent.

    ``latest`` is read twice. Relative risk is rescaled to the new maxima.
    """
    upserts = with_flags(
        aggregate_listings(get_changed_listings(latest), A, COUNT_COLUMNS)
    )
    unchanged = products_a.join(latest, "product_id", "left_anti").select(
        *upserts.columns
    )
    return with_relative_risk(unchanged.unionByName(upserts))


def build_risk_periods(products_a: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 verdict history from screened products and ``screen_each`` changes.

    Consecutive rows are matched by a self-join on sequence number instead of a window. This avoids
    skew by distributing the history of a frequently updated product across many tasks.
    """
    risk_class = classify_risk(*map(col, COUNT_COLUMNS))
    verdict = when(col("state") == "screened", risk_class).otherwise(col("state"))
    events = changes.select(
        "product_id", "changed_at", "update_id", verdict.alias("verdict")
    )
    events = keep_last(events, ["product_id", "changed_at"], ["update_id"]).unionByName(
        products_a.select("product_id", risk_class.alias("verdict")),
        allowMissingColumns=True,
    )
    events = with_position(events, ["product_id", "changed_at"]).rows
    lagged = events.select(
        "product_id", "verdict", (col("position") + 1).alias("position")
    )
    transitions = events.join(lagged, lagged.columns, "left_anti").withColumn(
        "one", lit(1)
    )
    numbered = with_running_total(
        transitions, ["product_id"], ["position"], "one"
    ).selectExpr(
        "product_id",
        "int(weight_before + 1) AS period_no",
        "verdict",
        "update_id",
        "changed_at AS valid_from",
    )
    periods = checkpoint(numbered)
    ends = periods.selectExpr(
        "product_id", "period_no - 1 AS period_no", "valid_from AS valid_to"
    )
    return periods.join(ends, ["product_id", "period_no"], "left")
