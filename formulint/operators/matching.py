"""Exact matching of ingredient names against the watchlist."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    octet_length,
    posexplode,
    when,
)

from formulint.functions.constants import string_literal
from formulint.functions.numbers import flag
from formulint.operators.joins import MAX_BROADCAST_BYTES, lookup_join
from formulint.runtime import checkpoint

MAX_INLINE_NAMES = 10_000
MAX_INLINE_NAME_BYTES = 1_000


class Matcher(Protocol):
    """Finds restricted names. Nulls never match, and no method adds or drops rows."""

    def flag_items(self, items: DataFrame) -> DataFrame:
        """Add the 0/1 columns ``restricted_ingredient`` and ``cmr`` for each ``ingredient``."""

    def find_hits(self, listings: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Add the arrays ``restricted_hits`` and ``cmr_hits`` with the matches in ``ingredients``.

        Duplicates are kept. ``id_cols`` are non-null columns that identify a listing.
        """

    def narrow(self, listings: DataFrame) -> DataFrame:
        """Prefilter ``ingredients`` to possible matches. Uses no join, so it works on streams."""


def build_matcher(
    names: DataFrame,
    max_inline_names: int = MAX_INLINE_NAMES,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> Matcher:
    """Build a matcher for ``names``, a DataFrame of distinct ``ingredient`` and ``is_cmr``.

    A regulatory watchlist typically has hundreds of names. Within the size limits it is inlined in
    the query plan as a hash set, which avoids an explode and a join. Larger lists use a join.
    """
    name = col("ingredient")
    inlinable_name = when(octet_length(name) <= MAX_INLINE_NAME_BYTES, name)
    cmr_by_name = dict(
        names.select(inlinable_name, "is_cmr").take(max_inline_names + 1)
    )
    if len(cmr_by_name) > max_inline_names or None in cmr_by_name:
        return JoinMatcher(names, max_broadcast_bytes)
    return SetMatcher(restricted=cmr_by_name, cmr=filter(cmr_by_name.get, cmr_by_name))


class SetMatcher:
    """Matches against ``IN`` lists, which Spark turns into hash sets."""

    def __init__(self, restricted: Iterable[str], cmr: Iterable[str]) -> None:
        self._is_restricted = _build_in_predicate(restricted)
        self._is_cmr = _build_in_predicate(cmr)

    def flag_items(self, items: DataFrame) -> DataFrame:
        return items.withColumns(
            {
                "restricted_ingredient": flag(expr(self._is_restricted)),
                "cmr": flag(expr(self._is_cmr)),
            }
        )

    def find_hits(self, listings: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        restricted = self._restricted_names()
        cmr = expr(f"filter(restricted_hits, ingredient -> {self._is_cmr})")
        return listings.withColumn("restricted_hits", restricted).withColumn(
            "cmr_hits", cmr
        )

    def narrow(self, listings: DataFrame) -> DataFrame:
        return listings.withColumn("ingredients", self._restricted_names())

    def _restricted_names(self) -> Column:
        return expr(f"filter(ingredients, ingredient -> {self._is_restricted})")


def _build_in_predicate(names: Iterable[str]) -> str:
    literals = ", ".join(map(string_literal, sorted(names)))
    return f"ingredient IN ({literals})" if literals else "false"


class JoinMatcher:
    """Matches by joining items to the watchlist names. Supports watchlists of any size."""

    def __init__(
        self, names: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> None:
        self._names = checkpoint(names.select("ingredient", "is_cmr"))
        self._max_broadcast_bytes = max_broadcast_bytes

    def flag_items(self, items: DataFrame) -> DataFrame:
        return self._join(items, "left").select(
            *items.columns,
            flag(col("is_cmr").isNotNull()).alias("restricted_ingredient"),
            flag(col("is_cmr") == 1).alias("cmr"),
        )

    def find_hits(self, listings: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        listings = checkpoint(listings)
        items_df = listings.select(
            *id_cols, posexplode("ingredients").alias("place", "ingredient")
        )
        # Duplicate listings share the same IDs, so deduplicate to avoid double-counting hits.
        matched_df = self._join(items_df, "inner").distinct()
        hits_df = matched_df.groupBy(*id_cols).agg(
            collect_list("ingredient").alias("restricted_hits"),
            collect_list(when(col("is_cmr") == 1, col("ingredient"))).alias("cmr_hits"),
        )
        return listings.join(hits_df, list(id_cols), "left").select(
            *listings.columns,
            *(
                coalesce(name, array()).alias(name)
                for name in ("restricted_hits", "cmr_hits")
            ),
        )

    def narrow(self, listings: DataFrame) -> DataFrame:
        return listings

    def _join(self, items: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            items, self._names, ["ingredient"], how, self._max_broadcast_bytes
        )
