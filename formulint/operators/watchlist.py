"""Transform the regulator's raw sheet into the ingredient names used for screening."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    min_by,
    struct,
)

from formulint.functions.ingredients import (
    clean_hazard_note,
    letters_only_name,
    split_clauses,
    split_synonyms,
)
from formulint.functions.numbers import flag

# Placeholder name that the sheet uses for withdrawn entries.
WITHDRAWN_ENTRY = "MOVED OR DELETED"


def explode_entry_names(sheet: DataFrame) -> DataFrame:
    """Explode each sheet entry into one row per name, in a new ``ingredient`` column."""
    names = split_synonyms("glossary_name", "chemical_name")
    return sheet.withColumn("ingredient", explode(array_remove(names, WITHDRAWN_ENTRY)))


def clean_watchlist(sheet: DataFrame) -> DataFrame:
    """Return ``ingredient``, ``cmr`` and ``product_type`` per restricted name and permitted use."""
    notes = _deduplicate_entries(sheet, clean_hazard_note("cmr"))
    return notes.selectExpr("ingredient", "earliest AS cmr", "product_type")


def restricted_names(sheet: DataFrame) -> DataFrame:
    """Return distinct ``clean_watchlist`` ingredients; ``is_cmr`` is 1 for those with any note."""
    cmr_flags = _deduplicate_entries(sheet, flag(clean_hazard_note("cmr").isNotNull()))
    return cmr_flags.groupBy("ingredient").agg(F.max("earliest").alias("is_cmr"))


def _deduplicate_entries(sheet: DataFrame, value: Column) -> DataFrame:
    """Deduplicate by name and use, keeping the earliest entry's value even if it has no note."""
    entries = sheet.withColumns(
        {"value": value, "uses": split_clauses("permitted_uses")}
    )
    return (
        explode_entry_names(entries)
        .withColumn("product_type", explode_outer("uses"))
        .groupBy("ingredient", "product_type")
        .agg(min_by("value", "row_id").alias("earliest"))
    )


def with_name_counts(names: DataFrame) -> DataFrame:
    """Add the total restricted and CMR name counts to every row of ``restricted_names``."""
    totals = struct(
        count("*").alias("restricted_total"),
        count_if(col("is_cmr") == 1).alias("cmr_total"),
    )
    return names.withColumn("sizes", names.agg(totals).scalar()).select(
        *names.columns, "sizes.*"
    )


def normalize_to_letters_only(names: DataFrame) -> DataFrame:
    """Apply catalog A's letters-only normalization to ``restricted_names``.

    This lets catalog A match names with digits, accents or punctuation, at the cost of
    collisions between names that differ only in those characters.
    """
    return (
        names.groupBy(letters_only_name("ingredient").alias("ingredient"))
        .agg(F.max("is_cmr").alias("is_cmr"))
        .filter(col("ingredient") != "")
    )
