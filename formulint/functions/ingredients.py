"""Normalisation of ingredient names and of the watchlist's free-text fields.

Matching is exact, and the three sources are cleaned differently: the watchlist and catalog B keep
digits, accents and punctuation, while catalog A keeps the letters A to Z only.
"""

from __future__ import annotations

from string import ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    lit,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    trim,
    upper,
)

from formulint.functions.reuse import accepts_names
from formulint.functions.text import (
    WHITE_SPACE_CLASS,
    replace_text,
    squash_whitespace,
    strip,
    title_case,
)

# Sentinel for missing values in the regulator's spreadsheet.
MISSING_TEXT = "nan"

# Known typos and artefacts in hazard notes and their replacements, applied in order.
NOTE_REPLACEMENTS = (("equael", "equal"), ("()", ""), ("\\n", " "))

# Prefix of the "see our website" placeholder that retailers use instead of a list or a name.
PLACEHOLDER_PREFIX = "Visit"


@accepts_names
def clean_hazard_note(note: Column) -> Column:
    """Clean a hazard note. An empty result stays non-null and still marks a CMR entry."""
    note = nullif(note, lit(MISSING_TEXT))
    for old, new in NOTE_REPLACEMENTS:
        note = replace_text(note, old, new)
    return squash_whitespace(note)


@accepts_names
def split_synonyms(glossary_name: Column, chemical_name: Column) -> Column:
    """Split a watchlist entry into upper-cased synonyms, including empty ones.

    Falls back to the chemical name if the glossary name is null. Slashes are part of chemical
    notation, so only the glossary name is split on them.
    """
    names = coalesce(
        split(squash_whitespace(glossary_name), "[/;]"), split(chemical_name, ";")
    )
    return transform(names, lambda name: upper(strip(name)))


@accepts_names
def split_clauses(permitted_uses: Column) -> Column:
    """Split text such as ``(a) rinse-off (b) leave-on; sprays`` into title-cased clauses."""
    text = squash_whitespace(nullif(permitted_uses, lit(MISSING_TEXT)))
    clauses = split(text, r" ?(?:;|\([\p{L}\p{N}_]\)) ?")
    return transform(array_remove(clauses, ""), title_case)


@accepts_names
def letters_only_name(name: Column) -> Column:
    """Normalise a catalog A name to A-Z and single spaces, removing parenthesised text."""
    return trim(_letters_only(name, separator=""))


@accepts_names
def letters_only_names(text: Column) -> Column:
    """Split on commas and normalise each token like ``letters_only_name``, keeping empty results.

    The text is cleaned before it is split, so each regex runs once per list, not once per name.
    """
    return transform(
        split(_letters_only(text, separator=","), ","), lambda name: trim(name)
    )


def _letters_only(text: Column, separator: str) -> Column:
    # Both patterns start with an enumerated character class, which Java tests in one table lookup.
    # Using ranges or Unicode properties there makes the scan about 30x slower.
    allowed = ascii_uppercase + separator
    parens_or_symbol = (
        rf"[^{allowed} ](?:(?<=\()[^{separator})\n]*+\)|(?<!{WHITE_SPACE_CLASS}))"
    )
    irregular_whitespace = rf"[^{allowed}](?:[^{allowed}]++|(?<! ))"
    cleaned = regexp_replace(upper(text), parens_or_symbol, "")
    return regexp_replace(cleaned, irregular_whitespace, " ")


@accepts_names
def piece_count(text: Column) -> Column:
    """Count the comma-separated tokens in the text."""
    return octet_length(text) - octet_length(replace_text(text, ",", "")) + 1


@accepts_names
def plain_list_pieces(text: Column) -> Column:
    """Split on commas into trimmed, upper-cased tokens, removing one trailing full stop from each.

    Blank tokens are dropped, and null input returns an empty array.
    """
    # Match up to the next comma, then backtrack over trailing whitespace and one full stop.
    whitespace = WHITE_SPACE_CLASS
    token_pattern = rf"(?!,|{whitespace}|\z)([^,]*)(?:\.|(?<!\.|{whitespace}))"
    return regexp_extract_all(upper(coalesce(text, lit(""))), lit(token_pattern), 1)


@accepts_names
def is_placeholder_list(text: Column) -> Column:
    """Return whether raw ingredient text is a website placeholder. Never null."""
    return coalesce(text.startswith(PLACEHOLDER_PREFIX), lit(False))


@accepts_names
def is_placeholder_name(name: Column) -> Column:
    """Return whether a normalised name is a website placeholder. Never null."""
    return coalesce(name.startswith(PLACEHOLDER_PREFIX.upper()), lit(False))


@accepts_names
def without_placeholders(names: Column) -> Column:
    """Remove website placeholders from an array of normalised names."""
    return F.filter(names, lambda name: ~is_placeholder_name(name))
