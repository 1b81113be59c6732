"""Whitespace and case normalisation, and case- and accent-insensitive text comparison."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    collate,
    initcap,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    trim,
    upper,
    when,
)

from formulint.functions.reuse import accepts_names, built_once

# Unicode whitespace and the four ASCII separators, as characters and as a regex class.
# Spark's built-in ``trim`` and ``\s`` miss the no-break space, which is common in scraped text.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITE_SPACE_CLASS = r"[\p{IsWhite_Space}\x1c-\x1f]"

_CASED_LETTER = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
_COMBINING_ACCENT = r"[\u0300-\u036f]"

# Letters that Unicode collation treats as variants of others, although they do not decompose.
_VARIANTS = {
    "æ": "ae",
    "ð": "d",
    "ø": "o",
    "đ": "d",
    "ħ": "h",
    "ŀ": "l",
    "ł": "l",
    "œ": "oe",
    "ƍ": "zw",
    "ƾ": "ts",
    "ȸ": "db",
    "ȹ": "qp",
    "ϗ": "και",
    "ґ": "г",
    "ỻ": "ll",
}
# The only letter that decomposes but that Unicode collation treats as distinct from its base.
_SHORT_I = "й"


def _plain(letter: str) -> str:
    """Strip accents from a lowercase letter and expand ligatures and digraphs."""
    decomposed = unicodedata.normalize("NFKD", _VARIANTS.get(letter, letter))
    base_chars = "".join(
        char for char in decomposed if not unicodedata.combining(char)
    ).casefold()
    return "".join(_VARIANTS.get(base_char, base_char) for base_char in base_chars)


def _is_stable_lowercase(letter: str) -> bool:
    return letter == letter.lower() and (letter.islower() or letter.isupper())


_PLAIN_FORMS = {
    letter: _plain(letter)
    for letter in filter(
        _is_stable_lowercase, map(chr, [*range(0x2000), *range(0xFB00, 0xFF60)])
    )
    if letter != _SHORT_I and _plain(letter) not in ("", letter)
}
_PLAIN_LETTERS = {
    letter: form for letter, form in _PLAIN_FORMS.items() if len(form) == 1
}
_LIGATURES = {letter: form for letter, form in _PLAIN_FORMS.items() if len(form) > 1}


@accepts_names
def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace, including Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


@accepts_names
def squash_whitespace(text: Column) -> Column:
    """Collapse consecutive whitespace into a single space and trim the result."""
    return trim(regexp_replace(text, f"{WHITE_SPACE_CLASS}+", " "))


def replace_text(text: Column, old: str, new: str) -> Column:
    """Replace every literal occurrence of ``old``."""
    return replace(text, lit(old), lit(new))


@accepts_names
def title_case(text: Column) -> Column:
    """Capitalise every run of letters: ``leave-on l'eau 3d`` becomes ``Leave-On L'Eau 3D``."""
    words = split(text, f"(?<!{_CASED_LETTER})(?={_CASED_LETTER})")
    return array_join(transform(words, initcap), "")


@accepts_names
def fold(text: Column) -> Column:
    """Build a case- and accent-insensitive key for matching, grouping and joining.

    Whitespace is significant. The key is a plain, uncollated string because Spark builds collation
    keys under a lock shared by all of an executor's tasks, and rebuilds them per join comparison.
    """
    lowered = expanded = lower(text)
    for ligature, letters in _LIGATURES.items():
        expanded = replace_text(expanded, ligature, letters)
    key = when(lowered.rlike(f"[{''.join(_LIGATURES)}]"), expanded).otherwise(lowered)
    key = replace_text(key, unicodedata.normalize("NFD", _SHORT_I), _SHORT_I)
    key = translate(key, "".join(_PLAIN_LETTERS), "".join(_PLAIN_LETTERS.values()))
    is_ascii = length(text) == octet_length(text)
    return upper(
        when(is_ascii, text).otherwise(regexp_replace(key, _COMBINING_ACCENT, ""))
    )


@built_once
def fold_constant(text: str) -> Column:
    """Apply ``fold`` to a string literal."""
    return fold(lit(text))


@accepts_names
def alphabetical(text: Column) -> Column:
    """Apply the default Unicode collation for case- and accent-insensitive sorting.

    Whitespace sorts first, followed by punctuation, digits and letters.
    """
    return collate(text, "UNICODE_CI_AI")
