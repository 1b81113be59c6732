"""Parse lists of strings that were exported as Python literals, such as ``['a', "b"]``.

``from_json`` is not suitable: it rejects hexadecimal escapes and trailing commas, which would
silently drop products, and it accepts numbers, nested lists and trailing garbage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    length,
    lit,
    lpad,
    map_from_arrays,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    substring,
    transform,
    unhex,
    when,
)

from formulint.functions.reuse import accepts_names
from formulint.functions.text import replace_text

# Maps the character after a backslash to its decoded value. A line break is a line continuation.
_SIMPLE_ESCAPES = {
    "\\": "\\",
    "'": "'",
    '"': '"',
    "a": "\a",
    "b": "\b",
    "f": "\f",
    "n": "\n",
    "r": "\r",
    "t": "\t",
    "v": "\v",
    "\n": "",
    "\r": "",
}

# Possessive quantifiers keep matching linear and avoid stack overflows on long lists.
_HEX = r"\p{XDigit}"
_ESCAPE = (
    rf"\\(?:x{_HEX}{{2}}|(?:u|U000{_HEX}|U0010){_HEX}{{4}}|[0-7]{{1,3}}|\r\n|[^xuUN])"
)
_STRING = rf"""(?:'(?:[^'\\\n\r]++|{_ESCAPE})*+'|"(?:[^"\\\n\r]++|{_ESCAPE})*+")"""
_OPTIONAL_WHITESPACE = r"[ \t\f\r\n]*+"
_NON_EMPTY_LIST = rf"\A{_OPTIONAL_WHITESPACE}\[{_OPTIONAL_WHITESPACE}(?:[uU]?{_STRING}{_OPTIONAL_WHITESPACE}(?:,{_OPTIONAL_WHITESPACE}|(?=\])))++\]{_OPTIONAL_WHITESPACE}\z"
_EMPTY_LIST = (
    rf"\A{_OPTIONAL_WHITESPACE}\[{_OPTIONAL_WHITESPACE}\]{_OPTIONAL_WHITESPACE}\z"
)

# Fast path for the common case: single-quoted strings without escapes need no decoding.
_PLAIN_LIST = r"\A\['[^'\\\n\r]*+(?:', '[^'\\\n\r]*+)*+'\]\z"


@accepts_names
def is_filled_list(text: Column) -> Column:
    """Return whether the entire text is a non-empty list literal of strings."""
    return text.rlike(_NON_EMPTY_LIST)


@accepts_names
def is_empty_list(text: Column) -> Column:
    """Return whether the entire text is an empty list literal."""
    return text.rlike(_EMPTY_LIST)


@accepts_names
def parse_list(text: Column) -> Column:
    """Parse a list literal into decoded strings. Return null for an empty or invalid list."""
    quoted = regexp_extract_all(text, lit(_STRING), 0)
    unquoted = transform(
        quoted, lambda string: substring(string, 2, length(string) - 2)
    )
    return when(is_filled_list(text), transform(unquoted, _unescape))


@accepts_names
def join_list(text: Column) -> Column:
    """Parse a list literal like ``parse_list`` and join its strings with commas."""
    # Slicing off the delimiters as bytes avoids two scans over the text's characters.
    contents = substring(text.cast("binary"), 3, octet_length(text) - 4).cast("string")
    joined = replace_text(contents, "', '", ",")
    return when(text.rlike(_PLAIN_LIST), joined).otherwise(
        array_join(parse_list(text), ",")
    )


def _unescape(body: Column) -> Column:
    tokens = regexp_extract_all(body, lit(rf"[^\\]++|{_ESCAPE}"), 0)
    decoded = array_join(transform(tokens, _decode_escape), "")
    return when(body.contains("\\"), decoded).otherwise(body)


def _decode_escape(run: Column) -> Column:
    """Decode one escape sequence. Plain text and unknown escapes are returned unchanged."""
    specifier = substring(run, 2, 1)
    escape_map = map_from_arrays(
        lit([*_SIMPLE_ESCAPES]), lit([*_SIMPLE_ESCAPES.values()])
    )
    return (
        when(~run.startswith("\\"), run)
        .when(specifier.rlike("[xuU]"), _decode_code_point(substring(run, 3, 8)))
        .when(
            specifier.rlike("[0-7]"),
            _decode_code_point(conv(substring(run, 2, 3), 8, 16)),
        )
        .otherwise(coalesce(escape_map[specifier], run))
    )


def _decode_code_point(hex_code: Column) -> Column:
    """Decode a hex code point. Surrogates become U+FFFD because UTF-8 cannot encode them."""
    code_point = regexp_replace(
        lpad(hex_code, 8, "0"), "(?i)^0000d[89a-f]..", "0000fffd"
    )
    big_endian_bom = lit("0000feff")
    return decode(unhex(concat(big_endian_bom, code_point)), "UTF-32")
