"""Render Python values as SQL literals.

``lit`` and ``isin`` make several JVM calls per value, so long lists are much cheaper to pass as a
single SQL expression.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable


def string_literal(text: str) -> str:
    """Render a SQL string, hex-encoding any text that the parser could mistake for syntax."""
    if re.fullmatch(r"[\w ,()/.&+-]*", text):
        return f"'{text}'"
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def string_array(values: Iterable[str]) -> str:
    """Render a SQL array of strings, which may be empty."""
    return f"CAST(array({', '.join(map(string_literal, values))}) AS ARRAY<STRING>)"


def double_literal(number: float) -> str:
    """Render a SQL double that round-trips exactly."""
    literal = repr(float(number))
    return f"{literal}D" if math.isfinite(number) else f"double('{literal}')"


def double_array(values: Iterable[float]) -> str:
    """Render a SQL array of doubles, which may be empty."""
    return f"CAST(array({', '.join(map(double_literal, values))}) AS ARRAY<DOUBLE>)"
