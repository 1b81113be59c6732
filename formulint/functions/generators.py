"""Explode and filter expensive expressions without evaluating them twice.

Predicate pushdown moves a filter below the projection that computes its input and inlines the
expression into the filter. Spark also infers such a filter whenever a bare column is exploded. For
an expression that makes several regex passes over long text, either multiplies the job's cost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, explode, isnotnull, posexplode


def explode_computed(array_col: str) -> Column:
    """Apply ``explode`` to a computed column without re-evaluating it."""
    return explode(concat(array_col))


def posexplode_computed(array_col: str) -> Column:
    """Apply ``posexplode`` to a computed column without re-evaluating it."""
    return posexplode(concat(array_col))


def select_where(
    value: Column, predicate: Callable[[Column], Column] = isnotnull
) -> Column:
    """Select a value, keeping only the rows where it satisfies the predicate."""
    return explode(F.filter(array(value), predicate))
