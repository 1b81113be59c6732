"""Memoise large column expressions so that each is built only once.

Building a nested expression takes hundreds of JVM calls, which a streaming job would repeat for
every micro-batch. Expressions are immutable and hold no data, so they are safe to share.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import col

Expression = TypeVar("Expression")


def built_once(build: Callable[..., Expression]) -> Callable[..., Expression]:
    """Memoise an expression builder, keyed by its arguments and the active Spark context."""

    @lru_cache
    def build_cached(spark_context: SparkContext, *args: Hashable) -> Expression:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> Expression:
        return build_cached(SparkContext._active_spark_context, *args)

    return wrapper


def accepts_names(build: Callable[..., Column]) -> Callable[..., Column]:
    """Let a column function accept column names. Name-only calls are memoised by ``built_once``."""
    build_from_names = built_once(lambda *names: build(*map(col, names)))

    @wraps(build)
    def wrapper(*columns: Column | str) -> Column:
        if all(isinstance(column, str) for column in columns):
            return build_from_names(*columns)
        return build(
            *(col(column) if isinstance(column, str) else column for column in columns)
        )

    return wrapper
