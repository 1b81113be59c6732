"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.types import StructType

from formulint.llm.words import WORD_PATTERN
from formulint.runtime import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One",
    "é É \x00 😀",
    "two words",
    "x" * 100_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row n count start end score size shard slot block epoch group_size checksum shingles path token
    weight component_id n_tokens spans kept key range_no toxic deleted tokenizer item_id _salt a.b
""".split()


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame with multiple partitions, padding short rows with nulls."""
    return create_local_dataframe(
        spark, rows, StructType.fromDDL(schema_ddl)
    ).repartition(3)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = (
        lit("extra").alias(c) for c in CONFLICTING_COLUMN_NAMES if c not in df.columns
    )
    return df.select("*", *extra_cols, create_map(lit("k"), lit(1)).alias("tags"))


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples, without Spark."""
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def generate_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int, vocab_size: int
) -> list[str]:
    """Return a copy of ``words`` where each edit replaces a word with zero to two random words."""
    edited = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + 1] = generate_words(
            rng, rng.choice([0, 1, 1, 2]), vocab_size
        )
    return edited
