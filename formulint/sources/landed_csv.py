"""Parse catalog B files from a landing table that stores one complete CSV file per row.

Each file is validated as a whole. Unreadable files are reported instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    get,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    substr,
    transform,
    when,
)

from formulint.functions.generators import select_where
from formulint.functions.reuse import accepts_names
from formulint.functions.text import replace_text
from formulint.operators.ordering import keep_first
from formulint.sources.csv_files import BYTE_ORDER_MARK
from formulint.sources.schemas import CATALOG_B

# A field is quoted only if it starts with a quote; elsewhere a quote is a literal character.
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"'
_UNQUOTED_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}|(?!")){_UNQUOTED_PATTERN}'
_NEXT_FIELD_PATTERN = rf"\G({_FIELD_PATTERN})(?:,|\r?\n)"
_NEXT_RECORD_PATTERN = rf"\G{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\n"

_NUMBER_PATTERNS = {
    "price": r"\A[+-]?\d+\z",
    "rank_score": r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)\z",
}


def deduplicate_files(files_df: DataFrame) -> DataFrame:
    """Deduplicate files by content, keeping the earliest. Files with null content are all kept."""
    digest = coalesce(sha2("csv_text", 256), col("file_id").cast("string"))
    return keep_first(
        files_df.withColumn("digest", digest), ["digest"], ["landed_at", "file_id"]
    )


def parse_files(files_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse files into one row per record, or one row with a ``reason`` per unreadable file.

    Pass the result to ``extract_listings`` and ``get_unreadable_files``.
    """
    file_cols = ["file_id", "file_name", *passthrough_cols]
    tokenized_df = (
        files_df.select(*file_cols, _normalize_text("csv_text").alias("text"))
        .withColumn("lines", regexp_extract_all("text", lit(_NEXT_RECORD_PATTERN), 0))
        .withColumn("records", _split_fields("lines"))
        .withColumn("places", _column_indices("records"))
        .withColumn("reason", _unreadable_reason("text", "lines", "records", "places"))
    )
    data_records = when(
        col("reason").isNull(), F.slice("records", 2, array_size("records"))
    )
    exploded_records = posexplode_outer(data_records).alias("no", "fields")
    records_df = tokenized_df.select(*file_cols, "reason", "places", exploded_records)
    catalog_cols = list(CATALOG_B.headers.values())
    untyped_df = records_df.withColumn(
        "values", _select_values("fields", "places")
    ).selectExpr(
        *file_cols,
        "reason",
        "no + 1 AS record_no",
        *(f"values[{index}] AS {name}" for index, name in enumerate(catalog_cols)),
    )
    return untyped_df.withColumns(
        {name: _parse_number(name) for name in _NUMBER_PATTERNS}
    )


def extract_listings(parsed_df: DataFrame) -> DataFrame:
    """Return the typed records of all readable files, numbered from 1 within each file."""
    records_df = parsed_df.filter(col("record_no").isNotNull())
    return records_df.select("file_id", "record_no", *CATALOG_B.headers.values())


def append_to_catalog(catalog_b_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Append parsed records to catalog B. ``parsed_df`` must include ``landed_at``.

    ``row_id`` becomes a composite sort key (a struct) that orders catalog rows first, then new
    records by arrival, so rows do not need renumbering.
    """

    def with_sort_key(df: DataFrame, *key_exprs: str) -> DataFrame:
        fields = ", ".join(
            f"{expr} AS key{index}" for index, expr in enumerate(key_exprs)
        )
        return df.selectExpr(f"struct({fields}) AS row_id", *CATALOG_B.headers.values())

    records_df = parsed_df.filter(col("record_no").isNotNull())
    keyed_catalog_df = with_sort_key(
        catalog_b_df, "0", "timestamp_seconds(0)", "row_id", "0"
    )
    return keyed_catalog_df.union(
        with_sort_key(records_df, "1", "landed_at", "file_id", "record_no")
    )


def get_skipped_files(
    files_df: DataFrame, deduplicated_df: DataFrame, parsed_df: DataFrame
) -> DataFrame:
    """Return unreadable first deliveries, plus all duplicates with the reason ``sent_again``."""
    duplicates_df = files_df.join(deduplicated_df, "file_id", "left_anti")
    return get_unreadable_files(parsed_df).union(
        duplicates_df.select("file_id", "file_name", lit("sent_again"))
    )


def get_unreadable_files(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected files with their rejection reason.

    ``reason`` is ``no_content``, ``open_quote``, ``missing_column`` or ``long_record``.
    """
    return parsed_df.select(
        "file_id", "file_name", select_where(col("reason")).alias("reason")
    )


@accepts_names
def _normalize_text(text: Column) -> Column:
    """Strip the byte-order mark and append a newline to terminate the last record."""
    without_bom = when(
        text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    return concat(coalesce(without_bom, lit("")), lit("\n"))


@accepts_names
def _split_fields(lines: Column) -> Column:
    non_empty_lines = F.filter(lines, lambda line: ~line.isin("\n", "\r\n"))
    return transform(
        non_empty_lines,
        lambda line: regexp_extract_all(line, lit(_NEXT_FIELD_PATTERN), 1),
    )


@accepts_names
def _column_indices(records: Column) -> Column:
    """Return the zero-based header index of each required column, or -1 if it is missing."""
    header = transform(get(records, 0), _unquote)
    required_names = lit(list(CATALOG_B.headers))
    return transform(
        required_names, lambda name: array_position(header, name).cast("int") - 1
    )


@accepts_names
def _unreadable_reason(
    text: Column, lines: Column, records: Column, places: Column
) -> Column:
    # Record matches must be contiguous, so an unclosed quote leaves the remaining text unmatched.
    matched_bytes = aggregate(lines, lit(0), lambda acc, line: acc + octet_length(line))
    max_field_count = array_max(transform(records, array_size))
    return (
        when(matched_bytes < octet_length(text), "open_quote")
        .when(array_size(records) == 0, "no_content")
        .when(array_contains(places, -1), "missing_column")
        .when(max_field_count > array_size(get(records, 0)), "long_record")
    )


@accepts_names
def _select_values(fields: Column, places: Column) -> Column:
    values = transform(transform(places, lambda index: get(fields, index)), _unquote)
    return transform(values, lambda value: when(value != "", value))


def _parse_number(name: str) -> Column:
    text = col(name)
    return when(
        text.rlike(_NUMBER_PATTERNS[name]),
        text.try_cast(CATALOG_B.schema[name].dataType),
    )


def _unquote(field: Column) -> Column:
    unescaped = replace_text(
        regexp_extract(field, rf"\A{_QUOTED_PATTERN}", 1), '""', '"'
    )
    suffix = regexp_replace(field, rf"\A{_QUOTED_PATTERN}", "")
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)
