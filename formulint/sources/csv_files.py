"""CSV readers and writers. Each output is a directory of part files, written in parallel."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StructType

from formulint.functions.reuse import accepts_names
from formulint.functions.text import replace_text
from formulint.operators.ordering import row_index_in_partition
from formulint.runtime import map_concurrently
from formulint.sources import filesystem

log = logging.getLogger(__name__)

BYTE_ORDER_MARK = "\ufeff"
SNAPSHOT_TIME_FORMAT = "%Y%m%d_%H%M%S"

# A multiline CSV file is not splittable and is read by a single task, so cap the file size.
RECORDS_PER_FILE = 1_000_000

# RFC 4180 quoting. By default Spark escapes with backslashes and trims whitespace on write.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The fastest level is enough to compress values repeated across adjacent records.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Disable column pruning: Spark only validates a record's field count if it parses every field.
_STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "columnPruning": False,
    "enforceSchema": False,
}

# Spark reads a quoted empty field as null unless nullValue is set to another string.
_NULL_SENTINEL = "\x00null\x00"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    infer_types: bool = False,
    keep_empty_text: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read UTF-8 CSV with a header and an optional byte-order mark (BOM).

    Every file's header must match ``schema``. Without a schema, columns are strings unless
    ``infer_types`` is set. Empty fields are read as null. With ``keep_empty_text``, quoted empty
    fields are read as empty strings, so ``write_csv`` output round-trips except for NUL
    characters, which Spark drops. Disable ``multi_line`` for files without embedded newlines so
    that large files can be split.

    A record whose field count differs from the header's fails the read, and the error includes
    the record. Truncating it could drop a restricted ingredient and cause a false negative.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS,
        **_STRICT_READ_OPTIONS,
        multiLine=multi_line,
        inferSchema=infer_types,
    )
    if keep_empty_text:
        reader = reader.option("nullValue", _NULL_SENTINEL)
    return reader.csv(path, schema)


def write_csv(
    df: DataFrame, path: str, mode: str = "overwrite", *, gzip: bool = False
) -> int:
    """Write CSV with a header and minimal quoting, and return the record count.

    A sorted DataFrame keeps its order when the part files are read in name order. With ``gzip``
    the files end in ``.csv.gz``, which ``read_csv`` decompresses automatically.
    """
    filesystem.check_replaceable(df.sparkSession, path)
    observation = Observation()
    writer = df.observe(observation, count("*").alias("rows")).write
    if gzip:
        writer = writer.options(**_GZIP_OPTIONS)
    writer.options(**_CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE).csv(path, mode)
    return observation.get["rows"]


def write_dashboard_csv(df: DataFrame, path: str) -> None:
    """Write CSV in the format dashboard tools expect, with a BOM and every field quoted.

    Spark's CSV writer cannot emit a BOM, so records are written as text, with the BOM and header
    prepended to the first record of each file.
    """
    filesystem.check_replaceable(df.sparkSession, path)
    quoted_names = ",".join('"' + name.replace('"', '""') + '"' for name in df.columns)
    heading = f"{BYTE_ORDER_MARK}{quoted_names}\n"
    record = concat_ws(",", *(_quote_field(f"`{name}`") for name in df.columns))
    is_first_in_file = (
        row_index_in_partition(monotonically_increasing_id()) % RECORDS_PER_FILE == 0
    )
    # Optimizer barrier: without it, Spark assigns IDs to a local relation before partitioning it.
    observed_df = df.observe("dashboard_rows", count("*"))
    lines_df = observed_df.select(
        concat(when(is_first_in_file, heading).otherwise(""), record)
    )
    lines_df.write.mode("overwrite").option("maxRecordsPerFile", RECORDS_PER_FILE).text(
        path
    )
    _finalize_part_files(df.sparkSession, path, heading)


def _finalize_part_files(spark: SparkSession, folder: str, heading: str) -> None:
    """Rename ``.txt`` part files to ``.csv`` and write the header to any that are empty."""

    def finalize_file(name: str) -> None:
        if sizes[name] == 0:
            filesystem.write_text(spark, f"{folder}/{name}", heading)
        filesystem.rename(
            spark, f"{folder}/{name}", f"{folder}/{name.removesuffix('.txt')}.csv"
        )

    sizes = filesystem.file_sizes(spark, folder, "part-*.txt")
    map_concurrently(spark, finalize_file, sizes, workers=32)


@accepts_names
def _quote_field(value: Column) -> Column:
    escaped = replace_text(coalesce(value.cast("string"), lit("")), '"', '""')
    return concat(lit('"'), escaped, lit('"'))


class Snapshot(NamedTuple):
    """A snapshot's directory name and row count. Empty snapshots have no directory or name."""

    name: str | None
    row_count: int


NO_SNAPSHOT = Snapshot(None, 0)


def write_snapshot(
    df: DataFrame, folder: str, source: str, run_time: datetime
) -> Snapshot:
    """Save ``df`` as ``SOURCE_YYYYmmdd_HHMMSS`` unless it is empty. Fail if the path exists."""
    if df.isEmpty():
        log.warning("%s has no rows, so no snapshot was saved", source)
        return NO_SNAPSHOT
    name = f"{source}_{run_time.strftime(SNAPSHOT_TIME_FORMAT)}"
    row_count = write_csv(df, f"{folder}/{name}", mode="errorifexists")
    log.info("Saved %d rows as %s", row_count, name)
    return Snapshot(name, row_count)
