"""Batch and streaming readers for the input tables in a data directory."""

from __future__ import annotations

import logging
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, when
from pyspark.sql.types import DataType, IntegralType

from formulint.operators.ordering import with_position
from formulint.sources import filesystem
from formulint.sources.csv_files import read_csv
from formulint.sources.schemas import InputTable

log = logging.getLogger(__name__)

MULTI_LINE_SETTING = "spark.formulint.csv.multiLine"

# Spark error conditions that indicate a missing or corrupt file.
_READ_ERROR_PATTERN = re.compile(
    r"\[(PATH_NOT_FOUND|UNABLE_TO_INFER_SCHEMA|FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER)[.\]]"
)


class UnreadableInputError(ValueError):
    """Raised when an input is corrupt or inaccessible."""


class MissingColumnsError(UnreadableInputError):
    """Raised when an input is missing columns required for screening."""


def is_read_failure(error: Exception) -> bool:
    """Return whether the error comes from an unreadable input rather than, say, a failed write."""
    return isinstance(error, UnreadableInputError) or bool(
        _READ_ERROR_PATTERN.search(str(error))
    )


def read_table(spark: SparkSession, data_dir: str, table: InputTable) -> DataFrame:
    """Read ``NAME.parquet``, falling back to ``NAME.csv``, with the table's declared schema.

    Either path may be a file or a directory. If no CSV value contains a line break, set
    ``MULTI_LINE_SETTING`` to false so that Spark can split a large file across tasks.
    """
    parquet_path, csv_path = (
        f"{data_dir}/{table.name}.{suffix}" for suffix in ("parquet", "csv")
    )
    if not filesystem.exists(spark, parquet_path) and filesystem.exists(
        spark, csv_path
    ):
        multi_line = spark.conf.get(MULTI_LINE_SETTING, "true").lower() != "false"
        return read_csv_table(spark, csv_path, table, multi_line)
    return conform(spark.read.parquet(parquet_path), table)


def read_csv_table(
    spark: SparkSession, path: str, table: InputTable, multi_line: bool = True
) -> DataFrame:
    """Read a supplier's CSV export, accepting schema column names or the supplier's headers.

    If the schema has a ``row_id`` and the files do not, records are numbered from 1, ordered by
    file name and then by position in the file.
    """
    df = read_csv(spark, path, multi_line=multi_line)
    if "row_id" in table.schema.names and "row_id" not in df.columns:
        sort_keys = {
            "_file": col("_metadata.file_path"),
            "_split": col("_metadata.file_block_start"),
            "_place": monotonically_increasing_id(),
        }
        numbered_df = with_position(
            df.withColumns(sort_keys), list(sort_keys), "row_id"
        ).rows
        df = numbered_df.withColumn("row_id", col("row_id") + 1)
    return conform(df.toDF(*(table.headers.get(c, c) for c in df.columns)), table)


def conform(df: DataFrame, table: InputTable) -> DataFrame:
    """Select and cast the columns of ``df`` to match the table's schema.

    Values that cannot be cast become null, and a warning logs their count per column. A missing
    required column raises an error, because reading it as nulls would let every product pass
    screening.
    """
    dtypes = {field.name: field.dataType for field in df.schema}
    missing = [
        name for name in table.schema.names if name not in (*dtypes, *table.optional)
    ]
    if missing:
        raise MissingColumnsError(
            f"{table.name} lacks the columns {', '.join(missing)}"
        )
    casts = {
        field.name: _safe_cast(
            col(field.name) if field.name in dtypes else lit(None), field.dataType
        )
        for field in table.schema
        if dtypes.get(field.name) != field.dataType
    }
    failures = [
        (F.count(c) - F.count(expr)).alias(c)
        for c, expr in casts.items()
        if c in dtypes
    ]
    for name, count in df.agg(*failures).first().asDict().items() if failures else ():
        if count:
            log.warning(
                "%s: %d values of %s do not fit its type and are null",
                table.name,
                count,
                name,
            )
    return (df.withColumns(casts) if casts else df).selectExpr(*table.schema.names)


def _safe_cast(column: Column, target_type: DataType) -> Column:
    """Cast, returning null on failure. Integral types accept ``12.0``; ``12.5`` becomes null."""
    if not isinstance(target_type, IntegralType):
        return column.try_cast(target_type)
    decimal_col = column.try_cast("decimal(38,18)")
    return when(decimal_col % 1 == 0, decimal_col.try_cast(target_type))


def read_stream(
    spark: SparkSession, data_dir: str, table: InputTable, files_per_batch: int
) -> DataFrame:
    """Read ``NAME.parquet`` as a stream, after validating the schema of any existing files."""
    path = f"{data_dir}/{table.name}.parquet"
    if filesystem.has_data(spark, path):
        conform(spark.read.parquet(path), table)
    # Use a glob, since the streaming file source does not accept a plain path to a single file.
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", data_dir)
    reader = spark.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(f"{escaped_dir}/{{{table.name}}}.parquet")
