"""Run NumPy code on a DataFrame in Arrow batches of bounded size.

A transform takes one batch and returns its output columns in the order of the declared schema.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formulint.llm.words import run_starts

BatchTransform = Callable[[pa.RecordBatch], Sequence]

# Target bytes of text per transform call. Word arrays use about 30x the memory of their text.
_BATCH_TEXT_BYTES = 2**20


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(column, lit(""))


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and treating null text as empty."""
    valid_docs = docs.where(col("doc_id").isNotNull())
    return valid_docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def column_to_numpy(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """Convert a column to a NumPy array. The column must not contain nulls."""
    return batch[name].to_numpy(zero_copy_only=False)


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int]
) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def map_texts(df: DataFrame, func: BatchTransform, schema: str) -> DataFrame:
    """Apply a transform in batches of about 1 MB of ``text``. Individual texts are never split."""

    def rebatch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (batch[rows] for rows in _bounded_slices(batch["text"]))

    return _map_batches(df, rebatch, func, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: BatchTransform, schema: str
) -> DataFrame:
    """Apply a transform to batches of complete, contiguous groups.

    The key columns must be integers, and the caller is responsible for bounding group size.
    """

    def rebatch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            last_group_start = run_starts(
                *(column_to_numpy(rows, key) for key in keys)
            )[-1]
            if last_group_start:
                yield rows[:last_group_start]
            pending = [rows[last_group_start:]]
        yield from pending

    return _map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys), rebatch, func, schema
    )


def make_text_udf(
    func: Callable[[pa.Array], Sequence], schema: str
) -> Callable[[Column], Column]:
    """Wrap a function that returns one row per text as an Arrow UDF from text to a struct."""
    result_type = StructType.fromDDL(schema)
    pa_schema = to_arrow_schema(result_type)

    def transform_texts(texts: pa.Array) -> pa.Array:
        chunks = [
            _to_record_batch(func(texts[rows]), pa_schema)
            for rows in _bounded_slices(texts)
        ]
        return pa.concat_batches(chunks).to_struct_array()

    text_udf = arrow_udf(transform_texts, result_type)
    return lambda text: text_udf(text_or_empty(text))


def _map_batches(
    df: DataFrame, rebatch: Callable, func: BatchTransform, schema: str
) -> DataFrame:
    pa_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(func(batch), pa_schema) for batch in rebatch(batches))

    return df.mapInArrow(transform_batches, schema)


def _bounded_slices(texts: pa.Array) -> list[slice]:
    sizes = pc.binary_length(texts).to_numpy()
    starts = run_starts(np.cumsum(sizes, dtype=np.int64) // _BATCH_TEXT_BYTES)
    return [slice(start, end) for start, end in pairwise([*starts, len(texts)])]


def _to_record_batch(columns: Sequence, pa_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, pa_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=pa_schema)
