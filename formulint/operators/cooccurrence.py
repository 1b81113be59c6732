"""Pairwise co-occurrence counts for the elements of an array column."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formulint.runtime import register_module_by_value


def count_cooccurrences(df: DataFrame, array_col: str) -> DataFrame:
    """For each string pair ``first`` <= ``second``, count the rows whose array contains both.

    Arrays must not contain nulls or duplicates. Rows where ``first`` equals ``second`` give the
    frequency of that element.

    Arrays are never exploded into pairs. Each Arrow batch is reduced to a sparse co-occurrence
    matrix, and Spark sums the partial counts.
    """
    partial_counts_df = df.select(array_col).mapInArrow(
        _count_batch_cooccurrences, "first string, second string, together bigint"
    )
    return partial_counts_df.groupBy("first", "second").agg(
        F.sum("together").alias("together")
    )


def _count_batch_cooccurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        arrays = batch.column(0)
        elements = arrays.flatten()
        if len(elements) == 0:
            continue
        vocabulary = elements.unique().sort()
        codes = pc.index_in(elements, vocabulary).to_numpy()
        offsets = np.concatenate([[0], np.cumsum(arrays.value_lengths().fill_null(0))])
        encoded_arrays = pa.LargeListArray.from_arrays(offsets, codes)

        # Build the matrix one row at a time, from the arrays that contain that row's element.
        parent_indices = np.repeat(np.arange(len(arrays)), np.diff(offsets))[
            np.argsort(codes)
        ]
        first_codes, second_codes, counts = [], [], []
        for code, indices in enumerate(
            np.split(parent_indices, np.cumsum(np.bincount(codes))[:-1])
        ):
            paired_codes = encoded_arrays.take(indices).flatten().to_numpy()
            unique_codes, pair_counts = np.unique(
                paired_codes[paired_codes >= code], return_counts=True
            )
            first_codes.append(np.full(len(unique_codes), code))
            second_codes.append(unique_codes)
            counts.append(pair_counts)
        yield pa.record_batch(
            {
                "first": vocabulary.take(np.concatenate(first_codes)),
                "second": vocabulary.take(np.concatenate(second_codes)),
                "together": np.concatenate(counts),
            }
        )


register_module_by_value(__name__)
