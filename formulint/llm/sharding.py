"""Split a corpus into shards of near-equal byte size using sample-based range partitioning.

Records are sorted by (text hash, document id). Quantiles of a size-weighted sample of these keys
serve as splitters (range boundaries). The exact size of each range is then computed, and oversized
ranges are split again in the same way. Each shard consists of consecutive ranges.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    nullif,
    octet_length,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from formulint.functions.numbers import total
from formulint.llm.batches import text_or_empty
from formulint.runtime import checkpoint

RECORD_OVERHEAD = 8
TOLERANCE = 0.01
MAX_RANGE_BYTES = 2**30

_INITIAL_RANGES = 1024
_SUBRANGES_PER_SPLIT = 16
_SAMPLES_PER_RANGE = 16
_INT64_MIN = -(2**63)


class _RangeStats(NamedTuple):
    """Per-range row counts, byte sizes, and flags for multiple distinct texts and sort keys."""

    rows: np.ndarray
    sizes: np.ndarray
    has_texts: np.ndarray
    has_keys: np.ndarray


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    tolerance: float = TOLERANCE,
    max_range_bytes: int = MAX_RANGE_BYTES,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its contiguous zero-based index in the shard.

    The result also contains ``document``, a struct of all input columns, and ``size``, the UTF-8
    byte length of the text (0 if null) plus ``RECORD_OVERHEAD``.

    Shard sizes deviate from the mean by at most ``tolerance`` times the mean or the size of the
    largest record, whichever is greater. Records are never split, so small inputs may leave some
    shards empty. Identical texts share a shard unless their combined size exceeds that bound. Rows
    with the same text and id, including nulls, count as one record but get separate slots.

    No window partition used for row numbering exceeds ``max_range_bytes``. The result is
    independent of input order and partitioning. Additional columns may have any name, and empty
    input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be a shard or more")
    keyed_df = docs.select(
        struct("*").alias("document"),
        (octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD).alias("size"),
        xxhash64(text_or_empty()).alias("major"),
        coalesce(col("doc_id").cast("long"), lit(_INT64_MIN)).alias("minor"),
    )
    splitters, stats = _find_splitters(
        keyed_df.drop("document"), num_shards, tolerance, max_range_bytes
    )

    midpoints = np.cumsum(stats.sizes) - stats.sizes / 2
    shard_ids = np.minimum(
        midpoints * num_shards // max(stats.sizes.sum(), 1), num_shards - 1
    ).astype(int)
    row_offsets = np.cumsum(stats.rows) - stats.rows
    first_slots = row_offsets - row_offsets[np.searchsorted(shard_ids, shard_ids)]
    assigned_df = keyed_df.withColumn(
        "range", _lookup_range(splitters, shard=shard_ids, first_slot=first_slots)
    )
    index_in_range = (
        row_number().over(Window.partitionBy("range.no").orderBy("major", "minor")) - 1
    )
    slot = (col("range.first_slot") + index_in_range).alias("slot")
    return assigned_df.select(
        "document", "size", col("range.shard").cast("int").alias("shard"), slot
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    Large shards are written by multiple tasks. Sorting a shard's files by name gives slot order.
    """
    sorted_df = checkpoint(assigned_df.select("shard", "slot", "document")).orderBy(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _find_splitters(
    keys_df: DataFrame, num_shards: int, tolerance: float, max_range_bytes: int
) -> tuple[np.ndarray, _RangeStats]:
    """Refine splitters until each range fits in a task and shard boundaries are within tolerance."""
    observation = Observation()
    keys_df = checkpoint(
        keys_df.groupBy("major", "minor")
        .agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
        .observe(
            observation,
            total("size").alias("bytes"),
            total("rows").alias("rows"),
            F.max("size").alias("largest"),
        )
    )
    metrics = observation.get
    splitters = np.array([], "S16")
    stats = _RangeStats(
        *(
            np.array([value])
            for value in (metrics["rows"], metrics["bytes"], True, True)
        )
    )
    if not metrics["rows"]:
        return splitters, stats

    shard_bytes = metrics["bytes"] / num_shards
    tolerance_bytes = max(tolerance * shard_bytes, 1)
    subrange_counts = np.array(
        [max(_INITIAL_RANGES, 4 * num_shards, 2 * metrics["bytes"] // max_range_bytes)]
    )
    for iteration in count():
        splitters = np.union1d(
            splitters,
            _sample_splitters(keys_df, splitters, stats, subrange_counts, iteration),
        )
        stats = _compute_range_stats(keys_df, splitters)
        end_offsets = np.cumsum(stats.sizes)
        crosses_boundary = (end_offsets - stats.sizes) // shard_bytes < (
            end_offsets - 0.5
        ) // shard_bytes
        needs_split = (stats.sizes > max_range_bytes) | crosses_boundary & (
            stats.sizes > tolerance_bytes
        )
        needs_split &= stats.has_texts | stats.has_keys & (
            stats.sizes > metrics["largest"]
        )
        if not needs_split.any():
            return splitters, stats
        subrange_counts = needs_split * np.maximum(
            _SUBRANGES_PER_SPLIT, 2 * stats.sizes // max_range_bytes
        )


def _sample_splitters(
    keys_df: DataFrame,
    splitters: np.ndarray,
    stats: _RangeStats,
    subrange_counts: np.ndarray,
    seed: int,
) -> np.ndarray:
    """Estimate the quantiles that split each range into subranges from a size-weighted sample.

    The sample averages ``_SAMPLES_PER_RANGE`` keys per subrange, regardless of the row count.
    """
    strides = np.where(
        subrange_counts > 0,
        stats.sizes // np.maximum(_SAMPLES_PER_RANGE * subrange_counts, 1) + 1,
        0,
    )
    stride = nullif(col("range.stride"), lit(0))
    sample = (
        keys_df.withColumn("range", _lookup_range(splitters, stride=strides))
        .filter(pmod(xxhash64(lit(seed), "major", "minor"), stride) < col("size"))
        .select("range.no", "major", "minor", greatest("size", "range.stride"))
        .toArrow()
        .sort_by([("major", "ascending"), ("minor", "ascending")])
    )
    range_ids, major, minor, weights = (column.to_numpy() for column in sample.columns)
    bounds = np.searchsorted(range_ids, np.arange(len(subrange_counts) + 1))
    new_splitters = [splitters[:0]]
    for range_id in np.unique(range_ids):
        cum_weights = np.cumsum(weights[bounds[range_id] : bounds[range_id + 1]])
        targets = (
            cum_weights[-1]
            * np.arange(1, subrange_counts[range_id])
            / subrange_counts[range_id]
        )
        indices, counts = np.unique(
            bounds[range_id] + np.searchsorted(cum_weights, targets), return_counts=True
        )
        # Isolate hot keys that span multiple quantiles by adding a splitter after them as well.
        # Split by text hash first to keep identical texts together.
        hot_indices = indices[
            (counts > 1) | np.append(np.diff(major[indices]) == 0, False)
        ]
        split_by_text = stats.has_texts[range_id]
        new_splitters.append(
            _encode_sort_keys(
                major[indices], np.where(split_by_text, _INT64_MIN, minor[indices])
            )
        )
        new_splitters.append(
            _encode_sort_keys(
                major[hot_indices] + split_by_text,
                np.where(split_by_text, _INT64_MIN, minor[hot_indices] + 1),
            )
        )
    return np.concatenate(new_splitters)


def _compute_range_stats(keys_df: DataFrame, splitters: np.ndarray) -> _RangeStats:
    has_multiple = [F.min(name) < F.max(name) for name in ("major", "minor")]
    aggregates = (
        keys_df.groupBy(_lookup_range(splitters)["no"])
        .agg(
            F.sum("rows"),
            F.sum("size"),
            has_multiple[0],
            has_multiple[0] | has_multiple[1],
        )
        .toArrow()
    )
    range_ids, *columns = (column.to_numpy() for column in aggregates.columns)
    stats = _RangeStats(
        *(np.zeros(len(splitters) + 1, column.dtype) for column in columns)
    )
    for field, column in zip(stats, columns):
        field[range_ids] = column
    return stats


def _lookup_range(splitters: np.ndarray, **range_values: np.ndarray) -> Column:
    """Return a struct of each row's range index, ``no``, and that range's value from each array."""
    fields = {"no": np.arange(len(splitters) + 1), **range_values}

    @arrow_udf(", ".join(f"{name} long" for name in fields))
    def find_range(major: pa.Array, minor: pa.Array) -> pa.Array:
        range_ids = np.searchsorted(
            splitters, _encode_sort_keys(major.to_numpy(), minor.to_numpy()), "right"
        )
        return pa.StructArray.from_arrays(
            [field[range_ids] for field in fields.values()], [*fields]
        )

    return find_range("major", "minor")


def _encode_sort_keys(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Encode pairs of signed integers as order-preserving byte strings."""
    return (
        (np.column_stack([major, minor]) ^ _INT64_MIN).astype(">i8").view("S16").ravel()
    )
