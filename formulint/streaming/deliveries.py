"""Deduplication of redelivered stream records."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from formulint.runtime import register_module_by_value


def deduplicate_stream(stream_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Emit one row per key, no matter how late a duplicate arrives.

    Lateness is unbounded, so there is no watermark and the state store retains every key (but no
    other columns). Spark shuffles all rows for a key to one task before dropping duplicates, so
    each Arrow batch is deduplicated before the shuffle to keep a hot key from overloading a task.
    """
    key = list(key)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_rows = keys.group_by(key, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        key
    )


register_module_by_value(__name__)
