"""Runner for streaming queries that write to a persisted table."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

FILES_PER_BATCH = 1000

# Deduplication state never expires, so store it on disk and checkpoint it incrementally.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_settings_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch writer and result reader.

    On restart, Spark replays the last batch with the same ID, so ``store_batch`` must be
    idempotent per batch ID. Checkpoints are stored under ``folder``.
    """

    stream: DataFrame
    store_batch: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]
    folder: str

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query with an optional trigger, such as ``processingTime="1 minute"``."""
        writer = self.stream.writeStream.foreachBatch(self.store_batch)
        if trigger:
            writer = writer.trigger(**trigger)
        with _settings_lock, _use_default_settings(
            self.stream.sparkSession, STATE_STORE_SETTINGS
        ):
            return writer.start(checkpointLocation=f"{self.folder}/progress")

    def catch_up(self) -> DataFrame:
        """Process all available files, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
