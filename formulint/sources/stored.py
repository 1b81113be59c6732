"""Parquet tables whose updates can be safely interrupted and retried.

New data is never written to a directory that readers are using. It goes to an unused directory
and is committed by creating an empty marker file named after its version. The commit needs no
rename, so it is as safe on an object store as on a file system.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from formulint.runtime import create_local_dataframe
from formulint.sources import filesystem

# Fully compact an upsert table once its deltas reach this fraction of the base table's bytes.
_COMPACTION_RATIO = 0.25


class _VersionSlots:
    """A fixed pool of directories reused to store numbered versions."""

    def __init__(self, spark: SparkSession, prefix: str, count: int) -> None:
        self._spark = spark
        self._folders = [f"{prefix}-{index}" for index in range(count)]

    def committed(self) -> dict[int, str]:
        """Map each committed version to its directory."""
        return {
            int(marker): folder
            for folder in self._folders
            for marker in filesystem.file_sizes(self._spark, f"{folder}/_version")
        }

    def latest(self) -> dict[int, str]:
        """Map the latest committed version, if any, to its directory."""
        return dict(sorted(self.committed().items())[-1:])

    def commit(self, df: DataFrame, version: int, in_use: Collection[str]) -> None:
        """Write a version to an unused directory and mark it as committed."""
        folder = next(folder for folder in self._folders if folder not in in_use)
        write_parquet(df, folder)
        filesystem.write_text(self._spark, f"{folder}/_schema", df.schema.json())
        filesystem.write_text(self._spark, f"{folder}/_version/{version}", "")


def write_parquet(df: DataFrame, folder: str) -> None:
    """Write Parquet, overwriting previous output. Fail if the directory has unrelated files."""
    filesystem.check_replaceable(df.sparkSession, folder)
    df.write.parquet(folder, mode="overwrite")


def _read(spark: SparkSession, schema: StructType, folders: Sequence[str]) -> DataFrame:
    if not folders:
        return create_local_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(*folders).select(*schema.names)


class StoredTable:
    """A table updated by full overwrite. A new version may be computed from the current one."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._copies = _VersionSlots(spark, f"{path}/copy", 2)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._copies.committed())

    def read(self) -> DataFrame:
        """Read the current version. The DataFrame stays valid through one subsequent ``replace``.

        The schema is stored alongside the data to avoid a schema inference job on every read.
        """
        current = self._copies.latest()
        if not current:
            raise FileNotFoundError(f"No table is stored in {self.path}")
        [folder] = current.values()
        if schema_json := filesystem.read_text(self._spark, f"{folder}/_schema"):
            return self._spark.read.schema(
                StructType.fromJson(json.loads(schema_json))
            ).parquet(folder)
        return self._spark.read.parquet(folder)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. On failure, the previous version stays current."""
        current = self._copies.latest()
        self._copies.commit(df, max(current, default=-1) + 1, in_use=current.values())

    def derive(self, folder: str, write_fn: Callable[[DataFrame], None]) -> None:
        """Export the table with ``write_fn`` and record the source version in ``folder``."""
        marker_path = self._marker(folder)
        write_fn(self.read())
        filesystem.write_text(self._spark, marker_path, "")

    def is_source_of(self, folder: str) -> bool:
        """Return whether ``derive`` has exported the current version to ``folder``."""
        return filesystem.exists(self._spark, self._marker(folder))

    def _marker(self, folder: str) -> str:
        """Build the lineage marker path by hashing part file names, which are unique per write."""
        source_folders = self._copies.latest().values()
        part_names = [
            sorted(filesystem.file_sizes(self._spark, source, "part-*"))
            for source in source_folders
        ]
        return f"{folder}/_made_from/{hashlib.sha256(repr(part_names).encode()).hexdigest()}"


class AppendTable:
    """An append-only table partitioned by micro-batch. A replay overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.path = path
        self._spark = spark
        self._schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append one micro-batch."""
        write_parquet(df, f"{self.path}/batch={batch_id}")

    def read(self) -> DataFrame:
        """Read the rows of all micro-batches."""
        folders = [self.path] if filesystem.exists(self._spark, self.path) else []
        return _read(self._spark, self._schema, folders)


class UpsertTable:
    """A merge-on-read table with one row per key, updated by streaming micro-batches.

    ``merge_fn`` reduces any rows with the table's schema to one per key and must be associative.
    Each batch is written as a delta and merged on read, so write cost is independent of table
    size. After ``max_pending`` deltas, the next batch compacts them into one. The base table is
    rewritten only when the deltas become large relative to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge_fn: Callable[[DataFrame], DataFrame],
        max_pending: int = 8,
    ) -> None:
        self.path = path
        self._spark = spark
        self._schema = schema
        self._merge = merge_fn
        self._max_pending = max_pending
        self._copies = _VersionSlots(spark, f"{path}/copy", 2)
        self._gathered = _VersionSlots(spark, f"{path}/gathered", 2)
        self._changes = _VersionSlots(spark, f"{path}/changes", max_pending)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch. Replaying the latest batch leaves the table unchanged."""
        base, compacted, pending = self._live_versions()
        latest_id = max(base | compacted | pending, default=-1)
        if batch_id < latest_id:
            raise ValueError(
                f"{self.path} is at batch {latest_id}, ahead of its stream at {batch_id}"
            )
        if batch_id == latest_id:
            # A stateful stream only commits its state once the batch has been fully consumed.
            df.write.format("noop").mode("append").save()
            return
        batch_df = df.select(*self._schema.names)
        if len(pending) < self._max_pending:
            self._changes.commit(
                self._merge(batch_df), batch_id, in_use=pending.values()
            )
            return
        slots = self._gathered
        current = compacted
        folders = [*(compacted | pending).values()]
        if self._bytes(folders) >= _COMPACTION_RATIO * self._bytes(base.values()):
            slots = self._copies
            current = base
            folders = [*base.values(), *folders]
        merged_df = self._merge(
            batch_df.unionByName(_read(df.sparkSession, self._schema, folders))
        )
        slots.commit(merged_df, batch_id, in_use=current.values())

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        folders = [
            folder for level in self._live_versions() for folder in level.values()
        ]
        df = _read(self._spark, self._schema, folders)
        return self._merge(df) if len(folders) > 1 else df

    def _live_versions(self) -> list[dict[int, str]]:
        """Return the live versions per level: base table, compacted delta and pending deltas."""
        levels, high_water_mark = [], -1
        for versions in (
            self._copies.latest(),
            self._gathered.latest(),
            self._changes.committed(),
        ):
            levels.append(
                {
                    batch_id: versions[batch_id]
                    for batch_id in versions
                    if batch_id > high_water_mark
                }
            )
            high_water_mark = max([high_water_mark, *versions])
        return levels

    def _bytes(self, folders: Collection[str]) -> int:
        return sum(
            sum(filesystem.file_sizes(self._spark, f, "part-*").values())
            for f in folders
        )
