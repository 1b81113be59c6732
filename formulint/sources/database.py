"""Read from and write to relational databases over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from formulint.runtime import is_local_mode

SETTINGS_PREFIX = "spark.formulint.jdbc."

_HISTOGRAM_BINS = 4096


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``options`` accepts any Spark JDBC option, such as ``user``.

    ``connections`` limits the number of tasks that connect to the database concurrently.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """The database in ``spark.formulint.jdbc.url``, with its sibling settings as options."""
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            return None
        connections = int(options.pop("connections", cls.connections))
        return cls(options.pop("url"), options, connections)

    @classmethod
    def embedded(cls, spark: SparkSession, name: str = "formulint") -> Database:
        """Return an in-memory Derby database in a local session's JVM, for demos and tests."""
        if not is_local_mode(spark):
            raise ValueError(
                f"Executors cannot see an embedded database; set {SETTINGS_PREFIX}url"
            )
        # Prevent Derby from writing a log file to the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.Writer.nullWriter"
        )
        return cls(f"jdbc:derby:memory:{name};create=true")

    def replace_table(self, df: DataFrame, table: str) -> None:
        """Recreate the table and load it with batched inserts, one transaction per task."""
        writer = df.write.format("jdbc").options(
            url=self.url,
            dbtable=table,
            numPartitions=self.connections,
            batchsize=self.batch_size,
        )
        writer.options(**self.options).save(mode="overwrite")

    def read_table(
        self, spark: SparkSession, table: str, split_on: str | None = None
    ) -> DataFrame:
        """Read a table, range-partitioned on the numeric column ``split_on`` if given."""
        predicates = self._ranges(spark, table, split_on) if split_on else None
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._read_options()
        )

    def read_query(self, spark: SparkSession, query: str) -> DataFrame:
        """Push a query down to the database and return the result."""
        return spark.read.load(
            format="jdbc", url=self.url, query=query, **self._read_options()
        )

    def _ranges(self, spark: SparkSession, table: str, column: str) -> list[str] | None:
        """Build predicates for evenly sized partitions from a database-side histogram."""
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        col_sql = dialect.quoteIdentifier(column)
        bounds_query = (
            f"SELECT MIN({col_sql}) AS low, MAX({col_sql}) AS high FROM {table}"
        )
        low, high = self.read_query(spark, bounds_query).first()
        if low == high or self.connections == 1:
            return None
        low, bin_width = float(low), float(high - low) / _HISTOGRAM_BINS
        offset_sql = f"COALESCE({col_sql}, {low:e}) - ({low:e})"
        bin_query = f"SELECT FLOOR(({offset_sql}) / {bin_width:e}) AS bin FROM {table}"
        histogram_query = (
            f"SELECT bin, COUNT(*) AS total FROM ({bin_query}) binned GROUP BY bin"
        )
        bins, counts = np.array(
            sorted(self.read_query(spark, histogram_query).collect()), float
        ).T
        quantiles = np.arange(1, self.connections) / self.connections
        boundary_bins = np.unique(
            bins[np.searchsorted(np.cumsum(counts), quantiles * counts.sum())]
        )
        splits = [f"{split:e}" for split in low + (boundary_bins + 1) * bin_width]
        inner_ranges = (
            f"{col_sql} >= {start} AND {col_sql} < {end}"
            for start, end in pairwise(splits)
        )
        return [
            f"{col_sql} IS NULL OR {col_sql} < {splits[0]}",
            *inner_ranges,
            f"{col_sql} >= {splits[-1]}",
        ]

    def _read_options(self) -> dict[str, str]:
        return {"fetchsize": str(self.batch_size), **self.options}
