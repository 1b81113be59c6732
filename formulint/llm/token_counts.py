"""Maintain token totals by source, language and tokenizer version using signed deltas.

The ledger is a sequence of batches. For each inserted row, a batch records an entry with a document
count of +1 and the row's token count. For each deleted row it records the negated entry, and an
update is a delete plus an insert. Totals are updated incrementally by adding a batch's entries to
the previous totals, so no text is tokenized twice.

Once most entries cancel out, the next batch first compacts them into a snapshot (``balance``), and
later batches read from that snapshot onward. The cost of a commit therefore scales with the size of
the corpus rather than the length of its history.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, struct, xxhash64
from pyspark.sql.types import StructType

from formulint.functions.numbers import total
from formulint.llm.batches import text_or_empty
from formulint.llm.vocabularies import Tokenizer
from formulint.runtime import create_local_dataframe
from formulint.sources import filesystem

# The next batch compacts the ledger once the ratio of total to live entries exceeds this value.
_MAX_ENTRIES_PER_LIVE_ENTRY = 2
_BALANCED_SUFFIX = "-balanced"

_GROUP_KEYS = ["source", "lang", "tokenizer"]
_ENTRY_KEYS = ["doc_id", "checksum", *_GROUP_KEYS]
_COUNT_COLUMNS = ("n_documents", "n_tokens")
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents long, n_tokens long"
)
_ENTRIES_SCHEMA = f"doc_id long, checksum long, {_TOTALS_SCHEMA}"


class TokenLedger:
    """A single-writer ledger of signed entries and running totals, stored in a directory.

    Each batch is written to a new directory and committed by creating an empty marker file. Commits
    are atomic and idempotent: a partially written batch does not affect the totals, and a replayed
    batch is skipped. A batch that detects a concurrent commit raises an error and can be retried.

    A document consists of all rows with the same ``doc_id``, and each row is counted. Rows with a
    null id are dropped because later batches could not reference them. Null or empty text has zero
    tokens, long texts are never truncated, and a null source or language forms its own group. Other
    columns are ignored, and empty batches are committed normally.
    """

    def __init__(
        self, spark: SparkSession, path: str, tokenizers: Sequence[Tokenizer]
    ) -> None:
        """Open a ledger that updates totals for ``tokenizers``, leaving other versions unchanged."""
        self._spark = spark
        self._path = path
        self._tokenizers = {tokenizer.version: tokenizer for tokenizer in tokenizers}

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` per non-empty (source, lang, tokenizer) group."""
        return self._read("totals", _TOTALS_SCHEMA, self._commits()[-1:])

    def commit(
        self, batch_id: str, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> bool:
        """Upsert the documents in ``upserts`` and delete the ids in ``deletes``.

        Deletes take precedence over upserts, and deleting an unknown id is a no-op. Returns True if
        the batch was applied, or False if it was already committed.
        """
        if deletes is None:
            return self._apply(
                batch_id, _select_ledger_rows(upserts), upserts.select("doc_id")
            )
        deleted_ids_df = deletes.select("doc_id")
        inserts_df = _select_ledger_rows(upserts).join(
            deleted_ids_df, "doc_id", "left_anti"
        )
        return self._apply(
            batch_id, inserts_df, upserts.select("doc_id").union(deleted_ids_df)
        )

    def synchronize(self, batch_id: str, docs: DataFrame) -> bool:
        """Commit the inserts, updates and deletes needed to make the ledger match ``docs``."""
        if not self._commits():
            return self.commit(batch_id, docs)
        rows_df = _select_ledger_rows(docs)
        expected_df = rows_df.withColumn(
            "tokenizer", explode(lit(list(self._tokenizers)))
        )
        changed_ids_df = (
            expected_df.select(*_ENTRY_KEYS, lit(1).alias("surplus"))
            .union(self._own_entries().select(*_ENTRY_KEYS, -col("n_documents")))
            .groupBy(*_ENTRY_KEYS)
            .agg(F.sum("surplus").alias("surplus"))
            .filter("surplus != 0")
            .select("doc_id")
        )
        return self._apply(
            batch_id,
            rows_df.join(changed_ids_df, "doc_id", "left_semi"),
            changed_ids_df,
        )

    def _apply(
        self, batch_id: str, inserts_df: DataFrame, changed_ids_df: DataFrame
    ) -> bool:
        commits = self._commits()
        batch_hash = hashlib.sha256(batch_id.encode()).hexdigest()
        if any(name.split("-")[1] == batch_hash for name in commits):
            return False
        name = f"{len(commits):010}-{batch_hash}-{uuid.uuid4().hex}"
        if len(commits) > 1 and self._is_mostly_cancelled():
            name += _BALANCED_SUFFIX
            _sum_signed_entries(self._entries(), _ENTRY_KEYS).write.parquet(
                self._folder(name, "balance")
            )

        existing_df = _sum_signed_entries(
            self._own_entries().join(changed_ids_df, "doc_id", "left_semi"), _ENTRY_KEYS
        )
        retractions_df = existing_df.withColumns(
            {column: -col(column) for column in _COUNT_COLUMNS}
        )
        self._counted(inserts_df).unionByName(retractions_df).write.parquet(
            self._folder(name, "entries")
        )
        combined_df = self.totals().unionByName(
            self._read("entries", _TOTALS_SCHEMA, [name])
        )
        _sum_signed_entries(combined_df, _GROUP_KEYS).write.parquet(
            self._folder(name, "totals")
        )

        if self._commits() != commits:
            raise RuntimeError(
                f"Another batch was committed to {self._path} during {batch_id!r}"
            )
        filesystem.write_text(self._spark, f"{self._path}/commits/{name}", "")
        return True

    def _is_mostly_cancelled(self) -> bool:
        [live_count] = self.totals().agg(total("n_documents")).first()
        return self._entries().count() > _MAX_ENTRIES_PER_LIVE_ENTRY * live_count

    def _counted(self, rows_df: DataFrame) -> DataFrame:
        token_counts = [
            struct(
                lit(version).alias("tokenizer"),
                tokenizer.count("text").alias("n_tokens"),
            )
            for version, tokenizer in self._tokenizers.items()
        ]
        doc_count = lit(1).cast("long").alias("n_documents")
        return rows_df.select(
            "doc_id",
            "checksum",
            "source",
            "lang",
            doc_count,
            inline(array(*token_counts)),
        )

    def _entries(self) -> DataFrame:
        """Return the latest compacted snapshot and all subsequent entries."""
        commits = self._commits()
        snapshot_commits = [
            name for name in commits if name.endswith(_BALANCED_SUFFIX)
        ][-1:]
        delta_commits = [
            name for name in commits if name >= max(snapshot_commits, default="")
        ]
        snapshot_df = self._read("balance", _ENTRIES_SCHEMA, snapshot_commits)
        return snapshot_df.union(self._read("entries", _ENTRIES_SCHEMA, delta_commits))

    def _own_entries(self) -> DataFrame:
        return self._entries().filter(col("tokenizer").isin(*self._tokenizers))

    def _commits(self) -> list[str]:
        return sorted(filesystem.file_sizes(self._spark, f"{self._path}/commits"))

    def _read(self, dataset: str, schema: str, commits: Sequence[str]) -> DataFrame:
        if not commits:
            return create_local_dataframe(self._spark, [], StructType.fromDDL(schema))
        paths = (self._folder(name, dataset) for name in commits)
        return self._spark.read.schema(schema).parquet(*paths)

    def _folder(self, commit_name: str, dataset: str) -> str:
        return f"{self._path}/batches/{commit_name}/{dataset}"


def _sum_signed_entries(entries_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum signed entries by ``keys`` and drop groups whose net document count is zero."""
    totals_df = entries_df.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in _COUNT_COLUMNS)
    )
    return totals_df.filter("n_documents != 0")


def _select_ledger_rows(docs: DataFrame) -> DataFrame:
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"),
        xxhash64(text_or_empty()).alias("checksum"),
        *(col(name).cast("string") for name in ("source", "lang", "text")),
    )
