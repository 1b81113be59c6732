"""Queries that run the corpus operators on a data directory with production settings.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each stored as ``NAME.parquet``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from formulint.llm import toxicity
from formulint.llm.batches import text_or_empty
from formulint.llm.decontamination import find_overlaps
from formulint.llm.html_extraction import extract_main_text, fit_block_labeller
from formulint.llm.jaccard_join import jaccard_join
from formulint.llm.mixing import mix_sources
from formulint.llm.pii import find_personal_data, redact_personal_data
from formulint.llm.pii_labelers import RULES
from formulint.llm.quality import assess_quality
from formulint.llm.sharding import assign_shards
from formulint.llm.substring_dedup import remove_repeats, words_digest
from formulint.llm.token_counts import TokenLedger
from formulint.llm.vocabularies import Tokenizer
from formulint.runtime import new_run_folder

SHARDS = 24
TOKENIZER_FILES = ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out() -> Column:
    """Flag a deterministic 25% holdout of documents, whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that are not held out."""
    return read(spark, data_dir, "labels").filter(~is_held_out())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 85% Jaccard similarity over four-word shingles."""
    return jaccard_join(
        read(spark, data_dir, "documents"), shingle_words=4, min_percent=85
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by temperature sampling and return one row per sample."""
    sampled = mix_sources(read(spark, data_dir, "documents")).rows
    return sampled.select(
        "document.doc_id", "document.source", "n_tokens", "epoch", "progress"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count and overlap range."""
    docs = read(spark, data_dir, "documents")
    overlaps = (
        find_overlaps(docs, read(spark, data_dir, "benchmark"))
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_items"),
            F.min("start_word").alias("start_word"),
            F.max("end_word").alias("end_word"),
        )
    )
    joined = (
        docs.select("doc_id").join(overlaps, "doc_id", "left").fillna({"n_items": 0})
    )
    return joined.select(
        "doc_id", (col("n_items") > 0).alias("contaminated"), *overlaps.columns[1:]
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of ``SHARDS`` shards, balanced by byte size."""
    docs = read(spark, data_dir, "documents").withColumn(
        "text_crc32", crc32(text_or_empty())
    )
    return assign_shards(docs, SHARDS).select(
        "document.doc_id",
        "size",
        "document.text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the block labeller on a sample of pages, then extract the main text of every page."""
    pages = read(spark, data_dir, "pages")
    return extract_main_text(pages, fit_block_labeller(pages))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the PII spans in each document, formatted as ``kind:start:end``."""

    def format_spans(spans: Column | str) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def count_base_spans(kind: str) -> Column:
        matching_spans = F.filter(base_spans, lambda span: span.kind == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    base_spans = F.filter("spans", lambda span: span.is_base)
    return find_personal_data(read(spark, data_dir, "documents")).documents.select(
        "doc_id",
        *(count_base_spans(rule.kind) for rule in RULES if rule.base),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with each PII span replaced by its kind."""
    return redact_personal_data(read(spark, data_dir, "documents"))


def token_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Incrementally sync the token ledger in ``out_dir`` with the documents and return its totals.

    Only documents that changed since the last run are tokenized. ``tokenizer_dir`` contains the
    ``TOKENIZER_FILES`` and defaults to the environment variable ``TOKENIZER_DIR``.
    """
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizers = [
        Tokenizer.from_file(os.path.join(vocab_dir, name)) for name in TOKENIZER_FILES
    ]
    ledger = TokenLedger(
        spark, f"{out_dir or new_run_folder(spark)}/token_ledger", tokenizers
    )
    ledger.synchronize(uuid.uuid4().hex, read(spark, data_dir, "documents"))
    return ledger.totals()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess each document's quality using the base rules and compression ratios."""
    return assess_quality(read(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word sequences duplicated from earlier documents and hash the remaining words."""
    return remove_repeats(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", words_digest("text").alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and count its significant passages."""
    docs = read(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, training_labels(spark, data_dir))
    return model.assess(docs).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )
