"""Tests for the corpus query CLI. The email address used here is fictitious."""

from __future__ import annotations

from formulint.llm.__main__ import QUERIES, build_parser, main
from tests.llm import corpus


def test_query_accepts_options_and_writes_result(spark, small_data, tmp_path):
    main(
        [
            "token_totals",
            small_data,
            str(tmp_path / "totals.parquet"),
            "--out-dir",
            str(tmp_path),
        ]
    )
    doc_count = sum(
        n for (n,) in corpus.read_sample_rows(str(tmp_path), "totals", "n_documents")
    )
    assert doc_count == 2 * len(
        corpus.read_sample_rows(small_data, "documents", "doc_id")
    )
    assert (tmp_path / "token_ledger").exists()


def test_redaction_preserves_document_schema(spark, tmp_path):
    docs_df = corpus.documents(spark, [(1, "Write to jo@example.com now", "en", "web")])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    main(["redacted_documents", str(tmp_path), str(tmp_path / "redacted")])
    redacted_df = spark.read.parquet(str(tmp_path / "redacted"))
    assert corpus.collect_sorted_tuples(redacted_df) == [
        (1, "Write to [EMAIL] now", "en", "web")
    ]


def test_help_lists_every_query():
    assert {query.__name__ for query in QUERIES} <= set(
        build_parser().format_help().split()
    )
