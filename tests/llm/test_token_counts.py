"""Tests that incremental ledger totals match a full recount after any sequence of batches."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import col

from formulint.llm import queries
from formulint.llm.token_counts import TokenLedger
from formulint.llm.vocabularies import Tokenizer
from formulint.sources import filesystem
from tests.llm import corpus
from tests.llm.corpus import documents, table, collect_sorted_tuples

FIRST_BATCH = [
    (1, "Hello world, it's me.", "en", "web"),
    (2, "Grüße <|endoftext|> aus Köln", "de", "web"),
    (3, None, None, None),
    (4, "twice", "en", "books"),
    (4, "twice", "en", "books"),
    (5, "", "fr", "books"),
]


@pytest.fixture(scope="module")
def folder():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def tokenizer(folder):
    return Tokenizer.from_file(folder / "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def recount(folder, tokenizer):
    """Return a function that recomputes totals using the same vocabulary in another library."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        str(folder / "byte_bpe_50k.json")
    )
    reference_tokenizer.encode_special_tokens = True

    def compute_totals(rows):
        doc_counts, token_counts = Counter(), Counter()
        for _, text, lang, source in rows:
            doc_counts[source, lang] += 1
            token_counts[source, lang] += len(
                reference_tokenizer.encode(text or "", add_special_tokens=False)
            )
        return corpus.sort_rows(
            (*key, tokenizer.version, doc_counts[key], token_counts[key])
            for key in doc_counts
        )

    return compute_totals


@pytest.fixture
def ledger(spark, tmp_path, tokenizer):
    ledger = TokenLedger(spark, str(tmp_path), [tokenizer])
    docs_df = corpus.with_conflicting_columns(
        documents(spark, [*FIRST_BATCH, (None, "no id")])
    )
    assert ledger.commit("first", docs_df)
    return ledger


def test_upserts_and_deletes_are_applied_exactly_once(spark, ledger, recount):
    assert collect_sorted_tuples(ledger.totals()) == recount(FIRST_BATCH)
    upserts = [
        (1, "Hola de nuevo", "es", "web"),
        (6, "new", "en", "web"),
        (7, "gone", "en", "web"),
    ]
    deletes_df = table(spark, "doc_id long", [(4,), (4,), (7,), (99,), (None,)])
    assert ledger.commit("second/try", documents(spark, upserts), deletes_df)
    assert ledger.commit("third", documents(spark, FIRST_BATCH[3:4]))
    assert not ledger.commit("second/try", documents(spark, upserts), deletes_df)
    assert not ledger.commit("first", documents(spark, FIRST_BATCH))
    assert collect_sorted_tuples(ledger.totals()) == recount(
        [*upserts[:2], *FIRST_BATCH[1:4], FIRST_BATCH[5]]
    )


def test_partially_written_batch_can_be_retried(spark, ledger, recount, monkeypatch):
    def fail_write(*_):
        raise OSError("made up for the test")

    updated_rows = [(2, "kurz", "de", "web")]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(filesystem, "write_text", fail_write)
        ledger.commit("second", documents(spark, updated_rows))
    assert collect_sorted_tuples(ledger.totals()) == recount(FIRST_BATCH)
    assert ledger.commit("second", documents(spark, updated_rows))
    assert collect_sorted_tuples(ledger.totals()) == recount(
        [FIRST_BATCH[0], *updated_rows, *FIRST_BATCH[2:]]
    )


def test_synchronize_writes_only_changed_documents(spark, ledger, recount, tmp_path):
    current_rows = [
        FIRST_BATCH[0],
        (2, "anders", "de", "web"),
        FIRST_BATCH[2],
        FIRST_BATCH[3],
        (8, "new", "en", "web"),
    ]
    ledger.synchronize("second", documents(spark, current_rows))
    assert collect_sorted_tuples(ledger.totals()) == recount(current_rows)
    entries_df = spark.read.parquet(
        str(max((tmp_path / "batches").iterdir()) / "entries")
    )
    assert {row.doc_id for row in entries_df.collect()} == {2, 4, 5, 8}
    ledger.synchronize("third", documents(spark, []))
    assert ledger.totals().collect() == []


def test_new_tokenizer_version_preserves_existing_totals(
    spark, ledger, recount, tmp_path, folder
):
    new_tokenizer = Tokenizer.from_file(folder / "byte_bpe_multi_50k.tiktoken")
    TokenLedger(spark, str(tmp_path), [new_tokenizer]).synchronize(
        "newer", documents(spark, FIRST_BATCH[:1])
    )
    is_new_version = col("tokenizer") == new_tokenizer.version
    assert collect_sorted_tuples(ledger.totals().filter(~is_new_version)) == recount(
        FIRST_BATCH
    )
    assert ledger.totals().filter(is_new_version).count() == 1


def test_long_history_is_read_from_latest_snapshot(
    spark, ledger, recount, tmp_path, folder
):
    sentencepiece_tokenizer = Tokenizer.from_file(folder / "piece_bpe_32k.model")
    other_ledger = TokenLedger(spark, str(tmp_path), [sentencepiece_tokenizer])
    other_ledger.commit("other", documents(spark, FIRST_BATCH[:1]))
    for revision in ("once", "and again"):
        updated_rows = [
            (doc_id, f"{text} {revision}", *rest) for doc_id, text, *rest in FIRST_BATCH
        ]
        ledger.commit(revision, documents(spark, updated_rows))

    # Corrupt the batches before the latest snapshot to verify that they are no longer read.
    for batch_dir in sorted((tmp_path / "batches").iterdir())[:-1]:
        (batch_dir / "entries" / "part-damaged.parquet").write_bytes(b"not Parquet")
    assert not ledger.commit("first", documents(spark, FIRST_BATCH))
    ledger.synchronize("fewer", documents(spark, updated_rows[1:4]))
    other_ledger.synchronize("none", documents(spark, []))
    assert collect_sorted_tuples(ledger.totals()) == recount(updated_rows[1:4])


def test_conflicting_concurrent_commit_is_rejected(
    spark, ledger, recount, tmp_path, tokenizer, monkeypatch
):
    concurrent_ledger = TokenLedger(spark, str(tmp_path), [tokenizer])
    slow_row = (8, "slow", "en", "web")
    quick_row = (9, "quick", "en", "web")

    def count_after_concurrent_commit(self, text):
        monkeypatch.undo()
        concurrent_ledger.commit("quick", documents(spark, [quick_row]))
        return self.count(text)

    monkeypatch.setattr(Tokenizer, "count", count_after_concurrent_commit)
    with pytest.raises(RuntimeError, match="Another batch"):
        ledger.commit("slow", documents(spark, [slow_row]))
    assert ledger.commit("slow", documents(spark, [slow_row]))
    assert collect_sorted_tuples(ledger.totals()) == recount(
        [*FIRST_BATCH, slow_row, quick_row]
    )


def test_all_vocabulary_formats_count_without_truncation_or_padding(
    spark, folder, tmp_path, tokenizer
):
    fixed_length_tokenizer = tokenizers.Tokenizer.from_file(
        str(folder / "byte_bpe_50k.json")
    )
    fixed_length_tokenizer.enable_truncation(4)
    fixed_length_tokenizer.enable_padding(length=4)
    fixed_length_tokenizer.save(str(tmp_path / "short.json"))
    vocab_paths = tmp_path / "short.json", folder / "piece_bpe_32k.model"
    count_cols = (
        tok.count("text") for tok in (tokenizer, *map(Tokenizer.from_file, vocab_paths))
    )
    processor = sentencepiece.SentencePieceProcessor(model_file=str(vocab_paths[1]))
    docs_df = documents(spark, [*FIRST_BATCH, *enumerate(corpus.EDGE_CASE_TEXTS)])
    for text, tiktoken_count, json_count, sentencepiece_count in docs_df.select(
        "text", *count_cols
    ).collect():
        assert (json_count, sentencepiece_count) == (
            tiktoken_count,
            len(processor.encode(text or "")),
        )
    with pytest.raises(ValueError, match="must end in"):
        Tokenizer.from_file(tmp_path / "words.txt")


def test_very_long_words_and_whitespace_runs_match_recount(
    spark, tmp_path, tokenizer, recount
):
    rows = [
        (1, "a" * 300_000, "a", "s"),
        (2, "x" + "\n" * 1_100_001 + " y" + "\n" * 200_000, "b", "s"),
    ]
    ledger = TokenLedger(spark, str(tmp_path), [tokenizer])
    ledger.commit("long", documents(spark, rows))
    assert collect_sorted_tuples(ledger.totals()) == recount(rows)


def test_query_matches_recount_on_sample_corpus(spark, small_data, tokenizer, recount):
    rows = corpus.read_sample_rows(
        small_data, "documents", "doc_id", "text", "lang", "source"
    )
    totals_df = queries.token_totals(spark, small_data)
    assert collect_sorted_tuples(
        totals_df.filter(col("tokenizer") == tokenizer.version)
    ) == recount(rows)
    assert totals_df.count() == 2 * len(recount(rows))
