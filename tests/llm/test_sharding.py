"""Tests that shards are balanced, contiguous and deterministic, even if one text holds most bytes."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from formulint.llm import queries
from formulint.llm.sharding import assign_shards, write_shards
from tests.llm import corpus
from tests.llm.corpus import documents, collect_sorted_tuples


def assert_balanced_and_contiguous(rows, num_shards):
    mean_shard_size = sum(row.size for row in rows) / num_shards
    tolerance = max(0.01 * mean_shard_size, *(row.size for row in rows))
    assert {row.shard for row in rows} <= set(range(num_shards))
    for shard in range(num_shards):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - mean_shard_size) <= tolerance


def generate_corpus_with_duplicates():
    rng = random.Random(0)
    texts = [f"{n} " + "é" * int(rng.expovariate(0.05)) for n in range(20_000)]
    return list(
        enumerate(
            texts
            + texts[:2000]
            + ["the same forty bytes, again and again ..."] * 11_000
        )
    )


@pytest.mark.parametrize(
    ("shards", "max_range_bytes"), [(24, 2**30), (5, 2000), (1, 2**30)]
)
def test_only_hot_key_is_split_across_shards(spark, shards, max_range_bytes):
    docs_df = documents(spark, generate_corpus_with_duplicates())
    rows = assign_shards(docs_df, shards, max_range_bytes=max_range_bytes).collect()
    assert sorted(row.document[:2] for row in rows) == generate_corpus_with_duplicates()
    assert_balanced_and_contiguous(rows, shards)
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row.document.text].add(row.shard)
    assert sum(len(shard_ids) > 1 for shard_ids in shards_by_text.values()) == (
        shards > 1
    )


def test_assignment_is_independent_of_partitioning(spark):
    docs_df = documents(spark, generate_corpus_with_duplicates())
    assert collect_sorted_tuples(assign_shards(docs_df, 7)) == collect_sorted_tuples(
        assign_shards(docs_df.repartition(11), 7)
    )


def test_edge_case_and_duplicate_rows_get_unique_slots(spark):
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (None, None),
        (None, "a"),
        (2**63 - 1, "a"),
    ] * 3
    docs_df = corpus.with_conflicting_columns(documents(spark, rows))
    sharded_df = assign_shards(docs_df, 24)
    assert sharded_df.select("document.*").dtypes == docs_df.dtypes
    assert collect_sorted_tuples(
        sharded_df.select("document.doc_id", "document.text")
    ) == corpus.sort_rows(rows)
    assert sharded_df.select("shard", "slot").distinct().count() == len(rows)
    assert assign_shards(documents(spark, []), 24).collect() == []


def test_written_shards_read_back_in_slot_order(spark, tmp_path, like_a_cluster):
    rows = generate_corpus_with_duplicates()[:3000]
    write_shards(assign_shards(documents(spark, rows), 3), str(tmp_path / "shards"))
    actual = []
    for shard in range(3):
        part_files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        records = [
            record
            for path in part_files
            for record in pq.ParquetFile(path).read().to_pylist()
        ]
        assert [record["slot"] for record in records] == list(range(len(records)))
        actual += [
            (record["document"]["doc_id"], record["document"]["text"])
            for record in records
        ]
    assert sorted(actual) == rows


def test_query_assigns_every_sample_document_to_a_shard(spark, medium_data):
    rows = queries.shard_assignment(spark, medium_data).collect()
    assert_balanced_and_contiguous(rows, 24)
    assert sorted((*row[:4], row.grown_shard) for row in rows) == sorted(
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in corpus.read_sample_rows(
            medium_data, "documents", "doc_id", "text"
        )
    )
