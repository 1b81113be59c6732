"""Tests that spaced-seed matching finds the same overlaps as brute-force alignment."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from formulint.llm import queries
from formulint.llm.decontamination import OverlapRule, drop_contaminated, find_overlaps
from tests.llm import corpus
from tests.llm.corpus import documents, generate_words, table, collect_sorted_tuples

ITEM_SCHEMA = "item_id long, text string"


def brute_force_alignments(docs, items, window=16, min_matches=13):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    inverted_index = defaultdict(list)
    for item_id, text in set(items):
        for pos, word in enumerate(tokenize(text) if len(tokenize(text)) >= 7 else []):
            inverted_index[word].append(
                (item_id, min(min_matches, len(tokenize(text))), pos)
            )
    overlaps = defaultdict(list)
    for doc_id, text in docs:
        diagonals = defaultdict(list)
        for pos, word in enumerate(tokenize(text)):
            for item_id, threshold, item_pos in inverted_index.get(word, ()):
                diagonals[item_id, threshold, pos - item_pos].append(pos)
        for (item_id, threshold, _), match_positions in diagonals.items():
            for first, last in zip(match_positions, match_positions[threshold - 1 :]):
                if last - first < window:
                    overlaps[doc_id, item_id] += [first, last + 1]
    return corpus.sort_rows(
        (*pair, min(bounds), max(bounds)) for pair, bounds in overlaps.items()
    )


@pytest.mark.parametrize("max_filter_bytes", [8, 2**20])
def test_overlaps_match_brute_force(spark, max_filter_bytes):
    rng = random.Random(0)
    items = [generate_words(rng, length) for length in (6, 7, 10, 13, 15, 30, 60)]
    texts = list(corpus.EDGE_CASE_TEXTS)
    for _ in range(300):
        item, noise_rate = rng.choice(items), rng.choice([0, 0.1, 0.2, 0.3])
        excerpt = [
            rng.choice([word, f"{word.upper()},"])
            for word in item[rng.choice([0, 0, 4]) :]
        ]
        excerpt = ["other" if rng.random() < noise_rate else word for word in excerpt]
        texts.append(
            " ".join(
                generate_words(rng, rng.randrange(3))
                + excerpt
                + generate_words(rng, rng.randrange(3))
            )
        )
    docs = list(enumerate(texts))
    benchmark = [
        *enumerate(map(" ".join, items)),
        (None, " ".join(items[5])),
        (8, None),
        (9, ""),
    ]
    input_dfs = documents(spark, docs * 2), table(spark, ITEM_SCHEMA, benchmark * 2)
    overlaps_df = find_overlaps(*input_dfs, max_filter_bytes=max_filter_bytes)
    assert collect_sorted_tuples(overlaps_df) == brute_force_alignments(docs, benchmark)


def test_contamination_flags_match_brute_force(spark, small_data):
    docs = corpus.read_sample_rows(small_data, "documents", "doc_id", "text")
    items = corpus.read_sample_rows(small_data, "benchmark", "item_id", "text")
    contaminated_ids = {doc_id for doc_id, *_ in brute_force_alignments(docs, items)}
    flags_df = queries.benchmark_contamination(spark, small_data).select(
        "doc_id", "contaminated"
    )
    assert contaminated_ids
    assert dict(flags_df.collect()) == {
        doc_id: doc_id in contaminated_ids for doc_id, _ in docs
    }


def test_drop_contaminated_handles_hot_key_and_match_at_end_of_long_text(
    spark, like_a_cluster
):
    rng = random.Random(1)
    item = " ".join(generate_words(rng, 20))
    long_text = " ".join(generate_words(rng, 300_000))
    rows = [(n, f"{n} {item}") for n in range(3, 2000)] + [
        (0, f"{long_text} {item}"),
        (None, "no id"),
    ]
    docs_df = corpus.with_conflicting_columns(
        documents(spark, [*rows, (1, long_text), (2, None), (2, None)])
    )
    clean_df = drop_contaminated(docs_df, table(spark, ITEM_SCHEMA, [(1, item)]))
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(clean_df.select("doc_id")) == [(1,), (2,), (2,)]


def test_empty_tables_have_no_overlaps(spark):
    rows = [(1, "a b c d e f g h")]
    assert (
        find_overlaps(documents(spark, rows), table(spark, ITEM_SCHEMA, [])).collect()
        == []
    )
    assert (
        find_overlaps(documents(spark, []), table(spark, ITEM_SCHEMA, rows)).collect()
        == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(masks=("1111111",))
