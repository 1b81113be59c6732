"""Tests for suffix-tree substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import hashlib
import random

import pytest

from formulint.llm import queries
from formulint.llm.substring_dedup import remove_repeats
from tests.llm import corpus
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    sort_rows,
    generate_words,
    collect_sorted_tuples,
    split_words,
)


def brute_force_substring_dedup(rows, window):
    """Yield (doc_id, word count, removed word count, retained words) for each row."""
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in rows]
    min_id_by_ngram = {}
    for doc_id, words in sorted(tokenized_docs):
        for start in range(len(words) - window + 1):
            min_id_by_ngram.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, words in tokenized_docs:
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if min_id_by_ngram[tuple(words[start : start + window])] < doc_id:
                removed_positions.update(range(start, start + window))
        retained_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), retained_words


def generate_overlapping_texts(window):
    rng = random.Random(window)
    passage = generate_words(rng, 3 * window)
    original = generate_words(rng, 8 * window)
    word_lists = [
        apply_random_edits(rng, original, rng.randrange(4), 5000) for _ in range(20)
    ]
    for _ in range(60):
        start = rng.randrange(window)
        excerpt = passage[start : start + window + rng.randrange(-2, window)]
        word_lists.append(
            generate_words(rng, rng.randrange(window), 3)
            + excerpt
            + generate_words(rng, window, 3)
        )
    word_lists += [["a"] * rng.randrange(3 * window) for _ in range(5)]
    word_lists += [
        ["a", "b", "c"] * window,
        ["b", "c", "a"] * window,
        generate_words(rng, window) * 3,
    ]
    for period in (2, 5, window // 2, window // 2 + 2) * 4:
        periodic = (passage[: max(period, 1)] * 5 * window)[rng.randrange(9) :]
        word_lists.append(
            [
                "begin",
                *periodic[: rng.randrange(4 * window)],
                *generate_words(rng, 3, 2),
            ]
        )
    texts = [
        rng.choice([" ", "\n", " \t "]).join(words) for words in word_lists
    ] + corpus.EDGE_CASE_TEXTS
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("window", "subtree_leaves"), [(50, 2048), (50, 4), (7, 20), (1, 10)]
)
def test_removed_words_match_brute_force(spark, window, subtree_leaves):
    rows = generate_overlapping_texts(window)
    result_rows = remove_repeats(
        documents(spark, rows), window, subtree_leaves
    ).collect()
    actual = (
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result_rows
    )
    assert sort_rows(actual) == sort_rows(brute_force_substring_dedup(rows, window))
    assert all(
        sum(end - start for start, end in row.removed) == row.n_removed
        for row in result_rows
    )


def test_query_hashes_retained_words_on_sample_corpus(spark, medium_data):
    rows = corpus.read_sample_rows(medium_data, "documents", "doc_id", "text")
    assert collect_sorted_tuples(
        queries.repeated_passages(spark, medium_data)
    ) == sort_rows(
        (*id_and_counts, hashlib.sha256(" ".join(retained_words).encode()).hexdigest())
        for *id_and_counts, retained_words in brute_force_substring_dedup(rows, 50)
    )


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c d e"),
        (1, "a b c d e"),
        (2, "x\ty a b\nc d e z\n"),
        (2, "a b"),
        (None, "a"),
    ]
    result_df = remove_repeats(
        corpus.with_conflicting_columns(documents(spark, rows)), window=3
    )
    assert sorted(
        (r.doc_id, r.text, [*map(tuple, r.removed)]) for r in result_df.collect()
    ) == [
        (1, "a b c d e", []),
        (1, "a b c d e", []),
        (2, "a b", []),
        (2, "x\ty z\n", [(2, 7)]),
    ]


def test_removes_frequent_passage_including_at_end_of_long_text(spark, like_a_cluster):
    rng = random.Random(3)
    passage = " ".join(generate_words(rng, 70))
    rows = [(n, f"before{n} {passage} after{n}") for n in range(3000)]
    rows.append((3000, " ".join([*generate_words(rng, 400_000), passage])))
    removal_counts_df = (
        remove_repeats(documents(spark, rows)).groupBy("n_removed").count()
    )
    assert collect_sorted_tuples(removal_counts_df) == [(0, 1), (70, 3000)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
