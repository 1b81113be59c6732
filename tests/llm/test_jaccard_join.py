"""Tests for the prefix-tree Jaccard join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formulint.llm import queries
from formulint.llm.batches import map_groups
from formulint.llm.jaccard_join import drop_near_duplicates, jaccard_join
from formulint.llm.prefix_tree import OrderedSets, PrefixTree
from tests.llm import corpus
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_words,
    collect_sorted_tuples,
)


def make_shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_duplicate_groups(rows, width, percent):
    shingle_sets = [make_shingles(text, width) for _, text in rows]
    labels, link_counts = [doc_id for doc_id, _ in rows], [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts[a] += 1
            link_counts[b] += 1
            min_label, max_label = sorted([labels[a], labels[b]])
            labels = [min_label if label == max_label else label for label in labels]
    return corpus.sort_rows(
        zip((row[0] for row in rows), map(len, shingle_sets), labels, link_counts)
    )


def generate_duplicate_groups(seed):
    """Generate exact and near duplicates, chains of successive edits and texts sharing a passage."""
    rng = random.Random(seed)
    passage = generate_words(rng, 40)
    texts = list(corpus.EDGE_CASE_TEXTS) * 2
    for size in (2, 3, 8, 90):
        original = generate_words(rng, rng.randrange(60, 160))
        texts += [
            " ".join(apply_random_edits(rng, original, rng.randrange(5), 6))
            for _ in range(size)
        ]
    edited_words = generate_words(rng, 120)
    for _ in range(25):
        edited_words = apply_random_edits(rng, edited_words, 1, 5000)
        texts.append(" ".join(edited_words))
    texts += [
        " ".join(passage + generate_words(rng, rng.randrange(9))) for _ in range(60)
    ]
    texts += [" ".join(generate_words(rng, rng.randrange(12), 2)) for _ in range(60)]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "percent", "block_paths"),
    [(4, 85, 512), (5, 80, 7), (2, 30, 40), (3, 100, 512)],
)
def test_links_and_components_match_brute_force(spark, width, percent, block_paths):
    rows = generate_duplicate_groups(percent)
    result_df = jaccard_join(
        documents(spark, rows), width, percent, block_paths, count_links=True
    )
    assert collect_sorted_tuples(result_df) == brute_force_duplicate_groups(
        rows, width, percent
    )


@pytest.mark.parametrize(("width", "percent", "block_paths"), [(4, 85, 3), (2, 92, 20)])
def test_centre_first_search_of_large_tries_preserves_components(
    spark, width, percent, block_paths
):
    rows = generate_duplicate_groups(percent)
    result_df = jaccard_join(documents(spark, rows), width, percent, block_paths)
    assert collect_sorted_tuples(result_df) == [
        row[:3] for row in brute_force_duplicate_groups(rows, width, percent)
    ]


def test_query_matches_brute_force_on_sample_corpus(spark, medium_data):
    rows = corpus.read_sample_rows(medium_data, "documents", "doc_id", "text")
    result_df = queries.near_duplicate_groups(spark, medium_data)
    assert collect_sorted_tuples(result_df) == [
        row[:3] for row in brute_force_duplicate_groups(rows, 4, 85)
    ]


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(20)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:17])), (3, " ".join(words[4:]))]
    result_df = jaccard_join(documents(spark, rows), 1, 85, count_links=True)
    assert collect_sorted_tuples(result_df) == [
        (1, 20, 1, 1),
        (2, 17, 1, 1),
        (3, 16, 3, 0),
    ]


def test_handles_skewed_groups_and_very_long_texts(spark, like_a_cluster):
    rng = random.Random(1)
    template = " ".join(generate_words(rng, 80))
    long_text_words = generate_words(rng, 300_000)
    rows = [(n, f"{template} serial{n}") for n in range(3000)]
    rows += [(n, "the same short text again") for n in range(3000, 6000)]
    rows += [
        (6000, " ".join(long_text_words)),
        (6001, " ".join(apply_random_edits(rng, long_text_words, 500, 5000))),
    ]
    rows.append((6002, " ".join(long_text_words[:200_000])))
    result_df = jaccard_join(documents(spark, rows), count_links=True)
    group_counts_df = result_df.groupBy("component_id", "n_links").count()
    assert collect_sorted_tuples(group_counts_df) == [
        (0, 2999, 3000),
        (3000, 2999, 3000),
        (6000, 1, 2),
        (6002, 0, 1),
    ]


def test_large_near_duplicate_group_scales_linearly(spark, monkeypatch):
    def map_groups_spy(cells_df, *args):
        input_row_counts.append(cells_df.count())
        return map_groups(cells_df, *args)

    rng, input_row_counts = random.Random(4), []
    monkeypatch.setattr("formulint.llm.jaccard_join.map_groups", map_groups_spy)
    original = generate_words(rng, 200)
    rows = [
        (n, " ".join(apply_random_edits(rng, original, 2, 10**9))) for n in range(2000)
    ]
    result_df = jaccard_join(documents(spark, rows), block_paths=20)
    assert collect_sorted_tuples(result_df.groupBy("component_id").count()) == [
        (0, 2000)
    ]
    assert sum(input_row_counts) < 5 * len(rows)


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    text = " ".join(generate_words(random.Random(2), 100))
    rows = [
        (5, text),
        (5, text),
        (7, f"{text} more"),
        (None, "no id"),
        (8, None),
        (9, None),
    ]
    docs_df = corpus.with_conflicting_columns(
        documents(spark, [*rows, (3, "b"), (3, "a")])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(3, "a"), (3, "b"), (5, text), (8, None), (9, None)]
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "text")) == expected


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=1, max_size=9),
    st.integers(1, 100),
)
def test_prefix_tree_reports_each_similar_pair_once(token_sets, percent):
    weights = np.arange(1, 9)
    sizes = np.array(
        [weights[list(tokens)].sum() + n % 3 for n, tokens in enumerate(token_sets)]
    )
    set_ids = np.arange(len(token_sets))
    tree = PrefixTree(
        OrderedSets([np.array(sorted(s)) for s in token_sets], sizes, weights), set_ids
    )
    matches = tree.search(set_ids, np.ones(8, bool), percent)
    overlaps = {
        (a, b): weights[list(token_sets[a] & token_sets[b])].sum()
        for a, b in combinations(set_ids, 2)
    }
    assert sorted(
        tuple(sorted([leaf, p])) for leaf, probes in matches for p in probes
    ) == [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= percent * (sizes[a] + sizes[b] - n)
    ]
