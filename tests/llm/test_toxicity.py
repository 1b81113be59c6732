"""Tests for segment search against brute force, and toxicity scoring on held-out and edge-case rows.

The insults here are synthetic: they are variants of the nonsense word "grak".
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from formulint.llm import queries
from formulint.llm.toxicity import THRESHOLD, fit_toxicity, maximal_segments
from tests.llm import corpus
from tests.llm.corpus import documents, generate_words, table, collect_sorted_tuples

LABEL_SCHEMA = "doc_id long, toxic int"


def find_max_scoring_segments(scores, offset=0):
    """Find the shortest segment with the maximum positive sum, then recurse on both sides."""
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    max_score, _, start, end = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=[0] * 4
    )
    if max_score <= 0:
        return []
    left = find_max_scoring_segments(scores[:start], offset)
    right = find_max_scoring_segments(scores[end:], offset + end)
    return [*left, (offset + start, offset + end, max_score), *right]


@given(st.lists(st.integers(-6, 6), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(np.array(scores, float)) == find_max_scoring_segments(
        scores
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = []
    labels = [(None, 1), (0, None), (0, 1), (9999, 1)]
    for doc_id in range(400):
        insults = [
            f"grak{rng.choice('aeiou')}" for _ in range(3 if doc_id % 8 == 0 else 0)
        ]
        words = generate_words(rng, 80, 300) + insults
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
        labels.append((doc_id, int(bool(insults))))
    duplicated_text = " ".join(
        [*generate_words(rng, 80, 300), "harmless", "graka", "grake"]
    )
    rows += [(doc_id, f"{duplicated_text} {doc_id}") for doc_id in range(400, 600)]
    rows += [(600, None), (601, "")]
    labels += [(doc_id, int(doc_id < 600)) for doc_id in range(400, 602)]
    docs_df = corpus.with_conflicting_columns(documents(spark, rows + rows[:9]))
    return fit_toxicity(
        docs_df, corpus.with_conflicting_columns(table(spark, LABEL_SCHEMA, labels))
    )


def test_finds_all_toxic_passages_in_very_long_text(spark, model):
    non_toxic_text = " ".join(generate_words(random.Random(1), 150_000, 300))
    text = (
        f"Élan 😀 {non_toxic_text} «GRAKA, w1 grako!» {non_toxic_text} grakish graku."
    )
    [row] = model.assess(documents(spark, [(1, text)])).collect()
    assert [text[p.start : p.end] for p in row.passages] == [
        "GRAKA, w1 grako",
        "grakish graku",
    ]
    assert row.score >= THRESHOLD


def test_edge_cases_and_benign_words_from_toxic_duplicates_are_not_flagged(
    spark, model
):
    texts = [*corpus.EDGE_CASE_TEXTS, "harmless harmless harmless"]
    rows = model.assess(
        documents(spark, [(None, text) for text in texts] * 2)
    ).collect()
    assert len(rows) == 2 * len(texts)
    assert all(0 < row.score < 0.05 and row.passages == [] for row in rows)


def test_drop_toxic_preserves_non_toxic_rows_and_schema(spark, model):
    rows = [(1, "w1 graka grake w2"), (2, "w1 w2"), (2, "w1 w2"), (None, None)]
    docs_df = corpus.with_conflicting_columns(documents(spark, rows))
    non_toxic_df = model.drop_toxic(docs_df)
    assert non_toxic_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(non_toxic_df.select("doc_id", "text")) == rows[1:]
    assert model.drop_toxic(documents(spark, [])).collect() == []


def test_scores_are_zero_without_toxic_training_examples(spark):
    docs_df = documents(spark, [(1, "graka")])
    model = fit_toxicity(docs_df, table(spark, LABEL_SCHEMA, []))
    assert collect_sorted_tuples(model.assess(docs_df)) == [(1, 0.0, [])]


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    evaluation_df = scores_df.join(queries.read(spark, data_dir, "labels"), "doc_id")
    # Some low-quality documents inherit a toxic label but no longer contain the original insults.
    evaluation_df = evaluation_df.filter("toxic = 0 OR quality = 1")
    positive_rate_by_label = dict(
        evaluation_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] >= 0.97
    assert positive_rate_by_label[0] <= 0.005
