"""Tests for temperature-based source mixing: exponent selection and weighted sampling."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from formulint.llm import queries
from formulint.llm.mixing import MixSettings, find_exponent, mix_sources
from tests.llm import corpus
from tests.llm.corpus import (
    documents,
    generate_words,
    collect_sorted_tuples,
    split_words,
)

SIZES = np.array([100.0, 900.0, 50_000.0])
ONE_EACH = np.ones(3)


def generate_skewed_rows():
    rng = random.Random(0)
    sources = ["hot"] * 1500 + ["small"] * 150 + [None] * 60 + [""] * 30
    rows = [
        (n, " ".join(generate_words(rng, rng.randint(1, 60))), "en", s)
        for n, s in enumerate(sources)
    ]
    return [*rows, (9000, None, None, "hot"), (9001, " ", None, "wordless")]


def weights(exponent):
    return SIZES**exponent / (SIZES**exponent).sum()


def test_exponent_meets_target_entropy():
    source_weights = weights(
        find_exponent(SIZES, ONE_EACH, MixSettings(0.8, max_epochs=1000))
    )
    assert -source_weights @ np.log(source_weights) == pytest.approx(0.8 * math.log(3))


def test_max_epochs_takes_precedence_over_target_entropy():
    source_weights = weights(
        find_exponent(SIZES, ONE_EACH, MixSettings(0.8, max_epochs=4, budget=1))
    )
    assert (source_weights * SIZES.sum() / SIZES).max() == pytest.approx(4)


def test_exponent_is_one_when_entropy_is_met_or_source_sizes_are_equal():
    assert find_exponent(SIZES, ONE_EACH, MixSettings(0.01)) == 1
    assert find_exponent(np.array([5.0]), np.array([3.0]), MixSettings()) == 1


def test_each_source_fills_its_quota_epoch_by_epoch(spark, like_a_cluster):
    rows = generate_skewed_rows()
    mixture = mix_sources(
        documents(spark, rows), MixSettings(max_epochs=2.5, block_tokens=300)
    )
    sampled_rows = mixture.rows.collect()
    plans = mixture.sources.collect()
    tokens_by_source = Counter()
    for _, text, _, source in rows:
        tokens_by_source[source] += len(split_words(text))
    raw_weights = {
        source: size**mixture.exponent
        for source, size in tokens_by_source.items()
        if size
    }

    assert {plan.source for plan in plans} == {"hot", "small", None, ""}
    assert max(plan.quota / plan.tokens for plan in plans) == pytest.approx(2.5)
    for plan in plans:
        source_rows = sorted(
            (row for row in sampled_rows if row.document.source == plan.source),
            key=lambda r: r[3],
        )
        sample_counts = Counter(row.document.doc_id for row in source_rows)
        cumulative_tokens = np.cumsum([0, *(row.n_tokens for row in source_rows)])
        assert plan.weight == pytest.approx(
            raw_weights[plan.source] / sum(raw_weights.values())
        )
        assert cumulative_tokens[-1] == pytest.approx(
            0.9 * tokens_by_source.total() * plan.weight, abs=30
        )
        assert [row.progress * plan.quota for row in source_rows] == pytest.approx(
            cumulative_tokens[:-1]
        )
        assert max(sample_counts.values()) == math.ceil(plan.quota / plan.tokens)
        assert min(sample_counts.values()) >= max(sample_counts.values()) - 1


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs_df = documents(spark, generate_skewed_rows())

    def collect_sample(df, seed):
        sampled_df = mix_sources(df, MixSettings(block_tokens=300, seed=seed)).rows
        return collect_sorted_tuples(
            sampled_df.select("document.doc_id", "epoch", "progress")
        )

    assert (
        collect_sample(docs_df, 1)
        == collect_sample(docs_df.repartition(7), 1)
        != collect_sample(docs_df, 2)
    )


def test_single_source_with_full_budget_keeps_all_rows_with_tokens(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (None, "c"),
        (2, "long " * 200_000),
        (3, None),
        (4, ""),
    ]
    docs_df = corpus.with_conflicting_columns(documents(spark, rows))
    sampled_df = mix_sources(
        docs_df, MixSettings(budget=1), length("text")
    ).rows.select("document.*")
    assert sampled_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(
        sampled_df.select("doc_id", "text")
    ) == corpus.sort_rows(rows[:4])


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, [])).rows.collect() == []


def test_query_meets_token_budget(spark, medium_data):
    texts = corpus.read_sample_rows(medium_data, "documents", "text")
    [(sampled_tokens,)] = (
        queries.source_mix(spark, medium_data).agg(F.sum("n_tokens")).collect()
    )
    assert sampled_tokens == pytest.approx(
        0.9 * sum(len(split_words(text)) for (text,) in texts), rel=0.02
    )
