"""Tests that each corpus pipeline stage processes the output of the previous stage."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from formulint.llm.queries import read
from tests.llm import corpus
from tests.llm.test_decontamination import brute_force_alignments
from tests.llm.test_jaccard_join import brute_force_duplicate_groups


def test_each_stage_processes_previous_stage_output(spark, medium_data, tmp_path):
    result_df = corpus_pipeline.run(spark, medium_data, str(tmp_path))
    stage_dfs = [
        spark.read.parquet(str(tmp_path / name)) for name, _ in corpus_pipeline.STAGES
    ]
    input_dtypes = read(spark, medium_data, "documents").dtypes
    assert [df.dtypes for df in stage_dfs[:-1]] == [input_dtypes] * 4
    assert result_df.dtypes == [*input_dtypes, ("shard", "int"), ("slot", "bigint")]
    non_toxic, deduplicated, decontaminated, mixed, sharded = (
        corpus.collect_sorted_tuples(df.select("doc_id", "text")) for df in stage_dfs
    )

    non_toxic_by_id = dict(non_toxic)
    labels = corpus.read_sample_rows(medium_data, "labels", "doc_id", "toxic")
    outcome_counts = Counter(
        (toxic, doc_id in non_toxic_by_id) for doc_id, toxic in labels
    )
    assert outcome_counts[1, True] <= 0.1 * outcome_counts[1, False]
    assert outcome_counts[0, False] <= 0.02 * outcome_counts[0, True]

    assert dict(deduplicated).keys() == {
        component
        for _, _, component, _ in brute_force_duplicate_groups(non_toxic, 5, 80)
    }
    benchmark_items = corpus.read_sample_rows(
        medium_data, "benchmark", "item_id", "text"
    )
    contaminated_ids = {
        doc_id for doc_id, *_ in brute_force_alignments(deduplicated, benchmark_items)
    }
    assert decontaminated == [
        row for row in deduplicated if row[0] not in contaminated_ids
    ]
    assert set(mixed) < set(decontaminated) < set(deduplicated) < set(non_toxic)
    assert sharded == mixed
    assert result_df.select("shard", "slot").distinct().count() == len(mixed)


@pytest.mark.parametrize("copies", [0, 2])
def test_handles_edge_case_rows_and_empty_corpus(spark, small_data, tmp_path, copies):
    rows = [*enumerate(corpus.EDGE_CASE_TEXTS, start=1000), (None, "no id")] * copies
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels", "benchmark"):
        read(spark, small_data, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == docs_df.columns
    ids = [row.doc_id for row in result_df.collect()]
    assert len(ids) == len(set(ids)) >= 3 * bool(copies)
    assert set(ids) <= {1003, 1005, 1006, 1007}
