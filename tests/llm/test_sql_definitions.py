"""Tests that queries expressible in SQL match their SQL definitions run in DuckDB."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from formulint.llm import queries, sql_definitions
from tests.llm import corpus

DEFINITIONS = {
    queries.near_duplicate_groups: sql_definitions.NEAR_DUPLICATE_GROUPS,
    queries.repeated_passages: sql_definitions.REPEATED_PASSAGES,
}


@pytest.mark.parametrize("query", DEFINITIONS)
def test_query_matches_sql_on_sample_and_edge_case_texts(
    spark, medium_data, tmp_path, query
):
    edge_case_rows = enumerate(corpus.EDGE_CASE_TEXTS * 2, start=-100)
    ids, texts = zip(
        *corpus.read_sample_rows(medium_data, "documents", "doc_id", "text"),
        *edge_case_rows,
    )
    documents = pa.table({"doc_id": ids, "text": texts})
    pq.write_table(documents, tmp_path / "documents.parquet")
    expected = (
        duckdb.connect().register("documents", documents).execute(DEFINITIONS[query])
    )
    result_df = query(spark, str(tmp_path))
    assert result_df.columns == [column[0] for column in expected.description]
    assert corpus.collect_sorted_tuples(result_df) == corpus.sort_rows(
        expected.fetchall()
    )
