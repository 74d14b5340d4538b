"""Check that queries with a SQL equivalent match DuckDB on the fixture documents plus edge-case rows."""

import shutil
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pulsegrid.llm import queries, queries_sql
from tests.comparison import assert_same_table
from tests.llm.corpus import EDGE_CASE_TEXTS

SQL_BY_QUERY = {
    queries.host_quality: queries_sql.HOST_VERDICTS,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.repeat_removal: queries_sql.TEXTS_WITHOUT_REPEATS,
    queries.target_sample: queries_sql.IMPORTANCE_SAMPLE,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, medium_dir, tmp_path, query):
    fixture_docs = pq.read_table(Path(medium_dir, "documents.parquet"))
    edge_case_docs = pa.Table.from_pylist(
        [{"doc_id": -n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS, 1)],
        fixture_docs.schema,
    )
    documents = pa.concat_tables([fixture_docs, edge_case_docs])
    pq.write_table(documents, tmp_path / "documents.parquet")
    benchmark = pq.read_table(
        shutil.copy(Path(medium_dir, "benchmark.parquet"), tmp_path)
    )
    with duckdb.connect() as connection:
        connection.register("documents", documents).register("benchmark", benchmark)
        expected = pa.table(connection.sql(SQL_BY_QUERY[query]))
    assert_same_table(query(spark, str(tmp_path)).toArrow(), expected)
