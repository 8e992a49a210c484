"""Tests that queries expressible in plain SQL match their reference SQL run in DuckDB."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pytest

from itinera.llm import queries, sql
from itinera.sources.tables import table_path
from tests.comparing import assert_tables_equal

SQL_BY_QUERY = {
    queries.exact_copies: sql.EXACT_DUPLICATES_SQL,
    queries.repeated_line_runs: sql.REPEATED_LINE_RUNS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, medium_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(medium_dir, "documents")).create_view(
            "documents"
        )
        assert_tables_equal(
            query(spark, medium_dir), pa.table(connection.sql(SQL_BY_QUERY[query]))
        )
