"""Tests that corpus queries expressible in SQL match their DuckDB reference statements."""

import duckdb
import pytest

from courtledger.llm import queries
from courtledger.llm.tables import SCHEMAS
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", ["benchmark_contamination", "url_verdicts"])
def test_query_matches_duckdb_reference(spark, sample, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(str(sample / f"{table}.parquet")).create_view(table)
        expected = connection.sql(queries.get_duckdb_sql(name)).to_arrow_table()
    actual = getattr(queries, name)(spark, str(sample))
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)
