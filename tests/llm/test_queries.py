"""Compare corpus queries that have a SQL equivalent against DuckDB."""

import duckdb
import pytest

from tallylake.llm import queries
from tests.support import to_multiset


@pytest.mark.parametrize(
    "name", ["boilerplate_removal", "page_archive_round_trip", "nearest_vectors"]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    tables_dir = f"{data_dir}/sf0.01"
    connection = duckdb.connect()
    for table in ("documents", "pages", "embeddings"):
        connection.sql(f"CREATE VIEW {table} AS FROM '{tables_dir}/{table}.parquet'")
    result_df = getattr(queries, name)(spark, tables_dir)
    expected = connection.sql(getattr(queries, f"{name.upper()}_SQL"))
    assert result_df.columns == expected.columns
    assert to_multiset(result_df) == to_multiset(expected.fetchall()) != {}
