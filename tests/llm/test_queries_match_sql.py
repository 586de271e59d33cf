"""Check that queries with a SQL equivalent return the same rows and types as DuckDB."""

import pytest

from cartlake.llm import queries, sql
from tests.support import assert_same_table, run_sql


@pytest.mark.parametrize(
    "query", [queries.quality_verdicts, queries.near_duplicate_components]
)
def test_query_matches_reference_sql(spark, data_root, query):
    data_dir = f"{data_root}/sf0.01"
    reference_sql = getattr(sql, query.__name__.upper())
    assert_same_table(
        query(spark, data_dir).toArrow(), run_sql(data_dir, reference_sql)
    )
