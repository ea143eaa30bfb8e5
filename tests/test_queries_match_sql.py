"""Compare named queries with their reference SQL on stored, edge-case and empty tables."""

import pytest

from tests.comparison import assert_equals_sql
from tillstream.registry import named_queries, sql_statement
from tillstream.session import BATCH_BYTES_SETTING

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if sql_statement(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_stored_tables(spark, data_dir, name):
    assert_equals_sql(QUERIES[name](spark, data_dir), data_dir, sql_statement(name))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_across_batches(
    spark, awkward_dir, as_if_large, configure, name
):
    configure(BATCH_BYTES_SETTING, "12k")
    assert_equals_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, sql_statement(name)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if name in QUERIES_WITH_SQL:
        assert_equals_sql(result_df, empty_dir, sql_statement(name))
    else:
        assert result_df.collect() == []
