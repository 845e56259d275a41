"""Test that each query with a reference SQL statement matches DuckDB's result for that SQL."""

from datetime import UTC

import pytest

from newsflow.catalog import get_all_queries
from newsflow.sql import load_statement, list_statement_names
from tests.compare import assert_matches_sql, get_physical_plan, collect_rows

QUERIES = get_all_queries()


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & list_statement_names()))
def test_query_matches_reference_sql(spark, awkward_dir, name):
    result_df = QUERIES[name](spark, awkward_dir)
    plan = get_physical_plan(result_df)
    arrow_table = result_df.toArrow()

    assert arrow_table.num_rows > 0
    assert_matches_sql(arrow_table, load_statement(name), awkward_dir)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


def test_stored_silver_matches_reference_sql_and_has_single_run_timestamp(
    spark, awkward_dir
):
    arrow_table = QUERIES["silver_articles"](spark, awkward_dir).toArrow()
    assert_matches_sql(arrow_table, load_statement("silver_contents"), awkward_dir)
    audit_columns = arrow_table.select(
        ["transformation_timestamp", "transformation_date"]
    )
    ((run_timestamp, run_date),) = set(collect_rows(audit_columns))
    assert run_timestamp.astimezone(UTC).date() == run_date
