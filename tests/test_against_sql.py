"""Check that every job with a reference SQL query matches it on typical, edge-case and empty tables."""

import pytest

from snaplake.duckdb_sql import find_sql
from snaplake.jobs import JOBS
from tests.support import assert_matches_sql, get_physical_plan

JOBS_WITH_SQL = [name for name in JOBS if find_sql(name)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_typical_tables(spark, small_archive, name):
    assert_matches_sql(JOBS[name](spark, small_archive), small_archive, name)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_tables_with_large_data_config(
    spark, as_if_huge, odd_archive, name
):
    result_df = JOBS[name](spark, odd_archive)
    assert_matches_sql(result_df, odd_archive, name)
    for slow_operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert slow_operator not in get_physical_plan(result_df)


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(spark, empty_archive, name):
    result_df = JOBS[name](spark, empty_archive)
    if name in JOBS_WITH_SQL:
        assert_matches_sql(result_df, empty_archive, name)
    else:
        assert result_df.collect() == []
