"""Every named query with a reference SQL statement returns the same rows as DuckDB."""

import pytest

from shoptrail.analytics import duckdb_sql as analytics_sql
from shoptrail.analytics import queries as analytics
from shoptrail.audits import duckdb_sql as audits_sql
from shoptrail.audits import queries as audits
from shoptrail.catalog import all_queries, discover_queries
from shoptrail.plans import duckdb_sql as jobs_sql
from shoptrail.plans import queries as jobs
from shoptrail.steps import duckdb_sql as steps_sql
from shoptrail.steps import queries as steps
from tests.support import assert_matches_sql


def build_query_cases(query_module, sql_module):
    return [
        pytest.param(query, getattr(sql_module, name.upper()), id=name)
        for name, query in discover_queries(query_module).items()
        if hasattr(sql_module, name.upper())
    ]


MAIN_QUERY_CASES = [
    *build_query_cases(jobs, jobs_sql),
    *build_query_cases(audits, audits_sql),
    *build_query_cases(analytics, analytics_sql),
]


@pytest.mark.parametrize(("query", "sql"), MAIN_QUERY_CASES)
def test_query_matches_duckdb_on_shop_data(spark, small_snapshot, query, sql):
    assert_matches_sql(query(spark, small_snapshot), sql, small_snapshot)


@pytest.mark.parametrize(
    ("query", "sql"), [*MAIN_QUERY_CASES, *build_query_cases(steps, steps_sql)]
)
def test_query_matches_duckdb_on_edge_case_data(spark, awkward_snapshot, query, sql):
    assert_matches_sql(query(spark, awkward_snapshot), sql, awkward_snapshot)


def test_all_queries_have_docstrings():
    assert all(query.__doc__ for query in all_queries().values())
