"""Compare the exact queries with DuckDB on a corpus snapshot that includes edge-case rows."""

import duckdb
import pytest

from shoptrail.llm import corpus, duckdb_sql, queries
from shoptrail.sources.scratch import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df
from tests.support import describe_table_diff

REFERENCE_SQL_BY_QUERY = {
    queries.benchmark_overlap: duckdb_sql.BENCHMARK_OVERLAP,
    queries.near_duplicates: duckdb_sql.NEAR_DUPLICATES,
    queries.host_quality: duckdb_sql.QUALITY_COUNTS,
    queries.repeated_passages: duckdb_sql.REPEATED_PASSAGES,
    queries.archived_pages: duckdb_sql.ARCHIVED_PAGES,
    queries.filter_interactions: duckdb_sql.FILTER_INTERACTIONS,
}


@pytest.fixture(scope="module")
def snapshot(spark, small_snapshot, tmp_path_factory):
    snapshot_dir = tmp_path_factory.mktemp("corpus")
    edge_cases_df = create_documents_df(
        spark, EDGE_CASE_TEXTS * 2, list(range(-2 * len(EDGE_CASE_TEXTS), 0))
    )
    tables = {
        "documents": corpus.documents(spark, small_snapshot).union(edge_cases_df),
        "benchmark": corpus.benchmark(spark, small_snapshot).union(
            create_local_df(
                spark,
                [(-1, "One"), (-2, None), (-3, "same same")],
                "id long, text string",
            )
        ),
        "pages": corpus.pages(spark, small_snapshot).union(
            edge_cases_df.select("doc_id", "source", "text")
        ),
        "labels": corpus.labels(spark, small_snapshot),
    }
    for name, df in tables.items():
        df.write.parquet(f"{snapshot_dir}/{name}.parquet")
    return str(snapshot_dir)


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, snapshot, query):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages", "labels"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{snapshot}/{name}.parquet/*.parquet'"
        )
    expected = connection.sql(REFERENCE_SQL_BY_QUERY[query]).to_arrow_table()
    actual = query(spark, snapshot).select(*expected.column_names).toArrow()
    assert describe_table_diff(actual, expected) is None
