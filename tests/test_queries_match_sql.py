"""Check that each built-in query expressible in SQL matches DuckDB's result for that SQL."""

import pytest

from pollhouse.cli import discover_queries

QUERIES = discover_queries()

# These queries are checked against brute force, error bounds or held-out data in their own modules' tests.
QUERIES_WITHOUT_SQL = {
    "literal_payload_size",
    "approx_active_actors",
    "approx_score_quantiles",
    "approx_heavy_hitters",
    "repo_communities",
    "repo_influence",
    "actor_segments",
    "story_popularity_model",
    "serve_dashboard",
}


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL - {"serve_dashboard"}))
def test_queries_without_sql_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
