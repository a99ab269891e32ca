"""Check that every query with reference SQL returns the same result as that SQL."""

import pytest

from tests.support import CLUSTER_PLAN_CONF, assert_matches_sql
from tillscope.plans.catalogue import catalogue
from tillscope.threads import run_concurrently

QUERIES_WITH_SQL = {name: query for name, query in catalogue().items() if query.sql}


@pytest.fixture(scope="module")
def cluster_session(spark):
    session = spark.newSession()
    for name, value in CLUSTER_PLAN_CONF.items():
        session.conf.set(name, value)
    return session


@pytest.mark.parametrize("query", QUERIES_WITH_SQL.values(), ids=QUERIES_WITH_SQL)
def test_query_matches_reference_sql(
    spark, cluster_session, small_dir, awkward_dir, empty_dir, query
):
    def check_sample_tables():
        assert_matches_sql(query.run(spark, small_dir), small_dir, query.sql)

    def check_edge_case_tables():
        result_df = query.run(cluster_session, awkward_dir)
        assert_matches_sql(result_df, awkward_dir, query.sql)
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
        assert "Python" not in plan

    def check_empty_tables():
        assert_matches_sql(query.run(spark, empty_dir), empty_dir, query.sql)

    run_concurrently(
        spark, [check_sample_tables, check_edge_case_tables, check_empty_tables]
    )
