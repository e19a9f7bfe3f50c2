"""Check that every query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

import pytest

from shardshift.queries import get_all_queries
from shardshift.queries.sql import load_query_sql, list_sql_queries
from tests.support import assert_matches_sql, duck


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(spark, data_dir, name):
    assert (
        duck(data_dir).sql(load_query_sql(name)).fetchall()
    ), "an empty result would prove nothing"
    assert_matches_sql(
        get_all_queries()[name](spark, data_dir), data_dir, load_query_sql(name)
    )


def test_edge_case_fleet_covers_every_preflight_verdict(awkward_dir):
    verdicts = (
        duck(awkward_dir)
        .sql(load_query_sql("migration_preflight"))
        .select("verdict")
        .distinct()
        .fetchall()
    )
    assert len(verdicts) == 12
