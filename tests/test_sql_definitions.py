"""Tests that every query with a SQL definition matches it exactly on data covering all supported edge cases."""

import pytest

from cohortlift.plans.registry import named_queries, get_query_sql, sql_files
from tests.comparison import assert_tables_equal, run_sql


@pytest.mark.parametrize("name", sorted(named_queries().keys() & sql_files().keys()))
def test_query_matches_sql_definition(spark, rough_dir, name):
    expected = run_sql(get_query_sql(name), rough_dir)
    assert expected.num_rows > 0
    assert_tables_equal(named_queries()[name](spark, rough_dir), expected)


def test_every_sql_fragment_is_referenced():
    all_sql = "\n".join(sql_files().values())
    assert [
        name
        for name in sql_files().keys() - named_queries().keys()
        if f"${name}" not in all_sql
    ] == []
