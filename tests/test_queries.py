"""Tests that each built-in query returns the same rows as its reference SQL, where defined."""

import sys

import pytest

from pointscope.queries.catalog import all_queries
from tests.compare import assert_matches_sql


def _queries_with_sql():
    for name, query in all_queries().items():
        if statement := getattr(
            sys.modules[query.__module__], f"{name.upper()}_SQL", None
        ):
            yield pytest.param(query, statement, id=name)


@pytest.mark.parametrize(("query", "statement"), list(_queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query.__name__, query(spark, data_dir), data_dir, statement)
