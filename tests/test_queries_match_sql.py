"""Compare every deterministic built-in query with its DuckDB reference SQL."""

import importlib

import pytest

from tests.support import assert_matches_sql

PACKAGES = [
    "plans",
    "loading",
    "models",
    "reports",
    "quality",
    "incremental",
    "history",
    "salesops",
    "streaming",
]
SORTED_RESULTS = {"deals_by_quarter", "top_accounts_by_revenue", "campaign_roi"}


def queries_with_sql():
    for package in PACKAGES:
        queries = importlib.import_module(f"dealhouse.{package}.queries")
        statements = vars(importlib.import_module(f"dealhouse.{package}.expected_sql"))
        for name, query in vars(queries).items():
            if (
                getattr(query, "__module__", None) == queries.__name__
                and name.upper() in statements
            ):
                yield pytest.param(query, statements[name.upper()], id=name)


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_sql(spark, data_dir, query, sql):
    assert_matches_sql(
        query(spark, data_dir), data_dir, sql, ordered=query.__name__ in SORTED_RESULTS
    )
