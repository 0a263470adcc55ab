"""Check that each built-in query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

import re
from importlib.resources import files

import pytest

from reportlift.cli import QUERIES
from reportlift.plans import sql
from reportlift.plans.sql import duckdb_sql
from tests.support.compare import assert_same_rows, executed_plan

SQL_QUERY_NAMES = sorted(
    name for name in QUERIES if files(sql).joinpath(f"{name}.sql").is_file()
)


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_sql_without_cross_joins_or_row_udfs(
    spark, data_dir, run_sql, name
):
    expected = run_sql(duckdb_sql(name))
    assert expected
    actual_df = QUERIES[name](spark, data_dir)
    assert_same_rows(actual_df, expected)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", executed_plan(actual_df)
    )
