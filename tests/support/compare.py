"""Compare results ignoring row order, with a tolerance for floating-point summation error."""

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

Rows = DataFrame | Iterable[Mapping]


def collect_rows(rows: Rows) -> list[dict]:
    """Return rows as dictionaries, with timezone-aware timestamps."""
    return (
        rows.toArrow().to_pylist()
        if isinstance(rows, DataFrame)
        else [dict(row) for row in rows]
    )


def collect_tuples(rows: Rows, *columns: str) -> list[tuple]:
    """Return the selected columns as sorted tuples, nulls first."""
    rows = rows.select(*columns) if isinstance(rows, DataFrame) else rows
    tuples = [tuple(row[column] for column in columns) for row in collect_rows(rows)]
    return sorted(tuples, key=lambda values: [_sortable(value) for value in values])


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected, strict=False):
        assert left.keys() == right.keys()
        diffs = {
            name: (left[name], right[name])
            for name in left
            if not _is_close(left[name], right[name], tolerance)
        }
        assert not diffs, f"(actual, expected) differ: {diffs} in {left}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[tuple[str, str]]]:
    """Yield a list that is filled on exit with (name, details) for each operator in the block's final query plans."""

    def get_recent_executions() -> list:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(100)
        )
        return [executions.apply(index) for index in range(executions.size())]

    last_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    operators = []
    yield operators
    for execution in get_recent_executions():
        if execution.executionId() > last_id:
            tree, *sections = execution.physicalPlanDescription().split("\n\n")
            final_ids = set(
                re.findall(r"\((\d+)\)", tree.split("== Initial Plan ==")[0])
            )
            headings = (
                re.match(r"\s*\((\d+)\) ([\w ]*\w)", section) for section in sections
            )
            operators += [
                (heading[2], heading.string)
                for heading in headings
                if heading and heading[1] in final_ids
            ]


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _sort_key(row: dict) -> list:
    """Return a sort key that compares float columns last, since their final digits may differ."""
    names = sorted(row, key=lambda name: (isinstance(row[name], float), name))
    return [(name, _sortable(row[name])) for name in names]


def _sortable(value: object) -> tuple:
    if value is None:
        return ()
    if isinstance(value, list):
        return ([_sortable(item) for item in value],)
    if isinstance(value, float):
        return (round(value, 6),)
    return (value.timestamp() if isinstance(value, datetime) else value,)
