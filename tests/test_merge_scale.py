"""Tests that upserting restatements shuffles each row's key once and never broadcasts historical keys."""

from datetime import timedelta

import pytest

from reportlift.operators.history import upsert_latest_loads
from tests.support.builders import NOW, report_row, reports
from tests.support.compare import assert_same_rows, plans_run


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_upsert_shuffles_rows_once_on_raw_key_columns(
    spark, configure, broadcast_threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold})
    superseded = [report_row(), report_row(None, site=None)]
    unchanged = [report_row("", site=""), report_row(date=None)]
    updates = [
        row | {"ingest_timestamp": NOW + timedelta(1)}
        for row in [*superseded, *superseded, report_row(date=None)]
    ]
    merged_df, _ = upsert_latest_loads(
        reports(spark, superseded + unchanged), reports(spark, updates + unchanged)
    )
    with plans_run(spark) as operators:
        assert_same_rows(merged_df, unchanged + updates)
    assert not [details for name, details in operators if name == "BroadcastExchange"]
    shuffles = [
        details
        for name, details in operators
        if name == "Exchange" and "revenue#" in details
    ]
    assert 1 <= len(shuffles) <= 2
    assert all(
        "site#" in details.partition("hashpartitioning")[2] for details in shuffles
    )
