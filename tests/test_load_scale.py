"""Tests that data that grows with load size is not broadcast, including when a load is resumed."""

import pytest
from pyspark.sql.functions import count

from reportlift.jobs.load import load_records
from reportlift.storage.specs import LEDGER, REPORTS
from tests.support.builders import NOW, make_df, parsed_file, parsed_record
from tests.support.compare import plans_run, collect_tuples
from tests.support.storage import SimulatedCrash, inject_crash, reopen_dataset


def test_resumed_load_does_not_broadcast_rows_or_high_cardinality_tag_counts(
    spark, dataset
):
    num_tags = 6_000
    files_df = make_df(spark, "report_files", [parsed_file(1), parsed_file(2, "Video")])
    rows = [
        parsed_record(file_id, i, f"E/t{i}/default")
        for file_id in (1, 2)
        for i in range(num_tags)
    ]
    records_df = make_df(spark, "report_records", rows)
    inject_crash(dataset, REPORTS["Video"], "append")
    with plans_run(spark) as operators:
        with pytest.raises(SimulatedCrash):
            load_records(dataset, files_df, records_df, NOW)
        restarted = reopen_dataset(dataset)
        load_records(restarted, files_df, records_df, NOW)

    counts_df = restarted.reports().groupBy("report_type").agg(count("*").alias("rows"))
    assert collect_tuples(counts_df, "report_type", "rows") == [
        ("Media", num_tags),
        ("Video", num_tags),
    ]
    assert collect_tuples(restarted.read(LEDGER), "source_id", "inserted_rows") == [
        ("1", num_tags),
        ("2", num_tags),
    ]
    broadcasts = [details for name, details in operators if name == "BroadcastExchange"]
    assert not [
        details
        for details in broadcasts
        if "debug#" in details or "_row_no#" in details
    ]
