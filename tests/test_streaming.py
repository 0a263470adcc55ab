"""Check that streaming results match batch results regardless of arrival order, restarts and batch replays."""

import os
from datetime import timedelta
from itertools import count

import pytest
from pyspark.sql.functions import col
from reportlift.plans.sql import duckdb_sql
from reportlift.schema import REPORT_TABLES
from reportlift.sources.tables import (
    read_table,
    stream_reports,
    stream_table,
    table_path,
)
from reportlift.storage.specs import LEDGER, OUTBOX, SITE_DAYS, TEST_RESULTS
from reportlift.streaming.findings import (
    stream_site_days,
    stream_test_results,
    stream_verdicts,
)
from reportlift.streaming.ingest import stream_folder, stream_mailbox
from tests.support.builders import NOW, csv_report, write_files
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.samples import reference_mailbox


def remove_last_commit(checkpoint):
    """Delete the latest commit to simulate a crash just after the batch's writes, so that Spark replays it."""
    last_commit = max(
        (checkpoint / "commits").glob("[0-9]*"), key=lambda commit: int(commit.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def feed_in_two_waves(spark, data_dir, tmp_path):
    """Return a function that appends each table's rows in two batches and runs a stream after each batch."""

    def run(table_names, start_stream):
        source_dir = str(tmp_path / "feed")
        checkpoint = tmp_path / "checkpoint"
        for batch_index in (0, 1):
            for name in table_names:
                batch_df = read_table(spark, data_dir, name).filter(
                    col("_metadata.row_index") % 2 == batch_index
                )
                batch_df.write.mode("append").parquet(table_path(source_dir, name))
            start_stream(source_dir, str(checkpoint)).awaitTermination()
            remove_last_commit(checkpoint)

    return run


def test_files_are_ingested_exactly_once_regardless_of_modification_time(
    dataset, tmp_path
):
    landing_dir = tmp_path / "landing"
    checkpoint = tmp_path / "checkpoint"
    timestamps = (NOW + timedelta(hours=hour) for hour in count())

    def run_stream():
        stream = stream_folder(
            dataset,
            str(landing_dir),
            str(checkpoint),
            max_files_per_batch=2,
            clock=lambda: next(timestamps),
        )
        stream.awaitTermination()

    write_files(
        landing_dir,
        {
            "a/media [1].csv": csv_report("E/t/default", "E/t/default"),
            "a/video.zip": b"",
        },
    )
    run_stream()
    remove_last_commit(checkpoint)
    write_files(landing_dir, {"_b/.content.csv": csv_report("E/t/active")})
    os.utime(landing_dir / "_b/.content.csv", (0, 0))
    run_stream()

    # The replayed batch lists the directory again, so it also picks up the file added later.
    replayed_at = NOW + timedelta(hours=1)
    expected = [("Content", replayed_at), ("Media", NOW), ("Media", NOW)]
    assert (
        collect_tuples(dataset.reports(), "report_type", "ingest_timestamp") == expected
    )
    assert collect_tuples(dataset.read(LEDGER), "outcome") == [
        ("failed",),
        ("loaded",),
        ("loaded",),
    ]
    assert collect_tuples(dataset.read(OUTBOX), "published_at") == [
        (NOW,),
        (replayed_at,),
    ]


def test_mailbox_stream_ingests_reports_per_message(
    spark, data_dir, dataset, feed_in_two_waves
):
    def start_stream(source_dir, checkpoint):
        messages_df = stream_table(spark, source_dir, "mail_messages")
        payloads_df = read_table(spark, data_dir, "mail_payloads")
        return stream_mailbox(
            dataset, messages_df, lambda: payloads_df, checkpoint, clock=lambda: NOW
        )

    feed_in_two_waves(["mail_messages"], start_stream)
    results = reference_mailbox(data_dir, per_message=True).run(NOW, lookback_days=None)
    assert_same_rows(
        dataset.reports(), [row for result in results.values() for row in result.rows]
    )
    ledger_entries = [
        result.entry | {"source_id": message_id}
        for message_id, result in results.items()
    ]
    assert_same_rows(dataset.read(LEDGER).select(*ledger_entries[0]), ledger_entries)


def test_streamed_test_results_match_batch_view(
    spark, dataset, feed_in_two_waves, run_sql
):
    feed_in_two_waves(
        REPORT_TABLES.values(),
        lambda source_dir, checkpoint: stream_test_results(
            dataset, stream_reports(spark, source_dir), checkpoint
        ),
    )
    assert_same_rows(dataset.read(TEST_RESULTS), run_sql(duckdb_sql("active_ab_tests")))


def test_streamed_site_totals_include_late_rows(
    spark, dataset, feed_in_two_waves, run_sql
):
    feed_in_two_waves(
        REPORT_TABLES.values(),
        lambda source_dir, checkpoint: stream_site_days(
            dataset, stream_reports(spark, source_dir), checkpoint
        ),
    )
    assert_same_rows(
        dataset.read(SITE_DAYS).drop("month"), run_sql(duckdb_sql("daily_site_totals"))
    )
