"""Dry-run loads: each runs a real job against a new scratch dataset and reads back the output."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from reportlift.config import (
    DAILY_RUN_HOURS,
    DEFAULT_INGEST,
    LENIENT_DATE_FORMATS,
    IngestSettings,
)
from reportlift.functions.dates import next_daily_run, parse_date
from reportlift.jobs import load
from reportlift.jobs.mailbox import (
    follow_triggers,
    ingest_mailbox,
    refresh_from_mailbox,
)
from reportlift.jobs.maintenance import import_history, replay_quarantine
from reportlift.operators.cleaning import (
    ROW_COUNTS,
    validate_records,
    count_records_by_tag,
    with_load_stats,
)
from reportlift.operators.events import RESULT_FIELDS, extract_event_results
from reportlift.plans.common import (
    RUN_TIME,
    read_mailbox,
    read_parsed,
    create_scratch_dataset,
)
from reportlift.scratch import materialize
from reportlift.session import entry_point
from reportlift.sources.tables import read_table
from reportlift.storage.specs import LEDGER, OUTBOX, QUARANTINE


@entry_point
def ingest_mailbox_reports(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    settings: IngestSettings = DEFAULT_INGEST,
) -> DataFrame:
    """Return the rows that one scheduled run ingests from recent report emails."""
    dataset = create_scratch_dataset(spark)
    ingest_mailbox(dataset, *read_mailbox(spark, data_dir), run_time, settings)
    return dataset.reports()


@entry_point
def run_summary(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    settings: IngestSettings = DEFAULT_INGEST,
) -> DataFrame:
    """Return each thread's outcome in one scheduled run: its file and row counts, or its error."""
    dataset = create_scratch_dataset(spark)
    ingest_mailbox(dataset, *read_mailbox(spark, data_dir), run_time, settings)
    return (
        load.run_summary(dataset, run_time)
        .withColumnRenamed("source_id", "thread_id")
        .drop("source_kind")
    )


@entry_point
def backfill_mailbox_reports(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Backfill the whole mailbox with no lookback limit and return each report thread's outcome."""
    summary_df = run_summary(
        spark, data_dir, run_time, replace(DEFAULT_INGEST, lookback_days=None)
    )
    return summary_df.select(
        "thread_id",
        "outcome",
        "message_id",
        "filename",
        "report_type",
        *ROW_COUNTS,
        "qualified_variants"
    )


@entry_point
def scheduled_mailbox_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all triggers and return each loaded thread's run time and inserted row count."""
    dataset = create_scratch_dataset(spark)
    follow_triggers(
        dataset,
        *read_mailbox(spark, data_dir),
        read_table(spark, data_dir, "scan_triggers")
    )
    loaded_df = dataset.read(LEDGER).filter("outcome = 'loaded'")
    return loaded_df.selectExpr(
        "source_id AS thread_id",
        "run_time AS loaded_at",
        "message_id",
        "report_type",
        "inserted_rows",
    )


@entry_point
def mailbox_to_ab_tests(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the A/B test view after appending one run's reports to the history and applying retention."""
    dataset = create_scratch_dataset(spark).deploy()
    import_history(dataset, data_dir)
    return refresh_from_mailbox(dataset, *read_mailbox(spark, data_dir), run_time)


@entry_point
def load_report_records(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load the parsed files and return the stored rows."""
    dataset = create_scratch_dataset(spark)
    load.load_records(dataset, *read_parsed(spark, data_dir), run_time)
    return dataset.reports()


@entry_point
def quarantine_invalid_rows(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the qualified records that fail validation, with the invalid field and its raw value."""
    dataset = create_scratch_dataset(spark)
    load.quarantine_records(
        dataset, read_table(spark, data_dir, "report_records"), run_time
    )
    return dataset.read(QUARANTINE).selectExpr(
        "bigint(source_id) AS file_id", "record_no", "debug", "bad_field", "bad_value"
    )


@entry_point
def replay_quarantined_rows(
    spark: SparkSession,
    data_dir: str,
    date_formats: Sequence[str] = LENIENT_DATE_FORMATS,
) -> DataFrame:
    """Replay quarantined records with additional date formats and flag those that are recovered."""
    dataset = create_scratch_dataset(spark)
    load.load_records(dataset, *read_parsed(spark, data_dir), RUN_TIME)
    rejected_df = materialize(dataset.read(QUARANTINE))
    replay_quarantine(dataset, date_formats)

    still_quarantined_df = dataset.read(QUARANTINE).selectExpr(
        "source_id", "record_no", "true AS is_held"
    )
    is_recovered = col("is_held").isNull()
    return rejected_df.join(
        still_quarantined_df, ["source_id", "record_no"], "left"
    ).select(
        expr("bigint(source_id) AS file_id"),
        "record_no",
        "report_type",
        col("date").alias("raw_date"),
        is_recovered.alias("recovered"),
        when(is_recovered, parse_date(col("date"), date_formats)).alias("date"),
    )


@entry_point
def publish_ready_events(
    spark: SparkSession, data_dir: str, run_hours: Sequence[int] = DAILY_RUN_HOURS
) -> DataFrame:
    """Assign each parsed file to the next daily run, publish the ready events and return their contents."""
    files_df, records_df = read_parsed(spark, data_dir)
    reports_df = with_load_stats(
        files_df, count_records_by_tag(validate_records(records_df))
    )
    dataset = create_scratch_dataset(spark)
    load.publish_events(
        dataset,
        reports_df.withColumn(
            "run_time", next_daily_run(col("received_at"), run_hours)
        ),
    )
    return extract_event_results(dataset.read(OUTBOX)).selectExpr(
        "event_timestamp", "bigint(position) AS position", *RESULT_FIELDS
    )
