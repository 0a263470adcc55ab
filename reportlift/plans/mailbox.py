"""Queries for inspecting the mailbox and its scan schedule."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reportlift.analysis import runs
from reportlift.config import DEFAULT_INGEST, IngestSettings
from reportlift.functions.dates import iso_instant, lookback_cutoff
from reportlift.operators import mailbox
from reportlift.operators.schedule import distinct_runs
from reportlift.plans.common import RUN_TIME, read_mailbox
from reportlift.session import entry_point
from reportlift.sources.tables import read_table


@entry_point
def find_report_threads(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    settings: IngestSettings = DEFAULT_INGEST,
) -> DataFrame:
    """Find the threads in which the report sender recently sent a message with an attachment."""
    return mailbox.find_report_threads(
        read_table(spark, data_dir, "mail_messages"), run_time, settings
    )


@entry_point
def newest_report_threads(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME, count: int = 10
) -> DataFrame:
    """Return up to ``count`` matching threads with the most recent messages."""
    threads_df = mailbox.search_threads(
        read_table(spark, data_dir, "mail_messages"), run_time
    )
    return mailbox.limit_threads(threads_df, count)


@entry_point
def scan_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every attachment entry with its position in the thread and its message subject."""
    return mailbox.scan_attachments(read_table(spark, data_dir, "mail_messages"))


@entry_point
def filter_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attachment entries that are downloadable ZIP or CSV files."""
    return mailbox.filter_attachments(scan_attachments(spark, data_dir))


@entry_point
def classify_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each attachment entry with its report type or the reason it is skipped during ingestion."""
    return mailbox.classify_attachments(scan_attachments(spark, data_dir)).select(
        "message_id",
        "entry_pos",
        "thread_id",
        "filename",
        "attachment_id",
        "verdict",
        "report_type",
    )


@entry_point
def decode_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attachment's download status, size, digest and count of identical payloads."""
    return mailbox.describe_payloads(*read_mailbox(spark, data_dir))


@entry_point
def first_report_per_thread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attachment selected for loading from each thread, and whether it is readable."""
    return mailbox.describe_first_reports(*read_mailbox(spark, data_dir))


@entry_point
def run_lookback_windows(
    spark: SparkSession, data_dir: str, lookback_days: int = 2
) -> DataFrame:
    """Return each run with its lookback cutoff and event timestamp."""
    run_at = col("run_at")
    return distinct_runs(read_table(spark, data_dir, "scan_triggers")).withColumns(
        {"cutoff": lookback_cutoff(run_at, lookback_days), "stamp": iso_instant(run_at)}
    )


@entry_point
def schedule_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the runs that match each report thread, and those in which it is among the ten most recent."""
    messages_df, triggers_df = (
        read_table(spark, data_dir, name) for name in ("mail_messages", "scan_triggers")
    )
    return runs.schedule_coverage(messages_df, triggers_df)
