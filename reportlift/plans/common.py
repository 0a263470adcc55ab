"""Shared defaults and helpers for the predefined queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reportlift.functions.dates import timestamp_literal
from reportlift.scratch import scratch_folder
from reportlift.sources.tables import read_table
from reportlift.storage.dataset import Dataset

# Fixed default for the current time, so that query results are reproducible.
RUN_TIME = datetime(2024, 2, 1, 8, tzinfo=UTC)
AS_OF = RUN_TIME.date()


def create_scratch_dataset(spark: SparkSession) -> Dataset:
    """Return an empty dataset in a new scratch directory."""
    return Dataset(spark, scratch_folder(spark, "dataset"))


def read_mailbox(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the exported messages and their downloaded payloads."""
    return read_table(spark, data_dir, "mail_messages"), read_table(
        spark, data_dir, "mail_payloads"
    )


def read_parsed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the parsed files staged for loading, and their records."""
    return read_table(spark, data_dir, "report_files"), read_table(
        spark, data_dir, "report_records"
    )


def split_at(
    df: DataFrame, cutoff: datetime, column: str = "ingest_timestamp"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows before ``cutoff`` and rows at or after it."""
    is_before_cutoff = col(column) < timestamp_literal(cutoff)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)
