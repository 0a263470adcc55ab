"""Queries that expose each parsing step, from raw report bytes to cleaned rows, without writing to a dataset."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reportlift.functions.dates import timestamp_literal
from reportlift.functions.reports import is_report_format
from reportlift.operators import cleaning, headers
from reportlift.operators.records import parse_reports
from reportlift.plans.common import RUN_TIME, read_parsed
from reportlift.schema import METRICS
from reportlift.scratch import materialize
from reportlift.session import entry_point
from reportlift.sources.archives import split_lines, unpack_files
from reportlift.sources.tables import read_table


@entry_point
def unpack_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered lines of each ZIP and CSV file, or a status explaining why it has none."""
    files_df = read_table(spark, data_dir, "landing_files").filter(
        is_report_format(col("path"))
    )
    lines_df = split_lines(
        unpack_files(
            files_df.selectExpr("path AS file_id", "path AS filename", "content")
        )
    )
    return lines_df.selectExpr("file_id AS path", "line_no", "line", "status")


@entry_point
def locate_report_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the header line of each report, skipping any title and notes."""
    return headers.locate_headers(read_table(spark, data_dir, "report_lines"))


@entry_point
def resolve_report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the eleven report fields to their source columns in each file."""
    return headers.resolve_columns(locate_report_headers(spark, data_dir))


@entry_point
def header_layout_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the header layouts in use, identifying those with unmapped fields or no loadable rows."""
    return headers.summarize_layouts(locate_report_headers(spark, data_dir))


@entry_point
def parse_report_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records of well-formed reports into cell arrays; see ``malformed_report_files`` for the rest."""
    return parse_reports(read_table(spark, data_dir, "report_lines")).cells()


@entry_point
def malformed_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports with malformed CSV quoting and their parse errors."""
    return parse_reports(read_table(spark, data_dir, "report_lines")).malformed


@entry_point
def extract_report_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the same eleven string fields from every report's records, regardless of header layout."""
    return parse_reports(read_table(spark, data_dir, "report_lines")).fields()


@entry_point
def parse_report_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the six metrics of each record as numbers."""
    records_df = read_table(spark, data_dir, "report_records")
    return cleaning.parse_numbers(records_df).select("file_id", "record_no", *METRICS)


@entry_point
def normalize_rows(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Convert valid records to the report schema, without applying the traffic threshold."""
    files_df, records_df = read_parsed(spark, data_dir)
    typed_df = materialize(cleaning.validate_records(records_df)).join(
        files_df.select("file_id", "report_type"), "file_id"
    )
    return cleaning.valid_rows(
        typed_df.withColumn("ingest_timestamp", timestamp_literal(run_time))
    )


@entry_point
def qualify_file_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tags in each file that have at least one record above the traffic threshold."""
    validated_df = cleaning.validate_records(
        read_table(spark, data_dir, "report_records")
    )
    return cleaning.qualify_file_variants(cleaning.count_records_by_tag(validated_df))


@entry_point
def keep_qualified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw records whose tag qualifies in the same file, including low-traffic records."""
    records_df = read_table(spark, data_dir, "report_records")
    tags_df = cleaning.count_records_by_tag(
        cleaning.validate_records(records_df)
    ).select("file_id", "debug", "qualifies")
    return cleaning.keep_qualified_rows(records_df, materialize(tags_df)).select(
        *records_df.columns
    )


@entry_point
def file_load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's qualified tags and the number of records a load would insert, skip and reject."""
    files_df, records_df = read_parsed(spark, data_dir)
    tag_counts_df = cleaning.count_records_by_tag(cleaning.validate_records(records_df))
    return cleaning.with_load_stats(
        files_df.select("file_id", "filename", "report_type"), tag_counts_df
    )
