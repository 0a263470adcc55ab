"""Maintenance jobs for the report tables: import, retention, compaction, corrections and quarantine replay.

Every job is safe to interrupt and rerun, and touches only the affected date partitions.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, ceil, col, count, expr, lit, when

from reportlift.config import DEFAULT_INGEST, LENIENT_DATE_FORMATS, RETENTION_DAYS
from reportlift.folders import Folder
from reportlift.functions.dates import timestamp_literal, utc_now
from reportlift.jobs.load import filter_pending_sources
from reportlift.operators.cleaning import validate_records, invalid_records, valid_rows
from reportlift.operators.history import find_duplicate_loads, upsert_latest_loads
from reportlift.operators.skew import broadcast_if_small
from reportlift.schema import LOAD_KEY
from reportlift.scratch import materialize, materialize_counted
from reportlift.session import run_concurrently
from reportlift.sources.tables import table_path, union_reports
from reportlift.storage.dataset import Dataset
from reportlift.storage.journal import Write
from reportlift.storage.specs import LEDGER, QUARANTINE, REPORTS
from reportlift.storage.table import Table, isin_null_safe


def append_reports(dataset: Dataset, rows: DataFrame) -> None:
    """Append rows to their report type's table. Reject the whole batch if a row lacks a known type or a timestamp."""
    with dataset.job():
        dataset.commit([Write(REPORTS, rows)])


def import_history(
    dataset: Dataset, data_dir: str, skip_loads: DataFrame | None = None
) -> None:
    """Copy the three report tables from a folder into the dataset, excluding the loads in ``skip_loads``.

    The history can be very large and is already durable, so it is not staged. If the import is interrupted, rerun
    it before any maintenance job; it appends only the missing rows. A completed import records its files in the
    ledger so they are never imported again.
    """
    source_dir = Folder(dataset.spark, data_dir).path
    source_paths = {
        report_type: table_path(source_dir, spec.name)
        for report_type, spec in REPORTS.items()
    }
    source_dfs = {
        report_type: dataset.table(spec).read_copy(source_paths[report_type])
        for report_type, spec in REPORTS.items()
    }
    has_null_key = expr(" OR ".join(f"{column} IS NULL" for column in LOAD_KEY))
    agg_exprs = [
        count("*").alias("total_rows"),
        bool_or(has_null_key).alias("is_incomplete"),
    ]
    file_stats = union_reports(
        {
            report_type: df.groupBy("_file_id").agg(*agg_exprs)
            for report_type, df in source_dfs.items()
        }
    )

    def import_table(report_type: str) -> None:
        rows = union_reports({report_type: source_dfs[report_type]})
        new_rows = rows.join(
            broadcast_if_small(new_files.select("_file_id"), n_new_files),
            "_file_id",
            "left_semi",
        )
        if skip_loads is not None:
            new_rows = new_rows.join(skip_loads, list(LOAD_KEY), "left_anti")
        dataset.table(REPORTS[report_type]).append_missing(
            new_rows.select(*rows.columns), source_paths[report_type]
        )

    with dataset.job():
        new_files, n_new_files = materialize_counted(
            filter_pending_sources(
                dataset, file_stats, "import", "_file_id", DEFAULT_INGEST
            )
        )
        if not n_new_files:
            return
        if not new_files.filter("is_incomplete").isEmpty():
            raise ValueError(
                f"The history has rows without {' or '.join(LOAD_KEY)}; nothing was imported"
            )
        run_concurrently(dataset.spark, import_table, REPORTS)
        ledger_entries = new_files.withColumns(
            {"run_time": timestamp_literal(utc_now()), "outcome": lit("loaded")}
        )
        missing_columns = {
            name: lit(None)
            for name in LEDGER.columns
            if name not in ledger_entries.columns
        }
        dataset.commit([Write(LEDGER, ledger_entries.withColumns(missing_columns))])


def drop_expired_dates(
    dataset: Dataset, as_of: date, retention_days: int = RETENTION_DAYS
) -> dict[str, list[date]]:
    """Drop date partitions that are at least ``retention_days`` old, and return their dates by report type.

    Age is based on the report date, not the ingest time. Rows with a null date are kept. No data is read or rewritten.
    """
    if retention_days < 1:
        raise ValueError("retention_days must be at least 1")
    cutoff_date = as_of - timedelta(retention_days)
    expired_dates = {}
    with dataset.job():
        for report_type, spec in REPORTS.items():
            table = dataset.table(spec)
            expired_dates[report_type] = [
                day for day in table.dates() if day <= cutoff_date
            ]
            table.drop_partitions(expired_dates[report_type])
    return expired_dates


def get_partition_stats(table: Table) -> DataFrame:
    """Return the row count and data file count for each date partition of a report table."""
    file_stats = table.read().groupBy("date", "_metadata.file_path").count()
    return file_stats.groupBy("date").agg(
        F.sum("count").alias("row_count"), count("*").alias("file_count")
    )


def compact_tables(dataset: Dataset) -> None:
    """Compact date partitions fragmented by appends into fewer files, sorted by tag and site.

    A partition that fits in one file is compacted to one. Larger ones are compacted once they have more than twice
    the files they need.
    """
    target_file_count = ceil(col("row_count") / dataset.rows_per_file)
    is_fragmented = col("file_count") > when(target_file_count == 1, 1).otherwise(
        2 * target_file_count
    )

    def plan_compaction(table: Table) -> Write:
        row_counts = dict(
            get_partition_stats(table)
            .filter(is_fragmented)
            .select("date", "row_count")
            .collect()
        )
        validate = partial(_check_row_counts, table, row_counts)
        return Write(table.spec, table.read_partitions(row_counts), "compact", validate)

    with dataset.job():
        tables = [dataset.table(spec) for spec in REPORTS.values()]
        dataset.commit(run_concurrently(dataset.spark, plan_compaction, tables))


def _check_row_counts(
    table: Table, expected: Mapping[date | None, int], staged: DataFrame
) -> None:
    if dict(staged.groupBy("date").count().collect()) != expected:
        raise RuntimeError(
            f"The compacted copy of {table.name} has other row counts; nothing was replaced"
        )


def remove_duplicate_loads(dataset: Dataset) -> None:
    """Remove stored loads that duplicate an earlier load, rewriting only the affected date partitions."""
    with dataset.job():
        duplicate_keys = (
            find_duplicate_loads(dataset.reports()).filter("NOT kept").select(*LOAD_KEY)
        )
        duplicate_keys = materialize(duplicate_keys)
        affected_dates = _dates_by_type(
            dataset.reports().join(duplicate_keys, list(LOAD_KEY), "left_semi")
        )
        deduplicated = _read_dates(dataset, affected_dates).join(
            duplicate_keys, list(LOAD_KEY), "left_anti"
        )
        dataset.commit(_replace_dates(deduplicated, affected_dates))


def merge_restatements(dataset: Dataset, incoming: DataFrame) -> None:
    """Upsert report rows: the latest load for each date, tag and site replaces all earlier rows with that key."""
    with dataset.job():
        existing = _read_dates(dataset, _dates_by_type(incoming))
        merged, changed = upsert_latest_loads(existing, incoming)
        dataset.commit(_replace_dates(merged, _dates_by_type(changed)))


def replay_quarantine(
    dataset: Dataset, date_formats: Sequence[str] = LENIENT_DATE_FORMATS
) -> None:
    """Revalidate quarantined records with other date formats, and move those that pass to the report tables.

    Recovered records keep the ingest time of the load that rejected them, since they belong to that load.
    """
    with dataset.job():
        quarantined = dataset.read(QUARANTINE)
        # Records that were only screened have no target table, so they stay quarantined even if their dates parse.
        has_report_type = col("report_type").isNotNull()
        validated = materialize(
            validate_records(
                quarantined.filter(has_report_type).drop("bad_field", "bad_value"),
                date_formats,
            )
        )
        recovered = valid_rows(validated)
        if not recovered.isEmpty():
            remaining = invalid_records(validated).unionByName(
                quarantined.filter(~has_report_type)
            )
            dataset.commit(
                [Write(REPORTS, recovered), Write(QUARANTINE, remaining, "replace")]
            )


def _dates_by_type(rows: DataFrame) -> dict[str, list[date | None]]:
    """Collect the distinct dates per report type to the driver (at most three entries per calendar day)."""
    dates = {report_type: [] for report_type in REPORTS}
    for report_type, day in rows.select("report_type", "date").distinct().collect():
        dates[report_type].append(day)
    return dates


def _read_dates(dataset: Dataset, dates: Mapping[str, list[date | None]]) -> DataFrame:
    return union_reports(
        {
            report_type: dataset.table(REPORTS[report_type]).read_partitions(days)
            for report_type, days in dates.items()
        }
    )


def _replace_dates(
    rows: DataFrame, dates: Mapping[str, list[date | None]]
) -> list[Write]:
    return [
        Write(
            REPORTS[report_type],
            rows.filter(
                (col("report_type") == report_type) & isin_null_safe("date", days)
            ),
            "replace",
        )
        for report_type, days in dates.items()
        if days
    ]
