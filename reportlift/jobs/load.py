"""Load steps shared by all report sources.

A load starts from a *sources* DataFrame, with one row per item tracked in the ledger:

- ``source_kind`` and ``source_id``: a mail thread, a message, a path or a parsed file;
- ``run_time``: the load time, used as the ingest timestamp of its rows;
- ``file_id``, ``filename``, ``report_type``, ``message_id`` and ``received_at``: its report metadata, if any.
  A report that was never downloaded has no ``file_id``.

``read_sources`` adds each source's ``outcome`` and ``error``. ``store_sources`` then writes, in a single commit,
the report rows and quarantined records, followed by the ledger entries and the ready event.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from reportlift.config import DEFAULT_INGEST, IngestSettings
from reportlift.functions.dates import timestamp_literal
from reportlift.operators.cleaning import (
    validate_records,
    invalid_records,
    keep_qualified_rows,
    count_records_by_tag,
    with_load_stats,
)
from reportlift.operators.events import build_events
from reportlift.operators.records import parse_chunks
from reportlift.operators.skew import (
    broadcast_if_small,
    broadcast_or_shuffle,
    with_shuffle_hint,
)
from reportlift.scratch import materialize, materialize_counted
from reportlift.sources.archives import NO_CONTENT
from reportlift.storage.dataset import Dataset
from reportlift.storage.journal import Write
from reportlift.storage.specs import LEDGER, OUTBOX, QUARANTINE, REPORTS


@contextmanager
def load_job(dataset: Dataset) -> Iterator[None]:
    """Open a job context for a load, creating any missing report tables first."""
    with dataset.job():
        for spec in REPORTS.values():
            dataset.table(spec)
        yield


def filter_pending_sources(
    dataset: Dataset,
    rows: DataFrame,
    source_kind: str,
    id_column: str,
    settings: IngestSettings,
) -> DataFrame:
    """Add the source key columns and, if ``skip_loaded`` is set, exclude sources the ledger lists as loaded."""
    sources = rows.withColumns(
        {"source_kind": lit(source_kind), "source_id": col(id_column).cast("string")}
    )
    if not settings.skip_loaded:
        return sources
    loaded = dataset.read(LEDGER).filter(
        (col("source_kind") == source_kind) & (col("outcome") == "loaded")
    )
    return sources.join(with_shuffle_hint(loaded), "source_id", "left_anti")


def read_sources(
    sources: DataFrame, chunks: DataFrame, settings: IngestSettings
) -> tuple[DataFrame, DataFrame]:
    """Parse the stored file chunks. Returns the sources with their outcomes, and the records' raw string fields."""
    parsed = parse_chunks(chunks.filter("status = 'ok'"), settings.header_scan_lines)
    unusable = chunks.filter("status IN ('error', 'no_csv')").select(
        "file_id", "status", "error"
    )
    # A corrupt archive may also yield malformed text; the archive error takes precedence.
    primary_error = F.max(struct("status", "error")).alias("problem")
    file_errors = (
        unusable.unionByName(parsed.malformed, allowMissingColumns=True)
        .groupBy("file_id")
        .agg(primary_error)
    )

    error = when(
        expr("filename IS NOT NULL AND file_id IS NULL"), NO_CONTENT
    ).otherwise(col("problem.error"))
    outcome = (
        when(error.isNotNull(), "failed")
        .when(expr("filename IS NULL OR problem.status = 'no_csv'"), "no_report")
        .otherwise("loaded")
    )
    source_outcomes = sources.join(file_errors, "file_id", "left").withColumns(
        {"error": error, "outcome": outcome}
    )
    return source_outcomes.drop("problem"), parsed.fields()


def store_sources(
    dataset: Dataset,
    sources: DataFrame,
    records: DataFrame,
    settings: IngestSettings,
    writes: Sequence[Write] = (),
) -> None:
    """Validate and commit the loaded sources' records with ledger entries, ready events and any extra ``writes``."""
    sources, source_count = materialize_counted(sources)
    if not source_count and not writes:
        return
    loaded = sources.filter("outcome = 'loaded'")
    report_types = broadcast_if_small(
        loaded.select("file_id", "report_type"), source_count
    )
    files = loaded.selectExpr(
        "file_id",
        "source_kind",
        "source_id",
        "report_type",
        "run_time AS ingest_timestamp",
    )
    files = broadcast_or_shuffle(files, source_count)
    with dataset.change() as change:
        validated = change.stage_records(
            validate_records(
                records.join(report_types, "file_id"), settings.date_formats
            )
        )
        # Attach file metadata to the tag counts so that a single join both filters and enriches the records.
        tag_counts = change.stage_tallies(
            count_records_by_tag(validated, settings.min_imps).join(files, "file_id")
        )
        reports = with_load_stats(loaded, tag_counts)
        ledger_entries = reports.unionByName(
            _filter_new_failures(dataset, sources), allowMissingColumns=True
        )
        change.stage(
            [
                Write(LEDGER, ledger_entries),
                Write(OUTBOX, build_events(reports)),
                *writes,
            ]
        )


def _filter_new_failures(dataset: Dataset, sources: DataFrame) -> DataFrame:
    """Return failures not yet in the ledger, so retries by later runs do not record the same result twice."""
    key = struct(
        "source_kind", "source_id", "outcome", "message_id", "filename", "error"
    ).alias("result")
    logged = dataset.read(LEDGER).filter("outcome != 'loaded'").select(key)
    return (
        sources.filter("outcome != 'loaded'")
        .select("*", key)
        .join(with_shuffle_hint(logged), "result", "left_anti")
    )


def load_records(
    dataset: Dataset,
    files: DataFrame,
    records: DataFrame,
    run_time: datetime,
    settings: IngestSettings = DEFAULT_INGEST,
) -> None:
    """Load reports that are already parsed: ``report_files`` and their ``report_records``."""
    with load_job(dataset):
        sources = filter_pending_sources(
            dataset, files, "file", "file_id", settings
        ).withColumns(
            {
                "run_time": timestamp_literal(run_time),
                "outcome": lit("loaded"),
                "error": lit(None).cast("string"),
            }
        )
        store_sources(dataset, sources, records, settings)


def quarantine_records(
    dataset: Dataset,
    records: DataFrame,
    run_time: datetime,
    settings: IngestSettings = DEFAULT_INGEST,
) -> None:
    """Validate parsed records without loading them, and quarantine the invalid ones with a null report type."""
    with dataset.job():
        validated = materialize(validate_records(records, settings.date_formats))
        tag_counts = materialize(count_records_by_tag(validated, settings.min_imps))
        rejected = invalid_records(
            keep_qualified_rows(validated, tag_counts)
        ).withColumns(
            {
                "ingest_timestamp": timestamp_literal(run_time),
                "report_type": lit(None),
                "source_kind": lit("file"),
                "source_id": col("file_id").cast("string"),
            }
        )
        new_rejects = rejected.join(
            dataset.read(QUARANTINE),
            ["source_kind", "source_id", "record_no"],
            "left_anti",
        )
        dataset.commit([Write(QUARANTINE, new_rejects)])


def publish_events(dataset: Dataset, reports: DataFrame) -> None:
    """Publish events for runs not yet in the outbox. ``reports`` must match the input schema of ``build_events``."""
    with dataset.job():
        published = dataset.read(OUTBOX).selectExpr("published_at AS run_time")
        unpublished = materialize(reports.join(published, "run_time", "left_anti"))
        dataset.commit([Write(OUTBOX, build_events(unpublished))])


def run_summary(dataset: Dataset, run_time: datetime) -> DataFrame:
    """Return a run's ledger entries: each source's outcome, with its counts or its error."""
    return dataset.read(LEDGER).filter(col("run_time") == timestamp_literal(run_time))
