"""Ingest reports from an exported mailbox, loading one attachment per thread and each thread only once."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reportlift.config import DEFAULT_INGEST, RETENTION_DAYS, IngestSettings
from reportlift.functions.dates import as_utc, timestamp_literal, lookback_cutoff
from reportlift.jobs.load import (
    load_job,
    filter_pending_sources,
    read_sources,
    store_sources,
)
from reportlift.jobs.maintenance import drop_expired_dates
from reportlift.operators.mailbox import (
    prune_candidates,
    first_report_per_thread,
    is_report_mail,
    limit_threads,
    report_candidates,
    search_threads,
    unpack_candidates,
)
from reportlift.operators.schedule import scheduled_attempts
from reportlift.operators.skew import (
    broadcast_if_small,
    broadcast_or_shuffle,
    with_shuffle_hint,
)
from reportlift.scratch import materialize_counted
from reportlift.storage.dataset import Dataset
from reportlift.storage.journal import Write
from reportlift.storage.specs import HANDLED_TRIGGERS


def ingest_mailbox(
    dataset: Dataset,
    messages: DataFrame,
    payloads: DataFrame,
    run_time: datetime,
    settings: IngestSettings = DEFAULT_INGEST,
    per_message: bool = False,
) -> None:
    """Run a single ingest: search the mailbox and load the first report of each matching thread.

    A failed thread stores nothing, does not affect other threads and can be retried by later runs. Settings
    without a lookback make this a backfill. ``per_message`` treats each message as a separate thread.
    """
    if per_message:
        messages = messages.withColumn("thread_id", col("message_id"))
    with load_job(dataset):
        matched_threads = search_threads(messages, run_time, settings)
        threads = filter_pending_sources(
            dataset,
            matched_threads,
            "message" if per_message else "thread",
            "thread_id",
            settings,
        )
        if settings.max_threads is not None:
            threads = threads.join(
                limit_threads(threads, settings.max_threads), "thread_id", "left_semi"
            )
        threads, n_threads = materialize_counted(threads)
        if not n_threads:
            return
        pending_messages = messages.join(
            broadcast_or_shuffle(threads, n_threads), "thread_id", "left_semi"
        )
        reports, chunks = unpack_candidates(
            prune_candidates(report_candidates(pending_messages)), payloads
        )
        sources = threads.join(
            with_shuffle_hint(first_report_per_thread(reports)), "thread_id", "left"
        )
        sources = sources.withColumn("run_time", timestamp_literal(run_time))
        store_sources(
            dataset, *_read_selected_sources(sources, chunks, settings), settings
        )


def refresh_from_mailbox(
    dataset: Dataset,
    messages: DataFrame,
    payloads: DataFrame,
    run_time: datetime,
    settings: IngestSettings = DEFAULT_INGEST,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Ingest the mailbox, apply retention and return the test view."""
    ingest_mailbox(dataset, messages, payloads, run_time, settings)
    drop_expired_dates(dataset, as_utc(run_time).date(), retention_days)
    return (dataset if dataset.deployed_settings() else dataset.deploy()).test_view()


def follow_triggers(
    dataset: Dataset,
    messages: DataFrame,
    payloads: DataFrame,
    triggers: DataFrame,
    settings: IngestSettings = DEFAULT_INGEST,
) -> None:
    """Process pending triggers as if each had run the ingest on the mail received by the time it fired.

    All pending runs are computed in one batch and committed once, each with its own timestamp and ready
    event. Handled triggers are recorded, so a duplicate is a no-op and a late-arriving trigger still runs.
    """
    if settings.max_threads is not None or not settings.skip_loaded:
        raise ValueError(
            "Runs that are paged or repeat loads cannot be combined; use ingest_mailbox for each"
        )
    with load_job(dataset):
        trigger_times = triggers.select("fired_at").dropna().distinct()
        pending_triggers, n_triggers = materialize_counted(
            trigger_times.join(dataset.read(HANDLED_TRIGGERS), "fired_at", "left_anti")
        )
        if not n_triggers:
            return
        candidate_messages = messages.join(
            _filter_lookback_window(messages, pending_triggers, settings),
            "thread_id",
            "left_semi",
        )
        pending_messages = filter_pending_sources(
            dataset, candidate_messages, "thread", "thread_id", settings
        )
        reports, chunks = unpack_candidates(
            report_candidates(pending_messages), payloads
        )
        attempts = scheduled_attempts(
            pending_messages, reports, pending_triggers, settings
        ).withColumns({"source_kind": lit("thread"), "source_id": col("thread_id")})
        sources, records = _read_selected_sources(attempts, chunks, settings)
        store_sources(
            dataset,
            _drop_attempts_after_success(sources),
            records,
            settings,
            [Write(HANDLED_TRIGGERS, pending_triggers)],
        )


def _filter_lookback_window(
    messages: DataFrame, triggers: DataFrame, settings: IngestSettings
) -> DataFrame:
    """Return the report mail received between the first trigger's lookback cutoff and the last trigger."""
    first_fired_at, last_fired_at = (
        triggers.agg(agg_fn("fired_at")).scalar() for agg_fn in (F.min, F.max)
    )
    report_messages = messages.filter(
        is_report_mail(settings.sender) & (col("received_at") <= last_fired_at)
    )
    if settings.lookback_days is None:
        return report_messages
    return report_messages.filter(
        col("received_at") >= lookback_cutoff(first_fired_at, settings.lookback_days)
    )


def _read_selected_sources(
    sources: DataFrame, chunks: DataFrame, settings: IngestSettings
) -> tuple[DataFrame, DataFrame]:
    sources, n_sources = materialize_counted(sources)
    selected_chunks = chunks.join(
        broadcast_if_small(sources.select("file_id"), n_sources), "file_id", "left_semi"
    )
    return read_sources(sources, selected_chunks, settings)


def _drop_attempts_after_success(attempts: DataFrame) -> DataFrame:
    """Drop attempts after each thread's first successful load, since later runs would skip that thread."""
    first_successes = (
        attempts.filter("outcome = 'loaded'")
        .groupBy("source_id")
        .agg(F.min("run_time").alias("loaded_at"))
    )
    valid_attempts = attempts.join(first_successes, "source_id", "left").filter(
        "loaded_at IS NULL OR run_time <= loaded_at"
    )
    return valid_attempts.drop("loaded_at")
