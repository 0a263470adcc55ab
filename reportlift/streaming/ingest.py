"""Ingest reports with Structured Streaming.

Each micro-batch runs as a regular batch load. Spark may replay a batch after a crash, but loads are idempotent:
the replay finds its sources in the ledger, or its staged change in the journal, so no duplicates are written.
A stream sees each source only once; failed sources are recorded in the ledger and retried by a batch load.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reportlift.config import DEFAULT_INGEST, IngestSettings
from reportlift.functions.dates import utc_now
from reportlift.jobs.landing import ingest_listed
from reportlift.jobs.mailbox import ingest_mailbox
from reportlift.operators.skew import with_position
from reportlift.scratch import materialize_counted
from reportlift.sources.landing import follow_reports
from reportlift.storage.dataset import Dataset
from reportlift.streaming.batches import for_each_batch


def stream_folder(
    dataset: Dataset,
    landing_dir: str,
    checkpoint_location: str,
    settings: IngestSettings = DEFAULT_INGEST,
    *,
    max_files_per_batch: int | None = None,
    interval: str | None = None,
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Ingest new files from a landing directory, timestamping each batch with ``clock``.

    If ``max_files_per_batch`` is set, a backlog is split into multiple batches, oldest files first.
    """

    def process_batch(files_df: DataFrame) -> None:
        if max_files_per_batch is None:
            ingest_listed(dataset, files_df, clock(), settings)
            return
        ranked_df, file_count = materialize_counted(
            with_position(files_df, ["received_at", "path"])
        )
        for offset in range(0, file_count, max_files_per_batch):
            batch_df = ranked_df.filter(
                ranked_df.position.between(offset + 1, offset + max_files_per_batch)
            )
            ingest_listed(dataset, batch_df.drop("position"), clock(), settings)

    return for_each_batch(
        follow_reports(dataset.spark, landing_dir),
        dataset,
        process_batch,
        checkpoint_location,
        interval,
    )


def stream_mailbox(
    dataset: Dataset,
    messages_df: DataFrame,
    load_payloads: Callable[[], DataFrame],
    checkpoint_location: str,
    settings: IngestSettings = DEFAULT_INGEST,
    *,
    interval: str | None = None,
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Ingest the first report of every message in a stream, regardless of its age or thread.

    ``load_payloads`` is called for each batch to pick up downloads made since the stream started.
    """
    unbounded_settings = replace(settings, lookback_days=None, max_threads=None)

    def process_batch(batch_df: DataFrame) -> None:
        ingest_mailbox(
            dataset,
            batch_df,
            load_payloads(),
            clock(),
            unbounded_settings,
            per_message=True,
        )

    return for_each_batch(
        messages_df, dataset, process_batch, checkpoint_location, interval
    )
