"""Start a streaming query that writes to a dataset using ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reportlift.scratch import materialize
from reportlift.storage.dataset import Dataset


def for_each_batch(
    stream_df: DataFrame,
    dataset: Dataset,
    batch_handler: Callable[[DataFrame], None],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``batch_handler``, which must be idempotent.

    With an ``interval`` such as "10 minutes", the query keeps running. Otherwise it processes all available
    data and stops, and the next run resumes from ``checkpoint``.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with dataset.job():
            # Materialize the batch: handlers read it repeatedly, but streaming state must be updated only once.
            batch_handler(materialize(batch_df))

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()
