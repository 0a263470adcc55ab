"""Incrementally update result tables from streams of report rows or ready events.

These queries have no watermark: reports can arrive months late, and one late row can qualify a variant's
entire history. State holds only aggregates, not raw rows. Each micro-batch emits the full value of every
updated aggregate rather than a delta, so the upserts are idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, expr, trunc
from pyspark.sql.streaming import StreamingQuery

from reportlift.config import DEFAULT_EXPERIMENT, ExperimentSettings
from reportlift.functions.dates import utc_date
from reportlift.jobs.summaries import refresh_variant_days, summarized_tests
from reportlift.operators.events import named_tests
from reportlift.operators.experiments import compare_variants
from reportlift.operators.variants import merge_totals, tag_totals, with_variant
from reportlift.schema import TEST_KEY, VARIANT_KEY
from reportlift.scratch import materialize
from reportlift.storage.dataset import Dataset
from reportlift.storage.specs import SITE_DAYS, TAG_TOTALS, TEST_RESULTS, VERDICTS
from reportlift.streaming.batches import for_each_batch


def stream_test_results(
    dataset: Dataset,
    reports_df: DataFrame,
    checkpoint: str,
    settings: ExperimentSettings = DEFAULT_EXPERIMENT,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``test_results`` as a materialized A/B test view over all rows in the stream."""

    def upsert_batch(batch_df: DataFrame) -> None:
        tag_write = dataset.upsert(TAG_TOTALS, batch_df)
        affected_totals_df = tag_write.rows.join(
            batch_df.select(*TEST_KEY), list(TEST_KEY), "left_semi"
        )
        results_df = materialize(
            compare_variants(merge_totals(affected_totals_df, VARIANT_KEY), settings)
        )
        dataset.commit([tag_write, dataset.upsert(TEST_RESULTS, results_df)])

    return for_each_batch(
        with_variant(tag_totals(reports_df)),
        dataset,
        upsert_batch,
        checkpoint,
        interval,
    )


def stream_site_days(
    dataset: Dataset,
    reports_df: DataFrame,
    checkpoint: str,
    *,
    late_after_days: int = 2,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate traffic and revenue by report type, date and site, and upsert the totals into ``site_days``."""
    is_late = datediff(utc_date(col("ingest_timestamp")), "date") > late_after_days
    totals_df = reports_df.groupBy(*SITE_DAYS.key).agg(
        count("*").alias("row_count"),
        *[
            expr(f"try_sum(nvl({metric}, 0)) AS {metric}")
            for metric in ("imps", "clicks", "revenue")
        ],
        count_if(is_late).alias("late_rows"),
        F.max("ingest_timestamp").alias("last_ingest"),
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        dataset.commit(
            [
                dataset.upsert(
                    SITE_DAYS, batch_df.withColumn("month", trunc("date", "month"))
                )
            ]
        )

    return for_each_batch(totals_df, dataset, upsert_batch, checkpoint, interval)


def stream_verdicts(
    dataset: Dataset,
    events_df: DataFrame,
    checkpoint: str,
    settings: ExperimentSettings = DEFAULT_EXPERIMENT,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Evaluate the A/B tests referenced by each ready event and upsert the results into ``verdicts``.

    Results come from the dataset's per-variant aggregates. Each micro-batch first refreshes them incrementally,
    so they include the report rows its events refer to without a full scan of the history.
    """
    event_counts_df = (
        named_tests(events_df)
        .groupBy(*TEST_KEY)
        .agg(
            count("*").alias("event_count"),
            F.max("published_at").alias("last_published_at"),
        )
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        refresh_variant_days(dataset)
        verdicts_df = batch_df.join(
            summarized_tests(dataset, settings, only=batch_df), list(TEST_KEY), "left"
        )
        verdicts_df = materialize(
            verdicts_df.withColumn("listed", col("variant_count").isNotNull())
        )
        dataset.commit([dataset.upsert(VERDICTS, verdicts_df)])

    return for_each_batch(event_counts_df, dataset, upsert_batch, checkpoint, interval)
