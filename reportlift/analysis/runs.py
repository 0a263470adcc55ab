"""Schedule audits: mail coverage per run, and reconciliation of published events against stored rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    desc,
    explode,
    expr,
    row_number,
    sequence,
)

from reportlift.config import DEFAULT_INGEST, IngestSettings
from reportlift.functions.dates import utc_date
from reportlift.operators.events import extract_event_results, deduplicate_events
from reportlift.operators.mailbox import is_report_mail
from reportlift.operators.schedule import distinct_runs, with_latest_run
from reportlift.schema import REPORT_TABLES
from reportlift.scratch import materialize


def reconcile_events(
    events: DataFrame, rows: DataFrame, triggers: DataFrame
) -> DataFrame:
    """Compare each run's published and stored row counts to detect missing rows and missing events."""
    results = extract_event_results(deduplicate_events(events))
    published = (
        results.filter(col("report_type").isin(*REPORT_TABLES))
        .groupBy("report_type", col("published_at").alias("moment"))
        .agg(
            count("*").alias("announced_reports"),
            F.sum("inserted_rows").alias("announced_rows"),
        )
    )
    stored = rows.groupBy("report_type", col("ingest_timestamp").alias("moment")).agg(
        count("*").alias("stored_rows")
    )
    counts = materialize(published.unionByName(stored, allowMissingColumns=True))
    count_columns = ("announced_reports", "announced_rows", "stored_rows")
    sum_exprs = [expr(f"sum(nvl({name}, 0)) AS {name}") for name in count_columns]
    runs = (
        with_latest_run(counts, "moment", triggers)
        .groupBy("run_at", "report_type")
        .agg(*sum_exprs)
    )
    return runs.withColumn("missing_rows", expr("announced_rows - stored_rows"))


def schedule_coverage(
    messages: DataFrame,
    triggers: DataFrame,
    page_size: int = 10,
    settings: IngestSettings = DEFAULT_INGEST,
) -> DataFrame:
    """Count the runs whose search matches each report thread, and those that rank it in the latest ``page_size``.

    This is how often the thread would be loaded without a ledger: several times where lookback windows
    overlap, and never after an outage or on a high-volume day.
    """
    if settings.lookback_days is None:
        raise ValueError("Without a lookback every later run sees every thread")
    mail = messages.filter(is_report_mail(settings.sender)).select(
        "thread_id", "received_at", utc_date(col("received_at")).alias("day")
    )
    run_date = utc_date(col("run_at"))
    lookback_dates = explode(
        sequence(date_sub(run_date, settings.lookback_days), run_date)
    )
    run_threads = (
        mail.join(distinct_runs(triggers).withColumn("day", lookback_dates), "day")
        .filter("received_at <= run_at")
        .groupBy("run_at", "thread_id")
        .agg(F.max("received_at").alias("last_received_at"))
    )
    rank_window = Window.partitionBy("run_at").orderBy(
        desc("last_received_at"), "thread_id"
    )
    pages = run_threads.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= page_size
    )
    return (
        mail.select("thread_id")
        .unionByName(
            run_threads.select("thread_id", "run_at"), allowMissingColumns=True
        )
        .unionByName(pages.select("thread_id", "place"), allowMissingColumns=True)
        .groupBy("thread_id")
        .agg(
            count("run_at").alias("runs_seen"),
            count("place").alias("runs_in_page"),
            F.min("run_at").alias("first_run_at"),
        )
    )
