"""Match messages, rows and events to the runs recorded in a trigger table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, desc, xxhash64

from reportlift.config import DEFAULT_INGEST, IngestSettings
from reportlift.functions.dates import lookback_cutoff
from reportlift.operators.mailbox import is_report_mail, report_entry
from reportlift.operators.skew import with_running_totals


def distinct_runs(triggers: DataFrame) -> DataFrame:
    """List the run times as ``run_at``. Triggers that fired at the same instant start one run."""
    return triggers.selectExpr("fired_at AS run_at").distinct()


def with_latest_run(df: DataFrame, time_column: str, triggers: DataFrame) -> DataFrame:
    """Add ``run_at``: the last run at or before each row's ``time_column``, or null if there is none."""
    return _with_nearest_run(df, time_column, triggers, asc(time_column), "max")


def with_next_run(df: DataFrame, time_column: str, triggers: DataFrame) -> DataFrame:
    """Add ``run_at``: the first run at or after each row's ``time_column``, or null if there is none."""
    return _with_nearest_run(df, time_column, triggers, desc(time_column), "min")


def _with_nearest_run(
    df: DataFrame,
    time_column: str,
    triggers: DataFrame,
    time_order: Column,
    agg_name: str,
) -> DataFrame:
    """As-of join rows to runs by unioning them and forward-filling the run time in ``time_order``."""
    runs = distinct_runs(triggers).selectExpr(
        f"run_at AS {time_column}", "run_at AS _fired_at"
    )
    timeline = df.withColumn("_tie", xxhash64(*df.columns)).unionByName(
        runs, allowMissingColumns=True
    )
    order = [time_order, asc_nulls_last("_fired_at"), "_tie"]
    filled = with_running_totals(timeline, order, run_at=(agg_name, col("_fired_at")))
    return filled.filter("_fired_at IS NULL").drop("_fired_at", "_tie")


def scheduled_attempts(
    messages: DataFrame,
    reports: DataFrame,
    triggers: DataFrame,
    settings: IngestSettings = DEFAULT_INGEST,
) -> DataFrame:
    """List the reports that the runs would try to load, each with the ``run_time`` of its first attempt.

    From the mail received so far, a run selects the threads with recent report mail and takes the first of
    each thread's usable ``reports``. Only new mail can make a run select a thread that the previous run did
    not, or choose a different report. So only the first run after each message needs to be evaluated, and
    all runs can be computed together rather than sequentially.
    """
    mail = messages.filter(is_report_mail(settings.sender)).selectExpr(
        "thread_id", "received_at", "received_at AS mail_at"
    )
    files = reports.select(
        "thread_id", "received_at", report_entry(reports).alias("report")
    )
    arrivals = with_next_run(
        mail.unionByName(files, allowMissingColumns=True), "received_at", triggers
    )
    updates = (
        arrivals.filter("run_at IS NOT NULL")
        .groupBy("thread_id", "run_at")
        .agg(F.max("mail_at").alias("mail_at"), F.min("report").alias("report"))
    )

    window = Window.partitionBy("thread_id").orderBy("run_at")
    cumulative = updates.withColumns(
        {
            "mail_at": F.max("mail_at").over(window),
            "report": F.min("report").over(window),
        }
    )
    selected = cumulative.filter("mail_at IS NOT NULL AND report IS NOT NULL")
    if settings.lookback_days is not None:
        selected = selected.filter(
            col("mail_at") >= lookback_cutoff(col("run_at"), settings.lookback_days)
        )
    attempts = selected.groupBy("thread_id", "report").agg(
        F.min("run_at").alias("run_time")
    )
    return attempts.select("thread_id", "run_time", "report.*")
