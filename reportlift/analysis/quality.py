"""Data quality checks for late-arriving, missing and inconsistent data, and for rows dropped during ingestion."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    lag,
    posexplode,
    struct,
)

from reportlift.config import DEFAULT_INGEST, MIN_IMPS, IngestSettings
from reportlift.functions.dates import utc_date
from reportlift.operators.cleaning import validate_records
from reportlift.operators.skew import join_summary
from reportlift.operators.variants import (
    MEASURES,
    Measure,
    merge_totals,
    filter_qualified_variants,
    variant_totals,
)
from reportlift.schema import METRICS, TEST_KEY, VARIANT_KEY
from reportlift.scratch import materialize

# One indicator per weekday: 1 if it has rows, otherwise 0. Rows with a null date map to day 0 of a null week.
_WEEKDAYS = {
    f"day_{weekday}": Measure(f"max(int(nvl(weekday(date), 0) = {weekday}))", "max")
    for weekday in range(7)
}
_WEEKS_PER_TASK = 50_000


def late_row_profile(df: DataFrame) -> DataFrame:
    """Count rows by ingestion lag (days from report date to load), with the cumulative share loaded at each lag."""
    with_lag = df.withColumn(
        "lag_days", datediff(utc_date(col("ingest_timestamp")), "date")
    )
    lag_stats = with_lag.groupBy("report_type", "lag_days").agg(
        count("*").alias("row_count"),
        count_distinct("ingest_timestamp").alias("load_count"),
        expr("try_sum(nvl(imps, 0)) AS total_imps"),
    )
    window = Window.partitionBy("report_type")
    dated_rows = expr("sum(nvl2(lag_days, row_count, NULL))")
    return lag_stats.withColumn(
        "arrived_share",
        dated_rows.over(window.orderBy("lag_days")) / dated_rows.over(window),
    )


def date_gaps(df: DataFrame, min_imps: int = MIN_IMPS) -> DataFrame:
    """Find ranges of missing dates between each qualified variant's first and last date.

    ``one_sided_days`` counts the missing dates on which another variant of the test has rows, which suggests a
    paused arm rather than a missing report.
    """
    date_window = Window.partitionBy(*VARIANT_KEY).orderBy("date")
    variant_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_previous = _variant_days(df).withColumns(
        {
            "before": lag(struct("date", "day_no")).over(date_window),
            "peak_imps": F.max("peak_imps").over(variant_window),
        }
    )
    gaps = filter_qualified_variants(with_previous, min_imps).filter(
        "datediff(date, before.date) > 1"
    )
    return gaps.selectExpr(
        *VARIANT_KEY,
        "before.date + 1 AS gap_start",
        "date - 1 AS gap_end",
        "datediff(date, before.date) - 1 AS missing_days",
        "day_no - before.day_no - 1 AS one_sided_days",
    )


def _variant_days(df: DataFrame) -> DataFrame:
    """Return each variant's dates, with the week's ``peak_imps`` and ``day_no``, the date's dense rank in the test.

    Days stay packed into one row per week through all shuffles, the last of which partitions by variant.
    """
    with_week = df.withColumn("week", expr("date - weekday(date)"))
    weeks = materialize(
        variant_totals(
            with_week, ["week"], {"peak_imps": MEASURES["peak_imps"], **_WEEKDAYS}
        )
    )

    cum_days = list(accumulate(map(col, _WEEKDAYS)))
    running_total = (
        F.sum(cum_days[-1])
        .over(Window.partitionBy(*TEST_KEY).orderBy("week"))
        .cast("int")
    )
    test_weeks = merge_totals(weeks, (*TEST_KEY, "week"), _WEEKDAYS).select(
        *TEST_KEY,
        "week",
        (running_total - cum_days[-1]).alias("earlier_days"),
        array(*cum_days).alias("days_so_far"),
    )

    # Spark would size partitions by the shuffled weekly rows, but the sort runs on the exploded daily rows.
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(weeks.count() / _WEEKS_PER_TASK),
    )
    joined = join_summary(weeks, test_weeks, (*TEST_KEY, "week"), "left").repartition(
        num_partitions, *VARIANT_KEY
    )
    days = joined.select(
        "*", posexplode(array(*_WEEKDAYS)).alias("weekday", "has_rows")
    ).filter("has_rows = 1")
    return days.selectExpr(
        *VARIANT_KEY,
        "peak_imps",
        "week + weekday AS date",
        "earlier_days + days_so_far[weekday] AS day_no",
    )


def metric_consistency(df: DataFrame) -> DataFrame:
    """Count rows per site with missing, negative or inconsistent metrics. Rates are copied from the source files."""

    def build_mismatch_condition(actual: str, expected: str) -> str:
        # Reports have two decimal places; the epsilon keeps the comparison stable at the tolerance boundary.
        return f"imps > 0 AND abs({actual} - {expected}) > 0.01D + 0.05D * abs({expected}) + 1e-9"

    checks = {
        "null_rows": " OR ".join(f"{metric} IS NULL" for metric in METRICS),
        "negative_rows": " OR ".join(f"{metric} < 0" for metric in METRICS),
        "ctr_mismatches": build_mismatch_condition(
            "ctr", "try_divide(100D * clicks, imps)"
        ),
        "revenue_mismatches": build_mismatch_condition("revenue", "imps * cpm / 1000"),
        "zero_rate_rows": "imps > 0 AND (ctr = 0 AND clicks > 0 OR (rpm = 0 OR cpm = 0) AND revenue > 0)",
    }
    counts = [
        expr(f"count_if({condition}) AS {name}") for name, condition in checks.items()
    ]
    return df.groupBy("report_type", "site").agg(count("*").alias("row_count"), *counts)


def skipped_traffic(
    files: DataFrame, records: DataFrame, settings: IngestSettings = DEFAULT_INGEST
) -> DataFrame:
    """Measure each tag's traffic dropped from files where it does not qualify, and the effect on its mean CPM."""
    valid_filter = "FILTER (WHERE bad_field IS NULL)"
    file_tags = (
        validate_records(records.filter("debug != ''"), settings.date_formats)
        .groupBy("file_id", "debug")
        .agg(
            (F.max("imps") > settings.min_imps).alias("kept"),
            expr(f"count(*) {valid_filter} AS row_count"),
            expr(f"sum(try_cast(imps AS bigint)) {valid_filter} AS imps"),
            expr(f"sum(cpm) {valid_filter} AS cpm_sum"),
        )
    )
    with_report_type = file_tags.filter("row_count > 0").join(
        files.select("file_id", "report_type"), "file_id"
    )
    tags = with_report_type.groupBy("report_type", "debug").agg(
        expr("sum(row_count) FILTER (WHERE kept) AS kept_rows"),
        expr("sum(row_count) FILTER (WHERE NOT kept) AS lost_rows"),
        expr("sum(imps) FILTER (WHERE kept) AS kept_imps"),
        expr("sum(imps) FILTER (WHERE NOT kept) AS lost_imps"),
        expr("count_if(NOT kept) AS lost_files"),
        expr(
            "sum(cpm_sum) FILTER (WHERE kept) / sum(row_count) FILTER (WHERE kept) AS kept_cpm"
        ),
        expr("sum(cpm_sum) / sum(row_count) AS full_cpm"),
    )
    return tags.filter("kept_rows > 0 AND lost_rows > 0")
