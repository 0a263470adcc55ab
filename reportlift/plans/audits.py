"""Queries for data quality audits and the baseline metrics used to interpret A/B tests."""

from pyspark.sql import DataFrame, SparkSession

from reportlift.analysis import (
    overlap,
    price_index,
    prices,
    quality,
    revenue,
    runs,
    sketches,
)
from reportlift.operators.events import load_log
from reportlift.plans.common import read_parsed
from reportlift.session import entry_point
from reportlift.sources.tables import read_reports, read_table


@entry_point
def read_ready_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a load log from the received ready events, including invalid ones."""
    return load_log(read_table(spark, data_dir, "ready_events"))


@entry_point
def reconcile_events_with_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's published row counts with its stored row counts."""
    events_df, triggers_df = (
        read_table(spark, data_dir, name) for name in ("ready_events", "scan_triggers")
    )
    return runs.reconcile_events(events_df, read_reports(spark, data_dir), triggers_df)


@entry_point
def skipped_traffic_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the traffic skipped in files where a tag misses the threshold, and the resulting CPM bias."""
    return quality.skipped_traffic(*read_parsed(spark, data_dir))


@entry_point
def late_row_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag in days between report date and ingestion."""
    return quality.late_row_profile(read_reports(spark, data_dir))


@entry_point
def date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a running variant has no rows."""
    return quality.date_gaps(read_reports(spark, data_dir))


@entry_point
def metric_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each site for rates that are missing or inconsistent with impressions, clicks and revenue."""
    return quality.metric_consistency(read_reports(spark, data_dir))


@entry_point
def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up impressions, clicks and revenue by report type, month and site, with subtotals."""
    return revenue.revenue_rollup(read_reports(spark, data_dir))


@entry_point
def site_cpm_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a site's effective CPM deviates from its recent baseline."""
    return prices.site_cpm_anomalies(read_reports(spark, data_dir))


@entry_point
def robust_variant_cpm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier-resistant CPM estimate for each variant."""
    return prices.robust_cpm(read_reports(spark, data_dir))


@entry_point
def daily_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market-wide daily CPM changes, controlling for changes in site mix."""
    return price_index.daily_price_index(read_reports(spark, data_dir))


@entry_point
def concurrent_tests_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other tests that ran concurrently with each test on a site."""
    return overlap.concurrent_tests(read_reports(spark, data_dir))


@entry_point
def interference_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of tests linked by a shared site and day."""
    return overlap.interference_groups(read_reports(spark, data_dir))


@entry_point
def approx_variant_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each variant's hourly impressions and CPM."""
    return sketches.variant_quantiles(read_reports(spark, data_dir))


@entry_point
def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate heavy hitters among the tags and sites of each report table."""
    return sketches.heavy_keys(read_reports(spark, data_dir))
