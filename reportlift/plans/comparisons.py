"""Queries for detailed comparisons between A/B test arms."""

from pyspark.sql import DataFrame, SparkSession

from reportlift.analysis import comparisons, inference, weighting
from reportlift.session import entry_point
from reportlift.sources.tables import read_reports


@entry_point
def weighted_ab_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare impression-weighted rate deltas with unweighted ones."""
    return comparisons.weighted_tests(read_reports(spark, data_dir))


@entry_point
def ab_tests_across_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair arms regardless of the weights in their tags, and report planned and observed traffic splits."""
    return comparisons.compare_across_weights(read_reports(spark, data_dir))


@entry_point
def multi_arm_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every qualified arm, regardless of label, with its test's default arm."""
    return comparisons.compare_all_arms(read_reports(spark, data_dir))


@entry_point
def ab_tests_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each test's rate deltas by site, by size and by format."""
    return comparisons.compare_by_segment(read_reports(spark, data_dir))


@entry_point
def cumulative_test_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test's cumulative deltas by day, showing when both arms passed the traffic threshold."""
    return comparisons.cumulative_deltas(read_reports(spark, data_dir))


@entry_point
def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tests detected and flagged under alternative traffic and delta thresholds."""
    return comparisons.sweep_thresholds(read_reports(spark, data_dir))


@entry_point
def hidden_test_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why a tagged test is excluded from the view or its arms cannot be compared."""
    return comparisons.diagnose_tests(read_reports(spark, data_dir))


@entry_point
def top_sites_per_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five sites that contribute most to each test's revenue difference."""
    return comparisons.top_sites(read_reports(spark, data_dir))


@entry_point
def site_adjusted_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test's CPM lift with both arms weighted to the same site mix."""
    return weighting.site_adjusted_lift(read_reports(spark, data_dir))


@entry_point
def raked_cpm_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test's CPM lift with both arms raked to the same mix of sites, sizes and formats."""
    return weighting.raked_cpm_lift(read_reports(spark, data_dir))


@entry_point
def ab_mean_difference_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on each rate difference, correcting for multiple comparisons."""
    return inference.welch_tests(read_reports(spark, data_dir))


@entry_point
def bootstrap_delta_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each test's CPM delta by resampling whole days."""
    return inference.bootstrap_cpm_deltas(read_reports(spark, data_dir))


@entry_point
def shrink_site_lifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink each site's CPM lift towards its test's overall lift according to its variance."""
    return inference.shrink_site_lifts(read_reports(spark, data_dir))
