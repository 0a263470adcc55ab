"""Queries that detect A/B tests in the stored reports and expose the intermediate results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reportlift.config import DEFAULT_EXPERIMENT, ExperimentSettings
from reportlift.operators import experiments, variants
from reportlift.plans.common import AS_OF
from reportlift.schema import TEST_KEY
from reportlift.session import entry_point
from reportlift.sources.tables import read_reports


@entry_point
def active_ab_tests(
    spark: SparkSession,
    data_dir: str,
    settings: ExperimentSettings = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Return each test's arm metrics, deltas and significance flag, and register a view of the same name."""
    return experiments.create_test_view(read_reports(spark, data_dir), settings)


@entry_point
def recent_ab_tests(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 14
) -> DataFrame:
    """Detect currently running tests using only recent report dates."""
    return experiments.recent_tests(read_reports(spark, data_dir), as_of, days)


@entry_point
def significant_ab_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flagged tests with their rate deltas, ranked by largest CPM change."""
    tests_df = experiments.detect_tests(read_reports(spark, data_dir))
    return experiments.rank_significant(experiments.significant_tests(tests_df))


@entry_point
def rank_ab_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tests in view order: flagged tests first, then by the magnitude of the CPM delta."""
    tests_df = experiments.detect_tests(read_reports(spark, data_dir))
    return experiments.rank_tests(
        tests_df.select(*TEST_KEY, "has_significant_delta", "cpm_delta_pct")
    )


@entry_point
def union_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three report tables, setting each row's report type from its source table."""
    return read_reports(spark, data_dir)


@entry_point
def split_variant_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored tags with their test key and label, including malformed tags and alternate spellings."""
    return variants.tag_catalogue(read_reports(spark, data_dir))


@entry_point
def qualify_history_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored variant tags that have a row above the traffic threshold, with their variant keys."""
    return variants.qualify_history_variants(read_reports(spark, data_dir))


@entry_point
def join_qualified_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored rows of qualified variants, with their test key and label, for ad hoc analysis."""
    return variants.join_qualified_variants(read_reports(spark, data_dir))


@entry_point
def variant_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic, rates, revenue and date range of each qualified variant."""
    return variants.variant_metrics(read_reports(spark, data_dir))


@entry_point
def pivot_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot qualified control and treatment arms into columns, including tests with only one of them."""
    return experiments.pivot_arms(variant_metrics(spark, data_dir))


@entry_point
def variant_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of qualified variants per test and the date range they cover."""
    return experiments.variant_coverage(variant_metrics(spark, data_dir))
