"""Queries that fit a model and apply it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reportlift.models import bindings, click_rates, outcomes, rollout, rpm, segments
from reportlift.plans.common import AS_OF
from reportlift.session import entry_point
from reportlift.sources.tables import read_reports, read_table


@entry_point
def learn_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each placement's predicted click rate and its observed clicks on held-out days."""
    return click_rates.predict_held_out_click_rates(read_reports(spark, data_dir))


@entry_point
def impute_missing_rpm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing RPM values, and predict held-out values to evaluate accuracy."""
    return rpm.impute_rpm(read_reports(spark, data_dir))


@entry_point
def predict_test_outcome(
    spark: SparkSession, data_dir: str, scored_from: date = date(2023, 10, 1)
) -> DataFrame:
    """Train on earlier tests and predict each later test's probability of being flagged from its first week."""
    return outcomes.predict_outcomes(read_reports(spark, data_dir), scored_from)


@entry_point
def cluster_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites into five segments by traffic, click rate and price."""
    return segments.cluster_sites(read_reports(spark, data_dir))


@entry_point
def forecast_rollout_revenue(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Forecast each running test's revenue over the next four weeks under each arm."""
    return rollout.forecast_rollout(read_reports(spark, data_dir), as_of)


@entry_point
def suggest_column_bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest source columns for unmapped or incorrectly mapped report fields, based on column values."""
    return bindings.suggest_bindings(read_table(spark, data_dir, "report_lines"))
