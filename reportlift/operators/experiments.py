"""Build A/B tests from variants: pivot the two arms, compute their deltas and flag large changes."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from reportlift.config import DEFAULT_EXPERIMENT, ExperimentSettings
from reportlift.functions.numbers import any_exceeds, pct_delta, relative_change
from reportlift.operators.skew import join_summary, with_position
from reportlift.operators.variants import (
    as_count,
    filter_qualified_variants,
    qualify_history_variants,
    variant_totals,
    with_mean_rates,
)
from reportlift.schema import ARMS, RATES, TEST_KEY
from reportlift.scratch import materialize

VIEW_NAME = "active_ab_tests"

# The metrics reported for each arm, mapped to their source variant aggregates.
MEAN_RATES = {rate: f"avg_{rate}" for rate in RATES}
PEAK = {"peak_imps": "peak_imps"}
ARM_VALUES = {
    "imps": as_count("total_imps"),
    **PEAK,
    **MEAN_RATES,
    "revenue": "total_revenue",
}

_COVERAGE = (
    "count(*) AS variant_count",
    "min(first_seen) AS first_seen",
    "max(last_seen) AS last_seen",
)


def with_arm(
    variants: DataFrame, settings: ExperimentSettings = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Add ``arm``: 'default' for the control label, 'active' for the treatment label, else null."""
    label = col("variant_label")
    return variants.withColumn(
        "arm",
        when(label == settings.control, "default").when(
            label == settings.treatment, "active"
        ),
    )


def pivot_arms(
    variants: DataFrame,
    metric_exprs: Mapping[str, str] = ARM_VALUES,
    by: Sequence[str] = (),
    settings: ExperimentSettings = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Pivot variants into one row per test, with ``default_<name>`` and ``active_<name>`` columns.

    ``metric_exprs`` maps each name to an SQL expression over a variant. Labels other than the two arms are
    excluded, and a missing arm produces nulls.
    """
    arms = with_arm(variants, settings)
    pivoted = arms.groupBy(*TEST_KEY, *by).agg(
        count("arm").alias("_arms"), *arm_columns(metric_exprs)
    )
    # Filtering on the label instead would be pushed down to the scan and split the tag of every row.
    return pivoted.filter("_arms > 0").drop("_arms")


def arm_columns(metric_exprs: Mapping[str, str]) -> list[Column]:
    """Return the aggregate expressions that pivot each metric into one column per arm."""
    return [
        F.expr(f"max(if(arm = '{arm}', {expr}, NULL)) AS {arm}_{name}")
        for name, expr in metric_exprs.items()
        for arm in ARMS
    ]


def variant_coverage(variants: DataFrame) -> DataFrame:
    """Return each test's variant count and date range, across all labels."""
    return variants.groupBy(*TEST_KEY).agg(*map(F.expr, _COVERAGE))


def filter_multi_variant(tests: DataFrame, min_variants: int) -> DataFrame:
    """Keep the tests with at least ``min_variants`` variants, which need not be the two arms."""
    return tests.filter(col("variant_count") >= min_variants)


def arm_delta(name: str) -> Column:
    """Return ``<name>_delta_pct``, the percentage change from ``default_<name>`` to ``active_<name>``."""
    return pct_delta(col(f"active_{name}"), col(f"default_{name}")).alias(
        f"{name}_delta_pct"
    )


def flag_significant(threshold: float | Column) -> Column:
    """Return ``has_significant_delta``: whether CTR, RPM or CPM changed by more than the threshold.

    Revenue does not count, as it follows the traffic split. The flag is null if no rate moved that far
    and one could not be compared. It is a rule of thumb, not a statistical test.
    """
    changes = [
        relative_change(col(f"active_{rate}"), col(f"default_{rate}")) for rate in RATES
    ]
    return any_exceeds(changes, threshold).alias("has_significant_delta")


def compare_variants(
    totals: DataFrame, settings: ExperimentSettings = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Aggregate variant totals into one row per test, with per-arm metrics, deltas and the significance flag."""
    variants = with_arm(
        with_mean_rates(filter_qualified_variants(totals, settings.min_imps)), settings
    )
    tests = variants.groupBy(*TEST_KEY).agg(
        *map(F.expr, _COVERAGE), *arm_columns(ARM_VALUES)
    )
    comparison_columns = [
        column
        for name in (*RATES, "revenue")
        for column in (f"default_{name}", f"active_{name}", arm_delta(name))
    ]
    return filter_multi_variant(tests, settings.min_variants).select(
        *TEST_KEY,
        "first_seen",
        "last_seen",
        "variant_count",
        "default_imps",
        "active_imps",
        "default_peak_imps",
        "active_peak_imps",
        *comparison_columns,
        flag_significant(settings.delta_threshold),
    )


def detect_tests(
    rows: DataFrame, settings: ExperimentSettings = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Find and compare the A/B tests in report rows, with one scan and no join."""
    return compare_variants(variant_totals(rows), settings)


def _view_order() -> list[Column | str]:
    return [
        col("has_significant_delta").desc_nulls_last(),
        F.expr("abs(coalesce(cpm_delta_pct, 0))").desc(),
        *TEST_KEY,
    ]


def active_ab_tests(
    rows: DataFrame, settings: ExperimentSettings = DEFAULT_EXPERIMENT
) -> DataFrame:
    """List all tests, flagged ones first and then by descending absolute CPM change."""
    return detect_tests(rows, settings).orderBy(*_view_order())


def create_test_view(
    rows: DataFrame,
    settings: ExperimentSettings = DEFAULT_EXPERIMENT,
    name: str = VIEW_NAME,
) -> DataFrame:
    """Register ``active_ab_tests`` as a temporary view called ``name``, and return the view."""
    active_ab_tests(rows, settings).createOrReplaceTempView(name)
    return rows.sparkSession.table(name)


def recent_tests(
    rows: DataFrame,
    as_of: date,
    days: int = 14,
    settings: ExperimentSettings = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Detect tests using only the rows from the ``days`` report dates before ``as_of``."""
    in_date_range = col("date").between(as_of - timedelta(days), as_of - timedelta(1))
    return detect_tests(rows.filter(in_date_range), settings)


def significant_tests(tests: DataFrame) -> DataFrame:
    """Return the tests flagged as significant, with their rate deltas."""
    deltas = [f"{rate}_delta_pct" for rate in RATES]
    return tests.filter("has_significant_delta").select(
        *TEST_KEY, *deltas, "has_significant_delta"
    )


def rank_tests(tests: DataFrame) -> DataFrame:
    """Rank tests in the order of ``active_ab_tests``."""
    return _add_rank(tests, _view_order())


def rank_significant(tests: DataFrame) -> DataFrame:
    """Rank tests by descending absolute CPM change, nulls last."""
    return _add_rank(tests, [F.abs("cpm_delta_pct").desc_nulls_last(), *TEST_KEY])


def _add_rank(tests: DataFrame, order: list[Column | str]) -> DataFrame:
    # Recomputed floating-point sums can differ in their last bit, so materialize the deltas before sorting.
    return with_position(materialize(tests), order)


def both_qualify(min_imps: int) -> Column:
    """True if ``default_peak_imps`` and ``active_peak_imps`` both exceed the threshold; never null."""
    return F.expr(
        f"nvl(default_peak_imps > {min_imps} AND active_peak_imps > {min_imps}, false)"
    )


def paired_tests(
    rows: DataFrame, settings: ExperimentSettings = DEFAULT_EXPERIMENT
) -> DataFrame:
    """List the tests in which both arms qualify."""
    arms = with_arm(qualify_history_variants(rows, settings.min_imps), settings)
    has_both = F.expr(
        "bool_or(arm = 'default') AND bool_or(arm = 'active') AS has_both"
    )
    return arms.groupBy(*TEST_KEY).agg(has_both).filter("has_both").select(*TEST_KEY)


def keep_paired(
    test_results: DataFrame,
    rows: DataFrame,
    settings: ExperimentSettings = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Filter ``test_results`` to the tests whose two arms both qualify somewhere in ``rows``.

    This rescans the tags and impressions. Use it for results with too many rows per test for a window function.
    """
    return join_summary(test_results, paired_tests(rows, settings), TEST_KEY)
