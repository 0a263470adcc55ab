"""Statistical inference on differences between arms: significance tests, shrinkage and confidence intervals."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    desc,
    inline,
    try_divide,
    xxhash64,
)

from reportlift.config import DEFAULT_EXPERIMENT, ExperimentSettings
from reportlift.functions.statistics import t_test_p_value
from reportlift.operators.experiments import (
    PEAK,
    arm_delta,
    both_qualify,
    keep_paired,
    pivot_arms,
)
from reportlift.operators.skew import join_summary, with_position, with_running_totals
from reportlift.operators.variants import variant_totals, with_variant
from reportlift.schema import ARMS, RATES, TEST_KEY, VARIANT_KEY
from reportlift.scratch import materialize


def _variant_moments(
    df: DataFrame, metrics: Mapping[str, str], group_cols: Sequence[str]
) -> DataFrame:
    """Compute the count ``n``, ``mean`` and ``variance`` of each named SQL expression, per variant and group."""
    moments = [
        F.expr(
            f"struct('{name}' AS metric, count({expr}) AS n, avg({expr}) AS mean, var_pop({expr}) AS spread,"
            f" min({expr}) AS low, max({expr}) AS high)"
        )
        for name, expr in metrics.items()
    ]
    tags = df.groupBy("report_type", "debug", *group_cols).agg(
        F.max("imps").alias("peak_imps"), array(*moments).alias("moments")
    )
    # Pool a variant's tag spellings around their combined mean; raw sums of squares would suffer catastrophic
    # cancellation for nearly constant values.
    key_cols = [*VARIANT_KEY, *group_cols, "metric"]
    pooled_mean = try_divide(
        *[
            F.expr(agg).over(Window.partitionBy(*key_cols))
            for agg in ("sum(n * mean)", "sum(n)")
        ]
    )
    return (
        with_variant(tags)
        .select("*", inline("moments"))
        .withColumn("centre", pooled_mean)
        .groupBy(*key_cols)
        .agg(
            F.expr("max(peak_imps) AS peak_imps"),
            F.expr("sum(n) AS n"),
            F.expr("max(centre) AS mean"),
            F.expr(
                "if(min(low) = max(high), 0, sum(n * (spread + pow(mean - centre, 2))) / (sum(n) - 1)) AS variance"
            ),
        )
    )


def _compare_means(
    df: DataFrame,
    metrics: Mapping[str, str],
    group_cols: Sequence[str],
    min_count: int,
    settings: ExperimentSettings,
) -> DataFrame:
    """Compare arm means per test, ``metric`` and ``group_cols``.

    Requires at least ``min_count`` values per arm and nonzero variance in at least one arm. Returns the
    ``difference`` and, per arm, the count ``n`` and the variance of the mean, ``noise``.
    """
    pivot_values = {
        **PEAK,
        "n": "n",
        "mean": "mean",
        "noise": "try_divide(variance, n)",
    }
    arms = pivot_arms(
        _variant_moments(df, metrics, group_cols),
        pivot_values,
        [*group_cols, "metric"],
        settings,
    )
    is_comparable = f"default_n >= {min_count} AND active_n >= {min_count} AND default_noise + active_noise > 0"
    return arms.filter(is_comparable).withColumn(
        "difference", F.expr("active_mean - default_mean")
    )


def welch_tests(
    df: DataFrame, settings: ExperimentSettings = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Apply Welch's t-test to each rate of each test, with a multiple-testing correction per rate."""
    rates = {rate: rate for rate in RATES}
    comparisons = _compare_means(df, rates, [], 2, settings).filter(
        both_qualify(settings.min_imps)
    )
    variance_share = "(default_noise / (default_noise + active_noise))"
    test_stats = comparisons.selectExpr(
        *TEST_KEY,
        "metric",
        "default_n",
        "active_n",
        "difference",
        "sqrt(default_noise + active_noise) AS std_error",
        f"1 / (pow({variance_share}, 2) / (default_n - 1) + pow(1 - {variance_share}, 2) / (active_n - 1)) AS degrees",
    )
    p_value = t_test_p_value(F.expr("difference / std_error"), col("degrees"))
    return _with_q_values(materialize(test_stats.withColumn("p_value", p_value)))


def _with_q_values(df: DataFrame) -> DataFrame:
    """Add Benjamini-Hochberg q-values: the running minimum of ``p * test_count / rank``, by descending p-value."""
    counts = df.groupBy("metric").agg(F.count("*").alias("test_count"))
    ranked = with_position(df, ["p_value", *TEST_KEY], group=["metric"]).join(
        counts, "metric"
    )
    running_min = ("min", F.expr("p_value * test_count / position"))
    return with_running_totals(
        ranked, [desc("position")], ["metric"], q_value=running_min
    ).select(*df.columns, "q_value")


def shrink_site_lifts(
    df: DataFrame,
    min_values: int = 5,
    min_sites: int = 3,
    settings: ExperimentSettings = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Shrink each site's log-CPM lift towards the test-level lift, more strongly for higher-variance sites.

    The between-site variance of the true lift is estimated with the DerSimonian-Laird (1986) method.
    """
    valid = df.filter("cpm > 0 AND site IS NOT NULL")
    comparisons = keep_paired(
        _compare_means(valid, {"cpm": "ln(cpm)"}, ["site"], min_values, settings),
        df,
        settings,
    )
    sites = materialize(
        comparisons.selectExpr(
            *TEST_KEY,
            "site",
            "difference AS raw_lift",
            "default_noise + active_noise AS noise",
        )
    )

    def join_to_sites(test_stats: DataFrame) -> DataFrame:
        return join_summary(sites, test_stats, TEST_KEY)

    fixed_effects = sites.groupBy(*TEST_KEY).agg(
        F.expr("sum(raw_lift / noise) / sum(1 / noise) AS fixed_lift"),
        F.expr("count(*) AS site_count"),
    )
    excess_dispersion = "sum(pow(raw_lift - fixed_lift, 2) / noise) - (count(*) - 1)"
    scale = "sum(1 / noise) - sum(pow(noise, -2)) / sum(1 / noise)"
    between_site_variance = (
        join_to_sites(fixed_effects.filter(col("site_count") >= min_sites))
        .groupBy(*TEST_KEY)
        .agg(
            F.expr(
                f"greatest(try_divide({excess_dispersion}, {scale}), 0) AS between_sites"
            )
        )
    )
    test_lifts = (
        join_to_sites(between_site_variance)
        .withColumn("weight", F.expr("1 / (noise + between_sites)"))
        .groupBy(*TEST_KEY)
        .agg(
            F.expr("max(between_sites) AS between_sites"),
            F.expr("sum(weight * raw_lift) / sum(weight) AS test_lift"),
        )
    )
    shrunk_lift = "test_lift + (raw_lift - test_lift) * between_sites / (between_sites + noise) AS shrunk_lift"
    return join_to_sites(test_lifts).selectExpr(
        *TEST_KEY, "site", "raw_lift", "test_lift", shrunk_lift
    )


def bootstrap_cpm_deltas(
    df: DataFrame,
    resamples: int = 2_000,
    min_days: int = 10,
    confidence: float = 0.95,
    settings: ExperimentSettings = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Compute a bootstrap confidence interval for each test's CPM delta.

    Whole days are resampled because hours within a day are correlated. Each test is first aggregated to a daily sum
    and count per arm. The RNG is seeded from the test key, so results are deterministic across task retries and runs.
    """
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    def bootstrap_interval(days: pa.StructArray, seed: int) -> list[float]:
        sample_indices = np.random.default_rng(abs(seed)).integers(
            len(days), size=(resamples, len(days))
        )

        def compute_means(arm: str) -> np.ndarray:
            total, count = (
                days.field(f"{arm}_{stat}").to_numpy()[sample_indices]
                for stat in ("sum", "count")
            )
            return total.sum(axis=1) / count.sum(axis=1)

        default_means, active_means = map(compute_means, ARMS)
        return np.quantile(
            (active_means - default_means) / default_means * 100, quantiles
        ).tolist()

    @arrow_udf("array<double>")
    def bootstrap_udf(tests: pa.Array, seeds: pa.Array) -> pa.Array:
        bounds = [
            bootstrap_interval(days.values, seed)
            for days, seed in zip(tests, seeds.to_pylist(), strict=True)
        ]
        return pa.array(bounds, pa.list_(pa.float64()))

    eligible_tests = _summarize_shared_days(df, settings).filter(
        col("day_count") >= min_days
    )
    # Resampling is CPU-intensive despite the small input, so repartition explicitly to use every core.
    repartitioned = eligible_tests.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "test_key"
    )
    return repartitioned.withColumn(
        "bounds", bootstrap_udf("days", xxhash64(*TEST_KEY))
    ).select(
        *TEST_KEY,
        "day_count",
        arm_delta("cpm"),
        F.expr("bounds[0] AS low"),
        F.expr("bounds[1] AS high"),
    )


def _summarize_shared_days(df: DataFrame, settings: ExperimentSettings) -> DataFrame:
    """For each paired test, collect the ``days`` where both arms have a positive CPM, and the arm means over them."""
    variant_days = variant_totals(
        df.withColumn("cpm", F.expr("if(cpm > 0, cpm, NULL)")), ["date"]
    )
    daily_totals = pivot_arms(
        variant_days,
        {**PEAK, "sum": "cpm_sum", "count": "cpm_count"},
        ["date"],
        settings,
    )
    day_filter = (
        "FILTER (WHERE date IS NOT NULL AND default_count > 0 AND active_count > 0)"
    )
    day_struct = "struct(date, default_sum, default_count, active_sum, active_count)"
    tests = daily_totals.groupBy(*TEST_KEY).agg(
        *[F.expr(f"max({arm}_peak_imps) AS {arm}_peak_imps") for arm in ARMS],
        *[
            F.expr(
                f"sum({arm}_sum) {day_filter} / sum({arm}_count) {day_filter} AS {arm}_cpm"
            )
            for arm in ARMS
        ],
        F.expr(f"count(*) {day_filter} AS day_count"),
        F.expr(f"sort_array(collect_list({day_struct}) {day_filter}) AS days"),
    )
    return tests.filter(both_qualify(settings.min_imps))
