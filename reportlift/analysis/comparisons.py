"""Arm comparisons that complement the test view's unweighted, full-history means."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from reportlift.config import DEFAULT_EXPERIMENT, ExperimentSettings
from reportlift.functions.tags import split_variant_tag
from reportlift.functions.text import lower_case
from reportlift.operators.experiments import (
    MEAN_RATES,
    arm_columns,
    arm_delta,
    both_qualify,
    filter_multi_variant,
    flag_significant,
    keep_paired,
    pivot_arms,
    with_arm,
)
from reportlift.operators.variants import (
    MEASURES,
    Measure,
    merge_totals,
    filter_qualified_variants,
    variant_totals,
    with_mean_rates,
)
from reportlift.schema import (
    ARMS,
    PLACEMENT,
    RATES,
    REPORT_TABLES,
    TEST_KEY,
    VARIANT_KEY,
)
from reportlift.scratch import materialize

_ROWS = {"rows": "row_count"}
_BOTH_ARMS_CONDITION = "default_rows > 0 AND active_rows > 0"


def weighted_tests(
    df: DataFrame, settings: ExperimentSettings = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Compute the impression-weighted and unweighted deltas between arms for each rate."""
    measures = dict(MEASURES)
    pivot_values = {**_ROWS, **MEAN_RATES}
    for rate in RATES:
        valid_filter = f"FILTER (WHERE imps > 0 AND {rate} IS NOT NULL)"
        measures[f"{rate}_mass"] = Measure(f"sum(imps * {rate}) {valid_filter}")
        measures[f"{rate}_weight"] = Measure(f"sum(double(imps)) {valid_filter}")
        pivot_values[f"weighted_{rate}"] = f"{rate}_mass / {rate}_weight"
    variants = with_mean_rates(
        filter_qualified_variants(
            variant_totals(df, measures=measures), settings.min_imps
        )
    )
    tests = pivot_arms(variants, pivot_values, settings=settings).filter(
        _BOTH_ARMS_CONDITION
    )
    metrics = [
        struct(
            lit(rate).alias("metric"),
            *[expr(f"{arm}_weighted_{rate} AS {arm}_value") for arm in ARMS],
            arm_delta(f"weighted_{rate}").alias("weighted_delta_pct"),
            arm_delta(rate).alias("plain_delta_pct"),
        )
        for rate in RATES
    ]
    return tests.select(*TEST_KEY, inline(array(*metrics)))


def compare_across_weights(
    df: DataFrame, settings: ExperimentSettings = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Pair arms whose tags have different weights, and compare the observed and planned traffic splits.

    The weight is part of the test key, so the test view treats a 90/10 split as two single-arm tests.
    """
    experiment, weight = split_variant_tag(col("test_key"))
    variants = filter_qualified_variants(
        variant_totals(df), settings.min_imps
    ).withColumns(
        {"test_key": experiment, "weight": when(experiment.isNotNull(), weight)}
    )
    # Explode drops variants without a valid weight after aggregation; a filter would be pushed down to the scan.
    weighted = variants.selectExpr(
        "*", r"explode(regexp_extract_all(weight, r'\A[0-9]{1,3}\z', 0)) AS digits"
    )
    pooled = merge_totals(
        weighted.withColumn("weights", col("digits").cast("int")),
        VARIANT_KEY,
        {**MEASURES, "weights": Measure("weights", "collect_set")},
    )
    pivot_values = {
        **_ROWS,
        "weights": "sort_array(weights)",
        "imps": "double(total_imps)",
        "cpm": "avg_cpm",
    }
    tests = pivot_arms(with_mean_rates(pooled), pivot_values, settings=settings).filter(
        _BOTH_ARMS_CONDITION
    )
    planned_share = when(
        expr("size(default_weights) = 1 AND size(active_weights) = 1"),
        expr("try_divide(active_weights[0], default_weights[0] + active_weights[0])"),
    )
    return tests.select(
        "report_type",
        col("test_key").alias("experiment"),
        "default_weights",
        "active_weights",
        planned_share.alias("planned_share"),
        expr("try_divide(active_imps, default_imps + active_imps) AS observed_share"),
        arm_delta("cpm"),
    )


def compare_all_arms(
    df: DataFrame, settings: ExperimentSettings = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Compare every qualified variant, regardless of label, with its test's control arm."""
    variants = with_mean_rates(
        filter_qualified_variants(variant_totals(df), settings.min_imps)
    )
    variants = materialize(
        variants.select(*VARIANT_KEY, "row_count", *MEAN_RATES.values())
    )
    is_control = col("variant_label") == settings.control

    def alias_rates(arm: str) -> list[str]:
        return [f"avg_{rate} AS {arm}_{rate}" for rate in RATES]

    controls = variants.filter(is_control).selectExpr(
        *TEST_KEY, *alias_rates("default")
    )
    treatments = variants.filter(~is_control).selectExpr(
        *VARIANT_KEY, "row_count", *alias_rates("active")
    )
    return treatments.join(controls, list(TEST_KEY)).select(
        *VARIANT_KEY,
        "row_count",
        *map(arm_delta, RATES),
        flag_significant(settings.delta_threshold),
    )


def compare_by_segment(
    df: DataFrame, settings: ExperimentSettings = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Compute each test's rate deltas by site, by size and by format, for segments where both arms have rows."""
    segment_cols = ("dimension", "segment")
    segments = df.unpivot(
        ["report_type", "debug", *RATES], list(PLACEMENT), *segment_cols
    )
    measures = {
        name: MEASURES[name]
        for name in MEASURES
        if name.startswith(("row_count", *RATES))
    }
    variants = with_mean_rates(variant_totals(segments, segment_cols, measures))
    comparisons = pivot_arms(
        variants, {**_ROWS, **MEAN_RATES}, segment_cols, settings
    ).filter(_BOTH_ARMS_CONDITION)
    return keep_paired(comparisons, df, settings).select(
        *TEST_KEY, *segment_cols, "default_rows", "active_rows", *map(arm_delta, RATES)
    )


def cumulative_deltas(
    df: DataFrame, settings: ExperimentSettings = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Compute cumulative deltas per test and date, and flag whether both arms had qualified as of that date."""
    total_cols = [
        "row_count",
        "peak_imps",
        *[f"{rate}_{stat}" for rate in RATES for stat in ("sum", "count")],
    ]
    daily_totals = pivot_arms(
        variant_totals(df, ["date"]),
        {name: name for name in total_cols},
        ["date"],
        settings,
    )

    # Sort null dates last: they are excluded from every date's running totals but can still qualify a test.
    running_window = f"OVER (PARTITION BY {', '.join(TEST_KEY)} ORDER BY date NULLS LAST ROWS UNBOUNDED PRECEDING)"
    cumulative = daily_totals.selectExpr(
        *TEST_KEY,
        "date",
        *[
            f"nvl(sum({arm}_row_count) {running_window}, 0) AS {arm}_rows"
            for arm in ARMS
        ],
        *[f"max({arm}_peak_imps) {running_window} AS {arm}_peak_imps" for arm in ARMS],
        *[
            f"try_divide(sum({arm}_{rate}_sum) {running_window}, sum({arm}_{rate}_count) {running_window}) AS {arm}_{rate}"
            for arm in ARMS
            for rate in RATES
        ],
    )
    return (
        cumulative.withColumn("qualified", both_qualify(settings.min_imps))
        .withColumn(
            "is_paired", bool_or("qualified").over(Window.partitionBy(*TEST_KEY))
        )
        .filter("is_paired AND date IS NOT NULL")
        .select(
            *TEST_KEY,
            "date",
            "default_rows",
            "active_rows",
            "qualified",
            *map(arm_delta, RATES),
        )
    )


def sweep_thresholds(
    df: DataFrame,
    min_imps: Sequence[int] = (1_000, 5_000, 10_000, 25_000, 50_000),
    delta_pcts: Sequence[int] = (2, 5, 10, 20),
    settings: ExperimentSettings = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Count the tests that the view would list and flag for each pair of thresholds, in a single scan."""
    exploded_min_imps = explode(lit(list(min_imps)).cast("array<bigint>"))
    exploded_delta_pct = explode(lit(list(delta_pcts)))
    grid_cols = ["report_type", "min_imps", "delta_pct"]

    variants = with_arm(with_mean_rates(variant_totals(df)), settings).withColumn(
        "min_imps", exploded_min_imps
    )
    tests = (
        variants.filter("peak_imps > min_imps")
        .groupBy(*TEST_KEY, "min_imps")
        .agg(count("*").alias("variant_count"), *arm_columns(MEAN_RATES))
    )
    flags = (
        filter_multi_variant(tests, settings.min_variants)
        .withColumn("delta_pct", exploded_delta_pct)
        .select(*grid_cols, "test_key", flag_significant(col("delta_pct") / 100))
    )
    threshold_grid = (
        df.sparkSession.range(1, numPartitions=1)
        .select(explode(lit(list(REPORT_TABLES))).alias("report_type"))
        .withColumn("min_imps", exploded_min_imps)
        .withColumn("delta_pct", exploded_delta_pct)
    )
    return (
        flags.unionByName(threshold_grid, allowMissingColumns=True)
        .groupBy(*grid_cols)
        .agg(
            expr("count(test_key) AS test_count"),
            expr("count_if(has_significant_delta) AS flagged"),
            expr("count_if(NOT has_significant_delta) AS unflagged"),
            expr("count(test_key) - count(has_significant_delta) AS undecided"),
        )
    )


def diagnose_tests(
    df: DataFrame, settings: ExperimentSettings = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Return each tagged test's status: comparable, or the reason the view omits it or cannot compare its arms."""
    measures = {
        **MEASURES,
        **{
            f"has_{rate}": Measure(f"bool_or({rate} != 0)", "bool_or") for rate in RATES
        },
    }
    variants = variant_totals(df, measures=measures)
    is_qualified = col("peak_imps") > settings.min_imps
    qualified_label = when(is_qualified, col("variant_label"))

    def has_both_arms(labels: Column) -> Column:
        return bool_or(labels.eqNullSafe(settings.control)) & bool_or(
            labels.eqNullSafe(settings.treatment)
        )

    has_all_rates = expr(" AND ".join(f"has_{rate}" for rate in RATES))
    status = (
        when(count("*") == 1, "single_label")
        .when(count_if(is_qualified) < settings.min_variants, "low_traffic")
        .when(
            ~has_both_arms(qualified_label)
            & has_both_arms(lower_case(qualified_label)),
            "label_case",
        )
        .when(~has_both_arms(qualified_label), "missing_arm")
        .when(
            bool_or((qualified_label == settings.control) & has_all_rates), "comparable"
        )
        .otherwise("no_baseline")
    )
    return variants.groupBy(*TEST_KEY).agg(
        count("*").alias("label_count"),
        count_if(is_qualified).alias("qualified_count"),
        status.alias("status"),
    )


def top_sites(
    df: DataFrame, top_n: int = 5, settings: ExperimentSettings = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Return each test's top sites by absolute revenue gap between arms, in integer cents so that ties are exact."""
    # Round before multiplying, or floating-point error would shift an amount such as 1.005 off the half cent.
    measures = {"cents": Measure("sum(bigint(rint(round(revenue, 2) * 100)))")}
    variant_sites = variant_totals(df.filter("site IS NOT NULL"), ["site"], measures)
    sites = pivot_arms(variant_sites, {"cents": "cents"}, ["site"], settings).fillna(0)
    rank_window = Window.partitionBy(*TEST_KEY).orderBy(
        F.abs("gap_cents").desc(), "site"
    )
    # Spark applies this limit per task before the shuffle, so a test with many sites does not cause skew.
    top_ranked = (
        sites.withColumn("gap_cents", expr("active_cents - default_cents"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
    )
    return keep_paired(top_ranked, df, settings).select(
        *TEST_KEY, "position", "site", "default_cents", "active_cents", "gap_cents"
    )
