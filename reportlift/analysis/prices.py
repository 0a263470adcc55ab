"""Detect CPM anomalies that could distort a test, and compute outlier-robust CPM estimates per variant."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    size,
    try_divide,
    unix_date,
)

from reportlift.config import MIN_IMPS
from reportlift.functions.evaluation import once
from reportlift.functions.statistics import MAD_TO_SIGMA, array_median
from reportlift.operators.skew import with_running_totals
from reportlift.operators.variants import (
    MEASURES,
    Measure,
    filter_qualified_variants,
    tag_totals,
    with_variant,
)
from reportlift.schema import VARIANT_KEY
from reportlift.scratch import materialize

MAX_VALUES_PER_TASK = 2_000_000

# Huber tuning constant, giving 95% efficiency relative to the mean on normally distributed values.
_HUBER_LIMIT = 1.345


def site_cpm_anomalies(
    df: DataFrame,
    history_days: int = 28,
    min_history_days: int = 7,
    min_score: float = 3.5,
) -> DataFrame:
    """Find the days on which a site's effective CPM is an outlier relative to its trailing median.

    The score is a robust (MAD-based) z-score, so an earlier spike does not mask a later one.
    """
    valid = df.filter(
        "imps > 0 AND site IS NOT NULL AND date IS NOT NULL AND revenue IS NOT NULL"
    )
    daily = valid.groupBy("report_type", "site", "date").agg(
        expr("1000 * sum(revenue) / sum(double(imps)) AS ecpm")
    )
    lookback = (
        Window.partitionBy("report_type", "site")
        .orderBy(unix_date("date"))
        .rangeBetween(-history_days, -1)
    )
    deviations = expr("transform(history, value -> abs(value - baseline))")
    scored = (
        daily.withColumn("history", collect_list("ecpm").over(lookback))
        .filter(size("history") >= min_history_days)
        .withColumn("baseline", once(array_median(col("history"))))
        .withColumn("deviations", once(deviations))
        .withColumn("spread", once(array_median(col("deviations"))))
        .withColumn(
            "score", try_divide(expr("ecpm - baseline"), MAD_TO_SIGMA * col("spread"))
        )
    )
    return scored.filter((col("spread") > 1e-9) & (F.abs("score") > min_score)).select(
        "report_type",
        "site",
        "date",
        size("history").alias("history_days"),
        "ecpm",
        "baseline",
        "score",
    )


def robust_cpm(
    df: DataFrame,
    min_imps: int = MIN_IMPS,
    max_values_per_task: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Compute the mean, median and Huber location of each qualified variant's positive CPM values.

    All three are exact. Variants with at most ``max_values_per_task`` values are solved in a single task. Larger
    ones are solved with distributed running totals over their sorted distinct values.
    """
    tags = materialize(_qualified_tag_stats(df, min_imps))
    prices = df.filter("cpm > 0").join(tags, ["report_type", "debug"])
    is_large = col("value_count") > max_values_per_task
    estimates = _solve_in_tasks(prices.filter(~is_large))
    if not tags.filter(is_large).isEmpty():
        estimates = estimates.unionByName(_solve_by_sweeps(prices.filter(is_large)))
    return (
        tags.filter("variant = tag")
        .join(estimates, "variant")
        .select(*VARIANT_KEY, "value_count", "mean_cpm", "median_cpm", "robust_cpm")
    )


def _qualified_tag_stats(df: DataFrame, min_imps: int) -> DataFrame:
    """Assign an id to each tag of a qualified variant, and add the variant's id, value count and mean CPM."""
    measures = {
        "peak_imps": MEASURES["peak_imps"],
        "value_count": Measure("count_if(cpm > 0)"),
        "value_sum": Measure("sum(cpm) FILTER (WHERE cpm > 0)"),
    }
    variant_window = Window.partitionBy(*VARIANT_KEY)
    value_count = F.sum("value_count").over(variant_window)
    tags = with_variant(tag_totals(df, measures=measures)).repartition(*VARIANT_KEY)
    tag_stats = tags.withColumn("tag", monotonically_increasing_id()).withColumns(
        {
            "variant": F.min("tag").over(variant_window),
            "peak_imps": F.max("peak_imps").over(variant_window),
            "value_count": value_count,
            "mean_cpm": try_divide(
                F.sum("value_sum").over(variant_window), value_count
            ),
        }
    )
    return filter_qualified_variants(tag_stats, min_imps)


def _solve_in_tasks(df: DataFrame) -> DataFrame:
    def estimate_locations(prices: np.ndarray) -> list[float]:
        median = np.median(prices)
        offsets = np.sort(prices - median)
        threshold = _HUBER_LIMIT * MAD_TO_SIGMA * np.median(np.abs(offsets))
        if threshold == 0:
            return [median, median]
        # The Huber score (sum of clipped residuals) is linear between knots, so interpolation finds its exact root.
        knots = np.union1d(offsets - threshold, offsets + threshold)
        lower_idx, upper_idx = np.searchsorted(
            offsets, [knots - threshold, knots + threshold]
        )
        prefix_sums = np.append(0, np.cumsum(offsets))
        unclipped_sums = (
            prefix_sums[upper_idx]
            - prefix_sums[lower_idx]
            - (upper_idx - lower_idx) * knots
        )
        scores = unclipped_sums + threshold * (len(offsets) - upper_idx - lower_idx)
        root_idx = np.argmax(scores <= 0)
        return [
            median,
            median
            + np.interp(
                0,
                -scores[root_idx - 1 : root_idx + 1],
                knots[root_idx - 1 : root_idx + 1],
            ),
        ]

    @arrow_udf("array<double>")
    def locations_udf(variants: pa.Array) -> pa.Array:
        return pa.array(
            [estimate_locations(prices.values.to_numpy()) for prices in variants],
            pa.list_(pa.float64()),
        )

    variants = df.groupBy("variant").agg(collect_list("cpm").alias("prices"))
    estimates = variants.withColumn("solution", locations_udf("prices"))
    return estimates.selectExpr(
        "variant", "solution[0] AS median_cpm", "solution[1] AS robust_cpm"
    )


def _solve_by_sweeps(df: DataFrame) -> DataFrame:
    grouped = df.groupBy("variant", "value_count", col("cpm").alias("value"))
    frequencies = materialize(grouped.agg(count("*").alias("weight")))
    medians = materialize(_weighted_median(frequencies))
    centred = (
        frequencies.join(medians, "variant")
        .withColumn("value", expr("value - median"))
        .drop("median")
    )

    mads = _weighted_median(centred.withColumn("value", F.abs("value")))
    thresholds = mads.select(
        "variant", (_HUBER_LIMIT * MAD_TO_SIGMA * col("median")).alias("reach")
    )
    locations = _huber_location(
        centred.join(materialize(thresholds.filter("reach > 0")), "variant")
    )
    return medians.join(locations, "variant", "left").selectExpr(
        "variant", "median AS median_cpm", "median + nvl(location, 0) AS robust_cpm"
    )


def _weighted_median(df: DataFrame) -> DataFrame:
    """Return each variant's weighted ``median``: the mean of the one or two values at 50% cumulative weight."""
    cumulative = with_running_totals(
        df, ["value"], ["variant"], reached=("sum", col("weight"))
    )
    middle_values = cumulative.filter(
        "value_count BETWEEN 2 * (reached - weight) AND 2 * reached"
    )
    return middle_values.groupBy("variant").agg(avg("value").alias("median"))


def _huber_location(df: DataFrame) -> DataFrame:
    """Return each variant's Huber ``location``, at which the residuals, clipped to +/- ``reach``, sum to zero.

    This sum is non-increasing and piecewise linear, with knots at ``value - reach`` and ``value + reach``. The
    sweep finds the last knot at which the sum is still positive, and solves for the root on the following segment.
    """
    knots = df.selectExpr(
        "*",
        "inline(array(struct(value - reach AS point, 1 AS turn), struct(value + reach AS point, -1 AS turn)))",
    )
    # Values above the clipping range contribute +reach, those inside it their residual, and those below it -reach.
    segments = with_running_totals(
        knots,
        ["point", desc("turn")],
        ["variant"],
        slope=("sum", expr("turn * weight")),
        change=("sum", expr("weight * (turn * value - reach)")),
    ).withColumn("intercept", expr("value_count * reach + change"))
    candidates = segments.filter("slope > 0 AND intercept - slope * point > 0")
    return candidates.groupBy("variant").agg(
        expr("max(struct(point, intercept / slope AS root)).root AS location")
    )
