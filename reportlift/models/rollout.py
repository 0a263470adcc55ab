"""Forecast the weekly revenue from rolling out a test's treatment."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    expr,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from reportlift.config import DEFAULT_EXPERIMENT, ExperimentSettings
from reportlift.operators.experiments import keep_paired, pivot_arms
from reportlift.operators.history import latest_totals
from reportlift.operators.variants import Measure, variant_totals
from reportlift.schema import ARMS, TEST_KEY
from reportlift.scratch import materialize

# Daily decay factor for a test's exponentially weighted revenue level, with a five-day half-life.
_DAILY_DECAY = 0.5 ** (1 / 5)
# Tests that have run for at least this many full weeks share one age bucket.
_MATURE_WEEKS = 4
# Pseudo-count that shrinks the fitted carry-over towards 1.
_PRIOR_WEEKS = 3
_Z_95 = 1.96


def forecast_rollout(
    df: DataFrame,
    as_of: date,
    weeks: int = 4,
    settings: ExperimentSettings = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Forecast each running test's weekly revenue from ``as_of`` if either arm received all of its traffic.

    A test is running if both arms qualify and had traffic in the last week. Its recent revenue level comes from
    daily revenue adjusted as if the control had served all traffic. Tests tend to start with a spike, so the
    level is scaled by the carry-over observed for earlier tests of the same age, then held constant.
    This is ``default_revenue``; ``active_revenue`` applies the test's lift in revenue per impression.
    ``gain_low`` and ``gain_high`` bound ``rollout_gain`` using the 95% confidence interval of the lift;
    they are null unless the arms shared a site on at least two days.

    All rows dated before ``as_of`` are used regardless of age, and duplicate or restated loads count once.
    """
    history = df.filter(col("date") < as_of)
    daily_totals = _daily_test_totals(history, settings).withColumn(
        "age", datediff(lit(as_of), "date")
    )
    tests = materialize(
        _summarize_tests(_with_lift(keep_paired(daily_totals, history, settings)))
    )

    running = _with_level_as_of(
        tests.filter("default_age <= 7 AND active_age <= 7").withColumn(
            "days_ago", lit(0)
        )
    )
    forecast = (
        running.join(_fit_carry_over(tests), "weeks_run", "left")
        .withColumn("default_revenue", expr("greatest(level * nvl(carry_over, 1), 0)"))
        .withColumn("week", explode(sequence(lit(1), lit(weeks))))
        .withColumn("week_start", date_add(lit(as_of), 7 * (col("week") - 1)))
    )
    return forecast.selectExpr(
        *TEST_KEY,
        "week",
        "week_start",
        "observed_days",
        "100 * (lift - 1) AS lift_pct",
        "default_revenue",
        "default_revenue * lift AS active_revenue",
        "default_revenue * (lift - 1) AS rollout_gain",
        f"default_revenue * (lift - 1 - {_Z_95} * lift_error) AS gain_low",
        f"default_revenue * (lift - 1 + {_Z_95} * lift_error) AS gain_high",
        "week * default_revenue * (lift - 1) AS cumulative_gain",
    )


def _daily_test_totals(df: DataFrame, settings: ExperimentSettings) -> DataFrame:
    """Aggregate by test and date. ``*_matched`` is each arm's revenue on shared sites, normalized to equal traffic."""
    group_cols = ["date", "site"]
    if_valid = "FILTER (WHERE imps > 0 AND revenue IS NOT NULL)"
    totals = latest_totals(
        df,
        imps=expr(f"sum(double(imps)) {if_valid}"),
        revenue=expr(f"sum(revenue) {if_valid}"),
    )
    measures = {name: Measure(f"sum({name})") for name in ("imps", "revenue")}
    variants = variant_totals(totals.filter("imps > 0"), group_cols, measures)
    site_days = pivot_arms(
        variants, {name: name for name in measures}, group_cols, settings
    )
    return site_days.groupBy(*TEST_KEY, "date").agg(
        *[
            F.sum(name).alias(name)
            for name in (
                "default_imps",
                "active_imps",
                "default_revenue",
                "active_revenue",
            )
        ],
        expr(
            "sum(default_revenue * active_imps / (default_imps + active_imps)) AS default_matched"
        ),
        expr(
            "sum(active_revenue * default_imps / (default_imps + active_imps)) AS active_matched"
        ),
    )


def _with_lift(daily_totals: DataFrame) -> DataFrame:
    """Add the test's ``lift``, from shared site-days if available, and ``baseline``, daily revenue without the lift."""
    test_window = Window.partitionBy(*TEST_KEY)

    def ratio(numerator: str, denominator: str) -> Column:
        return try_divide(
            F.sum(numerator).over(test_window), F.sum(denominator).over(test_window)
        )

    matched_lift = ratio("active_matched", "default_matched")
    pooled_lift = try_divide(
        ratio("active_revenue", "active_imps"), ratio("default_revenue", "default_imps")
    )
    lift = (
        when(matched_lift > 0, matched_lift)
        .when(pooled_lift > 0, pooled_lift)
        .otherwise(1.0)
    )
    return daily_totals.withColumn("lift", lift).withColumn(
        "baseline", expr("nvl(default_revenue, 0) + nvl(active_revenue, 0) / lift")
    )


def _summarize_tests(daily_totals: DataFrame) -> DataFrame:
    """Return each test's lift with its standard error, and its ``history``: one baseline per calendar day."""
    matched_days = count("default_matched")
    residual_sum_squares = expr("sum(pow(active_matched - lift * default_matched, 2))")
    std_error = sqrt(residual_sum_squares * try_divide(matched_days, matched_days - 1))
    return daily_totals.groupBy(*TEST_KEY).agg(
        count("*").alias("observed_days"),
        *[expr(f"min(age) FILTER (WHERE {arm}_imps > 0) AS {arm}_age") for arm in ARMS],
        F.max("age").alias("first_age"),
        F.max("lift").alias("lift"),
        try_divide(std_error, F.abs(F.sum("default_matched"))).alias("lift_error"),
        collect_list(struct("age", "baseline")).alias("history"),
    )


def _with_level_as_of(tests: DataFrame) -> DataFrame:
    """Add each test's completed ``weeks_run`` and weekly ``level`` as of ``days_ago``; missing days count as 0."""
    weighted_sum = _sum_baseline(
        "day.age > days_ago", f"pow({_DAILY_DECAY}, day.age - days_ago - 1)"
    )
    total_weight = (1 - _DAILY_DECAY ** expr("first_age - days_ago")) / (
        1 - _DAILY_DECAY
    )
    weeks_run = expr(f"least((first_age - days_ago - 1) div 7, {_MATURE_WEEKS})")
    return tests.withColumns(
        {"level": 7 * try_divide(weighted_sum, total_weight), "weeks_run": weeks_run}
    )


def _fit_carry_over(tests: DataFrame) -> DataFrame:
    """Backtest on past weeks to estimate the ratio of a test's next-week revenue to its level, by ``weeks_run``."""
    cutoffs = expr("sequence(7, greatest(first_age, 7), 7)")
    was_running = (
        "exists(history, day -> day.age > days_ago AND day.age <= days_ago + 7)"
    )
    backtest = _with_level_as_of(
        tests.withColumn("days_ago", explode(cutoffs)).filter(was_running)
    )
    next_week_revenue = _sum_baseline("day.age <= days_ago AND day.age > days_ago - 7")
    ratio = try_divide(F.sum(next_week_revenue), F.sum("level"))
    n = count("*")
    return backtest.groupBy("weeks_run").agg(
        ((n * ratio + _PRIOR_WEEKS) / (n + _PRIOR_WEEKS)).alias("carry_over")
    )


def _sum_baseline(condition: str, weight: str = "1") -> Column:
    """Sum the weighted baseline of each ``day`` in a test's history that satisfies ``condition``."""
    return expr(
        f"aggregate(history, 0D, (total, day) -> total + if({condition}, {weight} * day.baseline, 0))"
    )
