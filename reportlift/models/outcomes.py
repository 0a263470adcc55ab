"""Predict from a test's first days whether it will end up flagged, so that it can be stopped early."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    expr,
    greatest,
    least,
    lit,
    try_divide,
)

from reportlift.config import DEFAULT_EXPERIMENT, ExperimentSettings
from reportlift.functions.numbers import relative_change
from reportlift.operators.experiments import compare_variants, pivot_arms
from reportlift.operators.skew import join_summary
from reportlift.operators.variants import (
    MEASURES,
    Measure,
    merge_totals,
    variant_totals,
)
from reportlift.schema import RATES, TEST_KEY, VARIANT_KEY
from reportlift.scratch import materialize

# Zeros and spikes make a week's arithmetic means noisy, so also track geometric means of the positive values.
_MEASURES = {
    **MEASURES,
    **{f"{rate}_log_sum": Measure(f"sum(ln({rate}))") for rate in RATES},
    **{f"{rate}_log_count": Measure(f"count_if({rate} > 0)") for rate in RATES},
}
_EARLY_VALUES = {
    "rows": "row_count",
    **{f"plain_{rate}": f"try_divide({rate}_sum, {rate}_count)" for rate in RATES},
    **{
        f"typical_{rate}": f"exp(try_divide({rate}_log_sum, {rate}_log_count))"
        for rate in RATES
    },
}


def early_features(
    df: DataFrame, days: int = 7, settings: ExperimentSettings = DEFAULT_EXPERIMENT
) -> DataFrame:
    """For each test with both arms, return its final ``flagged`` label and ``features`` from its first ``days``."""
    variant_days = materialize(variant_totals(df, ["date"], _MEASURES))
    tests = compare_variants(merge_totals(variant_days, VARIANT_KEY), settings)
    tests = materialize(
        tests.filter(
            "default_peak_imps IS NOT NULL AND active_peak_imps IS NOT NULL AND first_seen IS NOT NULL"
        ).selectExpr(
            *TEST_KEY, "first_seen", "nvl(has_significant_delta, false) AS flagged"
        )
    )
    start_dates = tests.selectExpr(*TEST_KEY, "first_seen AS start")
    early_days = variant_days.join(start_dates, list(TEST_KEY)).filter(
        datediff("date", "start").between(0, days - 1)
    )
    early_metrics = pivot_arms(
        merge_totals(early_days, VARIANT_KEY, _MEASURES),
        _EARLY_VALUES,
        settings=settings,
    )

    def scale_max_change(kind: str) -> Column:
        """Scale the largest absolute rate change: -1 for no change, 0 at the threshold, 1 at twice that or more."""
        changes = [
            relative_change(col(f"active_{kind}_{rate}"), col(f"default_{kind}_{rate}"))
            for rate in RATES
        ]
        excess = (
            try_divide(greatest(*map(F.abs, changes)), lit(settings.delta_threshold))
            - 1
        )
        return least(coalesce(excess, lit(0.0)), lit(1.0))

    uncertainty = expr("1 / sqrt(1 + least(nvl(default_rows, 0), nvl(active_rows, 0)))")
    mean_change = scale_max_change("plain")
    geomean_change = scale_max_change("typical")
    features = array(
        mean_change,
        geomean_change,
        uncertainty,
        mean_change * uncertainty,
        geomean_change * uncertainty,
    )
    return join_summary(tests, early_metrics, TEST_KEY, "left").select(
        *tests.columns, features.alias("features")
    )


def predict_outcomes(
    df: DataFrame,
    cutoff_date: date,
    days: int = 7,
    settings: ExperimentSettings = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Train a logistic regression on the tests first seen before ``cutoff_date``, and score the rest."""
    tests = materialize(early_features(df, days, settings)).withColumns(
        {
            "features": array_to_vector("features"),
            "label": col("flagged").cast("double"),
        }
    )
    training_set = tests.filter(col("first_seen") < cutoff_date)
    scoring_set = tests.filter(col("first_seen") >= cutoff_date)

    n_total, n_flagged = training_set.agg(count("*"), count_if("flagged")).first()
    if 0 < n_flagged < n_total:
        model = LogisticRegression(regParam=1 / n_total, maxIter=30, tol=1e-4).fit(
            training_set
        )
        # Score manually: `transform` would serialize the training summary, and with it the session, to the tasks.
        terms = (
            vector_to_array("features")[idx] * float(weight)
            for idx, weight in enumerate(model.coefficients)
        )
        probability = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    else:
        # A classifier needs both classes to train, so fall back to the smoothed base rate.
        probability = lit((n_flagged + 1) / (n_total + 2))
    return scoring_set.select(
        *TEST_KEY, "first_seen", "flagged", probability.alias("probability")
    )
