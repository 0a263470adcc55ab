"""Impute RPM values missing from reports. They are loaded as 0, which biases averages downwards."""

import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, lit, struct, when

from reportlift.models.holdout import is_held_out
from reportlift.scratch import materialize

# The ratio of RPM to CPM depends mostly on the site, with a smaller effect from the variant.
_LEVELS = (("site",), ("site", "debug"))


@dataclass(frozen=True)
class RpmModel:
    """The mean log ratio of RPM to CPM, with a correction for each of the ``_LEVELS`` fitted so far."""

    overall: float
    corrections: tuple[DataFrame, ...] = ()

    def with_log_ratio(self, df: DataFrame) -> DataFrame:
        """Add the expected ``log_ratio``. Unseen sites and tags get no correction."""
        estimated = df.withColumn("log_ratio", lit(self.overall))
        for columns, corrections in zip(_LEVELS, self.corrections, strict=False):
            joined = estimated.withColumn("value", struct(*columns)).join(
                corrections, "value", "left"
            )
            estimated = joined.selectExpr(
                *df.columns, "log_ratio + nvl(correction, 0) AS log_ratio"
            )
        return estimated

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a finite, positive ``predicted_rpm`` to rows with a positive CPM."""
        estimate = greatest(expr("cpm * exp(log_ratio)"), lit(sys.float_info.min))
        return self.with_log_ratio(df).select(
            *df.columns, least(estimate, lit(sys.float_info.max)).alias("predicted_rpm")
        )


def fit_rpm(df: DataFrame, prior_rows: float = 1.0) -> RpmModel:
    """Fit each level to the residuals of the coarser ones, shrunk towards 0 by the pseudo-count ``prior_rows``."""
    observed = df.filter("cpm > 0 AND rpm > 0").groupBy(*_LEVELS[-1])
    group_stats = materialize(
        observed.agg(count("*").alias("n"), expr("sum(ln(rpm) - ln(cpm)) AS total"))
    )
    model = RpmModel(group_stats.agg(expr("nvl(sum(total) / sum(n), 0)")).first()[0])
    correction = expr("sum(total - n * log_ratio)") / (F.sum("n") + prior_rows)
    for columns in _LEVELS:
        groups = model.with_log_ratio(group_stats).groupBy(
            struct(*columns).alias("value")
        )
        model = RpmModel(
            model.overall,
            (
                *model.corrections,
                materialize(groups.agg(correction.alias("correction"))),
            ),
        )
    return model


def impute_rpm(df: DataFrame) -> DataFrame:
    """Predict RPM for 'missing' rows and, for evaluation, for 'held_out' rows."""
    role = when(expr("nvl(rpm, 0) = 0"), "missing").when(
        (col("rpm") > 0) & is_held_out(), "held_out"
    )
    candidates = df.filter("cpm > 0").select(
        "report_type", role.alias("role"), "date", "debug", "site", "cpm", "rpm"
    )
    return fit_rpm(df.filter(~is_held_out())).predict(
        candidates.filter("role IS NOT NULL")
    )
