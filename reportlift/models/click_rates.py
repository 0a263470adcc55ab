"""Predict each placement's click-through rate (CTR) as a baseline for low-traffic tests."""

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least, lit, struct

from reportlift.models.holdout import is_held_out
from reportlift.schema import PLACEMENT
from reportlift.scratch import materialize

# Sites differ in their visitors' click propensity, and ad slots differ in viewability.
_FACTORS = (("site",), ("report_type", "size", "format"))


@dataclass(frozen=True)
class ClickRateModel:
    """Multiplicative CTR model: the pooled rate times a site factor and an ad slot type factor."""

    pooled_rate: float
    factors: dict[tuple[str, ...], DataFrame] = field(default_factory=dict)

    def predict(self, placements: DataFrame) -> DataFrame:
        """Add ``predicted_ctr`` as a percentage. Unseen categories get a factor of 1."""
        predicted = placements.withColumn("predicted_ctr", lit(100 * self.pooled_rate))
        for columns, factors in self.factors.items():
            joined = predicted.withColumn("value", struct(*columns)).join(
                factors, "value", "left"
            )
            predicted = joined.selectExpr(
                *placements.columns, "predicted_ctr * nvl(factor, 1) AS predicted_ctr"
            )
        return predicted.withColumn("predicted_ctr", least("predicted_ctr", lit(100.0)))


def placement_totals(df: DataFrame) -> DataFrame:
    """Sum impressions and clicks by report type and placement, using only dated rows with valid counts."""
    valid_rows = df.filter(
        "date IS NOT NULL AND imps > 0 AND clicks BETWEEN 0 AND imps"
    )
    by_placement = valid_rows.groupBy("report_type", *PLACEMENT)
    return by_placement.agg(
        F.sum("imps").alias("imps"), F.sum("clicks").alias("clicks")
    )


def fit_click_rates(
    df: DataFrame, n_iterations: int = 2, prior_clicks: float = 20.0
) -> ClickRateModel:
    """Fit the factors alternately, each as the ratio of observed clicks to the clicks predicted by the other.

    Adding ``prior_clicks`` to the numerator and denominator shrinks factors with little data towards 1.
    """
    totals = materialize(placement_totals(df))
    model = ClickRateModel(
        totals.agg(expr("nvl(sum(clicks) / sum(imps), 0)")).first()[0]
    )
    factor = (F.sum("clicks") + prior_clicks) / (
        expr("sum(imps * predicted_ctr / 100)") + prior_clicks
    )
    for columns in _FACTORS * n_iterations:
        other_factors = {
            key: factors for key, factors in model.factors.items() if key != columns
        }
        expected = replace(model, factors=other_factors).predict(totals)
        fitted = expected.groupBy(struct(*columns).alias("value")).agg(
            factor.alias("factor")
        )
        model = replace(model, factors={**other_factors, columns: materialize(fitted)})
    return model


def predict_held_out_click_rates(df: DataFrame) -> DataFrame:
    """Fit on the training days and return each placement's holdout totals with its predicted CTR."""
    return fit_click_rates(df.filter(~is_held_out())).predict(
        placement_totals(df.filter(is_held_out()))
    )
