"""Traffic and revenue totals, independent of A/B tests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, trunc

_LEVELS = ("report_type", "month", "site")
_SUMMED = ("imps", "clicks", "revenue")


def revenue_rollup(df: DataFrame) -> DataFrame:
    """Roll up totals by report type, month and site; ``level`` distinguishes subtotals from null months and sites."""
    # Pre-aggregate to the finest grain so the rollup does not duplicate every input row once per level.
    site_totals = (
        df.withColumn("month", trunc("date", "month"))
        .groupBy(*_LEVELS)
        .agg(
            count("*").alias("row_count"),
            *[expr(f"sum(nvl({name}, 0)) AS {name}") for name in _SUMMED],
        )
    )
    totals = site_totals.rollup(*_LEVELS).agg(
        expr(
            "elt(bit_count(grouping_id()) + 1, 'site', 'month', 'type', 'total') AS level"
        ),
        *[F.sum(name).alias(name) for name in ("row_count", *_SUMMED)],
    )
    return totals.selectExpr(
        "level",
        *_LEVELS,
        "row_count",
        *_SUMMED,
        "try_divide(100D * clicks, imps) AS ctr",
        "try_divide(1000 * revenue, imps) AS ecpm",
    )
