"""A daily CPM index adjusted for changes in site mix.

Log CPM is modelled as an intercept plus a site effect plus a date effect, fitted by ridge regression. Given the
date effects, each site effect has a closed form, so the site effects can be eliminated. This leaves one linear
system per report type with one unknown per calendar day, regardless of the number of sites and rows. Spark
aggregates this reduced system, and only the solve runs on the driver.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, collect_list, count

from reportlift.scratch import materialize

# Up to this many days, across all report types, the system is collected as a dense matrix of at most 32 MB.
MAX_DENSE_DAYS = 2_000
_SITES_PER_PRODUCT = 1_024


def daily_price_index(
    df: DataFrame, penalty: float = 5.0, max_dense_days: int = MAX_DENSE_DAYS
) -> DataFrame:
    """Compute the raw and site-adjusted CPM index for each report type and date."""
    site_days = (
        df.filter("cpm > 0 AND site IS NOT NULL AND date IS NOT NULL")
        .groupBy("report_type", "site", "date")
        .agg(F.expr("avg(ln(cpm)) AS y"))
    )
    site_days = materialize(site_days)
    daily_stats = _summarize_days(site_days)
    spark = df.sparkSession
    day_lookup = spark.createDataFrame(
        daily_stats.select(["report_type", "date", "day", "level"])
    )
    indexed_site_days = site_days.join(day_lookup, ["report_type", "date"])
    sites = indexed_site_days.groupBy("report_type", "site").agg(
        collect_list("day").alias("days"),
        (1 / (count("*") + penalty)).alias("damping"),
        F.expr("sum(y - level) AS deviation"),
    )

    site_counts = daily_stats["site_count"].to_numpy()
    offsets = daily_stats["mean"].to_numpy() - daily_stats["level"].to_numpy()
    solve = (
        _solve_directly if len(daily_stats) <= max_dense_days else _solve_iteratively
    )
    date_effects = solve(sites, site_counts + penalty, site_counts * offsets)

    index = daily_stats.select(["report_type", "date", "site_count"])
    index = index.append_column("raw_index", [np.exp(offsets)]).append_column(
        "price_index", [np.exp(date_effects)]
    )
    return spark.createDataFrame(index)


def _summarize_days(site_days: DataFrame) -> pa.Table:
    """Collect one indexed row per report type and date, with its mean and the report type's intercept, ``level``."""
    type_window = "OVER (PARTITION BY report_type)"
    daily_stats = (
        site_days.groupBy("report_type", "date")
        .agg(count("*").alias("site_count"), avg("y").alias("mean"))
        .withColumn(
            "level",
            F.expr(
                f"sum(site_count * mean) {type_window} / sum(site_count) {type_window}"
            ),
        )
        .toArrow()
    )
    return daily_stats.append_column("day", [np.arange(len(daily_stats))])


def _sum_by_day(sites: DataFrame, expr: str, num_days: int) -> np.ndarray:
    """Sum a SQL expression over each day's sites."""
    totals = (
        sites.selectExpr("explode(days) AS day", f"{expr} AS value")
        .groupBy("day")
        .sum("value")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), minlength=num_days)


def _solve_directly(
    sites: DataFrame, diagonal: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Build the dense system in one pass by summing per-partition matrices, then solve it on the driver."""
    size = len(diagonal)

    def build_partial_matrix(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrix = np.zeros((size, size))
        for batch in batches:
            for start in range(0, len(batch), _SITES_PER_PRODUCT):
                chunk = batch.slice(start, _SITES_PER_PRODUCT)
                incidence = np.zeros((len(chunk), size))
                incidence[
                    chunk["days"].value_parent_indices().to_numpy(),
                    chunk["days"].flatten().to_numpy(),
                ] = 1
                matrix += (incidence.T * chunk["damping"].to_numpy()) @ incidence
        nonzero_indices = np.flatnonzero(matrix)
        yield pa.record_batch(
            {"entry": nonzero_indices, "value": matrix.ravel()[nonzero_indices]}
        )

    entries = (
        sites.mapInArrow(build_partial_matrix, "entry bigint, value double")
        .groupBy("entry")
        .sum("value")
        .toArrow()
    )
    gram_matrix = np.bincount(
        entries[0].to_numpy(), entries[1].to_numpy(), minlength=size * size
    ).reshape(size, size)
    return np.linalg.solve(
        np.diag(diagonal) - gram_matrix,
        totals - _sum_by_day(sites, "damping * deviation", size),
    )


def _solve_iteratively(
    sites: DataFrame, diagonal: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Solve the system by matrix-free conjugate gradient, with one pass over the sites per matrix-vector product."""
    sites, size = materialize(sites), len(diagonal)

    def matvec(vector: np.ndarray) -> np.ndarray:
        @arrow_udf("double")
        def sum_by_site(days: pa.Array) -> pa.Array:
            site_indices = days.value_parent_indices().to_numpy()
            values = vector[days.flatten().to_numpy()]
            return pa.array(np.bincount(site_indices, values, minlength=len(days)))

        return diagonal * vector - _sum_by_day(
            sites.withColumn("total", sum_by_site("days")), "damping * total", size
        )

    return _conjugate_gradient(
        matvec, totals - _sum_by_day(sites, "damping * deviation", size), diagonal
    )


def _conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    preconditioner: np.ndarray,
    tolerance: float = 1e-12,
) -> np.ndarray:
    """Solve a positive definite system by conjugate gradient with a diagonal ``preconditioner``."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / preconditioner
    error = initial_error = residual @ direction
    # Allow extra iterations for rounding error; exact arithmetic would need at most one per unknown.
    for _ in range(10 * len(rhs) + 1):
        if error <= tolerance**2 * initial_error:
            return solution
        product = matvec(direction)
        step = error / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        previous_error = error
        error = residual @ (residual / preconditioner)
        direction = residual / preconditioner + error / previous_error * direction
    raise ArithmeticError("The price index did not converge")
