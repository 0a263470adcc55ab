"""Reweight arms to the same placement mix, to expose differences caused by placement alone."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, struct, xxhash64

from reportlift.config import DEFAULT_EXPERIMENT, ExperimentSettings
from reportlift.operators.experiments import (
    PEAK,
    arm_delta,
    both_qualify,
    keep_paired,
    pivot_arms,
)
from reportlift.operators.skew import join_summary
from reportlift.operators.variants import variant_totals
from reportlift.schema import ARMS, PLACEMENT, TEST_KEY
from reportlift.scratch import materialize

MAX_CELLS_PER_TASK = 1_000_000
_CPM_TOTALS = {"sum": "cpm_sum", "count": "cpm_count"}


def site_adjusted_lift(
    rows: DataFrame, settings: ExperimentSettings = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Compare mean CPM over the sites that both arms ran on, using the same site weights for both arms."""
    metrics = {**_CPM_TOTALS, **PEAK}
    sites = pivot_arms(
        variant_totals(rows, ["site"]), metrics, ["site"], settings
    ).withColumn(
        "weight",
        expr(
            "if(default_count > 0 AND active_count > 0, default_count + active_count, NULL)"
        ),
    )
    arm_aggs = [
        expr(agg_sql)
        for arm in ARMS
        for agg_sql in (
            f"max({arm}_peak_imps) AS {arm}_peak_imps",
            f"sum(weight * try_divide({arm}_sum, {arm}_count)) / sum(weight) AS {arm}_cpm",
            f"try_divide(sum({arm}_sum), sum({arm}_count)) AS {arm}_plain",
        )
    ]
    tests = sites.groupBy(*TEST_KEY).agg(
        count("weight").alias("shared_sites"), *arm_aggs
    )
    return tests.filter(
        both_qualify(settings.min_imps) & (col("shared_sites") > 0)
    ).select(
        *TEST_KEY,
        "shared_sites",
        "default_cpm",
        "active_cpm",
        arm_delta("cpm").alias("adjusted_delta_pct"),
        arm_delta("plain"),
    )


def raked_cpm_lift(
    rows: DataFrame,
    iterations: int = 10,
    settings: ExperimentSettings = DEFAULT_EXPERIMENT,
    max_cells_per_task: int = MAX_CELLS_PER_TASK,
) -> DataFrame:
    """Compare mean CPM after raking (iterative proportional fitting) both arms to their pooled placement mix.

    Each iteration rescales each arm's weights by site, then size, then format, so that the marginal totals
    match the pooled row counts. Rows with the same placement always share a weight, so they are raked as one
    cell. Tests with at most ``max_cells_per_task`` cells are raked in one task; larger ones by repeated aggregation.
    """
    variant_cells = variant_totals(rows.filter("cpm IS NOT NULL"), PLACEMENT)
    cells = keep_paired(
        pivot_arms(variant_cells, _CPM_TOTALS, PLACEMENT, settings), rows, settings
    ).fillna(0)
    cells = materialize(
        cells.withColumns(
            {f"{arm}_weight": expr(f"double({arm}_count)") for arm in ARMS}
        )
    )

    test_sizes = cells.groupBy(*TEST_KEY).count()
    cell_count, max_test_size = (
        test_sizes.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    # Batches are hash-partitioned across tasks, so use several per core to reduce skew.
    num_batches = max(
        4 * rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(cell_count / max_cells_per_task),
    )
    if max_test_size <= max_cells_per_task:
        raked = _rake_in_tasks(cells, iterations, num_batches)
    else:
        large = materialize(test_sizes.filter(col("count") > max_cells_per_task))
        raked = _rake_in_tasks(
            cells.join(large, list(TEST_KEY), "left_anti"), iterations, num_batches
        ).unionByName(
            _rake_by_aggregation(
                cells.join(large, list(TEST_KEY), "left_semi"), iterations
            )
        )

    weighted_means = [
        expr(
            f"try_divide(sum({arm}_weight * try_divide({arm}_sum, {arm}_count)), sum({arm}_weight)) AS {arm}_cpm"
        )
        for arm in ARMS
    ]
    return (
        raked.groupBy(*TEST_KEY)
        .agg(*weighted_means)
        .dropna()
        .select("*", arm_delta("cpm"))
    )


def _rake_in_tasks(cells: DataFrame, iterations: int, num_batches: int) -> DataFrame:
    """Hash cells into batches by test key and rake each batch in memory within a single task."""

    def rake_batch(table: pa.Table) -> pa.Table:
        def encode_subgroups(group_ids: np.ndarray, column: str) -> np.ndarray:
            encoded = (
                table[column].combine_chunks().dictionary_encode(null_encoding="encode")
            )
            return np.unique(
                group_ids * len(encoded.dictionary) + encoded.indices.to_numpy(),
                return_inverse=True,
            )[1]

        test_ids = encode_subgroups(
            encode_subgroups(np.zeros(len(table), np.int64), "report_type"), "test_key"
        )
        margins = [encode_subgroups(test_ids, dimension) for dimension in PLACEMENT]
        row_counts = sum(table[f"{arm}_count"].to_numpy() for arm in ARMS)
        targets = [np.bincount(margin, row_counts) for margin in margins]
        for column in (f"{arm}_weight" for arm in ARMS):
            weights = table[column].to_numpy()
            for margin, target in list(zip(margins, targets, strict=True)) * iterations:
                current = np.bincount(margin, weights)
                weights = weights * (target / np.where(current > 0, current, 1))[margin]
            table = table.set_column(
                table.column_names.index(column), column, pa.array(weights)
            )
        return table

    batched = cells.withColumn("batch", pmod(xxhash64(*TEST_KEY), lit(num_batches)))
    return (
        batched.groupBy("batch").applyInArrow(rake_batch, batched.schema).drop("batch")
    )


def _rake_by_aggregation(cells: DataFrame, iterations: int) -> DataFrame:
    """Rake tests of any size, using one aggregation and one join per rescaling step."""
    factors = [
        expr(
            f"nvl(try_divide(sum(default_count + active_count), sum({arm}_weight)), 0) AS {arm}_factor"
        )
        for arm in ARMS
    ]
    weight_updates = {
        f"{arm}_weight": expr(f"{arm}_weight * {arm}_factor") for arm in ARMS
    }
    for dimension in PLACEMENT * iterations:
        keyed = cells.withColumn("margin", struct(*TEST_KEY, dimension))
        scaled = join_summary(
            keyed, keyed.groupBy("margin").agg(*factors), ["margin"]
        ).withColumns(weight_updates)
        cells = materialize(scaled.select(*cells.columns))
    return cells
