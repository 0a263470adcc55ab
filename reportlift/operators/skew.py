"""Skew-resistant joins, row numbering and running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from reportlift.scratch import materialize, materialize_counted

# At these limits, a hash table of a few numeric or short string columns takes tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_KEYS = 250_000
# Up to this many rows, a broadcast is cheaper than a shuffle even if the other side is no larger.
SMALL_ROW_COUNT = 5_000

# Functions that combine a partition's running aggregate with the offset from the preceding partitions.
_COMBINE = {
    "sum": lambda local_total, offset: coalesce(
        local_total + offset, local_total, offset
    ),
    "min": least,
    "max": greatest,
}


def join_summary(
    rows: DataFrame, summary_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a summary that has one row per key, letting Spark split skewed partitions.

    Adaptive query execution only splits a skewed join when both sides come directly from a shuffle. An
    aggregate is already partitioned by its keys and would not be shuffled again, so it is rebalanced first.
    """
    return rows.join(summary_df.hint("rebalance"), list(join_keys), how)


def broadcast_if_small(
    rows: DataFrame, row_count: int, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is at most ``max_rows``."""
    return broadcast(rows) if row_count <= max_rows else rows


def with_shuffle_hint(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that both sides are shuffled.

    Spark estimates size from compressed files and could otherwise broadcast millions of highly compressible rows.
    """
    return rows.hint("merge")


def broadcast_or_shuffle(
    rows: DataFrame, row_count: int, max_rows: int = SMALL_ROW_COUNT
) -> DataFrame:
    """Like ``broadcast_if_small``, but force a shuffle join above ``max_rows``, regardless of file size.

    A shuffle hash join is used to avoid sorting as long as the rows per core fit in a small hash table.
    """
    if row_count <= max_rows:
        return broadcast(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.hint("shuffle_hash")
        if row_count <= num_cores * MAX_BROADCAST_KEYS
        else with_shuffle_hint(rows)
    )


def materialize_lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize a narrow numeric lookup table and add a broadcast hint if it is small enough."""
    return broadcast_if_small(*materialize_counted(rows))


def with_running_totals(
    rows: DataFrame,
    order: Sequence[Column | str],
    group: Sequence[str] = (),
    ties: Sequence[Column | str] = (),
    **aggregations: tuple[str, Column],
) -> DataFrame:
    """Add running totals per group, or over all rows, without sorting a whole group in one task.

    Each keyword maps an output column to an aggregate (``"sum"``, ``"min"`` or ``"max"``) and its input
    expression. Rows are range-partitioned evenly. Each partition computes its own running totals and is
    offset by the totals of the preceding partitions, which needs only one row per partition and group.
    ``order`` should be unique within a group, since equal keys cannot be split across partitions. ``ties`` lists
    tie-breaker columns. These may be wide, as they are excluded from the sample used to choose range boundaries.
    """
    partitioned_df = materialize(
        rows.repartitionByRange(*group, *order).withColumns(
            {
                "_group": struct(lit(0).alias("_all"), *group),
                "_range": spark_partition_id(),
            }
        )
    )
    offset_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order, *ties)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    partition_aggs = []
    offset_cols = []
    running_cols = []
    for name, (agg_func, value) in aggregations.items():
        agg_expr = call_function(agg_func, value)
        partition_aggs.append(agg_expr.alias(name))
        offset_cols.append(
            call_function(agg_func, col(name))
            .over(offset_window)
            .alias(f"_before_{name}")
        )
        running_cols.append(
            _COMBINE[agg_func](
                agg_expr.over(local_window), col(f"_before_{name}")
            ).alias(name)
        )

    offsets_df = (
        partitioned_df.groupBy("_group", "_range")
        .agg(*partition_aggs)
        .select("_group", "_range", *offset_cols)
    )
    return partitioned_df.join(offsets_df, ["_group", "_range"]).select(
        *rows.columns, *running_cols
    )


def with_position(
    rows: DataFrame,
    order: Sequence[Column | str],
    group: Sequence[str] = (),
    ties: Sequence[Column | str] = (),
) -> DataFrame:
    """Add ``position``, a 1-based row number within each group or over all rows."""
    return with_running_totals(rows, order, group, ties, position=("sum", lit(1)))
