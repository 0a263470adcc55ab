"""Aggregate report rows by variant: report type, test key and label, ignoring tag spacing.

Rows are first aggregated by raw tag, so tags are parsed once per group instead of once per row. The
partial aggregates of tags that identify the same variant are then merged. Both steps use map-side
aggregation, so a hot tag does not skew the shuffle.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from reportlift.config import MIN_IMPS
from reportlift.functions.tags import is_variant_tag, split_variant_tag
from reportlift.schema import RATES, VARIANT_KEY
from reportlift.scratch import materialize


class Measure(NamedTuple):
    """An SQL aggregate over report rows, and the aggregate function that merges its partial results."""

    over_rows: str
    merged_by: str = "sum"


def _exact_sum(column: str) -> Measure:
    """Sum a count column as a decimal to avoid overflow, summing its 32-bit halves as integers for speed."""
    return Measure(
        f"cast(sum({column} >> 32) AS decimal(19)) * 4294967296 + sum({column} & 4294967295)"
    )


def as_count(sum_expr: str) -> str:
    """Return SQL that casts an exact sum to bigint, yielding null on overflow."""
    return f"try_cast({sum_expr} AS bigint)"


# Spark prunes the measures that a query does not use.
MEASURES = {
    "row_count": Measure("count(*)"),
    "peak_imps": Measure("max(imps)", "max"),
    "total_imps": _exact_sum("imps"),
    "total_clicks": _exact_sum("clicks"),
    "total_revenue": Measure("sum(revenue)"),
    **{f"{rate}_sum": Measure(f"sum({rate})") for rate in RATES},
    **{f"{rate}_count": Measure(f"count({rate})") for rate in RATES},
    "first_seen": Measure("min(date)", "min"),
    "last_seen": Measure("max(date)", "max"),
}


def drop_untagged(df: DataFrame) -> DataFrame:
    """Drop rows with a null tag."""
    return df.filter("debug IS NOT NULL")


def split_tags(df: DataFrame) -> DataFrame:
    """Add ``test_key`` and ``variant_label``, which are null where the tag lacks them."""
    test_key, variant_label = split_variant_tag(col("debug"))
    return df.withColumns({"test_key": test_key, "variant_label": variant_label})


def with_variant(df: DataFrame) -> DataFrame:
    """Filter to rows with a valid variant tag and add ``test_key`` and ``variant_label``."""
    variants_df = split_tags(df.filter(is_variant_tag(col("debug"))))
    # Neither key is null here. Making them non-nullable stops joins from pushing a null check and the split into the scan.
    return variants_df.fillna("", ["test_key", "variant_label"])


def tag_totals(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    measures: Mapping[str, Measure] = MEASURES,
) -> DataFrame:
    """Aggregate batch or streaming report rows by report type, raw tag and ``group_cols``."""
    agg_exprs = [
        expr(f"{measure.over_rows} AS {name}") for name, measure in measures.items()
    ]
    return df.groupBy("report_type", "debug", *group_cols).agg(*agg_exprs)


def merge_totals(
    totals_df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure] = MEASURES,
) -> DataFrame:
    """Merge partial aggregates into one row per key."""
    merge_exprs = [
        expr(f"{measure.merged_by}({name}) AS {name}")
        for name, measure in measures.items()
    ]
    return totals_df.groupBy(*keys).agg(*merge_exprs)


def variant_totals(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    measures: Mapping[str, Measure] = MEASURES,
) -> DataFrame:
    """Aggregate report rows by variant and ``group_cols``, without applying the traffic threshold."""
    return merge_totals(
        with_variant(tag_totals(df, group_cols, measures)),
        (*VARIANT_KEY, *group_cols),
        measures,
    )


def with_mean_rates(totals_df: DataFrame) -> DataFrame:
    """Add ``avg_ctr``, ``avg_rpm`` and ``avg_cpm`` as row means, not weighted by impressions."""
    return totals_df.selectExpr(
        "*", *[f"try_divide({rate}_sum, {rate}_count) AS avg_{rate}" for rate in RATES]
    )


def filter_qualified_variants(
    totals_df: DataFrame, min_imps: int = MIN_IMPS
) -> DataFrame:
    """Keep variants with at least one row above ``min_imps``; the threshold applies per row, not to the total."""
    return totals_df.filter(col("peak_imps") > min_imps)


def variant_metrics(df: DataFrame, min_imps: int = MIN_IMPS) -> DataFrame:
    """Aggregate all rows of each qualified variant. ``debug`` is its lexicographically smallest raw tag."""
    totals_df = variant_totals(
        df, measures={**MEASURES, "spelling": Measure("debug", "min")}
    )
    return with_mean_rates(filter_qualified_variants(totals_df, min_imps)).selectExpr(
        *VARIANT_KEY,
        "spelling AS debug",
        "row_count",
        "peak_imps",
        *[
            f"{as_count(column)} AS {column}"
            for column in ("total_imps", "total_clicks")
        ],
        *[f"avg_{rate}" for rate in RATES],
        "total_revenue",
        "first_seen",
        "last_seen",
    )


def qualify_history_variants(df: DataFrame, min_imps: int = MIN_IMPS) -> DataFrame:
    """Return the distinct variant tags that have a row above ``min_imps``, with their variant keys."""
    qualified_tags_df = (
        df.filter(col("imps") > min_imps).select("report_type", "debug").distinct()
    )
    return with_variant(qualified_tags_df).select(*VARIANT_KEY, "debug")


def join_qualified_variants(df: DataFrame, min_imps: int = MIN_IMPS) -> DataFrame:
    """Return all rows of qualified variants, including low-traffic rows, with their test key and label."""
    tags_df = with_variant(tag_totals(df))
    variant_peaks_df = tags_df.withColumn(
        "peak_imps", F.max("peak_imps").over(Window.partitionBy(*VARIANT_KEY))
    )
    qualified_tags_df = materialize(
        filter_qualified_variants(variant_peaks_df, min_imps).select(
            *VARIANT_KEY, "debug"
        )
    )
    return df.join(qualified_tags_df, ["report_type", "debug"]).select(
        *df.columns, "test_key", "variant_label"
    )


def tag_catalogue(df: DataFrame) -> DataFrame:
    """List each stored tag with its test key, label, row count and the number of raw tags for its variant."""
    tags_df = split_tags(tag_totals(drop_untagged(df)))
    # Give each non-variant tag its own window partition to avoid skew on the null key.
    variant_window = Window.partitionBy(
        *VARIANT_KEY, expr("nvl2(test_key, NULL, debug)")
    )
    spelling_count = when(
        col("test_key").isNotNull(), count("*").over(variant_window)
    ).alias("spellings")
    return tags_df.select(
        "report_type", "debug", "test_key", "variant_label", "row_count", spelling_count
    )
