"""Suggest fixes for reports whose columns were renamed or are bound to the wrong field.

Most columns are bound correctly by name, so they serve as training data: a naive Bayes model learns each
field's value patterns, then scores every column of every file by its values.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    concat_ws,
    desc,
    expr,
    get,
    lit,
    log2,
    nullif,
    posexplode,
    regexp_replace,
    row_number,
    try_divide,
    when,
)

from reportlift.functions.numbers import parse_number
from reportlift.functions.text import build_terms_pattern
from reportlift.operators.headers import FIELD_TERMS, bind_columns, locate_headers
from reportlift.operators.records import parse_reports
from reportlift.schema import FIELDS
from reportlift.scratch import materialize, materialize_counted

_COLUMN_KEY = ["file_id", "position"]
_FILES_PER_TASK = 20_000

# Smoothing: the probability assigned to a feature that was never observed for a field.
_UNSEEN_SHARE = 1e-4
# Cells in the same column are highly correlated, so cap their effective sample size.
_MAX_EVIDENCE = 8
# Prior odds in favour of a field that matches the column name, for values that fit several fields.
_NAME_ODDS = 20
# An existing binding is suspect if its confidence falls below this threshold,
_MIN_BOUND_CONFIDENCE = 1e-4
# or if an unbound column has this many times the per-cell likelihood for the field.
_MAX_ALTERNATIVE_ADVANTAGE = 4


def suggest_bindings(lines: DataFrame, min_confidence: float = 0.3) -> DataFrame:
    """Suggest a column for each field that is 'unbound' or 'wrongly_bound' in a file.

    Only columns without a credible binding are suggested, each for at most one field. ``restores_load`` flags
    suggestions for the tag and impressions fields, without which a file loads no rows. If a title line was
    mistaken for the header, a suggested column may have a position but no name.
    """
    headers, count = materialize_counted(
        bind_columns(locate_headers(lines)).select("file_id", "names", "positions")
    )
    feature_counts = materialize(_count_cell_features(parse_reports(lines).records))
    n_partitions = max(
        lines.sparkSession.sparkContext.defaultParallelism,
        math.ceil(count / _FILES_PER_TASK),
    )
    column_scores = _score_columns(feature_counts, headers).repartition(
        n_partitions, "file_id"
    )
    # Materialized headers compress so well that Spark would underestimate their size and always broadcast them.
    headers = headers.repartition(n_partitions, "file_id").hint("shuffle_hash")
    candidates = _candidate_bindings(column_scores.join(headers, "file_id"))

    best = candidates.filter(col("confidence") >= min_confidence)
    for partition_col in ("position", "field_no"):
        rank_window = Window.partitionBy("file_id", partition_col).orderBy(
            desc("fit"), "field_no", "position"
        )
        best = best.withColumn("place", row_number().over(rank_window)).filter(
            "place = 1"
        )

    return (
        best.join(headers, "file_id")
        .withColumn("field", get(lit(list(FIELDS)), "field_no"))
        .selectExpr(
            "file_id",
            "field",
            "nvl2(positions[field_no], 'wrongly_bound', 'unbound') AS problem",
            "get(names, positions[field_no]) AS bound_column",
            "get(names, position) AS suggested_column",
            "position AS suggested_position",
            "confidence",
            "field IN ('debug', 'imps') AS restores_load",
        )
    )


def _cell_pattern(cell: Column, number: Column) -> Column:
    """Map a number to its format pattern and magnitude, a single word to itself, and other text to its pattern."""
    masked_digits = regexp_replace(cell, "[0-9][0-9,]*+", "9")
    return (
        when(
            number.isNotNull(),
            concat_ws(" ", masked_digits, log2(1 + F.abs(number)).try_cast("int")),
        )
        .when(cell.rlike(r"\A\p{L}++\z"), cell)
        .otherwise(regexp_replace(masked_digits, r"[\p{L}_][\p{L}_9]*+", "a"))
    )


def _count_cell_features(records: DataFrame) -> DataFrame:
    """Count each column's cells by two features: their pattern, and whether they equal the record's implied CPM.

    The second feature distinguishes CPM from RPM, which have similar value patterns.
    """

    def parse_field(field: str) -> Column:
        return parse_number(expr(f"get(cells, positions[{FIELDS.index(field)}])"))

    per_thousand = try_divide(lit(1000), parse_field("imps"))
    with_revenue = records.withColumns(
        {"scale": per_thousand, "revenue": nullif(parse_field("revenue"), lit(0))}
    )
    cells = with_revenue.select(
        "file_id", "scale", "revenue", posexplode("cells").alias("position", "cell")
    )

    cell = col("cell")
    number = when(cell.rlike(r"\A[-$]*+[0-9][0-9,.\h]*+[$%]?\z"), parse_number(cell))
    values = cells.filter(cell != "").withColumn("number", number)
    # The tolerance allows for both revenue and CPM being rounded to the cent.
    is_implied = "if(abs(number - revenue * scale) <= 0.006 * (1 + scale), '=implied', '=not implied')"
    counts = values.groupBy(
        *_COLUMN_KEY,
        _cell_pattern(cell, col("number")).alias("look"),
        expr(f"nvl2(revenue * scale, {is_implied}, NULL) AS arithmetic"),
    ).count()
    features = counts.selectExpr(
        *_COLUMN_KEY,
        "count",
        "stack(2, look, true, arithmetic, false) AS (trait, is_look)",
    )
    return features.filter("trait IS NOT NULL")


def _score_columns(feature_counts: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute each column's ``cell_count`` and ``fits``, the per-cell log-likelihood under each field."""
    bindings = headers.select(
        "file_id", posexplode("positions").alias("field_no", "position")
    )
    # Log-scale each column's feature counts so that a single huge file cannot dominate training.
    weights = [
        expr(f"sum(if(field_no = {idx}, log1p(count), 0)) AS {field}")
        for idx, field in enumerate(FIELDS)
    ]
    model = materialize(
        feature_counts.join(bindings.hint("merge"), _COLUMN_KEY)
        .groupBy("trait")
        .agg(*weights)
    )
    totals = model.agg(*map(F.sum, FIELDS)).first()

    cell_count = expr("sum(count) FILTER (WHERE is_look)")
    log_likelihoods = [
        expr(f"sum(count * ln(nvl({field}, 0) / {total or 1} + {_UNSEEN_SHARE}))")
        / cell_count
        for field, total in zip(FIELDS, totals, strict=True)
    ]
    by_column = feature_counts.join(model, "trait", "left").groupBy(*_COLUMN_KEY)
    return by_column.agg(
        cell_count.alias("cell_count"), array(*log_likelihoods).alias("fits")
    )


def _with_confidences(scores: DataFrame) -> DataFrame:
    """Replace ``name`` with ``confidences``: each field's posterior probability given the column's name and values."""
    odds = [
        when(
            col("name").rlike(build_terms_pattern(*FIELD_TERMS[field])), _NAME_ODDS
        ).otherwise(1)
        * expr(f"exp(least(cell_count, {_MAX_EVIDENCE}) * fits[{idx}])")
        for idx, field in enumerate(FIELDS)
    ]
    probs = expr(
        "aggregate(odds, 0D, (total, one) -> total + one, total -> transform(odds, one -> one / total))"
    )
    return (
        scores.withColumn("odds", array(*odds))
        .withColumn("confidences", probs)
        .drop("name", "odds")
    )


def _candidate_bindings(scores: DataFrame) -> DataFrame:
    """Return the (column, field) pairs in which neither side has a credible binding.

    A file's column count is limited to what fits on one line, so its columns are compared within one task. All
    window functions share one sort of one row per column, and only the few unresolved columns are exploded by field.
    """
    file_window = Window.partitionBy("file_id")
    field_indices = range(len(FIELDS))
    # Header columns always count, however sparse. Positions beyond the header count as columns only if they are
    # usually populated, which happens when a title line was mistaken for the header.
    is_dense = 2 * col("cell_count") >= F.max("cell_count").over(file_window)
    is_alternative = "is_real AND array_position(positions, position) = 0"
    alternative_scores = [
        expr(f"max(if(is_rival, fits[{idx}], NULL))").over(file_window)
        for idx in field_indices
    ]

    def build_credible_bit_sql(idx: int) -> str:
        return f"""if(
            positions[{idx}] <=> position AND confidences[{idx}] >= {_MIN_BOUND_CONFIDENCE}D
            AND nvl(rival_fits[{idx}] - fits[{idx}], 0) < {math.log(_MAX_ALTERNATIVE_ADVANTAGE)}D, {1 << idx}, 0
        )"""

    with_names = scores.selectExpr(
        "*", "get(names, position) AS name", "position < size(names) AS in_header"
    )
    return (
        _with_confidences(with_names.drop("names"))
        .withColumn("is_real", col("in_header") | is_dense)
        .withColumn("is_rival", expr(is_alternative))
        .withColumn("rival_fits", array(*alternative_scores))
        .withColumn(
            "served_fields",
            expr(" + ".join(map(build_credible_bit_sql, field_indices))),
        )
        .withColumn("settled_fields", bit_or("served_fields").over(file_window))
        .filter("is_real AND served_fields = 0")
        .selectExpr("*", "posexplode(fits) AS (field_no, fit)")
        .filter("getbit(settled_fields, field_no) = 0")
        .selectExpr(
            *_COLUMN_KEY, "field_no", "fit", "confidences[field_no] AS confidence"
        )
    )
