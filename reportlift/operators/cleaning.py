"""Clean, validate and qualify parsed records, and compute per-file load statistics.

A record is *skipped* if its tag has too little traffic in its own file, *rejected* if it qualifies but fails
type validation, and *inserted* otherwise. Identical records may be legitimate, so they are not deduplicated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from reportlift.config import MIN_IMPS, STRICT_DATE_FORMATS
from reportlift.functions.dates import parse_date
from reportlift.functions.numbers import fits_bigint, is_finite, parse_number
from reportlift.operators.skew import with_shuffle_hint
from reportlift.schema import COUNTS, FIELDS, METRICS, REPORT_COLUMNS, TEXTS

ROW_COUNTS = ("total_rows", "inserted_rows", "skipped_rows", "rejected_rows")
_FILE_TAG = ["file_id", "debug"]


def parse_numbers(records: DataFrame) -> DataFrame:
    """Parse the six metric columns from strings to doubles."""
    return records.withColumns(
        {metric: parse_number(col(metric)) for metric in METRICS}
    )


def validate_records(
    records: DataFrame, date_formats: Sequence[str] = STRICT_DATE_FORMATS
) -> DataFrame:
    """Parse string fields into their target types and flag the records that fail validation.

    Empty strings become null and unparseable numbers 0. ``bad_field`` names the first invalid field, and
    ``raw`` holds the record's original values; both are null for a valid record. Materialize a large
    result before filtering on ``bad_field``, or Spark parses every cell a second time for the filter.
    """
    with_raw = records.selectExpr("*", *[f"{field} AS raw_{field}" for field in FIELDS])
    text_columns = {field: expr(f"nullif({field}, '')") for field in TEXTS}
    typed = parse_numbers(with_raw).withColumns(
        {"date": parse_date(col("date"), date_formats), **text_columns}
    )

    bad_field = when(expr("date IS NULL AND raw_date != ''"), "date")
    for metric in METRICS:
        is_valid = fits_bigint if metric in COUNTS else is_finite
        bad_field = bad_field.when(~is_valid(col(metric)), metric)
    raw_fields_sql = ", ".join(f"raw_{field} AS {field}" for field in FIELDS)
    return typed.withColumn("bad_field", bad_field).selectExpr(
        *records.columns,
        "bad_field",
        f"if(bad_field IS NULL, NULL, struct({raw_fields_sql})) AS raw",
    )


def count_records_by_tag(validated: DataFrame, min_imps: int = MIN_IMPS) -> DataFrame:
    """Count validated records per file and exact tag, and flag whether the tag ``qualifies`` in that file.

    A tag qualifies if any of its records, even an invalid one, has more than ``min_imps`` impressions.
    """
    exceeds_min_imps = col("imps") > min_imps
    tag_counts = validated.groupBy(*_FILE_TAG).agg(
        F.min(when(exceeds_min_imps, col("record_no"))).alias("first_record_no"),
        count_if(exceeds_min_imps).alias("busy_records"),
        count("*").alias("record_count"),
        count("bad_field").alias("invalid_records"),
    )
    return tag_counts.withColumn(
        "qualifies", expr("debug IS NOT NULL AND busy_records > 0")
    )


def qualify_file_variants(tag_counts: DataFrame) -> DataFrame:
    """List each file's qualified tags, with their first record above the impression threshold and record counts."""
    return tag_counts.filter("qualifies").select(
        *_FILE_TAG, "first_record_no", "busy_records", "record_count"
    )


def keep_qualified_rows(records: DataFrame, tag_counts: DataFrame) -> DataFrame:
    """Keep all records, even low-traffic ones, whose tag qualifies in their file, and add the tag's counts."""
    return records.join(tag_counts.filter("qualifies"), _FILE_TAG)


def valid_rows(validated: DataFrame) -> DataFrame:
    """Cast the valid records to the report schema. Requires ``ingest_timestamp`` and ``report_type``."""
    columns = [
        f"cast({name} AS {data_type}) AS {name}"
        for name, data_type in REPORT_COLUMNS.items()
    ]
    return validated.filter("bad_field IS NULL").selectExpr(*columns)


def invalid_records(validated: DataFrame) -> DataFrame:
    """Return the invalid records with their original values, ``bad_field`` and its raw text in ``bad_value``."""
    bad_value_cases = " ".join(f"WHEN '{field}' THEN raw.{field}" for field in FIELDS)
    invalid = validated.filter("bad_field IS NOT NULL").drop(*FIELDS)
    return invalid.selectExpr(
        "*", "raw.*", f"CASE bad_field {bad_value_cases} END AS bad_value"
    ).drop("raw")


def with_load_stats(files: DataFrame, tag_counts: DataFrame) -> DataFrame:
    """Add each file's four row counts and its qualified tags, in the order in which they qualified."""
    tags_sql = "collect_list(struct(first_record_no, debug)) FILTER (WHERE qualifies)"
    stats = tag_counts.groupBy("file_id").agg(
        expr("sum(record_count) AS total_rows"),
        expr(
            "sum(record_count - invalid_records) FILTER (WHERE qualifies) AS inserted_rows"
        ),
        expr("sum(record_count) FILTER (WHERE NOT qualifies) AS skipped_rows"),
        expr("sum(invalid_records) FILTER (WHERE qualifies) AS rejected_rows"),
        expr(f"sort_array({tags_sql}).debug AS qualified_variants"),
    )
    return files.join(with_shuffle_hint(stats), "file_id", "left").selectExpr(
        *files.columns,
        *[f"coalesce({column}, 0) AS {column}" for column in ROW_COUNTS],
        "coalesce(qualified_variants, array()) AS qualified_variants",
    )
