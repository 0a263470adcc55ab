"""Detect duplicate loads and upsert restated data. A load is the set of rows that share an ingest timestamp."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, max_by, xxhash64

from reportlift.operators.skew import join_summary
from reportlift.schema import FIELDS, LOAD_KEY
from reportlift.scratch import materialize

_DATED_SLICE = ("report_type", "date", "debug", "site")
# The upsert key. Undated rows never replace earlier data, so they are also keyed by their load.
_SLICE = (*_DATED_SLICE, "undated_load")


def find_duplicate_loads(rows: DataFrame) -> DataFrame:
    """List every load with the timestamp of the earliest load that has the same multiset of rows.

    Loads are fingerprinted by their row count and by sums over 126 bits of row hashes. The sums are
    order-independent and support partial aggregation, so raw rows are never shuffled, however large a load is.
    """
    # xxhash64 skips nulls, so without a null mask a value shifted to an adjacent column would hash the same.
    null_mask = " + ".join(
        f"if({field} IS NULL, {2**bit}, 0)" for bit, field in enumerate(FIELDS)
    )
    hashed = rows.withColumns(
        {
            f"hash_{seed}": xxhash64(lit(seed), expr(null_mask), *FIELDS)
            for seed in (1, 2)
        }
    )
    # 21-bit segments can be summed over trillions of rows without overflow.
    checksums = [
        expr(
            f"sum(shiftright(hash_{seed}, {shift}) & {2**21 - 1}) AS sum_{seed}_{shift}"
        )
        for seed in (1, 2)
        for shift in (0, 21, 42)
    ]
    loads = materialize(
        hashed.groupBy(*LOAD_KEY).agg(count("*").alias("row_count"), *checksums)
    )

    fingerprint_columns = loads.drop("ingest_timestamp").columns
    first_loads = loads.groupBy(*fingerprint_columns).agg(
        F.min("ingest_timestamp").alias("first_loaded_at")
    )
    return join_summary(loads, first_loads, fingerprint_columns).selectExpr(
        *LOAD_KEY,
        "row_count",
        "first_loaded_at",
        "ingest_timestamp = first_loaded_at AS kept",
    )


def upsert_latest_loads(
    stored: DataFrame, incoming: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert incoming rows into stored rows, keeping the latest load per report type, date, tag and site.

    Returns the merged rows and the ``(report_type, date)`` pairs in which incoming rows were retained. If a
    load appears in both inputs, its stored rows take precedence, which makes the upsert idempotent.
    """
    rows = stored.withColumn("is_stored", lit(1)).unionByName(
        incoming.withColumn("is_stored", lit(0))
    )
    versioned = rows.filter("ingest_timestamp IS NOT NULL").selectExpr(
        *stored.columns,
        "if(date IS NULL, ingest_timestamp, NULL) AS undated_load",
        "2 * unix_micros(ingest_timestamp) + is_stored AS version",
    )
    version_aggs = [
        expr("max(version) AS latest"),
        expr("min(version) < max(version) AS is_restated"),
    ]
    slices = materialize(versioned.groupBy(*_SLICE).agg(*version_aggs))

    # Keep the join key as plain columns to avoid shuffling a second copy of it with each row. Only slices with
    # multiple loads are joined; their number grows with the history, so they are never broadcast.
    restated = slices.filter("is_restated").hint("merge").alias("restated")
    is_superseded = " AND ".join(
        ["version < latest", *[f"stated.{key} <=> restated.{key}" for key in _SLICE]]
    )
    merged = (
        versioned.alias("stated")
        .join(restated, expr(is_superseded), "left_anti")
        .select(*stored.columns)
    )
    changed_partitions = (
        slices.filter("latest % 2 = 0").select("report_type", "date").distinct()
    )
    return merged, changed_partitions


def latest_totals(rows: DataFrame, **aggs: Column) -> DataFrame:
    """Aggregate only the latest load per report type, date, tag and site, ignoring superseded and duplicate loads."""
    loads = rows.groupBy(*_DATED_SLICE, "ingest_timestamp").agg(
        *[agg.alias(name) for name, agg in aggs.items()]
    )
    return loads.groupBy(*_DATED_SLICE).agg(
        *[max_by(name, "ingest_timestamp").alias(name) for name in aggs]
    )
