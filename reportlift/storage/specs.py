"""Schema and layout definitions for all dataset tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from reportlift.schema import (
    FIELDS,
    LOAD_KEY,
    RATES,
    REPORT_COLUMNS,
    REPORT_TABLES,
    TEST_KEY,
    VARIANT_KEY,
)

# Hidden ``partition_by`` column that hashes the test key, so updating a few tests rewrites only a few partitions.
TEST_BUCKET, TEST_BUCKETS = "test_bucket", 16


@dataclass(frozen=True)
class TableSpec:
    """The schema and physical layout of a table.

    Attributes:
        name: Table name in the dataset's database, also used as its directory name.
        columns: Column names and types, in order.
        partition_by: Low-cardinality partition column, such as a date.
        cluster_by: Columns by which each file is sorted, to enable data skipping.
        required: Non-nullable columns.
        key: Primary key columns, used for upserts.
        logs_changes: Whether every change is recorded in the dataset's change log.
    """

    name: str
    columns: Mapping[str, str]
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    logs_changes: bool = False

    @property
    def stored_columns(self) -> Mapping[str, str]:
        """The stored columns, including the hidden bucket column if there is one."""
        return (
            {**self.columns, TEST_BUCKET: "int"}
            if self.partition_by == TEST_BUCKET
            else self.columns
        )

    @property
    def partition_value(self) -> str | None:
        """The SQL expression for a row's partition value, or None if the table is unpartitioned."""
        return (
            f"pmod(xxhash64(test_key), {TEST_BUCKETS})"
            if self.partition_by == TEST_BUCKET
            else self.partition_by
        )


def _columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


REPORTS = {
    report_type: TableSpec(
        name,
        REPORT_COLUMNS,
        "date",
        ("debug", "site"),
        required=LOAD_KEY,
        logs_changes=True,
    )
    for report_type, name in REPORT_TABLES.items()
}

# Qualified records that failed validation against the report schema, with their raw field values.
QUARANTINE = TableSpec(
    "quarantine",
    {
        "ingest_timestamp": "timestamp",
        **_columns_of_type("string", "report_type", "source_kind", "source_id"),
        "record_no": "bigint",
        **_columns_of_type("string", "bad_field", "bad_value", *FIELDS),
    },
)

# Ingestion outcome per source (a thread, message, path, file or import): 'loaded', 'failed' or 'no_report'.
LEDGER = TableSpec(
    "ledger",
    {
        **_columns_of_type("string", "source_kind", "source_id"),
        "run_time": "timestamp",
        **_columns_of_type(
            "string", "outcome", "error", "message_id", "filename", "report_type"
        ),
        **_columns_of_type(
            "bigint", "total_rows", "inserted_rows", "skipped_rows", "rejected_rows"
        ),
        "qualified_variants": "array<string>",
    },
)

# Timestamps of the triggers that have already been processed.
HANDLED_TRIGGERS = TableSpec("handled_triggers", {"fired_at": "timestamp"})

# Ready events, consumed by a relay or a streaming query.
OUTBOX = TableSpec(
    "outbox",
    {
        "event_id": "bigint",
        "published_at": "timestamp",
        "body": "string",
        **_columns_of_type("bigint", "piece", "pieces"),
    },
)

_TOTALS_COLUMNS = {
    **_columns_of_type("bigint", "row_count", "peak_imps"),
    **_columns_of_type("decimal(38, 0)", "total_imps", "total_clicks"),
    **_columns_of_type("double", "total_revenue", *[f"{rate}_sum" for rate in RATES]),
    **_columns_of_type("bigint", *[f"{rate}_count" for rate in RATES]),
    **_columns_of_type("date", "first_seen", "last_seen"),
}

# Mergeable daily and all-time aggregates per variant, plus the external loads and logged changes merged into them.
VARIANT_DAYS = TableSpec(
    "variant_days",
    {
        **_columns_of_type("string", *VARIANT_KEY),
        "date": "date",
        **_TOTALS_COLUMNS,
        "month": "date",
    },
    partition_by="month",
    cluster_by=VARIANT_KEY,
    key=(*VARIANT_KEY, "date"),
)
VARIANT_TOTALS = TableSpec(
    "variant_totals",
    {**_columns_of_type("string", *VARIANT_KEY), **_TOTALS_COLUMNS},
    TEST_BUCKET,
    cluster_by=("test_key",),
)
MERGED_CHANGES = TableSpec("merged_changes", {"name": "string"})
MERGED_LOADS = TableSpec(
    "merged_loads", {"report_type": "string", "ingest_timestamp": "timestamp"}
)

# Mergeable aggregates per raw tag, used by the streaming job to recompute the tests that changed.
TAG_TOTALS = TableSpec(
    "tag_totals",
    {**_columns_of_type("string", *VARIANT_KEY, "debug"), **_TOTALS_COLUMNS},
    partition_by=TEST_BUCKET,
    cluster_by=("test_key",),
    key=("report_type", "debug"),
)

# Materialized copy of the A/B test view.
TEST_RESULTS = TableSpec(
    "test_results",
    {
        **_columns_of_type("string", *TEST_KEY),
        **_columns_of_type("date", "first_seen", "last_seen"),
        **_columns_of_type("bigint", "variant_count", "default_imps", "active_imps"),
        **_columns_of_type("bigint", "default_peak_imps", "active_peak_imps"),
        **{
            column: "double"
            for metric in (*RATES, "revenue")
            for column in (
                f"default_{metric}",
                f"active_{metric}",
                f"{metric}_delta_pct",
            )
        },
        "has_significant_delta": "boolean",
    },
    partition_by=TEST_BUCKET,
    cluster_by=("test_key",),
    key=TEST_KEY,
)

# The latest result for each test referenced by a ready event.
VERDICTS = TableSpec(
    "verdicts",
    {
        **_columns_of_type("string", *TEST_KEY),
        "event_count": "bigint",
        "last_published_at": "timestamp",
        "listed": "boolean",
        "cpm_delta_pct": "double",
        "has_significant_delta": "boolean",
    },
    partition_by=TEST_BUCKET,
    cluster_by=("test_key",),
    key=TEST_KEY,
)

SITE_DAYS = TableSpec(
    "site_days",
    {
        "report_type": "string",
        "date": "date",
        "site": "string",
        **_columns_of_type("bigint", "row_count", "imps", "clicks"),
        "revenue": "double",
        "late_rows": "bigint",
        "last_ingest": "timestamp",
        "month": "date",
    },
    partition_by="month",
    cluster_by=("date", "site"),
    key=("report_type", "date", "site"),
)

# HyperLogLog sketches of the distinct sites, tags and placements in each month's reports.
MONTHLY_REACH = TableSpec(
    "monthly_reach",
    {
        **_columns_of_type("string", "report_type", "period"),
        "row_count": "bigint",
        **_columns_of_type("binary", "sites", "tags", "placements"),
    },
    key=("report_type", "period"),
)

# Core tables are created on deployment; the others are created lazily on first use.
CORE_TABLES = (*REPORTS.values(), QUARANTINE, LEDGER, OUTBOX)
DERIVED_TABLES = (
    VARIANT_DAYS,
    VARIANT_TOTALS,
    TAG_TOTALS,
    TEST_RESULTS,
    VERDICTS,
    SITE_DAYS,
    MONTHLY_REACH,
)
PROGRESS_TABLES = (HANDLED_TRIGGERS, MERGED_CHANGES, MERGED_LOADS)
SPECS_BY_NAME = {
    spec.name: spec for spec in (*CORE_TABLES, *DERIVED_TABLES, *PROGRESS_TABLES)
}
