"""Column names and schemas for the input tables and stored reports."""

from collections.abc import Mapping

# Maps report types to table names, in the order they are matched against a file name.
REPORT_TABLES = {
    "Media": "media_report",
    "Video": "video_report",
    "Content": "content_report",
}

PLACEMENT = ("site", "size", "format")
TEXTS = ("debug", *PLACEMENT)
COUNTS = ("imps", "clicks")
RATES = ("ctr", "rpm", "cpm")
METRICS = (*COUNTS, *RATES, "revenue")
FIELDS = ("date", *TEXTS, *METRICS)

TEST_KEY = ("report_type", "test_key")
VARIANT_KEY = (*TEST_KEY, "variant_label")
LOAD_KEY = ("report_type", "ingest_timestamp")
ARMS = ("default", "active")

REPORT_COLUMNS = {
    "ingest_timestamp": "timestamp",
    "report_type": "string",
    "date": "date",
    "debug": "string",
    "site": "string",
    "size": "string",
    "format": "string",
    "imps": "bigint",
    "clicks": "bigint",
    "ctr": "double",
    "rpm": "double",
    "cpm": "double",
    "revenue": "double",
}

INPUT_TABLES = {
    **dict.fromkeys(REPORT_TABLES.values(), REPORT_COLUMNS),
    "mail_messages": {
        "message_id": "string",
        "thread_id": "string",
        "message_pos": "int",
        "sender": "string",
        "received_at": "timestamp",
        "headers": "array<struct<name: string, value: string>>",
        "attachments": "array<struct<filename: string, attachment_id: string>>",
    },
    "mail_payloads": {
        "message_id": "string",
        "attachment_id": "string",
        "data": "string",
    },
    "landing_files": {
        "path": "string",
        "modification_time": "timestamp",
        "length": "bigint",
        "content": "binary",
    },
    "report_lines": {"file_id": "bigint", "line_no": "bigint", "line": "string"},
    "report_files": {
        "file_id": "bigint",
        "message_id": "string",
        "filename": "string",
        "report_type": "string",
        "received_at": "timestamp",
    },
    "report_records": {
        "file_id": "bigint",
        "record_no": "bigint",
        **dict.fromkeys(FIELDS, "string"),
    },
    "ready_events": {
        "event_id": "bigint",
        "published_at": "timestamp",
        "body": "string",
    },
    "scan_triggers": {
        "trigger_id": "bigint",
        "fired_at": "timestamp",
        "kind": "string",
    },
}


def ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
