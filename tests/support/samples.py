"""Load the sample tables as plain Python rows."""

import os
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq

from reportlift.schema import REPORT_TABLES
from reportlift.sources.tables import table_path
from tests.support.plain_ingest import Mailbox


def sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@cache
def table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def report_rows(data_dir: str) -> list[dict]:
    return [
        row | {"report_type": kind}
        for kind, name in REPORT_TABLES.items()
        for row in table_rows(data_dir, name)
    ]


def reference_mailbox(data_dir: str, per_message: bool = False) -> Mailbox:
    messages = table_rows(data_dir, "mail_messages")
    if per_message:
        messages = [
            message | {"thread_id": message["message_id"]} for message in messages
        ]
    return Mailbox(messages, table_rows(data_dir, "mail_payloads"))
