"""Builders for small test inputs. All addresses, sites and figures are synthetic."""

import base64
import io
import zipfile
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reportlift.config import DEFAULT_INGEST
from reportlift.schema import FIELDS, INPUT_TABLES, ddl

NOW = datetime(2024, 2, 1, 8, tzinfo=UTC)
HEADER = "Date,Debug,Site,Size,Format,Imps.,Clicks,CTR,RPM,CPM,Revenue"


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame. ``schema`` is a DDL string or the name of an input table."""
    schema = ddl(INPUT_TABLES[schema]) if schema in INPUT_TABLES else schema
    return spark.createDataFrame(arrow_table(schema, rows))


def reports(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, "media_report", rows)


def report_row(debug: str | None = "E/t/default", **overrides: object) -> dict:
    """Return a report table row that, by default, has enough impressions to qualify its variant."""
    metadata = {
        "ingest_timestamp": NOW,
        "report_type": "Media",
        "date": date(2024, 1, 20),
        "debug": debug,
    }
    placement = {"site": "one.example", "size": "300x250", "format": "inline"}
    metrics = {
        "imps": 20_000,
        "clicks": 200,
        "ctr": 1.0,
        "rpm": 1.0,
        "cpm": 1.0,
        "revenue": 20.0,
    }
    return metadata | placement | metrics | overrides


def parsed_record(
    file_id: int,
    record_no: int,
    debug: str | None = "E/t/default",
    **overrides: str | None,
) -> dict:
    defaults = [
        "2024-01-20",
        debug,
        "one.example",
        "300x250",
        "inline",
        "20,000",
        "200",
        "1%",
        "$1",
        "$1",
        "$20",
    ]
    return {
        "file_id": file_id,
        "record_no": record_no,
        **dict(zip(FIELDS, defaults, strict=True)),
        **overrides,
    }


def parsed_file(
    file_id: int, report_type: str = "Media", received_at: datetime = NOW
) -> dict:
    identifiers = {"message_id": f"m{file_id}", "filename": f"report-{file_id}.csv"}
    return {
        "file_id": file_id,
        **identifiers,
        "report_type": report_type,
        "received_at": received_at,
    }


def numbered_lines(files: Mapping[int, list[str]]) -> list[dict]:
    return [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines)
    ]


def csv_report(*tags: str, imps: int = 20_000, day: str = "2024-01-30") -> bytes:
    lines = [f"{day},{tag},one.example,300x250,inline,{imps},1,1,1,1,1" for tag in tags]
    return "\n".join([HEADER, *lines]).encode()


def zip_archive(
    entries: Mapping[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in entries.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def archive_with_wrong_checksum(content: bytes) -> bytes:
    """Return an archive that fails its CRC check because the last byte of its entry is changed."""
    return zip_archive({"report.csv": content}, zipfile.ZIP_STORED).replace(
        content, content[:-1] + b"?"
    )


def write_files(folder: Path, files: Mapping[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


@dataclass
class Mail:
    """Builder for a mailbox export."""

    messages: list[dict] = field(default_factory=list)
    payloads: list[dict] = field(default_factory=list)

    def send(
        self,
        thread_id: str,
        files: Mapping[str, bytes | str | None],
        received: str = "2024-01-31 12:00",
        **overrides: object,
    ) -> "Mail":
        """Add a message. In ``files``, bytes are base64-encoded, strings are used as is, and None omits the payload."""
        message_id = f"message-{len(self.messages)}"
        entries = [
            {"filename": name, "attachment_id": f"part-{index}"}
            for index, name in enumerate(files)
        ]
        for entry, content in zip(entries, files.values(), strict=True):
            data = (
                base64.urlsafe_b64encode(content).decode()
                if isinstance(content, bytes)
                else content
            )
            if data is not None:
                self.payloads.append(
                    {
                        "message_id": message_id,
                        "attachment_id": entry["attachment_id"],
                        "data": data,
                    }
                )
        message = {
            "message_id": message_id,
            "thread_id": thread_id,
            "message_pos": sum(
                message["thread_id"] == thread_id for message in self.messages
            ),
            "sender": DEFAULT_INGEST.sender,
            "received_at": parse_utc(received),
            "headers": [{"name": "Subject", "value": "Daily figures"}],
            "attachments": entries,
        }
        self.messages.append(message | overrides)
        return self

    def frames(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        return make_df(spark, "mail_messages", self.messages), make_df(
            spark, "mail_payloads", self.payloads
        )
