"""Sequential, pure-Python reference implementation of the ingestion rules."""

import base64
import binascii
import io
import math
import re
import zipfile
import zlib
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

from reportlift.config import DEFAULT_INGEST, HEADER_SCAN_LINES, MIN_IMPS
from reportlift.functions.text import WHITE_SPACE
from reportlift.operators.headers import FIELD_TERMS, STANDARD_NAMES
from reportlift.schema import COUNTS, FIELDS, METRICS, REPORT_TABLES, TEXTS


class UnreadableError(Exception):
    """Raised when a payload, archive or CSV cannot be read."""


def decode(data: str | None) -> bytes | None:
    if data is None:
        return None
    text = re.sub(r"\s", "", data, flags=re.ASCII).rstrip("=")
    try:
        return base64.b64decode(
            text + "=" * (-len(text) % 4), altchars="-_", validate=True
        )
    except (binascii.Error, ValueError):
        return None


def unpack(filename: str, content: bytes | None) -> list[str] | None:
    """Return a file's lines, or None for an archive without a CSV."""
    if content is None:
        raise UnreadableError
    if filename.lower().endswith(".zip"):
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            entries = [
                info
                for info in archive.infolist()
                if info.filename.lower().endswith(".csv")
            ]
            if not entries:
                return None
            content = archive.read(entries[0])
        except (zipfile.BadZipFile, zlib.error, ValueError) as error:
            raise UnreadableError from error
    lines = re.split(
        r"\r?\n", content.decode("utf-8", "replace").removeprefix("\N{BYTE ORDER MARK}")
    )
    return lines if lines[-1] else lines[:-1]


def lines_by_file(rows: list[dict]) -> dict[int, dict[int, str]]:
    files = defaultdict(dict)
    for row in rows:
        files[row["file_id"]][row["line_no"]] = row["line"]
    return files


def find_header(lines: dict[int, str]) -> tuple[int, bool]:
    matches = [
        line_no
        for line_no, line in lines.items()
        if line_no < HEADER_SCAN_LINES
        and "debug" in line.lower()
        and "imp" in line.lower()
    ]
    return min(matches or lines), bool(matches)


def column_names(header: str) -> list[str]:
    names, is_quoted = [""], False
    for char in header:
        if char == '"':
            is_quoted = not is_quoted
        elif char == "," and not is_quoted:
            names.append("")
        else:
            names[-1] += char
    return [name.strip(" \t") for name in names]


def bind_fields(header: str, header_found: bool) -> dict[str, int | None]:
    names = column_names(header)
    last_position = {name: position for position, name in enumerate(names)}
    positions = {}
    for name in FIELDS:
        term_matches = [
            column
            for column in names
            if any(term in column.lower() for term in FIELD_TERMS[name])
        ]
        candidate = term_matches[:1] if header_found else []
        standard_matches = [
            column for column in names if STANDARD_NAMES[name] in column.lower()
        ]
        choices = [*map(str.lower, candidate), *standard_matches, *candidate]
        positions[name] = next(
            (last_position[choice] for choice in choices if choice in names), None
        )
    return positions


def read_csv(lines: list[str]) -> list[list[str]]:
    records, cells, cell, state = [], [], "", "start"
    for char in "".join(f"{line}\n" for line in lines):
        if state == "quoted":
            state, cell = ("closing", cell) if char == '"' else (state, cell + char)
        elif char == '"':
            if state not in ("start", "closing"):
                raise UnreadableError
            state, cell = "quoted", cell + char * (state == "closing")
        elif char in ",\n":
            if char == "," or cells or state != "start":
                cells.append(cell.rstrip(" \t") if state == "plain" else cell)
            if char == "\n" and cells:
                records.append(cells)
                cells = []
            cell, state = "", "start"
        elif state in ("closing", "closed"):
            if char not in " \t":
                raise UnreadableError
            state = "closed"
        elif state == "plain" or char not in " \t":
            state, cell = "plain", cell + char
    if state == "quoted":
        raise UnreadableError
    return records


def read_cells(lines: dict[int, str]) -> list[list[str]]:
    header_no, _ = find_header(lines)
    return read_csv(
        [lines[line_no] for line_no in sorted(lines) if line_no > header_no]
    )


def read_fields(lines: dict[int, str]) -> list[dict[str, str]]:
    if not lines:
        return []
    header_no, header_found = find_header(lines)
    positions = bind_fields(lines[header_no], header_found)
    return [
        {
            name: dict(enumerate(cells)).get(position, "")
            for name, position in positions.items()
        }
        for cells in read_cells(lines)
    ]


def number(text: str | None) -> float:
    """Strip formatting characters and parse the longest numeric prefix, defaulting to 0.0."""
    cleaned = "".join(
        char
        for char in text or ""
        if char not in f",$%\N{BYTE ORDER MARK}{WHITE_SPACE}"
    )
    for end in range(len(cleaned), 0, -1):
        prefix = cleaned[:end]
        if set(prefix.removesuffix("Infinity")) <= set("0123456789+-.eE"):
            try:
                return float(prefix) + 0.0
            except ValueError:
                continue
    return 0.0


def clean(record: dict[str, str]) -> dict | None:
    """Cast a record to the report table's types, or return None if it is invalid."""
    row = {name: record[name] or None for name in ("date", *TEXTS)} | {
        name: number(record[name]) for name in METRICS
    }
    if row["date"]:
        date_match = re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", row["date"], re.ASCII)
        try:
            row["date"] = date(*map(int, date_match.groups()))
        except (AttributeError, ValueError):
            return None
    if not all(math.isfinite(row[name]) for name in METRICS):
        return None
    if not all(row[name].is_integer() and abs(row[name]) < 2**63 for name in COUNTS):
        return None
    return row | {name: int(row[name]) for name in COUNTS}


@dataclass
class LoadResult:
    """The ledger entry and inserted rows produced by loading one source."""

    entry: dict
    rows: list[dict] = field(default_factory=list)


_NO_COUNTS = dict.fromkeys(
    (
        "total_rows",
        "inserted_rows",
        "skipped_rows",
        "rejected_rows",
        "qualified_variants",
    )
)


def load_file(
    filename: str, report_type: str, content: bytes | None, run_time: datetime
) -> LoadResult:
    metadata = {"filename": filename, "report_type": report_type}
    try:
        lines = unpack(filename, content)
        records = read_fields(dict(enumerate(lines or [])))
    except UnreadableError:
        return LoadResult({**metadata, "outcome": "failed", **_NO_COUNTS})
    if lines is None:
        return LoadResult({**metadata, "outcome": "no_report", **_NO_COUNTS})
    tags = dict.fromkeys(
        record["debug"]
        for record in records
        if record["debug"] and number(record["imps"]) > MIN_IMPS
    )
    cleaned = [clean(record) for record in records if record["debug"] in tags]
    rows = [
        {"ingest_timestamp": run_time, "report_type": report_type, **row}
        for row in cleaned
        if row
    ]
    counts = (
        len(records),
        len(rows),
        len(records) - len(cleaned),
        len(cleaned) - len(rows),
        list(tags),
    )
    return LoadResult(
        {**metadata, "outcome": "loaded", **dict(zip(_NO_COUNTS, counts, strict=True))},
        rows,
    )


def report_type_of(filename: str, subject: str = "") -> str | None:
    matches = [
        name
        for name in REPORT_TABLES
        if name.lower() in filename.lower() or name.lower() in subject.lower()
    ]
    return (
        matches[0] if matches and filename.lower().endswith((".zip", ".csv")) else None
    )


def load_folder(files: list[dict], run_time: datetime) -> list[dict]:
    """Return the rows loaded from ``files``, each a dict with ``path`` and ``content``."""
    named_files = [(file["path"].rpartition("/")[2], file["content"]) for file in files]
    reports = [
        (name, report_type_of(name), content)
        for name, content in named_files
        if report_type_of(name)
    ]
    return [row for report in reports for row in load_file(*report, run_time).rows]


class Mailbox:
    def __init__(self, messages: list[dict], payloads: list[dict]) -> None:
        self.contents = {
            (row["message_id"], row["attachment_id"]): decode(row["data"])
            for row in payloads
        }
        self.threads = defaultdict(list)
        for message in sorted(messages, key=lambda message: message["message_pos"]):
            self.threads[message["thread_id"]].append(message)

    def candidates(self, messages: list[dict]) -> list[dict]:
        attachments = []
        for message in messages:
            headers = filter(None, message["headers"] or [])
            subject = next(
                (header["value"] for header in headers if header["name"] == "Subject"),
                None,
            )
            attachments += [
                {
                    "message_id": message["message_id"],
                    "entry_pos": position,
                    "filename": entry["filename"],
                    "report_type": report_type_of(entry["filename"], subject or ""),
                    "content": self.contents.get(
                        (message["message_id"], entry["attachment_id"])
                    ),
                }
                for position, entry in enumerate(message["attachments"] or [])
                if entry and entry["filename"] and entry["attachment_id"]
            ]
        return [candidate for candidate in attachments if candidate["report_type"]]

    def choose(self, messages: list[dict]) -> dict | None:
        for skipped_count, candidate in enumerate(self.candidates(messages)):
            try:
                if unpack(candidate["filename"], candidate["content"]) is not None:
                    return {**candidate, "passed_over": skipped_count, "status": "ok"}
            except UnreadableError:
                return {**candidate, "passed_over": skipped_count, "status": "error"}
        return None

    def run(
        self,
        run_time: datetime,
        lookback_days: int | None = 2,
        knows_later_mail: bool = True,
    ) -> dict[str, LoadResult]:
        """Simulate one ingestion run and return the load result for each selected thread."""
        results = {}
        for thread_id, messages in self.threads.items():
            visible = [
                message
                for message in messages
                if knows_later_mail or message["received_at"] <= run_time
            ]
            if not any(
                _matches(message, run_time, lookback_days) for message in visible
            ):
                continue
            attachment = self.choose(visible)
            if attachment:
                result = load_file(
                    attachment["filename"],
                    attachment["report_type"],
                    attachment["content"],
                    run_time,
                )
            else:
                result = LoadResult(
                    {
                        "filename": None,
                        "report_type": None,
                        "outcome": "no_report",
                        **_NO_COUNTS,
                    }
                )
            result.entry["message_id"] = attachment and attachment["message_id"]
            results[thread_id] = result
        return results

    def follow(self, run_times: list[datetime]) -> dict[str, LoadResult]:
        """Simulate the runs in chronological order and return each thread's first successful load."""
        loaded = {}
        for run_time in sorted(set(run_times)):
            for thread_id, result in self.run(run_time, knows_later_mail=False).items():
                if result.entry["outcome"] == "loaded":
                    loaded.setdefault(
                        thread_id,
                        LoadResult({**result.entry, "run_time": run_time}, result.rows),
                    )
        return loaded


def _matches(message: dict, run_time: datetime, lookback_days: int | None) -> bool:
    is_recent = lookback_days is None or message[
        "received_at"
    ].date() >= run_time.date() - timedelta(lookback_days)
    has_attachment = any(
        entry and entry["filename"] for entry in message["attachments"] or []
    )
    return message["sender"] == DEFAULT_INGEST.sender and has_attachment and is_recent
