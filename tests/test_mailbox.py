"""Tests for mailbox search, attachment selection and attachment decoding."""

import hashlib
from collections import Counter

from reportlift.config import IngestSettings
from reportlift.operators.mailbox import (
    find_report_threads,
    limit_threads,
    search_threads,
)
from reportlift.plans import mailbox
from tests.support import plain_ingest
from tests.support.builders import NOW, Mail
from tests.support.compare import assert_same_rows, collect_rows, collect_tuples
from tests.support.samples import reference_mailbox, table_rows


def test_search_respects_lookback_and_sender_settings(spark):
    mail = (
        Mail()
        .send("old", {"a.pdf": b""}, "2024-01-25 00:00")
        .send("new", {"a.pdf": b""})
    )
    messages, _ = mail.send(
        "new", {"a.pdf": b""}, sender="other@vendor.example"
    ).frames(spark)

    def found(**settings):
        threads = find_report_threads(messages, NOW, IngestSettings(**settings))
        return collect_tuples(
            threads, "thread_id", "matching_messages", "message_count"
        )

    assert (
        found()
        == found(lookback_days=6)
        == found(sender="other@vendor.example")
        == [("new", 1, 2)]
    )
    assert (
        found(lookback_days=7)
        == found(lookback_days=None)
        == [("new", 1, 2), ("old", 1, 1)]
    )


def test_limit_threads_keeps_latest_and_breaks_ties_by_id(spark):
    mail = Mail()
    for thread_id, hour in (("d", 10), ("c", 11), ("b", 10), ("a", 9)):
        mail.send(thread_id, {"a.pdf": b""}, f"2024-01-31 {hour:02}:00")
    page = limit_threads(search_threads(mail.frames(spark)[0], NOW), 2)
    assert collect_tuples(page, "position", "thread_id") == [(1, "c"), (2, "b")]


def test_selects_first_usable_report_per_thread(spark, data_dir):
    reference = reference_mailbox(data_dir)
    actual = mailbox.first_report_per_thread(spark, data_dir)
    reports_by_thread = {
        thread_id: reference.choose(messages)
        for thread_id, messages in reference.threads.items()
    }
    expected = [
        report | {"thread_id": thread_id}
        for thread_id, report in reports_by_thread.items()
        if report
    ]
    assert_same_rows(
        actual,
        [{column: report[column] for column in actual.columns} for report in expected],
    )

    def get_report_summary(thread_id):
        return [
            reports_by_thread[thread_id][column]
            for column in ("filename", "passed_over", "status")
        ]

    assert (
        get_report_summary("two-reports")
        == get_report_summary("old-with-reply")
        == ["media.csv", 0, "ok"]
    )
    assert get_report_summary("passed-over") == ["Video.ZIP", 1, "ok"]
    assert (
        get_report_summary("corrupt")
        == get_report_summary("checksum")
        == ["media.zip", 0, "error"]
    )
    assert reports_by_thread["only-empty-archive"] is None


def test_decodes_attachments_and_counts_duplicates(spark, data_dir):
    payloads = {
        (row["message_id"], row["attachment_id"]): row["data"]
        for row in table_rows(data_dir, "mail_payloads")
    }
    entries = collect_rows(
        mailbox.scan_attachments(spark, data_dir).filter(
            "filename != '' AND attachment_id != ''"
        )
    )
    encoded_payloads = [
        payloads.get((entry["message_id"], entry["attachment_id"])) for entry in entries
    ]
    content_counts = Counter(map(plain_ingest.decode, encoded_payloads))

    def get_expected_metadata(payload):
        content = plain_ingest.decode(payload)
        if content is None:
            return ("missing" if payload is None else "undecodable", None, None, None)
        return (
            "ok",
            len(content),
            hashlib.sha256(content).hexdigest(),
            content_counts[content],
        )

    expected = [
        (
            entry["message_id"],
            entry["entry_pos"],
            entry["filename"],
            *get_expected_metadata(payload),
        )
        for entry, payload in zip(entries, encoded_payloads, strict=True)
    ]
    actual = mailbox.decode_attachments(spark, data_dir)
    assert collect_tuples(actual, *actual.columns) == sorted(expected)
