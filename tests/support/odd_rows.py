"""Synthetic edge-case rows: nulls, duplicates, boundary values and malformed text."""

import json
import random
from datetime import date, timedelta

from reportlift.schema import REPORT_TABLES
from tests.support.builders import (
    HEADER,
    NOW,
    Mail,
    zip_archive,
    archive_with_wrong_checksum,
    parse_utc,
    csv_report,
    numbered_lines,
    parsed_file,
    parsed_record,
    report_row,
)

TAGS = [
    *(
        "E / a / 50 / default",
        "E / a / 50 /default",
        "\tE / a / 50\xa0/\xa0active ",
        "E / a / 50 / holdout",
    ),
    *(
        "E/w/90/default",
        "E/w/10/active",
        "E/w/010/active",
        "E/w/1000/active",
        "E/z/0/default",
        "E/z/0/active",
    ),
    *(
        "E/case/Default",
        "E/case/ACTIVE",
        "/default",
        "/active",
        "two\nlines/default",
        "two\nlines/active",
    ),
    *(
        "日本/default",
        "日本/active",
        "😀/default",
        "😀/active",
        "a/ ",
        "a/b/",
        "plain",
        "",
        None,
    ),
]
SITES = ["one.example", "ONE.example", 'say "hi", inc', "😀", "ｚ", "", None]
NUMBERS = [
    *(
        "20,000",
        "10000",
        "10001",
        "10000.5",
        "1e30",
        "-12",
        "$1,234.50",
        "2.5%",
        "1\xa0234",
        "12abc",
        "1e",
    ),
    *(
        "-0",
        "N/A",
        "NaN",
        "Infinity",
        "-Infinity",
        "1e999",
        "0x10",
        "٤٢",
        "9223372036854775808",
        "",
        None,
    ),
]
DATES = [
    *(
        "2024-01-20",
        "2024-1-5",
        "2023-02-29",
        "2024-02-29",
        "2024/1/5",
        "1/5/2024",
        "19/1/2024",
        "2024",
    ),
    *(
        "2024-01-05 13:00",
        "2024-01-05 25:00",
        " 2024-01-05",
        "2024-01-05\n",
        "Total",
        "",
        None,
    ),
]
REPORT_TEXTS = [
    [
        'Screens: 40" and up',
        "",
        HEADER,
        '2024-01-05,E/a/active,"two',
        "",
        'lines, ""quoted""" ,,,"12,000"',
        " \t",
    ],
    [
        HEADER,
        "2024-01-05,E/a/active,,,,20000",
        '2024-01-05,E/a/active,"never closed,,,20000',
    ],
    [
        HEADER,
        '2024-01-05,E/a/active,5" screen,,,20000',
        '2024-01-05,E/a/active,7" screen,,,20000',
    ],
    [HEADER, '2024-01-05,E/a/active,"closed"late,,,20000'],
    [
        "debug,imps,ecpm,rpm,cpm,debug",
        "ignored,20000,1,2,3,E/last/active,extra",
        ",",
        "Total",
    ],
    [
        ' "Updated" ,\tDate,"Debug, tag",Imps,Domain',
        "2024-01-06,2024-01-05,E/a/default,10001,x",
        "soon,,E/a/default",
    ],
    [*["note"] * 14, HEADER, "2024-01-05,E/found/active,,,,20000"],
    [*["note"] * 15, HEADER, "2024-01-05,E/too-late/active,,,,20000"],
    ["Impressions by debug value", HEADER, "2024-01-05,E/title/active,,,,20000"],
    [HEADER],
    [""],
]


def edge_case_tables() -> dict[str, list[dict]]:
    """Return the edge-case rows to add to each input table."""
    choose = random.Random(7).choice
    mail = edge_case_mail()
    return {
        **{
            name: _report_rows(choose, report_type)
            for report_type, name in REPORT_TABLES.items()
        },
        "mail_messages": mail.messages,
        "mail_payloads": mail.payloads,
        "landing_files": [
            {
                "path": path,
                "modification_time": NOW,
                "length": len(content),
                "content": content,
            }
            for path, content in edge_case_files().items()
        ],
        "report_lines": numbered_lines(dict(enumerate(REPORT_TEXTS))) + _sparse_lines(),
        "report_files": [
            parsed_file(1, "Media", parse_utc("2024-01-24 08:00")),
            parsed_file(2, "Media", parse_utc("2024-01-24 08:00:00.000001")),
            parsed_file(3, "Video", parse_utc("2024-01-31 18:00:01"))
            | {"filename": 'a "quoted" \\ 名前\n.csv'},
            parsed_file(4, "Content", parse_utc("2024-01-31 18:00:01")),
        ],
        "report_records": _records(choose),
        "ready_events": _events(),
        "scan_triggers": [
            {
                "trigger_id": trigger_id,
                "fired_at": parse_utc("2024-01-20 12:00"),
                "kind": None,
            }
            for trigger_id in (1, 1, 2)
        ],
    }


def _report_rows(choose, report_type: str) -> list[dict]:
    days = [
        None,
        date(2023, 2, 1),
        date(2023, 2, 2),
        *[date(2024, 1, 16) + timedelta(day) for day in range(18)],
    ]
    load_times = [
        parse_utc(ts)
        for ts in (
            "2022-12-31 23:59",
            "2024-01-01",
            "2024-01-14 23:00",
            "2024-01-20 12:00",
        )
    ]
    rates = [None, 0.0, 0.5, 1.25, 2.0, 2.75, 3.5, 40.0, -1.0]
    rows = [
        report_row(
            choose(TAGS),
            report_type=report_type,
            ingest_timestamp=choose(load_times),
            date=choose(days),
        )
        | {
            "site": choose(SITES),
            "size": choose(["1x1", "", None]),
            "format": choose(["inline", "1x1", None]),
        }
        | {
            "imps": choose([None, 0, -5, 700, 10_000, 10_001, 60_000]),
            "clicks": choose([None, 0, -1, 9, 800]),
        }
        | {"ctr": choose(rates), "rpm": choose(rates), "cpm": choose(rates)}
        | {"revenue": choose([None, 0.0, 0.125, -0.125, 7.5])}
        for _ in range(700)
    ]
    rows += [
        report_row(f"E/blank/{arm}", ctr=None, rpm=0.0, cpm=None, date=None)
        for arm in ("default", "active")
    ]
    rows += [report_row(f"E/flat/{arm}", cpm=0.1) for arm in ("default", "active") * 3]
    first = report_row(site=None, size="x")
    second = report_row(site="x", size=None)
    overlapping_loads = [
        [first, first, second],
        [second, first, first],
        [first, second, second],
        [first],
        [second],
    ]
    for load_index, load in enumerate(overlapping_loads):
        rows += [
            row | {"ingest_timestamp": NOW + timedelta(seconds=load_index + 1)}
            for row in load
        ]
    return rows + rows[:40]


def edge_case_files() -> dict[str, bytes]:
    report = csv_report("E/file/default", "E/file/active")
    csv_files = {
        f"odd/media {index}.csv": "\r\n".join(lines).encode()
        for index, lines in enumerate(REPORT_TEXTS)
    }
    return csv_files | {
        "odd/media/Video [1] {a} 100%.ZIP": zip_archive(
            {"a.txt": b"", "x.csv/": b"", "b.CSV": report, "c.csv": b"no"}
        ),
        "odd/multimedia video.csv": b"\xef\xbb\xbf"
        + report.replace(b"one", b"\xff\r")
        + b"\n\n",
        "odd/content.csv": report,
        "odd/day=1/content.csv": report,
        "odd/content-no-csv.zip": zip_archive({"readme.txt": b"nothing"}),
        "odd/content-cut.zip": zip_archive({"report.csv": report})[:-9],
        "odd/content-checksum.zip": archive_with_wrong_checksum(report),
        "odd/content-empty.zip": zip_archive({"report.csv": b"\xef\xbb\xbf"}),
        "odd/media/untyped.csv": report,
        "odd/media.csv.tmp": report,
    }


def edge_case_mail() -> Mail:
    report = csv_report("E/mail/default")
    other = csv_report("E/mail/active")
    no_csv = zip_archive({"readme.txt": b"nothing"})
    mail = Mail()
    mail.send("two-reports", {"media.csv": report, "video.csv": other})
    mail.send(
        "passed-over",
        {
            "media.zip": no_csv,
            "logo.png": b"png",
            "Video.ZIP": zip_archive({"r.csv": other}),
        },
    )
    mail.send("only-empty-archive", {"media.zip": no_csv})
    mail.send("corrupt", {"media.zip": b"not an archive", "video.csv": other})
    mail.send("checksum", {"media.zip": archive_with_wrong_checksum(report)})
    mail.send("malformed", {"media.csv": report + b'\n"'})
    mail.send("missing", {"media.csv": None}).send(
        "undecodable", {"media.csv": "not*base64"}
    )
    mail.send("empty", {"media.csv": b""}).send(
        "quiet", {"media.csv": csv_report("E/mail/default", imps=10_000)}
    )
    mail.send(
        "bad-date", {"content.csv": csv_report("E/mail/default", day="2024/1/30")}
    )
    mail.send("old-with-reply", {"media.csv": report}, "2024-01-02 09:00", sender=None)
    mail.send("old-with-reply", {"video.csv": other})
    mail.send("at-cutoff", {"media.csv": report}, "2024-01-30 00:00")
    mail.send("before-cutoff", {"media.csv": report}, "2024-01-29 23:59:59.999")
    mail.send("after-run", {"media.csv": report}, "2024-02-03 00:00")
    mail.send("look-alike", {"media.csv": report}, sender="Reports@Vendor.example")
    subjects = [
        None,
        {"name": "subject", "value": "Media"},
        {"name": "Subject", "value": "CONTENTS"},
    ]
    mail.send(
        "by-subject",
        {"export.csv": report},
        headers=[*subjects, {"name": "Subject", "value": "Media"}],
    )
    mail.send("no-subject", {"export.csv": report, "media.csv\n": report}, headers=None)
    mail.send("no-entries", {}, attachments=None)
    mail.send(
        "no-ids",
        {},
        attachments=[
            None,
            {"filename": "media.csv", "attachment_id": ""},
            {"filename": None},
        ],
    )
    mail.send("exported-late", {"video.csv": other}, "2024-01-27 09:00")
    mail.send("exported-late", {"media.zip": b"broken"}, "2024-01-25 09:00")
    mail.send("replaced-too-late", {"video.csv": other}, "2024-01-27 09:00")
    mail.send("replaced-too-late", {"media.csv": report}, "2024-01-25 09:00")
    mail.send(
        "fixed-after-lookback",
        {"video.csv": other},
        "2024-01-29 09:00",
        sender="desk@publisher.example",
    )
    mail.send("fixed-after-lookback", {"media.zip": b"broken"}, "2024-01-22 09:00")
    mail.payloads += mail.payloads[:4]
    return mail


def _sparse_lines() -> list[dict]:
    lines = {40: "Debug,Imps.", 41: '"a', 90_000: 'b",20000', 5_000_000_000: "last,1"}
    return [
        {"file_id": 99, "line_no": line_no, "line": line}
        for line_no, line in lines.items()
    ]


def _records(choose) -> list[dict]:
    def sample_cells() -> dict:
        field = choose(
            ["date", "date", "imps", "imps", "clicks", "ctr", "rpm", "cpm", "revenue"]
        )
        value = choose(DATES if field == "date" else NUMBERS)
        return {
            "imps": choose(["5"] * 9 + ["20000"]),
            "site": choose(SITES),
            field: value,
        }

    orphan_file_id = 5
    file_ids = (1, 2, 3, orphan_file_id)
    return [
        parsed_record(file_id, i, choose(TAGS), **sample_cells())
        for file_id in file_ids
        for i in range(200)
    ]


def _events() -> list[dict]:
    result = {
        "filename": 'é "x"\n',
        "reportType": "Media",
        "insertedRows": 3,
        "qualifiedVariants": TAGS,
        "new": {},
    }
    partial_results = [
        {},
        {"reportType": "Audio", "qualifiedVariants": ["x/y"]},
        {"reportType": "Video", "qualifiedVariants": []},
    ]
    valid = json.dumps(
        {
            "results": [result, result, *partial_results],
            "timestamp": "2024-01-20T12:00:00.120Z",
        }
    )
    bodies = [
        *(valid, f" {valid}\n", json.dumps({"results": [result]})),
        *(
            None,
            "",
            valid[:-1],
            valid[:60],
            f"{valid} x",
            f"{valid},{valid}",
            f"[{valid}]",
            valid.replace('"', "'"),
        ),
        *(
            "{}",
            "null",
            '{"results": []}',
            '{"results": [1]}',
            '{"results": [null]}',
            '{"results": {}}',
        ),
    ]
    times = [
        parse_utc("2024-01-20 12:00"),
        parse_utc("2024-01-28 09:00"),
        parse_utc("2022-06-01"),
    ]
    events = [
        {"event_id": id_, "published_at": times[id_ % 3], "body": body}
        for id_, body in enumerate(bodies)
    ]
    return events + events[:5]
