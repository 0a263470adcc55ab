"""Tests for header detection and field-to-column binding."""

from collections import Counter

from reportlift.operators.headers import locate_headers, resolve_columns
from reportlift.plans import parsing
from tests.support import plain_ingest
from tests.support.builders import HEADER, make_df, numbered_lines
from tests.support.compare import collect_rows, collect_tuples
from tests.support.samples import table_rows

BINDINGS = {
    "date,debug,domain,dimension,type,imps,earnings": {
        "site": 2,
        "size": 3,
        "format": 4,
        "imps": 5,
        "revenue": 6,
    },
    "Date,Debug,Domain,Imps,Earnings": {
        "site": 2,
        "imps": 3,
        "revenue": 4,
        "clicks": None,
    },
    '"Debug, tag" ,\t" Imps. "': {"debug": 0, "imps": 1},
    "Date,Debug,Impressions": {"imps": None},
    "debug,imps,ecpm,rpm,cpm": {"rpm": 2, "cpm": 2},
    "Debug,Imps.,eCPM,RPM,CPM": {"rpm": 3, "cpm": 2},
    "Updated,Date,Debug,Imps.": {"date": 0},
    "Debug,Imps.,Device Type,Format,Format": {"format": 4},
    "DEBUG,Imps.,debug": {"debug": 2},
    "Debug,Domain,Site,Click": {"debug": 0, "site": 2, "clicks": None},
}


def test_fields_bind_by_synonyms_and_fallbacks(spark):
    lines_df = make_df(
        spark,
        "report_lines",
        numbered_lines({file_id: [header] for file_id, header in enumerate(BINDINGS)}),
    )
    bindings = {
        (row["file_id"], row["field"]): row["position"]
        for row in collect_rows(resolve_columns(locate_headers(lines_df)))
    }
    for file_id, (header, expected) in enumerate(BINDINGS.items()):
        assert {
            field: bindings[file_id, field] for field in expected
        } == expected, header


def test_header_search_is_limited_to_scan_lines(spark):
    files = {
        1: [""] * 14 + [HEADER, "a"],
        2: [""] * 15 + [HEADER, "a"],
        3: ["Simple debugging", HEADER],
    }
    lines_df = make_df(spark, "report_lines", numbered_lines(files))
    columns = ("file_id", "header_line_no", "found", "body_lines")
    assert collect_tuples(locate_headers(lines_df), *columns) == [
        (1, 14, True, 1),
        (2, 0, False, 16),
        (3, 0, True, 1),
    ]
    assert collect_tuples(locate_headers(lines_df, scan_lines=16), *columns)[1] == (
        2,
        15,
        True,
        1,
    )


def test_sample_header_bindings_match_reference_implementation(spark, data_dir):
    expected = []
    for file_id, lines in plain_ingest.lines_by_file(
        table_rows(data_dir, "report_lines")
    ).items():
        header_line_no, found = plain_ingest.find_header(lines)
        column_names = dict(enumerate(plain_ingest.column_names(lines[header_line_no])))
        bindings = plain_ingest.bind_fields(lines[header_line_no], found)
        expected += [
            (file_id, field, column_names.get(position), position)
            for field, position in bindings.items()
        ]
    actual_df = parsing.resolve_report_columns(spark, data_dir)
    assert collect_tuples(
        actual_df, "file_id", "field", "column_name", "position"
    ) == sorted(expected)


def test_header_layout_summary_counts_every_file_and_line(spark, data_dir):
    headers = collect_rows(parsing.locate_report_headers(spark, data_dir))
    layouts = collect_rows(parsing.header_layout_census(spark, data_dir))
    assert sum(layout["file_count"] for layout in layouts) == len(headers)
    for layout in layouts:
        files = [
            file
            for file in headers
            if (file["header"], file["found"]) == (layout["header"], layout["found"])
        ]
        assert (layout["file_count"], layout["body_lines"]) == (
            len(files),
            sum(file["body_lines"] for file in files),
        )

        bindings = plain_ingest.bind_fields(layout["header"], layout["found"])
        position_counts = Counter(
            position for position in bindings.values() if position is not None
        )
        assert layout["unbound_fields"] == sorted(
            field for field in bindings if bindings[field] is None
        )
        assert layout["shared_fields"] == sorted(
            field for field in bindings if position_counts[bindings[field]] > 1
        )
        assert layout["loadable"] == (None not in (bindings["debug"], bindings["imps"]))
