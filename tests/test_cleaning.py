"""Tests that every record is inserted, skipped or rejected, with variants qualified per file."""

from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st

from reportlift.operators.cleaning import (
    ROW_COUNTS,
    validate_records,
    keep_qualified_rows,
    count_records_by_tag,
    with_load_stats,
)
from tests.support import plain_ingest
from tests.support.builders import HEADER, make_df, parsed_record
from tests.support.compare import collect_tuples
from tests.support.odd_rows import DATES, NUMBERS

REPORT = [
    "Daily export",
    "",
    HEADER,
    '2024-01-05,E/a/active,"two, inc",300x250,inline,7,1,1,1,1,1',
    '2024-01-05,E/a/default,one.example,300x250,inline,"12,000",60,0.5%,$2.00,$1.50,$18.00',
    "2024-01-05,E/a/default,,300x250,inline,40",
    "someday,E/a/active,one.example,300x250,inline,10001,N/A,1,1,1,1,extra",
    "2024-01-05,E/b/active,one.example,300x250,inline,10000,1,1,1,1,1",
    "2024-01-06,E/b/active,one.example,300x250,inline,10000,1,1,1,1,1",
    'Total,,,,,"42,048",,,,,',
]


CELLS = st.fixed_dictionaries(
    {"debug": st.sampled_from(["a", "a ", "b", "", None])},
    optional={
        "date": st.sampled_from(DATES),
        **dict.fromkeys(("imps", "clicks", "rpm"), st.sampled_from(NUMBERS)),
    },
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    files=st.lists(st.lists(CELLS, max_size=8), min_size=12, max_size=12),
    partitions=st.integers(1, 5),
)
def test_row_counts_match_reference_for_any_partitioning(spark, files, partitions):
    records, expected = [], []
    for file_id, cells in enumerate(files):
        rows = [
            parsed_record(file_id, record_no, **overrides)
            for record_no, overrides in enumerate(cells)
        ]
        qualified_tags = {
            row["debug"]
            for row in rows
            if row["debug"] and plain_ingest.number(row["imps"]) > 10_000
        }
        is_valid = [
            plain_ingest.clean(row) is not None
            for row in rows
            if row["debug"] in qualified_tags
        ]
        expected.append(
            (
                file_id,
                len(rows),
                is_valid.count(True),
                len(rows) - len(is_valid),
                is_valid.count(False),
            )
        )
        records += rows

    counts = count_records_by_tag(
        validate_records(
            make_df(spark, "report_records", records).repartition(partitions)
        )
    )
    stats = with_load_stats(spark.range(len(files)).toDF("file_id"), counts)
    assert collect_tuples(stats, "file_id", *ROW_COUNTS) == expected
