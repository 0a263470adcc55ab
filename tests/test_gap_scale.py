"""Tests that date gaps are detected within and across weeks without shuffling one row per day."""

import random
from datetime import date, timedelta
from itertools import pairwise

from reportlift.analysis.quality import date_gaps
from tests.support.builders import report_row, reports
from tests.support.compare import plans_run, collect_tuples

GAP_COLUMNS = (
    "variant_label",
    "gap_start",
    "gap_end",
    "missing_days",
    "one_sided_days",
)
DAY = timedelta(1)


def test_date_gaps_does_not_shuffle_daily_rows(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    reports_df = reports(
        spark,
        [report_row(date=date(2024, 1, day)) for day in range(1, 32) if day != 10],
    )
    with plans_run(spark) as operators:
        assert collect_tuples(date_gaps(reports_df), *GAP_COLUMNS) == [
            ("default", date(2024, 1, 10), date(2024, 1, 10), 1, 0)
        ]
    shuffles = [details for name, details in operators if name == "Exchange"]
    assert shuffles
    assert not any("date#" in details for details in shuffles)


def test_gaps_within_and_across_weeks_match_reference_implementation(spark):
    rand = random.Random(3).random
    calendar = [date(1969, 11, 20) + DAY * offset for offset in range(90)]
    dates_by_arm = {
        f"arm{density}": [day for day in calendar if rand() < density]
        for density in (0.05, 0.2, 0.5)
    }
    dates_by_arm["far"] = [
        date(1, 1, 1),
        date(1582, 10, 10),
        date(1970, 1, 1),
        date(9999, 12, 31),
    ]
    rows = [
        report_row(f"t/{label}", date=day)
        for label, arm_dates in dates_by_arm.items()
        for day in arm_dates
    ]
    other_tests = [("Video", "t/far"), ("Media", "u/far")]
    rows += [
        report_row(tag, report_type=report_type, date=day)
        for report_type, tag in other_tests
        for day in calendar
    ]

    observed_dates = {day for arm_dates in dates_by_arm.values() for day in arm_dates}
    expected = [
        (
            label,
            before + DAY,
            after - DAY,
            (after - before).days - 1,
            sum(before < day < after for day in observed_dates),
        )
        for label, arm_dates in dates_by_arm.items()
        for before, after in pairwise(arm_dates)
        if after - before > DAY
    ]
    assert collect_tuples(date_gaps(reports(spark, rows)), *GAP_COLUMNS) == sorted(
        expected
    )


def test_date_gaps_handles_nulls_duplicates_and_malformed_tags(spark):
    def make_row(day, tag, imps=1):
        return report_row(tag, date=day and date(2024, 1, day), imps=imps)

    rows = [
        make_row(2, "/a"),
        make_row(2, "/a"),
        make_row(3, " /\xa0a", None),
        make_row(9, "/ a"),
        make_row(None, "/a", 10_001),
    ]
    rows += [
        make_row(5, "/quiet", 10_000),
        make_row(8, "/quiet", None),
        make_row(5, "/A", None),
        make_row(None, "/undated", 10_001),
    ]
    rows += [
        make_row(day, tag, 10_001)
        for day in (4, 6)
        for tag in (None, "", "a", "/", "/a/")
    ]
    gaps_df = date_gaps(reports(spark, rows))
    assert collect_tuples(gaps_df, "test_key", *GAP_COLUMNS) == [
        ("", "a", date(2024, 1, 4), date(2024, 1, 8), 5, 2)
    ]
    assert [data_type for _, data_type in gaps_df.dtypes] == ["string"] * 3 + [
        "date"
    ] * 2 + ["int"] * 2
    assert date_gaps(reports(spark, [])).isEmpty()
