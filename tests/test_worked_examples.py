"""Test queries on small synthetic datasets against hand-computed results."""

import json
import math
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from reportlift.models.segments import site_profiles
from reportlift.plans import audits, comparisons, experiments, mailbox
from reportlift.schema import INPUT_TABLES, REPORT_TABLES, ddl
from reportlift.sources.tables import table_path
from tests.support.builders import (
    NOW,
    Mail,
    arrow_table,
    parse_utc,
    parsed_file,
    parsed_record,
    report_row,
    reports,
)
from tests.support.compare import assert_same_rows

HUGE_COUNT = 5 * 10**18


@pytest.fixture
def check(spark, tmp_path):
    """Return a function that runs a query on report rows and other tables and checks the selected columns."""

    def assert_query_result(query, columns, expected, rows=(), **tables):
        report_tables = {
            name: [row for row in rows if row["report_type"] == report_type]
            for report_type, name in REPORT_TABLES.items()
        }
        for name, table_rows in (report_tables | tables).items():
            pq.write_table(
                arrow_table(ddl(INPUT_TABLES[name]), table_rows),
                table_path(str(tmp_path), name),
            )
        column_names = columns.split()
        actual_df = query(spark, str(tmp_path)).select(*column_names)
        assert_same_rows(
            actual_df,
            [dict(zip(column_names, values, strict=True)) for values in expected],
        )

    return assert_query_result


def arm_rows(key, default=None, active=None, **shared_fields):
    return [
        report_row(f"{key}/{arm}", **shared_fields | (overrides or {}))
        for arm, overrides in (("default", default), ("active", active))
    ]


def arm_rows_with_cpm(key, default_cpm, active_cpm, **shared_fields):
    return arm_rows(key, {"cpm": default_cpm}, {"cpm": active_cpm}, **shared_fields)


def january(day):
    return date(2024, 1, day)


def trigger_rows(*timestamps):
    return [
        {"trigger_id": trigger_id, "fired_at": parse_utc(timestamp)}
        for trigger_id, timestamp in enumerate(timestamps)
    ]


RANKING_ROWS = [
    *arm_rows_with_cpm("up", 10.0, 15.0),
    *arm_rows_with_cpm("down", 10.0, 5.0),
    *arm_rows_with_cpm("Tied", 10.0, 15.0, report_type="Video"),
    *arm_rows_with_cpm("at the limit", 10.0, 11.0),
    *arm_rows_with_cpm("undecided", 0.0, 3.0),
    *arm_rows("clicks only", active={"ctr": 2.0}, cpm=None),
    *arm_rows_with_cpm("quiet", 1.0, 9.0, imps=10_000),
]


def test_significant_tests_are_ranked_by_absolute_cpm_delta(check):
    expected = [
        (1, "down", 0, -50),
        (2, "up", 0, 50),
        (3, "Tied", 0, 50),
        (4, "clicks only", 100, None),
    ]
    expected = [
        (position, key, float(ctr), cpm and float(cpm))
        for position, key, ctr, cpm in expected
    ]
    check(
        experiments.significant_ab_tests,
        "position test_key ctr_delta_pct cpm_delta_pct",
        expected,
        RANKING_ROWS,
    )


def test_all_tests_are_ranked_by_significance_then_cpm_delta(check):
    significant = [
        (1, "down", True),
        (2, "up", True),
        (3, "Tied", True),
        (4, "clicks only", True),
    ]
    expected = [*significant, (5, "at the limit", False), (6, "undecided", None)]
    check(
        experiments.rank_ab_tests,
        "position test_key has_significant_delta",
        expected,
        RANKING_ROWS,
    )


def test_overflowing_total_is_null_without_affecting_other_metrics(spark, check):
    rows = [
        *arm_rows_with_cpm("huge", 2.0, 3.0, imps=HUGE_COUNT),
        report_row("huge/ default", imps=HUGE_COUNT, cpm=2.0),
        *arm_rows("usual"),
    ]
    rows += [
        report_row("huge/active", imps=imps, cpm=3.0)
        for imps in (HUGE_COUNT, -HUGE_COUNT, -1)
    ]
    expected = [("huge", None, HUGE_COUNT - 1, 50.0), ("usual", 20_000, 20_000, 0.0)]
    check(
        experiments.active_ab_tests,
        "test_key default_imps active_imps cpm_delta_pct",
        expected,
        rows,
    )
    (profile,) = site_profiles(
        reports(spark, [report_row(imps=HUGE_COUNT, clicks=HUGE_COUNT)] * 2)
    ).collect()
    assert profile.ctr == 100


def test_rates_weighted_by_impressions(check):
    rows = arm_rows("t", {"cpm": 1.0, "rpm": 0.0, "ctr": None}, {"cpm": 3.0})
    rows += [
        report_row("t/default", imps=imps, cpm=cpm, rpm=0.0, ctr=None)
        for imps, cpm in ((60_000, 5.0), (0, 0.0))
    ]
    expected = [
        ("cpm", 4.0, 3.0, -25.0, 50.0),
        ("rpm", 0.0, 1.0, None, None),
        ("ctr", None, 1.0, None, None),
    ]
    columns = "metric default_value active_value weighted_delta_pct plain_delta_pct"
    check(comparisons.weighted_ab_tests, columns, expected, rows)


def test_arms_are_paired_across_traffic_weights(check):
    rows = [report_row("a/90/default", imps=HUGE_COUNT)] * 3 + [
        report_row("a / 010 /active", imps=HUGE_COUNT, cpm=1.5)
    ]
    rows += [
        report_row(tag, cpm=None)
        for tag in ("b/50/default", "b/5/active", "b/50/active", "b/50/active")
    ]
    rows += [
        report_row(tag)
        for tag in ("90/default", "10/active", "c/1000/default", "c/1/active")
    ] + arm_rows("zero/0")
    expected = [
        ("a", [10], 0.1, 0.25, 50.0),
        ("b", [5, 50], None, 0.75, None),
        ("zero", [0], None, 0.5, 0.0),
    ]
    columns = "experiment active_weights planned_share observed_share cpm_delta_pct"
    check(comparisons.ab_tests_across_weights, columns, expected, rows)


def test_each_arm_is_compared_with_control(check):
    rows = [
        *arm_rows_with_cpm("t", 10.0, 11.0),
        *[report_row("t/Bold", cpm=5.0)] * 2,
        report_row("t/blank", cpm=None),
    ]
    rows += [report_row("t/quiet", imps=10_000), report_row("uncontrolled/active")]
    expected = [
        ("active", 1, 10.0, False),
        ("Bold", 2, -50.0, True),
        ("blank", 1, None, None),
    ]
    columns = "variant_label row_count cpm_delta_pct has_significant_delta"
    check(comparisons.multi_arm_comparison, columns, expected, rows)


def test_segment_comparison_requires_both_arms(check):
    rows = [
        *arm_rows_with_cpm("t", 1.0, 2.0),
        *arm_rows_with_cpm("t", 3.0, 3.0, site=None, imps=1),
    ]
    rows.append(report_row("t/active", site="one-sided", size="big", cpm=7.0))
    expected = [
        ("site", "one.example", 1, 1, 100.0),
        ("site", None, 1, 1, 0.0),
        ("size", "300x250", 2, 2, 25.0),
        ("format", "inline", 2, 3, 100.0),
    ]
    check(
        comparisons.ab_tests_by_segment,
        "dimension segment default_rows active_rows cpm_delta_pct",
        expected,
        rows,
    )


def test_cumulative_deltas_by_date(check):
    rows = [
        report_row("t/default", date=january(1), cpm=2.0),
        report_row("t/active", date=None, cpm=99.0),
    ]
    rows += [
        report_row("t/active", date=january(day), imps=9_998 + day, cpm=float(day))
        for day in (2, 3)
    ]
    expected = [
        (january(1), 1, 0, False, None),
        (january(2), 1, 1, False, 0.0),
        (january(3), 1, 2, True, 25.0),
    ]
    check(
        comparisons.cumulative_test_deltas,
        "date default_rows active_rows qualified cpm_delta_pct",
        expected,
        rows,
    )


def test_both_sweep_thresholds_are_exclusive(check):
    rows = [
        *arm_rows_with_cpm("ten", 10.0, 11.0, imps=5_000),
        *arm_rows_with_cpm("unknown", None, 1.0, imps=5_001),
    ]
    counts = {
        ("Media", 1_000, pct): (2, int(pct < 10), int(pct >= 10), 1)
        for pct in (2, 5, 10, 20)
    }
    counts |= {("Media", 5_000, pct): (1, 0, 0, 1) for pct in (2, 5, 10, 20)}
    expected = [
        (
            report_type,
            min_imps,
            pct,
            *counts.get((report_type, min_imps, pct), (0, 0, 0, 0)),
        )
        for report_type in REPORT_TABLES
        for min_imps in (1_000, 5_000, 10_000, 25_000, 50_000)
        for pct in (2, 5, 10, 20)
    ]
    columns = "report_type min_imps delta_pct test_count flagged unflagged undecided"
    check(comparisons.threshold_sweep, columns, expected, rows)


def test_hidden_test_diagnosis_reports_reasons(check):
    rows = [
        report_row(tag)
        for tag in ("a/default", "c/Default", "c/active", "d/default", "d/other", None)
    ]
    rows += [
        *arm_rows("b", active={"imps": 10_000}),
        *arm_rows("e", {"rpm": 0.0}),
        *arm_rows("f", {"ctr": None}),
        *arm_rows("g"),
    ]
    expected = [
        ("a", 1, 1, "single_label"),
        ("b", 2, 1, "low_traffic"),
        ("c", 2, 2, "label_case"),
        ("d", 2, 2, "missing_arm"),
        ("e", 2, 2, "no_baseline"),
        ("f", 2, 2, "no_baseline"),
        ("g", 2, 2, "comparable"),
    ]
    check(
        comparisons.hidden_test_diagnosis,
        "test_key label_count qualified_count status",
        expected,
        rows,
    )


def test_top_sites_round_half_cents_away_from_zero(check):
    revenues = {
        "b": 1.005,
        "a": -1.005,
        "c": 2.675,
        "d": 0.004,
        "e": None,
        "f": 0.0,
        None: 99.0,
    }
    rows = [
        report_row("t/active", site=site, revenue=revenue)
        for site, revenue in revenues.items()
    ]
    rows.append(report_row("t/default", site="c", revenue=0.125))
    expected = [(1, "c", 13, 268, 255), (2, "a", 0, -101, -101), (3, "b", 0, 101, 101)]
    expected += [(4, "d", 0, 0, 0), (5, "e", 0, 0, 0)]
    check(
        comparisons.top_sites_per_test,
        "position site default_cents active_cents gap_cents",
        expected,
        rows,
    )


def test_site_adjustment_removes_lift_caused_by_site_mix(check):
    rows = [
        *arm_rows_with_cpm("t", 1.0, 1.0),
        *arm_rows_with_cpm("t", 4.0, 4.0, site=None),
        *arm_rows_with_cpm("t", None, 7.0, site="one-sided"),
    ]
    rows += [report_row("t/active", site=None, cpm=4.0)] * 2
    columns = "shared_sites default_cpm active_cpm adjusted_delta_pct plain_delta_pct"
    check(comparisons.site_adjusted_lift, columns, [(2, 3.0, 3.0, 0.0, 60.0)], rows)


def test_site_lifts_shrink_towards_overall_test_lift(check):
    # Log CPM has variance 1 in each arm, so each site's lift has sampling variance 0.4.
    # The observed lifts have variance 1, which leaves a between-site variance of 0.6.
    site_params = {
        "a": (0, 5),
        "b": (1, 5),
        "c": (2, 5),
        None: (9, 5),
        "too few": (9, 4),
    }
    rows = [
        row
        for site, (lift, sample_size) in site_params.items()
        for log_cpm in (-1, -1, 0, 1, 1)[:sample_size]
        for row in arm_rows_with_cpm(
            "t", math.exp(log_cpm), math.exp(log_cpm + lift), site=site
        )
    ]
    rows += arm_rows_with_cpm("t", 0.0, None, site="a")
    expected = [("a", 0.0, 1.0, 0.4), ("b", 1.0, 1.0, 1.0), ("c", 2.0, 1.0, 1.6)]
    check(
        comparisons.shrink_site_lifts,
        "site raw_lift test_lift shrunk_lift",
        expected,
        rows,
    )


def test_attachments_are_classified_by_name_and_first_subject(check):
    subjects = [("subject", "media"), ("Subject", "VIDEO"), ("Subject", "media")]
    headers = [{"name": name, "value": value} for name, value in subjects]
    mail = Mail().send(
        "a",
        dict.fromkeys(["", "media.csv ", "x.zip", "video-Multimedia.CSV"]),
        headers=None,
    )
    mail.send("b", {"content.zip": None}, headers=headers).send(
        "c", {}, attachments=[None]
    ).send("d", {})
    expected = [
        ("a", 0, "not_a_file", None),
        ("a", 1, "other_format", None),
        ("a", 2, "unclassified", None),
    ]
    expected += [
        ("a", 3, "report", "Media"),
        ("b", 0, "report", "Video"),
        ("c", 0, "not_a_file", None),
    ]
    columns = "thread_id entry_pos verdict report_type"
    check(mailbox.classify_attachments, columns, expected, mail_messages=mail.messages)


def test_schedule_coverage_accounts_for_lookback_window_and_page_limit(check):
    received_at = dict.fromkeys("abcdefghijk", "2024-01-10 08:00")
    received_at |= {
        "at the cutoff": "2024-01-08 00:00",
        "too old": "2024-01-07 23:59:59",
    }
    mail = Mail().send("stranger", {"a.pdf": None}, "2024-01-10 08:00", sender=None)
    for thread_id, timestamp in received_at.items():
        mail.send(thread_id, {"a.pdf": None}, timestamp)
    first_run_at = parse_utc("2024-01-10 08:00")
    triggers = trigger_rows("2024-01-10 08:00", "2024-01-10 08:00", "2024-01-12 23:00")
    expected = [(thread_id, 2, 2, first_run_at) for thread_id in "abcdefghij"]
    expected += [
        ("k", 2, 0, first_run_at),
        ("at the cutoff", 1, 0, first_run_at),
        ("too old", 0, 0, None),
    ]
    columns = "thread_id runs_seen runs_in_page first_run_at"
    check(
        mailbox.schedule_coverage_audit,
        columns,
        expected,
        mail_messages=mail.messages,
        scan_triggers=triggers,
    )


def test_event_body_must_be_a_single_valid_json_object(check):
    valid_json = '{"results":[{"filename":"a"}]}'
    valid_bodies = [
        '{"x":1,"x":2,"results":[{"filename":"\\u00e9\\"","y":[],"y":0,"qualifiedVariants":[]},{"totalRows":7}]}',
        f" {valid_json}\n",
    ]
    # Intentionally malformed event bodies.
    invalid_bodies = [
        None,
        "",
        valid_json[:-1],
        f"{valid_json}, 0] junk",
        f"{valid_json} x",
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
        "null",
    ]
    invalid_bodies += [
        f'{valid_json}],"three":[{{}},{valid_json}',
        f"{valid_json},{{}}]}}",
        valid_json.replace('"', "'"),
    ]
    invalid_bodies += [
        f'{{"results":{results}}}'
        for results in ("[]", "null", "[null]", '["{}"]', "[{},1]", "{}", "[{},]")
    ]
    invalid_bodies += [
        valid_json.replace('"a"', value) for value in ('"\\x"', "NaN", "01")
    ]
    events = [
        {"event_id": event_id, "body": body}
        for event_id, body in enumerate(valid_bodies + invalid_bodies)
    ]
    expected = [
        (0, 1, "ok", 'é"', None, []),
        (0, 2, "ok", None, 7, None),
        (1, 1, "ok", "a", None, None),
    ]
    expected += [
        (event_id, 0, "unusable", None, None, None)
        for event_id in range(2, len(events))
    ]
    columns = "event_id position status filename total_rows qualified_variants"
    check(audits.read_ready_events, columns, expected, ready_events=events + events[:1])


def test_reconciles_event_row_counts_with_stored_rows(check):
    results = [
        {"reportType": "Media", "insertedRows": 3},
        {"reportType": "Media"},
        {"reportType": "media"},
    ]
    body = json.dumps({"results": results})
    events = [
        {"event_id": len(text), "published_at": NOW, "body": text}
        for text in (body, body, body[:-1])
    ]
    rows = [report_row()] * 2 + [
        report_row(report_type="Video", ingest_timestamp=NOW - timedelta(seconds=1))
    ]
    expected = [(NOW, "Media", 2, 3, 2, 1), (None, "Video", 0, 0, 1, -1)]
    columns = (
        "run_at report_type announced_reports announced_rows stored_rows missing_rows"
    )
    triggers = trigger_rows("2024-02-01 08:00", "2024-02-01 08:00")
    check(
        audits.reconcile_events_with_tables,
        columns,
        expected,
        rows,
        ready_events=events,
        scan_triggers=triggers,
    )


def test_skipped_traffic_is_counted_for_files_where_tag_is_below_threshold(check):
    qualified_records = [
        parsed_record(1, 0, date="never"),
        parsed_record(1, 1, imps="5", cpm="6"),
    ]
    skipped_records = [
        parsed_record(2, 0, imps="10,000", cpm="1"),
        parsed_record(2, 1, imps="10,000", cpm="1"),
        parsed_record(3, 0, imps="", cpm=None),
    ]
    records = [
        *qualified_records,
        *skipped_records,
        parsed_record(1, 2, "always kept"),
        parsed_record(9, 0, imps="7"),
    ]
    files = [parsed_file(file_id) for file_id in (1, 2, 3)]
    columns = (
        "debug kept_rows lost_rows kept_imps lost_imps lost_files kept_cpm full_cpm"
    )
    expected = [("E/t/default", 1, 3, 5, 20_000, 2, 6.0, 2.0)]
    check(
        audits.skipped_traffic_bias,
        columns,
        expected,
        report_files=files,
        report_records=records,
    )


def test_late_row_profile_groups_by_ingestion_lag(check):
    ingest_times = [
        "2024-01-19 23:59:59",
        "2024-01-20 00:00",
        "2024-01-20 00:00",
        "2024-01-20 23:59:59",
    ]
    rows = [
        report_row(ingest_timestamp=parse_utc(timestamp), imps=2)
        for timestamp in ingest_times
    ] + [report_row(date=None, imps=None)]
    expected = [(-1, 1, 1, 2, 0.25), (0, 3, 2, 6, 1.0), (None, 1, 1, 0, None)]
    check(
        audits.late_row_profile,
        "lag_days row_count load_count total_imps arrived_share",
        expected,
        rows,
    )


def test_detects_date_gaps_per_variant(check):
    rows = [
        report_row("t/active", date=january(day), imps=1) for day in (1, 2, 2, 6, 8)
    ]
    rows += [report_row("t/active", date=None)]
    rows += [
        report_row(f"t/{label}", date=january(day), imps=10_000)
        for label in "xy"
        for day in (3, 5)
    ]
    expected = [
        ("active", january(3), january(5), 3, 2),
        ("active", january(7), january(7), 1, 0),
    ]
    check(
        audits.date_gaps,
        "variant_label gap_start gap_end missing_days one_sided_days",
        expected,
        rows,
    )


def test_detects_rates_inconsistent_with_counts(check):
    rows = [
        report_row(site="edge", ctr=1.06, revenue=21.01),
        report_row(site="beyond", ctr=1.061, revenue=18.98),
    ]
    rows += [
        report_row(site=None, **overrides)
        for overrides in ({"cpm": None}, {"ctr": 0.0}, {"imps": 0, "rpm": -1.0})
    ]
    expected = [
        ("edge", 1, 0, 0, 0, 0, 0),
        ("beyond", 1, 0, 0, 1, 1, 0),
        (None, 3, 1, 1, 1, 0, 1),
    ]
    columns = "site row_count null_rows negative_rows ctr_mismatches revenue_mismatches zero_rate_rows"
    check(audits.metric_consistency_audit, columns, expected, rows)


def test_rollup_distinguishes_subtotals_from_null_groups(check):
    rows = [
        report_row(date=january(1)),
        report_row(None, date=january(31), clicks=None),
    ]
    rows.append(report_row(date=None, site=None, imps=None, clicks=0, revenue=40.0))
    expected = [
        ("site", "Media", january(1), "one.example", 2, 40_000, 0.5, 1.0),
        ("month", "Media", january(1), None, 2, 40_000, 0.5, 1.0),
        ("site", "Media", None, None, 1, 0, None, None),
        ("month", "Media", None, None, 1, 0, None, None),
        ("type", "Media", None, None, 3, 40_000, 0.5, 2.0),
        ("total", None, None, None, 3, 40_000, 0.5, 2.0),
    ]
    check(
        audits.revenue_rollup,
        "level report_type month site row_count imps ctr ecpm",
        expected,
        rows,
    )


def test_detects_ecpm_anomalies_against_trailing_four_week_median(check):
    def make_site_rows(site, spike_day, history=(1, 2, 3, 4, 5, 6, 7)):
        daily_ecpms = [*enumerate(history, 1), (spike_day, 24)]
        return [
            report_row(
                site=site, date=january(day), imps=HUGE_COUNT, revenue=ecpm * 5e15
            )
            for day, ecpm in daily_ecpms
        ] * 2

    rows = (
        make_site_rows("a", 29)
        + make_site_rows("one day late", 30)
        + make_site_rows(None, 29)
        + make_site_rows("flat", 29, [4] * 7)
    )
    expected = [("a", january(29), 7, 24.0, 4.0, 20 / (1.4826 * 2))]
    check(
        audits.site_cpm_anomalies,
        "site date history_days ecpm baseline score",
        expected,
        rows,
    )
