"""Table-driven tests for column expressions."""

import math
from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from reportlift.config import (
    LENIENT_DATE_FORMATS,
    STRICT_DATE_FORMATS,
    ExperimentSettings,
    IngestSettings,
)
from reportlift.functions import dates
from reportlift.functions.numbers import parse_number, pct_delta
from reportlift.functions.statistics import array_median, t_test_p_value
from reportlift.functions.tags import split_variant_tag
from reportlift.functions.text import decode_base64, lower_case
from tests.support import plain_ingest
from tests.support.builders import parse_utc, make_df


def evaluate(spark, column_fn, values, data_type="string"):
    input_df = make_df(
        spark, f"value {data_type}", [{"value": value} for value in values]
    )
    return input_df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()


def assert_cases(spark, column_fn, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate(spark, column_fn, cases, data_type), strict=True))
        == cases
    )


def test_parse_number_reads_numeric_prefix(spark):
    cases = {
        "12,345": 12345,
        "$1,234.50": 1234.5,
        "2.5%": 2.5,
        "1 2\xa03\N{BYTE ORDER MARK}4": 1234,
        "-$5": -5,
    }
    cases |= {
        "12abc": 12,
        "1.5K": 1.5,
        "1e3": 1000,
        "1e": 1,
        ".5": 0.5,
        "5.": 5,
        "1.234,56": 1.23456,
        "2d": 2,
    }
    cases |= {"Infinity": math.inf, "-Infinity!": -math.inf, "1e999": math.inf}
    cases |= dict.fromkeys(
        [
            "(5)",
            "€5",
            "N/A",
            "NaN",
            "inf",
            "0x10",
            "0X1p3",
            "٤٢",
            "\x015",
            ".",
            "",
            None,
        ],
        0,
    )
    assert_cases(spark, parse_number, cases)


def test_parse_number_normalises_negative_zero(spark):
    assert [
        math.copysign(1, zero)
        for zero in evaluate(spark, parse_number, ["-0", "-1e-999"])
    ] == [1, 1]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("0123456789.,+-eExpdf$% \t\xa0", max_size=7), min_size=100, max_size=100
    )
)
def test_parse_number_matches_reference_implementation(spark, texts):
    assert evaluate(spark, parse_number, texts) == [
        plain_ingest.number(text) for text in texts
    ]


def test_pct_delta_is_null_when_ratio_is_not_finite(spark):
    cases = {2.0: 50.0, -3.0: -200.0, 0.0: None, None: None, 5e-324: None}
    assert_cases(spark, lambda control: pct_delta(lit(3.0), control), cases, "double")


def test_variant_tag_splits_on_last_slash(spark):
    cases = {
        "EXP / floor / 10 / default": ["EXP / floor / 10", "default"],
        "\ta\xa0/\N{IDEOGRAPHIC SPACE}b\n": ["a", "b"],
        "a//b": ["a/", "b"],
        "/active": ["", "active"],
        "a/ ": ["a", ""],
        " plain ": [None, "plain"],
        **dict.fromkeys(["a/b/", "", None], [None, None]),
    }
    assert_cases(spark, lambda tag: array(*split_variant_tag(tag)), cases)


def test_strict_date_parsing_rejects_invalid_dates_and_extra_characters(spark):
    invalid = [
        "2023-02-29",
        "2024",
        "2024-01-05 13:00",
        " 2024-01-05",
        "2024-01-05\n",
        "0000-01-01",
        "",
        None,
    ]
    cases = {
        "2024-02-29": date(2024, 2, 29),
        "2024-1-5": date(2024, 1, 5),
        **dict.fromkeys(invalid),
    }
    assert_cases(spark, lambda text: dates.parse_date(text, STRICT_DATE_FORMATS), cases)


def test_lenient_date_parsing_accepts_slashes_and_valid_times(spark):
    cases = dict.fromkeys(
        ["2024-1-5", "2024/01/5", "1/05/2024", "2024-1-5 23:59"], date(2024, 1, 5)
    )
    cases |= dict.fromkeys(
        ["19/1/2024", "2024/2/30", "2024-1-5 24:00", "2024-1-5 1:00", "20240105"]
    )
    assert_cases(
        spark, lambda text: dates.parse_date(text, LENIENT_DATE_FORMATS), cases
    )


def test_date_formats_must_be_numeric(spark):
    with pytest.raises(ValueError, match="MMM"):
        dates.parse_date(lit("5 Jan 2024"), ["d MMM yyyy"])


def test_lookback_cutoff_is_midnight_utc(spark):
    cases = {
        parse_utc("2024-02-01 00:00"): parse_utc("2024-01-30"),
        parse_utc("2024-03-01 23:59:59"): parse_utc("2024-02-28"),
    }
    assert_cases(spark, lambda ts: dates.lookback_cutoff(ts, 2), cases, "timestamp")


def test_next_daily_run_is_at_or_after_input_timestamp(spark):
    cases = {
        parse_utc("2024-01-31 08:00"): parse_utc("2024-01-31 08:00"),
        parse_utc("2024-01-31 08:00:00.000001"): parse_utc("2024-01-31 18:00"),
        parse_utc("2024-01-31 18:01"): parse_utc("2024-02-01 08:00"),
    }
    assert_cases(
        spark, lambda ts: dates.next_daily_run(ts, (8, 18)), cases, "timestamp"
    )


def test_iso_instant_formats_as_utc_during_local_dst_gap(spark):
    cases = {parse_utc("2023-09-24 02:30:00.120"): "2023-09-24T02:30:00.120Z"}
    assert_cases(spark, dates.iso_instant, cases, "timestamp")


def test_naive_datetimes_are_treated_as_utc():
    assert dates.as_utc(datetime(2024, 2, 1)) == parse_utc("2024-02-01")
    assert dates.as_utc(
        datetime(2024, 2, 1, tzinfo=timezone(timedelta(hours=2)))
    ).date() == date(2024, 1, 31)


def test_decode_base64_accepts_url_safe_unpadded_and_wrapped_input(spark):
    cases = dict.fromkeys(["+/8=", "-_8=", "-_8", " +/\r\n8=\n"], b"\xfb\xff") | {
        "": b"",
        "QQ": b"A",
    }
    cases |= dict.fromkeys(["Q", "QQ*=", "QQ==QQ==", "QQ\N{EM SPACE}==", "é", None])
    assert_cases(spark, decode_base64, cases)


def test_lower_case_handles_unicode(spark):
    assert_cases(spark, lower_case, {"Imps.": "imps.", "ÉTÉ": "été", None: None})


def test_array_median_averages_middle_values_for_even_length(spark):
    assert_cases(
        spark,
        array_median,
        {(3.0, 1.0, 2.0): 2.0, (9.0, 1.0, 2.0, 3.0): 2.5, (): None},
        "array<double>",
    )


def test_p_values_match_closed_form_for_one_degree_of_freedom(spark):
    t_stats = [0.0, 1e-9, -0.5, 1.0, 12.7, 1e6]
    actual = evaluate(
        spark, lambda t_stat: t_test_p_value(t_stat, lit(1.0)), t_stats, "double"
    )
    assert actual == pytest.approx(
        [2 * math.atan2(1, abs(value)) / math.pi for value in t_stats], rel=1e-12
    )


@pytest.mark.parametrize(
    "values", [{"lookback_days": -1}, {"max_threads": 0}, {"date_formats": ()}]
)
def test_rejects_invalid_ingest_settings(values):
    with pytest.raises(ValueError, match=next(iter(values))):
        IngestSettings(**values)


def test_control_and_treatment_must_differ():
    with pytest.raises(ValueError, match="different"):
        ExperimentSettings(control="active")
