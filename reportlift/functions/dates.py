"""Helpers for report dates and run times. Dates are in UTC regardless of the session time zone."""

import re
from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    floor,
    format_string,
    least,
    lit,
    pmod,
    timestamp_add,
    timestamp_seconds,
    try_to_date,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

_DAY_SECONDS = 86_400
_HOUR_SECONDS = 3_600

# This format can be parsed with a cast, which is much faster than pattern-based parsing.
_CAST_FORMAT = "yyyy-M-d"

# Regex for each supported datetime pattern token.
_PATTERN_DIGITS = {
    "yyyy": "(?!0000)[0-9]{4}",
    **dict.fromkeys(("M", "d", "H"), "[0-9]{1,2}"),
    **dict.fromkeys(("MM", "dd", "HH", "mm", "ss"), "[0-9]{2}"),
}


def parse_date(text: Column, formats: Sequence[str]) -> Column:
    """Parse a valid date that fully matches one of the numeric datetime patterns; otherwise return null."""

    def parse_with_format(date_format: str) -> Column:
        parsed = (
            text.try_cast("date")
            if date_format == _CAST_FORMAT
            else try_to_date(text, date_format)
        )
        return when(text.rlike(_format_to_regex(date_format)), parsed)

    return coalesce(*map(parse_with_format, formats))


def _format_to_regex(date_format: str) -> str:
    """Convert a datetime pattern to an anchored regular expression."""
    tokens = ["".join(chars) for _, chars in groupby(date_format)]
    unsupported = [
        token for token in tokens if token.isalpha() and token not in _PATTERN_DIGITS
    ]
    if unsupported:
        raise ValueError(
            f"Date format {date_format!r} has unsupported elements: {', '.join(unsupported)}"
        )
    return (
        r"\A"
        + "".join(_PATTERN_DIGITS.get(token, re.escape(token)) for token in tokens)
        + r"\z"
    )


def utc_now() -> datetime:
    """Return the current UTC time, truncated to milliseconds to match the precision of ready events."""
    now = datetime.now(UTC)
    return now.replace(microsecond=now.microsecond // 1000 * 1000)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC, treating naive datetimes as UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Return a datetime as a timestamp literal."""
    return lit(as_utc(dt))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_ntz(timestamp).cast("date")


def iso_instant(timestamp: Column) -> Column:
    """Write an instant like ``2024-02-01T08:00:00.000Z``."""
    utc_string = _to_utc_ntz(timestamp).cast("string")
    milliseconds = pmod(unix_millis(timestamp), lit(1_000))
    return format_string(
        "%sT%s.%03dZ", utc_string.substr(1, 10), utc_string.substr(12, 8), milliseconds
    )


def lookback_cutoff(run_time: Column, days: int) -> Column:
    """Return midnight UTC, ``days`` days before the run date."""
    return timestamp_seconds(_midnight_seconds(run_time) - days * _DAY_SECONDS)


def next_daily_run(timestamp: Column, hours: Sequence[int]) -> Column:
    """Return the first run time at or after a timestamp, for a daily schedule at the given UTC hours."""
    midnight = _midnight_seconds(timestamp)
    run_times = [
        timestamp_seconds(midnight + hour * _HOUR_SECONDS)
        for hour in (*hours, min(hours) + 24)
    ]
    return least(*[when(run_time >= timestamp, run_time) for run_time in run_times])


def _midnight_seconds(timestamp: Column) -> Column:
    return floor(unix_seconds(timestamp) / _DAY_SECONDS) * _DAY_SECONDS


def _to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` holding its UTC wall-clock time."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), expr("TIMESTAMP_NTZ '1970-01-01'")
    )
