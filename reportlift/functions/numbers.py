"""Helpers for parsing formatted numbers in reports and computing relative changes."""

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    rint,
    try_divide,
    when,
)

# Formatting characters to strip: thousands separators, currency and percent signs, and whitespace.
_FORMATTING_PATTERN = r"[,$%\x{FEFF}\p{IsWhite_Space}]"
_COMMON_FORMATTING_CHARS = ",$%\xa0"
_LEADING_NUMBER = (
    r"\A[+-]?(?:Infinity|(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)"
)


def parse_number(text: Column) -> Column:
    """Parse the leading number in a string: ``$1,234.50`` is 1234.5, ``2.5%`` is 2.5, ``12abc`` is 12.

    Returns 0 for null or for text without a leading number. The result is never NaN or negative zero.
    """
    stripped = reduce(replace, map(lit, _COMMON_FORMATTING_CHARS), text)
    # Fast path: most values are plain decimals, which a cast parses several times faster than the regexes. A cast
    # also accepts words such as NaN and hexadecimal numbers, so only apply it to text that starts as a decimal.
    starts_as_decimal = stripped.between("0", "9~") & ~stripped.between("0X", "0y")
    numeric_prefix = regexp_extract(
        regexp_replace(text, _FORMATTING_PATTERN, ""), _LEADING_NUMBER, 0
    )
    return coalesce(
        when(starts_as_decimal, stripped.try_cast("double")),
        nullif(numeric_prefix, lit("")).cast("double") + 0.0,
        lit(0.0),
    )


def is_finite(number: Column) -> Column:
    """True unless the number is infinite or NaN."""
    return F.abs(number) < math.inf


def fits_bigint(number: Column) -> Column:
    """True if a double is integral and fits in a 64-bit integer."""
    return (number == rint(number)) & (F.abs(number) < 2.0**63)


def relative_change(treatment: Column, control: Column) -> Column:
    """Return ``(treatment - control) / control``; null if either input is null or the ratio is not finite."""
    ratio = try_divide(treatment - control, control)
    return when(is_finite(ratio), ratio)


def pct_delta(treatment: Column, control: Column) -> Column:
    """Return the relative change in percent."""
    return relative_change(treatment, control) * 100


def any_exceeds(changes: list[Column], threshold: float | Column) -> Column:
    """True if any change exceeds the threshold in magnitude; otherwise null if any is null, and false if none is."""
    return reduce(or_, [F.abs(change) > threshold for change in changes])
