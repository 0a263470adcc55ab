"""String predicates and normalisation helpers shared by the mailbox, header and tag rules."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    translate,
    try_to_binary,
    when,
)

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_white_space(text: Column) -> Column:
    """Trim Unicode whitespace; Spark's ``trim`` leaves tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_non_empty(text: Column) -> Column:
    """True if the text is neither null nor empty. Never returns null."""
    return coalesce(text != "", lit(False))


def build_terms_pattern(*terms: str) -> str:
    """Return a case-insensitive regex that matches any of the ASCII terms as a substring."""
    return "(?i)" + "|".join(re.escape(term) for term in terms)


def has_extension(filename: Column, *extensions: str) -> Column:
    """True if the filename ends in a dot and one of the extensions (case-insensitive)."""
    return filename.rlike(rf"\.(?:{build_terms_pattern(*extensions)})\z")


def lower_case(text: Column) -> Column:
    """Convert text to lowercase. ASCII bypasses the Unicode case tables, which take seconds to load per JVM."""
    is_ascii = length(text) == octet_length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, translated).otherwise(lower(text))


def decode_base64(data: Column) -> Column:
    """Decode standard or URL-safe base64, ignoring ASCII whitespace. Returns null for invalid input."""
    standard = replace(replace(data, lit("-"), lit("+")), lit("_"), lit("/"))
    stripped = when(data.rlike(r"\A[\w+/=-]*+\z"), standard).when(
        data.rlike(r"\A[\w+/=\s-]*+\z"), regexp_replace(standard, r"\s", "")
    )
    return try_to_binary(stripped, lit("base64"))
