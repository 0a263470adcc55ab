"""Helpers for parsing variant tags of the form ``prefix / name / weight / label``."""

from pyspark.sql import Column
from pyspark.sql.functions import left, length, substring_index, when

from reportlift.functions.text import trim_white_space


def is_variant_tag(tag: Column) -> Column:
    """True if the tag has both a test key and a label. Avoids the cost of splitting the tag."""
    return tag.contains("/") & ~tag.endswith("/")


def split_variant_tag(tag: Column) -> tuple[Column, Column]:
    """Split a tag at its last slash into the trimmed test key and variant label.

    A tag without a slash has only a label. An empty tag, or one that ends in a slash, has neither.
    """
    label = substring_index(tag, "/", -1)
    test_key = left(tag, length(tag) - length(label) - 1)
    return when(is_variant_tag(tag), trim_white_space(test_key)), when(
        label != "", trim_white_space(label)
    )
