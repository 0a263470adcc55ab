"""Find each report's header and bind its columns to the report fields.

Headers are treated as data rather than schema, so one query plan handles any number of files and layouts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    map_from_arrays,
    regexp,
    reverse,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from reportlift.config import HEADER_SCAN_LINES
from reportlift.functions.cells import header_names
from reportlift.functions.text import build_terms_pattern, lower_case
from reportlift.operators.skew import join_summary
from reportlift.schema import FIELDS

# The search terms used to match column names to each field.
FIELD_TERMS = {
    "date": ("date",),
    "debug": ("debug",),
    "site": ("site", "domain"),
    "size": ("size", "dimension"),
    "format": ("format", "type"),
    "imps": ("imps",),
    "clicks": ("click",),
    "ctr": ("ctr",),
    "rpm": ("rpm", "ecpm"),
    "cpm": ("cpm",),
    "revenue": ("rev", "earn", "income"),
}
# Each field's column name in the standard export.
STANDARD_NAMES = {**{field: field for field in FIELDS}, "imps": "imps."}

_LAYOUT = ("found", "header")


def is_header_candidate(
    line: Column, line_no: Column, scan_lines: int = HEADER_SCAN_LINES
) -> Column:
    """True for any of the first ``scan_lines`` lines that contains both 'debug' and 'imp', even a title line."""
    return (
        (line_no < scan_lines)
        & line.rlike(build_terms_pattern("debug"))
        & line.rlike(build_terms_pattern("imp"))
    )


def locate_headers(lines: DataFrame, scan_lines: int = HEADER_SCAN_LINES) -> DataFrame:
    """Find each file's header: the first candidate line (``found``), falling back to the file's first line.

    Returns ``(file_id, header_line_no, found, header, body_lines)``; ``body_lines`` counts lines after the header.
    """
    is_fallback = ~is_header_candidate(col("line"), col("line_no"), scan_lines)
    candidate = struct(is_fallback.alias("is_fallback"), "line_no", "line")
    files = lines.groupBy("file_id").agg(
        F.min(candidate).alias("head"),
        count("*").alias("line_count"),
        expr(f"collect_list(line_no) FILTER (WHERE line_no < {scan_lines}) AS scanned"),
    )
    return files.selectExpr(
        "file_id",
        "head.line_no AS header_line_no",
        "NOT head.is_fallback AS found",
        "head.line AS header",
        "line_count - 1 - size(filter(scanned, line_no -> line_no < head.line_no)) AS body_lines",
    )


def bind_columns(headers: DataFrame) -> DataFrame:
    """Add the bindings from ``bind_layouts`` to headers, computing them once per distinct layout."""
    layouts = bind_layouts(headers.select(*_LAYOUT).distinct())
    return join_summary(headers, layouts, _LAYOUT)


def bind_layouts(headers: DataFrame) -> DataFrame:
    """Add each header's column ``names`` and the ``positions`` of ``FIELDS`` in it, null if unbound.

    A field's candidate is the first name containing one of its terms, provided the header was ``found``. The
    field binds, in order of preference, to the column matching the lowercased candidate, the first name
    containing its standard name, or the candidate itself. Duplicate names resolve to their last occurrence,
    and several fields may bind to the same column.
    """
    names = col("names")

    def find_first_match(pattern: Column) -> Column:
        return get(F.filter(names, lambda name: regexp(name, pattern)), 0)

    def resolve_position(candidate: Column, standard_name: Column) -> Column:
        lowered = lower_case(candidate)
        name = coalesce(
            when(array_contains(names, lowered), lowered),
            find_first_match(standard_name),
            candidate,
        )
        return (size(names) - array_position(reverse(names), name)).cast("int")

    term_patterns = lit([build_terms_pattern(*FIELD_TERMS[field]) for field in FIELDS])
    standard_names = lit(
        [build_terms_pattern(STANDARD_NAMES[field]) for field in FIELDS]
    )
    candidates = transform(
        term_patterns, lambda pattern: when(col("found"), find_first_match(pattern))
    )
    return headers.withColumn("names", header_names(col("header"))).withColumn(
        "positions", zip_with(candidates, standard_names, resolve_position)
    )


def resolve_columns(headers: DataFrame) -> DataFrame:
    """List each file's bindings as ``(file_id, field, column_name, position)``, one row per field."""
    bindings = map_from_arrays(lit(list(FIELDS)), "positions")
    fields = bind_columns(headers).select(
        "file_id", "names", explode(bindings).alias("field", "position")
    )
    return fields.selectExpr(
        "file_id", "field", "get(names, position) AS column_name", "position"
    )


def summarize_layouts(headers: DataFrame) -> DataFrame:
    """Count files per header layout, and list the fields that are unbound or share a column."""
    layouts = headers.groupBy(*_LAYOUT).agg(
        count("*").alias("file_count"), F.sum("body_lines").alias("body_lines")
    )
    bound = bind_layouts(layouts).withColumn(
        "bindings", map_from_arrays(lit(list(FIELDS)), "positions")
    )

    def build_field_filter(condition: str) -> str:
        return f"sort_array(map_keys(map_filter(bindings, (field, position) -> {condition})))"

    return bound.selectExpr(
        *layouts.columns,
        build_field_filter("position IS NULL") + " AS unbound_fields",
        build_field_filter("size(filter(positions, other -> other = position)) > 1")
        + " AS shared_fields",
        "bindings.debug IS NOT NULL AND bindings.imps IS NOT NULL AS loadable",
    )
