"""Build and parse ready events: JSON messages ``{results: [...], timestamp}`` describing what a run loaded.

The outbox stores each event as numbered chunks, while subscribers receive it whole. The readers accept either form.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    concat_ws,
    expr,
    flatten,
    forall,
    format_string,
    from_json,
    get,
    inline,
    lit,
    sha2,
    struct,
    transform,
    when,
    xxhash64,
)

from reportlift.functions.dates import iso_instant
from reportlift.functions.tags import split_variant_tag
from reportlift.operators.skew import join_summary, with_position
from reportlift.schema import TEST_KEY

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_BODY_PREFIX = '{"results":['

# The columns that describe a processed report, with their JSON names and types.
RESULT_FIELDS = {
    "filename": ("filename", "string"),
    "report_type": ("reportType", "string"),
    "message_id": ("messageId", "string"),
    "total_rows": ("totalRows", "bigint"),
    "inserted_rows": ("insertedRows", "bigint"),
    "skipped_rows": ("skippedRows", "bigint"),
    "rejected_rows": ("rejectedRows", "bigint"),
    "qualified_variants": ("qualifiedVariants", "array<string>"),
}


def build_events(reports: DataFrame) -> DataFrame:
    """Build one chunked event per run, as ``(event_id, published_at, body, piece, pieces)``.

    Each report produces one row. Concatenating an event's bodies by ``piece``, from 1 to ``pieces``, gives its JSON.
    ``reports`` must have ``run_time``, the ``RESULT_FIELDS``, and the sort keys ``received_at`` and ``file_id``.
    """
    result = struct(
        *(col(column).alias(name) for column, (name, _) in RESULT_FIELDS.items())
    )
    results = reports.select(
        col("run_time").alias("published_at"),
        "received_at",
        "file_id",
        result.alias("result"),
    )
    chunks = with_position(
        results, ["received_at", "file_id"], ["published_at"], ties=["result"]
    ).selectExpr(
        "struct(published_at) AS run",
        "published_at",
        "position AS piece",
        "to_json(result) AS json",
    )
    runs = chunks.groupBy("run").agg(
        expr("count(*) AS pieces"), expr("bit_xor(xxhash64(piece, json)) AS digest")
    )
    prefix = when(col("piece") == 1, _BODY_PREFIX).otherwise(",")
    body = concat_ws(
        "", prefix, "json", when(col("piece") == col("pieces"), _body_suffix())
    )
    return join_summary(chunks, runs, ["run"]).select(
        xxhash64("published_at", "digest").alias("event_id"),
        "published_at",
        body.alias("body"),
        "piece",
        "pieces",
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events by ``event_id``, or by ``(event_id, piece)`` if they are chunked."""
    return events.dropDuplicates(
        ["event_id", "piece"] if _is_chunked(events) else ["event_id"]
    )


def _body_suffix() -> Column:
    timestamp = concat(
        lit(',"timestamp":"'), iso_instant(col("published_at")), lit('"')
    )
    return concat_ws("", lit("]"), timestamp, lit("}"))


def _is_chunked(events: DataFrame) -> bool:
    return "piece" in events.columns


def _wrap_chunks(events: DataFrame) -> DataFrame:
    """Add the missing JSON prefix and suffix to each chunk so that it can be parsed independently."""
    if not _is_chunked(events):
        return events
    body = when(
        col("piece") > 1, concat(lit(_BODY_PREFIX), expr("substr(body, 2)"))
    ).otherwise(col("body"))
    suffix = when(col("piece") < col("pieces"), _body_suffix()).otherwise("")
    return events.withColumn("body", concat(body, suffix)).drop("pieces")


def _parse_body(result_type: str) -> Column:
    """Parse ``body``, returning null unless it is a single JSON object whose results all match ``result_type``."""
    # The parser ignores trailing content after a complete value, so parse the body in an array between two
    # sentinels. The body cannot forge a sentinel, because the sentinels contain the body's own hash.
    sentinel = format_string('{"timestamp":"%s"}', sha2("body", 256))
    wrapped = concat(
        lit('{"three":['), sentinel, lit(","), "body", lit(","), sentinel, lit("]}")
    )
    schema = f"three array<struct<timestamp string, results array<{result_type}>>>, corrupt string"

    def unwrap_body(parsed: Column) -> Column:
        elements = parsed["three"]
        digest = sha2("body", 256)
        sentinels_match = (get(elements, 0)["timestamp"] == digest) & (
            get(elements, 2)["timestamp"] == digest
        )
        return when(parsed["corrupt"].isNull() & sentinels_match, get(elements, 1))

    # Passing the parsed value through a lambda makes Spark parse it only once.
    return transform(array(from_json(wrapped, schema, _STRICT_JSON)), unwrap_body)[0]


def _parse_bodies(events: DataFrame) -> DataFrame:
    """Replace ``body`` with ``event_timestamp`` and ``results``, an array of JSON strings."""
    parsed = events.withColumn("parsed", _parse_body("string"))
    return parsed.selectExpr(
        "*", "parsed.timestamp AS event_timestamp", "parsed.results"
    ).drop("body", "parsed")


def _explode_results(parsed: DataFrame) -> DataFrame:
    """Explode results into rows with a 1-based ``position``; an event without results gets position 0."""
    exploded = parsed.selectExpr(
        "*", "posexplode_outer(results) AS (position, result)"
    ).drop("results")
    exploded = exploded.withColumn("result", _parse_text_fields(col("result")))
    fields = {column: _cast_field(col("result"), column) for column in RESULT_FIELDS}
    offset = "nvl(piece, 1)" if _is_chunked(parsed) else "1"
    return exploded.withColumns(
        {"position": expr(f"nvl(position + {offset}, 0)"), **fields}
    ).drop("result", "piece")


def _parse_text_fields(result: Column) -> Column:
    """Parse a result's fields as strings, so that a type mismatch in one does not affect the others."""
    return from_json(
        result,
        ", ".join(f"{name} string" for name, _ in RESULT_FIELDS.values()),
        _STRICT_JSON,
    )


def _cast_field(texts: Column, column: str) -> Column:
    name, data_type = RESULT_FIELDS[column]
    return (
        from_json(texts[name], data_type)
        if data_type.startswith("array")
        else texts[name].try_cast(data_type)
    )


def extract_event_results(events: DataFrame) -> DataFrame:
    """Return one row per result of batch or streaming events, preserving the events' other columns."""
    return _explode_results(_parse_bodies(_wrap_chunks(events))).filter("position > 0")


def load_log(events: DataFrame) -> DataFrame:
    """List the reports in received events, with one 'unusable' row for each malformed or empty event."""
    all_objects = forall(
        _parse_body("struct<filename string>")["results"],
        lambda result: result.isNotNull(),
    )
    validated = _wrap_chunks(deduplicate_events(events)).withColumn(
        "body", when(all_objects, col("body"))
    )
    return _explode_results(_parse_bodies(validated)).selectExpr(
        "event_id",
        "position",
        "if(position > 0, 'ok', 'unusable') AS status",
        "if(position > 0, try_cast(event_timestamp AS timestamp), NULL) AS event_time",
        *[column for column in RESULT_FIELDS if column != "rejected_rows"],
    )


def named_tests(events: DataFrame) -> DataFrame:
    """List the distinct tests referenced by each event's qualified tags, ignoring duplicate deliveries.

    An unchunked event's tests are deduplicated within its row, so streaming state holds only event ids. Chunks may
    arrive in different micro-batches, so for chunked events the state holds each event's tests.
    """

    def extract_tests(result: Column) -> Column:
        report_type = _cast_field(result, "report_type").alias("report_type")
        tags = _cast_field(result, "qualified_variants")
        return transform(
            tags,
            lambda tag: struct(
                report_type, split_variant_tag(tag)[0].alias("test_key")
            ),
        )

    tests = array_distinct(
        flatten(
            array_compact(
                transform(transform("results", _parse_text_fields), extract_tests)
            )
        )
    )
    parsed = _parse_bodies(
        _wrap_chunks(events) if _is_chunked(events) else deduplicate_events(events)
    )
    event_tests = parsed.select("event_id", "published_at", inline(tests)).dropna(
        subset=list(TEST_KEY)
    )
    return (
        event_tests.dropDuplicates(["event_id", *TEST_KEY])
        if _is_chunked(events)
        else event_tests
    )
