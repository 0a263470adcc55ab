"""Find report mail in an exported mailbox, and select and fetch the attachment to load."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
)

from reportlift.config import DEFAULT_INGEST, IngestSettings
from reportlift.functions.dates import timestamp_literal, lookback_cutoff
from reportlift.functions.reports import classify_report, is_report_format
from reportlift.functions.text import decode_base64, has_extension, is_non_empty
from reportlift.operators.skew import (
    MAX_BROADCAST_KEYS,
    broadcast_or_shuffle,
    join_summary,
    with_shuffle_hint,
)
from reportlift.scratch import materialize, materialize_counted
from reportlift.sources.archives import archive_status, unpack_files

_PAYLOAD_KEY = ["message_id", "attachment_id"]
_ENTRY_KEY = ["message_id", "entry_pos"]

# The fields of a report attachment. The first two define its sort order within the thread.
REPORT_ENTRY = (
    "message_pos",
    "entry_pos",
    "message_id",
    "attachment_id",
    "filename",
    "report_type",
    "received_at",
)


def is_report_mail(sender: str) -> Column:
    """True for a message from the sender that has an attached file of any kind."""
    return (col("sender") == sender) & expr(
        "exists(attachments, entry -> entry.filename != '')"
    )


def _matches_search(run_time: datetime, settings: IngestSettings) -> Column:
    matches = is_report_mail(settings.sender)
    if settings.lookback_days is None:
        return matches
    return matches & (
        col("received_at")
        >= lookback_cutoff(timestamp_literal(run_time), settings.lookback_days)
    )


def search_threads(
    messages: DataFrame, run_time: datetime, settings: IngestSettings = DEFAULT_INGEST
) -> DataFrame:
    """List the threads with recent report mail and its latest received time. Only matching messages are read."""
    matching = messages.filter(_matches_search(run_time, settings))
    return matching.groupBy("thread_id").agg(
        F.max("received_at").alias("last_received_at")
    )


def find_report_threads(
    messages: DataFrame, run_time: datetime, settings: IngestSettings = DEFAULT_INGEST
) -> DataFrame:
    """Return the threads that ``search_threads`` finds, with their matching and total message counts."""
    matches = _matches_search(run_time, settings)
    threads = messages.groupBy("thread_id").agg(
        count_if(matches).alias("matching_messages"),
        F.count("*").alias("message_count"),
        F.max(when(matches, col("received_at"))).alias("last_received_at"),
    )
    return threads.filter("matching_messages > 0")


def limit_threads(threads: DataFrame, max_threads: int) -> DataFrame:
    """Keep the ``max_threads`` threads with the newest report mail, and add a 1-based ``position``."""
    page = threads.orderBy(desc("last_received_at"), "thread_id").limit(max_threads)
    entry_sql = (
        "struct(-unix_micros(last_received_at) AS age, thread_id, last_received_at)"
    )
    ordered = page.agg(expr(f"sort_array(collect_list({entry_sql})) AS page"))
    return ordered.select(posexplode("page")).selectExpr(
        "col.thread_id", "pos + 1 AS position", "col.last_received_at"
    )


def scan_attachments(messages: DataFrame) -> DataFrame:
    """Explode each message's attachment list into one row per entry, with the message's subject."""
    entries = messages.selectExpr(
        "thread_id",
        "message_id",
        "message_pos",
        "received_at",
        "get(filter(headers, header -> header.name = 'Subject'), 0).value AS subject",
        "posexplode(attachments) AS (entry_pos, entry)",
    )
    return entries.select("*", "entry.filename", "entry.attachment_id").drop("entry")


def _is_file() -> Column:
    return is_non_empty(col("filename")) & is_non_empty(col("attachment_id"))


def filter_attachments(entries: DataFrame) -> DataFrame:
    """Keep the entries that are downloadable ZIP or CSV files."""
    return entries.filter(_is_file() & is_report_format(col("filename")))


def classify_attachments(entries: DataFrame) -> DataFrame:
    """Add ``verdict`` ('report' or the reason the entry is ignored) and, for reports, ``report_type``."""
    report_type = classify_report(col("filename"), col("subject"))
    verdict = (
        when(~_is_file(), "not_a_file")
        .when(~is_report_format(col("filename")), "other_format")
        .when(report_type.isNull(), "unclassified")
        .otherwise("report")
    )
    return entries.withColumns(
        {"verdict": verdict, "report_type": when(verdict == "report", report_type)}
    )


def report_candidates(messages: DataFrame) -> DataFrame:
    """List the attachments classified as reports, regardless of sender or received time."""
    files = filter_attachments(scan_attachments(messages))
    classified = files.withColumn(
        "report_type", classify_report(col("filename"), col("subject"))
    )
    return classified.filter("report_type IS NOT NULL").select(
        "thread_id", *REPORT_ENTRY
    )


def prune_candidates(candidates: DataFrame) -> DataFrame:
    """Drop candidates after each thread's first plain CSV. A CSV is never skipped, so they cannot be selected."""
    position = struct("message_pos", "entry_pos")
    first_csv = (
        candidates.filter(~_is_archive())
        .groupBy("thread_id")
        .agg(F.min(position).alias("first_csv"))
    )
    joined = join_summary(
        candidates, with_shuffle_hint(first_csv), ["thread_id"], "left"
    )
    return joined.filter(
        col("first_csv").isNull() | (position <= col("first_csv"))
    ).drop("first_csv")


def describe_payloads(messages: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return each attached file's download status, size, digest and number of files with identical content."""
    digests = payloads.withColumn("content", decode_base64(col("data"))).selectExpr(
        *_PAYLOAD_KEY,
        "nvl2(data, nvl2(content, 'ok', 'undecodable'), 'missing') AS status",
        "bigint(length(content)) AS byte_length",
        "sha2(content, 256) AS sha256",
    )
    entries = scan_attachments(messages).filter(_is_file())
    files = materialize(
        entries.join(digests.distinct(), _PAYLOAD_KEY, "left").selectExpr(
            *_ENTRY_KEY,
            "filename",
            "nvl(status, 'missing') AS status",
            "byte_length",
            "sha256",
        )
    )
    copy_counts = files.groupBy("sha256").agg(F.count("*").alias("copies"))
    return join_summary(files, copy_counts, ["sha256"], "left").select(
        *files.columns, "copies"
    )


def unpack_candidates(
    candidates: DataFrame, payloads: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Decode and unpack the candidates in one payload scan. Returns the usable reports and materialized chunks.

    Archives without a CSV are skipped. Corrupt archives are kept, because they must fail their thread. Each report
    has the ``file_id`` of its chunks, or null if it was never downloaded.
    """
    candidates, downloads = _fetch_payloads(candidates, payloads)
    file_key = struct(monotonically_increasing_id().alias("file_id"), *_ENTRY_KEY)
    unpacked = unpack_files(
        downloads.withColumn("file_id", file_key), verify_first=False
    )
    chunks = materialize(unpacked.select("file_id.*", *unpacked.columns[1:]))
    files = chunks.filter("line_no <= 0").groupBy(*_ENTRY_KEY)
    files = files.agg(
        F.min("file_id").alias("file_id"), F.min("status").alias("status")
    )
    reports = candidates.join(with_shuffle_hint(files), _ENTRY_KEY, "left").filter(
        "NOT status <=> 'no_csv'"
    )
    return reports.drop("status"), chunks


def report_entry(reports: DataFrame) -> Column:
    """Pack all report columns except ``thread_id`` into a struct that sorts by position within the thread."""
    return struct(*dict.fromkeys([*REPORT_ENTRY, *reports.drop("thread_id").columns]))


def first_report_per_thread(reports: DataFrame) -> DataFrame:
    """Keep the first report of each thread, in message and attachment order.

    If a mailbox groups several days' reports into one thread, all but the first are dropped. Set
    ``thread_id`` to the message id beforehand to take one report from every message instead.
    """
    first_reports = reports.groupBy("thread_id").agg(
        F.min(report_entry(reports)).alias("report")
    )
    return first_reports.select("thread_id", "report.*")


def describe_first_reports(messages: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return each thread's selected report, the number of archives skipped before it, and its read status."""
    candidates, downloads = _fetch_payloads(
        prune_candidates(report_candidates(messages)), payloads
    )
    status = (
        when(col("content").isNull(), "error")
        .when(_is_archive(), archive_status(when(_is_archive(), col("content"))))
        .otherwise("ok")
    )
    statuses = downloads.select(*_ENTRY_KEY, status.alias("status")).distinct()
    with_status = candidates.join(statuses, _ENTRY_KEY, "left").fillna(
        "error", ["status"]
    )

    threads = with_status.groupBy("thread_id").agg(
        F.min(when(col("status") != "no_csv", report_entry(with_status))).alias(
            "report"
        ),
        expr(
            "collect_list(struct(message_pos, entry_pos)) FILTER (WHERE status = 'no_csv') AS without_csv"
        ),
    )
    selected = threads.filter("report IS NOT NULL").select(
        "thread_id", "report.*", "without_csv"
    )
    skipped_count_sql = "size(filter(without_csv, place -> place < struct(message_pos, entry_pos))) AS passed_over"
    return selected.selectExpr(
        "thread_id", *_ENTRY_KEY, "filename", "report_type", skipped_count_sql, "status"
    )


def _is_archive() -> Column:
    return has_extension(col("filename"), "zip")


def _fetch_payloads(
    candidates: DataFrame, payloads: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized candidates and their downloads, whose ``content`` is null if undecodable.

    Candidate keys are broadcast unless there are too many, so payloads are decoded without being shuffled.
    """
    candidates, count = materialize_counted(candidates)
    keys = broadcast_or_shuffle(
        candidates.select(*_PAYLOAD_KEY, "entry_pos", "filename"),
        count,
        MAX_BROADCAST_KEYS,
    )
    return candidates, payloads.join(keys, _PAYLOAD_KEY).withColumn(
        "content", decode_base64(col("data"))
    )
