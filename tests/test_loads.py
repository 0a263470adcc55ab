"""Tests for loading from the mailbox, the landing directory and parsed records."""

import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, length, lit, sequence

from reportlift.config import IngestSettings
from reportlift.jobs.load import load_records, publish_events, run_summary
from reportlift.jobs.mailbox import follow_triggers, ingest_mailbox
from reportlift.operators.cleaning import (
    validate_records,
    count_records_by_tag,
    with_load_stats,
)
from reportlift.operators.events import (
    extract_event_results,
    build_events,
    load_log,
    named_tests,
)
from reportlift.operators.experiments import detect_tests
from reportlift.plans import loading
from reportlift.plans.common import read_mailbox
from reportlift.sources.tables import read_table
from reportlift.storage.specs import LEDGER, OUTBOX, QUARANTINE, REPORTS
from tests.support.builders import (
    NOW,
    Mail,
    zip_archive,
    parse_utc,
    csv_report,
    make_df,
    parsed_file,
    parsed_record,
    reports,
)
from tests.support.compare import (
    assert_same_rows,
    plans_run,
    collect_rows,
    collect_tuples,
)
from tests.support.samples import reference_mailbox, report_rows, table_rows
from tests.support.storage import (
    SimulatedCrash,
    inject_crash,
    data_files,
    reopen_dataset,
)


def stored_rows(results):
    return [row for result in results.values() for row in result.rows]


def event_bodies(dataset):
    rows_by_event = {}
    for row in (
        dataset.read(OUTBOX).orderBy("published_at", "event_id", "piece").collect()
    ):
        rows_by_event.setdefault(row.event_id, []).append(row)
    for rows in rows_by_event.values():
        assert [(row.piece, row.pieces) for row in rows] == [
            (i + 1, len(rows)) for i in range(len(rows))
        ]
    return [
        json.loads("".join(row.body for row in rows)) for rows in rows_by_event.values()
    ]


def test_mailbox_ingest_loads_logs_and_publishes_each_thread_once(
    spark, data_dir, dataset
):
    expected = reference_mailbox(data_dir).run(NOW)
    ingest_mailbox(dataset, *read_mailbox(spark, data_dir), NOW)
    assert_same_rows(dataset.reports(), stored_rows(expected))

    ledger = {
        entry["source_id"]: entry for entry in collect_rows(run_summary(dataset, NOW))
    }
    assert ledger.keys() == expected.keys()
    assert all(
        result.entry.items() <= ledger[thread_id].items()
        for thread_id, result in expected.items()
    )
    assert all(
        ledger[thread_id]["error"]
        for thread_id in ("corrupt", "checksum", "malformed", "missing")
    )
    rejected = collect_tuples(
        dataset.read(QUARANTINE), "source_id", "bad_field", "bad_value"
    )
    assert ("bad-date", "date", "2024/1/30") in rejected

    (event,) = event_bodies(dataset)
    loaded = [entry for entry in ledger.values() if entry["outcome"] == "loaded"]
    assert event["timestamp"] == "2024-02-01T08:00:00.000Z"
    assert collect_tuples(
        event["results"], "messageId", "insertedRows"
    ) == collect_tuples(loaded, "message_id", "inserted_rows")

    files_before = data_files(dataset)
    ingest_mailbox(
        reopen_dataset(dataset),
        *read_mailbox(spark, data_dir),
        NOW + timedelta(hours=10),
    )
    assert data_files(dataset) == files_before


def test_backfill_ignores_lookback_window(spark, data_dir):
    results = reference_mailbox(data_dir).run(NOW, lookback_days=None)
    expected = [
        result.entry | {"thread_id": thread_id} for thread_id, result in results.items()
    ]
    assert_same_rows(loading.backfill_mailbox_reports(spark, data_dir), expected)


def test_max_threads_selects_latest_threads(spark, data_dir):
    latest_result = reference_mailbox(data_dir).run(NOW)["after-run"]
    assert_same_rows(
        loading.ingest_mailbox_reports(
            spark, data_dir, NOW, IngestSettings(max_threads=1)
        ),
        latest_result.rows,
    )


def test_no_event_is_published_when_no_report_is_processed(spark, dataset):
    mail_dfs = Mail().send("broken", {"media.zip": b"not an archive"}).frames(spark)
    ingest_mailbox(dataset, *mail_dfs, NOW + timedelta(days=9))
    assert not data_files(dataset)
    ingest_mailbox(dataset, *mail_dfs, NOW)
    assert collect_tuples(dataset.read(LEDGER), "source_id", "outcome") == [
        ("broken", "failed")
    ]
    assert data_files(dataset) == data_files(dataset, "ledger")


def test_follow_triggers_matches_sequential_runs(spark, data_dir, dataset):
    mail_dfs = read_mailbox(spark, data_dir)
    triggers_df = read_table(spark, data_dir, "scan_triggers")
    follow_triggers(
        dataset,
        *mail_dfs,
        triggers_df.filter(triggers_df.fired_at < parse_utc("2024-01-26")),
    )
    follow_triggers(dataset, *mail_dfs, triggers_df)

    expected = reference_mailbox(data_dir).follow(
        [row["fired_at"] for row in table_rows(data_dir, "scan_triggers")]
    )
    assert expected["exported-late"].entry["filename"] == "video.csv"
    assert expected["replaced-too-late"].entry["filename"] == "media.csv"
    assert "fixed-after-lookback" not in expected
    assert_same_rows(dataset.reports(), stored_rows(expected))
    run_times = sorted({(result.entry["run_time"],) for result in expected.values()})
    assert (
        collect_tuples(dataset.read(OUTBOX).filter("piece = 1"), "published_at")
        == run_times
    )

    files_before = data_files(dataset)
    follow_triggers(dataset, *mail_dfs, triggers_df)
    assert data_files(dataset) == files_before

    entries = [
        result.entry | {"thread_id": thread_id}
        for thread_id, result in expected.items()
    ]
    common_columns = ("thread_id", "message_id", "report_type", "inserted_rows")
    batch_df = loading.scheduled_mailbox_runs(spark, data_dir)
    assert collect_tuples(batch_df, *common_columns, "loaded_at") == collect_tuples(
        entries, *common_columns, "run_time"
    )


def test_ab_test_view_combines_mail_and_history_within_retention(spark, data_dir):
    rows = report_rows(data_dir) + stored_rows(reference_mailbox(data_dir).run(NOW))
    retained = [
        row
        for row in rows
        if row["date"] is None or (NOW.date() - row["date"]).days < 365
    ]
    assert_same_rows(
        loading.mailbox_to_ab_tests(spark, data_dir),
        detect_tests(reports(spark, retained)),
    )


@pytest.fixture
def parsed(spark):
    overrides = [
        {},
        {},
        {"imps": "5"},
        {"date": "soon"},
        {"debug": "E/quiet/active", "imps": "10,000"},
    ]
    records = [
        parsed_record(file_id, i, **fields)
        for file_id in (1, 2)
        for i, fields in enumerate(overrides)
    ]
    records.append(parsed_record(3, 0, imps="5"))
    files = [
        parsed_file(1, "Media"),
        parsed_file(2, "Video"),
        parsed_file(3, "Media"),
        parsed_file(4, "Content"),
    ]
    return make_df(spark, "report_files", files), make_df(
        spark, "report_records", records
    )


def test_interrupted_load_is_recovered_by_next_job(dataset, parsed):
    append = dataset.table(REPORTS["Media"]).append
    inject_crash(
        dataset,
        REPORTS["Media"],
        "append",
        lambda df, source: append(df.orderBy("_row_no").limit(1), source),
    )
    inject_crash(dataset, REPORTS["Video"], "append")
    with pytest.raises(SimulatedCrash):
        load_records(dataset, *parsed, NOW)
    assert (dataset.reports().count(), event_bodies(dataset)) == (1, [])

    restarted = reopen_dataset(dataset)
    load_records(restarted, *parsed, NOW + timedelta(hours=1))
    assert restarted.recover() == 0
    expected = [
        (NOW, report_type, imps)
        for report_type in ("Media", "Video")
        for imps in (5, 20_000, 20_000)
    ]
    assert (
        collect_tuples(restarted.reports(), "ingest_timestamp", "report_type", "imps")
        == expected
    )
    rejected = collect_tuples(restarted.read(QUARANTINE), "source_id", "date", "imps")
    assert rejected == [("1", "soon", "20,000"), ("2", "soon", "20,000")]
    (event,) = event_bodies(restarted)
    count_fields = ("totalRows", "insertedRows", "skippedRows", "rejectedRows")
    counts = [[result[field] for field in count_fields] for result in event["results"]]
    assert counts == [[5, 3, 1, 1], [5, 3, 1, 1], [1, 0, 1, 0], [0, 0, 0, 0]]


def test_load_skips_sources_loaded_by_another_application(dataset, parsed):
    assert dataset.read(LEDGER).isEmpty()
    load_records(reopen_dataset(dataset), *parsed, NOW)
    files_before = data_files(dataset)
    load_records(dataset, *parsed, NOW)
    assert data_files(dataset) == files_before


def test_sources_are_reloaded_when_skip_loaded_is_false(dataset, parsed):
    for _ in range(2):
        load_records(
            dataset, *parsed, NOW, IngestSettings(skip_loaded=False, min_imps=9_999)
        )
    assert dataset.reports().count() == 2 * 8


@pytest.fixture
def processed(parsed):
    files_df, records_df = parsed
    return with_load_stats(
        files_df.withColumn("run_time", files_df.received_at),
        count_records_by_tag(validate_records(records_df)),
    )


def test_publish_events_is_idempotent(dataset, processed):
    for _ in range(2):
        publish_events(dataset, processed)
    (event,) = event_bodies(dataset)
    assert [result["qualifiedVariants"] for result in event["results"]] == [
        ["E/t/default"]
    ] * 2 + [[]] * 2


def test_large_run_round_trips_as_single_event(dataset, processed):
    large_run_df = processed.limit(1).withColumn(
        "file_id", explode(sequence(lit(1), lit(50_001)))
    )
    publish_events(dataset, large_run_df.withColumn("total_rows", col("file_id")))
    (event,) = event_bodies(dataset)
    assert [result["totalRows"] for result in event["results"]] == list(
        range(1, 50_002)
    )
    assert (
        extract_event_results(dataset.read(OUTBOX))
        .filter("position = total_rows")
        .count()
        == 50_001
    )


def test_event_chunk_size_is_bounded_for_large_runs(processed):
    large_run_df = processed.limit(1).withColumn(
        "file_id", explode(sequence(lit(1), lit(500)))
    )
    assert build_events(large_run_df).agg(F.max(length("body"))).first()[0] < 1000


@pytest.mark.parametrize("run_time", ["run_time", "timestamp(NULL)"])
def test_chunked_and_unchunked_events_parse_identically(spark, processed, run_time):
    events_df = build_events(processed.withColumn("run_time", expr(run_time)))
    chunks_df = spark.createDataFrame(events_df.toArrow())
    body = "".join(text for _, text in collect_tuples(chunks_df, "piece", "body"))
    unchunked_df = chunks_df.filter("piece = 1").select(
        "event_id", "published_at", lit(body).alias("body")
    )
    unnumbered_df = unchunked_df.unionByName(
        chunks_df.limit(0), allowMissingColumns=True
    )
    for reader in (load_log, named_tests):
        expected = collect_rows(reader(unchunked_df))
        assert expected
        assert_same_rows(reader(chunks_df.union(chunks_df)), expected)
        assert_same_rows(reader(unnumbered_df), expected)


def test_late_trigger_runs_and_payloads_are_scanned_once_without_shuffle(
    spark, dataset, tmp_path
):
    mail = Mail().send("early", {"media.csv": csv_report("E/t/a")}, "2024-01-10 07:00")
    mail.send(
        "late",
        {
            "media.zip": zip_archive({}),
            "video.zip": zip_archive({"a.csv": csv_report("E/t/b")}),
        },
    )
    messages_df, payloads_df = mail.frames(spark)
    payloads_df.write.parquet(str(tmp_path / "payloads"))
    payloads_df = spark.read.parquet(str(tmp_path / "payloads"))

    def count_payload_scans(job, *args):
        with plans_run(spark) as operators:
            job(dataset, messages_df, payloads_df, *args)
        payload_operators = [
            name
            for name, details in operators
            if "data#" in details or "content#" in details
        ]
        assert not any("Exchange" in name for name in payload_operators)
        return payload_operators.count("Scan parquet")

    def make_triggers(*timestamps):
        return make_df(spark, "scan_triggers", [{"fired_at": ts} for ts in timestamps])

    assert count_payload_scans(follow_triggers, make_triggers(NOW)) == 1
    assert count_payload_scans(follow_triggers, make_triggers(NOW)) == 0
    assert (
        count_payload_scans(
            follow_triggers, make_triggers(NOW, parse_utc("2024-01-10 08:00"))
        )
        == 1
    )
    loads = collect_tuples(dataset.read(LEDGER), "source_id", "run_time")
    assert loads == [("early", parse_utc("2024-01-10 08:00")), ("late", NOW)]
    assert (
        count_payload_scans(ingest_mailbox, NOW, IngestSettings(skip_loaded=False)) == 1
    )
