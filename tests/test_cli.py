"""End-to-end tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from reportlift.cli import main
from tests.support.builders import csv_report, write_files
from tests.support.compare import collect_tuples


def test_dataset_lifecycle_from_deployment_to_expiry(spark, data_dir, tmp_path, capsys):
    location = str(tmp_path / "dataset")
    files = {
        "media-1.csv": csv_report("E/t/old", imps=50),
        "media-2.csv": csv_report("E/t/new", imps=50, day="1/30/2024"),
    }
    analysis_args = ["--min-imps", "10", "--control", "old", "--treatment", "new"]

    def run(command, *args):
        main([command, location, *map(str, args), "--database", "from_cli"])
        return capsys.readouterr().out

    run("deploy", *analysis_args)
    assert "media-2.csv" in run(
        "ingest-folder", write_files(tmp_path / "landing", files), "--min-imps", 10
    )
    assert "E/t" not in run("show-tests", *analysis_args)

    for command in ("replay-quarantine", "remove-repeats", "compact", "recover"):
        run(command)
    assert collect_tuples(
        spark.table("from_cli.active_ab_tests"), "test_key", "default_imps"
    ) == [("E/t", 50)]
    assert "E/t" in run("show-tests")
    assert "E/t" not in run("show-tests", "--min-imps", 50)
    assert "appeared" in run("refresh-summaries")
    run("analyse-events", tmp_path / "checkpoint")
    run("show-table", "verdicts", "--output", tmp_path / "verdicts")
    assert collect_tuples(
        pq.read_table(tmp_path / "verdicts").to_pylist(), "test_key", "listed"
    ) == [("E/t", True)]

    assert "E/t" in run(
        "refresh",
        data_dir,
        "--run-time",
        "2024-02-08",
        "--sender",
        "nobody",
        "--retention-days",
        10,
    )
    assert "Expired Media dates: 1" in run(
        "expire", "--as-of", "2024-02-09", "--retention-days", 10
    )
    assert spark.table("from_cli.active_ab_tests").isEmpty()


def test_ingest_mailbox_applies_search_options(spark, data_dir, tmp_path, capsys):
    args = [
        "ingest-mailbox",
        str(tmp_path),
        data_dir,
        "--run-time",
        "2025-01-01T08:00",
        "--max-threads",
        "1",
    ]
    main(args)
    assert "loaded" not in capsys.readouterr().out
    main([*args, "--backfill"])
    output = capsys.readouterr().out
    assert (output.count("loaded"), output.count("after-run")) == (1, 1)


def test_resolves_query_by_name(spark, data_dir, capsys):
    main(["query", "newest_report_threads", data_dir])
    assert "after-run" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "read_table", data_dir])
