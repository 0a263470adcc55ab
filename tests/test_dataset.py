"""Tests for dataset deployment and table writes."""

import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from reportlift.config import ExperimentSettings
from reportlift.jobs.maintenance import append_reports, compact_tables, import_history
from reportlift.operators.experiments import active_ab_tests
from reportlift.schema import REPORT_COLUMNS, REPORT_TABLES, ddl
from reportlift.sources.tables import table_path
from reportlift.storage.dataset import Dataset
from reportlift.storage.specs import REPORTS, SITE_DAYS
from tests.support.builders import arrow_table, make_df, report_row, reports
from tests.support.compare import assert_same_rows, collect_rows, collect_tuples
from tests.support.odd_rows import edge_case_tables
from tests.support.storage import (
    SimulatedCrash,
    inject_crash,
    data_files,
    local_path,
    reopen_dataset,
)


def test_redeploy_preserves_rows_and_replaces_view(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path / "the team's data"), "team").deploy()
    rows = edge_case_tables()["media_report"]
    append_reports(dataset, reports(spark, rows))
    assert sorted(spark.table("team.media_report").columns) == sorted(REPORT_COLUMNS)

    settings = ExperimentSettings(
        min_imps=500, delta_threshold=0.6, treatment="holdout"
    )
    for deployed in (
        dataset.deploy(settings),
        reopen_dataset(dataset),
        reopen_dataset(dataset).deploy(),
    ):
        assert_same_rows(deployed.reports(), rows)
        actual, expected = collect_rows(deployed.test_view()), collect_rows(
            active_ab_tests(reports(spark, rows), settings)
        )
        assert_same_rows(actual, expected)
        assert [row["test_key"] for row in actual] == [
            row["test_key"] for row in expected
        ]


def test_rejects_reused_or_unsafe_database_name(spark, dataset, tmp_path):
    with pytest.raises(ValueError, match="already exists"):
        Dataset(spark, str(tmp_path / "elsewhere"), dataset.database)
    with pytest.raises(ValueError, match="database name"):
        Dataset(spark, str(tmp_path / "elsewhere"), "a; b")


def test_rejects_non_empty_directory_that_is_not_a_dataset(spark, tmp_path):
    (tmp_path / "media_report").mkdir()
    with pytest.raises(ValueError, match="neither empty nor a dataset"):
        Dataset(spark, str(tmp_path))
    assert [entry.name for entry in tmp_path.iterdir()] == ["media_report"]


def write_history(directory, **rows_by_type):
    directory.mkdir()
    for report_type, name in REPORT_TABLES.items():
        pq.write_table(
            arrow_table(ddl(REPORT_COLUMNS), rows_by_type.get(report_type, [])),
            table_path(directory, name),
        )
    return str(directory)


@pytest.mark.parametrize("column", ["ingest_timestamp", "report_type"])
def test_null_in_required_column_rejects_entire_batch(spark, dataset, tmp_path, column):
    valid_row = report_row()
    invalid_row = report_row(report_type="Video") | {column: None}
    with pytest.raises(PySparkException, match=f"refuses rows without {column}"):
        append_reports(dataset, reports(spark, [valid_row, invalid_row]))
    with pytest.raises(ValueError, match=column):
        import_history(
            dataset,
            write_history(tmp_path / "history", Media=[valid_row], Video=[invalid_row]),
        )
    assert not data_files(dataset, "*")


def test_unknown_report_type_raises_instead_of_dropping_rows(spark, dataset):
    with pytest.raises(PySparkException, match="Unknown report_type Audio"):
        append_reports(
            dataset, reports(spark, [report_row(), report_row(report_type="Audio")])
        )
    assert not data_files(dataset, "*")


def test_interrupted_import_resumes_idempotently_across_compaction(dataset, tmp_path):
    rows = [report_row()] * 3 + [report_row(date=None)]
    history_dir = write_history(tmp_path / "history", Media=rows)
    append = dataset.table(REPORTS["Media"]).append
    inject_crash(
        dataset,
        REPORTS["Media"],
        "append",
        lambda df, source: append(df.filter("_row_no = 1"), source),
    )
    with pytest.raises(SimulatedCrash):
        import_history(dataset, history_dir)

    restarted = reopen_dataset(dataset)
    for _ in range(2):
        import_history(restarted, history_dir)
        assert_same_rows(restarted.reports(), rows)
        compact_tables(restarted)


def test_only_skewed_partitions_are_split_and_files_are_sorted(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path), rows_per_file=100)
    large_partition = [report_row()] * 300 + [
        report_row(f"E/{i % 7}/active", site=str(-i)) for i in range(100)
    ]
    small_partition = [report_row(tag, date=None) for tag in ("b", None, "a")]
    append_reports(
        dataset, reports(spark, large_partition + small_partition).repartition(3)
    )

    row_counts = [
        pq.read_metadata(file).num_rows
        for file in data_files(dataset, "media_report/date=2024-01-20")
    ]
    assert (sum(row_counts), len(row_counts)) == (400, 4)
    assert max(row_counts) <= 120
    assert len(data_files(dataset)) == 5
    for file in data_files(dataset):
        rows = pq.ParquetFile(file).read().to_pylist()
        assert [(row["debug"], row["site"]) for row in rows] == collect_tuples(
            rows, "debug", "site"
        )


def test_orphaned_files_from_killed_job_are_not_committed(spark, dataset):
    append_reports(dataset, reports(spark, [report_row()]))
    (committed_file,) = data_files(dataset)
    orphan_dir = (
        local_path(dataset)
        / "media_report/_temporary/0/task_1_0001_m_000000"
        / committed_file.parent.name
    )
    orphan_dir.mkdir(parents=True)
    shutil.copy(committed_file, orphan_dir / "part-abandoned.parquet")

    append_reports(dataset, reports(spark, [report_row()]))
    assert dataset.reports().count() == 2


def test_upsert_matches_null_keys_and_rewrites_only_affected_partitions(spark, dataset):
    def upsert(*totals):
        rows = [
            {"date": day, "month": day, "site": site, "imps": imps}
            for day, site, imps in totals
        ]
        dataset.commit(
            [dataset.upsert(SITE_DAYS, make_df(spark, ddl(SITE_DAYS.columns), rows))]
        )

    day = date(2024, 1, 1)
    upsert((None, None, 1), (None, "a", 2), (day, None, 3))
    january_files = data_files(dataset, "site_days/month=2024-01-01")
    upsert((None, None, 10), (None, "b", 20))
    expected = [(None, None, 10), (None, "a", 2), (None, "b", 20), (day, None, 3)]
    assert collect_tuples(dataset.read(SITE_DAYS), "date", "site", "imps") == expected
    assert january_files <= data_files(dataset)
