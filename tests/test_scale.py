"""Scalability tests: scan pruning, skew handling, and distributed ordering."""

import random
import re
from datetime import date
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from reportlift.config import ExperimentSettings
from reportlift.jobs.maintenance import append_reports
from reportlift.operators.components import connected_components
from reportlift.operators.experiments import recent_tests
from reportlift.operators.skew import join_summary, with_position, with_running_totals
from reportlift.plans import comparisons, experiments, mailbox, parsing
from reportlift.scratch import checkpoint_root, materialize, scratch_scope
from reportlift.sources.tables import read_reports
from tests.support.builders import make_df, report_row, reports
from tests.support.compare import executed_plan, plans_run, collect_tuples


@pytest.fixture(autouse=True)
def long_plan_lines(configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})


def test_detection_scans_each_table_once_without_a_join_or_unused_columns(
    spark, data_dir
):
    plan = executed_plan(experiments.active_ab_tests(spark, data_dir))
    columns = "date:date,debug:string,imps:bigint,ctr:double,rpm:double,cpm:double,revenue:double"
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [columns] * 3
    assert "Join" not in plan


@pytest.mark.parametrize(
    "query",
    [
        experiments.split_variant_tags,
        comparisons.weighted_ab_tests,
        comparisons.ab_tests_across_weights,
        comparisons.ab_tests_by_segment,
        comparisons.cumulative_test_deltas,
    ],
)
def test_tags_are_split_after_aggregating_not_in_the_scan(spark, data_dir, query):
    scans = [
        line
        for line in executed_plan(query(spark, data_dir)).splitlines()
        if "FileScan" in line
    ]
    assert scans
    assert not any("substring_index" in scan for scan in scans)


def test_mail_search_filters_are_pushed_down(spark, data_dir):
    plan = executed_plan(mailbox.newest_report_threads(spark, data_dir))
    assert re.search(
        r"PushedFilters: .*EqualTo\(sender.*GreaterThanOrEqual\(received_at", plan
    )


def test_variant_qualification_prunes_unused_columns(spark, data_dir):
    plan = executed_plan(parsing.qualify_file_variants(spark, data_dir))
    assert "struct<file_id:bigint,record_no:bigint,debug:string,imps:string>" in plan


def test_record_parsing_shuffles_lines_once_by_block(spark, data_dir):
    with plans_run(spark) as operators:
        parsing.extract_report_fields(spark, data_dir).toArrow()
    assert (
        sum(
            name == "Scan parquet" and "report_lines" in details
            for name, details in operators
        )
        == 1
    )
    shuffles = [details for name, details in operators if name == "Exchange"]
    shuffle_keys = [
        re.search(r"hashpartitioning\((.*), \d+\)", re.sub(r"#\w+", "", details))[1]
        for details in shuffles
    ]
    # Expected shuffles: lines by block, block summaries by file, then any records that span a block boundary.
    assert shuffle_keys[:2] == ["file_id, _groupingexpression", "file_id"]
    assert shuffle_keys[2:] in ([], ["file_id, record_no, positions"])


def test_top_sites_are_limited_before_the_shuffle(spark, data_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        executed_plan(comparisons.top_sites_per_test(spark, data_dir)),
    )


def test_date_window_prunes_partitions(spark, dataset):
    append_reports(
        dataset,
        reports(spark, [report_row(date=date(2024, 1, day)) for day in (1, 20)]),
    )
    plan = executed_plan(
        recent_tests(
            dataset.reports(),
            date(2024, 2, 1),
            settings=ExperimentSettings(min_variants=1),
        )
    )
    assert re.findall(r"media_report/date=([\d-]+)", plan) == ["2024-01-20"]


def test_join_summary_splits_skewed_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(90_000, numPartitions=8).withColumn(
        "key", expr("if(id % 3 = 0, 0, id % 1000)")
    )
    joined_df = join_summary(
        skewed_df, skewed_df.groupBy("key").agg(F.max("id").alias("last")), ["key"]
    )
    assert "skew=true" in executed_plan(
        joined_df.groupBy("key").agg(expr("sum(last - id)"))
    )


def test_running_totals_accumulate_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    random_choice = random.Random(5).choice
    keys, values = ["hot", "hot", "cold", None], range(-999, 999)
    rows = [
        {"id": row_id, "key": random_choice(keys), "value": random_choice(values)}
        for row_id in range(500)
    ]
    df = make_df(spark, "id bigint, key string, value bigint", rows)

    assert collect_tuples(with_position(df, [desc("id")]), "id", "position") == [
        (id_, 500 - id_) for id_ in range(500)
    ]
    totals_df = with_running_totals(
        df,
        ["id"],
        ["key"],
        **{agg: (agg, col("value")) for agg in ("sum", "min", "max")},
    )
    expected = []
    for key in ("hot", "cold", None):
        ids, values = zip(
            *[(row["id"], row["value"]) for row in rows if row["key"] == key],
            strict=True,
        )
        expected += zip(
            ids,
            accumulate(values),
            accumulate(values, min),
            accumulate(values, max),
            strict=True,
        )
    assert collect_tuples(totals_df, "id", "sum", "min", "max") == sorted(expected)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scratch_files = [
            Path(file.removeprefix("file:"))
            for file in materialize(outer_df).inputFiles()
        ]
        assert all(
            file.is_relative_to(checkpoint_root(spark).removeprefix("file:"))
            for file in scratch_files
        )
    assert scratch_files
    assert not any(file.exists() for file in scratch_files)
    assert outer_df.count() == 3


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_reading_tables_does_not_modify_session_config(spark, data_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    read_reports(session, data_dir).count()
    assert session.conf.getAll == original_conf


def test_connected_components_merges_long_chains_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    nodes_df = spark.range(600).toDF("node")
    edges_df = nodes_df.filter("node % 200 > 0").selectExpr(
        "node AS a", "node - 1 AS b"
    )
    labelled_df = connected_components(nodes_df, edges_df, edges_per_task=100)
    components_df = labelled_df.groupBy("component").agg(
        F.min("node").alias("first"), count("*").alias("size")
    )
    assert collect_tuples(components_df, "first", "size") == [
        (0, 200),
        (200, 200),
        (400, 200),
    ]
