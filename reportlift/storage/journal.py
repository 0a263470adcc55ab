"""Multi-table changes, staged in a journal directory so that they can be replayed idempotently."""

import json
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Literal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, stack, when

from reportlift.folders import Folder, escape_glob
from reportlift.operators.cleaning import invalid_records, keep_qualified_rows
from reportlift.operators.skew import (
    SMALL_ROW_COUNT,
    MAX_BROADCAST_ROWS,
    broadcast_or_shuffle,
)
from reportlift.schema import FIELDS, METRICS, REPORT_COLUMNS, ddl
from reportlift.scratch import write_splittable
from reportlift.session import run_concurrently
from reportlift.storage.specs import SPECS_BY_NAME, QUARANTINE, REPORTS, TableSpec
from reportlift.storage.sql import quote
from reportlift.storage.table import (
    ROW_ORIGIN,
    PartitionSizes,
    Table,
    partition_name,
    with_origin,
)

# The path of a staged write encodes its step, write mode and target table.
_STAGED_FOLDER = re.compile(r"(?P<step>\d+)-\d+-(?P<mode>\w+)/table=(?P<table>\w+)")
_CLEARS = "_clears.json"
# Broadcasting a large set of summaries only pays off if each avoids shuffling at least this many records.
_RECORDS_PER_BROADCAST_SUMMARY = 32

_RECORD_COLUMNS = {
    "file_id": "bigint",
    "record_no": "bigint",
    **{
        field: "double" if field in METRICS else REPORT_COLUMNS[field]
        for field in FIELDS
    },
    "bad_field": "string",
    "raw": f"struct<{ddl(dict.fromkeys(FIELDS, 'string'))}>",
}
_SUMMARY_COLUMNS = {
    **dict.fromkeys(
        ("file_id", "first_record_no", "record_count", "invalid_records"), "bigint"
    ),
    **dict.fromkeys(("debug", "source_kind", "source_id", "report_type"), "string"),
    "ingest_timestamp": "timestamp",
    "qualifies": "boolean",
}


@dataclass(frozen=True)
class Write:
    """An append or partition overwrite. The 'compact' mode overwrites using as few files as possible.

    If ``target`` is ``REPORTS``, rows are routed to the report tables by type. ``check`` validates the
    staged rows and can abort the whole change by raising. An overwrite also drops any partitions
    listed in ``clears`` for which it has no rows.
    """

    target: TableSpec | Mapping[str, TableSpec]
    rows: DataFrame
    mode: Literal["append", "replace", "compact"] = "append"
    check: Callable[[DataFrame], None] | None = None
    clears: Collection = ()


class Change:
    """A journaled change: a load's records, if any, followed by ordered steps of writes.

    A load already has to materialize its validated records to summarize them. They are staged here with their
    summaries, so the same copy can populate the report and quarantine tables.
    """

    def __init__(self, folder: Folder, table: Callable[[TableSpec], Table]) -> None:
        self._spark = folder.spark
        self._folder = folder
        self._table = table
        self._known_sizes: dict[str, PartitionSizes] = {}

    def stage_records(self, df: DataFrame) -> DataFrame:
        """Stage records after validation and return the staged copy. ``df`` must have a ``report_type`` column."""
        target = when(col("bad_field").isNull(), _report_table()).otherwise(
            QUARANTINE.name
        )
        write_splittable(
            df.select(*_RECORD_COLUMNS, target.alias("table")),
            f"{self._folder.path}/records",
            "table",
        )
        return self._read("records", _RECORD_COLUMNS)

    def stage_tallies(self, summary_df: DataFrame) -> DataFrame:
        """Stage the summaries that select the records to load and supply their metadata. Return the staged copy."""
        write_splittable(
            summary_df.select(*_SUMMARY_COLUMNS), f"{self._folder.path}/tallies"
        )
        return self._read("tallies", _SUMMARY_COLUMNS)

    def stage(self, *steps: Sequence[Write]) -> None:
        """Stage the rows of all writes. Writes within a step must target different tables."""
        writes_by_path = {
            f"{self._folder.path}/{step_idx:02}-{write_idx}-{write.mode}": write
            for step_idx, step in enumerate(steps)
            for write_idx, write in enumerate(step)
        }
        run_concurrently(
            self._spark,
            lambda path: self._stage_write(writes_by_path[path], path),
            writes_by_path,
        )

    def apply(self, resumed: bool) -> None:
        """Apply the staged change. Steps run sequentially, and writes within a step run concurrently."""
        if self._folder.glob("records/table=*"):
            self._apply_records(resumed)
        path_matches = map(
            _STAGED_FOLDER.fullmatch, self._folder.glob("[0-9]*/table=*")
        )
        for _, step in groupby(path_matches, key=itemgetter("step")):
            run_concurrently(
                self._spark,
                lambda path_match: self._apply_write(path_match, resumed),
                step,
            )

    def _stage_write(self, write: Write, staging_path: str) -> None:
        if isinstance(write.target, TableSpec):
            table = self._table(write.target)
            path = f"{staging_path}/table={write.target.name}"
            row_count = write_splittable(table.conform(write.rows), path)
            if not (row_count and write.target.partition_by):
                self._known_sizes[path] = {None: row_count}
            if write.clears:
                Folder(self._spark, path).write_text(
                    _CLEARS, json.dumps(list(map(partition_name, write.clears)))
                )
        else:
            # Stage all report tables in a single job to avoid recomputing the rows.
            table = self._table(next(iter(write.target.values())))
            write_splittable(
                table.conform(write.rows).withColumn("table", _report_table()),
                staging_path,
                "table",
            )
        if write.check:
            write.check(table.read_copy(staging_path))

    def _apply_records(self, resumed: bool) -> None:
        def append_records(table_counts: Row) -> None:
            name, summary_count, record_count = table_counts
            table = self._table(SPECS_BY_NAME[name])
            staged_df = with_origin(
                self._read(f"records/table={name}", _RECORD_COLUMNS)
            )
            max_rows = min(
                max(record_count // _RECORDS_PER_BROADCAST_SUMMARY, SMALL_ROW_COUNT),
                MAX_BROADCAST_ROWS,
            )
            table_summary_df = broadcast_or_shuffle(
                summary_df.filter(col("table") == name), summary_count, max_rows
            )
            qualified_df = keep_qualified_rows(staged_df, table_summary_df)
            df = table.conform(
                (
                    invalid_records(qualified_df)
                    if table.spec is QUARANTINE
                    else qualified_df
                ),
                *ROW_ORIGIN,
            )
            sizes = None if table.spec.partition_by else {None: record_count}
            _append(table, df, f"{self._folder.path}/records", sizes, resumed)

        # Join each table's records only with the summaries that contribute rows to that table.
        num_valid = expr("record_count - invalid_records")
        num_invalid = col("invalid_records")
        counts = stack(
            lit(2),
            when(num_valid > 0, _report_table()),
            num_valid,
            lit(QUARANTINE.name),
            num_invalid,
        )
        summary_df = self._read("tallies", _SUMMARY_COLUMNS).filter("qualifies")
        summary_df = summary_df.select("*", counts.alias("table", "records")).filter(
            "records > 0"
        )
        run_concurrently(
            self._spark,
            append_records,
            summary_df.groupBy("table").agg(count("*"), F.sum("records")).collect(),
        )

    def _apply_write(self, path_match: re.Match, resumed: bool) -> None:
        table = self._table(SPECS_BY_NAME[path_match["table"]])
        path = f"{self._folder.path}/{path_match[0]}"
        if path_match["mode"] == "append":
            _append(
                table, table.read_copy(path), path, self._known_sizes.get(path), resumed
            )
            return
        staging_dir = Folder(self._spark, path)
        clears = (
            json.loads(staging_dir.read_text(_CLEARS))
            if staging_dir.exists(_CLEARS)
            else ()
        )
        table.replace(
            table.read_copy(path),
            full_files=path_match["mode"] == "compact",
            clears=clears,
        )

    def _read(self, subdir: str, columns: Mapping[str, str]) -> DataFrame:
        return self._spark.read.schema(ddl(columns)).parquet(
            escape_glob(f"{self._folder.path}/{subdir}")
        )


def _report_table() -> Column:
    when_clauses = " ".join(
        f"WHEN {quote(kind)} THEN {quote(spec.name)}" for kind, spec in REPORTS.items()
    )
    return expr(
        f"CASE report_type {when_clauses} ELSE raise_error('Unknown report_type ' || report_type) END"
    )


def _append(
    table: Table,
    df: DataFrame,
    source: str,
    sizes: PartitionSizes | None,
    resumed: bool,
) -> None:
    if resumed:
        table.append_missing(df, source)
    else:
        table.append(df, source, sizes=sizes)
