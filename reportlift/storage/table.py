"""Read and write a dataset's Parquet tables and register them in the Spark catalog."""

import math
import secrets
from collections.abc import Collection, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reportlift.folders import NO_SIDECAR_FILE_OPTIONS, Folder, escape_glob
from reportlift.operators.skew import with_shuffle_hint
from reportlift.schema import ddl
from reportlift.storage.changes import ChangeLog, TableChange
from reportlift.storage.specs import TableSpec
from reportlift.storage.sql import quote

# Row counts by partition value. Unpartitioned tables use None as the only key.
PartitionSizes = Mapping[date | int | None, int]

ROWS_PER_FILE = 2_000_000
_MIN_ROWS_PER_TASK = 200_000

# Appended files include row-level lineage columns, so that an interrupted append can be resumed.
# These columns are not in the catalog schema, and compaction drops them.
ROW_ORIGIN = ("_file_id", "_row_no")
_ORIGIN_SCHEMA = "_source string, _file_id bigint, _row_no bigint"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def isin_null_safe(column: str, values: Collection[date | int | str | None]) -> Column:
    """Build an ``isin`` predicate in which None matches null. Supports partition pruning."""
    # Use SQL because `isin` makes one JVM call per value, which takes seconds for a year of dates.
    literals = [
        f"DATE {quote(value)}" if isinstance(value, date) else quote(value)
        for value in set(values) - {None}
    ]
    predicate = (
        F.expr(f"{column} IN ({', '.join(literals)})") if literals else lit(False)
    )
    return predicate | col(column).isNull() if None in values else predicate


def partition_name(value: date | int | None) -> str:
    """Format a partition value as it appears in the partition's directory name."""
    return _NULL_PARTITION if value is None else str(value)


def with_origin(scan_df: DataFrame) -> DataFrame:
    """Add the ``ROW_ORIGIN`` lineage columns to a file scan."""
    file_id_expr = "xxhash64(_metadata.file_path, _metadata.file_modification_time)"
    return scan_df.selectExpr(
        "*", f"{file_id_expr} AS _file_id", "_metadata.row_index AS _row_no"
    )


class Table:
    """Reads and writes a Parquet table. Rows must be durably staged before they are written."""

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str,
        spec: TableSpec,
        rows_per_file: int,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.name = f"{database}.{spec.name}"
        self.path = f"{location}/{spec.name}"
        self.rows_per_file = rows_per_file
        self._changes = ChangeLog(spark, location)

    def create(self) -> None:
        """Create the table if it is not in the catalog. Existing files are registered as an external table."""
        if self.spark.catalog.tableExists(self.name):
            self.spark.catalog.refreshTable(self.name)
            return
        path_exists = Folder(self.spark, self.path).exists()
        clauses = [
            f"CREATE TABLE {self.name} ({ddl(self.spec.stored_columns)}) USING parquet"
        ]
        if self.spec.partition_by:
            clauses.append(
                f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({self.spec.partition_by})"
            )
        if path_exists:
            clauses.append(f"LOCATION {quote(self.path)}")
        self.spark.sql(" ".join(clauses))
        if path_exists and self.spec.partition_by:
            self.spark.catalog.recoverPartitions(self.name)

    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""
        return self.spark.table(self.name).selectExpr(*self.spec.columns)

    def read_partitions(self, partitions: Collection) -> DataFrame:
        """Read the given partitions without listing or scanning the others."""
        pruned_df = self.spark.table(self.name).filter(
            isin_null_safe(self.spec.partition_by, partitions)
        )
        return pruned_df.selectExpr(*self.spec.columns)

    def read_appended(
        self, sources: Collection[str], partitions: Collection
    ) -> DataFrame:
        """Read the rows appended from ``sources`` to one or more partitions, excluding any since rewritten.

        Each file has a single source, so other files can be skipped using their Parquet footer statistics.
        """
        paths = [
            f"{self.path}/{self.spec.partition_by}={partition_name(value)}"
            for value in partitions
        ]
        reader = self.spark.read.schema(
            f"{ddl(self.spec.columns)}, {_ORIGIN_SCHEMA}"
        ).option("basePath", self.path)
        df = reader.parquet(*map(escape_glob, paths))
        return df.filter(isin_null_safe("_source", sources)).select(*self.spec.columns)

    def partitions_of(self, df: DataFrame) -> list:
        """Collect the distinct partition values of ``df``. These are dates or buckets, so the result is small."""
        return [
            row[0]
            for row in df.selectExpr(self.spec.partition_value).distinct().collect()
        ]

    def dates(self) -> list[date]:
        """Return the non-null partition values of a date-partitioned table, using only catalog metadata."""
        values = [
            row[0].partition("=")[2]
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        ]
        return [
            date.fromisoformat(value) for value in values if value != _NULL_PARTITION
        ]

    def conform(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Cast ``df`` to the table schema. Nulls in required columns fail the job, as Parquet has no constraints."""
        select_exprs = []
        for name, data_type in self.spec.stored_columns.items():
            expr = self.spec.partition_value if name == self.spec.partition_by else name
            if name in self.spec.required:
                expr = f"coalesce({expr}, raise_error('The table refuses rows without {name}'))"
            select_exprs.append(f"cast({expr} AS {data_type}) AS {name}")
        return df.selectExpr(*select_exprs, *extra_cols)

    def read_copy(self, source: str) -> DataFrame:
        """Read staged Parquet files with the table schema and lineage columns, for ``append`` or ``replace``."""
        staged_df = self.spark.read.schema(ddl(self.spec.stored_columns)).parquet(
            escape_glob(source)
        )
        return with_origin(staged_df).select(*self.spec.stored_columns, *ROW_ORIGIN)

    def append(
        self, staged_df: DataFrame, source: str, sizes: PartitionSizes | None = None
    ) -> None:
        """Append rows read from ``source``. Partition row counts are computed unless passed as ``sizes``."""
        sizes = self._sizes(staged_df) if sizes is None else sizes
        if not any(sizes.values()):
            return
        clustered_df = self._arrange(staged_df, sizes).withColumn(
            "_source", lit(source)
        )
        writer = clustered_df.write.mode("append").options(**NO_SIDECAR_FILE_OPTIONS)
        if self.spec.partition_by:
            writer = writer.partitionBy(self.spec.partition_by)
        # Use a random attempt ID to avoid committing output that a killed job left under the same ID.
        writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        ).parquet(self.path)
        self._register(sizes)
        self._note(sizes, source)

    def append_missing(self, staged_df: DataFrame, source: str) -> None:
        """Resume a possibly interrupted ``append``, writing only the rows from ``source`` that are still missing."""
        schema = f"{ddl(self.spec.stored_columns)}, {_ORIGIN_SCHEMA}"
        existing_df = (
            self.spark.read.schema(schema)
            .parquet(escape_glob(self.path))
            .filter(col("_source") == source)
        )
        existing_sizes = self._sizes(existing_df)
        if not any(existing_sizes.values()):
            self.append(staged_df, source)
            return
        missing_df = staged_df.join(
            with_shuffle_hint(existing_df), list(ROW_ORIGIN), "left_anti"
        ).select(*staged_df.columns)
        sizes = self._sizes(missing_df)
        # Log the change without a source: existing and missing rows share it, so it cannot identify the new rows.
        self._note({*existing_sizes, *sizes})
        self._register(existing_sizes)
        self.append(missing_df, source, sizes=sizes)

    def replace(
        self,
        staged_df: DataFrame,
        full_files: bool = False,
        clears: Collection[str] = (),
    ) -> None:
        """Overwrite the partitions present in ``staged_df``, or the whole table if it is unpartitioned.

        Partitions listed in ``clears`` that have no staged rows are dropped.
        """
        if self.spec.partition_by:
            sizes = self._sizes(staged_df)
            self.drop_partitions(set(clears) - set(map(partition_name, sizes)))
            if not sizes:
                return
            self._note(sizes)
            staged_df = self._arrange(staged_df, sizes, full_files)
        staged_df.select(*self.spark.table(self.name).columns).write.insertInto(
            self.name, overwrite=True
        )

    def drop_partitions(self, partitions: Collection) -> None:
        """Drop the given partitions and delete their data."""
        clauses = [self._partition_clause(value) for value in partitions]
        if not clauses:
            return
        self._note(partitions)
        if self.spark.catalog.getTable(self.name).tableType == "EXTERNAL":
            # Dropping a partition of an external table only removes its metadata, so truncate it first.
            nulls = ", ".join(["NULL"] * (len(self.spec.stored_columns) - 1))
            for clause in clauses:
                self.spark.sql(
                    f"INSERT OVERWRITE {self.name} {clause} SELECT {nulls} WHERE false"
                )
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(clauses)}")

    def _sizes(self, df: DataFrame) -> PartitionSizes:
        partition_col = self.spec.partition_by
        return (
            dict(df.groupBy(partition_col).count().collect())
            if partition_col
            else {None: df.count()}
        )

    def _arrange(
        self, df: DataFrame, sizes: PartitionSizes, full_files: bool = False
    ) -> DataFrame:
        """Repartition and sort rows to produce a small number of clustered files.

        Each small partition is written by a single task. Larger ones are range-partitioned on the clustering
        columns and then the lineage columns, so even a skewed tag and site pair is spread across tasks.
        Unless ``full_files`` is set, the task size is reduced to make use of idle cores.
        """
        partition_col = self.spec.partition_by
        cluster_by = self.spec.cluster_by
        if partition_col is None:
            return df.coalesce(math.ceil(sizes[None] / _MIN_ROWS_PER_TASK))
        num_cores = self.spark.sparkContext.defaultParallelism
        rows_per_core = max(sum(sizes.values()) // num_cores, _MIN_ROWS_PER_TASK)
        rows_per_task = (
            self.rows_per_file if full_files else min(self.rows_per_file, rows_per_core)
        )
        large_sizes = {
            value: size for value, size in sizes.items() if size > rows_per_task
        }
        small_sizes = {
            value: size for value, size in sizes.items() if size <= rows_per_task
        }
        is_large = isin_null_safe(partition_col, large_sizes).eqNullSafe(True)

        dfs = []
        if large_sizes:
            num_tasks = math.ceil(sum(large_sizes.values()) / rows_per_task)
            dfs.append(
                df.filter(is_large).repartitionByRange(
                    num_tasks, partition_col, *cluster_by, *ROW_ORIGIN
                )
            )
        if small_sizes:
            num_tasks = max(
                min(len(small_sizes), num_cores),
                math.ceil(sum(small_sizes.values()) / rows_per_task),
            )
            dfs.append(df.filter(~is_large).repartition(num_tasks, partition_col))
        return reduce(DataFrame.union, dfs).sortWithinPartitions(
            partition_col, *cluster_by
        )

    def _register(self, partitions: Collection) -> None:
        """Make new files in the given partitions visible in the catalog, without listing other partitions."""
        if self.spec.partition_by:
            clauses = " ".join(map(self._partition_clause, partitions))
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}")
        else:
            self.spark.catalog.refreshTable(self.name)

    def _note(self, partitions: Collection, source: str | None = None) -> None:
        if self.spec.logs_changes:
            self._changes.note(TableChange(self.spec.name, list(partitions), source))

    def _partition_clause(self, value: date | int | str | None) -> str:
        return f"PARTITION ({self.spec.partition_by} = {'NULL' if value in (None, _NULL_PARTITION) else quote(value)})"
