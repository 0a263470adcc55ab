"""Batch and streaming readers for the Parquet input tables, using their declared schemas."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reportlift.folders import escape_glob
from reportlift.schema import INPUT_TABLES, REPORT_TABLES, ddl

# By default, the file stream source ignores files more than a week older than the newest one it has seen.
ANY_FILE_AGE = {"maxFileAge": "36500d"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    reader = spark.read.schema(ddl(INPUT_TABLES[name]))
    return reader.parquet(escape_glob(table_path(data_dir, name)))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream. The table must be an append-only directory."""
    reader = spark.readStream.schema(ddl(INPUT_TABLES[name]))
    return reader.options(**ANY_FILE_AGE).parquet(
        escape_glob(table_path(data_dir, name))
    )


def union_reports(dfs_by_type: Mapping[str, DataFrame]) -> DataFrame:
    """Union report tables keyed by report type, overwriting ``report_type`` with each table's key."""
    report_dfs = [
        df.withColumn("report_type", lit(report_type))
        for report_type, df in dfs_by_type.items()
    ]
    return reduce(DataFrame.unionByName, report_dfs)


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all three report tables as a single DataFrame."""
    return union_reports(
        {
            kind: read_table(spark, data_dir, name)
            for kind, name in REPORT_TABLES.items()
        }
    )


def stream_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all three report tables as a single stream."""
    return union_reports(
        {
            kind: stream_table(spark, data_dir, name)
            for kind, name in REPORT_TABLES.items()
        }
    )
