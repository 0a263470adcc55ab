"""Shared fixtures for the Spark session, input directories and datasets."""

from collections.abc import Callable, Iterator
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from reportlift.schema import INPUT_TABLES, ddl
from reportlift.session import STARTUP_SETTINGS, apply_defaults
from reportlift.sources.tables import table_path
from reportlift.storage.dataset import Dataset
from tests.support.builders import arrow_table
from tests.support.odd_rows import edge_case_tables
from tests.support.samples import sample_dir, table_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config(map=STARTUP_SETTINGS)
        # Deliberately far from UTC: results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return apply_defaults(session)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the smallest sample tables with edge-case rows appended."""
    tables_dir = str(tmp_path_factory.mktemp("tables"))
    for name, rows in edge_case_tables().items():
        table = arrow_table(
            ddl(INPUT_TABLES[name]), table_rows(sample_dir("sf0.001"), name) + rows
        )
        pq.write_table(table, table_path(tables_dir, name))
    return tables_dir


@pytest.fixture(scope="session")
def run_sql(data_dir: str) -> Callable[[str], list[dict]]:
    """Return a function that runs DuckDB SQL against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return lambda statement: connection.sql(statement).to_arrow_table().to_pylist()


@pytest.fixture
def dataset(spark: SparkSession, tmp_path: Path) -> Dataset:
    return Dataset(spark, str(tmp_path / "dataset"))
