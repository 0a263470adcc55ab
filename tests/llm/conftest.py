"""Fixtures that create input directories for the corpus queries."""

from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from reportlift.sources.tables import table_path


@pytest.fixture
def folder_of(tmp_path: Path) -> Callable[..., str]:
    """Return a function that writes named DataFrames as Parquet tables and returns their directory."""

    def write_tables(**tables: DataFrame) -> str:
        for name, df in tables.items():
            df.write.parquet(table_path(str(tmp_path), name))
        return str(tmp_path)

    return write_tables
