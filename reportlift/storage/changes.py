"""Change log for the report tables, used to refresh summaries incrementally."""

import json
import uuid
from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

from reportlift.folders import Folder


class TableChange(NamedTuple):
    """A change to a table's date partitions: an append from ``source``, or an arbitrary change if it is None."""

    table: str
    dates: Collection[date | None]
    source: str | None = None


class ChangeLog:
    """Stores each change as a small JSON file, so that logging does not require a Spark job."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._folder = Folder(spark, f"{location}/_changes")

    def note(self, change: TableChange) -> None:
        """Write a change to the log under a unique file name."""
        self._folder.write_text(
            f"{uuid.uuid4().hex}.json", json.dumps(change._asdict(), default=str)
        )

    def names(self) -> list[str]:
        """Return the file names of all log entries, in arbitrary order."""
        return self._folder.glob("*.json")

    def read(self, filename: str) -> TableChange:
        """Read a log entry by file name."""
        change = TableChange(**json.loads(self._folder.read_text(filename)))
        return change._replace(
            dates=[
                date_str and date.fromisoformat(date_str) for date_str in change.dates
            ]
        )
