"""A dataset groups the report tables, metadata tables and A/B test view in one directory and database.

Plain Parquet has no multi-table transactions, so every change is staged under ``_journal`` and marked
ready before it is applied. A change interrupted before the marker is written has no effect. One interrupted
afterwards is replayed from the staged data by the next job. Concurrent writers are not supported.
"""

import hashlib
import json
import re
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from importlib.resources import files
from string import Template
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from reportlift.config import DEFAULT_EXPERIMENT, ExperimentSettings
from reportlift.folders import Folder, RunOwnedFolder, escape_glob
from reportlift.functions.text import WHITE_SPACE
from reportlift.operators.experiments import VIEW_NAME
from reportlift.schema import ddl
from reportlift.scratch import scratch_scope
from reportlift.sources.tables import ANY_FILE_AGE, union_reports
from reportlift.storage.journal import Change, Write
from reportlift.storage.specs import CORE_TABLES, OUTBOX, REPORTS, TableSpec
from reportlift.storage.sql import quote
from reportlift.storage.table import ROWS_PER_FILE, Table

_MARKER = "_reportlift"
_READY, _DONE = "ready", "done"


class Dataset:
    """Manages the tables at a location. Each is created, or registered in the catalog, on first use.

    Opening a deployed dataset also registers its A/B test view, so no persistent metastore is required.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str | None = None,
        rows_per_file: int = ROWS_PER_FILE,
    ) -> None:
        self.spark = spark
        root = Folder(spark, location)
        self.location = root.path
        self.database = (
            database
            or f"reportlift_{hashlib.sha256(self.location.encode()).hexdigest()[:16]}"
        )
        if not re.fullmatch(r"\w+", self.database, re.ASCII):
            raise ValueError(f"Not a valid database name: {self.database!r}")
        self.rows_per_file = rows_per_file
        self._journal = Folder(spark, f"{self.location}/_journal")
        self._deployments = Folder(spark, f"{self.location}/_deployments")
        self._tables: dict[str, Table] = {}
        self._creating = threading.Lock()

        # Maintenance drops and overwrites partitions, so reject non-empty directories this library did not initialize.
        if not root.exists(_MARKER) and root.glob("*"):
            raise ValueError(f"{self.location} is neither empty nor a dataset")
        root.touch(_MARKER)

        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {quote(self.location)}"
        )
        catalog_location = unquote(spark.catalog.getDatabase(self.database).locationUri)
        if Folder(spark, catalog_location).path != self.location:
            raise ValueError(
                f"Database {self.database} already exists at {catalog_location}"
            )
        if settings := self.deployed_settings():
            self._register_view(settings)

    def deploy(self, settings: ExperimentSettings | None = None) -> "Dataset":
        """Create missing core tables and create or replace the A/B test view, leaving existing rows unchanged.

        ``settings`` are persisted with the dataset. If omitted, the last deployed settings or the defaults apply.
        """
        previous_settings = self.deployed_settings()
        settings = settings or previous_settings or DEFAULT_EXPERIMENT
        for spec in CORE_TABLES:
            self.table(spec)
        self._register_view(settings)
        if settings != previous_settings:
            version = len(self._deployments.glob("*.json"))
            self._deployments.write_text(
                f"{version:06}.json", json.dumps(asdict(settings))
            )
        return self

    def deployed_settings(self) -> ExperimentSettings | None:
        """Return the latest settings of the A/B test view, or None if it was never deployed."""
        names = self._deployments.glob("*.json")
        return (
            ExperimentSettings(**json.loads(self._deployments.read_text(names[-1])))
            if names
            else None
        )

    def _register_view(self, settings: ExperimentSettings) -> None:
        for spec in REPORTS.values():
            self.table(spec)
        view_sql = Template(
            files(__package__).joinpath("active_ab_tests_view.sql").read_text()
        ).substitute(
            database=self.database,
            white_space=quote(WHITE_SPACE),
            control=quote(settings.control),
            treatment=quote(settings.treatment),
            min_imps=int(settings.min_imps),
            min_variants=int(settings.min_variants),
            delta_threshold=f"double({quote(settings.delta_threshold)})",
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.database}.{VIEW_NAME} AS {view_sql}"
        )

    def table(self, spec: TableSpec) -> Table:
        """Get or create the table for ``spec``."""
        with self._creating:
            if spec.name not in self._tables:
                table = Table(
                    self.spark, self.database, self.location, spec, self.rows_per_file
                )
                table.create()
                self._tables[spec.name] = table
            return self._tables[spec.name]

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table as a DataFrame."""
        return self.table(spec).read()

    def reports(self) -> DataFrame:
        """Return the union of all three report tables."""
        return union_reports(
            {report_type: self.read(spec) for report_type, spec in REPORTS.items()}
        )

    def follow_outbox(self) -> DataFrame:
        """Read the outbox as a stream of ready-event chunks."""
        reader = self.spark.readStream.schema(ddl(OUTBOX.columns)).options(
            **ANY_FILE_AGE
        )
        return reader.parquet(escape_glob(self.table(OUTBOX).path))

    def test_view(self) -> DataFrame:
        """Return the A/B test view created by ``deploy``."""
        return self.spark.table(f"{self.database}.{VIEW_NAME}")

    @contextmanager
    def job(self) -> Iterator[None]:
        """Wrap a write job: recover interrupted changes on entry and clean up scratch data on exit."""
        self.recover()
        with scratch_scope():
            yield

    @contextmanager
    def change(self) -> Iterator[Change]:
        """Yield a ``Change`` for staging writes and apply it on exit. Eventually all or none of them take effect."""
        staging_dir = RunOwnedFolder(self.spark, self._journal.path, "change")
        change = Change(staging_dir, self.table)
        try:
            yield change
        except Exception:
            staging_dir.remove()
            raise
        staging_dir.touch(_READY)
        change.apply(resumed=False)
        staging_dir.remove(_READY)
        staging_dir.remove()

    def commit(self, *steps: Sequence[Write]) -> None:
        """Commit ``steps`` as one change. Writes within a step run concurrently and must target different tables."""
        with self.change() as change:
            change.stage(*steps)

    def upsert(self, spec: TableSpec, updates_df: DataFrame) -> Write:
        """Build a ``Write`` that upserts ``updates_df`` on the table's key."""
        table = self.table(spec)
        updates_df = table.conform(updates_df)
        existing_df = (
            table.read_partitions(table.partitions_of(updates_df))
            if spec.partition_by
            else table.read()
        )
        join_key = struct(*spec.key).alias("_key")
        unchanged_df = (
            existing_df.select("*", join_key)
            .join(updates_df.select(join_key), "_key", "left_anti")
            .drop("_key")
        )
        return Write(
            spec, unchanged_df.unionByName(updates_df.select(*spec.columns)), "replace"
        )

    def recover(self) -> int:
        """Replay interrupted changes and return the number recovered.

        Their staging directories are owned by an earlier run, so they are marked as done rather than deleted.
        """
        # Spark's cached file listings may be stale if another application has written to the dataset.
        for table in self._tables.values():
            self.spark.catalog.refreshTable(table.name)
        ready_changes = [
            marker.removesuffix(f"/{_READY}")
            for marker in self._journal.glob(f"*/{_READY}")
        ]
        pending_changes = [
            name
            for name in ready_changes
            if not self._journal.exists(f"{name}/{_DONE}")
        ]
        for name in pending_changes:
            staging_dir = Folder(self.spark, f"{self._journal.path}/{name}")
            Change(staging_dir, self.table).apply(resumed=True)
            staging_dir.touch(_DONE)
        return len(pending_changes)
