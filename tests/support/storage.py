"""Helpers for inspecting a dataset's files and injecting write failures."""

from collections.abc import Callable
from pathlib import Path

from reportlift.storage.dataset import Dataset
from reportlift.storage.specs import TableSpec


class SimulatedCrash(Exception):
    """A failure injected by a test."""


def local_path(dataset: Dataset) -> Path:
    return Path(dataset.location.removeprefix("file:"))


def data_files(dataset: Dataset, dir_pattern: str = "[a-z]*") -> set[Path]:
    return set(local_path(dataset).glob(f"{dir_pattern}/**/*.parquet"))


def reopen_dataset(dataset: Dataset) -> Dataset:
    """Reopen the dataset as a new application would, with no in-memory state or catalog entries."""
    return Dataset(
        dataset.spark,
        dataset.location,
        f"{dataset.database}_again",
        dataset.rows_per_file,
    )


def inject_crash(
    dataset: Dataset,
    spec: TableSpec,
    method: str,
    side_effect: Callable[..., None] = lambda *_: None,
) -> None:
    """Patch a table's ``append`` or ``replace`` to call ``side_effect`` with its positional arguments, then raise."""

    def fail(*args: object, **_kwargs: object) -> None:
        side_effect(*args)
        raise SimulatedCrash

    setattr(dataset.table(spec), method, fail)
