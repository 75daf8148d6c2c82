"""Versioned Parquet tables, committed one labelled run at a time.

A run writes a new directory under its label and then creates an empty marker under ``_commits``.
Readers see only runs with a commit marker, so interrupted runs are invisible. Replayed runs are
detected by label, and no step relies on atomic renames, which object stores do not support.
Concurrent writers are not supported.

Markers are nested in directories by run number prefix, so a commit lists only a few small
directories regardless of history length. This module never deletes old runs. If only the latest
run is read, a retention job may remove older run directories and their markers.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyrank.sources.filesystem import HadoopPath

MAIN_PART = "rows"

_LABEL_PATTERN = "[A-Za-z0-9_-]+"
# Run names consist of the run number, the label and a random attempt ID.
_RUN_NAME_PATTERN = rf"[0-9]{{10}}\.{_LABEL_PATTERN}\.[0-9a-f]{{32}}"


class Run(NamedTuple):
    number: int
    label: str
    folder: str


class VersionedTable:
    """A table stored as committed runs under ``root``. A run may hold several named table parts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def latest(self) -> Run | None:
        """Return the latest committed run, if any."""
        return next(self._newest_first(), None)

    def find(self, label: str) -> Run | None:
        """Return the committed run with this label, if any."""
        attempts = HadoopPath(self.spark, f"{self.root}/runs/{label}").names(
            _RUN_NAME_PATTERN
        )
        return next(
            (self._run(name) for name in attempts if self._marker(name).exists()), None
        )

    def runs(self) -> dict[str, str]:
        """Map the label of each committed run to its directory, oldest first."""
        return {run.label: run.folder for run in sorted(self._newest_first())}

    def read(self, part: str = MAIN_PART) -> DataFrame:
        """Read a part from the latest run."""
        return self.spark.read.parquet(f"{self._require_latest().folder}/{part}")

    def read_all(self, part: str = MAIN_PART) -> DataFrame:
        """Read a part across all runs, for append-only tables."""
        self._require_latest()
        return self.spark.read.parquet(
            *[f"{run_dir}/{part}" for run_dir in self.runs().values()]
        )

    @contextmanager
    def new_run(self, label: str) -> Iterator[str]:
        """Yield a directory to write parts to, and commit the run if the block succeeds."""
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a run label holds only letters, digits, _ and -, got {label!r}"
            )
        previous_run = self.latest()
        if self.find(label):
            raise ValueError(f"run {label} is already committed to {self.root}")
        name = f"{previous_run.number + 1 if previous_run else 0:010d}.{label}.{uuid.uuid4().hex}"
        run_dir = self._run(name).folder
        HadoopPath(self.spark, run_dir).make_folder()
        yield run_dir
        if self.latest() != previous_run:
            raise RuntimeError(f"another writer changed {self.root} during run {label}")
        self._marker(name).make_marker()

    def publish(self, label: str, df: DataFrame) -> None:
        """Commit a run containing only the rows of ``df``."""
        with self.new_run(label) as run_dir:
            df.write.parquet(f"{run_dir}/{MAIN_PART}")

    def fold(
        self, label: str, df: DataFrame, reducer: Callable[[DataFrame], DataFrame]
    ) -> bool:
        """Apply ``reducer`` to the union of ``df`` and the latest run, and publish the result.

        Returns False if the run is already committed. ``reducer`` must preserve the columns of
        ``df`` and may add others.
        """
        if self.find(label):
            return False
        if latest := self.latest():
            reader = df.sparkSession.read.schema(df.schema)
            df = df.union(reader.parquet(f"{latest.folder}/{MAIN_PART}"))
        self.publish(label, reducer(df))
        return True

    def _require_latest(self) -> Run:
        if latest := self.latest():
            return latest
        raise FileNotFoundError(f"no run has been committed to {self.root}")

    def _run(self, name: str) -> Run:
        number, label, _ = name.split(".")
        return Run(int(number), label, f"{self.root}/runs/{label}/{name}")

    def _marker(self, name: str) -> HadoopPath:
        return HadoopPath(
            self.spark, f"{self.root}/_commits/{name[:5]}/{name[5:8]}/{name}"
        )

    def _newest_first(self, subdir: str = "_commits") -> Iterator[Run]:
        entries = HadoopPath(self.spark, f"{self.root}/{subdir}").names(
            f"{_RUN_NAME_PATTERN}|[0-9]+"
        )
        for name in reversed(entries):
            if name.isdecimal():
                yield from self._newest_first(f"{subdir}/{name}")
            else:
                yield self._run(name)
