"""Intermediate tables on shared storage.

Tables are stored as Parquet under ``spark.checkpoint.dir``, so they survive executor loss and
truncate the lineage of iterative jobs.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, octet_length, to_json, zeroifnull
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tallyrank.settings import get_broadcast_threshold
from tallyrank.sources.filesystem import HadoopPath
from tallyrank.sources.sinks import store

_WORD_BYTES = 8
_application_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


@dataclass(frozen=True)
class Sized:
    """A DataFrame that is cheap to re-read, with its row count and uncompressed size."""

    frame: DataFrame
    rows: int
    bytes: int

    @property
    def fits_broadcast(self) -> bool:
        return self.bytes <= get_broadcast_threshold(self.frame.sparkSession)

    def bounding(self, df: DataFrame) -> "Sized":
        """Reuse these statistics as upper bounds for ``df``, which must be no larger."""
        return replace(self, frame=df)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path on shared storage.

    Its contents are deleted when the enclosing ``scratch_scope`` exits, or on application exit if
    there is no scope.
    """
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store this thread's intermediate tables in a new directory that is deleted on exit."""
    scope_dir = scratch_path(spark, "scope")
    with HadoopPath(spark, scope_dir).as_temporary_folder():
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and return the stored copy."""
    return store(df, scratch_path(df.sparkSession, "table"))


def materialize_with_size(df: DataFrame) -> Sized:
    """Materialize a DataFrame and return it with its size statistics."""
    return store_with_size(df, scratch_path(df.sparkSession, "table"))


def store_with_size(df: DataFrame, path: str) -> Sized:
    """Write a DataFrame with ``store``, collecting size statistics during the write."""
    observation = Observation()
    stored_df = store(df.observe(observation, *_size_aggregates(df)), path)
    return Sized(stored_df, **observation.get)


def has_at_most_rows(df: DataFrame, max_rows: int) -> bool:
    """Return whether ``df`` has at most ``max_rows`` rows, stopping early if it has more."""
    # After an offset, isEmpty() would launch tasks on every partition; first() scans incrementally.
    return max_rows >= 0 and df.select().offset(max_rows).first() is None


def may_fit_broadcast(df: DataFrame) -> bool:
    """Return False if ``df`` has too many rows to broadcast even at the minimum row size."""
    return has_at_most_rows(
        df, get_broadcast_threshold(df.sparkSession) // _fixed_row_bytes(df)
    )


def measure_size(df: DataFrame) -> Sized:
    """Compute size statistics for an already stored DataFrame without copying it."""
    return Sized(df, **df.agg(*_size_aggregates(df)).first().asDict())


def _fixed_row_bytes(df: DataFrame) -> int:
    return _WORD_BYTES * (len(df.schema) + 1)


def _size_aggregates(df: DataFrame) -> list[Column]:
    row_bytes = lit(_fixed_row_bytes(df))
    for index, field in enumerate(df.schema):
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += zeroifnull(octet_length(df[index]))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            row_bytes += zeroifnull(octet_length(to_json(df[index])))
    return [expr("count(*) AS rows"), zeroifnull(F.sum(row_bytes)).alias("bytes")]


def _get_application_folder(spark: SparkSession) -> str:
    root = _get_shared_root(spark)
    if root not in _application_folders:
        app_dir = f"{root.rstrip('/')}/tallyrank-{uuid.uuid4().hex}"
        HadoopPath(spark, app_dir).make_temporary_folder()
        _application_folders[root] = app_dir
    return _application_folders[root]


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).resolve().as_uri()
