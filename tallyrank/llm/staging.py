"""Shared helpers for multi-step operators: row structs, scratch storage and skew-aware joins."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from itertools import count

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tallyrank.llm.columns import digest
from tallyrank.operators.skew import hot_keys_from_counts, join_salted, join_lookup
from tallyrank.sources.scratch import (
    Sized,
    scratch_path,
    scratch_scope,
    store_with_size,
)


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def unpack_row(frame: DataFrame, **outputs: Column) -> DataFrame:
    """Expand the ``row`` struct and append ``outputs``, replacing columns of the same name."""
    row = col("row")
    for name, value in outputs.items():
        row = row.withField(name, value)
    return frame.select(row.alias("row")).select("row.*")


def row_key(frame: DataFrame) -> Column:
    """Hash all columns into a ``key`` for each distinct row, as ids may be null or duplicated."""
    quoted_names = ["`" + name.replace("`", "``") + "`" for name in frame.columns]
    return digest(*map(col, quoted_names)).alias("key")


def deduplicate_rows(frame: DataFrame) -> DataFrame:
    """Return each distinct ``row`` with its ``key``. Duplicates are combined before the shuffle."""
    return frame.select(row_key(frame), pack_row()).dropDuplicates(["key"])


def join_lookup_with_counts(
    frame: DataFrame, lookup: Sized, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``join_lookup``, for a lookup whose ``n_rows`` is each key's row count in ``frame``.

    Hot keys are derived from those counts, which avoids sampling ``frame``. The lookup must
    contain every potential hot key.
    """
    if lookup.fits_broadcast:
        return join_lookup(frame, lookup, keys, how)
    return join_salted(
        frame, lookup.frame, keys, hot_keys_from_counts(lookup.frame, "n_rows"), how
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], Sized]]:
    """Open a scratch scope whose intermediate data is deleted on exit.

    Yields a function that stores a DataFrame so that it outlives the scope.
    """
    output_dir = scratch_path(spark, "kept")
    table_ids = count()
    with scratch_scope(spark):
        yield lambda frame: store_with_size(frame, f"{output_dir}/{next(table_ids)}")
    release_shuffles(spark)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of shuffle files from completed writes before the next large shuffle.

    Spark deletes them when their plans are garbage-collected, which can otherwise take 30 minutes.
    """
    # Run a trivial job: the scheduler and its listeners reference the last plan until another runs.
    spark.range(1, numPartitions=1).collect()
    with suppress(Py4JJavaError):
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    spark._jvm.System.gc()
