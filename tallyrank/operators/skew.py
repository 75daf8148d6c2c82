"""Join helpers that handle data skew by salting hot keys.

A hot key is split across salt buckets: ``__lane`` holds the salt and ``__lanes`` the bucket count.
The salt is derived from the input partition ID, so duplicate rows are also distributed and a
retried task assigns the same salts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tallyrank.settings import get_shuffle_partitions
from tallyrank.sources.scratch import Sized, materialize_with_size

# Lets a two-stage merge combine partial results from a million tasks with a fan-in of about 1,000.
MERGE_SALT_BUCKETS = 1024

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 3
_SALTS_PER_PARTITION = 4


def lane(num_buckets: Column | int = MERGE_SALT_BUCKETS) -> Column:
    """Return a salt in ``[0, num_buckets)`` derived from the row's partition ID."""
    return spark_partition_id() % num_buckets


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on identically named join keys."""
    aliases = {key: f"__key_{position}" for position, key in enumerate(keys)}

    def get_equality_operator(key: str) -> str:
        # Only plain equality can reuse existing partitioning on the join key.
        return (
            "<=>" if left.schema[key].nullable and right.schema[key].nullable else "="
        )

    condition = " AND ".join(
        f"`{key}` {get_equality_operator(key)} {alias}"
        for key, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def hot_keys_from_counts(counts: DataFrame, count_col: str) -> DataFrame:
    """Return the keys whose row count exceeds a quarter of an average shuffle partition.

    Adds each key's salt bucket count as ``__lanes``. There are fewer than four hot keys per
    partition regardless of table size, so the result can always be broadcast.
    """
    total_buckets = _SALTS_PER_PARTITION * get_shuffle_partitions(counts.sparkSession)
    row_fraction = col(count_col) / counts.agg(F.sum(count_col)).scalar()
    return counts.withColumn("__lanes", ceil(row_fraction * total_buckets)).filter(
        "__lanes > 1"
    )


def detect_hot_keys(
    df: DataFrame, keys: Sequence[str], row_id_col: str | None = None
) -> Sized:
    """Detect hot keys by applying ``hot_keys_from_counts`` to a sample of ``df``.

    The estimated frequencies affect only partitioning, never query results. If ``row_id_col``
    names a unique row identifier, sampling uses a hash filter on it. Spark pushes that filter down
    to the scan, so expensive key expressions are evaluated only for sampled rows.
    """
    if row_id_col is None:
        sample = df.select(*keys).sample(_SAMPLE_FRACTION, seed=0)
    else:
        sample = df.filter(xxhash64(row_id_col) % round(1 / _SAMPLE_FRACTION) == 0)
    counts = sample.groupBy(*keys).agg(expr("count(*) AS __rows"))
    hot_keys = hot_keys_from_counts(counts, "__rows").filter(
        f"__rows >= {_MIN_SAMPLED_ROWS}"
    )
    return materialize_with_size(hot_keys.drop("__rows"))


def join_lookup(
    df: DataFrame,
    lookup: Sized,
    keys: Sequence[str],
    how: str = "inner",
    hot: Sized | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key.

    Broadcasts the lookup if it fits the session's broadcast threshold, and otherwise falls back to
    ``join_skewed``. The join is null-safe in both cases.
    """
    if lookup.fits_broadcast:
        return join_null_safe(df, broadcast(lookup.frame), keys, how)
    return join_skewed(df, lookup.frame, keys, how, hot)


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: Sized | None = None,
) -> DataFrame:
    """Perform a null-safe sort-merge join, with salting if ``df`` has hot keys.

    Detecting hot keys takes an extra pass over ``df`` unless they are supplied in ``hot``.
    """
    if hot is None:
        hot = detect_hot_keys(df, keys)
    if hot.rows == 0:
        # The hint stops Spark from choosing a broadcast join based on compressed file sizes.
        return join_null_safe(df, lookup.hint("merge"), keys, how)
    return join_salted(df, lookup, keys, hot.frame, how)


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Perform a null-safe join, salting ``hot`` keys and replicating their lookup rows per salt."""

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = join_null_safe(
            side, broadcast(hot.select(*keys, "__lanes")), keys, "left"
        )
        return joined.withColumn("__lane", salt).drop("__lanes")

    num_buckets = expr("coalesce(__lanes, 1)")
    salted = add_salt(df, lane(num_buckets))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_buckets - 1)))
    return join_null_safe(
        salted, replicated_lookup.hint("merge"), [*keys, "__lane"], how
    ).drop("__lane")
