"""Top-N selection per group, by row number or by dense rank to include ties."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    dense_rank,
    desc_nulls_last,
    expr,
    row_number,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tallyrank.operators.skew import detect_hot_keys, join_lookup, join_null_safe, lane
from tallyrank.settings import with_setting
from tallyrank.sources.scratch import materialize, materialize_with_size, measure_size

Order = Sequence[Column | str]

# Up to this N, a single task can merge one group's partial results from a million tasks.
_SMALL_N_THRESHOLD = 20
_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_COALESCE_SETTING = "spark.sql.adaptive.coalescePartitions.enabled"


def descending_order(value: str, *tie_breakers: str) -> list[Column]:
    """Build a sort order of ``value`` descending, then tie-breakers ascending, all nulls last."""
    return [desc_nulls_last(value), *map(asc_nulls_last, tie_breakers)]


def top_n(
    rows: DataFrame, by: Sequence[str], order: Order, n: int, pos: str = "pos"
) -> DataFrame:
    """Return the first ``n`` rows per group by ``order``, with a 1-based row number in ``pos``.

    Each task keeps at most ``n`` rows per group before the shuffle, so large groups do not cause
    skew. Large ``n`` uses a two-stage salted merge. End ``order`` with a unique column to break
    ties deterministically.
    """
    _require_positive(n)
    if pos in rows.columns:
        raise ValueError(f"the rows already have a column {pos!r}; choose another name")
    if n > _SMALL_N_THRESHOLD:
        rows = _filter_by_salted_rank(rows, by, order, n, row_number, lane())
    top_rows = _filter_by_rank(rows, by, order, n, row_number, pos)
    if n <= int(rows.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        return top_rows
    # Spark applies the limit before the shuffle only up to this threshold, read at execution time.
    return materialize(with_setting(top_rows, _GROUP_LIMIT_SETTING, str(n)))


def largest_n(
    rows: DataFrame, by: Sequence[str], value: str, *tie_breakers: str, n: int
) -> DataFrame:
    """Apply ``top_n`` with ``descending_order``, presorting partitions to speed up large groups."""
    return top_n(
        _presort_partitions(rows, by, value),
        by,
        descending_order(value, *tie_breakers),
        n,
    )


def filter_top_n_candidates(
    rows: DataFrame, current_top_n: DataFrame, by: Sequence[str], value: str, n: int
) -> DataFrame:
    """Drop rows below their cutoff in ``current_top_n``, a materialized ``top_n`` by ``value``.

    Once each group has ``n`` entries, this prunes nearly all rows without sorting them. If the
    per-group cutoffs are too large to broadcast, the input is returned unchanged.
    """
    cutoffs = measure_size(
        current_top_n.filter(f"pos = {n}").select(*by, col(value).alias("__bar"))
    )
    if not cutoffs.fits_broadcast:
        return rows
    joined = join_lookup(rows, cutoffs, by, "left")
    return joined.filter(f"__bar IS NULL OR `{value}` >= __bar").drop("__bar")


def first_per_group(rows: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group by ``order``."""
    return top_n(rows, by, order, 1, pos="__first").drop("__first")


def global_top_n(rows: DataFrame, order: Order, n: int, pos: str = "pos") -> DataFrame:
    """Return the first ``n`` rows overall by ``order``, numbered from 1, without a full sort."""
    _require_positive(n)
    top_rows = rows.orderBy(*order).limit(n)
    return top_rows.withColumn(pos, row_number().over(Window.orderBy(*order)))


def top_n_array(
    rows: DataFrame,
    by: Sequence[str],
    order: Order,
    n: int,
    fields: Sequence[str],
    name: str,
) -> DataFrame:
    """Collect ``fields`` from each group's first ``n`` rows into an ordered array of structs."""
    entry = struct("__pos", struct(*fields).alias("entry"))
    top_rows = top_n(rows, by, order, n, pos="__pos")
    return top_rows.groupBy(*by).agg(
        sort_array(collect_list(entry))["entry"].alias(name)
    )


def prefilter_top_ranks(
    rows: DataFrame, by: Sequence[str], value: str, ranks: int
) -> DataFrame:
    """Materialize a superset of ``top_ranks`` in one pass by ranking within each input partition.

    Groups are not shuffled to a single task, so large numbers of ties do not cause skew.
    """
    _require_positive(ranks)
    presorted = _presort_partitions(rows, by, value)
    order = descending_order(value)
    candidates = _filter_by_salted_rank(
        presorted, by, order, ranks, dense_rank, spark_partition_id()
    )
    # Tied rows compress so well that AQE's size-based coalescing would put them all in one task.
    return materialize(with_setting(candidates, _COALESCE_SETTING, "false"))


def top_ranks(rows: DataFrame, by: Sequence[str], value: str, ranks: int) -> DataFrame:
    """Return the rows whose ``value`` is among their group's ``ranks`` highest distinct values.

    Nulls tie with each other and rank last. Intended for large groups; for many small groups,
    ``top_ranks_of_small_groups`` returns the same rows more efficiently.
    """
    return top_ranks_from_materialized(
        prefilter_top_ranks(rows, by, value, ranks), by, value, ranks
    )


def top_ranks_from_materialized(
    materialized: DataFrame, by: Sequence[str], value: str, ranks: int
) -> DataFrame:
    """Compute ``top_ranks`` on input that is cheap to rescan, like ``prefilter_top_ranks`` output.

    Only distinct values are ranked. A semi join then selects the matching rows, which can include
    any number of ties.
    """
    keys = [*by, value]
    distinct_values = materialized.select(*keys).distinct()
    top_values = top_n(
        distinct_values, by, descending_order(value), ranks, pos="__rank"
    ).drop("__rank")
    return join_lookup(
        materialized, materialize_with_size(top_values), keys, "left_semi"
    )


def top_ranks_of_small_groups(
    rows: DataFrame, by: Sequence[str], value: str, ranks: int
) -> DataFrame:
    """Compute ``top_ranks`` in one shuffle for tables where nearly all groups are small.

    The few groups that are too large for one task are processed separately with ``top_ranks``.
    """
    _require_positive(ranks)

    def filter_by_dense_rank(df: DataFrame) -> DataFrame:
        return _filter_by_rank(
            df, by, descending_order(value), ranks, dense_rank, "__rank"
        ).drop("__rank")

    hot_keys = detect_hot_keys(rows, by)
    if hot_keys.rows == 0:
        return filter_by_dense_rank(rows)
    small_groups = join_null_safe(rows, broadcast(hot_keys.frame), by, "left_anti")
    large_groups = join_null_safe(rows, broadcast(hot_keys.frame), by, "left_semi")
    return filter_by_dense_rank(small_groups).unionByName(
        top_ranks(large_groups, by, value, ranks)
    )


def _presort_partitions(rows: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Presort each partition to speed up the window sort. Does not affect results.

    Sorting by group and then value compares whole rows. Sorting by a single integer key uses radix
    sort and produces long sorted runs that the window sort only has to merge. Together, the two
    sorts take about half the time of the window sort alone.
    """
    if not by or not isinstance(rows.schema[value].dataType, IntegralType):
        return rows
    group_prefix = shiftleft(xxhash64(*by), 40)
    inverted_value = expr(f"{2**40 - 1} - least(greatest(`{value}`, 0), {2**40 - 1})")
    return rows.sortWithinPartitions(group_prefix + inverted_value)


def _filter_by_rank(
    rows: DataFrame,
    by: Sequence[str],
    order: Order,
    n: int,
    rank_fn: Callable[[], Column],
    name: str,
) -> DataFrame:
    ranked = rows.withColumn(
        name, rank_fn().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(f"`{name}` <= {n}")


def _filter_by_salted_rank(
    rows: DataFrame,
    by: Sequence[str],
    order: Order,
    n: int,
    rank_fn: Callable[[], Column],
    salt: Column,
) -> DataFrame:
    salted = rows.withColumn("__lane", salt)
    return _filter_by_rank(salted, [*by, "__lane"], order, n, rank_fn, "__rank").drop(
        "__lane", "__rank"
    )


def _require_positive(n: int) -> None:
    if n < 1:
        raise ValueError(f"a top list needs a length of at least 1, got {n}")
