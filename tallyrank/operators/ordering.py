"""Row numbers, dense ranks, running totals and lead values that scale to groups of any size.

A window function processes each group in one task. These operators instead range-partition the
data into evenly sized *slices*, so a large group spans many tasks. Each slice is computed
independently, then offset using a small table of per-slice totals. Slices are materialized first,
because their range boundaries are sampled and would differ between evaluations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    dense_rank,
    expr,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tallyrank.functions.numbers import exact_sum
from tallyrank.operators.skew import detect_hot_keys, join_lookup, join_null_safe
from tallyrank.operators.top_n import Order, descending_order
from tallyrank.settings import get_shuffle_partitions
from tallyrank.sources.scratch import materialize, materialize_with_size, scratch_path
from tallyrank.sources.sinks import range_partition, write_sorted


def with_position(
    df: DataFrame, by: Sequence[str], order: Order, pos_col: str = "pos"
) -> DataFrame:
    """Add a 1-based row number in ``order`` within each group, or globally if ``by`` is empty."""
    sorted_df = write_sorted(df, scratch_path(df.sparkSession, "sorted"), [*by, *order])
    return with_file_position(sorted_df, by, pos_col)


def with_file_position(
    parquet_df: DataFrame, by: Sequence[str], pos_col: str = "pos"
) -> DataFrame:
    """Add a 1-based row number per group to a Parquet scan, ordered by file name and row index.

    The rows of a group must be contiguous within each file.
    """
    join_keys = ["__slice", *by]
    indexed = parquet_df.selectExpr(
        "*", "_metadata.file_name AS __slice", "_metadata.row_index AS __index"
    )
    slice_stats = indexed.groupBy(*join_keys).agg(
        expr("count(*) AS __rows"), expr("min(__index) AS __start")
    )
    preceding_count = zeroifnull(F.sum("__rows").over(_preceding_slices_window(by)))
    offsets = slice_stats.select(
        *join_keys, (preceding_count - col("__start")).alias("__shift")
    )
    if by:
        joined = join_lookup(indexed, materialize_with_size(offsets), join_keys)
    else:
        # Safe to broadcast: one row per file, and a sorted export has a bounded number of files.
        joined = join_null_safe(indexed, broadcast(offsets), join_keys)
    numbered = joined.withColumn(pos_col, expr("__index + __shift + 1"))
    return numbered.drop("__slice", "__index", "__shift")


def with_dense_rank(
    df: DataFrame, by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add a dense rank within each group, ordered by ``value_col`` descending with nulls last.

    Equal values share a rank and no rank is skipped.
    """
    order = descending_order(value_col)
    slice_window = Window.partitionBy("__slice", *by).orderBy(*order)
    sliced = _partition_into_slices(df, by, order).withColumn(
        "__rank", dense_rank().over(slice_window)
    )
    materialized = materialize(sliced)

    slice_stats = materialized.groupBy("__slice", *by).agg(
        expr("max(__rank) AS __values"),
        expr(f"min_by(`{value_col}`, __rank) AS __first"),
        expr(f"max_by(`{value_col}`, __rank) AS __last"),
    )
    # A value that spans a slice boundary is counted only in the later slice.
    next_first_value = F.lead(array("__first")).over(
        Window.partitionBy(*by).orderBy("__slice")
    )
    distinct_counts = slice_stats.withColumn(
        "__following", next_first_value
    ).withColumn("__ended", expr("__values - IF(__following <=> array(__last), 1, 0)"))
    ranked = _with_preceding_totals(materialized, distinct_counts, by, "__ended")
    rank = expr("CAST(__rank + coalesce(__ended, 0) AS INT)")
    return ranked.withColumn(output_col, rank).drop("__slice", "__rank", "__ended")


def with_running_total(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    value_col: str,
    output_col: str = "running_total",
    pos_col: str = "pos",
) -> DataFrame:
    """Add a row number and an exact integer running total per group, treating nulls as 0."""
    running_window = (
        Window.partitionBy("__slice", *by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = exact_sum(zeroifnull(value_col))
    sliced = _partition_into_slices(df, by, order).withColumns(
        {
            "__pos": row_number().over(running_window),
            "__running": total.over(running_window),
        }
    )
    materialized = materialize(sliced)

    slice_stats = materialized.groupBy("__slice", *by).agg(
        expr("count(*) AS __rows"), total.alias("__sum")
    )
    return (
        _with_preceding_totals(materialized, slice_stats, by, "__rows", "__sum")
        .withColumn(pos_col, expr("__pos + coalesce(__rows, 0)"))
        .withColumn(output_col, expr("__running + coalesce(__sum, 0)"))
        .drop("__slice", "__pos", "__running", "__rows", "__sum")
    )


def with_next_row(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    fields: Sequence[str],
    output_col: str = "following",
) -> DataFrame:
    """Add a struct of ``fields`` from the group's next row in ``order``, or null for the last row.

    Regular groups use a single window. Only hot keys, too large for one task, are sliced.
    """

    def lead(*partition_cols: str) -> Column:
        return F.lead(struct(*fields)).over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )

    hot_keys = detect_hot_keys(df, by)
    if hot_keys.rows == 0:
        return df.withColumn(output_col, lead(*by))
    regular_df = join_null_safe(
        df, broadcast(hot_keys.frame), by, "left_anti"
    ).withColumn(output_col, lead(*by))
    hot_df = _partition_into_slices(
        join_null_safe(df, broadcast(hot_keys.frame), by, "left_semi"), by, order
    )
    is_first_row = (
        row_number().over(Window.partitionBy("__slice", *by).orderBy(*order)) == 1
    )
    materialized = materialize(
        hot_df.withColumns({output_col: lead("__slice", *by), "__opens": is_first_row})
    )

    # Safe to broadcast: each row starts a slice or a hot key, both a few per shuffle partition.
    next_slice_row = F.lead(struct(*fields)).over(
        Window.partitionBy(*by).orderBy("__slice")
    )
    boundaries = materialized.filter("__opens").select(
        "__slice", *by, next_slice_row.alias("__next")
    )
    return regular_df.unionByName(
        join_null_safe(materialized, broadcast(boundaries), ["__slice", *by])
        .withColumn(output_col, coalesce(output_col, "__next"))
        .drop("__slice", "__opens", "__next")
    )


def _partition_into_slices(df: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Range-partition and add ``__slice``, with one task per slice for downstream windows."""
    sliced = range_partition(df, [*by, *order]).withColumn(
        "__slice", spark_partition_id()
    )
    return sliced.repartitionById(get_shuffle_partitions(df.sparkSession), "__slice")


def _preceding_slices_window(by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy("__slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_preceding_totals(
    df: DataFrame, slice_stats: DataFrame, by: Sequence[str], *total_cols: str
) -> DataFrame:
    """Add the sums of ``total_cols`` over the group's preceding slices, or null if there are none.

    Only the first group in a slice can have started in an earlier one, so the broadcast holds at
    most one row per shuffle partition.
    """
    preceding_window = _preceding_slices_window(by)
    sums = [F.sum(name).over(preceding_window).alias(name) for name in total_cols]
    offsets = slice_stats.select("__slice", *by, *sums).filter(
        f"{total_cols[0]} IS NOT NULL"
    )
    return join_null_safe(df, broadcast(offsets), ["__slice", *by], "left")
