"""Single-pass approximate aggregations with bounded memory per group.

Each task builds its own sketches. They are merged with a two-stage salted aggregation, so no
single task has to merge a sketch from every other task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
    xxhash64,
)

from tallyrank.operators.skew import lane
from tallyrank.sources.scratch import materialize


def approx_percentiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    k: int = 8192,
) -> DataFrame:
    """Return an approximate percentile and the exact ``record_count`` per group and ``pct``.

    The estimate is always an integer that occurs in the group: unlike ``percentile_approx``, a KLL
    sketch preserves all 64 bits. It is exact for up to ``k`` values, and with the default ``k``
    its rank error is under 0.04% of the group size at 99% confidence. Nulls are excluded.
    """
    ranks = lit([percentile / 100 for percentile in percentiles])
    estimates = kll_sketch_get_quantile_bigint("__sketch", ranks)
    return (
        df.dropna(subset=[value_col])
        .withColumn("__lane", lane())
        .groupBy(*by, "__lane")
        .agg(kll_sketch_agg_bigint(value_col, k).alias("__sketch"))
        .groupBy(*by)
        .agg(kll_merge_agg_bigint("__sketch", k).alias("__sketch"))
        .select(
            *by,
            kll_sketch_get_n_bigint("__sketch").alias("record_count"),
            inline(arrays_zip(lit(list(percentiles)), estimates)).alias(
                "pct", value_col
            ),
        )
    )


def approx_distinct(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    output_col: str,
    precision_bits: int = 15,
) -> DataFrame:
    """Return each group's exact ``record_count`` and approximate count of distinct non-null values.

    The standard error of the HyperLogLog estimate is about 0.6% at the default precision.
    """
    # Hash values first, because the sketch would otherwise ignore empty strings.
    hashed = when(col(value_col).isNotNull(), xxhash64(value_col))
    return (
        df.withColumn("__lane", lane())
        .groupBy(*by, "__lane")
        .agg(
            expr("count(*) AS __rows"),
            hll_sketch_agg(hashed, precision_bits).alias("__hll"),
        )
        .groupBy(*by)
        .agg(
            expr("sum(__rows) AS record_count"),
            hll_sketch_estimate(hll_union_agg("__hll")).alias(output_col),
        )
    )


def approx_frequent_items(
    df: DataFrame, value_col: str, support: float = 0.01
) -> DataFrame:
    """Return a column's frequent values with a count ``estimate`` and the exact row ``total``.

    Includes every value with a relative frequency of at least ``support``, and none below half of
    that. The count error is at most ``support * total / 4``. These bounds are guaranteed.
    """
    # Each salt bucket's sketch has a count error of at most 3.5 / max_items of its rows, and omits
    # only values with at most twice that frequency. The same relative bounds hold after summing.
    max_items = math.ceil(28 / support)
    partial_counts = (
        df.withColumn("__lane", lane())
        .groupBy("__lane")
        .agg(
            expr("count(*) AS total"),
            expr(f"approx_top_k(`{value_col}`, {max_items}, {max_items}) AS frequent"),
        )
    )
    materialized = materialize(partial_counts)
    return (
        materialized.selectExpr(f"inline(frequent) AS (`{value_col}`, estimate)")
        .groupBy(value_col)
        .agg(expr("sum(estimate) AS estimate"))
        .withColumn("total", materialized.agg(F.sum("total")).scalar())
        .filter(f"estimate >= total * {0.75 * support}")
    )
