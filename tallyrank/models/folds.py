"""Cross-fitting: each row is scored by a model that was trained without its fold.

The models depend only on additive statistics, so one aggregation grouped by fold trains the
models for all folds in a single pass over the data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

NUM_FOLDS = 10


def assign_fold(id_col: str) -> Column:
    """Assign a fold by hashing the id column, so duplicate rows get the same fold."""
    return expr(f"int(pmod(xxhash64(`{id_col}`), {NUM_FOLDS})) AS fold")


def out_of_fold_sums(
    fold_stats: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """For each key and every ``fold``, sum ``sum_cols`` over all other folds."""
    agg_exprs = [
        expr(f"sum(IF(fold = source_fold, 0, {name})) AS {name}") for name in sum_cols
    ]
    return (
        fold_stats.withColumnRenamed("fold", "source_fold")
        .selectExpr("*", f"explode(sequence(0, {NUM_FOLDS - 1})) AS fold")
        .groupBy(*keys, "fold")
        .agg(*agg_exprs)
    )
