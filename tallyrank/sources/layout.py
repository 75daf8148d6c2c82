"""Secondary sort for writes: keep each group contiguous and sorted within one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def secondary_sort(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    num_partitions: int,
) -> DataFrame:
    """Repartition by ``keys`` and sort each group, using one shuffle and a sort that can spill.

    Keeping a group in one file means a single task writes it. If groups may span adjacent files,
    use ``write_sorted`` to spread them across tasks.
    """
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys, *order_by)
