"""Operators for lists of places stored as arrays of structs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    bitwise_not,
    inline,
    posexplode,
    sort_array,
    struct,
    transform,
)

from tallyrank.operators.top_n import largest_n


def explode_sorted(
    df: DataFrame,
    array_col: str,
    value_field: str,
    tie_break: str,
    pos_col: str = "pos",
) -> DataFrame:
    """Explode an array into one row per non-null entry, with its fields and sorted position.

    Arrays are sorted by the integer ``value_field`` descending, then ``tie_break`` ascending, with
    nulls last in both. Sorting happens within each row, so no shuffle is needed.
    """

    def with_sort_key(entry: Column) -> Column:
        value = entry[value_field]
        tie_value = entry[tie_break]
        # The bitwise complement reverses the order and, unlike negation, cannot overflow.
        sort_key = [value.isNull(), bitwise_not(value), tie_value.isNull(), tie_value]
        return struct(*sort_key, entry.alias("entry"))

    sorted_entries = sort_array(transform(array_compact(array_col), with_sort_key))[
        "entry"
    ]
    return (
        df.select("*", posexplode(sorted_entries).alias("__index", "__entry"))
        .selectExpr("*", f"__index + 1 AS `{pos_col}`", "__entry.*")
        .drop(array_col, "__index", "__entry")
    )


def merge_top_lists(
    df: DataFrame,
    by: Sequence[str],
    array_col: str,
    value_field: str,
    tie_break: str,
    n: int,
) -> DataFrame:
    """Merge each group's arrays and return the top ``n`` entries by non-null ``value_field``."""
    exploded = df.select(*by, inline(array_col)).dropna(subset=[value_field])
    return largest_n(exploded, by, value_field, tie_break, n=n)
