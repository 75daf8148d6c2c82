"""Exact arithmetic for populations across the full 64-bit range."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyrank.functions.text import as_column

EXACT_DECIMAL_TYPE = "decimal(38,0)"


def to_exact_decimal(column: Column | str) -> Column:
    """Cast an integer column to decimal so sums do not overflow or lose precision."""
    return as_column(column).cast(EXACT_DECIMAL_TYPE)


def exact_sum(column: Column | str) -> Column:
    """Return the exact sum of an integer column."""
    return F.sum(to_exact_decimal(column))
