"""General-purpose DataFrame utilities."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tallyrank.records import POPULATION_THRESHOLD


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table without reading any columns."""
    counts = [
        df.select(lit(name).alias("table_name"), expr("count(*) AS row_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, counts)


def above_threshold(
    df: DataFrame, value_col: str = "population", threshold: int = POPULATION_THRESHOLD
) -> DataFrame:
    """Return the rows where ``value_col`` is strictly greater than ``threshold``."""
    return df.filter(col(value_col) > threshold)


def query_temp_view(df: DataFrame, view_name: str, sql: str) -> DataFrame:
    """Register ``df`` as the temporary view ``view_name`` and run a SQL query."""
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.sql(sql)
