"""Writers for text files, sorted exports and quarantine tables.

Each writer creates a new directory and fails if the path exists. Spark's output committer writes
the ``_SUCCESS`` marker last, so the output of an interrupted run is never marked complete.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, spark_partition_id, when

from tallyrank.functions.text import format_record
from tallyrank.settings import get_shuffle_partitions

# Partition column that separates valid records from quarantined rows.
TABLE = "table"

# Part file numbers are padded to five digits; beyond that, names no longer sort numerically.
_MAX_ORDERED_FILES = 100_000
_SINGLE_LINE_CHECK_SQL = r"""
    IF(contains(line, '\n') OR contains(line, '\r'),
       raise_error('a value holds a line break: ' || line), line)
"""


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to Parquet and return a DataFrame backed by the written files."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_text(rows: DataFrame, path: str, separator: str = ",") -> None:
    """Write each row as one line of unquoted values, preserving partitioning and order.

    The write fails if a value contains a line break, since it would be read back as two records.
    """
    lines_df = rows.select(format_record(rows.columns, separator).alias("line"))
    lines_df.selectExpr(_SINGLE_LINE_CHECK_SQL).write.text(path)


def write_sorted(
    rows: DataFrame, path: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Write Parquet files that are globally sorted in file name order, and read them back.

    Each file is sorted and written by its own task.
    """
    return store(range_partition(rows, order_by).sortWithinPartitions(*order_by), path)


def range_partition(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows on ``order_by`` into partitions with roughly equal row counts.

    Ties are broken by source partition ID, so even heavily skewed keys are spread out. The
    partition count is fixed because adaptive query execution would coalesce partitions by
    compressed size and reintroduce the skew.
    """
    num_partitions = min(get_shuffle_partitions(rows.sparkSession), _MAX_ORDERED_FILES)
    tagged_df = rows.withColumn("__origin", spark_partition_id())
    return tagged_df.repartitionByRange(num_partitions, *order_by, "__origin").drop(
        "__origin"
    )


def file_number() -> Column:
    """Return the zero-based number of the part file that each row is read from."""
    return expr(
        "int(substring_index(substring_index(_metadata.file_name, '-', 2), '-', -1))"
    )


def write_with_quarantine(
    rows: DataFrame,
    path: str,
    passes: Column,
    record_columns: Sequence[str],
    quarantine_columns: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Write passing rows to ``path/table=records`` and the rest to ``path/table=quarantine``.

    Both tables come from one pass over the input and one commit, so neither can exist without the
    other. In the files, columns that belong to the other table are null. Returns the records and
    the quarantine as read back.
    """
    routed_df = route_to_tables(rows, passes, record_columns, quarantine_columns)
    routed_df.write.partitionBy(TABLE).parquet(path)
    stored_df = rows.sparkSession.read.schema(routed_df.schema).parquet(path)
    return split_tables(stored_df, record_columns, quarantine_columns)


def route_to_tables(
    rows: DataFrame,
    passes: Column,
    record_columns: Sequence[str],
    quarantine_columns: Sequence[str],
) -> DataFrame:
    """Tag each row with its target ``table`` and null out columns exclusive to the other table."""
    record_only_columns = [
        name for name in record_columns if name not in quarantine_columns
    ]
    quarantine_only_columns = [
        name for name in quarantine_columns if name not in record_columns
    ]
    is_valid = col(TABLE) == "records"
    return rows.withColumn(
        TABLE, when(passes, "records").otherwise("quarantine")
    ).select(
        *[name for name in record_columns if name in quarantine_columns],
        *[when(is_valid, col(name)).alias(name) for name in record_only_columns],
        *[when(~is_valid, col(name)).alias(name) for name in quarantine_only_columns],
        TABLE,
    )


def split_tables(
    routed_df: DataFrame,
    record_columns: Sequence[str],
    quarantine_columns: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``route_to_tables`` into valid and quarantined rows."""
    is_valid = col(TABLE) == "records"
    return (
        routed_df.filter(is_valid).select(*record_columns),
        routed_df.filter(~is_valid).select(*quarantine_columns),
    )
