"""Read and write reports as a single sorted CSV file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_single_csv(
    df: DataFrame, path: str, order_by: Sequence[Column | str]
) -> None:
    """Write a single sorted, headerless CSV file to a new directory.

    One task writes all rows, so use this for aggregated results and ``write_sorted`` for full
    tables. The CSV writer trims characters up to U+0020 from both ends of each value.
    """
    df.repartition(1).sortWithinPartitions(*order_by).write.csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, line_breaks: bool = False
) -> DataFrame:
    """Read the output of ``write_single_csv``, replacing null strings with empty strings.

    Set ``line_breaks`` if values may span multiple lines. This prevents parallel reads of the file.
    """
    return (
        spark.read.schema(schema)
        .csv(path, multiLine=line_breaks, lineSep="\n")
        .fillna("")
    )
