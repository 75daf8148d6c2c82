"""Example custom job that defines and parses its own command-line options."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, expr, lit

from tallyrank.functions.numbers import exact_sum
from tallyrank.jobs.custom import Job


class SizeClasses(Job):
    """Write each state's places and residents by size class as a Parquet table."""

    def __init__(self, arguments: Sequence[str]):
        super().__init__(arguments)
        parser = argparse.ArgumentParser(prog="SizeClasses", description=self.__doc__)
        parser.add_argument(
            "-i", "--input", required=True, help="Parquet table of places"
        )
        parser.add_argument("-o", "--output", required=True, help="folder to write")
        parser.add_argument(
            "--bounds", required=True, type=_parse_int_list, help="such as 0,1000,10000"
        )
        self.flags = parser.parse_args(arguments)

    def run(self, spark: SparkSession) -> None:
        places = spark.read.parquet(self.flags.input)
        size_classes(places, self.flags.bounds).write.parquet(self.flags.output)


def size_classes(places: DataFrame, bounds: Sequence[int]) -> DataFrame:
    """Count places and sum their populations by state and population bucket.

    ``lower_bound`` is the largest bound at or below the population, or null if there is none.
    """
    lower_bounds = F.filter(lit(list(bounds)), lambda bound: bound <= col("population"))
    return places.groupBy(
        "state", array_max(lower_bounds).cast("bigint").alias("lower_bound")
    ).agg(expr("count(*) AS place_count"), exact_sum("population").alias("residents"))


def _parse_int_list(text: str) -> list[int]:
    return [int(number) for number in text.split(",")]
