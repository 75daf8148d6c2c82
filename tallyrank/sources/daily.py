"""A versioned table of daily data in which each run rewrites only the affected days."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyrank.sources.scratch import materialize
from tallyrank.sources.sinks import store
from tallyrank.sources.versions import MAIN_PART, VersionedTable

_INDEX = "index"


class DailyTable(VersionedTable):
    """A table whose runs each store the rows of the updated days and an index of all days.

    The index maps each day to the run holding its current rows, so a run may be deleted only once
    the index no longer references it. The ``day`` column must not be null.
    """

    def __init__(self, spark: SparkSession, root: str, day: str = "sent_on"):
        super().__init__(spark, root)
        self.day = day

    def read(self, part: str = MAIN_PART) -> DataFrame:
        """Return the current rows for all days."""
        return self._rows_of(super().read(_INDEX), part)

    def fold(
        self, label: str, df: DataFrame, reducer: Callable[[DataFrame], DataFrame]
    ) -> bool:
        """Merge new rows into the affected days. ``reducer`` must not combine rows across days."""
        if self.find(label):
            return False
        merged_df, unchanged_index = reducer(df), None
        if self.latest():
            new_df, previous_index = materialize(merged_df).select(
                df.columns
            ), super().read(_INDEX)
            days_df = new_df.select(self.day).distinct()
            old_df = self._rows_of(
                previous_index.join(days_df, self.day, "left_semi"), MAIN_PART
            )
            merged_df = reducer(new_df.union(old_df.select(df.columns)))
            unchanged_index = previous_index.join(days_df, self.day, "left_anti")

        with self.new_run(label) as run_dir:
            stored_df = store(
                merged_df.withColumn("run", lit(label)), f"{run_dir}/{MAIN_PART}"
            )
            run_index = stored_df.select(self.day, "run").distinct()
            index = (
                run_index
                if unchanged_index is None
                else run_index.unionByName(unchanged_index)
            )
            index.write.parquet(f"{run_dir}/{_INDEX}")
        return True

    def _rows_of(self, index: DataFrame, part: str) -> DataFrame:
        """Read the indexed rows, scanning only indexed runs (at most one per day) and the latest."""
        indexed_runs = {
            self.find(row.run) for row in index.select("run").distinct().collect()
        }
        runs = sorted(indexed_runs | {self.latest()})
        stored_df = self.spark.read.parquet(*[f"{run.folder}/{part}" for run in runs])
        return stored_df.join(index, [self.day, "run"], "left_semi").drop("run")
