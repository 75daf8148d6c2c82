"""Report job for the most populous places overall and the top population ranks per state."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyrank.operators.parsing import PADDED, parse
from tallyrank.operators.summaries import preview_top_records
from tallyrank.operators.top_n import (
    descending_order,
    prefilter_top_ranks,
    top_ranks_from_materialized,
)
from tallyrank.records import PREVIEW_ROWS, RECORD, POPULATION_THRESHOLD, TOP_RANKS
from tallyrank.sources.csv_files import write_single_csv
from tallyrank.sources.filesystem import HadoopPath
from tallyrank.sources.scratch import scratch_scope
from tallyrank.sources.text_files import read_lines

TABLE_NAME = "population"


def run_report(
    spark: SparkSession,
    inputs: str | Sequence[str],
    output_path: str,
    threshold: int = POPULATION_THRESHOLD,
    ranks: int = TOP_RANKS,
) -> None:
    """Show the top records above ``threshold``, and write each state's top ``ranks`` as CSV.

    Lines are parsed with the ``PADDED`` policy, and the records remain available in the
    ``population`` temp view. Ties are kept. Output is sorted by state, then population descending.
    """
    HadoopPath(spark, output_path).require_absent()
    records = parse(read_lines(spark, inputs), PADDED).select(*RECORD)
    records.createOrReplaceTempView(TABLE_NAME)

    # The global top N is a subset of the per-state top N, so one pass serves both results.
    max_rank = max(ranks, PREVIEW_ROWS)
    with scratch_scope(spark):
        candidates = prefilter_top_ranks(
            spark.table(TABLE_NAME), ["state"], "population", max_rank
        )
        preview_top_records(candidates, threshold).show(PREVIEW_ROWS, truncate=False)
        report = top_ranks_from_materialized(candidates, ["state"], "population", ranks)
        write_single_csv(
            report, output_path, ["state", *descending_order("population", "locality")]
        )
