"""Validation jobs that write valid records and count or quarantine invalid ones."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tallyrank.operators.parsing import classify_lines
from tallyrank.operators.quality import MAX_ERROR_RATE, evaluate_batches, counters
from tallyrank.operators.schema import check_schema
from tallyrank.operators.skew import join_lookup
from tallyrank.records import BLANK, OK, RECORD
from tallyrank.sources.filesystem import HadoopPath
from tallyrank.sources.scratch import materialize, measure_size, scratch_scope
from tallyrank.sources.sinks import write_text, write_with_quarantine
from tallyrank.sources.text_files import read_lines


@dataclass(frozen=True)
class Counters:
    """Data quality metrics for one run, as defined by ``operators.quality.counters``."""

    number_errors: int
    format_errors: int
    successful_records: int
    parsed_records: int

    def __str__(self) -> str:
        return (
            f"numberFormatExceptions: {self.number_errors}; formatErrors: {self.format_errors}; "
            f"successfulRecords: {self.successful_records}"
        )


def run_validate(
    spark: SparkSession, inputs: str | Sequence[str], output_path: str | None = None
) -> Counters:
    """Compute quality metrics for text files, optionally writing valid records as normalized lines.

    Metrics are collected during the write, so the input is read once and no lines are shuffled.
    """
    lines = classify_lines(read_lines(spark, inputs).select("line")).select(
        "status", *RECORD
    )
    if output_path is None:
        return Counters(**lines.agg(*counters()).first().asDict())
    HadoopPath(spark, output_path).require_absent()
    observation = Observation()
    valid_records = lines.observe(observation, *counters()).filter(f"status = '{OK}'")
    write_text(valid_records.select(*RECORD), output_path)
    return Counters(**observation.get)


def write_strict_records(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write valid lines as typed records, and quarantine raw invalid lines with a ``status``."""
    return write_with_quarantine(
        classify_lines(lines).filter(f"status != '{BLANK}'"),
        path,
        passes=expr(f"status = '{OK}'"),
        record_columns=["line_id", *RECORD],
        quarantine_columns=["line_id", "status", "line"],
    )


def write_typed_records(
    df: DataFrame, schema: StructType, path: str
) -> tuple[DataFrame, DataFrame]:
    """Validate ``field_values`` against ``schema`` and write the valid rows as typed records.

    Invalid rows are quarantined with their ``problem``.
    """
    return write_with_quarantine(
        check_schema(df, "field_values", schema),
        path,
        passes=expr("problem IS NULL"),
        record_columns=["row_id", *schema.names],
        quarantine_columns=["row_id", "problem", "field_values"],
    )


def validate_and_write_batches(
    lines: DataFrame, path: str, max_error_share: Fraction = MAX_ERROR_RATE
) -> DataFrame:
    """Write the valid records of accepted batches, and quarantine every line of rejected batches.

    Returns the result of ``evaluate_batches``. Lines are joined only to the rejected batch IDs,
    which are normally few enough to broadcast.
    """
    HadoopPath(lines.sparkSession, path).require_absent()
    batch_results = materialize(evaluate_batches(lines, max_error_share))
    rejected_batches = measure_size(
        batch_results.filter("NOT accepted").selectExpr("batch_id", "true AS __held")
    )
    with scratch_scope(lines.sparkSession):
        flagged_lines = join_lookup(lines, rejected_batches, ["batch_id"], "left")
        write_with_quarantine(
            classify_lines(flagged_lines).filter(f"__held OR status = '{OK}'"),
            path,
            passes=expr("__held IS NULL"),
            record_columns=["line_id", "batch_id", *RECORD],
            quarantine_columns=lines.columns,
        )
    return batch_results
