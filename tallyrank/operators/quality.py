"""Data quality metrics for lines parsed with the strict policy."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from tallyrank.operators.parsing import classify_lines, rejected_lines
from tallyrank.operators.skew import join_null_safe
from tallyrank.operators.top_n import largest_n, top_n
from tallyrank.records import BLANK, FORMAT_ERROR, NUMBER_ERROR, OK, TOP_COUNT
from tallyrank.sources.scratch import materialize

MAX_ERROR_RATE = Fraction(1, 5)


def counters() -> list[Column]:
    """Return aggregate expressions that count lines by ``status``, excluding blank lines.

    ``successful_records`` counts the lines that split into three fields, so it includes number
    errors. ``parsed_records`` counts the lines that produced a valid record.
    """
    return [
        expr(f"count_if(status = '{NUMBER_ERROR}') AS number_errors"),
        expr(f"count_if(status = '{FORMAT_ERROR}') AS format_errors"),
        expr(f"count_if(status IN ('{OK}', '{NUMBER_ERROR}')) AS successful_records"),
        expr(f"count_if(status = '{OK}') AS parsed_records"),
    ]


def parse_metrics(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``counters`` over non-blank lines per group, or globally if ``by`` is empty."""
    return (
        classify_lines(lines)
        .filter(f"status != '{BLANK}'")
        .groupBy(*by)
        .agg(*counters())
    )


def evaluate_batches(
    lines: DataFrame, max_error_rate: Fraction = MAX_ERROR_RATE
) -> DataFrame:
    """Return the parse counters and an ``accepted`` flag for each ``batch_id``.

    A batch is accepted if it has a valid line and its error rate over non-blank lines is at most
    ``max_error_rate``. The rate is a ``Fraction`` so that the comparison is exact.
    """
    errors = "(format_errors + number_errors)"
    numerator, denominator = max_error_rate.as_integer_ratio()
    within_threshold = (
        f"{errors} * {denominator} <= (parsed_records + {errors}) * {numerator}"
    )
    batch_metrics = classify_lines(lines).groupBy("batch_id").agg(*counters())
    return batch_metrics.selectExpr(
        "batch_id",
        "parsed_records",
        "format_errors",
        "number_errors",
        f"parsed_records > 0 AND {within_threshold} AS accepted",
    )


def worst_batches(lines: DataFrame, n: int = TOP_COUNT) -> DataFrame:
    """Return each sender's top ``n`` batches by ``bad_lines``.

    ``example`` holds the batch's first rejected line.
    """
    batch_errors = (
        rejected_lines(lines)
        .groupBy("sender", "batch_id")
        .agg(expr("count(*) AS bad_lines"), expr("min_by(line, line_id) AS example"))
    )
    return largest_n(batch_errors, ["sender"], "bad_lines", "batch_id", n=n)


def sample_rejected(
    lines: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``sample_size`` rejected lines per sender and status, with the group size.

    Lines are ordered by a seeded hash of ``line_id``, so the sample is deterministic for a given
    seed regardless of input partitioning.
    """
    group_cols = ["sender", "status"]
    rejected = materialize(rejected_lines(lines).select(*group_cols, "line_id", "line"))
    sampled = top_n(
        rejected, group_cols, [xxhash64("line_id", lit(seed)), "line_id"], sample_size
    )
    group_sizes = rejected.groupBy(*group_cols).agg(expr("count(*) AS rejected_lines"))
    return join_null_safe(sampled, group_sizes, group_cols)
