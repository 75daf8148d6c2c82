"""Streaming validation, parse metrics and top-N queries over raw input lines."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from tallyrank.jobs.top_n import get_top_records
from tallyrank.operators.parsing import (
    MIN_FIELDS,
    PADDED,
    STRICT,
    classify_lines,
    parse,
)
from tallyrank.operators.quality import parse_metrics
from tallyrank.operators.top_n import filter_top_n_candidates, largest_n, top_ranks
from tallyrank.records import BLANK, OK, RECORD, TOP_COUNT, TOP_RANKS
from tallyrank.sources.daily import DailyTable
from tallyrank.sources.sinks import TABLE, route_to_tables, split_tables
from tallyrank.sources.versions import VersionedTable
from tallyrank.streaming.runner import start_parquet_append, start_batch_commits

_SENT_ON = "date(sent_at) AS sent_on"
_RECORD_COLUMNS = ("line_id", *RECORD)
_QUARANTINE_COLUMNS = ("line_id", "status", "line")
_VALIDATED_SCHEMA = f"""line_id bigint, state string, locality string, population bigint,
                 status string, line string, {TABLE} string"""


def start_validation(
    lines: DataFrame, path: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Append valid records to one table, and rejected lines with their ``status`` to another.

    Both tables are written under ``path`` in a single pass and committed atomically, so they
    stay in sync. Read them with ``read_validated``.
    """
    classified = classify_lines(lines).filter(col("status") != BLANK)
    routed = route_to_tables(
        classified, col("status") == OK, _RECORD_COLUMNS, _QUARANTINE_COLUMNS
    )
    return [start_parquet_append(routed, path, interval, partition_by=[TABLE])]


def read_validated(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return the valid records and quarantined lines committed by ``start_validation`` so far."""
    df = spark.read.schema(_VALIDATED_SCHEMA).parquet(path)
    return split_tables(df, _RECORD_COLUMNS, _QUARANTINE_COLUMNS)


def start_parse_metrics(
    lines: DataFrame, table: VersionedTable, interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain running validation counts per sender and send date."""
    counts = parse_metrics(lines.selectExpr("*", _SENT_ON), ["sender", "sent_on"])
    return [
        start_batch_commits(
            counts, table, table.publish, interval, output_mode="complete"
        )
    ]


def start_top_n(
    lines: DataFrame,
    table: VersionedTable,
    n: int = TOP_COUNT,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Maintain the top ``n`` records per state, parsed with the min_fields policy.

    A record's population never decreases, so only the published top-N results need to be
    retained between micro-batches.
    """

    def merge_batch(label: str, batch_df: DataFrame) -> None:
        if table.latest():
            batch_df = filter_top_n_candidates(
                batch_df, table.read(), ["state"], "population", n
            )
        table.fold(label, batch_df, lambda records: get_top_records(records, n))

    return [
        start_batch_commits(
            parse(lines, MIN_FIELDS).select("line_id", *RECORD),
            table,
            merge_batch,
            interval,
        )
    ]


def start_top_ranks(
    lines: DataFrame,
    table: VersionedTable,
    ranks: int = TOP_RANKS,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Maintain all records in each state's top population ``ranks``, using the padded policy."""

    def merge_batch(label: str, batch_df: DataFrame) -> None:
        table.fold(
            label, batch_df, lambda df: top_ranks(df, ["state"], "population", ranks)
        )

    return [
        start_batch_commits(
            parse(lines, PADDED).select("line_id", *RECORD),
            table,
            merge_batch,
            interval,
        )
    ]


def start_daily_top_n(
    lines: DataFrame,
    table: DailyTable,
    late_path: str,
    n: int = TOP_COUNT,
    max_delay: timedelta = timedelta(hours=24),
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Maintain the top ``n`` valid records per state and send date.

    Valid lines that lack a timestamp, or arrive more than ``max_delay`` after being sent, go to
    ``late_path`` instead. Lateness depends only on each line's timestamps, so replaying the stream
    gives the same results. A micro-batch rewrites only the date partitions it has rows for.
    """
    is_on_time = coalesce(expr("received_at - sent_at") <= lit(max_delay), lit(False))
    on_time_df = parse(lines.filter(is_on_time), STRICT).selectExpr(
        _SENT_ON, "line_id", *RECORD
    )

    def get_daily_top_n(records: DataFrame) -> DataFrame:
        return largest_n(records, ["sent_on", "state"], "population", "line_id", n=n)

    def merge_batch(label: str, batch_df: DataFrame) -> None:
        table.fold(label, batch_df, get_daily_top_n)

    return [
        start_batch_commits(on_time_df, table, merge_batch, interval),
        start_parquet_append(
            parse(lines.filter(~is_on_time), STRICT), late_path, interval
        ),
    ]
