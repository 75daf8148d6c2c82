"""Streaming queries that process all available input and return the published output."""

from pyspark.sql import DataFrame, SparkSession

from tallyrank.plans.line_sql import (
    MIN_FIELDS_LINES_SQL,
    PADDED_LINES_SQL,
    STRICT_LINES_SQL,
)
from tallyrank.plans.stored import APPLY_REVISIONS_SQL
from tallyrank.sources.daily import DailyTable
from tallyrank.sources.scratch import scratch_path
from tallyrank.sources.tables import read_table, stream_table
from tallyrank.sources.versions import VersionedTable
from tallyrank.streaming import lines
from tallyrank.streaming.alerts import start_threshold_watch
from tallyrank.streaming.current_top import start_current_top_n
from tallyrank.streaming.runner import await_queries


def stream_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming validation, quarantine rejected lines and return the valid records."""
    line_stream = stream_table(spark, data_dir, "population_lines")
    path = scratch_path(spark, "validated")
    await_queries(lines.start_validation(line_stream, path))
    records, _ = lines.read_validated(spark, path)
    return records


STREAM_VALIDATE_SQL = f"""
WITH {STRICT_LINES_SQL}
SELECT line_id, state, locality, population FROM valid
"""


def stream_parse_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running validation metrics per sender and send date."""
    table = VersionedTable(spark, scratch_path(spark, "counters"))
    await_queries(
        lines.start_parse_metrics(
            stream_table(spark, data_dir, "population_lines"), table
        )
    )
    return table.read()


STREAM_PARSE_METRICS_SQL = f"""
WITH {STRICT_LINES_SQL}
SELECT sender, sent_at::DATE AS sent_on,
       count(*) FILTER (status = 'number_error') AS number_errors,
       count(*) FILTER (status = 'format_error') AS format_errors,
       count(*) FILTER (len(fields) >= 3) AS successful_records,
       count(*) FILTER (status = 'ok') AS parsed_records
FROM checked WHERE status <> 'blank' GROUP BY sender, sent_on
"""


def stream_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running top five records per state by population."""
    table = VersionedTable(spark, scratch_path(spark, "top-n"))
    await_queries(
        lines.start_top_n(stream_table(spark, data_dir, "population_lines"), table)
    )
    return table.read()


STREAM_TOP_N_SQL = f"""
WITH {MIN_FIELDS_LINES_SQL}
SELECT state, (row_number() OVER (PARTITION BY state ORDER BY population DESC, line_id))::INT pos,
       line_id, locality, population
FROM min_fields QUALIFY pos <= 5
"""


def stream_top_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming report: all records in each state's top two population ranks."""
    table = VersionedTable(spark, scratch_path(spark, "top-ranks"))
    await_queries(
        lines.start_top_ranks(stream_table(spark, data_dir, "population_lines"), table)
    )
    return table.read()


STREAM_TOP_RANKS_SQL = f"""
WITH {PADDED_LINES_SQL}
SELECT line_id, state, locality, population FROM padded
QUALIFY dense_rank() OVER (PARTITION BY state ORDER BY population DESC) <= 2
"""


def stream_daily_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five records by population per state and send date, excluding late data."""
    line_stream = stream_table(spark, data_dir, "population_lines")
    table = DailyTable(spark, scratch_path(spark, "daily-lists"))
    await_queries(
        lines.start_daily_top_n(line_stream, table, scratch_path(spark, "late-lines"))
    )
    return table.read().select(
        "sent_on", "state", "pos", "line_id", "locality", "population"
    )


STREAM_DAILY_TOP_N_SQL = f"""
WITH {STRICT_LINES_SQL}
SELECT sent_at::DATE AS sent_on, state, (row_number() OVER by_size)::INT AS pos,
       line_id, locality, population
FROM valid WHERE received_at <= sent_at + INTERVAL 24 HOURS
WINDOW by_size AS (PARTITION BY sent_at::DATE, state ORDER BY population DESC, line_id)
QUALIFY pos <= 5
"""


def stream_current_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply streaming revisions to the register and return each state's current top five places."""
    revisions = stream_table(spark, data_dir, "place_revisions")
    table = VersionedTable(spark, scratch_path(spark, "current-lists"))
    await_queries(
        start_current_top_n(revisions, read_table(spark, data_dir, "places"), table)
    )
    return table.read()


STREAM_CURRENT_TOP_N_SQL = f"""
SELECT state, (row_number() OVER (PARTITION BY state ORDER BY population DESC, place_id))::INT pos,
       place_id, locality, population
FROM ({APPLY_REVISIONS_SQL}) WHERE population IS NOT NULL QUALIFY pos <= 5
"""


def stream_threshold_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per place whose revised population newly reaches one million or more."""
    revisions = stream_table(spark, data_dir, "place_revisions")
    alerts = VersionedTable(spark, scratch_path(spark, "alerts"))
    await_queries(
        start_threshold_watch(revisions, read_table(spark, data_dir, "places"), alerts)
    )
    return alerts.read_all()
