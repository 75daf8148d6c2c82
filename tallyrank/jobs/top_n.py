"""Jobs that compute the top N records per state, in a single batch or incrementally by month."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, row_number, split

from tallyrank.operators.parsing import MIN_FIELDS, parse, parse_record_fields
from tallyrank.operators.top_n import largest_n
from tallyrank.records import RECORD, TOP_COUNT
from tallyrank.sources.filesystem import HadoopPath
from tallyrank.sources.layout import secondary_sort
from tallyrank.sources.scratch import materialize, scratch_scope
from tallyrank.sources.sinks import file_number, write_text
from tallyrank.sources.text_files import read_lines
from tallyrank.sources.versions import VersionedTable

SEPARATOR = ", "
MONTH_COLUMN = "received_month"

_RECEIVED_MONTH_EXPR = f"trunc(date(received_at), 'month') AS {MONTH_COLUMN}"


def run_top_n(
    spark: SparkSession,
    inputs: str | Sequence[str],
    output_path: str,
    partitions: int = 1,
    top_count: int = TOP_COUNT,
) -> None:
    """Write each state's top ``top_count`` records to at most ``partitions`` text files.

    Lines are parsed with the ``MIN_FIELDS`` policy. Each state's records are contiguous within one
    file, sorted by population descending, with ties broken by locality.
    """
    HadoopPath(spark, output_path).require_absent()
    records = parse(read_lines(spark, inputs), MIN_FIELDS).select(*RECORD)
    top_records = largest_n(records, ["state"], "population", "locality", n=top_count)
    sorted_records = secondary_sort(top_records, ["state"], ["pos"], partitions)
    write_text(sorted_records.drop("pos"), output_path, SEPARATOR)


def read_top_n(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``run_top_n``, deriving ``file_no`` and ``pos`` from the file layout."""
    file_order_window = Window.partitionBy("state").orderBy(
        "file_no", "split_start", "line_no"
    )
    return (
        spark.read.text(path)
        .select(
            split("value", SEPARATOR).alias("fields"),
            file_number().alias("file_no"),
            expr("_metadata.file_block_start AS split_start"),
            expr("monotonically_increasing_id() AS line_no"),
        )
        .selectExpr("*", "fields[0] AS state")
        .withColumn("pos", row_number().over(file_order_window))
        .selectExpr(
            "state",
            "pos",
            "fields[1] AS locality",
            "bigint(fields[2]) AS population",
            "file_no",
        )
    )


def get_top_records(records: DataFrame, top_count: int = TOP_COUNT) -> DataFrame:
    """Return the top records per state by population, breaking ties by lowest ``line_id``."""
    candidates = records.select("line_id", *RECORD)
    top_records = largest_n(candidates, ["state"], "population", "line_id", n=top_count)
    return top_records.select("state", "pos", "line_id", "locality", "population")


def archive_by_month(lines: DataFrame, path: str) -> None:
    """Append lines to a Parquet table partitioned by ``received_month``."""
    lines.selectExpr("*", _RECEIVED_MONTH_EXPR).write.mode("append").partitionBy(
        MONTH_COLUMN
    ).parquet(path)


def merge_closed_months(
    table: VersionedTable, lines: DataFrame, watermark: date, top_count: int = TOP_COUNT
) -> list[date]:
    """Merge each new, non-empty closed month into the top-N table, and return those months.

    The caller guarantees that ``lines`` contains every line received before ``watermark``. Only
    months that end by then are processed; an open month is deferred to a later call. The results
    of every run are retained and tagged with their ``run_month``.

    All new months are read and reduced to their top N records in a single pass. If the lines come
    from ``archive_by_month``, partition pruning skips the files of all other months.
    """
    lines_with_month = (
        lines
        if MONTH_COLUMN in lines.columns
        else lines.selectExpr("*", _RECEIVED_MONTH_EXPR)
    )
    pending_lines = lines_with_month.filter(
        col(MONTH_COLUMN) < watermark.replace(day=1)
    )
    if latest := table.latest():
        pending_lines = pending_lines.filter(
            col(MONTH_COLUMN) > date.fromisoformat(latest.label)
        )
    # Keep invalid lines with a null state so that a month with no valid records still gets a run.
    records = parse_record_fields(
        pending_lines, MIN_FIELDS.split("line", ",")
    ).selectExpr(
        MONTH_COLUMN,
        "line_id",
        f"IF({MIN_FIELDS.accepts}, state, NULL) state",
        "locality",
        "population",
    )
    with scratch_scope(table.spark):
        top_records = largest_n(
            records, ["state", MONTH_COLUMN], "population", "line_id", n=top_count
        )
        materialized = materialize(top_records)
        months = sorted(
            row[MONTH_COLUMN]
            for row in materialized.select(MONTH_COLUMN).distinct().collect()
        )
        for month in months:
            month_records = materialized.filter(col(MONTH_COLUMN) == month).filter(
                "state IS NOT NULL"
            )
            _merge_month(table, month_records, month, top_count)
    return months


def _merge_month(
    table: VersionedTable, records: DataFrame, month: date, top_count: int
) -> None:
    def recompute_top_n(candidates: DataFrame) -> DataFrame:
        return get_top_records(candidates, top_count).selectExpr(
            f"DATE '{month}' AS run_month", "*"
        )

    table.fold(month.isoformat(), records.select("line_id", *RECORD), recompute_top_n)
