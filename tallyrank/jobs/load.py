"""Incremental, exactly-once ingestion of files from an input directory."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, substr

from tallyrank.operators.parsing import classify_lines
from tallyrank.operators.quality import counters
from tallyrank.records import BLANK, OK, RECORD
from tallyrank.sources.scratch import materialize_with_size, scratch_scope
from tallyrank.sources.sinks import store as store_rows
from tallyrank.sources.text_files import list_files, read_files
from tallyrank.sources.versions import VersionedTable

_LINES, _LEDGER = "lines", "ledger"


def load_new_files(
    table: VersionedTable, input_dir: str, files_per_run: int = 20_000
) -> int:
    """Validate and load new files from ``input_dir``, and return the number of files loaded.

    Files are identified by relative path and processed in batches of about ``files_per_run``, so
    the driver collects only one batch of names at a time. Each batch atomically commits its lines
    and one manifest entry per file. An interrupted batch commits nothing, and the next run retries
    its files. Previously loaded files are not opened.
    """
    new_files = list_files(table.spark, input_dir).withColumnRenamed(
        "name", "file_name"
    )
    is_initial_load = table.latest() is None
    if not is_initial_load:
        new_files = new_files.join(read_loaded_files(table), "file_name", "left_anti")
    with scratch_scope(table.spark):
        pending = materialize_with_size(new_files)
        num_batches = max(-(-pending.rows // files_per_run), int(is_initial_load))
        for batch_index in range(num_batches):
            _load_batch(
                table,
                pending.frame.filter(
                    f"pmod(xxhash64(file_name), {num_batches}) = {batch_index}"
                ),
            )
    return pending.rows


def read_loaded_files(table: VersionedTable) -> DataFrame:
    """Read the load manifest: one row per loaded file, with its record and error counts."""
    return table.read_all(_LEDGER)


def loaded_records(table: VersionedTable) -> DataFrame:
    """Read the valid records of all loaded files, each with its ``file_name``."""
    return (
        table.read_all(_LINES).filter(f"status = '{OK}'").select("file_name", *RECORD)
    )


def read_rejected_lines(table: VersionedTable) -> DataFrame:
    """Read the raw rejected lines of all loaded files, with ``file_name`` and ``status``."""
    return (
        table.read_all(_LINES)
        .filter(f"status != '{OK}'")
        .select("file_name", "status", "line")
    )


def _load_batch(table: VersionedTable, files: DataFrame) -> None:
    file_rows = files.collect()
    prefix_length = (
        len(file_rows[0].path) - len(file_rows[0].file_name) if file_rows else 0
    )
    classified_lines = (
        classify_lines(read_files(table.spark, [file.path for file in file_rows]))
        .filter(f"status != '{BLANK}'")
        .withColumn("file_name", substr("path", lit(prefix_length + 1)))
        .selectExpr(
            "file_name", "status", *RECORD, f"IF(status = '{OK}', NULL, line) AS line"
        )
    )
    with table.new_run(uuid.uuid4().hex) as run_path:
        loaded_lines = store_rows(classified_lines, f"{run_path}/{_LINES}")
        _build_load_manifest(files.select("file_name"), loaded_lines).write.parquet(
            f"{run_path}/{_LEDGER}"
        )


def _build_load_manifest(files: DataFrame, loaded_lines: DataFrame) -> DataFrame:
    # Add a blank placeholder per file so empty files get an entry. Blanks do not affect the counts.
    placeholders = files.withColumn("status", lit(BLANK))
    return (
        loaded_lines.select("file_name", "status")
        .union(placeholders)
        .groupBy("file_name")
        .agg(*counters())
        .selectExpr(
            "file_name",
            "parsed_records loaded_records",
            "format_errors",
            "number_errors",
        )
    )
