"""Read input tables from ``<data_dir>/<name>.parquet`` with explicit schemas.

Timestamps are UTC values stored as ``timestamp_ntz``, so results do not depend on the session time
zone.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyrank.sources.filesystem import HadoopPath

POPULATION_SCHEMAS = {
    "population_lines": (
        "line_id bigint, batch_id bigint, sender string, sent_at timestamp_ntz, "
        "received_at timestamp_ntz, line string"
    ),
    "population_files": (
        "file_id bigint, file_name string, received_at timestamp_ntz, file_bytes binary"
    ),
    "place_fields": "row_id bigint, field_values array<string>",
    "places": (
        "place_id bigint, state string, locality string, population bigint, district_id bigint, "
        "dwellings bigint, land_km2 double, remark string"
    ),
    "district_returns": (
        "return_id bigint, state string, entries array<struct<locality:string,population:bigint>>"
    ),
    "yearly_counts": "state string, locality string, count_year int, population bigint",
    "place_revisions": (
        "revision_id bigint, place_id bigint, withdrawn boolean, state string, locality string, "
        "population bigint, revised_at timestamp_ntz, received_at timestamp_ntz, "
        "found_wrong boolean"
    ),
    "place_mergers": "place_id bigint, into_place_id bigint, filed_on date",
    "state_divisions": "state string, division string",
}

SCHEMAS = {
    **POPULATION_SCHEMAS,
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a single Parquet file or a directory of Parquet files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int = 64 * 2**30
) -> DataFrame:
    """Stream a table, processing any backlog in micro-batches of about ``max_batch_bytes``."""
    path = f"{data_dir}/{name}.parquet"
    if HadoopPath(spark, path).is_file():
        # The file source requires a directory or a glob, so pass a single file as a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(path)
