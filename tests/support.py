"""Helpers for building small tables and comparing results."""

import math
from collections import Counter, defaultdict
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyrank.sources.tables import SCHEMAS

LONG_MAX, LONG_MIN = 2**63 - 1, -(2**63)
RECORD_SCHEMA = "state string, locality string, population bigint"
PLACE_SCHEMA = f"place_id bigint, {RECORD_SCHEMA}"


def table(spark, schema, rows):
    """Create a DataFrame from tuples, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_lines_df(spark, lines):
    return table(spark, "line_id bigint, line string", enumerate(lines))


def to_multiset(rows):
    """Convert a DataFrame or list of rows to a multiset, rounding floats to nine significant digits."""
    return Counter(
        map(_normalize_value, rows.collect() if hasattr(rows, "collect") else rows)
    )


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def descending(number):
    """Return a sort key for descending order with nulls last."""
    return math.inf if number is None else -number


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*" if path.is_dir() else path)
            ).create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def list_part_files(directory):
    return sorted(Path(directory).glob("part-*"))


def read_part_lines(directory):
    """Return the lines of each part file, ordered by file name."""
    return [
        part.read_bytes().decode().split("\n")[:-1]
        for part in list_part_files(directory)
    ]


def largest_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row[0] for row in df.selectExpr("spark_partition_id()").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@contextmanager
def overridden(spark, key, value):
    """Temporarily override a Spark session config value."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def input_rows_per_stage(spark):
    """Return the number of rows read from files by each of the latest 200 stages."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
    recent_stages = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        stages.take(200)
    )
    return Counter({stage.stageId(): stage.inputRecords() for stage in recent_stages})


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_value(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.9g}")
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value
