"""Queries that incrementally build a persisted table and return its contents."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyrank.jobs import load, upsert
from tallyrank.jobs.top_n import merge_closed_months
from tallyrank.operators.history import build_place_history
from tallyrank.plans.files import export_deliveries_to_folder
from tallyrank.plans.line_sql import MIN_FIELDS_LINES_SQL, STRICT_LINES_SQL
from tallyrank.records import RECORD
from tallyrank.sources import sinks
from tallyrank.sources.scratch import scratch_path
from tallyrank.sources.tables import read_table
from tallyrank.sources.versions import VersionedTable

_MONTHLY_LISTS_SCHEMA = "run_month date, state string, pos int, line_id bigint, locality string, population bigint"


def load_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files into a versioned table and return per-file metrics."""
    table = VersionedTable(spark, scratch_path(spark, "loaded"))
    load.load_new_files(table, export_deliveries_to_folder(spark, data_dir))
    return load.read_loaded_files(table)


def incremental_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each state's top five month by month and return all monthly snapshots.

    The archive is assumed to be complete, so every month is treated as closed.
    """
    table = VersionedTable(spark, scratch_path(spark, "monthly-lists"))
    merge_closed_months(
        table, read_table(spark, data_dir, "population_lines"), date.max
    )
    return (
        table.read_all()
        if table.latest()
        else spark.createDataFrame([], _MONTHLY_LISTS_SCHEMA)
    )


INCREMENTAL_TOP_N_SQL = f"""
WITH {MIN_FIELDS_LINES_SQL},
runs AS (SELECT DISTINCT date_trunc('month', received_at)::DATE AS run_month FROM population_lines)
SELECT run_month, state, (row_number() OVER by_size)::INT AS pos, line_id, locality, population
FROM runs JOIN min_fields ON date_trunc('month', received_at) <= run_month
WINDOW by_size AS (PARTITION BY run_month, state ORDER BY population DESC, line_id)
QUALIFY pos <= 5
"""


def upsert_validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert lines in two runs split by arrival time; return each locality's latest population."""
    lines = read_table(spark, data_dir, "population_lines")
    midpoint = "string(min(received_at) + (max(received_at) - min(received_at)) / 2)"
    is_early = col("received_at") < lit(lines.selectExpr(midpoint).first()[0]).cast(
        "timestamp_ntz"
    )

    table = upsert.get_locality_table(spark, scratch_path(spark, "latest"))
    upsert.upsert_lines(table, "earlier", lines.filter(is_early))
    upsert.upsert_lines(table, "later", lines.filter(~is_early))
    return table.read().select(*RECORD, "line_id")


UPSERT_VALIDATED_LINES_SQL = f"""
WITH {STRICT_LINES_SQL}
SELECT state, locality, population, line_id FROM valid
QUALIFY row_number() OVER (PARTITION BY state, locality
                           ORDER BY sent_at DESC NULLS LAST, line_id DESC) = 1
"""


def apply_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all revisions into the register table and return the active places."""
    register = upsert.get_register_table(spark, scratch_path(spark, "register"))
    places = read_table(spark, data_dir, "places")
    upsert.apply_revisions(
        register, "all", places, read_table(spark, data_dir, "place_revisions")
    )
    return upsert.read_register(register)


APPLY_REVISIONS_SQL = """
WITH deciding AS (
    SELECT * FROM place_revisions
    QUALIFY row_number() OVER (PARTITION BY place_id
                               ORDER BY revised_at DESC NULLS LAST, revision_id DESC) = 1
)
SELECT place_id, state, locality, population, revision_id FROM deciding WHERE NOT withdrawn
UNION ALL
SELECT place_id, state, locality, population, NULL FROM places ANTI JOIN deciding USING (place_id)
"""


def job_place_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 table of all place versions and their validity periods."""
    places = read_table(spark, data_dir, "places")
    history = build_place_history(
        places, read_table(spark, data_dir, "place_revisions")
    )
    return sinks.store(history, scratch_path(spark, "history"))


JOB_PLACE_HISTORY_SQL = """
WITH entries AS (
    FROM (SELECT place_id, state, locality, population, false AS withdrawn FROM places
          UNION ALL BY NAME FROM place_revisions)
    QUALIFY row_number() OVER (PARTITION BY place_id, revised_at
                               ORDER BY revision_id DESC NULLS LAST) = 1
)
SELECT place_id, revision_id, state, locality, population, revised_at AS valid_from,
       lead(revised_at) OVER (PARTITION BY place_id ORDER BY revised_at NULLS FIRST) AS valid_to
FROM entries QUALIFY NOT withdrawn
"""
