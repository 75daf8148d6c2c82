"""Queries that run the file-based jobs on the archived deliveries and read back their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import translate

from tallyrank import cli
from tallyrank.jobs.report import run_report
from tallyrank.jobs.top_n import read_top_n, run_top_n
from tallyrank.jobs.validate import run_validate
from tallyrank.operators import ordering
from tallyrank.operators.parsing import MIN_FIELDS, STRICT, parse
from tallyrank.operators.top_n import descending_order, top_ranks
from tallyrank.plans.line_sql import (
    MIN_FIELDS_LINES_SQL,
    PADDED_LINES_SQL,
    STRICT_LINES_SQL,
    trim_sql,
)
from tallyrank.records import RECORD, RECORD_SCHEMA, TOP_RANKS
from tallyrank.sources import layout, sinks
from tallyrank.sources.csv_files import read_csv, write_single_csv
from tallyrank.sources.scratch import scratch_path
from tallyrank.sources.tables import read_table
from tallyrank.sources.text_files import read_lines, restore_files


def export_lines_to_folder(spark: SparkSession, data_dir: str) -> str:
    """Export the archived lines unchanged to a directory of text files and return its path."""
    output_dir = scratch_path(spark, "lines")
    read_table(spark, data_dir, "population_lines").select("line").write.text(
        output_dir
    )
    return output_dir


def export_deliveries_to_folder(spark: SparkSession, data_dir: str) -> str:
    """Extract the archived files unchanged to a directory and return its path."""
    output_dir = scratch_path(spark, "deliveries")
    restore_files(read_table(spark, data_dir, "population_files"), output_dir)
    return output_dir


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all lines of completed deliveries, handling line endings, compression and encoding."""
    return read_lines(spark, export_deliveries_to_folder(spark, data_dir))


def job_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validation job, print its counters and return its output lines."""
    output_dir = scratch_path(spark, "validated")
    print(run_validate(spark, export_lines_to_folder(spark, data_dir), output_dir))
    return spark.read.text(output_dir).toDF("record")


JOB_VALIDATE_SQL = f"""
WITH {STRICT_LINES_SQL}
SELECT state || ',' || locality || ',' || population AS record FROM valid
"""


def job_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job and return the rows of its CSV file."""
    output_dir = scratch_path(spark, "report")
    run_report(spark, export_lines_to_folder(spark, data_dir), output_dir)
    return read_csv(spark, output_dir, RECORD_SCHEMA)


JOB_REPORT_SQL = f"""
WITH {PADDED_LINES_SQL}
SELECT {trim_sql("state")} AS state, {trim_sql("locality")} AS locality, population
FROM (FROM padded QUALIFY dense_rank() OVER (PARTITION BY state ORDER BY population DESC) <= 2)
"""


def job_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the top-N job with default settings and return its top five records per state."""
    output_dir = scratch_path(spark, "top-n")
    run_top_n(spark, export_lines_to_folder(spark, data_dir), output_dir)
    return read_top_n(spark, output_dir).drop("file_no")


JOB_TOP_N_SQL = f"""
WITH {MIN_FIELDS_LINES_SQL}
SELECT state, (row_number() OVER (PARTITION BY state ORDER BY population DESC, locality))::INT pos,
       locality, population
FROM min_fields QUALIFY pos <= 5
"""


def job_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the top-N job through the CLI with 100 records per state and eight output files."""
    input_dir = export_lines_to_folder(spark, data_dir)
    output_dir = scratch_path(spark, "top-n")
    cli.run(["sort", "-i", input_dir, "-o", output_dir, "-t", "100", "-p", "8"], spark)
    return read_top_n(spark, output_dir)


def job_check_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the archived lines and files in one dry run and return its counters and summary."""
    input_paths = f"{export_lines_to_folder(spark, data_dir)}/*.txt,{export_deliveries_to_folder(spark, data_dir)}"
    counters = cli.run(["validate", "-i", input_paths], spark)
    return spark.sql(
        """SELECT bigint(:number_errors) AS number_errors, bigint(:format_errors) AS format_errors,
                  bigint(:successful_records) AS successful_records, :summary AS summary""",
        {**vars(counters), "summary": str(counters)},
    )


def job_from_caller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a custom job by its fully qualified name and return its output table."""
    output_dir = scratch_path(spark, "size-classes")
    path_args = ["-i", f"{data_dir}/places.parquet", "-o", output_dir]
    bounds_args = ["--bounds", "0,1000,10000,100000,1000000"]
    cli.run(
        ["tallyrank.examples.size_classes.SizeClasses", *path_args, *bounds_args], spark
    )
    return spark.read.parquet(output_dir)


JOB_FROM_CALLER_SQL = """
SELECT state, CASE WHEN population >= 1000000 THEN 1000000 WHEN population >= 100000 THEN 100000
                   WHEN population >= 10000 THEN 10000 WHEN population >= 1000 THEN 1000
                   WHEN population >= 0 THEN 0 END::BIGINT AS lower_bound,
       count(*) AS place_count, sum(population)::DECIMAL(38, 0) AS residents
FROM places GROUP BY state, lower_bound
"""


def top_n_into_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefilter with the top-N job, run the report job on its output and return the CSV rows."""
    top_n_dir = scratch_path(spark, "top-n")
    output_dir = scratch_path(spark, "report")
    run_top_n(spark, export_lines_to_folder(spark, data_dir), top_n_dir)
    run_report(spark, top_n_dir, output_dir)
    return read_csv(spark, output_dir, RECORD_SCHEMA)


TOP_N_INTO_REPORT_SQL = f"""
SELECT {trim_sql("state")} AS state, {trim_sql("locality")} AS locality, population
FROM (FROM ({JOB_TOP_N_SQL})
      QUALIFY dense_rank() OVER (PARTITION BY state ORDER BY population DESC) <= 2)
"""


def sort_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export valid records sorted by state and descending population; number them in file order."""
    records = parse(read_table(spark, data_dir, "population_lines"), STRICT).select(
        *RECORD
    )
    order = ["state", *descending_order("population", "locality")]
    exported = sinks.write_sorted(records, scratch_path(spark, "export"), order)
    return ordering.with_file_position(exported, []).select("pos", *RECORD)


SORT_MULTI_KEY_SQL = f"""
WITH {STRICT_LINES_SQL}
SELECT row_number() OVER (ORDER BY state, population DESC, locality) AS pos,
       state, locality, population
FROM valid
"""


def secondary_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back eight files partitioned by state and sorted by descending population."""
    records = parse(read_table(spark, data_dir, "population_lines"), MIN_FIELDS).select(
        *RECORD
    )
    sorted_records = layout.secondary_sort(
        records, ["state"], descending_order("population"), 8
    )
    exported = sinks.store(sorted_records, scratch_path(spark, "by-state"))
    numbered = ordering.with_file_position(
        exported.withColumn("file_no", sinks.file_number()), ["state"]
    )
    return numbered.select("state", "pos", "locality", "population", "file_no")


def sink_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each place as a text line, replacing line breaks with spaces, and read it back."""
    sanitized_names = [
        translate(column, "\r\n", "  ").alias(column)
        for column in ("state", "locality")
    ]
    records = read_table(spark, data_dir, "places").select(
        *sanitized_names, "population"
    )
    output_dir = scratch_path(spark, "places")
    sinks.write_text(records, output_dir, ", ")
    return read_lines(spark, output_dir).select("line")


SINK_TEXT_SQL = """
SELECT translate(concat_ws(', ', coalesce(state, 'null'), coalesce(locality, 'null'),
                           coalesce(population::VARCHAR, 'null')), chr(13) || chr(10), '  ') AS line
FROM places
"""


def sink_csv_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the places in each state's top two ranks to one sorted CSV file and read it back."""
    places_with_population = (
        read_table(spark, data_dir, "places")
        .filter("population IS NOT NULL")
        .select(*RECORD)
    )
    top_places = top_ranks(places_with_population, ["state"], "population", TOP_RANKS)
    output_dir = scratch_path(spark, "leading-places")
    write_single_csv(
        top_places, output_dir, ["state", *descending_order("population", "locality")]
    )
    return read_csv(spark, output_dir, RECORD_SCHEMA, line_breaks=True)


SINK_CSV_SINGLE_SQL = f"""
SELECT coalesce({trim_sql("state")}, '') AS state, coalesce({trim_sql("locality")}, '') AS locality,
       population
FROM (FROM places WHERE population IS NOT NULL
      QUALIFY dense_rank() OVER (PARTITION BY state ORDER BY population DESC) <= 2)
"""
