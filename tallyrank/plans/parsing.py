"""Queries that parse raw lines and positional rows into records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, stack

from tallyrank.functions import text
from tallyrank.jobs.validate import write_strict_records, write_typed_records
from tallyrank.operators import parsing, recovery
from tallyrank.plans.line_sql import (
    MIN_FIELDS_LINES_SQL,
    PADDED_LINES_SQL,
    STRICT_LINES_SQL,
    number,
    trim_sql,
)
from tallyrank.records import OK, RECORD, RECORD_SCHEMA
from tallyrank.sources.scratch import scratch_path
from tallyrank.sources.tables import read_table


def trim_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces and control characters from each line."""
    lines = read_table(spark, data_dir, "population_lines")
    return lines.select("line_id", text.trim_blanks("line").alias("line"))


TRIM_LINES_SQL = f"SELECT line_id, {trim_sql('line')} AS line FROM population_lines"


def drop_blank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each line and drop the empty ones."""
    lines = read_table(spark, data_dir, "population_lines")
    return parsing.drop_blank_lines(lines).select("line_id", "line")


DROP_BLANK_LINES_SQL = f"SELECT * FROM ({TRIM_LINES_SQL}) WHERE line <> ''"


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line using all three split modes and explode to one row per mode and field."""
    splits = stack(
        lit(3),
        *(lit("at_most_three"), text.split_at_most("line", len(RECORD))),
        *(lit("comma"), text.split_fields("line")),
        *(lit("comma_space"), text.split_fields("line", skip_spaces=True)),
    )
    return (
        read_table(spark, data_dir, "population_lines")
        .select("line_id", splits.alias("split_mode", "fields"))
        .selectExpr(
            "line_id", "split_mode", "posexplode(fields) AS (field_index, field)"
        )
    )


SPLIT_FIELDS_SQL = f"""
WITH {PADDED_LINES_SQL},
splits AS (
    SELECT line_id, 'at_most_three' AS split_mode,
           CASE WHEN len(f) > 3 THEN [f[1], f[2], array_to_string(f[3:], ',')] ELSE f END AS fields
    FROM (SELECT line_id, string_split(line, ',') AS f FROM population_lines)
    UNION ALL
    SELECT line_id, 'comma', string_split(rtrim(line, ','), ',')
    FROM population_lines WHERE NOT regexp_full_match(line, ',+')
    UNION ALL
    SELECT line_id, 'comma_space', fields FROM padded
)
SELECT line_id, split_mode, (generate_subscripts(fields, 1) - 1)::INT AS field_index,
       unnest(fields) AS field
FROM splits
"""


def parse_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the third field of each positional row as a 64-bit integer, or null if invalid."""
    rows = read_table(spark, data_dir, "place_fields")
    raw_numbers = rows.selectExpr("row_id", "get(field_values, 2) AS number_text")
    return raw_numbers.withColumn("number", text.parse_long("number_text"))


PARSE_LONG_SQL = f"""
SELECT row_id, field_values[3] AS number_text, {number("field_values[3]")} AS number
FROM place_fields
"""


def format_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each place in the line formats of the validation and top-N jobs."""
    return read_table(spark, data_dir, "places").select(
        "place_id",
        text.format_record(RECORD).alias("compact"),
        text.format_record(RECORD, ", ").alias("spaced"),
    )


FORMAT_RECORD_SQL = """
SELECT place_id, array_to_string(texts, ',') AS compact, array_to_string(texts, ', ') AS spaced
FROM (SELECT place_id, [coalesce(state, 'null'), coalesce(locality, 'null'),
                        coalesce(population::VARCHAR, 'null')] AS texts
      FROM places)
"""


def field_or_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each positional row into a record, filling missing fields with defaults."""
    rows = read_table(spark, data_dir, "place_fields")
    return parsing.parse_with_defaults(rows, "field_values").select("row_id", *RECORD)


FIELD_OR_DEFAULT_SQL = f"""
SELECT row_id, coalesce(field_values[1], 'N/A') AS state,
       coalesce(field_values[2], 'N/A') AS locality,
       coalesce({number("field_values[3]")}, 0) AS population
FROM place_fields
"""


def apply_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positional rows that match the schema as typed records and quarantine the rest."""
    rows = read_table(spark, data_dir, "place_fields")
    valid_records, _ = write_typed_records(
        rows, RECORD_SCHEMA, scratch_path(spark, "typed")
    )
    return valid_records


APPLY_SCHEMA_SQL = f"""
SELECT row_id, field_values[1] AS state, field_values[2] AS locality,
       {number("field_values[3]")} AS population
FROM place_fields
WHERE len(field_values) = 3 AND list_count(field_values) = 3 AND population IS NOT NULL
"""


def parse_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed records, quarantine invalid lines and return both with their ``status``."""
    lines = read_table(spark, data_dir, "population_lines")
    records, quarantine = write_strict_records(lines, scratch_path(spark, "strict"))
    valid_records = records.select("line_id", lit(OK).alias("status"), *RECORD)
    return valid_records.unionByName(quarantine.drop("line"), allowMissingColumns=True)


PARSE_STRICT_SQL = f"""
WITH {STRICT_LINES_SQL}
SELECT line_id, status, state, locality, population FROM valid
UNION ALL
SELECT line_id, status, NULL, NULL, NULL FROM checked WHERE status LIKE '%error'
"""


def parse_padded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line into a record using the report job's policy."""
    lines = read_table(spark, data_dir, "population_lines")
    return parsing.parse(lines, parsing.PADDED).select("line_id", *RECORD)


PARSE_PADDED_SQL = f"""
WITH {PADDED_LINES_SQL}
SELECT line_id, state, locality, population FROM padded
"""


def parse_min_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse lines with at least three fields using the top-N job's policy."""
    lines = read_table(spark, data_dir, "population_lines")
    return parsing.parse(lines, parsing.MIN_FIELDS).select("line_id", *RECORD)


PARSE_MIN_FIELDS_SQL = f"""
WITH {MIN_FIELDS_LINES_SQL}
SELECT line_id, state, locality, population FROM min_fields
"""


def parse_other_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each batch strictly, using the delimiter that yields the most valid records."""
    lines = read_table(spark, data_dir, "population_lines")
    return recovery.parse_by_batch_delimiter(lines).select(
        "line_id", "delimiter", *RECORD
    )


PARSE_OTHER_DELIMITERS_SQL = f"""
WITH readings AS (
    SELECT *, string_split({trim_sql("line")}, delimiter) AS fields,
           {number("fields[3]")} AS population
    FROM (SELECT *, unnest([',', ';', '|', chr(9)]) AS delimiter, unnest([1, 2, 3, 4]) AS preference
          FROM population_lines)
),
valid AS (SELECT * FROM readings WHERE len(fields) = 3 AND population IS NOT NULL),
chosen AS (
    SELECT batch_id, preference FROM valid GROUP BY batch_id, preference
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY count(*) DESC, preference) = 1
)
SELECT line_id, delimiter, fields[1] AS state, fields[2] AS locality, population
FROM valid JOIN chosen USING (batch_id, preference)
"""


def recover_quoted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records from lines with quoted fields, such as names containing a comma."""
    lines = read_table(spark, data_dir, "population_lines")
    return recovery.recover_quoted(lines).select("line_id", *RECORD)


RECOVER_QUOTED_LINES_SQL = f"""
WITH matched AS (
    SELECT line_id,
           regexp_extract({trim_sql("line")} || ',',
                          '^' || repeat('(?:"((?:[^"]|"")*)"|([^,"]*)),', 3) || '$',
                          ['quoted1', 'bare1', 'quoted2', 'bare2', 'quoted3', 'bare3']) AS m
    FROM population_lines WHERE contains(line, '"')
)
SELECT line_id, replace(m.quoted1, '""', '"') || m.bare1 AS state,
       replace(m.quoted2, '""', '"') || m.bare2 AS locality,
       {number("(m.quoted3 || m.bare3)")} AS population
FROM matched WHERE population IS NOT NULL
"""
