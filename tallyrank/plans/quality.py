"""Data quality queries for the lines submitted by the offices."""

from pyspark.sql import DataFrame, SparkSession

from tallyrank.jobs.validate import validate_and_write_batches
from tallyrank.operators import localities, policies, quality, resent, spelling
from tallyrank.operators.parsing import STRICT, parse
from tallyrank.operators.tables import row_counts
from tallyrank.plans.line_sql import (
    MIN_FIELDS_LINES_SQL,
    PADDED_LINES_SQL,
    STRICT_LINES_SQL,
    number,
)
from tallyrank.sources.scratch import scratch_path
from tallyrank.sources.tables import POPULATION_SCHEMAS, read_table


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each population table to check that a load is complete."""
    return row_counts(
        {name: read_table(spark, data_dir, name) for name in POPULATION_SCHEMAS}
    )


COUNT_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in POPULATION_SCHEMAS
)


def parse_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate validation metrics across all lines into a single row."""
    return quality.parse_metrics(read_table(spark, data_dir, "population_lines"))


PARSE_METRICS_SQL = f"""
WITH {STRICT_LINES_SQL}
SELECT count(*) FILTER (status = 'number_error') AS number_errors,
       count(*) FILTER (status = 'format_error') AS format_errors,
       count(*) FILTER (len(fields) >= 3) AS successful_records,
       count(*) FILTER (status = 'ok') AS parsed_records
FROM checked
"""


def batch_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records from accepted batches, quarantine the rest and return each batch's result."""
    lines = read_table(spark, data_dir, "population_lines")
    return validate_and_write_batches(lines, scratch_path(spark, "gated"))


BATCH_QUALITY_GATE_SQL = f"""
WITH {STRICT_LINES_SQL}
SELECT batch_id, count(*) FILTER (status = 'ok') AS parsed_records,
       count(*) FILTER (status = 'format_error') AS format_errors,
       count(*) FILTER (status = 'number_error') AS number_errors,
       parsed_records > 0 AND 4 * (format_errors + number_errors) <= parsed_records AS accepted
FROM checked GROUP BY batch_id
"""


def worst_batches_per_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's five batches with the most invalid lines, with one example per batch."""
    worst_batches = quality.worst_batches(
        read_table(spark, data_dir, "population_lines")
    )
    return worst_batches.select("sender", "pos", "batch_id", "bad_lines", "example")


WORST_BATCHES_PER_SENDER_SQL = f"""
WITH {STRICT_LINES_SQL}
SELECT sender, (row_number() OVER (PARTITION BY sender ORDER BY count(*) DESC, batch_id))::INT pos,
       batch_id, count(*) AS bad_lines, arg_min(line, line_id) AS example
FROM checked WHERE status LIKE '%error' GROUP BY sender, batch_id QUALIFY pos <= 5
"""


def sample_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased sample of 20 rejected lines per sender and error type."""
    sampled = quality.sample_rejected(read_table(spark, data_dir, "population_lines"))
    return sampled.select(
        "sender", "status", "pos", "rejected_lines", "line_id", "line"
    )


def audit_bad_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines where a lenient policy silently defaults an unparseable population to 0."""
    audited = policies.audit_bad_numbers(
        read_table(spark, data_dir, "population_lines")
    )
    return audited.select("line_id", "policy", "bad_value", "line")


AUDIT_BAD_NUMBERS_SQL = f"""
WITH {PADDED_LINES_SQL}, {MIN_FIELDS_LINES_SQL}
SELECT * FROM (SELECT line_id, 'padded' AS policy, fields[3] AS bad_value, line FROM padded
               UNION ALL
               SELECT line_id, 'min_fields', fields[3], line FROM min_fields)
WHERE bad_value IS NOT NULL AND {number("bad_value")} IS NULL
"""


def compare_parse_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines that the three jobs parse differently, with the record each one produces."""
    lines = read_table(spark, data_dir, "population_lines")
    return policies.compare_policies(lines.select("line_id", "line")).drop("line")


COMPARE_PARSE_POLICIES_SQL = f"""
WITH {STRICT_LINES_SQL}, {PADDED_LINES_SQL}, {MIN_FIELDS_LINES_SQL}
SELECT line_id, v.state || ',' || v.locality || ',' || v.population AS strict_record,
       p.state || ',' || p.locality || ',' || p.population AS padded_record,
       m.state || ',' || m.locality || ',' || m.population AS min_fields_record
FROM padded p LEFT JOIN valid v USING (line_id) LEFT JOIN min_fields m USING (line_id)
WHERE strict_record IS DISTINCT FROM padded_record
   OR min_fields_record IS DISTINCT FROM padded_record
"""


def policy_effect_on_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top five populations of each official state across parse policies."""
    top_lists = policies.top_populations_by_policy(
        read_table(spark, data_dir, "population_lines")
    )
    return top_lists.join(
        read_table(spark, data_dir, "state_divisions"), "state", "left_semi"
    )


POLICY_EFFECT_ON_TOP_N_SQL = f"""
WITH {STRICT_LINES_SQL}, {PADDED_LINES_SQL}, {MIN_FIELDS_LINES_SQL},
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY policy, state ORDER BY population DESC))::INT AS pos
    FROM (SELECT 'strict' AS policy, state, population FROM valid
          UNION ALL SELECT 'padded', state, population FROM padded
          UNION ALL SELECT 'min_fields', state, population FROM min_fields)
    WHERE state IN (SELECT state FROM state_divisions)
)
SELECT state, pos, max(population) FILTER (policy = 'strict') AS strict_population,
       max(population) FILTER (policy = 'padded') AS padded_population,
       max(population) FILTER (policy = 'min_fields') AS min_fields_population,
       count(*) = 3 AND count(DISTINCT population) = 1 AS agree
FROM ranked WHERE pos <= 5 GROUP BY state, pos
"""


def repeated_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate localities in valid lines and report whether their populations conflict."""
    lines = read_table(spark, data_dir, "population_lines")
    return localities.find_duplicate_localities(parse(lines, STRICT), row_id="line_id")


REPEATED_LOCALITIES_SQL = f"""
WITH {STRICT_LINES_SQL}
SELECT state, locality, count(*) AS line_count, count(DISTINCT population) AS distinct_populations,
       min(population) AS lowest, max(population) AS highest
FROM valid GROUP BY state, locality HAVING count(*) >= 2
"""


def unknown_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unrecognized state names in valid lines and suggest the likely official name."""
    records = parse(read_table(spark, data_dir, "population_lines"), STRICT)
    return spelling.find_unknown_states(
        records, read_table(spark, data_dir, "state_divisions")
    )


def job_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile valid lines against the register.

    Each locality is classified as new, changed, confirmed, ambiguous or unreported.
    """
    records = parse(read_table(spark, data_dir, "population_lines"), STRICT)
    return localities.reconcile(records, read_table(spark, data_dir, "places"))


JOB_RECONCILE_SQL = f"""
WITH {STRICT_LINES_SQL},
reported AS (
    SELECT state, locality, population AS reported_population FROM valid
    QUALIFY row_number() OVER (PARTITION BY state, locality
                               ORDER BY sent_at DESC NULLS LAST, line_id DESC) = 1
),
registered AS (
    SELECT state, locality, count(*) AS n, IF(n = 1, first(place_id), NULL) AS place_id,
           IF(n = 1, first(population), NULL) AS registered_population
    FROM places WHERE state IS NOT NULL AND locality IS NOT NULL GROUP BY state, locality
)
SELECT state, locality,
       CASE WHEN reported_population IS NULL THEN 'unreported' WHEN n IS NULL THEN 'new'
            WHEN n > 1 THEN 'ambiguous'
            WHEN reported_population = registered_population THEN 'confirmed'
            ELSE 'changed' END AS status,
       reported_population, coalesce(n, 0) AS place_count, place_id, registered_population
FROM reported FULL JOIN registered USING (state, locality)
"""


def resent_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches that mostly duplicate an earlier batch and would cause double counting."""
    return resent.find_resent_batches(read_table(spark, data_dir, "population_lines"))


RESENT_BATCHES_SQL = f"""
WITH {STRICT_LINES_SQL},
arrivals AS (
    SELECT batch_id, row_number() OVER (ORDER BY min(received_at), batch_id) AS arrival
    FROM population_lines GROUP BY batch_id
),
records AS (
    SELECT *, count(*) OVER (PARTITION BY batch_id) AS size
    FROM (SELECT DISTINCT batch_id, state, locality, population FROM valid)
    JOIN arrivals USING (batch_id)
)
SELECT b.batch_id, a.batch_id AS earlier_batch_id, count(*) AS shared_records,
       b.size AS record_count, a.size AS earlier_record_count
FROM records a JOIN records b USING (state, locality, population) WHERE a.arrival < b.arrival
GROUP BY b.batch_id, a.batch_id, a.arrival, b.size, a.size
HAVING count(*) >= 3 AND 5 * count(*) >= 4 * least(a.size, b.size)
QUALIFY row_number() OVER (PARTITION BY b.batch_id ORDER BY count(*) DESC, a.arrival) = 1
"""
