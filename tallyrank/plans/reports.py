"""Queries that report on the register of places and its yearly editions."""

from pyspark.sql import DataFrame, SparkSession

from tallyrank.operators import concentration, editions, mergers, summaries, tiers
from tallyrank.operators.parsing import MIN_FIELDS, PADDED, parse
from tallyrank.operators.tables import above_threshold, query_temp_view
from tallyrank.plans.line_sql import MIN_FIELDS_LINES_SQL, PADDED_LINES_SQL
from tallyrank.records import RECORD
from tallyrank.sources.tables import read_table


def filter_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return places with a population of at least one million."""
    return above_threshold(read_table(spark, data_dir, "places")).select(*RECORD)


FILTER_THRESHOLD_SQL = (
    "SELECT state, locality, population FROM places WHERE population > 999999"
)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report job's preview: the top 20 records with at least one million residents."""
    return summaries.preview_top_records(
        parse(read_table(spark, data_dir, "population_lines"), PADDED)
    )


PREVIEW_ROWS_SQL = f"""
WITH {PADDED_LINES_SQL}
SELECT (row_number() OVER (ORDER BY population DESC, state, locality))::INT AS pos,
       state, locality, population
FROM padded WHERE population > 999999 QUALIFY pos <= 20
"""


def sql_over_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count locality names by the number of states they occur in, using SQL on a temp view."""
    name_frequency_sql = """
        SELECT state_count, count(*) AS name_count, sum(places) AS place_count,
               max(largest) AS largest
        FROM (SELECT count(DISTINCT state) AS state_count, count(*) AS places,
                     max(population) AS largest
              FROM population
              WHERE state IS NOT NULL AND locality IS NOT NULL
              GROUP BY locality)
        GROUP BY state_count
    """
    records = read_table(spark, data_dir, "places").select(*RECORD)
    return query_temp_view(records, "population", name_frequency_sql)


SQL_OVER_VIEW_SQL = """
SELECT state_count, count(DISTINCT locality) AS name_count, count(*) AS place_count,
       max(population) AS largest
FROM (SELECT *, count(DISTINCT state) OVER (PARTITION BY locality) AS state_count
      FROM places WHERE state IS NOT NULL AND locality IS NOT NULL)
GROUP BY state_count
"""


def state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's place counts, total population and two highest distinct populations."""
    return summaries.state_summary(read_table(spark, data_dir, "places"))


STATE_SUMMARY_SQL = """
SELECT state, count(*) AS place_count, count(*) - count(population) AS unknown_count,
       count(*) FILTER (population > 999999) AS above_threshold,
       sum(population)::DECIMAL(38, 0) AS residents, max(population) AS highest,
       list(DISTINCT population ORDER BY population DESC NULLS LAST)[2] AS second_highest
FROM places GROUP BY state
"""


def top_n_with_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top five places and an "others" row, with their population shares."""
    return summaries.top_n_with_others(read_table(spark, data_dir, "places"))


TOP_N_WITH_REST_SQL = """
SELECT state, pos, max(place_id) FILTER (pos <= 5) AS place_id, count(*) AS place_count,
       sum(population)::DECIMAL(38, 0) AS residents, sum(population)::DOUBLE / total AS share
FROM (SELECT *, sum(population) OVER (PARTITION BY state)::DOUBLE AS total,
             least(row_number() OVER by_size, 6)::INT AS pos
      FROM places WHERE population > 0
      WINDOW by_size AS (PARTITION BY state ORDER BY population DESC, place_id))
GROUP BY state, pos, total
"""


def top_n_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most populous places per official state, per division and nationwide."""
    places = read_table(spark, data_dir, "places")
    top_places = summaries.top_n_rollup(
        places, read_table(spark, data_dir, "state_divisions")
    )
    return top_places.select(
        "area_kind", "area", "pos", "place_id", "locality", "population"
    )


TOP_N_ROLLUP_SQL = """
SELECT area_kind, area, (row_number() OVER by_size)::INT AS pos, place_id, locality, population
FROM (SELECT *, unnest(['state', 'division', 'country']) AS area_kind,
             unnest([state, division, 'all']) AS area
      FROM places JOIN state_divisions USING (state) WHERE population IS NOT NULL)
WINDOW by_size AS (PARTITION BY area_kind, area ORDER BY population DESC, place_id)
QUALIFY pos <= 5
"""


def top_n_cut_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-N job's cutoff for each state and whether ties make it ambiguous."""
    return summaries.ties_at_cutoff(
        parse(read_table(spark, data_dir, "population_lines"), MIN_FIELDS)
    )


TOP_N_CUT_TIES_SQL = f"""
WITH {MIN_FIELDS_LINES_SQL},
cuts AS (
    SELECT state, population AS cut_population FROM min_fields
    QUALIFY row_number() OVER (PARTITION BY state ORDER BY population DESC) = 5
)
SELECT state, cut_population, count(*) FILTER (population > cut_population) AS records_above,
       count(*) FILTER (population = cut_population) AS records_tied,
       records_above + records_tied > 5 AS ambiguous
FROM min_fields JOIN cuts USING (state) GROUP BY state, cut_population
"""


def largest_places_to_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smallest set of top places covering at least half of each state's population."""
    return concentration.top_places_covering_half(read_table(spark, data_dir, "places"))


LARGEST_PLACES_TO_HALF_SQL = """
SELECT state, row_number() OVER by_size AS pos, place_id, population,
       (sum(population) OVER by_size)::DECIMAL(38, 0) AS running_total
FROM places WHERE population > 0
WINDOW by_size AS (PARTITION BY state ORDER BY population DESC, place_id)
QUALIFY 2 * (running_total - population) < sum(population) OVER (PARTITION BY state)
"""


def rank_size_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-log linear regression of population on rank for each state."""
    return concentration.fit_rank_size(read_table(spark, data_dir, "places"))


RANK_SIZE_FIT_SQL = """
SELECT state, count(*) AS place_count, regr_slope(ln(population), ln(pos)) AS slope,
       regr_intercept(ln(population), ln(pos)) AS intercept
FROM (SELECT *, row_number() OVER (PARTITION BY state ORDER BY population DESC) AS pos
      FROM places WHERE population > 0)
GROUP BY state HAVING count(DISTINCT population) >= 2
"""


def size_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute size thresholds per state by repeatedly splitting at the mean (head/tail breaks)."""
    return tiers.size_tiers(read_table(spark, data_dir, "places"))


SIZE_TIERS_SQL = """
WITH RECURSIVE tiers AS (
    SELECT state, 1 AS tier, list(population) AS sizes FROM places WHERE population > 0
    GROUP BY state
    UNION ALL
    SELECT state, tier + 1, head
    FROM (SELECT *, list_filter(sizes, lambda size: size::HUGEINT * places > residents) AS head
          FROM (SELECT *, len(sizes) AS places, list_sum(sizes) AS residents FROM tiers))
    WHERE len(head) > 0 AND 5 * len(head) <= 2 * places
)
SELECT state, tier, len(sizes) AS place_count, list_min(sizes) AS lowest FROM tiers
"""


def rank_after_mergers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all mergers and rank the surviving places by combined population within each state."""
    places = read_table(spark, data_dir, "places")
    return mergers.rank_after_mergers(
        places, read_table(spark, data_dir, "place_mergers")
    )


# links: maps each merged place to its single successor.
# ends: maps each place whose merger chain terminates to its final surviving place.
MERGER_CHAINS_SQL = """
links AS (
    SELECT place_id, into_place_id FROM place_mergers
    WHERE place_id <> into_place_id AND place_id IN (SELECT place_id FROM places)
      AND into_place_id IN (SELECT place_id FROM places)
    QUALIFY row_number() OVER (PARTITION BY place_id
                               ORDER BY filed_on DESC NULLS LAST, into_place_id) = 1
),
ends AS (
    SELECT place_id, place_id AS survivor_id FROM places ANTI JOIN links USING (place_id)
    UNION ALL
    SELECT links.place_id, survivor_id FROM links JOIN ends ON into_place_id = ends.place_id
)
"""

RANK_AFTER_MERGERS_SQL = f"""
WITH RECURSIVE {MERGER_CHAINS_SQL},
merged AS (
    SELECT coalesce(survivor_id, place_id) AS survivor, count(*) AS place_count,
           sum(coalesce(population, 0))::DECIMAL(38, 0) AS residents
    FROM places LEFT JOIN ends USING (place_id) GROUP BY survivor
)
SELECT place_id, state, place_count, residents,
       (dense_rank() OVER (PARTITION BY state ORDER BY residents DESC))::INT AS size_rank
FROM merged JOIN places ON place_id = survivor
"""


def audit_merger_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merger notices that do not affect the ranking, with the reason for each."""
    places = read_table(spark, data_dir, "places")
    return mergers.audit_notices(places, read_table(spark, data_dir, "place_mergers"))


AUDIT_MERGER_NOTICES_SQL = f"""
WITH RECURSIVE {MERGER_CHAINS_SQL}
SELECT DISTINCT place_id, notice.into_place_id, filed_on,
       CASE WHEN place_id NOT IN (SELECT place_id FROM places) THEN 'unknown_place'
            WHEN place_id = notice.into_place_id THEN 'into_itself'
            WHEN (notice.into_place_id IN (SELECT place_id FROM places)) IS NOT TRUE
                THEN 'unknown_successor'
            WHEN notice.into_place_id <> links.into_place_id THEN 'overruled'
            WHEN place_id NOT IN (SELECT place_id FROM ends) THEN 'endless_chain' END AS problem
FROM place_mergers notice LEFT JOIN links USING (place_id) WHERE problem IS NOT NULL
"""

EDITIONS_SQL = """
editions AS (
    SELECT state, locality, count_year, max(population) AS population FROM yearly_counts
    WHERE state IS NOT NULL AND locality IS NOT NULL AND population IS NOT NULL
    GROUP BY state, locality, count_year
)
"""


def top_n_yearly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-over-year entries, exits and rank changes in each state's top five."""
    return editions.top_list_changes(read_table(spark, data_dir, "yearly_counts"))


TOP_N_YEARLY_CHANGES_SQL = f"""
WITH {EDITIONS_SQL},
lists AS (
    SELECT state, count_year, locality, (row_number() OVER by_size)::INT AS pos FROM editions
    WINDOW by_size AS (PARTITION BY state, count_year ORDER BY population DESC, locality)
    QUALIFY pos <= 5
),
earlier AS (SELECT state, count_year::BIGINT + 1 count_year, locality, pos previous_pos FROM lists),
paired AS (SELECT * FROM lists FULL JOIN earlier USING (state, count_year, locality))
SELECT * REPLACE (count_year::INT AS count_year) FROM paired
SEMI JOIN lists USING (state, count_year) SEMI JOIN earlier USING (state, count_year)
"""


def top_growth_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five localities with the largest population gain per state and year."""
    top_localities = editions.top_growth(read_table(spark, data_dir, "yearly_counts"))
    return top_localities.select(
        "state", "count_year", "pos", "locality", "gain", "growth"
    )


TOP_GROWTH_PER_STATE_SQL = f"""
WITH {EDITIONS_SQL},
grown AS (
    SELECT state, locality, later.count_year, later.population - earlier.population AS gain,
           gain::DOUBLE / earlier.population AS growth
    FROM editions later JOIN editions earlier USING (state, locality)
    WHERE later.count_year = earlier.count_year::BIGINT + 1
      AND earlier.population > 0 AND later.population > earlier.population
)
SELECT state, count_year, (row_number() OVER by_gain)::INT AS pos, locality, gain, growth
FROM grown WINDOW by_gain AS (PARTITION BY state, count_year ORDER BY gain DESC, locality)
QUALIFY pos <= 5
"""


def fill_yearly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each locality's yearly population series by linear interpolation."""
    return editions.interpolate_missing_editions(
        read_table(spark, data_dir, "yearly_counts")
    )


FILL_YEARLY_GAPS_SQL = f"""
WITH {EDITIONS_SQL},
sides AS (
    SELECT state, locality, year,
           max([count_year, population]::HUGEINT[]) FILTER (count_year <= year) AS a,
           min([count_year, population]::HUGEINT[]) FILTER (count_year >= year) AS b
    FROM editions, (SELECT DISTINCT count_year AS year FROM yearly_counts) GROUP BY ALL
)
SELECT state, locality, year AS count_year,
       (a[2] + rise // run - (rise % run < 0)::INT)::BIGINT AS population, a[1] < year AS filled
FROM (SELECT *, (b[2] - a[2]) * (year - a[1]) AS rise, greatest(b[1] - a[1], 1) AS run FROM sides)
WHERE rise IS NOT NULL
"""
