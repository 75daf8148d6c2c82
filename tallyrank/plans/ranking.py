"""Queries that sort, rank and select the top N rows per group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from tallyrank.jobs.top_n import get_top_records
from tallyrank.operators import lists, ordering, top_n
from tallyrank.operators.localities import top_localities
from tallyrank.operators.parsing import STRICT, parse
from tallyrank.operators.spelling import with_official_states
from tallyrank.operators.top_n import descending_order
from tallyrank.plans.line_sql import STRICT_LINES_SQL
from tallyrank.records import RECORD, TOP_COUNT, TOP_RANKS
from tallyrank.sources.scratch import materialize
from tallyrank.sources.tables import read_table


def sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each place a global row number by descending population."""
    places = read_table(spark, data_dir, "places").select("place_id", *RECORD)
    ranked = ordering.with_position(
        places, [], descending_order("population", "place_id")
    )
    return ranked.select("pos", "place_id", *RECORD)


SORT_DESC_SQL = """
SELECT row_number() OVER (ORDER BY population DESC NULLS LAST, place_id) AS pos,
       place_id, state, locality, population
FROM places
"""


def dense_rank_in_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense-rank places by population within each state. Ties share a rank, with no gaps."""
    places = read_table(spark, data_dir, "places").select(
        "place_id", "state", "population"
    )
    return ordering.with_dense_rank(places, ["state"], "population", "size_rank")


DENSE_RANK_IN_GROUP_SQL = """
SELECT place_id, state, population, (dense_rank() OVER by_size)::INT AS size_rank
FROM places WINDOW by_size AS (PARTITION BY state ORDER BY population DESC NULLS LAST)
"""


def top_ranks_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return places in the top two population ranks of each district, including ties."""
    places = read_table(spark, data_dir, "places").select(
        "place_id", "district_id", *RECORD
    )
    return top_n.top_ranks_of_small_groups(
        places, ["district_id"], "population", TOP_RANKS
    )


TOP_RANKS_PER_GROUP_SQL = """
SELECT place_id, district_id, state, locality, population FROM places
QUALIFY dense_rank() OVER (PARTITION BY district_id ORDER BY population DESC NULLS LAST) <= 2
"""


def top_n_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full rows of the five most populous places per district."""
    places = read_table(spark, data_dir, "places")
    order = descending_order("population", "place_id")
    return top_n.top_n(places, ["district_id"], order, TOP_COUNT).select(
        "district_id", "pos", "place_id", *RECORD, "dwellings", "land_km2", "remark"
    )


TOP_N_PER_GROUP_SQL = """
SELECT district_id, (row_number() OVER by_size)::INT AS pos,
       place_id, state, locality, population, dwellings, land_km2, remark
FROM places
WINDOW by_size AS (PARTITION BY district_id ORDER BY population DESC NULLS LAST, place_id)
QUALIFY pos <= 5
"""


def top_n_custom_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top three orders by priority, then by descending total price."""
    orders = read_table(spark, data_dir, "orders")
    order = [
        asc_nulls_last("o_orderpriority"),
        *descending_order("o_totalprice", "o_orderkey"),
    ]
    top_orders = top_n.top_n(orders, ["o_custkey"], order, 3)
    return top_orders.select(
        "o_custkey", "pos", "o_orderkey", "o_orderpriority", "o_totalprice"
    )


TOP_N_CUSTOM_ORDER_SQL = """
SELECT o_custkey, (row_number() OVER by_urgency)::INT AS pos,
       o_orderkey, o_orderpriority, o_totalprice
FROM orders
WINDOW by_urgency AS (PARTITION BY o_custkey
                      ORDER BY o_orderpriority NULLS LAST, o_totalprice DESC NULLS LAST, o_orderkey)
QUALIFY pos <= 3
"""


def top_n_large(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1,500 valid records per state by population."""
    return get_top_records(
        parse(read_table(spark, data_dir, "population_lines"), STRICT), 1500
    )


TOP_N_LARGE_SQL = f"""
WITH {STRICT_LINES_SQL}
SELECT state, (row_number() OVER (PARTITION BY state ORDER BY population DESC, line_id))::INT pos,
       line_id, locality, population
FROM valid QUALIFY pos <= 1500
"""


def top_n_distinct_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most populous localities per state, deduplicating resends and recounts."""
    records = parse(read_table(spark, data_dir, "population_lines"), STRICT)
    return top_localities(records).select("state", "pos", "locality", "population")


TOP_N_DISTINCT_LOCALITIES_SQL = f"""
WITH {STRICT_LINES_SQL}
SELECT state, (row_number() OVER (PARTITION BY state ORDER BY population DESC, locality))::INT pos,
       locality, population
FROM (SELECT state, locality, max(population) AS population FROM valid GROUP BY state, locality)
QUALIFY pos <= 5
"""


def top_n_corrected_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top five valid records by population, correcting misspelled states.

    A record in its state's top N is also in the top N for its original spelling, so only those
    candidates need correcting.
    """
    records = parse(read_table(spark, data_dir, "population_lines"), STRICT)
    candidates = materialize(get_top_records(records).drop("pos"))
    corrected = with_official_states(
        candidates, read_table(spark, data_dir, "state_divisions")
    )
    top_records = top_n.largest_n(
        corrected, ["state"], "population", "line_id", n=TOP_COUNT
    )
    return top_records.select(
        "state", "pos", "line_id", "spelling", "locality", "population"
    )


def top_n_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per state with its five most populous places as a sorted array."""
    return top_n.top_n_array(
        read_table(spark, data_dir, "places"),
        by=["state"],
        order=descending_order("population", "locality"),
        n=TOP_COUNT,
        fields=["locality", "population"],
        name="top_places",
    )


TOP_N_ARRAY_SQL = """
SELECT state, list(struct_pack(locality, population)
                   ORDER BY population DESC NULLS LAST, locality NULLS LAST)[:5] AS top_places
FROM places GROUP BY state
"""


def flatten_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each district return's entries into rows, numbered by descending population."""
    returns = read_table(spark, data_dir, "district_returns")
    exploded = lists.explode_sorted(returns, "entries", "population", "locality")
    return exploded.select("return_id", "pos", *RECORD)


FLATTEN_GROUPS_SQL = """
SELECT return_id, (row_number() OVER by_size)::INT AS pos, state, entry.locality, entry.population
FROM (SELECT return_id, state, unnest(entries) AS entry FROM district_returns)
WHERE entry IS NOT NULL
WINDOW by_size AS (PARTITION BY return_id
                   ORDER BY entry.population DESC NULLS LAST, entry.locality NULLS LAST)
"""


def merge_top_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top five entries by population across all its district returns."""
    returns = read_table(spark, data_dir, "district_returns")
    merged = lists.merge_top_lists(
        returns, ["state"], "entries", "population", "locality", TOP_COUNT
    )
    return merged.select("state", "pos", "locality", "population")


MERGE_TOP_LISTS_SQL = """
SELECT state, (row_number() OVER by_size)::INT AS pos, entry.locality, entry.population
FROM (SELECT state, unnest(entries) AS entry FROM district_returns)
WHERE entry.population IS NOT NULL
WINDOW by_size AS (PARTITION BY state ORDER BY entry.population DESC, entry.locality NULLS LAST)
QUALIFY pos <= 5
"""
