"""Per-state summary reports that accompany the top-N results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from tallyrank.functions.numbers import to_exact_decimal, exact_sum
from tallyrank.operators.skew import join_lookup
from tallyrank.operators.tables import above_threshold
from tallyrank.operators.top_n import (
    descending_order,
    largest_n,
    prefilter_top_ranks,
    global_top_n,
)
from tallyrank.records import PREVIEW_ROWS, RECORD, POPULATION_THRESHOLD, TOP_COUNT
from tallyrank.sources.scratch import materialize_with_size


def preview_top_records(
    records: DataFrame, threshold: int = POPULATION_THRESHOLD, n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the top ``n`` records with a population above the threshold, across all states."""
    filtered = above_threshold(records.select(*RECORD), threshold=threshold)
    top_records = global_top_n(
        filtered, descending_order("population", "state", "locality"), n
    )
    return top_records.select("pos", *RECORD)


def state_summary(
    places: DataFrame, threshold: int = POPULATION_THRESHOLD
) -> DataFrame:
    """Return each state's counts, total population and two highest distinct populations.

    The second highest is computed in a second pass. Both passes pre-aggregate to one row per state
    before the shuffle, which is cheaper than sorting or shuffling every distinct population.
    """
    totals = places.groupBy("state").agg(
        expr("count(*) AS place_count"),
        expr("count_if(population IS NULL) AS unknown_count"),
        count_if(col("population") > threshold).alias("above_threshold"),
        exact_sum("population").alias("residents"),
        expr("max(population) AS highest"),
    )
    return (
        join_lookup(
            places.select("state", "population"),
            materialize_with_size(totals),
            ["state"],
        )
        .groupBy(totals.columns)
        .agg(expr("max(IF(population < highest, population, NULL)) AS second_highest"))
    )


def top_n_with_others(places: DataFrame, n: int = TOP_COUNT) -> DataFrame:
    """Return each state's ``n`` largest inhabited places, aggregating the rest at ``pos`` n + 1.

    Each row includes its ``place_count``, ``residents`` and ``share`` of the state's population.
    """
    inhabited = places.filter("population > 0").select(
        "state", "place_id", "population"
    )
    top_places = largest_n(inhabited, ["state"], "population", "place_id", n=n).select(
        "state",
        "pos",
        "place_id",
        expr("1L AS place_count"),
        to_exact_decimal("population").alias("amount"),
    )
    totals = inhabited.groupBy("state").agg(
        lit(n + 1).alias("pos"),
        expr(f"count(*) - {n} AS place_count"),
        exact_sum("population").alias("total"),
    )
    state_window = Window.partitionBy("state")
    return (
        top_places.unionByName(totals, allowMissingColumns=True)
        .withColumns(
            {
                "total": F.max("total").over(state_window),
                "listed": F.sum("amount").over(state_window),
            }
        )
        .filter("place_count > 0")
        .withColumn("residents", expr("coalesce(amount, total - listed)"))
        .withColumn("share", expr("double(residents) / double(total)"))
        .drop("amount", "total", "listed")
    )


def top_n_rollup(
    places: DataFrame, divisions: DataFrame, n: int = TOP_COUNT
) -> DataFrame:
    """Return the ``n`` largest places per official state, per division and nationwide.

    A place in the top N of a division or the country is also in its state's top N, so the higher
    levels are derived from the state results and ``places`` is scanned only once.
    """
    places_with_population = places.filter("population IS NOT NULL").select(
        "place_id", *RECORD
    )
    unpivot_areas_sql = "stack(3, 'state', state, 'division', division, 'country', 'all') AS (area_kind, area)"
    candidates = (
        largest_n(places_with_population, ["state"], "population", "place_id", n=n)
        .join(divisions, "state")
        .selectExpr(unpivot_areas_sql, "place_id", "locality", "population")
    )
    return largest_n(candidates, ["area_kind", "area"], "population", "place_id", n=n)


def ties_at_cutoff(records: DataFrame, n: int = TOP_COUNT) -> DataFrame:
    """Return the top-N cutoff population and tie count for each state with at least ``n`` records.

    The cutoff is ``ambiguous`` if more than ``n`` records are at or above ``cut_population``.
    """
    candidates = prefilter_top_ranks(
        records.select("state", "population"), ["state"], "population", n
    )
    population_counts = candidates.groupBy("state", "population").agg(
        expr("count(*) AS records_tied")
    )
    cumulative_count = F.sum("records_tied").over(
        Window.partitionBy("state").orderBy("pos")
    )
    return (
        largest_n(population_counts, ["state"], "population", n=n)
        .withColumn("reached", cumulative_count)
        .filter(f"reached >= {n} AND reached - records_tied < {n}")
        .selectExpr(
            "state",
            "population AS cut_population",
            "reached - records_tied AS records_above",
            "records_tied",
            f"reached > {n} AS ambiguous",
        )
    )
