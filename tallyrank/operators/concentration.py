"""Measure how concentrated each state's population is in its largest places.

Only places with a positive population are included.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from tallyrank.functions.numbers import exact_sum
from tallyrank.operators.ordering import with_position, with_running_total
from tallyrank.operators.skew import join_lookup
from tallyrank.operators.top_n import descending_order
from tallyrank.sources.scratch import materialize_with_size

_BINS_PER_DOUBLING = 8


def top_places_covering_half(places: DataFrame) -> DataFrame:
    """Return the smallest set of top places that covers half of each state's population.

    The result includes ``pos`` and ``running_total``. A histogram of about 500 population bins per
    state identifies the bin where the cumulative total reaches half. Only places in or above that
    bin are sorted, which is a small fraction of the table for long-tailed data.
    """
    inhabited = places.filter("population > 0").select(
        "state", "place_id", "population"
    )
    population_bin = expr(f"floor(log2(population) * {_BINS_PER_DOUBLING}) AS band")
    state_window = Window.partitionBy("state")
    thresholds = (
        inhabited.groupBy("state", population_bin)
        .agg(
            exact_sum("population").alias("residents"),
            expr("min(population) AS lowest"),
        )
        .withColumn(
            "reached", F.sum("residents").over(state_window.orderBy(desc("band")))
        )
        .withColumn("total", F.sum("residents").over(state_window))
        .filter("2 * (reached - residents) < total")
        .groupBy("state", "total")
        .agg(expr("min(lowest) AS lowest"))
    )
    with_threshold = join_lookup(
        inhabited, materialize_with_size(thresholds), ["state"]
    )
    candidates = with_threshold.filter("population >= lowest")
    order = descending_order("population", "place_id")
    return (
        with_running_total(candidates, ["state"], order, "population")
        .filter("2 * (running_total - population) < total")
        .select("state", "pos", "place_id", "population", "running_total")
    )


def fit_rank_size(places: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log population on log rank for each state.

    States whose places all have the same population are omitted. A ``slope`` near -1 matches
    Zipf's law; a steeper one means that a few places dominate.
    """
    inhabited = places.filter("population > 0").select("state", "population")
    state_stats = inhabited.groupBy("state").agg(
        expr("min(population) AS lowest"),
        expr("min(population) < max(population) AS differ"),
    )
    ranked = with_position(inhabited, ["state"], descending_order("population"))
    # Normalize by the state minimum, or the logs of large, close values would round to be equal.
    return (
        join_lookup(
            ranked, materialize_with_size(state_stats.filter("differ")), ["state"]
        )
        .selectExpr(
            "*", "log1p((population - lowest) / lowest) log_size", "ln(pos) log_rank"
        )
        .groupBy("state")
        .agg(
            expr("count(*) AS place_count"),
            expr("regr_slope(log_size, log_rank) AS slope"),
            expr("regr_intercept(log_size, log_rank) + ln(min(lowest)) AS intercept"),
        )
    )
