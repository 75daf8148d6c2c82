"""Year-over-year comparisons and gap filling for yearly editions of the population counts.

Rows with a null state, locality or population are dropped, and duplicate localities within an
edition keep their highest population. Comparisons only cover consecutive years.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_set, count, expr, lag, lead, least

from tallyrank.functions.numbers import EXACT_DECIMAL_TYPE
from tallyrank.operators.localities import max_population_per_locality, top_localities
from tallyrank.operators.top_n import largest_n
from tallyrank.records import RECORD, TOP_COUNT

_EDITION_KEY = ("state", "count_year")


def top_list_changes(counts: DataFrame, n: int = TOP_COUNT) -> DataFrame:
    """Compare each state's top ``n`` localities with those of the previous year.

    ``pos`` is null for a locality that left the list, and ``previous_pos`` for one that entered it.
    """
    # Emit each row for its own year and the next, to pair the lists without a second scan.
    stack_expr = """
        stack(2, bigint(count_year),     pos,  NULL,
                 bigint(count_year) + 1, NULL, pos) AS (count_year, pos, previous_pos)
    """
    paired = (
        top_localities(counts.dropna(subset=RECORD), _EDITION_KEY, n)
        .selectExpr("state", "locality", stack_expr)
        .repartition(*_EDITION_KEY)
        .groupBy(*_EDITION_KEY, "locality")
        .agg(expr("max(pos) AS pos"), expr("max(previous_pos) AS previous_pos"))
    )
    window = Window.partitionBy(*_EDITION_KEY)
    min_list_size = least(count("pos").over(window), count("previous_pos").over(window))
    return (
        paired.withColumn("shorter_list", min_list_size)
        .filter("shorter_list > 0")
        .selectExpr(
            "state", "int(count_year) AS count_year", "locality", "pos", "previous_pos"
        )
    )


def top_growth(counts: DataFrame, n: int = TOP_COUNT) -> DataFrame:
    """Return the top ``n`` localities per state and year by year-over-year ``gain``.

    Only localities that grew from a positive population are ranked. ``growth`` is the gain divided
    by the previous year's population.
    """
    locality_window = Window.partitionBy("state", "locality").orderBy("count_year")
    gains = (
        max_population_per_locality(counts.dropna(subset=RECORD), _EDITION_KEY)
        .withColumn("earlier_year", lag("count_year").over(locality_window))
        .withColumn("earlier", lag("population").over(locality_window))
        .filter(
            "earlier_year + 1 = count_year AND earlier > 0 AND population > earlier"
        )
        .selectExpr(
            *_EDITION_KEY,
            "locality",
            "population - earlier AS gain",
            "(population - earlier) / earlier AS growth",
        )
    )
    return largest_n(gains, _EDITION_KEY, "gain", "locality", n=n)


def interpolate_missing_editions(counts: DataFrame) -> DataFrame:
    """Return each locality's population for every edition from its first count to its last.

    Missing populations are linearly interpolated between the adjacent counts, rounded down, and
    flagged with ``filled``.
    """
    all_editions = counts.agg(collect_set("count_year")).scalar()
    locality_window = Window.partitionBy("state", "locality").orderBy("year")
    years_until_next = "filter(editions, e -> e = year OR e > year AND e < next_year)"
    weighted_sum = f"""CAST(population AS {EXACT_DECIMAL_TYPE}) * (next_year - count_year)
                   + CAST(next_population AS {EXACT_DECIMAL_TYPE}) * (count_year - year)"""
    interpolated = (
        "(weighted - pmod(weighted, next_year - year)) DIV (next_year - year)"
    )
    return (
        max_population_per_locality(counts.dropna(subset=RECORD), _EDITION_KEY)
        .selectExpr(*RECORD, "bigint(count_year) AS year")
        .withColumn("next_year", lead("year").over(locality_window))
        .withColumn("next_population", lead("population").over(locality_window))
        .withColumn("editions", all_editions)
        .selectExpr("*", f"explode({years_until_next}) AS count_year")
        .selectExpr("*", "count_year > year AS filled", f"{weighted_sum} AS weighted")
        .withColumn("population", expr(f"IF(filled, {interpolated}, population)"))
        .select("state", "locality", "count_year", "population", "filled")
    )
