"""Classify places into size tiers with head/tail breaks (Jiang, 2013), splitting at each mean."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyrank.functions.numbers import EXACT_DECIMAL_TYPE
from tallyrank.operators.skew import join_lookup
from tallyrank.sources.scratch import materialize, materialize_with_size


def size_tiers(
    places: DataFrame,
    max_head_share: Fraction = Fraction(2, 5),
    max_sizes_in_row: int = 20_000,
) -> DataFrame:
    """Return the ``place_count`` and ``lowest`` population for each state and ``tier``.

    Tier 1 contains all places with a population above 0. The places above a tier's mean (its head)
    form the next tier if they make up at most ``max_head_share`` of it. All comparisons are exact.

    Operates on distinct population values and their counts. Each state is split in distributed
    passes over progressively less data until at most ``max_sizes_in_row`` distinct values remain.
    These are collected into a single row, where the remaining tiers need no further passes.
    """
    if not 0 < max_head_share < 1:
        raise ValueError(
            f"the share of a head lies between 0 and 1, got {max_head_share}"
        )
    head = (
        places.filter("population > 0")
        .groupBy("state", "population")
        .agg(expr("count(*) AS places"))
        .selectExpr("*", "1 AS tier", "bigint(NULL) AS parent_count")
    )
    tiers, small_heads = [], []
    while True:
        population_counts = materialize(head)
        large_head_totals = materialize_with_size(
            _aggregate_tier_totals(population_counts).filter(
                f"size_count > {max_sizes_in_row}"
            )
        )
        if large_head_totals.rows == 0:
            small_heads.append(population_counts)
            break
        tier_condition = _tier_condition_sql(
            "place_count", "parent_count", max_head_share
        )
        tiers.append(
            large_head_totals.frame.filter(tier_condition).select(
                "state", "tier", "place_count", "lowest"
            )
        )
        joined = join_lookup(
            population_counts,
            large_head_totals,
            ["state", "tier", "parent_count"],
            "left",
        )
        small_heads.append(
            joined.filter("size_count IS NULL").select(population_counts.columns)
        )
        head = joined.filter(
            f"{tier_condition} AND population > residents DIV place_count"
        ).selectExpr(
            "state",
            "population",
            "places",
            "tier + 1 AS tier",
            "place_count AS parent_count",
        )
    tiers.append(
        _compute_remaining_tiers(reduce(DataFrame.union, small_heads), max_head_share)
    )
    return reduce(DataFrame.union, tiers)


def _aggregate_tier_totals(population_counts: DataFrame) -> DataFrame:
    return population_counts.groupBy("state", "tier", "parent_count").agg(
        expr("count(*) AS size_count"),
        expr("sum(places) AS place_count"),
        expr(f"sum(CAST(population AS {EXACT_DECIMAL_TYPE}) * places) AS residents"),
        expr("min(population) AS lowest"),
    )


def _tier_condition_sql(
    count_col: str, parent_count_col: str, max_head_share: Fraction
) -> str:
    """Build the SQL predicate for ``max_head_share``. Tier 1 has no parent and always passes."""
    return f"coalesce({count_col} * {max_head_share.denominator} <= {parent_count_col} * {max_head_share.numerator}, true)"


def _compute_remaining_tiers(
    population_counts: DataFrame, max_head_share: Fraction
) -> DataFrame:
    # Tiers shrink geometrically, so this bounds the number of tiers for any 64-bit count.
    max_tiers = math.ceil(math.log(2**63) / -math.log(max_head_share)) + 1
    head_totals_sql = f"""
        found.head,
        named_struct('places', 0L, 'residents', CAST(0 AS {EXACT_DECIMAL_TYPE})),
        (total, size) -> named_struct(
            'places', total.places + size.places,
            'residents', total.residents + CAST(size.population AS {EXACT_DECIMAL_TYPE}) * size.places)
    """
    split_step_sql = f"""
        aggregate({head_totals_sql}, total -> IF(
            total.places > 0 AND {_tier_condition_sql("total.places", "found.parent_count", max_head_share)},
            named_struct(
                'head', filter(found.head, s -> s.population > total.residents DIV total.places),
                'parent_count', total.places,
                'tiers', array_append(found.tiers, named_struct(
                    'place_count', total.places, 'lowest', array_min(found.head.population)))),
            named_struct('head', array(), 'parent_count', 0L, 'tiers', found.tiers)))
    """
    all_tiers_sql = f"""
        aggregate(
            sequence(1, {max_tiers}),
            named_struct(
                'head', head,
                'parent_count', parent_count,
                'tiers', CAST(array() AS array<struct<place_count: bigint, lowest: bigint>>)),
            (found, step) -> {split_step_sql},
            found -> found.tiers)
    """
    return (
        population_counts.groupBy("state", "tier", "parent_count")
        .agg(expr("collect_list(struct(population, places)) AS head"))
        .selectExpr("state", "tier", f"posexplode({all_tiers_sql}) AS (step, found)")
        .selectExpr("state", "tier + step AS tier", "found.*")
    )
