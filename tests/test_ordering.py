"""Tests that distributed ranking matches Spark window functions regardless of partition boundaries."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import dense_rank, row_number, zeroifnull

from tallyrank.functions.numbers import exact_sum
from tallyrank.operators import ordering
from tallyrank.operators.top_n import descending_order
from tests.support import (
    LONG_MAX,
    LONG_MIN,
    PLACE_SCHEMA,
    to_multiset,
    overridden,
    table,
)

GROUPINGS = [[], ["state"], ["state", "locality"]]


@pytest.fixture(params=[1, 23])
def places(spark, request):
    rng = random.Random(2)
    states = ["A", "A", "A", "B", "", None]
    populations = [None, None, None, 5, 5, 5, 5, LONG_MAX, LONG_MIN, *range(-2, 4)]
    rows = [
        (i, rng.choice(states), rng.choice("xy"), rng.choice(populations))
        for i in range(900)
    ]
    with overridden(spark, "spark.sql.shuffle.partitions", str(request.param)):
        # Tied rows are split across range partitions only if they come from different input partitions.
        yield table(spark, PLACE_SCHEMA, [*rows, (-1, "lone", "z", 1)]).repartition(
            7, "place_id"
        )


@pytest.mark.parametrize("by", GROUPINGS, ids=str)
def test_with_position(places, by):
    order = descending_order("population", "place_id")
    window = Window.partitionBy(*by).orderBy(*order)
    expected_df = places.withColumn("pos", row_number().over(window))
    assert to_multiset(ordering.with_position(places, by, order)) == to_multiset(
        expected_df
    )


@pytest.mark.parametrize("by", GROUPINGS, ids=str)
def test_with_dense_rank(places, by):
    window = Window.partitionBy(*by).orderBy(*descending_order("population"))
    expected_df = places.withColumn("rank", dense_rank().over(window))
    assert to_multiset(
        ordering.with_dense_rank(places, by, "population", "rank")
    ) == to_multiset(expected_df)


@pytest.mark.parametrize("by", GROUPINGS, ids=str)
def test_with_running_total(places, by):
    order = descending_order("population", "place_id")
    window = Window.partitionBy(*by).orderBy(*order)
    expected_df = places.select(
        "*", row_number().over(window), exact_sum(zeroifnull("population")).over(window)
    )
    assert to_multiset(
        ordering.with_running_total(places, by, order, "population")
    ) == to_multiset(expected_df)


def test_duplicate_rows_get_consecutive_positions(spark, either_join):
    duplicates_df = spark.range(0, 5000, numPartitions=16).selectExpr(
        "'A' AS state", "1 AS population"
    )
    numbered_df = ordering.with_position(duplicates_df, ["state"], ["population"])
    assert sorted(row.pos for row in numbered_df.collect()) == list(range(1, 5001))
