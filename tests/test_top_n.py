import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tallyrank.operators.lists import explode_sorted
from tallyrank.operators.top_n import (
    filter_top_n_candidates,
    descending_order,
    largest_n,
    prefilter_top_ranks,
    top_n,
    top_n_array,
    global_top_n,
    top_ranks,
    top_ranks_of_small_groups,
)
from tests.support import (
    PLACE_SCHEMA,
    RECORD_SCHEMA,
    to_multiset,
    descending,
    group_rows,
    table,
)

TIED_RECORDS = [
    *[("A", "a", 30), ("A", "b", 30), ("A", "c", 30), ("A", "d", 20), ("A", "e", 10)],
    *[("B", "f", 5), ("B", "n", None)],
    *[("C", "g", 0), ("C", "g", 0), ("C", "h", -1), ("C", "o", None)],
    *[(None, "i", 1_000_000), (None, "j", 999_999), (None, "k", 1)],
]


@pytest.fixture
def ties(spark):
    return table(spark, RECORD_SCHEMA, TIED_RECORDS)


def localities(df):
    return "".join(sorted(row.locality for row in df.collect()))


def random_places(count):
    rng = random.Random(1)
    states = ["A", "A", "A", "B", "C", None]
    populations = [None, *range(40)]
    return [
        (i, rng.choice(states), f"p{i}", rng.choice(populations)) for i in range(count)
    ]


def test_top_n_limits_rows_per_group(ties):
    top_df = top_n(ties, ["state"], descending_order("population", "locality"), 2)
    assert localities(top_df) == "abfggijn"


@pytest.mark.parametrize("operator", [top_ranks, top_ranks_of_small_groups])
def test_top_ranks_keeps_ties_and_counts_null_as_a_value(ties, operator):
    assert localities(operator(ties, ["state"], "population", 2)) == "abcdfgghijn"


def test_top_n_accepts_custom_sort_expressions(ties):
    order = [F.abs("population").asc_nulls_last(), desc("locality")]
    assert localities(top_n(ties, ["state"], order, 1)) == "efgk"


def test_ranking_supports_non_integer_columns(ties):
    assert localities(largest_n(ties, ["state"], "locality", n=1)) == "ekno"
    assert localities(top_ranks(ties, ["state"], "locality", 1)) == "ekno"


def test_filter_top_n_candidates_drops_rows_below_cutoff(spark, ties):
    top_df = largest_n(ties, ["state"], "population", "locality", n=2)
    new_rows = [
        ("A", "p", 30),
        ("A", "q", 29),
        ("B", "r", None),
        (None, "s", 7),
        ("new", "t", -1),
    ]
    new_df = table(spark, RECORD_SCHEMA, new_rows)
    assert (
        localities(filter_top_n_candidates(new_df, top_df, ["state"], "population", 2))
        == "prt"
    )


def test_global_top_n_assigns_row_numbers(ties):
    top_df = global_top_n(ties, descending_order("population", "locality"), 3)
    assert top_df.select("pos", "locality").collect() == [(1, "i"), (2, "j"), (3, "a")]


@pytest.mark.parametrize("n", [1, 20, 21, 1200])
def test_top_n_matches_per_group_sort_for_any_n(spark, n):
    places = random_places(5000)
    expected = [
        (*place, pos)
        for group in group_rows(places, lambda place: place[1]).values()
        for pos, place in enumerate(
            sorted(group, key=lambda p: (descending(p[3]), p[0]))[:n], 1
        )
    ]
    df = table(spark, PLACE_SCHEMA, places).repartition(3)
    assert to_multiset(
        top_n(df, ["state"], descending_order("population", "place_id"), n)
    ) == to_multiset(expected)
    assert to_multiset(
        largest_n(df, ["state"], "population", "place_id", n=n)
    ) == to_multiset(expected)


@pytest.mark.parametrize("operator", [top_ranks, top_ranks_of_small_groups])
def test_top_ranks_handles_skewed_groups(spark, either_join, operator):
    places = random_places(4000) + [
        (-i, f"tiny {i % 50}", "p", i % 7) for i in range(1, 300)
    ]
    expected = []
    for group in group_rows(places, lambda place: place[1]).values():
        top_populations = sorted({place[3] for place in group}, key=descending)[:3]
        expected += [place for place in group if place[3] in top_populations]
    df = table(spark, PLACE_SCHEMA, places).repartition(7, "place_id")
    assert to_multiset(operator(df, ["state"], "population", 3)) == to_multiset(
        expected
    )


def test_prefilter_top_ranks_keeps_ties_distributed_across_tasks(spark):
    tied_df = spark.range(0, 64_000, numPartitions=32).selectExpr(
        "'A' AS state", "9 AS population"
    )
    candidates_df = prefilter_top_ranks(tied_df, ["state"], "population", 2)
    counts_per_file = candidates_df.groupBy("_metadata.file_name").count().collect()
    assert candidates_df.count() == 64_000
    assert max(row["count"] for row in counts_per_file) < 64_000 / 3


def test_exploded_top_n_array_matches_top_n(ties):
    order = descending_order("population", "locality")
    arrays_df = top_n_array(
        ties, ["state"], order, 3, ["locality", "population"], "top"
    )
    expected_df = top_n(ties, ["state"], order, 3)
    exploded_df = explode_sorted(arrays_df, "top", "population", "locality")
    assert to_multiset(exploded_df.select(expected_df.columns)) == to_multiset(
        expected_df
    )


def test_ranking_preserves_session_config(spark, ties):
    keys = [
        "spark.sql.optimizer.windowGroupLimitThreshold",
        "spark.sql.adaptive.coalescePartitions.enabled",
    ]
    before = [spark.conf.get(key) for key in keys]
    top_n(ties, ["state"], ["population"], 5000)
    top_ranks(ties, ["state"], "population", 1)
    assert [spark.conf.get(key) for key in keys] == before


@pytest.mark.parametrize("n", [0, -1])
def test_ranking_rejects_non_positive_n(ties, n):
    with pytest.raises(ValueError, match="at least 1"):
        top_n(ties, ["state"], ["population"], n)
    with pytest.raises(ValueError, match="at least 1"):
        top_ranks(ties, ["state"], "population", n)


def test_top_n_rejects_position_column_name_collision(ties):
    with pytest.raises(ValueError, match="already have"):
        top_n(ties, ["state"], ["population"], 1, pos="locality")
