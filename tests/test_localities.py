import pytest

from tallyrank.operators.localities import find_duplicate_localities
from tallyrank.plans import quality
from tests.support import (
    LONG_MAX,
    LONG_MIN,
    RECORD_SCHEMA,
    to_multiset,
    physical_plan,
    table,
)


def test_unskewed_localities_are_shuffled_once(spark, sample_dir):
    assert (
        physical_plan(quality.repeated_localities(spark, sample_dir)).count("Exchange")
        == 1
    )


@pytest.mark.parametrize("copies", [1, 1000], ids=["small", "large"])
def test_finds_duplicates_with_null_empty_and_boundary_values(spark, copies):
    populations = {
        ("A", "x"): [LONG_MAX, LONG_MIN, 0, LONG_MAX],
        ("A", None): [None, 5, None],
        (None, "x"): [None, None],
        (None, None): [2, 1],
        ("", ""): [0, 0],
    }
    rows = [
        (*key, population)
        for key, values in populations.items()
        for population in values
    ] * copies
    records_df = table(spark, RECORD_SCHEMA, [*rows, ("A", "", 1), ("x", "A", None)])
    assert to_multiset(find_duplicate_localities(records_df)) == to_multiset(
        [
            ("A", "x", 4 * copies, 3, LONG_MIN, LONG_MAX),
            ("A", None, 3 * copies, 2, 5, 5),
            (None, "x", 2 * copies, 1, None, None),
            (None, None, 2 * copies, 2, 1, 2),
            ("", "", 2 * copies, 1, 0, 0),
        ]
    )


@pytest.mark.parametrize("row_id", [None, "id"])
@pytest.mark.parametrize("populations", [1, 8000])
def test_hot_key_is_excluded_from_window_sort(spark, populations, row_id):
    records_df = spark.range(40_000).selectExpr(
        "id",
        "'A' AS state",
        "IF(id < 8000, 'hot', string(id DIV 2)) AS locality",
        f"IF(id < 8000, id % {populations}, id) AS population",
    )
    duplicates_df = find_duplicate_localities(records_df, row_id)
    pairs = [("A", str(n), 2, 2, 2 * n, 2 * n + 1) for n in range(4000, 20_000)]
    assert "LeftAnti" in physical_plan(duplicates_df).partition("Window")[2]
    assert to_multiset(duplicates_df) == to_multiset(
        [("A", "hot", 8000, populations, 0, populations - 1), *pairs]
    )
