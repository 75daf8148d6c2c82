import math

import pytest

from tallyrank.operators.concentration import top_places_covering_half, fit_rank_size
from tests.support import LONG_MAX, to_multiset, table


def places(spark, populations):
    rows = [
        (state, population)
        for state, values in populations.items()
        for population in values
    ]
    rows_with_ids = [(place_id, *row) for place_id, row in enumerate(rows)]
    return table(
        spark, "place_id bigint, state string, population bigint", rows_with_ids
    )


def test_top_places_stop_when_running_total_reaches_half(spark, either_join):
    populations = {
        "at half": [5, 5, 5, 5, 0, -20, None],
        "at the edge of a band": [100, 50, 50],
        "one short": [LONG_MAX, LONG_MAX, 1],
        None: [3],
    }
    result_df = top_places_covering_half(places(spark, populations)).select(
        "state", "pos", "running_total"
    )
    assert to_multiset(result_df) == to_multiset(
        [
            ("at half", 1, 5),
            ("at half", 2, 10),
            ("at the edge of a band", 1, 100),
            ("one short", 1, LONG_MAX),
            ("one short", 2, 2 * LONG_MAX),
            (None, 1, 3),
        ]
    )


def test_rank_size_fit_recovers_zipfs_law_and_skips_zero_variance_states(spark):
    populations = {"zipf": [2520 // rank for rank in range(1, 11)], "flat": [7, 7, 0]}
    (fit,) = fit_rank_size(places(spark, populations)).collect()
    assert fit == ("zipf", 10, pytest.approx(-1), pytest.approx(math.log(2520)))


def test_rank_size_slope_stays_negative_near_long_max(spark):
    (fit,) = fit_rank_size(places(spark, {None: [LONG_MAX, LONG_MAX - 1]})).collect()
    assert fit.slope * LONG_MAX == pytest.approx(-1 / math.log(2))
    assert fit.intercept == pytest.approx(math.log(LONG_MAX))
