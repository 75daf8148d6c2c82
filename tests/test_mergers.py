from datetime import date

from tallyrank.operators.mergers import (
    resolve_merger_chains,
    build_merger_links,
    rank_after_mergers,
)
from tests.support import LONG_MAX, PLACE_SCHEMA, table

NOTICE_SCHEMA = "place_id bigint, into_place_id bigint, filed_on date"


def test_long_chains_resolve_to_root_and_cycles_to_null(spark, either_join):
    chain = {i: i + 1 for i in range(3000)}
    cycle = {5000 + i: 5000 + (i + 1) % 64 for i in range(64)}
    tail = {4000 + i: 4001 + i for i in range(1000)}
    links_df = table(
        spark, "place_id bigint, into_place_id bigint", (chain | cycle | tail).items()
    )
    expected = dict.fromkeys(chain, 3000) | dict.fromkeys(cycle | tail)
    assert dict(resolve_merger_chains(links_df).frame.collect()) == expected


def test_merger_links_use_latest_valid_notice(spark):
    places_df = table(spark, PLACE_SCHEMA, [(i, "A", "p", 1) for i in range(1, 6)])
    early, late = date(2020, 1, 1), date(2024, 1, 1)
    notices = [(1, 2, None), (1, 4, early), (1, 3, early), (1, 1, late), (1, 99, late)]
    assert build_merger_links(
        places_df, table(spark, NOTICE_SCHEMA, notices)
    ).collect() == [(1, 3)]


def test_merged_population_sums_exactly_in_surviving_place_state(spark):
    places = [(1, "A", "p", LONG_MAX), (2, None, "p", LONG_MAX), (3, None, "p", None)]
    notices_df = table(spark, NOTICE_SCHEMA, [(1, 2, None)])
    ranked_df = rank_after_mergers(table(spark, PLACE_SCHEMA, places), notices_df)
    assert sorted(ranked_df.collect()) == [
        (2, None, 2, 2 * LONG_MAX, 1),
        (3, None, 1, 0, 2),
    ]
