"""Test reports on small synthetic tables against hand-calculated results."""

from datetime import date, datetime

import pytest

from tallyrank.plans import quality, ranking, reports
from tests import made_up_tables
from tests.support import LONG_MAX, LONG_MIN, to_multiset

NOON = datetime(2024, 1, 1, 12)
# Place IDs are zero-based list indices. State A has a tie at the top-5 cutoff.
PLACES = [
    *[
        ("A", name, population)
        for name, population in zip("abcdefg", [1_000_000, 40, 40, 10, 5, 5, -3])
    ],
    *[
        ("A", "h", None),
        ("B", "a", 999_999),
        ("B", "a", 7),
        ("C", "h", None),
        (None, "a", 2),
    ],
]


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given rows, filling unused columns with defaults."""

    def run_query(query, places=PLACES, lines=(), **extra_tables):
        line_records = [
            line if isinstance(line, tuple) else (0, None, line) for line in lines
        ]
        tables = {
            "places": [
                (i, *place, None, None, None, None) for i, place in enumerate(places)
            ],
            "population_lines": [
                (i, *x[:2], None, NOON, x[2]) for i, x in enumerate(line_records)
            ],
            "state_divisions": [("A", "North"), ("B", "North"), ("C", "South")],
        }
        return to_multiset(
            query(spark, made_up_tables.write(tables | extra_tables, tmp_path, files=2))
        )

    return run_query


def test_state_summary(run):
    assert run(reports.state_summary) == to_multiset(
        [
            ("A", 8, 1, 1, 1_000_097, 1_000_000, 40),
            ("B", 2, 0, 0, 1_000_006, 999_999, 7),
            ("C", 1, 1, 0, None, None, None),
            (None, 1, 0, 0, 2, 2, None),
        ]
    )


def test_top_n_and_others_shares_sum_to_one(run):
    places = [
        ("A", "x", population) for population in (4, 40, 20, 20, 10, 4, 2, 0, -1, None)
    ] + [(None, "x", 3)]
    top_places = [(1, 40), (2, 20), (3, 20), (4, 10), (0, 4)]
    assert run(reports.top_n_with_rest, places) == to_multiset(
        [
            ("A", pos, place_id, 1, population, population / 100)
            for pos, (place_id, population) in enumerate(top_places, 1)
        ]
        + [("A", 6, None, 2, 6, 0.06), (None, 1, 10, 1, 3, 1.0)]
    )


def test_rollup_levels_only_include_places_from_child_top_n(run):
    top_ids = {("state", "A"): [0, 1, 2, 3, 4], ("state", "B"): [8, 9]}
    top_ids |= dict.fromkeys(
        [("division", "North"), ("country", "all")], [0, 8, 1, 2, 3]
    )
    assert run(reports.top_n_rollup) == to_multiset(
        [
            (*area, pos, i, *PLACES[i][1:])
            for area, ids in top_ids.items()
            for pos, i in enumerate(ids, 1)
        ]
    )


def test_name_frequency_distribution(run):
    assert run(reports.sql_over_view) == to_multiset(
        [(1, 6, 6, 40), (2, 2, 5, 1_000_000)]
    )


def test_ties_at_top_n_cutoff(run):
    populations_by_state = {"A": "987655", "B": "98555", "C": "9876", "D": "1xxxx0"}
    lines = [
        f"{state},x,{value}"
        for state, values in populations_by_state.items()
        for value in values
    ] + ["C,x,"]
    assert run(reports.top_n_cut_ties, lines=lines) == to_multiset(
        [("A", 5, 4, 2, True), ("B", 5, 2, 3, False), ("D", 0, 1, 5, True)]
    )


def test_yearly_rank_changes(run):
    counts = [
        ("A", name, 2020, population)
        for name, population in zip("abcdef", [9, 8, 7, 6, 5, 5])
    ]
    counts += [
        ("A", name, 2021, population)
        for name, population in zip("abbf", [None, 1, 8, 8])
    ]
    counts += [("A", "a", 2023, 1), ("A", None, 2021, 99), ("B", "a", 2021, 1)]
    rank_changes = {
        "a": (None, 1),
        "b": (1, 2),
        "c": (None, 3),
        "d": (None, 4),
        "e": (None, 5),
    }
    assert run(reports.top_n_yearly_changes, yearly_counts=counts) == to_multiset(
        [
            ("A", 2021, name, *ranks)
            for name, ranks in (rank_changes | {"f": (2, None)}).items()
        ]
    )


def test_top_growth_per_state(run):
    series = {
        "a": [10, 15],
        "b": [20, 25],
        "c": [0, 99],
        "d": [5, 5],
        "e": [1, None, 99],
    }
    counts = [
        ("A", name, *entry)
        for name, values in series.items()
        for entry in enumerate(values, 2020)
    ]
    assert run(
        reports.top_growth_per_state, yearly_counts=[*counts, ("A", "a", 2020, 1)]
    ) == to_multiset([("A", 2021, 1, "a", 5, 0.5), ("A", 2021, 2, "b", 5, 0.25)])


def test_interpolation_is_exact_and_limited_to_years_in_dataset(run):
    observed = [("A", "a", 2019, 0), ("A", "a", 2023, -1), ("A", "one", 2020, 5)]
    observed += [("A", "wide", 2019, LONG_MIN), ("A", "wide", 2023, LONG_MAX)]
    interpolated = [("A", "a", 2020, -1), ("A", "a", 2021, -1), ("A", "wide", 2021, -1)]
    interpolated += [("A", "wide", 2020, -(2**62) - 1)]
    counts = [*observed * 2, ("A", "a", 2019, -9), (None, "a", 2021, 7)]
    assert run(reports.fill_yearly_gaps, yearly_counts=counts) == to_multiset(
        [(*row, row in interpolated) for row in observed + interpolated]
    )


def test_audit_merger_notices(run):
    old_date = date(2024, 1, 1)
    new_date = date(2024, 1, 2)
    expected_issues = [
        (99, 0, old_date, "unknown_place"),
        (1, 1, old_date, "into_itself"),
        (2, None, old_date, "unknown_successor"),
        (3, 0, None, "overruled"),
        (3, 2, new_date, "overruled"),
        *[(*edge, old_date, "endless_chain") for edge in [(4, 5), (5, 6), (6, 5)]],
    ]
    notices = [issue[:3] for issue in expected_issues * 2] + [
        (3, 1, new_date),
        (7, 3, old_date),
    ]
    assert run(reports.audit_merger_notices, place_mergers=notices) == to_multiset(
        expected_issues
    )


def test_compare_parse_policies(run):
    lines = ["A,x,+1", "A, x, 2", "", "A,x,3,", ""]
    assert run(quality.compare_parse_policies, lines=lines) == to_multiset(
        [
            (1, None, "A,x,2", "A, x,0"),
            (2, None, ",N/A,0", None),
            (3, None, "A,x,3", "A,x,3"),
            (4, None, ",N/A,0", None),
        ]
    )


def test_parse_policy_effect_on_top_n(run):
    lines = ["A,x,9", "A,x,9", "A,x, 7", "A,x,5", "B", "Z,x,1"]
    assert run(quality.policy_effect_on_top_n, lines=lines) == to_multiset(
        [
            ("A", 1, 9, 9, 9, True),
            ("A", 2, 9, 9, 9, True),
            ("A", 3, 5, 7, 5, False),
            ("A", 4, None, 5, 0, False),
            ("B", 1, None, 0, None, False),
        ]
    )


def test_audit_reports_unparseable_numbers(run):
    assert run(
        quality.audit_bad_numbers, lines=["A,x,0", "A,x,", "A,x, 5", "A,x,,5"]
    ) == to_multiset(
        [
            (2, "min_fields", " 5", "A,x, 5"),
            (3, "min_fields", "", "A,x,,5"),
            (3, "padded", "", "A,x,,5"),
        ]
    )


def test_worst_batches_per_sender(run):
    lines = [
        (9, "s", " first "),
        (9, "s", "A,x,y"),
        (9, None, "other"),
        (0, "s", "A,x,1"),
    ]
    lines += [(batch, "s", "bad") for batch in (5, 4, 3, 2, 1)] + [(0, "s", " ")]
    assert run(quality.worst_batches_per_sender, lines=lines) == to_multiset(
        [("s", 1, 9, 2, " first "), (None, 1, 9, 1, "other")]
        + [("s", batch + 1, batch, 1, "bad") for batch in (1, 2, 3, 4)]
    )


def test_finds_duplicate_localities(run):
    lines = ["A,x,7", "A,x,+07", "A,x,-1", "A,X,7", "A,y,1", "A,y,bad", ",,0", " ,,0"]
    assert run(quality.repeated_localities, lines=lines) == to_multiset(
        [("A", "x", 3, 2, -1, 7), ("", "", 2, 1, 0, 0)]
    )


def test_reconciliation(run):
    places = [
        ("A", name, population) for name, population in zip("abccd", [1, None, 3, 3, 4])
    ]
    lines = ["A,a,9", "A,a,1", "A,b,2", "A,c,3", "A,d,bad", "A,e,5"]
    assert run(quality.job_reconcile, [*places, (None, "a", 1)], lines) == to_multiset(
        [
            ("A", "a", "confirmed", 1, 1, 0, 1),
            ("A", "b", "changed", 2, 1, 1, None),
            ("A", "c", "ambiguous", 3, 2, None, None),
            ("A", "d", "unreported", None, 1, 4, 4),
            ("A", "e", "new", 5, 0, None, None),
        ]
    )


def test_top_n_distinct_localities_ignores_duplicate_lines(run):
    lines = [
        f"A,{name},{population}" for name, population in zip("aabcdfe", "1987655")
    ] + ["A,g, 99"]
    assert run(ranking.top_n_distinct_localities, lines=lines * 3) == to_multiset(
        [("A", pos, name, 10 - pos) for pos, name in enumerate("abcde", 1)]
    )


@pytest.mark.parametrize("cut", [0, 3])
def test_merge_top_lists_is_independent_of_input_split(run, cut):
    entries = [
        ("c", 1),
        (None, 5),
        ("b", 5),
        None,
        ("x", None),
        ("b", 5),
        ("d", 1),
        ("a", 9),
    ]
    district_returns = [
        (0, None, entries[:cut]),
        (1, None, entries[cut:]),
        (2, "A", None),
    ]
    expected_entries = [("a", 9), ("b", 5), ("b", 5), (None, 5), ("c", 1)]
    assert run(
        ranking.merge_top_lists, district_returns=district_returns
    ) == to_multiset(
        [(None, pos, *entry) for pos, entry in enumerate(expected_entries, 1)]
    )
