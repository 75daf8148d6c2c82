import itertools
from collections import Counter

import pytest

from tallyrank.operators.spelling import find_unknown_states
from tallyrank.plans import quality, ranking
from tallyrank.plans.line_sql import STRICT_LINES_SQL
from tests.support import to_multiset, group_rows, run_sql, table


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (x != y)))
    return row[-1]


def brute_force_matches(states, canonical, max_edits=2):
    expected = []
    for state, count in Counter(states).items():
        if state not in canonical:
            distance, name = min(
                (edit_distance(state.lower(), c.lower()), c) for c in canonical
            )
            suggestion = (name, distance) if distance <= max_edits else (None, None)
            expected.append((state, count, *suggestion))
    return expected


def names(spark, values):
    return table(spark, "state string", [(value,) for value in values])


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_find_unknown_states_matches_brute_force(spark, max_edits):
    canonical = ["ö", "aÖ😀a", "Aa😀ö", "öööaa😀", "😀aö😀aöaa", "aaaaaaaaa"]
    states = [
        "".join(c) for size in range(8) for c in itertools.product("aÖ😀", repeat=size)
    ]
    result_df = find_unknown_states(
        names(spark, states), names(spark, canonical), max_edits
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_matches(states, canonical, max_edits)
    )


def test_reports_unknown_states_in_valid_lines(spark, either_join, data_dir):
    _, states = run_sql(data_dir, f"WITH {STRICT_LINES_SQL} SELECT state FROM valid")
    _, canonical = run_sql(data_dir, "SELECT state FROM state_divisions")
    expected = brute_force_matches(
        [row[0] for row in states], [row[0] for row in canonical]
    )
    assert to_multiset(quality.unknown_states(spark, data_dir)) == to_multiset(expected)


def test_top_n_groups_misspelled_states_under_corrected_name(spark, data_dir):
    select = "SELECT line_id, state, locality, population FROM valid"
    _, records = run_sql(
        data_dir, f"WITH {STRICT_LINES_SQL} {select} ORDER BY 4 DESC, line_id"
    )
    _, canonical = run_sql(data_dir, "SELECT state FROM state_divisions")
    unknown = brute_force_matches(
        [row[1] for row in records], [row[0] for row in canonical]
    )
    corrections = {
        state: suggestion for state, _, suggestion, _ in unknown if suggestion
    }
    expected = [
        (state, pos, *record)
        for state, group in group_rows(
            records, lambda row: corrections.get(row[1], row[1])
        ).items()
        for pos, record in enumerate(group[:5], 1)
    ]
    assert to_multiset(ranking.top_n_corrected_states(spark, data_dir)) == to_multiset(
        expected
    )
