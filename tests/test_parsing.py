from datetime import date

import pytest

from tallyrank.operators import recovery
from tallyrank.operators.parsing import (
    MIN_FIELDS,
    PADDED,
    STRICT,
    classify_lines,
    parse,
)
from tallyrank.operators.quality import parse_metrics
from tallyrank.operators.schema import check_schema
from tallyrank.operators.tables import row_counts
from tallyrank.records import RECORD
from tests.support import make_lines_df, table

# Synthetic lines with their expected results under the strict, padded and min_fields policies.
DIRTY_LINES = [
    ("A,x,10", ("A", "x", 10), ("A", "x", 10), ("A", "x", 10)),
    ("", "blank", ("", "N/A", 0), None),
    (" \t ", "blank", (" \t ", "N/A", 0), None),
    ("A", "format_error", ("A", "N/A", 0), None),
    ("A,x", "format_error", ("A", "x", 0), None),
    ("A,x,", "number_error", ("A", "x", 0), None),
    ("A,x,(X)", "number_error", ("A", "x", 0), ("A", "x", 0)),
    ("A, x, 10", "number_error", ("A", "x", 10), ("A", " x", 0)),
    ("A,x,10,extra", "number_error", ("A", "x", 10), ("A", "x", 10)),
    ("A,x,10,", "number_error", ("A", "x", 10), ("A", "x", 10)),
    ("  A,x,10\t", ("A", "x", 10), ("  A", "x", 0), ("  A", "x", 0)),
    (",,", "number_error", ("N/A", "N/A", 0), None),
    ("A,,10", ("A", "", 10), ("A", "", 10), ("A", "", 10)),
    (",x,10", ("", "x", 10), ("", "x", 10), ("", "x", 10)),
    ("A,x,+7", ("A", "x", 7), ("A", "x", 7), ("A", "x", 7)),
    ("A,x,-7", ("A", "x", -7), ("A", "x", -7), ("A", "x", -7)),
    ("A,x,1.5", "number_error", ("A", "x", 0), ("A", "x", 0)),
    ("A,x,9223372036854775808", "number_error", ("A", "x", 0), ("A", "x", 0)),
    ('A,"x,y",10', "number_error", ("A", '"x', 0), ("A", '"x', 0)),
    (
        "state,city,population",
        "number_error",
        ("state", "city", 0),
        ("state", "city", 0),
    ),
]


@pytest.fixture
def dirty(spark):
    return make_lines_df(spark, [case[0] for case in DIRTY_LINES])


def records_by_id(parsed_df):
    return {
        row[0]: tuple(row[1:]) for row in parsed_df.select("line_id", *RECORD).collect()
    }


@pytest.mark.parametrize(
    ("policy", "column"), [(STRICT, 1), (PADDED, 2), (MIN_FIELDS, 3)]
)
def test_policies_on_dirty_lines(dirty, policy, column):
    outcomes = enumerate(case[column] for case in DIRTY_LINES)
    expected = {i: outcome for i, outcome in outcomes if isinstance(outcome, tuple)}
    assert records_by_id(parse(dirty, policy)) == expected


def test_classify_lines_reports_error_type(dirty):
    for row in classify_lines(dirty).collect():
        outcome = DIRTY_LINES[row.line_id][1]
        assert row.status == ("ok" if isinstance(outcome, tuple) else outcome)
        assert (row.population is not None) == (row.status == "ok")
        assert row.bad_value == (
            row.line.split(",", 2)[2] if outcome == "number_error" else None
        )


def test_null_line_is_classified_as_blank(spark):
    assert classify_lines(make_lines_df(spark, [None])).first().status == "blank"


def test_successful_records_include_number_errors(dirty):
    assert parse_metrics(dirty).first().asDict() == {
        "number_errors": 10,
        "format_errors": 2,
        "successful_records": 16,
        "parsed_records": 6,
    }


@pytest.mark.parametrize("policy", [STRICT, PADDED, MIN_FIELDS])
def test_parse_with_custom_column_and_delimiter_preserves_input_columns(spark, policy):
    lines_df = table(spark, "raw string, number int, `a.b` int", [("A|x,y|3", 1, 2)])
    parsed_df = parse(lines_df, policy, line="raw", delimiter="|")
    assert parsed_df.columns == ["raw", "number", "a.b", *RECORD]
    assert parsed_df.first() == ("A|x,y|3", 1, 2, "A", "x,y", 3)


def test_very_long_lines_are_not_truncated(spark):
    name = "é" * 300_000
    lines_df = make_lines_df(spark, [f"A,{name},5", "A,x,5" + ", " * 300_000 + "end"])
    assert records_by_id(parse(lines_df, PADDED)) == {
        0: ("A", name, 5),
        1: ("A", "x", 5),
    }


def test_recovers_only_well_formed_quoted_lines(spark):
    cases = {
        ' A,"x, y",1\t': ("A", "x, y", 1),
        '"","""","+2"': ("", '"', 2),
        'A,"x\\",3': ("A", "x\\", 3),
        'A,"' + '""' * 100_000 + '",4': ("A", '"' * 100_000, 4),
        'A, "x",5': None,
        'A,"x"y,6': None,
        'A,x"y,7': None,
        'A,"x,8': None,
        'A,"x","1,000"': None,
        'A,"x",9,': None,
        "A,x,10": None,
    }
    expected = {i: record for i, record in enumerate(cases.values()) if record}
    assert (
        records_by_id(recovery.recover_quoted(make_lines_df(spark, cases))) == expected
    )


def test_batch_uses_most_common_delimiter_with_ties_broken_by_candidate_order(spark):
    lines = [
        (1, "A|x|1"),
        (1, "A|y|2"),
        (1, "A,z,3"),
        (2, "B|x|4"),
        (2, "B;y;5"),
        (3, "none"),
    ]
    parsed_df = recovery.parse_by_batch_delimiter(
        table(spark, "batch_id int, line string", lines)
    )
    actual = sorted(parsed_df.select("population", "delimiter").collect())
    assert actual == [(1, "|"), (2, "|"), (5, ";")]


def test_check_schema_validates_against_custom_schema(spark):
    cases = [
        (["7", "2024-02-29", "1.5"], None),
        (["7", None, None], None),
        ([None, "2024-02-29", "1.5"], "id is null"),
        (["300", "2024-02-29", "1.5"], "id is not a tinyint"),
        ([" 7", "2024-02-29", "1.5"], "id is not a tinyint"),
        (["7", "2023-02-29", "x"], "day is not a date"),
        (["7"], "expected 3 fields"),
        (None, "expected 3 fields"),
    ]
    df = table(spark, "cells array<string>, expected string", cases)
    results = check_schema(
        df, "cells", "id tinyint not null, day date, area double"
    ).collect()
    assert [row.problem for row in results] == [row.expected for row in results]
    assert (results[0].id, results[0].day, results[0].area) == (
        7,
        date(2024, 2, 29),
        1.5,
    )


def test_row_counts_include_duplicates_nulls_and_empty_tables(spark):
    pairs_df = table(spark, "a string, b string", [(None, None)] * 2)
    tables = {"pairs": pairs_df, "none": spark.range(0)}
    assert dict(row_counts(tables).collect()) == {"pairs": 2, "none": 0}
