import itertools
import re

import pytest

from tallyrank.functions import text
from tests.support import LONG_MAX, LONG_MIN, make_lines_df, table


def evaluate(spark, expression, lines):
    return [row[0] for row in make_lines_df(spark, lines).select(expression).collect()]


def generate_short_lines(alphabet):
    return [
        "".join(c)
        for size in range(7)
        for c in itertools.product(alphabet, repeat=size)
    ]


def test_trim_blanks_strips_control_characters_but_not_unicode_spaces(spark):
    lines = ["\x00\t a b \x1f", "\xa0a\u2003", " \t ", "\x7fa", None]
    expected = ["a b", "\xa0a\u2003", "", "\x7fa", None]
    assert evaluate(spark, text.trim_blanks("line"), lines) == expected


def test_parse_long_accepts_signed_64_bit_integers(spark):
    cases = {
        "+7": 7,
        "-0": 0,
        "0" * 40 + "7": 7,
        str(LONG_MAX): LONG_MAX,
        str(LONG_MIN): LONG_MIN,
    }
    assert evaluate(spark, text.parse_long("line"), cases) == list(cases.values())


def test_parse_long_returns_null_for_malformed_or_out_of_range_input(spark):
    lines = [
        "",
        "+",
        "+-1",
        " 1",
        "1 ",
        "1\n",
        "1.0",
        "1e3",
        "1_0",
        "1L",
        "0x1",
        "١٢",
        None,
    ]
    lines += [str(LONG_MAX + 1), str(LONG_MIN - 1)]
    assert evaluate(spark, text.parse_long("line"), lines) == [None] * len(lines)


@pytest.mark.parametrize("skip_spaces", [False, True])
@pytest.mark.parametrize("delimiter", [",", "|", "\t", ".", "\\"])
def test_split_fields_matches_reference_on_all_short_lines(
    spark, delimiter, skip_spaces
):
    def reference_split(line):
        fields = re.split(re.escape(delimiter) + (" *" if skip_spaces else ""), line)
        while line and fields and not fields[-1]:
            fields.pop()
        return fields

    lines = generate_short_lines(f"{delimiter} a")
    split_expr = text.split_fields("line", delimiter, skip_spaces)
    assert evaluate(spark, split_expr, lines) == [
        reference_split(line) for line in lines
    ]


def test_split_at_most_keeps_remainder_in_last_field(spark):
    lines = generate_short_lines("| a")
    split_expr = text.split_at_most("line", 3, "|")
    assert evaluate(spark, split_expr, lines) == [line.split("|", 2) for line in lines]


@pytest.mark.parametrize("delimiter", ["", "::"])
def test_split_fields_requires_single_character_delimiter(spark, delimiter):
    with pytest.raises(ValueError, match="one character"):
        text.split_fields("line", delimiter)


def test_field_or_default_preserves_empty_strings(spark):
    df = table(
        spark, "f array<string>", [(["a", ""],), (["a"],), (["a", None],), (None,)]
    )
    results = df.select(text.field_or_default("f", 1, "?")).collect()
    assert [row[0] for row in results] == ["", "?", "?", "?"]


def test_format_record_does_not_skip_null_fields(spark):
    df = table(spark, "a string, b string, c bigint", [(None, "", -3)])
    assert (
        df.select(text.format_record(["a", "b", "c"], ", ")).first()[0] == "null, , -3"
    )
