"""Three policies for parsing ``state,locality,population`` lines.

They agree on well-formed lines and differ on malformed ones:

===================  ============  ===================  ================
Line                 strict        padded               min_fields
===================  ============  ===================  ================
outer whitespace     trimmed       kept                 kept
space after a comma  kept          skipped              kept
blank                skipped       kept                 dropped
under three fields   format error  filled with N/A, 0   dropped
over three fields    number error  extras ignored       extras ignored
unparseable number   number error  0                    0
===================  ============  ===================  ================

Every parser adds ``state``, ``locality`` and ``population`` to the input columns.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, col, get, inline, struct

from tallyrank.functions.text import (
    field_or_default,
    parse_long,
    split_at_most,
    split_fields,
    trim_blanks,
)
from tallyrank.records import (
    BLANK,
    FORMAT_ERROR,
    MISSING_TEXT,
    NUMBER_ERROR,
    OK,
    RECORD,
)


@dataclass(frozen=True)
class ParsePolicy:
    """A line splitter and a SQL predicate that selects valid rows from ``parse_record_fields``."""

    name: str
    split: Callable[[str, str], Column]
    accepts: str


STRICT = ParsePolicy(
    "strict",
    lambda line, delimiter: split_at_most(trim_blanks(line), len(RECORD), delimiter),
    accepts="__number IS NOT NULL",
)
PADDED = ParsePolicy(
    "padded",
    lambda line, delimiter: split_fields(line, delimiter, skip_spaces=True),
    accepts="true",
)
MIN_FIELDS = ParsePolicy(
    "min_fields", split_fields, accepts="__number_text IS NOT NULL"
)
POLICIES = (STRICT, PADDED, MIN_FIELDS)

DETAIL_COLUMNS = ("__field_count", "__number_text", "__number")


def parse_record_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Parse an array of fields into record columns, using defaults for missing values.

    Also adds ``DETAIL_COLUMNS`` for the caller to use and drop: the field count, the raw third
    field, and its parsed value or null.
    """
    number_text = get("__fields", 2)
    parsed_struct = struct(
        field_or_default("__fields", 0, MISSING_TEXT),
        field_or_default("__fields", 1, MISSING_TEXT),
        array_size("__fields"),
        number_text,
        parse_long(number_text),
    )
    # Predicate pushdown rewrites filters on derived columns in terms of the raw line, reparsing it
    # for every condition. A generator blocks the pushdown, hence this single-row inline.
    parsed_cols = inline(array(parsed_struct)).alias(
        "state", "locality", *DETAIL_COLUMNS
    )
    return (
        df.withColumn("__fields", fields)
        .drop(*RECORD, *DETAIL_COLUMNS)
        .select("*", parsed_cols)
        .withColumn("population", F.expr("coalesce(__number, 0)"))
        .drop("__fields")
    )


def parse(
    lines: DataFrame, policy: ParsePolicy, line: str = "line", delimiter: str = ","
) -> DataFrame:
    """Parse lines into record columns, keeping only the lines that ``policy`` accepts."""
    return (
        parse_record_fields(lines, policy.split(line, delimiter))
        .filter(policy.accepts)
        .drop(*DETAIL_COLUMNS)
    )


def classify_lines(
    lines: DataFrame, line: str = "line", delimiter: str = ","
) -> DataFrame:
    """Parse every line with the strict policy and add its ``status``.

    The record columns are null unless the status is ``ok``. For number errors, ``bad_value`` holds
    the raw third field.
    """
    status_expr = f"""
        CASE WHEN __number IS NOT NULL THEN '{OK}'
             WHEN __number_text IS NOT NULL THEN '{NUMBER_ERROR}'
             WHEN __field_count > 1 OR (__field_count = 1 AND state != '') THEN '{FORMAT_ERROR}'
             ELSE '{BLANK}' END
    """
    column_exprs = {name: f"IF(__number IS NULL, NULL, {name})" for name in RECORD}
    column_exprs |= {
        "status": status_expr,
        "bad_value": "IF(__number IS NULL, __number_text, NULL)",
    }
    return (
        parse_record_fields(lines, STRICT.split(line, delimiter))
        .withColumns({name: F.expr(expr) for name, expr in column_exprs.items()})
        .drop(*DETAIL_COLUMNS)
    )


def rejected_lines(
    lines: DataFrame, line: str = "line", delimiter: str = ","
) -> DataFrame:
    """Return the lines that ``classify_lines`` marks as format errors or number errors."""
    is_error = f"status IN ('{FORMAT_ERROR}', '{NUMBER_ERROR}')"
    return classify_lines(lines, line, delimiter).filter(is_error).drop(*RECORD)


def drop_blank_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Trim the lines and remove those left empty."""
    return lines.withColumn(line, trim_blanks(line)).filter(col(line) != "")


def parse_with_defaults(df: DataFrame, fields_col: str) -> DataFrame:
    """Parse each field array into a record, using ``N/A`` and 0 for missing or invalid values."""
    return parse_record_fields(df, col(fields_col)).drop(*DETAIL_COLUMNS)
