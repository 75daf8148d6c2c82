"""Recover records that the standard policies reject due to other delimiters or quoted fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    get,
    length,
    lit,
    regexp_extract,
    replace,
    substring,
    when,
)

from tallyrank.functions.text import parse_long, split_at_most, trim_blanks
from tallyrank.operators.parsing import DETAIL_COLUMNS, STRICT, parse_record_fields
from tallyrank.operators.skew import join_lookup
from tallyrank.records import RECORD
from tallyrank.sources.scratch import materialize_with_size

# Delimiters used by the reporting offices, with the default first.
DELIMITERS = (",", ";", "|", "\t")

# A field is either quoted, with inner quotes doubled, or unquoted. Possessive quantifiers keep
# matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_QUOTED_LINE_PATTERN = rf"\A{_FIELD_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN}\z"


def parse_by_batch_delimiter(
    lines: DataFrame, delimiters: Sequence[str] = DELIMITERS
) -> DataFrame:
    """Parse each ``batch_id`` strictly, using the ``delimiter`` that yields the most valid lines.

    Ties go to the earlier delimiter. The lookup holds only batches that do not use the first one,
    which usually keeps it small enough to broadcast and avoids shuffling the lines.
    """
    trimmed = lines.withColumn("__text", trim_blanks("line"))
    text = col("__text")
    delimiter_index = expr("coalesce(__choice, 0)")
    splits = [split_at_most(text, len(RECORD), delimiter) for delimiter in delimiters]

    valid_counts = [
        count(when(text.contains(delimiter), parse_long(get(fields, 2))))
        for delimiter, fields in zip(delimiters, splits)
    ]
    overrides = (
        trimmed.groupBy("batch_id")
        .agg(array(*valid_counts).alias("valid"))
        .selectExpr(
            "batch_id", "int(array_position(valid, array_max(valid))) - 1 AS __choice"
        )
        .filter("__choice > 0")
    )

    joined = join_lookup(
        trimmed, materialize_with_size(overrides), ["batch_id"], "left"
    )
    fields = coalesce(
        *[when(delimiter_index == i, split) for i, split in enumerate(splits)]
    )
    return (
        parse_record_fields(joined, fields)
        .filter(STRICT.accepts)
        .withColumn("delimiter", get(lit(list(delimiters)), delimiter_index))
        .drop("__text", "__choice", *DETAIL_COLUMNS)
    )


def recover_quoted(lines: DataFrame) -> DataFrame:
    """Parse records from lines that use CSV quoting, such as ``A,"Upper, Lower",12``.

    After trimming, a line must have exactly three unquoted or fully quoted fields, and the third
    must be a number. Lines without a double quote are left to the standard policies.
    """
    text = trim_blanks("line")
    raw_cols = [f"__field_{group}" for group in (1, 2, 3)]
    extracted = lines.filter(col("line").contains('"')).withColumns(
        {
            name: regexp_extract(text, _QUOTED_LINE_PATTERN, group)
            for group, name in enumerate(raw_cols, 1)
        }
    )
    fields = array(*[_unquote(col(name)) for name in raw_cols])
    return (
        parse_record_fields(extracted, fields)
        .filter(STRICT.accepts)
        .drop(*raw_cols, *DETAIL_COLUMNS)
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
