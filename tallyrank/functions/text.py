"""Trimming, splitting, number parsing and formatting for delimited lines.

Spark's closest built-ins each differ from the line format in a way that changes results: ``trim``
leaves tabs, ``split`` keeps trailing empty fields, ``try_cast`` accepts padded numbers and
``concat_ws`` skips nulls.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    regexp_replace,
    rtrim,
    split,
    substring,
    when,
)

# Space and every control character below it.
_TRIM_CHARS = "".join(map(chr, range(0x21)))
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def trim_blanks(text: Column | str) -> Column:
    """Strip characters up to U+0020 from both ends. Other Unicode whitespace is preserved."""
    text = as_column(text)
    # Most values need no trimming, and checking the first and last bytes is far cheaper than btrim.
    is_trimmed = (text >= "!") & (substring(text.cast("binary"), -1, 1) >= b"!")
    return when(is_trimmed, text).otherwise(btrim(text, lit(_TRIM_CHARS)))


def parse_long(text: Column | str) -> Column:
    """Parse optionally signed ASCII digits as a bigint. Return null if invalid or out of range."""
    text = as_column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def split_at_most(line: Column | str, max_fields: int, delimiter: str = ",") -> Column:
    """Split into at most ``max_fields`` fields; the last one contains the rest of the line."""
    return split(line, _literal_pattern(delimiter), max_fields)


def split_fields(
    line: Column | str, delimiter: str = ",", skip_spaces: bool = False
) -> Column:
    """Split on every delimiter, even inside quotes, and drop trailing empty fields.

    An empty line yields one empty field, while a line containing only delimiters yields none.
    With ``skip_spaces``, spaces after a delimiter are treated as part of the delimiter.
    """
    line = as_column(line)
    pattern = _literal_pattern(delimiter)
    if skip_spaces:
        normalized_line = regexp_replace(line, f"(?<={pattern}) +", "")
        line = when(line.contains(delimiter + " "), normalized_line).otherwise(line)
    trimmed_line = rtrim(line, lit(delimiter))
    return (
        when(~line.endswith(delimiter), split(line, pattern))
        .when(trimmed_line == "", array())
        .otherwise(split(trimmed_line, pattern))
    )


def field_or_default(fields: Column | str, index: int, default: str) -> Column:
    """Return the field at a zero-based index, or ``default`` if it is missing or null."""
    return coalesce(get(fields, index), lit(default))


def format_record(columns: Sequence[Column | str], separator: str = ",") -> Column:
    """Concatenate values without quoting, writing nulls as ``null`` to preserve field positions."""
    null_literal = lit("null")
    string_columns = [
        coalesce(as_column(column).cast("string"), null_literal) for column in columns
    ]
    return concat_ws(separator, *string_columns)


def _literal_pattern(delimiter: str) -> str:
    if len(delimiter) != 1:
        raise ValueError(f"a delimiter is one character, got {delimiter!r}")
    return re.escape(delimiter)
