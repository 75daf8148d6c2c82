"""Column expressions for text processing and row hashing. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    lpad,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    transform,
    unhex,
    when,
    xxhash64,
)

from tallyrank.functions.text import as_column

# Words are separated by ASCII whitespace only.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5


def sanitize_text(text: Column | str) -> Column:
    """Replace malformed UTF-8 with U+FFFD and null with an empty string."""
    return coalesce(make_valid_utf8(as_column(text)), lit(""))


def words(text: Column | str) -> Column:
    """Split a text into an array of words, preserving order."""
    return regexp_extract_all(sanitize_text(text), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in a text."""
    return size(words(text)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Without this binding, an expression referenced in a lambda is re-evaluated for every array element.
    """
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def indices(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def window_hashes(tokens: Column, window_size: int) -> Column:
    """Return a 64-bit hash of each sliding window of ``window_size`` tokens, in order."""

    def hash_windows(bound_tokens: Column) -> Column:
        starts = indices(size(bound_tokens) - (window_size - 1))
        return transform(
            starts,
            lambda start: xxhash64(
                *[bound_tokens[start + i] for i in range(window_size)]
            ),
        )

    return let(tokens, hash_windows)


def digest(*values: Column) -> Column:
    """Hash values of any type into a non-null 16-byte key that distinguishes null from empty."""
    parts = [
        part for value in values for part in (value.isNull(), value.cast("string"))
    ]
    hex_hashes = [lpad(F.hex(xxhash64(lit(seed), *parts)), 16, "0") for seed in (0, 1)]
    return coalesce(unhex(concat(*hex_hashes)), lit(b""))
