"""Vectorized tokenization and hashing for Arrow batches of text."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tallyrank.llm.columns import sanitize_text

MEGABYTE = 2**20

# Odd constants from the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIXER = np.uint64(0xBF58476D1CE4E5B9)
# The last UTF-8 byte of each whitespace character. Unicode has no whitespace above U+3000.
_WHITESPACE_LAST_BYTES = [
    char.encode()[-1] for char in map(chr, range(0x3001)) if char.isspace()
]


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of dictionary-encoded words. Text ``t`` maps to ``ids[bounds[t] : bounds[t + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        encoded = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )


def map_text_batches(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = 2 * MEGABYTE,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF.

    ``func`` receives non-null texts, in chunks defined by ``iter_batch_slices``.
    """

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_batch_slices(texts, max_bytes)]
        )

    return arrow_udf(apply_in_chunks, return_type)(sanitize_text("text"))


def iter_batch_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield contiguous slices of ``texts``, each exceeding ``max_bytes`` by at most one text."""
    _, offsets = to_byte_buffer(texts)
    split_points = np.flatnonzero(np.diff(offsets[:-1] // max_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    )


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, along with its value offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    # Leading or trailing whitespace produces an empty token.
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(non_empty).dictionary_encode()
    offsets = sizes_to_offsets(non_empty)[
        sizes_to_offsets(pc.list_value_length(token_lists).to_numpy())
    ]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_before_separators(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Split texts losslessly into words that retain their leading whitespace.

    Splits occur before a byte in ``separators``, and never directly after any whitespace character.
    """
    data, text_offsets = to_byte_buffer(texts)
    all_bytes = np.arange(256)
    can_start = np.isin(all_bytes, list(separators))
    can_end = ~np.isin(all_bytes, _WHITESPACE_LAST_BYTES)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = can_start[data[1:]] & can_end[data[:-1]]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    encoded = to_binary_array(data, word_offsets).dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.string())
    return TokenizedTexts(
        vocabulary,
        encoded.indices.to_numpy(),
        np.searchsorted(word_offsets, text_offsets),
    )


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes, indexed by start position."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    combined = np.full(n_windows, _GOLDEN)
    for offset in range(window_size):
        combined += hashes[offset : offset + n_windows]
        combined *= _MIXER
        combined ^= combined >> np.uint64(32)
    return combined


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group id of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def places(offsets: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)
