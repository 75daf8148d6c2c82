"""LEB128 varint encoding for arrays of non-negative integers. Most counts fit in one byte."""

import numpy as np

from tallyrank.llm.batches import sizes_to_offsets

_MORE, _BITS = 0x80, 7


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated LEB128 bytes of all values and the offsets delimiting each value."""
    byte_lengths = np.ones(len(values), np.uint8)
    for shift in range(_BITS, int(values.max(initial=0)).bit_length(), _BITS):
        byte_lengths += values >= 1 << shift
    offsets = sizes_to_offsets(byte_lengths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values >= _MORE
        data[positions] = values.astype(np.uint8) | has_more * np.uint8(_MORE)
        values = values[has_more] >> _BITS
        positions = positions[has_more] + 1
    return data, offsets


def decode(data: np.ndarray) -> np.ndarray:
    """Decode bytes produced by ``encode`` back into integers."""
    positions = np.flatnonzero(data < _MORE)
    values = data[positions].astype(np.int64)
    pending_idx = np.arange(len(positions))
    # Read each value backwards from its last byte. For the first value, index -1 wraps around to
    # the buffer's final byte, which has no continuation bit and so ends the read.
    while len(positions):
        has_more = data[positions - 1] >= _MORE
        pending_idx = pending_idx[has_more]
        positions = positions[has_more] - 1
        values[pending_idx] = values[pending_idx] << _BITS | data[positions] - _MORE
    return values
