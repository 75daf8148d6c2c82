"""Plan sequence packing using only the length histogram.

A *pattern* is up to three lengths that fill a sequence exactly. Non-negative least squares finds
the repeat counts that best match the histogram (Krell et al., "Efficient Sequence Packing without
Cross-contamination", 2021). The counts are rounded, and the remaining pieces are packed with
best-fit decreasing. Runtime and plan size depend on the capacity, not on the number of pieces:
there are about ``capacity ** 2 / 12`` patterns, or 350,000 for 2,048 tokens.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallyrank.llm.batches import sizes_to_offsets

_UPDATES = 100


@dataclass(frozen=True)
class PackingPlan:
    """Maps each piece's zero-based position, in length order, to a sequence and an offset.

    The pieces of run ``r`` start at position ``starts[r]``. They are assigned to consecutive
    sequences starting at ``sequences[r]``, each at offset ``offsets[r]``.
    """

    starts: np.ndarray
    sequences: np.ndarray
    offsets: np.ndarray

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's sequence id and its offset within that sequence."""
        run_idx = np.searchsorted(self.starts, positions, side="right") - 1
        return (
            self.sequences[run_idx] + positions - self.starts[run_idx],
            self.offsets[run_idx],
        )


def plan_packing(histogram: np.ndarray) -> PackingPlan:
    """Build a packing plan for ``histogram[n]`` pieces of each length ``n``.

    Lengths range from 1 to the capacity, which is the histogram's last index.
    """
    patterns = enumerate_patterns(histogram)
    repeats, remaining = round_repeats(
        patterns, fit_repeats(patterns, histogram), histogram
    )

    pattern_idx, slot = np.nonzero((patterns > 0) & (repeats > 0)[:, None])
    offsets = np.cumsum(patterns, axis=1) - patterns
    first_seq_ids = sizes_to_offsets(repeats)
    pattern_runs = [
        patterns[pattern_idx, slot],
        repeats[pattern_idx],
        first_seq_ids[pattern_idx],
        offsets[pattern_idx, slot],
    ]
    best_fit_runs = np.array(
        list(best_fit_decreasing(remaining, int(first_seq_ids[-1]))), np.int64
    ).reshape(-1, 4)
    runs = np.hstack([pattern_runs, best_fit_runs.T])
    _, counts, sequences, offsets = runs[:, np.argsort(runs[0], kind="stable")]
    return PackingPlan(sizes_to_offsets(counts)[:-1], sequences, offsets)


def enumerate_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all patterns of observed lengths, each row sorted descending and zero-padded."""
    capacity = len(histogram) - 1
    is_present = np.append(True, histogram[1:] > 0)
    lengths, patterns = np.flatnonzero(is_present), []
    for shortest in lengths[lengths <= capacity // 3]:
        middle = lengths[
            (shortest <= lengths) & (lengths <= (capacity - shortest) // 2)
        ]
        longest = capacity - shortest - middle
        patterns.append(
            np.stack(np.broadcast_arrays(longest, middle, shortest), 1)[
                is_present[longest]
            ]
        )
    return np.concatenate(patterns)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by weighted non-negative least squares.

    Errors are weighted by inverse count so that a very common length does not dominate the fit.
    Multiplicative updates (Daube-Witherspoon and Muehllehner, 1986) reduce the error at every step
    and need only the three entries of each pattern, so no design matrix is built.
    """
    slots = np.ascontiguousarray(patterns.T)
    weights = np.append(0, 1 / np.maximum(histogram[1:], 1))
    target, repeats = (weights * histogram)[slots].sum(axis=0), np.ones(len(patterns))
    for _ in range(_UPDATES):
        fitted_counts = sum(
            np.bincount(lengths, repeats, len(histogram)) for lengths in slots
        )
        repeats *= target / (weights * fitted_counts)[slots].sum(axis=0)
    return repeats


def round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return integer repeat counts capped by the available pieces, and the residual histogram.

    Rounding error carries over to the next pattern, so small fractional counts still accumulate.
    """
    rounded = np.diff(np.rint(np.cumsum(repeats)), prepend=0).astype(np.int64)
    remaining = histogram.tolist()
    nonzero_idx = np.flatnonzero(rounded)
    for i, pattern in zip(nonzero_idx, patterns[nonzero_idx].tolist()):
        lengths = [length for length in pattern if length]
        rounded[i] = min(
            rounded[i], *[remaining[n] // lengths.count(n) for n in lengths]
        )
        for length in lengths:
            remaining[length] -= int(rounded[i])
    return rounded, np.array(remaining)


def best_fit_decreasing(
    histogram: np.ndarray, next_seq_id: int = 0
) -> Iterator[tuple[int, int, int, int]]:
    """Pack with best-fit decreasing, yielding runs of (length, count, first sequence id, offset).

    Sequence ids start at ``next_seq_id``. Sequences with identical layouts are filled as a group.
    """
    capacity = len(histogram) - 1
    # Sorted list of (free space, first sequence id, number of sequences), one entry per group.
    groups: list[tuple[int, int, int]] = []
    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            best_fit_idx = bisect_left(groups, (length, 0, 0))
            if best_fit_idx < len(groups):
                free_space, first_seq_id, group_size = groups.pop(best_fit_idx)
            else:
                free_space = capacity
                first_seq_id = next_seq_id
                group_size = max(remaining // (capacity // length), 1)
                next_seq_id += group_size
            num_assigned = min(group_size, max(remaining // (free_space // length), 1))
            yield length, num_assigned, first_seq_id, capacity - free_space
            remaining -= num_assigned
            if free_space > length:
                insort(groups, (free_space - length, first_seq_id, num_assigned))
            if group_size > num_assigned:
                insort(
                    groups,
                    (
                        free_space,
                        first_seq_id + num_assigned,
                        group_size - num_assigned,
                    ),
                )
