"""Shingling, MinHash signatures, and clustering of similar sets within a single task."""

import math
from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyrank.llm.batches import (
    sizes_to_offsets,
    find_run_offsets,
    rolling_hashes,
    split_words,
)
from tallyrank.llm.columns import SHINGLE_WORDS


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking sets whose Jaccard similarity is at least ``min_percent``.

    ``coordinates`` is the signature length. ``miss_rate`` bounds the false negative probability
    for a pair exactly at the threshold; more similar pairs are missed far less often.
    """

    min_percent: int = 85
    coordinates: int = 64
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100 or self.min_matches() < 1:
            raise ValueError(f"no signature can find the links of {self}")

    def min_matches(self) -> int:
        """Return the highest threshold on matching coordinates that satisfies ``miss_rate``."""
        n, p = self.coordinates, self.min_percent / 100
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(
            miss_prob <= self.miss_rate for miss_prob in accumulate(binomial_pmf)
        )


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Return the distinct five-word shingles of each text as sorted 64-bit hashes.

    ASCII letters are lowercased. A shorter text yields one shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = words.vocabulary_hashes()[words.ids]
    window_hashes = rolling_hashes(hashes, SHINGLE_WORDS)
    sets = []
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start < SHINGLE_WORDS:
            sets.append(rolling_hashes(hashes[start:stop], max(stop - start, 1)))
        else:
            sorted_hashes = np.sort(window_hashes[start : stop - SHINGLE_WORDS + 1])
            sets.append(sorted_hashes[find_run_offsets(sorted_hashes)[:-1]])
    return sets


def compute_signatures(sets: list[np.ndarray], n_coordinates: int) -> np.ndarray:
    """Return one MinHash signature row per set. Empty sets get all zeros."""
    sizes = np.array([len(shingles) for shingles in sets])
    elements = np.concatenate(sets)
    non_empty = np.flatnonzero(sizes)
    offsets = sizes_to_offsets(sizes)[non_empty]
    signatures = np.zeros((len(sets), n_coordinates), np.uint64)
    for coordinate in range(n_coordinates):
        multiplier = np.uint64(xxhash.xxh3_64_intdigest(b"", seed=coordinate) | 1)
        signatures[non_empty, coordinate] = np.minimum.reduceat(
            elements * multiplier, offsets
        )
    return signatures.view(np.int64)


def merge_linked_members(
    members: pa.Table,
    labels: np.ndarray,
    split_index: int,
    min_matches: int,
    min_percent: int,
) -> np.ndarray:
    """Merge the ``labels`` of linked members, giving each connected component its lowest label.

    ``members`` has the columns ``text``, ``signature`` and ``prefix``. A member's candidates are
    the union of its prefix terms' posting lists, excluding those already in its component. Other
    posting lists are never scanned: their collisions are counted by comparing signatures.

    If ``split_index`` is positive, members before it are only compared with those at or after it.
    """
    sets = shingle_sets(members["text"].combine_chunks())
    sizes = np.array([len(shingles) for shingles in sets])
    encoded = pa.array(np.concatenate(sets)).dictionary_encode()
    shingle_ids = np.split(encoded.indices.to_numpy(), sizes_to_offsets(sizes)[1:-1])
    signatures = pc.list_flatten(members["signature"]).to_numpy().reshape(len(sets), -1)
    prefixes = members["prefix"].to_pylist()

    postings = defaultdict(list)
    shingle_mask = np.zeros(len(encoded.dictionary), bool)
    labels = labels.copy()
    for member, prefix in enumerate(prefixes):
        if member >= split_index:
            candidates = np.fromiter(
                set().union(*[postings[term] for term in prefix]), np.int64
            )
            candidates = candidates[labels[candidates] != labels[member]]
            candidates = candidates[
                (signatures[candidates] == signatures[member]).sum(axis=1)
                >= min_matches
            ]
            shingle_mask[shingle_ids[member]] = True
            overlaps = np.array(
                [
                    np.count_nonzero(shingle_mask.take(shingle_ids[i]))
                    for i in candidates
                ]
            )
            shingle_mask[shingle_ids[member]] = False
            linked = candidates[
                100 * overlaps
                >= min_percent * (sizes[candidates] + sizes[member] - overlaps)
            ]
            labels_to_merge = labels[np.append(linked, member)]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        if member < split_index or not split_index:
            for term in prefix:
                postings[term].append(member)
    return labels
