"""Split texts into passages and extract word distribution features for each."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyrank.llm.batches import (
    TokenizedTexts,
    sizes_to_offsets,
    offsets_to_group_ids,
    places,
    rolling_hashes,
    split_words,
)

PASSAGE_WORDS = 64

# Three word shape features: case, last character and character types. For each, a word's category
# is the first pattern it matches, or an extra fallback category if none match.
_WORD_SHAPE_PATTERNS = (
    (r"^\PL*$", r"^\P{Lu}*$", r"^\P{Ll}*$"),
    (r"\pL$", r"\pN$", r"\.$", r"[,;:]$", r"[!?]$"),
    (r"^[^\pL\pN]*$", r"\pN", r"""[^\pL\pM.,;:!?'"()-]"""),
)
_LENGTH_BIN_EDGES = (2, 3, 4, 6, 8, 11, 16)
_WORD_BUCKETS = 128
# A word is categorized by the longest of these n-grams that ends at it and also occurs earlier in
# the same text.
_NGRAM_SIZES = (1, 2, 5)


@dataclass(frozen=True)
class Bags:
    """Passage features by document: document ``d`` spans rows ``bounds[d] : bounds[d + 1]``."""

    features: np.ndarray
    bounds: np.ndarray

    def take(self, doc_idx: np.ndarray) -> "Bags":
        offsets = sizes_to_offsets(np.diff(self.bounds)[doc_idx])
        row_idx = self.bounds[doc_idx][offsets_to_group_ids(offsets)] + places(offsets)
        return Bags(self.features[row_idx], offsets)

    @staticmethod
    def concatenate(parts: list["Bags"]) -> "Bags":
        sizes = np.concatenate([np.diff(part.bounds) for part in parts])
        return Bags(
            np.concatenate([part.features for part in parts]), sizes_to_offsets(sizes)
        )


def extract_passage_features(texts: pa.Array) -> Bags:
    """Split each text evenly into passages of at most ``PASSAGE_WORDS`` words and featurize them.

    The features are the passage length and the fraction of its words in each category. A text
    with no words yields one empty passage.
    """
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    text_idx = offsets_to_group_ids(words.bounds)
    passage_counts = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
    offsets = sizes_to_offsets(passage_counts)
    passage_idx = (
        offsets[text_idx]
        + places(words.bounds) * passage_counts[text_idx] // word_counts[text_idx]
    )

    lengths = np.bincount(passage_idx, minlength=offsets[-1])[:, None]
    columns = [np.log1p(lengths) / np.log1p(PASSAGE_WORDS)]
    for categories, num_categories in _categorize_words(words, text_idx):
        counts = np.bincount(
            passage_idx * num_categories + categories,
            minlength=offsets[-1] * num_categories,
        )
        columns.append(counts.reshape(-1, num_categories) / np.maximum(lengths, 1))
    return Bags(np.hstack(columns, dtype=np.float32), offsets)


def _categorize_words(
    words: TokenizedTexts, text_idx: np.ndarray
) -> list[tuple[np.ndarray, int]]:
    """Return the per-word categories and the number of categories for each word feature."""
    hashes = words.vocabulary_hashes()
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    vocab_features = [
        *[
            (_first_match(words.vocabulary, patterns), len(patterns) + 1)
            for patterns in _WORD_SHAPE_PATTERNS
        ],
        (np.digitize(lengths, _LENGTH_BIN_EDGES), len(_LENGTH_BIN_EDGES) + 1),
        (hashes % _WORD_BUCKETS, _WORD_BUCKETS),
    ]
    repeats_previous = np.zeros(len(text_idx), bool)
    repeats_previous[1:] = (words.ids[1:] == words.ids[:-1]) & (
        text_idx[1:] == text_idx[:-1]
    )
    return [
        *[
            (categories.astype(np.uint8)[words.ids], num_categories)
            for categories, num_categories in vocab_features
        ],
        (repeats_previous, 2),
        (_count_repeated_ngrams(hashes[words.ids], text_idx), len(_NGRAM_SIZES) + 1),
    ]


def _first_match(vocabulary: pa.Array, patterns: tuple[str, ...]) -> np.ndarray:
    categories = np.full(len(vocabulary), len(patterns))
    unmatched = np.arange(len(vocabulary))
    for pattern_idx, pattern in enumerate(patterns):
        arrow_mask = pc.match_substring_regex(vocabulary.take(unmatched), pattern)
        matches = arrow_mask.to_numpy(zero_copy_only=False)
        categories[unmatched[matches]] = pattern_idx
        unmatched = unmatched[~matches]
    return categories


def _count_repeated_ngrams(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Count the n-grams ending at each word that occurred earlier in the same text."""
    salted_hashes = hashes + text_idx.astype(np.uint64)
    repeat_counts = np.zeros(len(hashes), np.uint8)
    for n in _NGRAM_SIZES:
        # Ids are assigned in order of first occurrence, so a new n-gram's id exceeds all prior ids.
        ngram_ids = (
            pa.array(rolling_hashes(salted_hashes, n))
            .dictionary_encode()
            .indices.to_numpy()
        )
        repeat_counts[n:] += ngram_ids[1:] <= np.maximum.accumulate(ngram_ids)[:-1]
    return repeat_counts
