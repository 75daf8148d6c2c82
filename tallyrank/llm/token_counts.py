"""Compute unigram tokenizer token counts without materializing the tokens.

An Aho-Corasick automaton finds the vocabulary pieces that end at each character, and the Viterbi
recurrence tracks only the best score and its token count.
"""

import math
import re
from collections.abc import Callable, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tallyrank.llm.batches import (
    MEGABYTE,
    sizes_to_offsets,
    map_text_batches,
    split_before_separators,
)

# The unknown-character penalty relative to the lowest piece score, and the space marker in pieces.
_UNKNOWN_PENALTY = 10.0
_SPACE_MARKER = "▁"
# Unicode noncharacters that replace out-of-vocabulary characters, keyed by UTF-8 byte length.
_PLACEHOLDERS = {1: "\ufdd0", 2: "\ufdd1", 3: "\ufdd2", 4: "\ufdd3"}


class UnigramCounter:
    """Counts the tokens in the highest-scoring segmentation of a text, given per-piece scores.

    Ties at a position go to the path with the longest last piece. With ``byte_fallback``, an
    unknown character counts as one token per UTF-8 byte; otherwise consecutive unknowns count as
    one token. These rules match SentencePiece and the ``tokenizers`` library. Scores are summed in
    double precision, as in ``tokenizers``. Control strings are treated as ordinary text.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        normalize: Callable[[str], str],
        byte_fallback: bool,
    ):
        pieces = {
            piece.replace(_SPACE_MARKER, " "): score for piece, score in scores.items()
        }
        alphabet = "".join(sorted(set().union(*pieces)))
        self._normalize = normalize
        self._foreign = re.compile(f"[^{re.escape(alphabet)}]")

        # Values are (length, score, token count). A count of 0 fuses consecutive unknowns.
        self._automaton = ahocorasick.Automaton()
        unknown_score = min(pieces.values()) - _UNKNOWN_PENALTY
        for size, char in [
            *[(_utf8_size(char), char) for char in alphabet],
            *_PLACEHOLDERS.items(),
        ]:
            self._automaton.add_word(
                char, (1, unknown_score, size if byte_fallback else 0)
            )
        for piece, score in pieces.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()

        # Split text only at boundaries that no piece or run of unknown characters can span.
        inner_chars = {
            b for piece in pieces for a, b in zip(piece, piece[1:]) if not a.isspace()
        }
        separators = [
            char
            for char in " \n"
            if char not in inner_chars and (byte_fallback or char in pieces)
        ]
        self._separators = "".join(separators).encode()

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramCounter":
        """Load the pieces, scores and normalizer from a SentencePiece model file.

        Other model types are also read as unigram vocabularies, so their counts reflect unigram
        segmentation rather than the model's own algorithm.
        """
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = range(model.get_piece_size())
        normal_ids = [
            i for i in ids if not any(is_special(i) for is_special in special_checks)
        ]
        scores = {model.id_to_piece(i): model.get_score(i) for i in normal_ids}
        return cls(
            scores, lambda text: model.normalize(text), any(map(model.is_byte, ids))
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text, segmenting each distinct word once per batch."""
        normalized = (
            self._normalize(text.as_py()).replace(_SPACE_MARKER, " ") for text in texts
        )
        words = split_before_separators(
            pa.array(normalized, pa.string()), self._separators
        )
        distinct_words = words.vocabulary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(self._viterbi, distinct_words), np.int32, len(distinct_words)
        )
        return pa.array(np.diff(sizes_to_offsets(counts[words.ids])[words.bounds]))

    def _viterbi(self, text: str) -> int:
        # Score and token count of the best path to each character. Index -1 is the initial state.
        scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * (len(text) + 1)
        unknown_run_end = None
        # Matches are ordered by end position, then by descending length.
        for end, (length, piece_score, num_tokens) in self._automaton.iter(
            self._foreign.sub(_get_placeholder, text)
        ):
            score = scores[end - length] + piece_score
            if score > scores[end]:
                if not num_tokens:
                    num_tokens = int(unknown_run_end != end - 1)
                    unknown_run_end = end
                scores[end], counts[end] = score, counts[end - length] + num_tokens
        return counts[len(text) - 1]


def _get_placeholder(unknown: re.Match) -> str:
    return _PLACEHOLDERS[_utf8_size(unknown[0])]


def _utf8_size(char: str) -> int:
    return len(char.replace(" ", _SPACE_MARKER).encode())


def with_token_counts(docs: DataFrame, counter: UnigramCounter) -> DataFrame:
    """Add or replace the ``n_tokens`` column without a shuffle.

    Null or empty text has 0 tokens. Duplicate rows are preserved, and empty input returns no rows.
    """
    return docs.withColumn(
        "n_tokens", map_text_batches(counter.count, "bigint", 32 * MEGABYTE)
    )
