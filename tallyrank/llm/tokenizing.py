"""Byte-level BPE tokenization that encodes each distinct word once per batch."""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyrank.llm.batches import (
    to_byte_buffer,
    sizes_to_offsets,
    split_before_separators,
)

_WORDS_PER_CALL = 1000


class ByteLevelEncoder:
    """Matches ``Tokenizer.encode(text, add_special_tokens=False).ids``, several times faster.

    Byte-level tokens never span a word and the whitespace after it. A text can therefore be
    encoded by concatenating the ids of its words, each including its leading whitespace.
    """

    def __init__(self, path: str, special_tokens: Sequence[str] = ()):
        self.tokenizer = tokenizer = Tokenizer.from_file(path)
        tokenizer.add_special_tokens(
            [AddedToken(token, normalized=False) for token in special_tokens]
        )
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder()
        if (
            not isinstance(pre_tokenizer, ByteLevel)
            or pre_tokenizer.add_prefix_space
            or not pre_tokenizer.use_regex
            or tokenizer.normalizer is not None
            or any(
                t.lstrip or t.rstrip or re.search(r"\s", t.content)
                for t in added_tokens.values()
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Vocabulary entries use one character per byte; added tokens are stored as literal text.
        sizes = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        self._token_bytes = np.array(
            [sizes.get(n, 0) for n in range(max(sizes) + 1)], np.int32
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        words = split_before_separators(texts, b" \n")
        data, byte_offsets = to_byte_buffer(words.vocabulary)
        # Encode distinct words in concatenated chunks. Split before a text's first word and after
        # its last: missing leading or extra trailing whitespace could merge them with a neighbor.
        non_empty_idx = np.flatnonzero(np.diff(words.bounds))
        first_words = words.ids[words.bounds[non_empty_idx]]
        last_words = words.ids[words.bounds[non_empty_idx + 1] - 1]
        chunk_starts = np.arange(0, len(words.vocabulary), _WORDS_PER_CALL)
        split_offsets = byte_offsets[
            np.unique(
                np.r_[chunk_starts, first_words, last_words + 1, len(words.vocabulary)]
            )
        ]
        encoded = [
            self._ids(chunk.tobytes().decode())
            for chunk in np.split(data, split_offsets[1:-1])
        ]

        ids = np.concatenate(encoded)
        id_offsets = np.searchsorted(self.offsets(ids), byte_offsets)
        ids_by_word = pa.LargeListArray.from_arrays(id_offsets, ids).take(words.ids)
        return (
            ids_by_word.values.to_numpy(),
            ids_by_word.offsets.to_numpy()[words.bounds],
        )

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Return the byte offsets delimiting each token in the original UTF-8 text."""
        return sizes_to_offsets(self._token_bytes[ids])

    def decode(self, ids: np.ndarray) -> str:
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.uint32)
