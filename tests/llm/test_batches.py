from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyrank.llm import varints
from tallyrank.llm.batches import (
    iter_batch_slices,
    split_before_separators,
    split_words,
)
from tests.llm.corpus import words_of

TEXTS = st.lists(
    st.text("aé😀 \t\n\x0b\x1c\u00a0\u3000", max_size=12), min_size=1, max_size=6
)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None)


def unpack_words(words):
    tokens = words.vocabulary.take(words.ids).to_pylist()
    return [tokens[start:stop] for start, stop in pairwise(words.bounds)]


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_split_words_matches_regex_tokenizer(texts):
    sliced = pa.array(["before", *texts])[1:]
    assert unpack_words(split_words(sliced)) == [words_of(text) for text in texts]


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_splits_are_lossless_and_never_follow_whitespace(texts):
    result = unpack_words(
        split_before_separators(pa.array(["before", *texts])[1:], b" \n")
    )
    assert ["".join(parts) for parts in result] == texts
    for left, right in (pair for parts in result for pair in pairwise(parts)):
        assert not left[-1].isspace() and right[0] in " \n"


def test_batch_slices_keep_oversized_texts_intact():
    texts = pa.array(["aa", "bb", "c" * 100, "", "dd"])
    assert [len(texts[batch_slice]) for batch_slice in iter_batch_slices(texts, 4)] == [
        2,
        1,
        2,
    ]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**63 - 1))))
def test_varints_round_trip_from_any_value_offset(values):
    data, offsets = varints.encode(np.array(values, np.int64))
    assert np.diff(offsets).tolist() == [
        max(-(-value.bit_length() // 7), 1) for value in values
    ]
    for i, offset in enumerate(offsets):
        assert varints.decode(data[offset:]).tolist() == values[i:]
