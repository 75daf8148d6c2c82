import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyrank.llm import queries
from tallyrank.llm.inputs import BYTE_LEVEL_TOKENIZER, read_table, get_tokenizer_path
from tallyrank.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    assign_sequences,
)
from tallyrank.llm.patterns import (
    enumerate_patterns,
    fit_repeats,
    plan_packing,
    round_repeats,
)
from tallyrank.llm.tokenizing import ByteLevelEncoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    preserves_conflicting_columns,
    make_text_df,
    with_conflicting_columns,
)
from tests.support import to_multiset, group_rows, table

FRAGMENTS = [
    *"a1.' \n\t\r\x1c\x85\u00a0\u2003\u3000à😀",
    "s",
    "the",
    "  ",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1
)


@pytest.fixture(scope="module")
def encoder():
    return ByteLevelEncoder(get_tokenizer_path(BYTE_LEVEL_TOKENIZER))


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def split_into_chunks(doc_id, token_ids, capacity):
    ends = range(len(token_ids), 0, -capacity)[::-1]
    for chunk_index, end in enumerate(ends):
        start = max(end - capacity, 0)
        yield doc_id, chunk_index, start, end - start, np.array(
            token_ids[start:end], "<u4"
        ).tobytes()


def validate_and_count_sequences(placements, capacity):
    """Validate (sequence, offset, length) placements and return the number of sequences.

    Each sequence must be filled contiguously and stay within ``capacity``.
    """
    sequences = group_rows(sorted(placements), lambda placement: placement[0])
    assert list(sequences) == list(range(len(sequences)))
    for chunks in sequences.values():
        sequence_length = 0
        for _, offset, length in chunks:
            assert offset == sequence_length
            sequence_length += length
        assert sequence_length <= capacity
    return len(sequences)


def extract_placements(rows):
    return [(row.sequence_id, row.offset, row.length) for row in rows]


@settings(deadline=None, database=None, max_examples=400)
@given(TEXTS)
def test_token_ids_match_tokenizers_library(encoder, library_ids, lines):
    token_ids, offsets = encoder.encode(pa.array(lines))
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == list(
        map(library_ids, lines)
    )


def test_encoder_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelEncoder(get_tokenizer_path("word_bpe_49k.json"))


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 50]), min_size=1, max_size=20))
def test_packing_plan_assigns_every_chunk(counts):
    histogram = np.array([0, *counts])
    lengths = np.repeat(np.arange(len(histogram)), histogram)
    sequence_ids, offsets = plan_packing(histogram).locate(np.arange(len(lengths)))
    validate_and_count_sequences(zip(sequence_ids, offsets, lengths), len(counts))


def test_pattern_packing_is_optimal_where_best_fit_is_not():
    # Best-fit packing would pair the length-4 chunks and use 7/6 as many sequences.
    histogram = np.bincount([4, 3, 3], minlength=11) * 6 * 10**10
    last_indices = np.array([histogram[3] - 1, histogram.sum() - 1])
    assert (
        plan_packing(histogram).locate(last_indices)[0].tolist() == [6 * 10**10 - 1] * 2
    )


def test_pattern_fit_leaves_few_chunks_unassigned():
    rng = np.random.default_rng(0)
    uniform_histogram = np.ones(129, np.int64)
    patterns = enumerate_patterns(uniform_histogram)
    assert np.all(patterns.sum(axis=1) == 128) and len(patterns) == round(131**2 / 12)
    histogram = np.bincount(rng.choice(patterns, 100_000).ravel()) * (
        np.arange(129) > 0
    )
    _, residual = round_repeats(patterns, fit_repeats(patterns, histogram), histogram)
    assert residual.min() >= 0 and residual.sum() < 0.01 * histogram.sum()


def test_edge_case_rows_round_trip_through_packing(spark, encoder, library_ids):
    rows = EDGE_CASE_ROWS + [(5, "a flood of copies")] * 500
    chunks_df = tokenize_and_split(
        make_text_df(spark, rows), encoder, end_id=9, capacity=64
    )
    packed_df = assign_sequences(
        with_conflicting_columns(chunks_df).selectExpr("*", "'old' AS offset"), 64
    )
    packed_rows = packed_df.collect()
    expected = [
        chunk
        for i, text in rows
        for chunk in split_into_chunks(i, [*library_ids(text), 9], 64)
    ]
    assert to_multiset([row[:5] for row in packed_rows]) == to_multiset(expected)
    assert preserves_conflicting_columns(packed_rows)

    sequences = assemble_sequences(packed_df).collect()
    assert len(sequences) == validate_and_count_sequences(
        extract_placements(packed_rows), 64
    )
    chunks_by_sequence = group_rows(
        sorted(packed_rows, key=lambda row: row.offset), lambda row: row.sequence_id
    )
    for sequence in sequences:
        assert sequence.ids == b"".join(
            row.ids for row in chunks_by_sequence[sequence.sequence_id]
        )
        assert sequence.doc_ids == [
            row.doc_id for row in chunks_by_sequence[sequence.sequence_id]
        ]


@pytest.mark.parametrize("length", [None, 0, 65])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(ValueError, match="length"):
        assign_sequences(table(spark, "length bigint", [(1,), (length,)]), 64)


def test_empty_input_returns_no_rows(spark, encoder):
    assert (
        assemble_sequences(
            assign_sequences(tokenize_and_split(make_text_df(spark, []), encoder, 0))
        ).collect()
        == []
    )


def test_packed_pieces_query_is_near_optimal(spark, sample_dir, library_ids):
    docs = read_table(spark, sample_dir, "documents").collect()
    chunks = [
        c
        for doc in docs
        for c in split_into_chunks(doc.doc_id, [*library_ids(doc.text), 0], 2048)
    ]
    result = queries.packed_pieces(spark, sample_dir).collect()
    assert to_multiset([row[:5] for row in result]) == to_multiset(
        [(*c[:4], zlib.crc32(c[4])) for c in chunks]
    )
    min_sequences = sum(row.length for row in result) / 2048
    assert (
        validate_and_count_sequences(extract_placements(result), 2048)
        <= 1.005 * min_sequences + 1
    )
