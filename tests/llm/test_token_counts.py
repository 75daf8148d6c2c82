import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tallyrank.llm import queries
from tallyrank.llm.inputs import PIECE_VOCABULARY, read_table, get_tokenizer_path
from tallyrank.llm.token_counts import UnigramCounter, with_token_counts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    preserves_conflicting_columns,
    random_text,
    make_text_df,
)
from tests.support import to_multiset

BYTE_PIECES = [f"<0x{byte:02X}>" for byte in range(256)]
# Appending these bytes to a serialized SentencePiece model sets its type to unigram.
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def counter():
    return UnigramCounter.from_sentencepiece(get_tokenizer_path(PIECE_VOCABULARY))


@pytest.fixture(scope="module")
def library_count():
    """Return a reference token counter using ``tokenizers`` with the same vocabulary and scores."""
    model = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_VOCABULARY))
    vocab = [
        (model.id_to_piece(i), model.get_score(i))
        for i in range(model.get_piece_size())
    ]
    unigram = Unigram(vocab, model.unk_id(), byte_fallback=True)
    return lambda text: len(unigram.tokenize(model.normalize(text or "")))


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_ties_and_unknown_characters_match_tokenizers_library(byte_fallback):
    rng = random.Random(3)
    for _ in range(300):
        pieces = {
            "".join(rng.choices("aab▁\né", k=rng.randint(1, 4))) for _ in range(12)
        }
        scores = {piece: -float(rng.randint(1, 3)) for piece in sorted(pieces)}
        fallback_vocab = [(piece, -1.0) for piece in ["<unk>", *BYTE_PIECES]]
        unigram = Unigram([*fallback_vocab, *scores.items()], 0, byte_fallback)
        lines = [
            "".join(rng.choices("aaab▁▁\né😀\ufdd0", k=rng.randrange(30)))
            for _ in range(20)
        ]
        actual = UnigramCounter(scores, str, byte_fallback).count(pa.array(lines))
        assert actual.to_pylist() == [len(unigram.tokenize(line)) for line in lines]


def test_token_counts_match_sentencepiece(counter):
    model = (
        Path(get_tokenizer_path(PIECE_VOCABULARY)).read_bytes() + UNIGRAM_MODEL_OVERRIDE
    )
    lines = [random_text(n, 20) for n in range(200)] + [
        "<s> <0x41> <unk></s>",
        "naïve 漢字 😀",
        "",
    ]
    expected = map(len, SentencePieceProcessor(model_proto=model).encode(lines))
    assert counter.count(pa.array(lines)).to_pylist() == list(expected)


def test_with_token_counts_handles_edge_cases(spark, counter, library_count):
    docs_df = make_text_df(spark, EDGE_CASE_ROWS).selectExpr("*", "'old' AS n_tokens")
    result = with_token_counts(docs_df, counter).collect()
    expected = [(doc_id, text, library_count(text)) for doc_id, text in EDGE_CASE_ROWS]
    assert to_multiset(
        [(row.doc_id, row.text, row.n_tokens) for row in result]
    ) == to_multiset(expected)
    assert preserves_conflicting_columns(result)
    assert with_token_counts(make_text_df(spark, []), counter).collect() == []


def test_token_counts_query_matches_tokenizers_library(
    spark, sample_dir, library_count
):
    docs = read_table(spark, sample_dir, "documents").collect()
    expected = [(doc.doc_id, library_count(doc.text)) for doc in docs]
    assert to_multiset(queries.token_counts(spark, sample_dir)) == to_multiset(expected)
