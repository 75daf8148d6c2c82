import math
from collections import Counter

import pytest

from tallyrank.llm import queries
from tallyrank.llm.backoff import score_documents
from tallyrank.llm.inputs import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, random_text, make_text_df, words_of
from tests.support import to_multiset, table

SMALL_VOCABULARY_ROWS = [(n, random_text(n, n % 40, vocabulary=14)) for n in range(200)]


def tokenize_lowercase(text):
    return tuple(words_of((text or "").encode().lower().decode()))


def count_ngrams(words, order):
    ngrams = [
        words[i : i + n] for n in range(1, order + 1) for i in range(len(words) - n + 1)
    ]
    return Counter(ngrams + [()] * len(words))


def reference_scores(rows, corpus=None, order=3, penalty=0.4):
    counts = Counter()
    for _, text in rows if corpus is None else corpus:
        counts.update(count_ngrams(tokenize_lowercase(text), order))
    for doc_id, text in rows:
        words, log_score, n_seen = tokenize_lowercase(text), 0.0, [0] * order
        held_out_counts = count_ngrams(words, order) if corpus is None else Counter()
        for end in range(1, len(words) + 1):
            ngram = words[max(end - order, 0) : end]
            while ngram and counts[ngram] == held_out_counts[ngram]:
                ngram, log_score = ngram[1:], log_score + math.log(penalty)
            count = counts[ngram] - held_out_counts[ngram] if ngram else 1
            log_score += math.log(
                count / max(counts[ngram[:-1]] - held_out_counts[ngram[:-1]], 1)
            )
            n_seen = [hits + (n < len(ngram)) for n, hits in enumerate(n_seen)]
        yield doc_id, len(words), log_score, (
            math.exp(-log_score / len(words)) if words else None
        ), n_seen


def assert_scores(result, expected):
    def sort_rows(rows):
        return sorted(rows, key=lambda row: (str(row[0]), row[1], row[4], row[2]))

    for actual_row, expected_row in zip(
        sort_rows(result.collect()), sort_rows(expected), strict=True
    ):
        assert (*actual_row[:2], actual_row[4]) == (*expected_row[:2], expected_row[4])
        assert actual_row[2:4] == (
            pytest.approx(expected_row[2:4], rel=1e-9)
            if actual_row.n_words
            else (0, None)
        )


def test_score_matches_manual_calculation(spark):
    corpus = table(spark, "text string", [("a b c",), ("a b d",), ("c d",)])
    (row,) = score_documents(make_text_df(spark, [(1, "A b c d z")]), corpus).collect()
    factors = [2 / 8, 2 / 2, 1 / 2, 0.4 * 1 / 2, 0.4**3 * 1 / 8]
    assert row.log_score == pytest.approx(math.log(math.prod(factors)))
    assert row.n_seen == [4, 3, 1]


@pytest.mark.parametrize("order", [1, 3, 5])
def test_leave_one_out_scores_match_reference(spark, order):
    rows = (
        SMALL_VOCABULARY_ROWS
        + EDGE_CASE_ROWS
        + [(7, "hot pair " * 20_000), (8, "HOT pair hot")]
    )
    assert_scores(
        score_documents(make_text_df(spark, rows), order=order),
        reference_scores(rows, None, order),
    )


@pytest.mark.parametrize(
    "corpus", [SMALL_VOCABULARY_ROWS[100:] + EDGE_CASE_ROWS, []], ids=["some", "empty"]
)
def test_scores_documents_against_separate_corpus(spark, corpus):
    rows = SMALL_VOCABULARY_ROWS[:120] + EDGE_CASE_ROWS[:8]
    result = score_documents(
        make_text_df(spark, rows), make_text_df(spark, corpus), penalty=0.25
    )
    assert_scores(result, reference_scores(rows, corpus, penalty=0.25))


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_handles_empty_input(spark, rows):
    expected = [(1, 0, 0.0, None, [0, 0, 0])] * len(rows)
    assert to_multiset(score_documents(make_text_df(spark, rows))) == to_multiset(
        expected
    )


def test_query_matches_reference(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert_scores(queries.backoff_scores(spark, sample_dir), reference_scores(rows))
