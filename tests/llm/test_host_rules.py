import random
from collections import Counter

import duckdb
import pytest

from tallyrank.llm import queries
from tallyrank.llm.host_rules import (
    METRIC_COLUMNS,
    extract_domain,
    fit_prior,
    apply_quality_rules,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import to_multiset, table


def reference_text_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_reference(spark, without_python):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "#\n", "a\n", " \n", "😀|\r\n"]
    repetitive_rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(80)))) for i in range(200)
    ]
    rows = [(doc_id, text, None) for doc_id, text in repetitive_rows + EDGE_CASE_ROWS]
    docs = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows)).selectExpr(
        "*", "0 AS kept"
    )
    result = without_python(apply_quality_rules(docs, keep=["*"])).collect()
    assert to_multiset([row[:3] for row in result]) == to_multiset(rows)
    assert preserves_conflicting_columns(result)
    for row in result:
        assert tuple(row[name] for name in METRIC_COLUMNS) == reference_text_metrics(
            row.text
        )
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert (row.kept, row.host_rate) == (not row.base_failed, None)


def test_values_at_threshold_pass(spark):
    repeated_text = "a b c d e x a b c d e "
    texts = [
        random_text(0, 9),
        random_text(0, 10),
        repeated_text + random_text(0, 38),
        repeated_text + random_text(0, 39),
    ]
    docs = table(
        spark, DOCUMENT_SCHEMA, [(i, text, "a") for i, text in enumerate(texts)]
    )
    assert [row.kept for row in sorted(apply_quality_rules(docs).collect())] == [
        False,
        True,
    ] * 2


def test_drops_hosts_with_high_failure_rate_unless_sample_is_small(spark, either_join):
    hosts = {f"good {n}": (40, n) for n in range(8)} | {
        "farm": (60, 50),
        "unlucky": (3, 2),
    }
    rows = [
        (None, "junk" if i < n_failed else random_text(i), host)
        for host, (n_docs, n_failed) in (hosts | {None: (20, 19)}).items()
        for i in range(n_docs)
    ]
    result = apply_quality_rules(
        table(spark, DOCUMENT_SCHEMA, rows), keep=["source"]
    ).collect()
    retained_counts = Counter(row.source for row in result if row.kept)
    assert retained_counts == {f"good {n}": 40 - n for n in range(8)} | {
        "unlucky": 1,
        None: 1,
    }


def test_fit_prior_recovers_beta_parameters(spark):
    rng = random.Random(2)
    samples = [(rng.randrange(1, 60), rng.betavariate(3, 12)) for _ in range(5000)]
    hosts = [(n, sum(rng.random() < rate for _ in range(n))) for n, rate in samples]
    prior = fit_prior(
        table(spark, "n_rows bigint, n_failed bigint", [*hosts, (10**9, 10**9)])
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 15), rel=0.15)


def test_extracts_normalized_domain(spark):
    urls = [
        "https://WWW.Example.org:8080/a?b",
        "http://m.example.org",
        "not a url",
        None,
    ]
    result = (
        table(spark, "url string", zip(urls)).select(extract_domain("url")).collect()
    )
    assert [row[0] for row in result] == ["example.org", "m.example.org", None, None]


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(table(spark, DOCUMENT_SCHEMA, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.RULE_VERDICTS_SQL).fetchall()
    assert to_multiset(queries.rule_verdicts(spark, sample_dir)) == to_multiset(
        expected
    )
