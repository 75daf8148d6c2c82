"""Tests for boilerplate removal. All names, addresses and notices are synthetic."""

import random
import re
from collections import Counter, defaultdict
from operator import eq

import pytest

from tallyrank.llm import line_templates, queries
from tallyrank.llm.inputs import read_table
from tallyrank.llm.line_templates import ParseTreeConfig, find_boilerplate
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_random_words,
    preserves_conflicting_columns,
    random_text,
    make_text_df,
    words_of,
)
from tests.support import to_multiset


def reference_strip_templates(rows, config=ParseTreeConfig()):
    """Yield the expected rows after boilerplate removal, using an in-memory parse tree."""

    def parse_line(line):
        tokens = words_of(line)
        masked = [
            "<*>" if re.search(r"[0-9]|://|.@.", token) else token for token in tokens
        ]
        leaf = (len(tokens), *masked[: config.leading_tokens])
        return leaf, tuple(masked if set(masked) != {"<*>"} else tokens)

    def get_min_support(tokens):
        is_passage = len(tokens) > config.max_short_tokens
        return config.min_passage_documents if is_passage else config.min_documents

    def get_min_matches(pattern):
        min_by_percent = -(-len(pattern) * config.min_constant_percent // 100)
        return max(min_by_percent, min(len(pattern), config.min_constants))

    texts_by_pattern = defaultdict(set)
    support = Counter()
    for text in {text for _, text in rows if text}:
        for line in filter(words_of, text.split("\n")):
            texts_by_pattern[parse_line(line)].add(text)
    for (leaf, pattern), texts in texts_by_pattern.items():
        support.update(
            {(leaf, *indexed_token): len(texts) for indexed_token in enumerate(pattern)}
        )

    templates = {}
    texts_by_template = defaultdict(set)
    for (leaf, pattern), texts in texts_by_pattern.items():
        counts = [
            support[(leaf, *indexed_token)] for indexed_token in enumerate(pattern)
        ]
        pattern_support = sorted(counts)[-get_min_matches(pattern)]
        if pattern_support >= get_min_support(pattern):
            threshold = max(pattern_support / 2, get_min_support(pattern))
            templates[leaf, pattern] = tuple(
                t if n >= threshold else "<*>" for t, n in zip(pattern, counts)
            )
            texts_by_template[templates[leaf, pattern]] |= texts

    frequent_templates = defaultdict(set)
    for (leaf, _), template in templates.items():
        if len(texts_by_template[template]) >= get_min_support(template):
            frequent_templates[leaf].add(template)

    def is_boilerplate(leaf, pattern):
        return any(
            sum(map(eq, pattern, template)) >= get_min_matches(pattern)
            for template in frequent_templates[leaf]
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [x for x in lines if not is_boilerplate(*parse_line(x))]
        yield doc_id, text and "\n".join(retained_lines), len(lines) - len(
            retained_lines
        )


def test_removes_boilerplate_and_preserves_content(spark, without_python):
    passage = random_text("passage", 70)
    rare_line = "Only four documents have this line"

    def make_content(n):
        same_leaf = f"Posted by {random_text(f'leaf {n}', 6)}"
        return [
            random_text(n),
            "",
            f"{n} {n + 1}",
            same_leaf,
            *[rare_line] * 3 * (n < 4),
        ]

    def make_boilerplate(n):
        byline = f"Posted by {random_text(f'name {n}', 1)} in the forum on 2024-03-{n}"
        return [
            byline,
            f"{n} comments",
            f" Mail  u{'x' * n}@example.org\r",
            *[passage] * (n < 5),
        ]

    pages = [
        make_boilerplate(n)[:2] + make_content(n) + make_boilerplate(n)[2:]
        for n in range(20)
    ]
    rows = list(enumerate(map("\n".join, pages)))
    unchanged_rows = EDGE_CASE_ROWS + [
        (n, random_text("copied")) for n in range(100, 130)
    ]
    docs = make_text_df(spark, rows + unchanged_rows).selectExpr(
        "*", "'old' AS n_dropped_lines"
    )
    boilerplate = find_boilerplate(docs)
    result = without_python(boilerplate.strip(docs)).collect()

    expected = [
        (n, "\n".join(make_content(n)), len(make_boilerplate(n))) for n in range(20)
    ]
    expected += [(*row, 0) for row in unchanged_rows]
    assert to_multiset(
        [(row.doc_id, row.text, row.n_dropped_lines) for row in result]
    ) == to_multiset(expected)
    assert preserves_conflicting_columns(result)
    assert dict(boilerplate.templates.collect()) == {
        "Posted by <*> in the forum on <*>": 20,
        "<*> comments": 20,
        "Mail <*>": 20,
        passage: 5,
    }


def test_keep_first_preserves_template_in_lowest_id_document(spark):
    ids = [None, 9, 3, 4, 5, 6]
    docs = make_text_df(
        spark,
        [
            (doc_id, f"All rights reserved\n{random_text(str(doc_id))}")
            for doc_id in ids
        ],
    )
    result = find_boilerplate(docs, keep_first=True).strip(docs).collect()
    assert [row.doc_id for row in result if "rights" in row.text] == [3]


@pytest.mark.parametrize("keep_first", [False, True])
def test_passage_in_two_distinct_texts_is_boilerplate(spark, keep_first):
    passage = random_text("passage", 51)
    short_line = random_text("short", 50)
    duplicate_text = random_text("copied", 80)
    rows = [(n, f"{random_text(n)}\n{passage}\n{short_line}") for n in (1, 2)]
    unchanged_rows = [
        (3, duplicate_text),
        (4, duplicate_text),
        (5, f"{random_text(5)}\n{random_text(5)}"),
    ]
    docs = make_text_df(spark, rows + unchanged_rows).select("doc_id", "text")

    expected = [(n, f"{random_text(n)}\n{short_line}", 1) for n in (1, 2)]
    if keep_first:
        expected[0] = (*rows[0], 0)
    result = find_boilerplate(docs, keep_first=keep_first).strip(docs)
    assert to_multiset(result) == to_multiset(
        expected + [(*row, 0) for row in unchanged_rows]
    )


def test_support_counts_are_independent_of_leaf_size(spark, no_broadcasts, monkeypatch):
    monkeypatch.setattr(line_templates, "_LEAF_TOKENS", 150)
    rows = [(n, f"{random_text(n < 2)} {random_text(n, 1)}") for n in range(5)] + [
        (5, random_text("alone"))
    ]
    docs = make_text_df(spark, rows).select("doc_id", "text")
    expected = [*[(n, "", 1) for n in range(5)], (*rows[5], 0)]
    assert to_multiset(find_boilerplate(docs).strip(docs)) == to_multiset(expected)


def test_rare_variants_match_frequent_template(spark):
    def make_variant(positions):
        words = random_text("passage").split(" ")
        replacements = random_text(str(positions)).split(" ")
        return " ".join(
            replacements[i] if i in positions else word for i, word in enumerate(words)
        )

    notice = "Sent from my old phone in haste"
    other_notice = "Sent by my old phone in haste"
    decoy = "Sent by night mail phone or wire"
    frequent_lines = (
        [make_variant([])] * 12 + [notice] * 12 + [other_notice] * 6 + [decoy] * 7
    )
    # The last variant shares a block with the more frequent decoy, but only matches other_notice.
    variants = [
        make_variant([30]),
        make_variant(range(36, 60)),
        notice.replace("old", "new"),
        f"{other_notice}!",
    ]
    rows = [
        (n, f"{random_text(n)}\n{line}")
        for n, line in enumerate(frequent_lines + variants)
    ]
    unmatched_row = (99, make_variant(range(35, 60)))
    docs = make_text_df(spark, [*rows, unmatched_row]).select("doc_id", "text")

    boilerplate = find_boilerplate(docs)
    assert to_multiset(boilerplate.strip(docs)) == to_multiset(
        [*[(n, random_text(n), 1) for n, _ in rows], (*unmatched_row, 0)]
    )
    assert dict(boilerplate.templates.collect()) == {
        make_variant([]): 14,
        notice: 13,
        other_notice: 7,
        decoy: 7,
    }


def test_only_near_duplicates_retain_passages_from_original(spark, without_python):
    passage = random_text("passage", 100)
    ending = random_text("ending", 40)
    rows = [
        (1, f"{passage}\n{ending}"),
        (2, f"{passage}\n{replace_random_words(ending, 0)}"),
    ]
    docs = make_text_df(spark, [*rows, (3, f"{passage}\n{random_text(3)}")]).select(
        "doc_id", "text"
    )
    result = find_boilerplate(docs, keep_first=True, near_copy_percent=80).strip(docs)
    assert to_multiset(result) == to_multiset(
        [*[(*row, 0) for row in rows], (3, random_text(3), 1)]
    )


@pytest.mark.parametrize(
    "tree", [ParseTreeConfig(), ParseTreeConfig(1, 50, 2, 3)], ids=["standard", "loose"]
)
def test_leaves_with_many_patterns_match_reference(spark, no_broadcasts, tree):
    rng = random.Random(4)
    tokens = ["a", "b", "c", "d", "e", "7", "81", "f", "g"]

    def make_line():
        return " ".join(
            rng.choices(tokens, [40, 9, 5, 3, 2, 2, 2, 1, 1], k=rng.randrange(9))
        )

    rows = [(n, "\n".join(make_line() for _ in range(4))) for n in range(400)]
    docs = make_text_df(spark, rows).select("doc_id", "text")
    assert to_multiset(find_boilerplate(docs, tree).strip(docs)) == to_multiset(
        reference_strip_templates(rows, tree)
    )


def test_empty_input_has_no_templates(spark):
    boilerplate = find_boilerplate(make_text_df(spark, []))
    assert (
        boilerplate.templates.collect()
        == boilerplate.strip(make_text_df(spark, [])).collect()
        == []
    )


def test_query_matches_reference(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert to_multiset(queries.without_boilerplate(spark, sample_dir)) == to_multiset(
        reference_strip_templates(rows)
    )
