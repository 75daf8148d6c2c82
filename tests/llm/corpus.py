"""Synthetic test documents and pure-Python reference tokenization and shingling."""

import random
import re

from tests.support import table

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
TEXT_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "pos",
        "size",
        "count",
        "n_rows",
        "host",
        "line",
        "node",
        "root",
        "block",
    ),
    *(
        "dropped",
        "spans",
        "whole",
        "lane",
        "draw",
        "bytes",
        "part",
        "__lane",
        "__key_0",
        "a.b c",
    ),
)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(words):
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def random_text(seed, n_words=60, vocabulary=50_000):
    """Generate a line of random words without digits, deterministic for a given seed."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits=1):
    """Replace ``n_edits`` randomly chosen words in ``text`` with new random words."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = random_text(f"{seed} {i}", 1, 10**9)
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " one\ttwo\x0bthree\x0cfour\r\n",
    "no\u00a0break\u2003nor\x1chere\u0085 a\x00b \u00a0 \u3000\n\u2028 end  ",
    "Émile émile ÉMILE 😀 😀😀 漢字 e\u0301 it's I'LL 1234,5",
    "x" * 5000,
    random_text("long", 30_000),
]
# All edge-case texts, plus null ids, a duplicate id with different texts, and a duplicate row.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 1000),
    (None, random_text("first without id")),
    (None, random_text("second without id")),
    (None, None),
    (2000, random_text("one id")),
    (2000, random_text("same id")),
    (2**63 - 1, random_text("twice")),
    (2**63 - 1, random_text("twice")),
]


def make_text_df(spark, rows):
    """Create a (doc_id, text) DataFrame with extra columns to test for name collisions."""
    return with_conflicting_columns(table(spark, TEXT_SCHEMA, rows))


def with_conflicting_columns(df):
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS])


def preserves_conflicting_columns(rows):
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
