"""Rule-based quality filtering at the document and host level.

If most of a host's documents fail the rules, its passing documents were likely produced the same
way. Each host's failure rate is shrunk towards a beta prior fitted to all hosts, so a few failures
cause a small host to be rejected only when failure rates vary widely between hosts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    when,
)

from tallyrank.functions.text import as_column
from tallyrank.llm.columns import (
    SHINGLE_WORDS,
    WORD_PATTERN,
    let,
    sanitize_text,
    window_hashes,
    words,
)
from tallyrank.llm.staging import join_lookup_with_counts, unpack_row
from tallyrank.sources.scratch import materialize, materialize_with_size

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Markup and decorative characters that are rare in prose.
_SYMBOL_PATTERN = "[#*$%&|<>]"
# Bounds on the prior's effective sample size, in documents.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 1000.0


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds for the quality rules. Percentages are relative to a document's word count.

    The first two define the base rules, which reject a document. The next two only contribute to
    its host's failure rate. A host is rejected if its smoothed failure rate exceeds ``max_host_rate``.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbol_percent: int = 10
    mean_word_length: tuple[int, int] = (2, 12)
    max_host_rate: float = 0.5

    def base_failed(self) -> Column:
        is_repetitive = f"100 * n_repeat_words > {self.max_repeat_percent} * n_words"
        return expr(f"n_words < {self.min_words} OR {is_repetitive}")

    def any_failed(self) -> Column:
        min_length, max_length = self.mean_word_length
        too_many_symbols = expr(
            f"100 * n_symbols > {self.max_symbol_percent} * n_words"
        )
        valid_word_length = expr(
            f"word_chars BETWEEN {min_length} * n_words AND {max_length} * n_words"
        )
        return self.base_failed() | too_many_symbols | ~valid_word_length


@dataclass(frozen=True)
class BetaPrior:
    """A beta distribution parameterized by ``mean`` and ``strength`` (alpha + beta)."""

    mean: float
    strength: float

    def shrink(self, failures: Column, trials: Column) -> Column:
        """Return the posterior mean of the failure rate."""
        return (failures + self.mean * self.strength) / (trials + self.strength)


def apply_quality_rules(
    docs: DataFrame,
    host_col: Column | str = "source",
    rules: RuleThresholds = RuleThresholds(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per document with the ``keep`` columns, ``METRIC_COLUMNS`` and rule results.

    ``base_failed`` is the document-level result, ``host_rate`` is the host's smoothed failure rate,
    and ``kept`` is true if both checks pass. Output columns replace ``keep`` columns of the same name.

    A null or empty text has no words and fails. A document with a null host is checked against the
    base rules only and has a null ``host_rate``. Duplicate rows are counted and preserved. Values
    exactly at a threshold pass. Empty input returns no rows.
    """
    packed_docs = docs.select(
        struct(*keep).alias("row"), as_column(host_col).alias("host"), "text"
    )
    doc_metrics = materialize(
        packed_docs.select("row", "host", inline(array(compute_text_metrics("text"))))
    )
    host_stats = materialize_with_size(
        doc_metrics.groupBy("host").agg(
            F.count("*").alias("n_rows"), count_if(rules.any_failed()).alias("n_failed")
        )
    )
    prior = fit_prior(host_stats.frame.filter("host IS NOT NULL"))
    host_rate = when(
        col("host").isNotNull(), prior.shrink(col("n_failed"), col("n_rows"))
    )
    return unpack_row(
        join_lookup_with_counts(doc_metrics, host_stats, ["host"]),
        **{name: col(name) for name in METRIC_COLUMNS},
        base_failed=rules.base_failed(),
        kept=~rules.base_failed()
        & coalesce(host_rate <= rules.max_host_rate, lit(True)),
        host_rate=host_rate,
    )


def fit_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit a beta prior to per-host ``n_failed`` and ``n_rows`` by the method of moments.

    Hosts are weighted equally so that the largest cannot dominate the prior (Kleinman, "Proportions
    with Extraneous Variance", 1973). If sampling noise explains all the variance between hosts, the
    prior has maximum strength.
    """
    failure_rate = "n_failed / n_rows"
    mean, variance, mean_inverse_size = host_stats.selectExpr(
        f"avg({failure_rate})", f"var_samp({failure_rate})", "avg(1 / n_rows)"
    ).first()
    if not variance or mean_inverse_size == 1:
        return BetaPrior(mean or 0.0, _MAX_STRENGTH)
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    strength = 1 / correlation - 1 if correlation > 0 else _MAX_STRENGTH
    return BetaPrior(mean, min(max(strength, _MIN_STRENGTH), _MAX_STRENGTH))


def extract_domain(url: Column | str) -> Column:
    """Return a URL's lowercase host without the ``www.`` prefix, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def compute_text_metrics(text: Column | str) -> Column:
    """Compute the ``METRIC_COLUMNS`` of a text as a struct.

    The fields count words, code points in words, symbols, non-blank lines that duplicate an earlier
    line, and words covered by a five-word n-gram that occurs more than once.
    """
    text = sanitize_text(text)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(tokens: Column) -> Column:
        values = [
            size(tokens),
            length(concat_ws("", tokens)),
            regexp_count(text, lit(_SYMBOL_PATTERN)),
            let(lines, _count_duplicates),
            let(window_hashes(tokens, SHINGLE_WORDS), _count_repeated_ngram_words),
        ]
        return struct(
            *[v.cast("bigint").alias(name) for name, v in zip(METRIC_COLUMNS, values)]
        )

    return let(words(text), build_metrics)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_ngram_words(hashes: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate n-grams adjacent, which keeps the cost at O(n log n) in text length.
    """

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                [get(ngrams, i + offset)["hash"] for offset in (-1, 1)]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        # Count each n-gram's words only up to the start of the next; the last one counts in full.
        word_counts = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(SHINGLE_WORDS)),
        )
        return aggregate(word_counts, lit(0), lambda acc, x: acc + x)

    indexed_hashes = transform(
        hashes, lambda h, i: struct(h.alias("hash"), i.alias("start"))
    )
    count = let(
        let(sort_array(indexed_hashes), find_duplicate_starts), count_covered_words
    )
    return when(_count_duplicates(hashes) > 0, count).otherwise(0)
