"""Predefined queries that apply the corpus operators to the full tables in ``data_dir``.

Queries that can be expressed in SQL are followed by a constant with the DuckDB equivalent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, crc32

from tallyrank.llm.backoff import score_documents
from tallyrank.llm.classifier import train_classifier, with_scores
from tallyrank.llm.host_rules import apply_quality_rules
from tallyrank.llm.inputs import (
    BYTE_LEVEL_TOKENIZER,
    PIECE_VOCABULARY,
    read_table,
    get_tokenizer_path,
)
from tallyrank.llm.line_templates import find_boilerplate
from tallyrank.llm.mixing import plan_mix
from tallyrank.llm.near_duplicates import find_components
from tallyrank.llm.packing import tokenize_and_split, assign_sequences
from tallyrank.llm.token_counts import UnigramCounter, with_token_counts
from tallyrank.llm.tokenizing import ByteLevelEncoder
from tallyrank.operators.ordering import with_position

# The minimum score for a good-quality document, the weights assigned round-robin to sources, and
# the token id that ends a document in a packed sequence.
MIN_QUALITY = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
EOS_TOKEN_ID = 0

# Hold out a quarter of the labels from training to evaluate the classifier.
_HOLDOUT_CONDITION = "crc32(string(doc_id)) % 4 <=> 2"


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality rule metrics and whether it and its source pass."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"))


RULE_VERDICTS_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] lines
    FROM (FROM documents ORDER BY ALL)
),
windows AS (
    SELECT row_no, start, word || ' ' || lead(word, 1) OVER w || ' ' || lead(word, 2) OVER w
           || ' ' || lead(word, 3) OVER w || ' ' || lead(word, 4) OVER w AS five
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM split)
    WINDOW w AS (PARTITION BY row_no ORDER BY start)
),
repeats AS (
    SELECT row_no, count(DISTINCT start + step) AS covered
    FROM (FROM windows QUALIFY count(five) OVER (PARTITION BY row_no, five) > 1), range(5) r(step)
    GROUP BY row_no
),
measured AS (
    SELECT doc_id, source, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM split LEFT JOIN repeats USING (row_no)
),
hosts AS (
    SELECT source, count(*) AS n,
           count(*) FILTER (base_failed OR 100 * n_symbols > 10 * n_words
                            OR word_chars NOT BETWEEN 2 * n_words AND 12 * n_words) AS failed
    FROM measured WHERE source IS NOT NULL GROUP BY source
),
prior AS (
    SELECT avg(failed / n) AS mean,
           (var_samp(failed / n) / nullif(mean * (1 - mean), 0) - avg(1 / n))
               / nullif(1 - avg(1 / n), 0) AS correlation,
           IF(correlation > 0, least(greatest(1 / correlation - 1, 2), 1000), 1000) AS strength
    FROM hosts
),
rates AS (SELECT source, (failed + mean * strength) / (n + strength) AS host_rate FROM hosts, prior)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND coalesce(host_rate <= 0.5, true) AS kept, host_rate
FROM measured LEFT JOIN rates USING (source)
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document word usage for a data mix weighted by ``cycling_weights``."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, cycling_weights(docs)).usage()


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at an 85% similarity threshold."""
    return find_components(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using the standard SentencePiece vocabulary and scores."""
    counter = UnigramCounter.from_sentencepiece(get_tokenizer_path(PIECE_VOCABULARY))
    docs = read_table(spark, data_dir, "documents")
    return with_token_counts(docs, counter).select("doc_id", "n_tokens")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    return with_quality(read_table(spark, data_dir, "documents"), data_dir).selectExpr(
        "doc_id",
        f"{_HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {MIN_QUALITY}) AS predicted",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's location and checksum."""
    return assign_sequences(
        standard_pieces(read_table(spark, data_dir, "documents")).drop("ids")
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model of the corpus."""
    return score_documents(read_table(spark, data_dir, "documents"))


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents from each document's text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_boilerplate(docs).strip(docs)


def cycling_weights(docs: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` round-robin to sources sorted by code point, nulls last."""
    sources = with_position(
        docs.select("source").distinct(), [], [asc_nulls_last("source")]
    )
    weight = f"array{SOURCE_WEIGHTS}[int((pos - 1) % {len(SOURCE_WEIGHTS)})]"
    return sources.selectExpr("source", f"{weight} AS weight")


def with_quality(docs: DataFrame, data_dir: str) -> DataFrame:
    """Add a ``score`` from a classifier trained on the non-holdout labels in ``data_dir``."""
    spark = docs.sparkSession
    labels = read_table(spark, data_dir, "labels").filter(f"NOT ({_HOLDOUT_CONDITION})")
    return with_scores(
        docs, train_classifier(read_table(spark, data_dir, "documents"), labels)
    )


def standard_pieces(docs: DataFrame) -> DataFrame:
    """Run ``tokenize_and_split`` with the standard byte-level tokenizer and add ``ids_crc32``."""
    pieces = tokenize_and_split(
        docs, ByteLevelEncoder(get_tokenizer_path(BYTE_LEVEL_TOKENIZER)), EOS_TOKEN_ID
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))
