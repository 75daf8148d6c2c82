"""FracMinHash fingerprints, which keep every shingle hash below a fixed fraction of the hash range.

Sketch size scales with text length, and each shingle is sampled consistently across texts. Sketches
can therefore be merged by union and, unlike fixed-size sketches, can estimate the containment of a
short text in a very long one (Broder, "On the Resemblance and Containment of Documents", 1997).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    array_union,
    col,
    concat_ws,
    count,
    explode,
    explode_outer,
    greatest,
    lit,
    lpad,
    monotonically_increasing_id,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from tallyrank.llm.columns import SHINGLE_WORDS, let, window_hashes, words
from tallyrank.llm.staging import unpack_row, pack_row
from tallyrank.operators.skew import join_lookup
from tallyrank.sources.scratch import materialize, materialize_with_size

SAMPLE_FRACTION = 1 / 8

_HASH_RANGE = 2**63


def sketch(text: Column | str, fraction: float = SAMPLE_FRACTION) -> Column:
    """Return the sorted, distinct five-word shingle hashes in the lowest ``fraction`` of the hash range.

    A text with fewer than five words is a single shingle. The sketch is empty if the text is null
    or has no words, and may be empty for a short text. Sketches can only be compared or merged if
    they use the same fraction.
    """
    return _build_sketch(_shingle_hashes(text), _hash_threshold(fraction))


def fingerprint(text: Column | str, fraction: float = SAMPLE_FRACTION) -> Column:
    """Return the ``sketch`` of a text, falling back to its minimum shingle hash if that is empty.

    The fallback prevents unrelated short texts from matching. The result is empty only if the text
    is null or has no words.
    """
    threshold = _hash_threshold(fraction)

    def sample_hashes(hashes: Column) -> Column:
        return let(
            greatest(array_min(hashes), threshold),
            lambda max_hash: _build_sketch(hashes, max_hash),
        )

    return let(_shingle_hashes(text), sample_hashes)


def merge(left: Column, right: Column) -> Column:
    """Return the sorted union of two sketches."""
    return sort_array(array_union(left, right))


def containment(query: Column, reference: Column) -> Column:
    """Estimate from two sketches the fraction of ``query`` shingles that occur in ``reference``.

    An empty ``query`` is uninformative: it scores 1 if ``reference`` is also empty, and 0 otherwise.
    """
    overlap_ratio = size(array_intersect(query, reference)) / size(query)
    return when(size(query) > 0, overlap_ratio).otherwise(
        (size(reference) == 0).cast("double")
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Serialize a sketch as a string with 16 hexadecimal digits per hash."""
    return concat_ws("", transform(hashes, lambda h: lpad(F.hex(h), 16, "0")))


def compare_texts(
    df: DataFrame, other_cols: Sequence[str], fraction: float = SAMPLE_FRACTION
) -> DataFrame:
    """Add the ``fingerprint`` of ``text`` and compare it with each text column in ``other_cols``.

    For each column, adds its fingerprint as ``<name>_fingerprint`` and the containment of ``text``
    in it as ``near_<name>``, replacing existing columns with those names. Rows are processed
    independently, without a shuffle, so duplicates are preserved and empty input returns no rows.
    """
    fingerprints = [fingerprint(name, fraction) for name in ("text", *other_cols)]
    sketches = df.select(
        pack_row(),
        *[column.alias(f"sketch_{i}") for i, column in enumerate(fingerprints)],
    )
    query, *references = map(col, sketches.columns[1:])
    outputs = {"fingerprint": sketch_to_hex(query)}
    for name, reference in zip(other_cols, references):
        outputs |= {
            f"{name}_fingerprint": sketch_to_hex(reference),
            f"near_{name}": containment(query, reference),
        }
    return unpack_row(sketches, **outputs)


def estimate_corpus_containment(
    docs: DataFrame, corpus: DataFrame, fraction: float = SAMPLE_FRACTION
) -> DataFrame:
    """Estimate the containment of each document in a corpus of any size.

    Returns ``doc_id``, ``n_hashes`` and ``containment`` for every row of ``docs``. ``containment``
    is null if the sketch is empty. The merged corpus sketch is stored as one row per hash.
    """
    corpus_hashes = corpus.select(
        explode(sketch("text", fraction)).alias("hash")
    ).distinct()
    corpus_lookup = materialize_with_size(corpus_hashes.withColumn("known", lit(True)))
    sketches = materialize(
        docs.select(
            monotonically_increasing_id().alias("row_no"),
            "doc_id",
            sketch("text", fraction).alias("sketch"),
        )
    )
    doc_hashes = sketches.select(
        "row_no", "doc_id", explode_outer("sketch").alias("hash")
    )
    return (
        join_lookup(doc_hashes, corpus_lookup, ["hash"], "left")
        .groupBy("row_no", "doc_id")
        .agg(count("hash").alias("n_hashes"), count("known").alias("n_known"))
        .selectExpr(
            "doc_id", "n_hashes", "try_divide(n_known, n_hashes) AS containment"
        )
    )


def _hash_threshold(fraction: float) -> Column:
    if not 0 < fraction <= 1:
        raise ValueError(f"a fraction is above 0 and at most 1, got {fraction}")
    return lit(int(fraction * _HASH_RANGE) - 1)


def _shingle_hashes(text: Column | str) -> Column:
    def hash_shingles(tokens: Column) -> Column:
        is_short = size(tokens).between(1, SHINGLE_WORDS - 1)
        full_text_hash = array(xxhash64(tokens))
        return when(is_short, full_text_hash).otherwise(
            window_hashes(tokens, SHINGLE_WORDS)
        )

    return transform(
        let(words(text), hash_shingles), lambda h: shiftrightunsigned(h, 1)
    )


def _build_sketch(hashes: Column, max_hash: Column) -> Column:
    return sort_array(array_distinct(F.filter(hashes, lambda h: h <= max_hash)))
