"""Detect resent batches: exact, truncated or extended duplicates of an earlier batch."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, count, desc, expr, lit, xxhash64

from tallyrank.operators.ordering import with_position
from tallyrank.operators.parsing import STRICT, parse
from tallyrank.operators.skew import (
    hot_keys_from_counts,
    detect_hot_keys,
    join_lookup,
    join_null_safe,
    join_skewed,
    lane,
)
from tallyrank.operators.top_n import first_per_group
from tallyrank.records import RECORD
from tallyrank.sources.scratch import Sized, materialize, materialize_with_size

MIN_SHARED_RECORDS = 3
MIN_OVERLAP_RATIO = Fraction(4, 5)

# Records are identified by a 128-bit hash, stored as two 64-bit columns.
_RECORD_KEY = ["high", "low"]


def find_resent_batches(
    lines: DataFrame,
    min_shared: int = MIN_SHARED_RECORDS,
    min_ratio: Fraction = MIN_OVERLAP_RATIO,
) -> DataFrame:
    """Pair each resent batch with its earlier match of largest overlap, the earliest on ties.

    Batches are ordered by their first ``received_at``, then by id. Two batches match if they share
    at least ``min_shared`` distinct valid records and at least ``min_ratio`` of the smaller batch.

    Batches with identical records are deduplicated first, so exact copies add no pairwise
    comparisons.
    """
    hashes = [
        xxhash64(lit(seed), *RECORD).alias(key) for seed, key in enumerate(_RECORD_KEY)
    ]
    records = materialize(parse(lines, STRICT).select("batch_id", *hashes).distinct())
    batches = materialize(
        records.groupBy("batch_id")
        .agg(
            expr("count(*) AS size"),
            expr("array(bit_xor(high), bit_xor(low)) AS content"),
        )
        .filter(f"size >= {min_shared}")
        .join(
            lines.groupBy("batch_id").agg(expr("min(received_at) AS received")),
            "batch_id",
        )
        .selectExpr("content", "struct(received, batch_id, size) AS batch")
    )
    originals = materialize_with_size(
        batches.groupBy("content").agg(expr("min(batch) AS batch"))
    )
    batch_sizes = batches.select("batch.batch_id", "batch.size")
    hot_batches = materialize_with_size(hot_keys_from_counts(batch_sizes, "size"))

    def get_min_overlap(size_col: str) -> Column:
        ratio_threshold = (
            f"({size_col} * {min_ratio.numerator} - 1) DIV {min_ratio.denominator} + 1"
        )
        return expr(f"greatest({ratio_threshold}, {min_shared})")

    matches = (
        _compute_batch_overlaps(
            records, originals, hot_batches, get_min_overlap("batch.size")
        )
        .filter(col("shared") >= get_min_overlap("smaller.size"))
        .selectExpr(
            "greatest(smaller, larger) batch",
            "least(smaller, larger) earlier",
            "shared",
        )
    )
    best_matches = first_per_group(matches, ["batch"], [desc("shared"), "earlier"])
    match_lookup = originals.frame.join(
        best_matches, "batch", "left"
    ).withColumnRenamed("batch", "original")
    # An exact copy matches its original, unless an even earlier batch also has all its records.
    use_best_match = "batch = original OR shared = batch.size"
    return (
        join_lookup(batches, materialize_with_size(match_lookup), ["content"])
        .selectExpr("*", f"IF({use_best_match}, earlier, original) AS source")
        .filter("source IS NOT NULL")
        .selectExpr(
            "batch.batch_id",
            "source.batch_id AS earlier_batch_id",
            f"IF({use_best_match}, shared, batch.size) AS shared_records",
            "batch.size AS record_count",
            "source.size AS earlier_record_count",
        )
    )


def _compute_batch_overlaps(
    records: DataFrame, batches: Sized, hot_batches: Sized, min_overlap: Column
) -> DataFrame:
    """Count the ``shared`` records of each candidate pair of ``smaller`` and ``larger`` batches.

    Uses prefix filtering: a pair that reaches ``min_overlap`` must share one of the smaller batch's
    rarest records (Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins in Data
    Cleaning", 2006). Very frequent records thus yield no candidates unless a batch has few others.
    """
    batch_lookup = batches.bounding(batches.frame.selectExpr("batch.batch_id", "batch"))
    batch_records = join_lookup(records, batch_lookup, ["batch_id"], hot=hot_batches)
    shared = materialize(
        _find_shared_records(
            batch_records, detect_hot_keys(records, _RECORD_KEY), hot_batches
        )
    )
    # Rank only the batches with enough shared records to be the smaller side of a pair.
    eligible = materialize(shared.filter(col("may_share") >= min_overlap))
    ranked = with_position(eligible, ["batch_id"], [desc("holders"), *_RECORD_KEY])

    smaller_records = eligible.selectExpr(*_RECORD_KEY, "batch AS smaller")
    larger_records = shared.selectExpr(*_RECORD_KEY, "batch AS larger")
    prefixes = ranked.filter(col("pos") >= min_overlap).selectExpr(
        *_RECORD_KEY, "batch AS smaller"
    )
    candidate_pairs = (
        join_skewed(larger_records, prefixes, _RECORD_KEY)
        .filter("(smaller.size, smaller.batch_id) < (larger.size, larger.batch_id)")
        .select("smaller", "larger")
        .distinct()
    )
    return (
        join_lookup(
            smaller_records, materialize_with_size(candidate_pairs), ["smaller"]
        )
        .select("*", "larger.batch_id")
        .join(shared, [*_RECORD_KEY, "batch_id"], "left_semi")
        .groupBy("smaller", "larger")
        .agg(expr("count(*) AS shared"))
    )


def _find_shared_records(
    batch_records: DataFrame, hot_records: Sized, hot_batches: Sized
) -> DataFrame:
    """Return the records that appear in multiple batches.

    ``holders`` is the number of batches containing the record; for a hot record it is estimated
    from one salt bucket and is at least 2. ``may_share`` is an upper bound on the batch's overlap;
    for a hot batch it is the batch size. Both affect only candidate generation, never the result.

    The output is partitioned by batch, so a later join can spread a record across salt buckets.
    """
    shared = (
        _with_salted_counts(batch_records, _RECORD_KEY, hot_records)
        .selectExpr(*batch_records.columns, "in_lane * lanes AS holders")
        .filter("holders > 1")
    )
    by_batch = _with_salted_counts(shared, ["batch_id"], hot_batches)
    return by_batch.selectExpr(
        *shared.columns, "IF(lanes = 1, in_lane, batch.size) AS may_share"
    )


def _with_salted_counts(
    df: DataFrame, keys: Sequence[str], hot_keys: Sized
) -> DataFrame:
    """Add ``lanes`` (salt buckets per key, 1 unless hot) and ``in_lane`` (rows in the bucket)."""
    if hot_keys.rows == 0:
        num_buckets, partition_cols = lit(1), keys
    else:
        num_buckets = expr("coalesce(__lanes, 1)")
        partition_cols = [*keys, "__lane"]
        joined = join_null_safe(
            df, broadcast(hot_keys.frame.select(*keys, "__lanes")), keys, "left"
        )
        df = joined.withColumn("__lane", lane(num_buckets))
    bucket_size = count("*").over(Window.partitionBy(*partition_cols))
    return df.withColumns({"lanes": num_buckets, "in_lane": bucket_size}).drop(
        "__lane", "__lanes"
    )
