"""Score documents with a stupid-backoff language model built from the full corpus.

A word's score is its relative frequency given the longest matching context, multiplied by a
penalty for each backoff step (Brants et al., "Large Language Models in Machine Translation",
2007). N-grams are not pruned and the model is not broadcast. The plan is relational:

1. Explode each *block* of documents into its distinct n-grams and their counts. This
   pre-aggregation limits even the most frequent n-gram to one entry per block.
2. Hash-partition these into *shards*. Each shard aggregates its part of the count table and joins
   the totals back to each block's n-grams.
3. Regroup the joined counts by block, and sum the log scores per document.

Each intermediate row packs all entries for one block and shard into binary columns, at about eight
bytes per entry. This shuffles several times less data than one row per n-gram. Within a shard,
n-grams are keyed by 40 bits of their hash, so about one in a million collides at any corpus size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from tallyrank.llm import varints
from tallyrank.llm.batches import (
    MEGABYTE,
    to_binary_array,
    to_byte_buffer,
    sizes_to_offsets,
    offsets_to_group_ids,
    places,
    iter_batch_slices,
    find_run_offsets,
    rolling_hashes,
    split_words,
)
from tallyrank.llm.columns import sanitize_text
from tallyrank.llm.staging import release_shuffles
from tallyrank.settings import get_shuffle_partitions
from tallyrank.sources.scratch import materialize

ORDER = 3
BACKOFF_FACTOR = 0.4

_BLOCK_BYTES = 14 * MEGABYTE
_WORDS_PER_SHARD = 1_000_000
# The low bytes of an n-gram's hash are its join key, and the high bytes determine its shard.
_KEY_BYTES = 5
_KEY_BITS = np.uint64(8 * _KEY_BYTES)

_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, sizes array<bigint>, vocabulary binary, words binary"
)
_NGRAM_SCHEMA = (
    "n int, shard int, block bigint, scored boolean, keys binary, counts binary"
)
_COUNT_SCHEMA = "n int, shard int, block bigint, counts binary"
_SCORE_SCHEMA = "doc_id bigint, n_words bigint, log_score double, n_seen array<bigint>"


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = ORDER,
    penalty: float = BACKOFF_FACTOR,
) -> DataFrame:
    """Score documents using n-gram counts from ``corpus``, or leave-one-out counts from ``docs``.

    Returns only ``doc_id``, ``n_words``, ``log_score`` (natural log), ``perplexity`` and ``n_seen``
    (the number of words that end a known n-gram, for each n up to ``order``). Words are
    ASCII-lowercased, and contexts do not cross document boundaries. An out-of-vocabulary word backs
    off one more step: it scores ``penalty`` times the score of a word seen once.

    Text that is null or has no words gets a log score of 0 and null perplexity. Each row is a
    separate document, so duplicate rows are all returned and contribute to each other's
    leave-one-out counts. Empty input produces no rows.
    """
    if order < 1 or not 0 < penalty <= 1:
        raise ValueError(
            f"order {order} must be positive, and penalty {penalty} at most 1 too"
        )
    leave_one_out = corpus is None
    blocks = _encode_blocks(docs).withColumn("scored", lit(True))
    if not leave_one_out:
        blocks = blocks.union(_encode_blocks(corpus).withColumn("scored", lit(False)))
    # Materialize so that both consumers see the same blocks even if a task is retried.
    blocks = materialize(blocks.withColumn("block", monotonically_increasing_id()))
    total_word_count, corpus_word_count = (
        blocks.selectExpr("scored", "explode(sizes) AS size")
        .selectExpr(
            "sum(size)", f"sum(size) FILTER (WHERE {leave_one_out} OR NOT scored)"
        )
        .fillna(0)
        .first()
    )
    num_shards = max(
        get_shuffle_partitions(docs.sparkSession), total_word_count // _WORDS_PER_SHARD
    )

    def explode_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield from _Block(batch[row : row + 1]).explode(
                    order, num_shards, leave_one_out
                )

    def score_block(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _Block(block).score(
            counts, order, penalty, corpus_word_count, leave_one_out
        )

    ngrams = blocks.mapInArrow(explode_ngrams, _NGRAM_SCHEMA)
    joined_counts = materialize(
        ngrams.groupBy("n", "shard").applyInArrow(_count_and_join, _COUNT_SCHEMA)
    )
    release_shuffles(docs.sparkSession)
    return (
        blocks.filter("scored")
        .groupBy("block")
        .cogroup(joined_counts.groupBy("block"))
        .applyInArrow(score_block, _SCORE_SCHEMA)
        .withColumn("perplexity", expr("exp(try_divide(-log_score, n_words))"))
        .select("doc_id", "n_words", "log_score", "perplexity", "n_seen")
    )


def _encode_blocks(docs: DataFrame) -> DataFrame:
    """Dictionary-encode blocks of whole documents as rows of word hashes and indices into them."""

    def encode_block(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        words = split_words(pc.ascii_lower(texts))
        frequency_order = np.argsort(-np.bincount(words.ids))
        columns = {
            "doc_ids": pa.ListArray.from_arrays([0, len(texts)], doc_ids),
            "sizes": pa.ListArray.from_arrays([0, len(texts)], np.diff(words.bounds)),
            "vocabulary": [words.vocabulary_hashes()[frequency_order].tobytes()],
            "words": [
                varints.encode(np.argsort(frequency_order)[words.ids])[0].tobytes()
            ],
        }
        return pa.record_batch(columns)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_slice in iter_batch_slices(batch["text"], _BLOCK_BYTES):
                yield encode_block(
                    batch["doc_id"][block_slice], batch["text"][block_slice]
                )

    doc_id = col("doc_id") if "doc_id" in docs.columns else lit(None)
    texts = docs.select(
        doc_id.cast("bigint").alias("doc_id"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(encode_partition, _BLOCK_SCHEMA)


def _count_and_join(grams: pa.Table) -> pa.Table:
    """Aggregate one shard's n-gram counts and join the totals back to the rows being scored."""
    packed_keys, key_offsets = to_byte_buffer(grams["keys"].combine_chunks())
    keys = np.zeros((len(packed_keys) // _KEY_BYTES, 8), np.uint8)
    keys[:, :_KEY_BYTES] = packed_keys.reshape(-1, _KEY_BYTES)
    ngram_ids = (
        pa.array(keys.view("<u8").ravel()).dictionary_encode().indices.to_numpy()
    )
    totals = np.bincount(ngram_ids, _decode_varints(grams["counts"])).astype(np.int64)
    encoded_counts, count_offsets = varints.encode(totals[ngram_ids])
    counts = to_binary_array(encoded_counts, count_offsets[key_offsets // _KEY_BYTES])
    joined_counts = grams.select(["n", "shard", "block"]).append_column(
        "counts", counts
    )
    return joined_counts.filter(grams["scored"])


def _decode_varints(column: pa.ChunkedArray) -> np.ndarray:
    return varints.decode(to_byte_buffer(column.combine_chunks())[0])


class _Block:
    """A block of documents, decoded from one row of the blocks table."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        vocabulary = np.frombuffer(row["vocabulary"][0].as_py(), np.uint64)
        self._words = vocabulary[
            varints.decode(np.frombuffer(row["words"][0].as_py(), np.uint8))
        ]
        self._row = row
        self._sizes = row["sizes"][0].values.to_numpy()
        self._doc = offsets_to_group_ids(sizes_to_offsets(self._sizes))
        self._place = places(sizes_to_offsets(self._sizes)).astype(np.int32)

    def explode(
        self, order: int, num_shards: int, leave_one_out: bool
    ) -> Iterator[pa.RecordBatch]:
        """Yield the distinct n-grams and their counts in hash order, one row per n and shard."""
        include_counts = leave_one_out or not self._row["scored"][0].as_py()
        for n in range(1, order + 1):
            hashes = np.sort(self._hashes(n))
            run_offsets = find_run_offsets(hashes)
            hashes = hashes[run_offsets[:-1]].astype("<u8", copy=False)
            shard_ids = (hashes >> _KEY_BITS) * np.uint64(num_shards) >> np.uint64(
                64
            ) - _KEY_BITS
            shard_offsets = find_run_offsets(shard_ids)
            keys = hashes.view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES].ravel()
            counts, count_offsets = varints.encode(
                np.diff(run_offsets) * include_counts
            )
            columns = {
                "n": np.full(len(shard_offsets) - 1, n, np.int32),
                "shard": shard_ids[shard_offsets[:-1]].astype(np.int32),
                "block": pa.repeat(self._row["block"][0], len(shard_offsets) - 1),
                "scored": pa.repeat(self._row["scored"][0], len(shard_offsets) - 1),
                "keys": to_binary_array(keys, shard_offsets * _KEY_BYTES),
                "counts": to_binary_array(counts, count_offsets[shard_offsets]),
            }
            yield pa.record_batch(columns)

    def score(
        self,
        counts: pa.Table,
        order: int,
        penalty: float,
        corpus_word_count: int,
        leave_one_out: bool,
    ) -> pa.Table:
        """Score the documents using the corpus counts of the n-grams emitted by ``explode``."""
        counts = counts.sort_by("shard")
        num_docs = len(self._sizes)
        context_counts = np.maximum(corpus_word_count - leave_one_out * self._sizes, 1)[
            self._doc
        ]
        scores, n_seen = -np.log(context_counts), []
        for n in range(1, order + 1):
            ngram_counts = self._counts_by_word(n, counts, leave_one_out)
            is_seen = ngram_counts > 0
            scores[self._place >= n - 1] += math.log(penalty)
            np.log(
                ngram_counts / np.maximum(context_counts, ngram_counts).clip(1),
                out=scores,
                where=is_seen,
            )
            n_seen.append(np.bincount(self._doc[is_seen], minlength=num_docs))
            context_counts[1:] = ngram_counts[:-1]
        flat_n_seen = np.stack(n_seen, axis=1).ravel()
        columns = {
            "doc_id": self._row["doc_ids"][0].values,
            "n_words": self._sizes,
            "log_score": np.bincount(self._doc, scores, num_docs).astype(np.float64),
            "n_seen": pa.ListArray.from_arrays(
                np.arange(num_docs + 1) * order, flat_n_seen
            ),
        }
        return pa.table(columns)

    def _hashes(self, n: int) -> np.ndarray:
        """Return n-gram hashes in text order, excluding n-grams that cross a document boundary."""
        return rolling_hashes(self._words, n)[self._place[n - 1 :] >= n - 1]

    def _counts_by_word(
        self, n: int, joined_counts: pa.Table, leave_one_out: bool
    ) -> np.ndarray:
        """Return the corpus count of the n-gram ending at each word.

        With ``leave_one_out``, occurrences in the word's own document are excluded.
        """
        end_positions, ngram_ids = self._in_hash_order(n)
        corpus_counts = _decode_varints(
            joined_counts["counts"].filter(joined_counts["n"].to_numpy() == n)
        )[ngram_ids]
        if leave_one_out:
            in_doc_counts = np.diff(
                find_run_offsets(ngram_ids, self._doc[end_positions])
            )
            corpus_counts -= np.repeat(in_doc_counts, in_doc_counts)
        counts = np.zeros(len(self._words), np.int64)
        counts[end_positions] = corpus_counts
        return counts

    def _in_hash_order(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's end position and distinct n-gram index, in ``explode`` order."""
        hashes = self._hashes(n)
        sort_indices = np.argsort(hashes, kind="stable").astype(np.int32)
        hashes = hashes[sort_indices]
        end_positions = np.flatnonzero(self._place >= n - 1).astype(np.int32)[
            sort_indices
        ]
        return end_positions, offsets_to_group_ids(find_run_offsets(hashes))
