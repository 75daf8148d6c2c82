"""Pack documents into training sequences, splitting only those longer than one sequence.

Token ids are stored as binary arrays of little-endian uint32, the layout data loaders memory-map.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyrank.llm.batches import (
    MEGABYTE,
    to_binary_array,
    sizes_to_offsets,
    offsets_to_group_ids,
    places,
    iter_batch_slices,
)
from tallyrank.llm.columns import sanitize_text
from tallyrank.llm.patterns import plan_packing
from tallyrank.llm.staging import unpack_row, pack_row
from tallyrank.llm.tokenizing import ByteLevelEncoder
from tallyrank.settings import get_shuffle_partitions
from tallyrank.sources.scratch import materialize

MAX_SEQUENCE_LENGTH = 2048
TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SALTS_PER_PARTITION = 4


def tokenize_and_split(
    docs: DataFrame,
    encoder: ByteLevelEncoder,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces of ``capacity`` tokens.

    Returns only ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``. Only a document's first
    piece can be shorter. Null or empty text yields one piece containing ``end_id``. Rows with a
    null or duplicate ``doc_id`` each yield their own pieces. Empty input returns no rows.
    """

    def tokenize_batch(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        ids, text_offsets = encoder.encode(texts)
        ids_with_eos = np.insert(ids, text_offsets[1:], end_id).astype(
            TOKEN_ID_DTYPE, copy=False
        )
        doc_lengths = np.diff(text_offsets) + 1
        piece_offsets = sizes_to_offsets(-(-doc_lengths // capacity))
        doc_idx = offsets_to_group_ids(piece_offsets)
        piece_idx = places(piece_offsets)
        ends = (doc_lengths[doc_idx] - 1) % capacity + 1 + piece_idx * capacity
        lengths = np.minimum(ends, capacity)
        columns = {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": to_binary_array(
                ids_with_eos.view(np.uint8),
                sizes_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize,
            ),
        }
        return pa.record_batch(columns)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"], 16 * MEGABYTE):
                yield tokenize_batch(
                    batch["doc_id"][batch_slice], batch["text"][batch_slice]
                )

    texts = docs.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(tokenize_partition, _PIECE_SCHEMA)


def assign_sequences(
    pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Bin-pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` in that sequence.

    Sequences are numbered from 0, have no gaps and hold at most ``capacity`` tokens. Only the
    length histogram is collected to the driver. Rows of equal length, including duplicates, fill
    the slots for that length in arbitrary order. Existing output columns are overwritten. Raises
    ``ValueError`` if a length is null or outside 1 to ``capacity``. Empty input returns no rows.
    """
    size = (
        when(col("length").between(1, capacity), col("length")).otherwise(0).cast("int")
    )
    salt_hash = xxhash64(monotonically_increasing_id())
    staged = materialize(
        pieces.select(pack_row(), size.alias("size"), salt_hash.alias("draw"))
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in staged.groupBy("size").count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    plan = plan_packing(histogram)

    @arrow_udf("sequence_id bigint, offset bigint")
    def locate(positions: pa.Array) -> pa.Array:
        locations = plan.locate(positions.to_numpy())
        return pa.StructArray.from_arrays(locations, ["sequence_id", "offset"])

    assigned = _with_position(staged, histogram).select(
        "row", locate("position").alias("at")
    )
    return unpack_row(
        assigned, sequence_id=col("at.sequence_id"), offset=col("at.offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )


def _with_position(staged: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Assign zero-based row numbers ordered by ``size``, using one shuffle.

    Common lengths are salted in proportion to their frequency. This gives at most one group per
    length plus a few per shuffle partition, which bounds the global window and the broadcast.
    """
    total_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(staged.sparkSession)
    salt_counts = np.ceil(histogram / max(histogram.sum(), 1) * total_salts).astype(int)
    salted = staged.withColumn(
        "lane", expr(f"pmod(draw, array{tuple(salt_counts.tolist())}[size])")
    )
    preceding_window = Window.orderBy("size", "lane").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_count = zeroifnull(F.sum("count").over(preceding_window))
    group_offsets = (
        salted.groupBy("size", "lane")
        .count()
        .select("size", "lane", preceding_count.alias("before"))
    )
    group_row_number = row_number().over(
        Window.partitionBy("size", "lane").orderBy("draw")
    )
    return salted.join(broadcast(group_offsets), ["size", "lane"]).select(
        "row", (col("before") + group_row_number - 1).alias("position")
    )
