"""Format conversations for fine-tuning, with a loss mask aligned by token offsets."""

import hashlib
from collections.abc import Collection, Iterator
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    length,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyrank.llm.batches import MEGABYTE, iter_batch_slices, find_run_offsets
from tallyrank.llm.chat_template import ChatTemplate
from tallyrank.llm.columns import sanitize_text
from tallyrank.llm.staging import join_lookup_with_counts
from tallyrank.operators.ordering import with_running_total
from tallyrank.sources.scratch import materialize_with_size

_TURN_ORDER = ("unnumbered", "turn", "role", "text")
_MARKER_BYTES = 32

_ENCODED_SCHEMA = "text string, input_ids array<int>, loss_mask array<boolean>"
_DECODED_SCHEMA = pa.schema(
    {"n_turns": pa.int64(), "turns": pa.string(), "loss": pa.string()}
)
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate,
    trained_roles: Collection[str] = ("assistant",),
    train_on_end: bool = False,
    part_bytes: int = MEGABYTE,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one row per conversation.

    Returns ``conv_id``, ``part``, the rendered ``text``, ``input_ids`` and ``loss_mask``. The mask
    covers the text of turns from ``trained_roles``, plus their end markers if ``train_on_end`` is set.

    ``part`` is null unless a conversation exceeds ``part_bytes``. Oversized conversations are split
    at turn boundaries into multiple rows that are encoded in parallel. Concatenate them in ``part``
    order to reconstruct the conversation.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by
    role, then text. Duplicate rows are kept as separate turns. Rows with a null id form one
    conversation. Other columns are ignored, and empty input returns no rows.
    """

    @arrow_udf(_ENCODED_SCHEMA)
    def encode(roles: pa.Array, texts: pa.Array) -> pa.Array:
        joined_texts = pc.binary_join(texts.cast(pa.list_(pa.string())), "")
        encoded = []
        for chunk in iter_batch_slices(joined_texts, 8 * MEGABYTE):
            roles_and_texts = zip(roles[chunk].to_pylist(), texts[chunk].to_pylist())
            conversations = [list(zip(*columns)) for columns in roles_and_texts]
            encoded.append(template.encode(conversations, trained_roles, train_on_end))
        return pa.concat_arrays(encoded)

    return (
        _assign_parts(turns, part_bytes)
        .groupBy("conv_id", "part")
        .agg(sort_array(collect_list(struct(*_TURN_ORDER))).alias("turns"))
        .select("conv_id", "part", encode("turns.role", "turns.text").alias("encoded"))
        .select("conv_id", "part", "encoded.*")
    )


def audit_conversations(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Decode token ids and compute checksums for validating conversations against the source.

    Returns one row per conversation with ``n_turns``; ``turns_sha256``, computed over the
    newline-terminated roles and texts; ``loss_chars`` and ``loss_sha256``, computed over the
    unescaped text selected by the loss mask; and ``formatted_chars``. SHA-256 is sequential, so the
    decoded parts of a split conversation are streamed through a single task.
    """

    @arrow_udf(from_arrow_schema(_DECODED_SCHEMA))
    def decode(input_ids: pa.Array, loss_masks: pa.Array) -> pa.Array:
        records = []
        for ids, mask in zip(input_ids, loss_masks):
            ids, mask = ids.values.to_numpy(), mask.values.to_numpy(
                zero_copy_only=False
            )
            turns = template.parse(template.encoder.decode(ids))
            loss_runs = [
                ids[start:stop]
                for start, stop in pairwise(find_run_offsets(mask))
                if mask[start]
            ]
            loss_text = "".join(
                template.unescape(template.encoder.decode(run)) for run in loss_runs
            )
            records.append(
                (
                    len(turns),
                    "".join(f"{role}\n{text}\n" for role, text in turns),
                    loss_text,
                )
            )
        return pa.array(records, pa.struct(_DECODED_SCHEMA))

    decoded = formatted.select(
        "conv_id",
        "part",
        length("text").cast("bigint").alias("formatted_chars"),
        decode("input_ids", "loss_mask").alias("read"),
    ).select("conv_id", "part", "formatted_chars", "read.*")
    unsplit_audit = decoded.where("part IS NULL").selectExpr(
        "conv_id",
        "n_turns",
        "sha2(turns, 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
    )
    parts = decoded.where("part IS NOT NULL").repartition("conv_id")
    sorted_parts = parts.sortWithinPartitions("conv_id", "part")
    return unsplit_audit.unionByName(
        sorted_parts.mapInArrow(_digest_parts, from_arrow_schema(_AUDIT_SCHEMA))
    )


def _assign_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Assign each turn a ``part``, using a distributed running total for oversized conversations."""
    rows = turns.select(
        col("conv_id").cast("bigint"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    ).selectExpr(
        "*", f"bigint(octet_length(text)) + octet_length(role) + {_MARKER_BYTES} bytes"
    )
    sizes = rows.groupBy("conv_id").agg(
        expr("sum(bytes) total"), expr("count(*) n_rows")
    )
    oversized = materialize_with_size(
        sizes.where(f"total > {part_bytes}").drop("total")
    )
    null_part = lit(None).cast("bigint").alias("part")
    if oversized.rows == 0:
        return rows.select("*", null_part)
    oversized_rows = join_lookup_with_counts(rows, oversized, ["conv_id"], "left_semi")
    split_rows = with_running_total(
        oversized_rows, ["conv_id"], _TURN_ORDER, "bytes"
    ).selectExpr(*rows.columns, f"(running_total - bytes) DIV {part_bytes} AS part")
    return (
        join_lookup_with_counts(rows, oversized, ["conv_id"], "left_anti")
        .select("*", null_part)
        .union(split_rows)
    )


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, lambda row: row["conv_id"]):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            turns_hash.update(part["turns"].encode())
            loss_hash.update(part["loss"].encode())
            n_turns += part["n_turns"]
            loss_chars += len(part["loss"])
            formatted_chars += part["formatted_chars"]
        record = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        yield pa.record_batch([[value] for value in record], schema=_AUDIT_SCHEMA)
