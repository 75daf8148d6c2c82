"""Mix sources according to target weights, in blocks with a fixed word count.

Each source's documents are concatenated and split into blocks. The output is a sequence of shards,
each with a fixed number of one-block slots. Per-source slot counts are sampled for every shard, and
each source supplies its blocks in a pseudorandom order that is reshuffled every *epoch*. The result
is deterministic for a given seed, and no text is shuffled until the plan is complete.

A shard's counts are multinomial, conditioned on the per-source totals: slots are sampled without
replacement, using one index (``ticket``) per required block. Independent sampling would miss the
targets of small sources and exceed the epoch limit.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat_ws,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyrank.llm.columns import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    let,
    word_count,
    words,
)
from tallyrank.llm.staging import (
    deduplicate_rows,
    join_lookup_with_counts,
    row_key,
    unpack_row,
)
from tallyrank.operators.ordering import with_running_total
from tallyrank.operators.skew import join_null_safe, join_skewed
from tallyrank.settings import get_shuffle_partitions
from tallyrank.sources.scratch import Sized, materialize, materialize_with_size

_SHUFFLE_ROUNDS = 32
_TICKETS_PER_ROW = 2**16


@dataclass(frozen=True)
class MixConfig:
    """Size and layout settings for a mix.

    The mix holds ``share`` times the corpus word count, using no word over ``max_epochs`` times.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_slots: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.share < 0
            or min(self.max_epochs, self.block_words, self.shard_slots) < 1
        ):
            raise ValueError(
                f"a recipe needs a share of 0 or more and sizes of 1 or more: {self}"
            )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix of ``docs``.

    ``spans`` has one row per document span in a slot: ``shard``, ``slot``, ``offset`` within the
    slot, ``source``, ``epoch``, ``doc_id``, and the span's ``start`` and ``length`` in words.
    """

    docs: DataFrame
    streams: DataFrame
    targets: Sized
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``size``, words ``taken``, ``source_size`` and source ``target``."""
        doc_cols = ["source", "pos", "doc_id", "size"]
        sampled_counts = (
            self.spans.select(*doc_cols, "length")
            .unionByName(self.streams.select(*doc_cols, lit(0).alias("length")))
            .groupBy(*doc_cols)
            .agg(F.sum("length").alias("taken"))
        )
        return join_lookup_with_counts(sampled_counts, self.targets, ["source"]).select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return each row of ``docs`` once per epoch that samples any of its words.

        Fully sampled texts are unchanged. Partially sampled texts contain only the sampled words,
        each with its trailing whitespace.
        """
        words_with_whitespace = regexp_extract_all(
            "row.text", lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
        )
        excerpt = concat_ws(
            "", flatten(let(words_with_whitespace, _extract_spans)["words"])
        )
        text = when(col("whole"), col("row.text")).otherwise(excerpt)
        return unpack_row(self._drawn(), text=text)

    def blocks(self) -> DataFrame:
        """Return the ``words`` and ``source`` for each ``shard`` and ``slot``.

        Only the last block of an epoch and the last block sampled from a source can be partial.
        """
        sorted_spans = sort_array(collect_list(struct("offset", "words")))
        return (
            self._drawn()
            .select("source", inline(let(words("row.text"), _extract_spans)))
            .groupBy("shard", "slot", "source")
            .agg(flatten(sorted_spans["words"]).alias("words"))
        )

    def _drawn(self) -> DataFrame:
        """Return each document's ``row`` once per epoch, with the ``spans`` sampled in that epoch."""
        span = struct("start", "length", "shard", "slot", "offset")
        sampled_spans = self.spans.groupBy("source", "pos", "epoch", "key").agg(
            sort_array(collect_list(span)).alias("spans"),
            expr("sum(length) = max(size) AS whole"),
        )
        return join_skewed(
            materialize(sampled_spans), deduplicate_rows(self.docs), ["key"]
        )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of documents by ``source``, given a table of ``source`` and ``weight``.

    Each source contributes its target, rounded to a whole number of words. Any shortfall caused by
    ``max_epochs`` is redistributed among the other sources by weight.

    Null is a valid source. Sources without a positive weight are excluded, and multiple weights for
    a source are summed. Documents with no words are never sampled. Duplicate rows count as separate
    documents. Ordering ties within a source are broken by content, so results do not depend on
    partitioning. Other columns pass through regardless of name. Empty input yields an empty mix.
    """
    size = word_count("text").alias("size")
    doc_sizes = materialize(docs.select(row_key(docs), "doc_id", "source", size))
    sort_keys = [xxhash64(lit(config.seed), "doc_id"), "doc_id", "key"]
    streams = with_running_total(doc_sizes, ["source"], sort_keys, "size").selectExpr(
        "source",
        "pos",
        "key",
        "doc_id",
        "size",
        "bigint(running_total) - size AS first_word",
    )
    targets = _compute_source_targets(doc_sizes, weights, config)
    slots = _assign_slots(_compute_shard_counts(targets.frame, config), config)
    spans = (
        join_null_safe(
            slots, _split_into_blocks(streams, config.block_words), ["source", "block"]
        )
        .withColumn("length", expr("least(length, words_left - offset)"))
        .filter("length > 0")
        .drop("block", "words_left")
    )
    return MixPlan(docs, streams, targets, spans)


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of ``range(size)`` defined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which supports any size.
    """

    def apply_round(position: Column, round_key: Column) -> Column:
        partner = pmod(shiftright(round_key, 1) - position, size)
        should_swap = xxhash64(round_key, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    rounds = sequence(lit(1), lit(_SHUFFLE_ROUNDS))
    round_keys = let(
        key, lambda base_key: transform(rounds, lambda i: xxhash64(base_key, i))
    )
    return aggregate(round_keys, index.cast("bigint"), apply_round)


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> Sized:
    """Compute ``source_size`` and ``target`` for each source.

    Uses water-filling: raise the words per unit of weight until no further source hits its cap.
    """
    source_sizes = doc_sizes.groupBy("source").agg(
        expr("sum(size) source_size"), expr("count(*) n_rows")
    )
    valid_weights = weights.filter("weight > 0 AND weight < double('inf')")
    source_weights = valid_weights.groupBy("source").agg(
        expr("double(sum(weight)) AS weight")
    )
    sources = materialize(
        join_null_safe(source_sizes, source_weights, ["source"], "left").fillna(
            0, ["weight"]
        )
    )

    max_words = config.max_epochs * col("source_size")
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = words_per_weight * weight >= max_words
        remaining_words, uncapped_weight = sources.agg(
            config.share * F.sum("source_size")
            - F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return materialize_with_size(
                sources.withColumn(
                    "target", least(words_per_weight * weight, max_words)
                )
            )
        words_per_weight = remaining_words / uncapped_weight


def _compute_shard_counts(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the assigned ``slots`` and their ``count`` for each ``shard`` and ``source``."""
    source_cols = ["source", "source_size", "due"]
    block_size = config.block_words
    blocks_per_epoch = f"((source_size + {block_size - 1}) DIV {block_size})"
    partial_epoch_blocks = f"((due % source_size + {block_size - 1}) DIV {block_size})"
    quotas = (
        targets.selectExpr("source", "source_size", "bigint(round(target)) AS due")
        .filter("due > 0")
        .selectExpr(
            "*",
            f"(due DIV source_size) * {blocks_per_epoch} + {partial_epoch_blocks} AS quota",
        )
    )
    total_slots = quotas.selectExpr("coalesce(sum(quota), 1)").first()[0]
    global_slot = permute(col("ticket"), lit(total_slots), lit(config.seed))
    return (
        with_running_total(quotas, [], ["source"], "quota")
        .selectExpr("*", "bigint(running_total) AS end")
        # Explode in two steps to distribute a large source's indices across tasks.
        .selectExpr(
            "*", f"explode(sequence(end - quota, end - 1, {_TICKETS_PER_ROW})) AS low"
        )
        .repartition(get_shuffle_partitions(targets.sparkSession), "low")
        .selectExpr(
            "*",
            f"explode(sequence(low, least(low + {_TICKETS_PER_ROW}, end) - 1)) ticket",
        )
        .select(*source_cols, global_slot.alias("dealt"))
        .groupBy(expr(f"dealt DIV {config.shard_slots} AS shard"), *source_cols)
        .agg(
            expr("count(*) AS count"),
            expr(f"sort_array(collect_list(dealt % {config.shard_slots})) AS slots"),
        )
    )


def _assign_slots(shard_counts: DataFrame, config: MixConfig) -> DataFrame:
    """Assign a ``block`` to each slot, with the source's remaining target as ``words_left``."""
    block_size = config.block_words
    n_full_blocks = expr(f"source_size DIV {block_size}")
    index_in_epoch = col("turn")
    permuted = permute(
        index_in_epoch, n_full_blocks, xxhash64(lit(config.seed), "source", "epoch")
    )
    return (
        with_running_total(shard_counts, ["source"], ["shard"], "count")
        .selectExpr("*", "posexplode(slots) AS (nth, slot)")
        .selectExpr(
            "*",
            "bigint(running_total) - count + nth AS draw",
            f"(source_size + {block_size - 1}) DIV {block_size} AS per_epoch",
        )
        .selectExpr("*", "draw DIV per_epoch AS epoch", "draw % per_epoch AS turn")
        .select(
            "shard",
            "slot",
            "source",
            "epoch",
            # A partial block comes last in its epoch, so all preceding blocks are full.
            when(index_in_epoch < n_full_blocks, permuted)
            .otherwise(index_in_epoch)
            .alias("block"),
            expr(f"due - epoch * source_size - turn * {block_size} AS words_left"),
        )
    )


def _split_into_blocks(streams: DataFrame, block_size: int) -> DataFrame:
    """Return the document spans that make up each ``block`` of a source."""
    block_range = f"sequence(first_word DIV {block_size}, (first_word + size - 1) DIV {block_size})"
    return (
        streams.filter("size > 0")
        .selectExpr("*", f"explode({block_range}) AS block")
        .selectExpr(
            "*",
            f"greatest(block * {block_size} - first_word, 0) AS start",
            f"greatest(first_word - block * {block_size}, 0) AS offset",
        )
        .selectExpr("*", f"least(size - start, {block_size} - offset) AS length")
        .drop("first_word")
    )


def _extract_spans(tokens: Column) -> Column:
    """Add a ``words`` field to each of a document's ``spans``, sliced from ``tokens``."""
    return transform(
        "spans",
        lambda span: span.withField(
            "words", F.slice(tokens, span["start"] + 1, span["length"])
        ),
    )
