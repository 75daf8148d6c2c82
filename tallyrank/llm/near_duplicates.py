"""Detect near-duplicate documents with an inverted-index join on MinHash signature coordinates.

1. Deduplicate by shingle set, so any number of copies becomes a single node.
2. Index each node by its *terms*, the (coordinate, value) pairs of its signature.
3. Apply prefix filtering. A pair needs k collisions, so it must share a term in the *prefix* of
   both nodes: their terms except the k - 1 with the longest posting lists. Nodes with too few
   shared terms are pruned.
4. Group the prefix posting lists with the same *leader* (most representative node) into a *cell*.
   Its members are shuffled once, however many lists they share. One task counts their collisions,
   verifies pairs that reach the threshold on the full sets, and returns only a spanning forest.
5. Split large cells into blocks and replicate the leader to each. Members connected to the leader
   (*attached*) need no further comparison with each other, so large near-duplicate clusters take
   linear time. The remaining (*loose*) members are compared with the rest of their cell, one pair
   of blocks per task. Posting lists and cells are never truncated.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id, pmod

from tallyrank.llm.batches import MEGABYTE, map_text_batches
from tallyrank.llm.components import connected_components
from tallyrank.llm.minhash import (
    SimilarityConfig,
    merge_linked_members,
    shingle_sets,
    compute_signatures,
)
from tallyrank.llm.staging import (
    deduplicate_rows,
    join_lookup_with_counts,
    release_shuffles,
    row_key,
    unpack_row,
    workspace,
)
from tallyrank.operators.skew import join_lookup, join_null_safe
from tallyrank.settings import get_shuffle_partitions
from tallyrank.sources.scratch import Sized, materialize, materialize_with_size

BLOCK_SHINGLES = 250_000

# Fixed per-member overhead, in shingles, which also bounds the number of members per block.
_MEMBER_COST = 1000
# Orders rows by id (nulls last), then by content. Each shingle set is identified by its first row.
_NODE_EXPR = "struct(doc_id IS NULL AS unnamed, doc_id, key)"


def find_components(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return only ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true if it
    equals the document's id. Null texts and texts with no words are never linked. Null ids sort
    last. Duplicate rows are preserved. The similarity threshold is inclusive. Empty input yields no
    rows. ``block_shingles`` controls the work per task and does not affect the result.
    """
    return _assign_components(
        docs.select("doc_id", "text"), config, block_shingles
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "root.doc_id AS component_id",
        "doc_id <=> root.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per component (see ``find_components``), with all its columns.

    The row with the smallest id is kept. Ties are broken deterministically by content.
    """
    representatives = _assign_components(docs, config, BLOCK_SHINGLES).filter(
        f"{_NODE_EXPR} = root"
    )
    keys = representatives.select("key").distinct().hint("merge")
    # Avoid a semi join: Spark would push it below the deduplication, which must run first.
    return unpack_row(deduplicate_rows(docs).join(keys, "key"))


def _assign_components(
    docs: DataFrame, config: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``n_shingles`` and component ``root``."""
    with workspace(docs.sparkSession) as persist_result:
        signatures = materialize(_compute_doc_signatures(docs, config.coordinates))
        nodes = materialize(
            signatures.filter("n_shingles > 0")
            .groupBy("set_digest", "n_shingles", "signature")
            .agg(expr(f"min({_NODE_EXPR}) AS node"), expr("count(*) AS n_rows"))
            .withColumn("number", monotonically_increasing_id())
        )
        prefixes = _compute_prefixes(nodes, config.min_matches())
        roots = connected_components(
            _find_verified_edges(docs, prefixes, config, block_shingles)
        )
        duplicate_roots = materialize_with_size(
            nodes.join(roots, "node", "left")
            .filter("root IS NOT NULL OR n_rows > 1")
            .selectExpr("set_digest", "coalesce(root, node) AS root")
        )
        docs_with_roots = join_lookup(
            signatures, duplicate_roots, ["set_digest"], "left"
        )
        columns = [
            "key",
            "doc_id",
            "n_shingles",
            f"coalesce(root, {_NODE_EXPR}) AS root",
        ]
        return persist_result(docs_with_roots.selectExpr(*columns)).frame


def _compute_doc_signatures(docs: DataFrame, n_coordinates: int) -> DataFrame:
    def compute_batch_signatures(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts)
        flat_signatures = compute_signatures(sets, n_coordinates).ravel()
        fields = {
            "set_digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "signature": pa.ListArray.from_arrays(
                np.arange(len(sets) + 1) * n_coordinates, flat_signatures
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    schema = "set_digest binary, n_shingles bigint, signature array<bigint>"
    signatures = docs.select(
        row_key(docs),
        "doc_id",
        map_text_batches(compute_batch_signatures, schema, MEGABYTE).alias("set"),
    )
    return signatures.select("key", "doc_id", "set.*")


def _compute_prefixes(nodes: DataFrame, min_matches: int) -> DataFrame:
    """Compute ``prefix`` and ``collisions`` for nodes with at least ``min_matches`` shared terms."""
    terms = "transform(signature, (value, coordinate) -> xxhash64(coordinate, value))"
    postings = nodes.selectExpr("number", f"explode({terms}) AS term")
    with workspace(nodes.sparkSession) as persist_result:
        term_counts = (
            postings.groupBy("term")
            .agg(expr("count(*) AS n_rows"))
            .filter("n_rows > 1")
        )
        prefixes = (
            join_lookup_with_counts(
                postings, materialize_with_size(term_counts), ["term"]
            )
            .groupBy("number")
            .agg(
                expr("sort_array(collect_list(struct(n_rows, term))).term AS shared"),
                expr("sum(n_rows) AS collisions"),
            )
            .filter(f"size(shared) >= {min_matches}")
            .selectExpr(
                "*", f"slice(shared, 1, size(shared) - {min_matches - 1}) AS prefix"
            )
            .join(nodes, "number")
        )
        columns = ["number", "node", "n_shingles", "signature", "prefix", "collisions"]
        return persist_result(prefixes.select(*columns)).frame


def _find_verified_edges(
    docs: DataFrame, prefixes: DataFrame, config: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return enough verified edges to recover the similarity graph's connected components."""
    thresholds = config.min_matches(), config.min_percent
    keyed = prefixes.selectExpr("*", "node.key")
    payload = materialize(
        join_null_safe(deduplicate_rows(docs), keyed.hint("merge"), ["key"]).selectExpr(
            "number", "node", "signature", "prefix", "make_valid_utf8(row.text) AS text"
        )
    )
    release_shuffles(docs.sparkSession)
    block_components = materialize(
        _link_within_blocks(
            _assign_cell_members(prefixes), payload, thresholds, block_shingles
        )
    )
    edges = block_components.select("node", "root")

    pending_members = block_components.filter("blocks > 1 AND number != leader").drop(
        "node", "blocks"
    )
    block_counts = materialize_with_size(
        pending_members.groupBy("leader")
        .agg(
            expr(
                f"ceil(sum(IF(attached, 0, cost)) / {block_shingles}) AS loose_blocks"
            ),
            expr(
                f"ceil(sum(IF(attached, cost, 0)) / {block_shingles}) AS attached_blocks"
            ),
        )
        .filter("loose_blocks > 0")
    )
    if block_counts.rows == 0:
        return edges
    return edges.union(
        _link_across_blocks(
            pending_members, block_counts, payload.drop("node"), thresholds
        )
    )


def _assign_cell_members(prefixes: DataFrame) -> DataFrame:
    """Assign nodes to cells, returning each member's ``leader``, ``number`` and ``cost``."""
    postings = prefixes.selectExpr(
        "number", "n_shingles", "collisions", "explode(prefix) AS term"
    )
    term_leaders = materialize_with_size(
        postings.groupBy("term")
        .agg(
            expr("max(struct(collisions, number)).number leader"),
            expr("count(*) n_rows"),
        )
        .filter("n_rows > 1")
    )
    members = join_lookup_with_counts(postings, term_leaders, ["term"])
    return materialize(
        members.selectExpr(
            "leader", "number", f"n_shingles + {_MEMBER_COST} AS cost"
        ).distinct()
    )


def _link_within_blocks(
    members: DataFrame,
    payload: DataFrame,
    thresholds: tuple[int, int],
    block_shingles: int,
) -> DataFrame:
    """Find each member's ``root`` within its block and whether it is ``attached`` to the leader."""
    passthrough_cols = ["leader", "number", "cost", "blocks", "node"]

    def link_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        labels = merge_linked_members(block, np.arange(len(block)), 0, *thresholds)
        leader_index = block["number"].index(block["leader"][0]).as_py()
        linked = block.select(passthrough_cols).append_column(
            "root", block["node"].take(labels)
        )
        return linked.append_column(
            "attached", pa.array(labels == labels[leader_index])
        )

    cells = materialize_with_size(
        members.groupBy("leader").agg(
            expr(f"least(ceil(sum(cost) / {block_shingles}), count(*) - 1) AS blocks"),
            expr("count(*) AS n_rows"),
        )
    )
    block_ids = "IF(number = leader, sequence(0, blocks - 1), array(pmod(xxhash64(number), blocks)))"
    block_members = (
        join_lookup_with_counts(members, cells, ["leader"])
        .join(payload.hint("merge"), "number")
        .selectExpr("*", f"explode({block_ids}) AS block")
    )
    schema = block_members.selectExpr(
        *passthrough_cols, "node AS root", "blocks > 1 AS attached"
    ).schema
    return _group_round_robin(block_members, col("block"), "block").applyInArrow(
        link_block, schema
    )


def _link_across_blocks(
    members: DataFrame,
    block_counts: Sized,
    payload: DataFrame,
    thresholds: tuple[int, int],
) -> DataFrame:
    """Find edges between roots by comparing each loose block with every block in its cell."""

    def link_block_pair(key: tuple, block_pair: pa.Table) -> pa.Table:
        *_, low, high = (part.as_py() for part in key)
        block_pair = block_pair.sort_by([("block", "descending")])
        split_index = (
            int(np.count_nonzero(block_pair["block"].to_numpy() == high))
            if low < high
            else 0
        )
        old_labels = np.where(
            block_pair["attached"].to_numpy(), 0, np.arange(len(block_pair))
        )
        new_labels = merge_linked_members(
            block_pair, old_labels, split_index, *thresholds
        )
        changed = np.flatnonzero(new_labels != old_labels)
        return pa.table(
            {
                "node": block_pair["root"].take(changed),
                "root": block_pair["root"].take(new_labels[changed]),
            }
        )

    # A cell's loose blocks are numbered first. Pairs of attached blocks need no comparison.
    block_id = """IF(attached, loose_blocks + pmod(xxhash64(number), attached_blocks),
                  pmod(xxhash64(number), loose_blocks))"""
    partner_ids = "sequence(0, loose_blocks + IF(attached, 0, attached_blocks) - 1)"
    block_members = (
        join_lookup(members, block_counts, ["leader"])
        .join(payload.hint("merge"), "number")
        .selectExpr("*", f"{block_id} AS block", f"explode({partner_ids}) AS partner")
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
    )
    schema = members.selectExpr("root AS node", "root").schema
    block_pairs = _group_round_robin(
        block_members, expr("high * loose_blocks + low"), "low", "high"
    )
    return block_pairs.applyInArrow(link_block_pair, schema)


def _group_round_robin(df: DataFrame, group_index: Column, *keys: str) -> GroupedData:
    """Group each cell's rows by ``keys`` and partition the groups round-robin by ``group_index``.

    The partition count is fixed because near duplicates compress too well for byte-based sizing.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    partition_id = pmod(F.hash("leader") + group_index, lit(n_partitions)).cast("int")
    partitioned = df.withColumn("task", partition_id).repartitionById(
        n_partitions, "task"
    )
    return partitioned.groupBy("task", "leader", *keys)
