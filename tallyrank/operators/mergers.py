"""Resolve merger chains to their surviving places."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, zeroifnull

from tallyrank.functions.numbers import exact_sum
from tallyrank.operators.ordering import with_dense_rank
from tallyrank.operators.skew import join_lookup
from tallyrank.operators.top_n import first_per_group, descending_order
from tallyrank.sources.scratch import (
    Sized,
    materialize,
    materialize_with_size,
    measure_size,
)

# Broadcast joins need no shuffle, so several hops per iteration are cheap.
_BROADCAST_HOPS = 3


def build_merger_links(places: DataFrame, notices: DataFrame) -> DataFrame:
    """Map each absorbed ``place_id`` to a single ``into_place_id``.

    A notice is valid only if its successor is another registered place. Conflicting notices are
    resolved by latest ``filed_on``, then lowest successor id.
    """
    registered_ids = measure_size(places.selectExpr("place_id AS into_place_id"))
    non_self_notices = notices.filter("place_id != into_place_id")
    valid_notices = join_lookup(
        non_self_notices, registered_ids, ["into_place_id"], "left_semi"
    )
    links = first_per_group(
        valid_notices, ["place_id"], descending_order("filed_on", "into_place_id")
    )
    return links.select("place_id", "into_place_id")


def resolve_merger_chains(links: DataFrame) -> Sized:
    """Resolve each linked place to its final ``survivor_id``, or null if its chain has a cycle.

    Uses pointer jumping: each iteration replaces a place's pointer with that of its target. The
    distance covered at least doubles, so a chain of a million links takes about twenty iterations,
    each over the unresolved pointers only. An iteration always resolves the shortest remaining
    acyclic chain; if it resolves none, all remaining places are in a cycle or lead into one.
    """
    initial = materialize_with_size(
        links.selectExpr("place_id", "into_place_id target", "false done")
    )
    pending = initial.frame
    pending_count = initial.rows
    resolved_dfs = []
    pointers = initial.frame
    while pending_count:
        lookup = (
            initial.bounding(pointers)
            if initial.fits_broadcast
            else _filter_referenced_pointers(pointers, pending)
        )
        advanced = materialize(_advance_pointers(pending, lookup))
        pointers = lookup.frame.filter("done").union(advanced)
        resolved_dfs.append(advanced.filter("done"))
        pending = advanced.filter("NOT done")
        previous_count = pending_count
        pending_count = pending.count()
        if pending_count == previous_count:
            break
    result = reduce(DataFrame.union, resolved_dfs, pending)
    return initial.bounding(
        result.selectExpr("place_id", "IF(done, target, NULL) AS survivor_id")
    )


def rank_after_mergers(places: DataFrame, notices: DataFrame) -> DataFrame:
    """Return each surviving place's ``place_count``, ``residents`` and ``size_rank`` in its state.

    A place whose chain has a cycle is treated as its own survivor. Null populations count as 0.
    """
    survivor_ids = resolve_merger_chains(build_merger_links(places, notices))
    survivors = (
        join_lookup(
            places.select("place_id", "state", "population"),
            survivor_ids,
            ["place_id"],
            "left",
        )
        .groupBy(expr("coalesce(survivor_id, place_id) AS place_id"))
        .agg(
            expr("max(IF(survivor_id IS NULL, state, NULL)) AS state"),
            expr("count(*) AS place_count"),
            exact_sum(zeroifnull("population")).alias("residents"),
        )
    )
    return with_dense_rank(survivors, ["state"], "residents", "size_rank")


def audit_notices(places: DataFrame, notices: DataFrame) -> DataFrame:
    """Return the distinct notices that ``rank_after_mergers`` ignores, each with its ``problem``.

    ``problem`` is the first match among ``unknown_place``, ``into_itself``, ``unknown_successor``,
    ``overruled`` (superseded by a conflicting notice) and ``endless_chain`` (a cycle).
    """
    links = materialize(build_merger_links(places, notices))
    outcomes = materialize_with_size(
        places.selectExpr("place_id", "true AS known")
        .join(notices.select("place_id").distinct(), "place_id", "left_semi")
        .join(links.toDF("place_id", "chosen_id"), "place_id", "left")
        .join(resolve_merger_chains(links).frame, "place_id", "left")
    )
    successors = measure_size(
        places.selectExpr("place_id AS into_place_id", "true AS successor_known")
    )
    enriched = join_lookup(notices.distinct(), outcomes, ["place_id"], "left")
    enriched = join_lookup(enriched, successors, ["into_place_id"], "left")
    problem_expr = """
        CASE WHEN known IS NULL THEN 'unknown_place'
             WHEN place_id = into_place_id THEN 'into_itself'
             WHEN successor_known IS NULL THEN 'unknown_successor'
             WHEN into_place_id != chosen_id THEN 'overruled'
             WHEN survivor_id IS NULL THEN 'endless_chain' END AS problem
    """
    return enriched.selectExpr(*notices.columns, problem_expr).filter(
        "problem IS NOT NULL"
    )


def _filter_referenced_pointers(pointers: DataFrame, pending: DataFrame) -> Sized:
    """Keep the pointers that a pending pointer targets; the rest are no longer reachable."""
    targets = pending.selectExpr("target AS place_id").distinct()
    return materialize_with_size(pointers.join(targets, "place_id", "left_semi"))


def _advance_pointers(pending: DataFrame, pointers: Sized) -> DataFrame:
    """Advance the pending pointers. A pointer is resolved once its target has no outgoing link."""
    lookup = pointers.bounding(
        pointers.frame.toDF("target", "next_target", "next_done")
    )
    for _ in range(_BROADCAST_HOPS if lookup.fits_broadcast else 1):
        pending = join_lookup(pending, lookup, ["target"], "left").selectExpr(
            "place_id",
            "coalesce(next_target, target) AS target",
            "coalesce(next_done, true) AS done",
        )
    return pending
