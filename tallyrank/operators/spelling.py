"""Detect and correct misspelt state names by fuzzy matching against the official names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, levenshtein

from tallyrank.operators.skew import join_lookup
from tallyrank.sources.scratch import materialize_with_size, measure_size


def find_unknown_states(
    records: DataFrame, official_states: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return each ``state`` not found in ``official_states``, with its ``line_count``.

    ``suggestion`` is the official name with the smallest case-insensitive Levenshtein distance
    (``edits``), with ties broken by code point. Both are null if no name is within ``max_edits``.

    To avoid a cross join, each official name is split into ``max_edits`` + 1 segments. A spelling
    within ``max_edits`` contains at least one segment unchanged and near its original offset
    (Li et al., "Pass-Join", 2011), so an equi-join on the segments finds every candidate.
    """
    num_segments = max_edits + 1
    segment_start = f"(piece * name_length DIV {num_segments})"
    segment_length = f"((piece + 1) * name_length DIV {num_segments} - {segment_start})"
    explode_segments = f"explode(sequence(0, {max_edits})) AS piece"

    segment_index = (
        official_states.selectExpr(
            "state AS suggestion", "lower(state) AS name", explode_segments
        )
        .selectExpr("*", "length(name) AS name_length")
        .selectExpr("*", f"substr(name, {segment_start} + 1, {segment_length}) AS text")
    )
    probes = (
        records.groupBy("state")
        .agg(expr("count(*) AS line_count"))
        .join(official_states, "state", "left_anti")
        .selectExpr("*", "lower(state) AS spelling", explode_segments)
        .selectExpr("*", f"explode(sequence(-{max_edits}, {max_edits})) AS longer_by")
        # The number of edits before the first matching segment is bounded by that segment's index.
        .selectExpr("*", "explode(sequence(-piece, piece)) AS shift")
        .selectExpr("*", "length(spelling) + longer_by AS name_length")
        .selectExpr(
            "*",
            f"substr(spelling, {segment_start} + shift + 1, {segment_length}) AS text",
        )
    )
    return (
        join_lookup(
            probes,
            measure_size(segment_index),
            ["name_length", "piece", "text"],
            "left",
        )
        .withColumn("edits", levenshtein("spelling", "name"))
        .groupBy("state", "line_count")
        .agg(
            expr(
                f"min(IF(edits <= {max_edits}, struct(edits, suggestion), NULL)) AS best"
            )
        )
        .select("state", "line_count", "best.suggestion", "best.edits")
    )


def with_official_states(
    records: DataFrame, official_states: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Replace each misspelt ``state`` with its suggestion, keeping the original as ``spelling``.

    Values with no official name within ``max_edits`` are unchanged. Scans ``records`` twice.
    """
    corrections = find_unknown_states(records, official_states, max_edits).select(
        "state", "suggestion"
    )
    return (
        join_lookup(
            records, materialize_with_size(corrections.dropna()), ["state"], "left"
        )
        .withColumns(
            {"spelling": col("state"), "state": coalesce("suggestion", "state")}
        )
        .drop("suggestion")
    )
