"""Score revisions to detect populations that are well-formed but probably incorrect.

Revisions are grouped into a hierarchy of cells: by the signs of the new and registered
populations, then by their ratio, then by the household size the new population implies. A cell's
score is its error rate, shrunk towards its parent cell's score. This captures patterns that a
linear model cannot, such as a factor of ten being more suspicious than a factor of fifty.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit

from tallyrank.models.folds import assign_fold, out_of_fold_sums
from tallyrank.operators.skew import join_lookup
from tallyrank.sources.scratch import materialize, measure_size

# Bin edges for the ratio between the new and registered populations. One bin covers the factor of
# ten caused by an extra or missing digit.
_DRIFT_EDGES = (1.03, 1.06, 1.1, 1.15, 1.3, 1.65, 2.7, 7.5, 13.5)
# Bin edges for residents per dwelling.
_HOUSEHOLD_EDGES = (0.5, 1, 1.5, 4, 7, 14)

_FEATURE_COLUMNS = ("signs", "drift", "household")
# Pseudo-count of revisions that shrinks each cell's score towards its parent's score.
_PRIOR_REVISIONS = 10


def score_revisions(revisions: DataFrame, places: DataFrame) -> DataFrame:
    """Return one row per distinct, non-withdrawn revision, with a ``score`` between 0 and 1.

    The score estimates the probability that the revision is wrong. It is fitted out-of-fold on
    revisions with a ``found_wrong`` label, so a revision's own label never affects its score.
    """
    features = materialize(_extract_features(revisions, places))
    # Safe to broadcast: the bins are fixed, giving at most a few thousand cells across all folds.
    scored = features.join(
        broadcast(_fit_cell_scores(features)), [*_FEATURE_COLUMNS, "fold"]
    )
    return scored.select("revision_id", "place_id", "found_wrong", "score")


def _extract_features(revisions: DataFrame, places: DataFrame) -> DataFrame:
    active_revisions = (
        revisions.filter("NOT withdrawn")
        .select("revision_id", "place_id", "population", "found_wrong")
        .distinct()
    )
    place_lookup = measure_size(
        places.selectExpr("place_id", "population AS registered", "dwellings")
    )
    drift_ratio = (
        "try_divide(greatest(population, registered), least(population, registered))"
    )
    household_size = "try_divide(population, dwellings)"
    return join_lookup(active_revisions, place_lookup, ["place_id"], "left").select(
        "revision_id",
        "place_id",
        "found_wrong",
        assign_fold("revision_id"),
        expr(
            f"4 * {_bin_index_sql('population', (0, 1))} + {_bin_index_sql('registered', (0, 1))} AS signs"
        ),
        expr(f"{_bin_index_sql(drift_ratio, _DRIFT_EDGES)} AS drift"),
        expr(f"{_bin_index_sql(household_size, _HOUSEHOLD_EDGES)} AS household"),
    )


def _bin_index_sql(value_expr: str, edges: tuple[float, ...]) -> str:
    """Build SQL for a value's bin index: the number of edges at or below it, or -1 for null."""
    index_expr = " + ".join(f"int({value_expr} >= {edge}D)" for edge in edges)
    return f"coalesce({index_expr}, -1)"


def _fit_cell_scores(features: DataFrame) -> DataFrame:
    """Compute the smoothed error rate, ``score``, for each cell and held-out fold."""
    fold_stats = features.groupBy(*_FEATURE_COLUMNS, "fold").agg(
        expr("count(found_wrong) AS labelled"), expr("count_if(found_wrong) AS wrong")
    )
    score = lit(0.5)
    for depth in range(len(_FEATURE_COLUMNS) + 1):
        cell_window = Window.partitionBy("fold", *_FEATURE_COLUMNS[:depth])
        error_count = F.sum("wrong").over(cell_window)
        label_count = F.sum("labelled").over(cell_window)
        score = (error_count + score * _PRIOR_REVISIONS) / (
            label_count + _PRIOR_REVISIONS
        )
    cell_stats = out_of_fold_sums(fold_stats, _FEATURE_COLUMNS, ["labelled", "wrong"])
    return cell_stats.select(*_FEATURE_COLUMNS, "fold", score.alias("score"))
