"""Duplicate detection, deduplication and reconciliation of reported localities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, dense_rank, lead, lit

from tallyrank.operators.skew import detect_hot_keys, join_null_safe
from tallyrank.operators.top_n import filter_top_n_candidates, largest_n
from tallyrank.records import RECORD, TOP_COUNT
from tallyrank.settings import get_shuffle_partitions
from tallyrank.sources.scratch import materialize

_BUCKETS_PER_ENTRY = 4
# Locality comes first because its higher cardinality resolves more sort comparisons.
_LOCALITY_KEY = ["locality", "state"]


def find_duplicate_localities(
    records: DataFrame, row_id: str | None = None
) -> DataFrame:
    """Return population statistics for each state and locality with more than one record.

    A first pass detects hot keys, the few localities too large for one task. Those are shuffled
    twice and all others once. If ``row_id`` names a unique column of the input lines, the first
    pass parses only the lines it samples.
    """
    hot_keys = detect_hot_keys(records, _LOCALITY_KEY, row_id)
    if hot_keys.rows == 0:
        return _summarize_small_localities(records)
    regular_df = join_null_safe(
        records, broadcast(hot_keys.frame), _LOCALITY_KEY, "left_anti"
    )
    hot_df = join_null_safe(
        records, broadcast(hot_keys.frame), _LOCALITY_KEY, "left_semi"
    )
    return _summarize_small_localities(regular_df).unionByName(
        _summarize_large_localities(hot_df)
    )


def _summarize_small_localities(records: DataFrame) -> DataFrame:
    """Compute running aggregates in population order and keep each locality's last row."""
    # Duplicates compress so well that coalescing partitions by size would overload the sort.
    partitioned = records.repartition(
        get_shuffle_partitions(records.sparkSession), *_LOCALITY_KEY
    )
    locality_window = Window.partitionBy(*_LOCALITY_KEY).orderBy("population")
    running_window = locality_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_stats = partitioned.select(
        "state",
        "locality",
        count("*").over(running_window).alias("line_count"),
        dense_rank().over(running_window).cast("bigint").alias("distinct_populations"),
        F.min("population").over(running_window).alias("lowest"),
        F.max("population").over(running_window).alias("highest"),
        lead(lit(False), default=True).over(locality_window).alias("is_last"),
    )
    return running_stats.filter("is_last AND line_count > 1").drop("is_last")


def _summarize_large_localities(records: DataFrame) -> DataFrame:
    """Aggregate in two stages, first by population to distribute a hot locality across tasks."""
    return (
        records.groupBy(*RECORD)
        .agg(F.expr("count(*) AS copies"))
        .groupBy("state", "locality")
        .agg(
            F.expr("sum(copies) AS line_count"),
            F.expr("count(*) AS distinct_populations"),
            F.expr("min(population) AS lowest"),
            F.expr("max(population) AS highest"),
        )
        .filter("line_count > 1")
    )


def max_population_per_locality(
    records: DataFrame, by: Sequence[str] = ("state",)
) -> DataFrame:
    """Return the highest reported population for each group and locality."""
    return records.groupBy(*by, "locality").agg(F.expr("max(population) AS population"))


def top_localities(
    records: DataFrame, by: Sequence[str] = ("state",), n: int = TOP_COUNT
) -> DataFrame:
    """Return the top ``n`` distinct localities per group, ranked by their highest population.

    The first pass hashes each group's localities into a few buckets and takes each bucket's
    maximum. The maxima belong to distinct localities, so the ``n``-th largest is a lower bound for
    the top ``n``. The second pass shuffles only the records at or above that threshold.
    """
    bucket = F.expr(f"pmod(xxhash64(locality), {_BUCKETS_PER_ENTRY * n}) AS __bucket")
    bucket_maxima = records.groupBy(*by, bucket).agg(
        F.expr("max(population) AS population")
    )
    thresholds = materialize(largest_n(bucket_maxima, by, "population", n=n))
    candidates = filter_top_n_candidates(records, thresholds, by, "population", n)
    return largest_n(
        max_population_per_locality(candidates, by), by, "population", "locality", n=n
    )


def reconcile(records: DataFrame, places: DataFrame) -> DataFrame:
    """Reconcile the latest reported population of each state and locality with the register.

    ``status`` is the first match among ``unreported``, ``new``, ``ambiguous`` (multiple places),
    ``confirmed`` and ``changed``. The tables are unioned and aggregated rather than joined, so a
    hot key on either side is partially aggregated before the shuffle.
    """
    reports = records.selectExpr(
        "state", "locality", "struct(sent_at, line_id, population) report"
    )
    named_places = places.dropna(subset=["state", "locality"]).select(
        "place_id", *RECORD
    )
    status_expr = """
        CASE WHEN reported_population IS NULL THEN 'unreported'
             WHEN place_count = 0 THEN 'new'
             WHEN place_count > 1 THEN 'ambiguous'
             WHEN reported_population = registered_population THEN 'confirmed'
             ELSE 'changed' END AS status
    """
    agg_exprs = {
        "reported_population": "max(report).population",
        "place_count": "count(place_id)",
        "place_id": "IF(count(place_id) = 1, max(place_id), NULL)",
        "registered_population": "IF(count(place_id) = 1, max(population), NULL)",
    }
    return (
        reports.unionByName(named_places, allowMissingColumns=True)
        .groupBy("locality", "state")
        .agg(*[F.expr(expr).alias(name) for name, expr in agg_exprs.items()])
        .selectExpr("state", "locality", status_expr, *agg_exprs)
    )
