"""Alerts over a stream of revisions."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from tallyrank.operators.skew import join_lookup
from tallyrank.operators.tables import above_threshold
from tallyrank.records import POPULATION_THRESHOLD
from tallyrank.sources.keyed import BUCKET_ROWS, KeyedTable
from tallyrank.sources.scratch import materialize_with_size
from tallyrank.sources.sinks import store
from tallyrank.sources.versions import MAIN_PART, VersionedTable
from tallyrank.streaming.runner import start_batch_commits


def start_threshold_watch(
    revisions: DataFrame,
    places: DataFrame,
    alerts: VersionedTable,
    threshold: int = POPULATION_THRESHOLD,
    interval: str | None = None,
    bucket_rows: int = BUCKET_ROWS,
) -> list[StreamingQuery]:
    """Append an alert the first time a revision puts a place's population above the threshold.

    Places already above the threshold in ``places`` when the job first starts never trigger an
    alert. Alerts are never duplicated or retracted. Read them with ``alerts.read_all()``.

    The only state is a watch list with one entry per place: its registered population and the run
    that raised its alert, if any. Each micro-batch reads only the buckets for its own place IDs.
    """
    root = f"{alerts.root}/watch-list"
    watch_list = KeyedTable(
        alerts.spark, root, ["place_id"], ["alerted_in"], "place_id", bucket_rows
    )
    initial_exprs = [
        "place_id",
        "population AS registered_population",
        "string(NULL) AS alerted_in",
    ]
    watch_list.upsert("initial", places.selectExpr(*initial_exprs))

    def raise_alerts(label: str, batch_df: DataFrame) -> None:
        first_revision = expr("min(struct(revision_id, population)) AS first")
        candidates = materialize_with_size(
            batch_df.groupBy("place_id")
            .agg(first_revision)
            .select("place_id", "first.*")
        )
        ids = candidates.bounding(candidates.frame.select("place_id"))
        entries_df = reduce(DataFrame.union, watch_list.layers(ids.frame))
        status_df = (
            join_lookup(entries_df, ids, ["place_id"], "left_semi")
            .groupBy("place_id")
            .agg(
                expr("max(registered_population) AS registered_population"),
                expr("max(alerted_in) AS alerted_in"),
            )
        )
        # A run replayed after a crash may find watch list entries from its previous attempt.
        new_alerts_df = (
            candidates.frame.join(status_df, "place_id", "left")
            .filter(
                f"registered_population IS NULL OR registered_population <= {threshold}"
            )
            .filter(f"alerted_in IS NULL OR alerted_in = '{label}'")
            .select("place_id", "registered_population", "revision_id", "population")
        )
        with alerts.new_run(label) as run_dir:
            alerted_df = store(new_alerts_df, f"{run_dir}/{MAIN_PART}").select(
                "place_id", "registered_population"
            )
            watch_list.upsert(label, alerted_df.withColumn("alerted_in", lit(label)))

    breaches_df = above_threshold(
        revisions.filter("NOT withdrawn"), threshold=threshold
    )
    columns = ["place_id", "revision_id", "population"]
    return [
        start_batch_commits(
            breaches_df.select(*columns), alerts, raise_alerts, interval
        )
    ]
