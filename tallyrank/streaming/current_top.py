"""Incrementally maintain top-N rankings as places lose population, move or are withdrawn.

When a place drops out of the top N, the next largest must be known. Each published ranking is
therefore backed by a larger buffer, the *reserve* (Yi et al., "Efficient Maintenance of
Materialized Top-k Views", 2003). If a state has more places than fit, its reserve ends in a
sentinel row, the *fence*, which marks the position up to which the ranking is complete.

Each micro-batch updates the reserves and upserts its changes into a compacted copy of the place
register, bucketed by state. The register is queried only for states whose fence has moved into the
top N.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct
from pyspark.sql.streaming import StreamingQuery

from tallyrank.operators.revisions import (
    REVISION_COLUMNS,
    REVISION_VERSION,
    to_baseline_revisions,
    drop_withdrawn,
)
from tallyrank.operators.skew import join_lookup
from tallyrank.operators.top_n import largest_n
from tallyrank.records import RECORD, TOP_COUNT
from tallyrank.sources.keyed import BUCKET_ROWS, KeyedTable
from tallyrank.sources.scratch import Sized, materialize, measure_size
from tallyrank.sources.sinks import store
from tallyrank.sources.versions import MAIN_PART, VersionedTable
from tallyrank.streaming.runner import start_batch_commits

_RESERVE_PART = "reserve"
_INITIAL = "initial"


def start_current_top_n(
    revisions: DataFrame,
    places: DataFrame,
    table: VersionedTable,
    n: int = TOP_COUNT,
    extra_rows: int = 50,
    interval: str | None = None,
    bucket_rows: int = BUCKET_ROWS,
) -> list[StreamingQuery]:
    """Maintain the top ``n`` places by population in each state, starting from ``places``.

    Each reserve holds up to ``extra_rows`` additional places. Places with a null population are
    excluded. ``places`` is read only when the job first starts.
    """
    root = f"{table.root}/register"
    register = KeyedTable(
        table.spark, root, ["place_id"], REVISION_VERSION, "state", bucket_rows
    )
    top_n_store = _TopNStore(register, table, n, n + extra_rows)
    if table.latest() is None:
        top_n_store.publish_initial(places)
    # Spark's state store keeps the latest revision of each revised place and emits it whenever
    # a revision for that place arrives.
    latest_df = (
        revisions.groupBy("place_id")
        .agg(F.max(struct(*REVISION_COLUMNS)).alias("deciding"))
        .select("deciding.*")
    )
    return [
        start_batch_commits(
            latest_df,
            table,
            top_n_store.publish_changes,
            interval,
            output_mode="update",
        )
    ]


class _TopNStore:
    """Stores the top-N rankings and their reserves as runs of a versioned table."""

    def __init__(self, register: KeyedTable, table: VersionedTable, n: int, depth: int):
        self._register = register
        self._table = table
        self._n = n
        self._depth = depth

    def publish_initial(self, places: DataFrame) -> None:
        self._register.upsert(_INITIAL, to_baseline_revisions(places))
        with self._table.new_run(_INITIAL) as run_dir:
            self._write(run_dir, self._trim(_select_candidates(self._register.read())))

    def publish_changes(self, label: str, latest_df: DataFrame) -> None:
        changes = materialize(latest_df)
        self._register.upsert(label, changes)
        with self._table.new_run(label) as run_dir:
            # A fence marks a position in the sort order, so keep it even if its place has changed.
            stale_keys = measure_size(changes.selectExpr("place_id", "false AS fence"))
            previous_df = self._table.read(_RESERVE_PART).drop("pos")
            retained_df = join_lookup(
                previous_df, stale_keys, ["place_id", "fence"], "left_anti"
            )
            reserve_df = self._trim(
                retained_df.unionByName(_select_candidates(drop_withdrawn(changes)))
            )
            self._write(run_dir, self._refill(reserve_df))

    def _refill(self, reserve_df: DataFrame) -> DataFrame:
        """Rebuild the reserves of states whose fence has moved into the top N."""
        stored_df = materialize(reserve_df)
        depleted_states = measure_size(
            stored_df.filter(f"fence AND pos <= {self._n}").select("state")
        )
        if depleted_states.rows == 0:
            return stored_df
        rebuilt_df = self._trim(_select_candidates(self._places_in(depleted_states)))
        return join_lookup(
            stored_df, depleted_states, ["state"], "left_anti"
        ).unionByName(rebuilt_df)

    def _places_in(self, states: Sized) -> DataFrame:
        """Return the active places in ``states``, excluding rows superseded by a newer layer."""
        ids_by_layer = [layer.select("place_id") for layer in self._register.layers()]
        current_dfs = []
        for next_index, layer in enumerate(self._register.layers(states.frame), 1):
            df = join_lookup(layer, states, ["state"], "left_semi")
            if newer_ids := ids_by_layer[next_index:]:
                df = df.join(
                    reduce(DataFrame.union, newer_ids), "place_id", "left_anti"
                )
            current_dfs.append(df)
        return drop_withdrawn(reduce(DataFrame.unionByName, current_dfs))

    def _trim(self, candidates: DataFrame) -> DataFrame:
        """Rank each state's rows and truncate after the first fence, setting one if needed."""
        first_fence = F.min(expr("IF(fence, pos, NULL)")).over(
            Window.partitionBy("state")
        )
        return (
            largest_n(
                candidates,
                ["state"],
                "population",
                "place_id",
                "fence",
                n=self._depth + 1,
            )
            .withColumn("fence", expr(f"fence OR pos > {self._depth}"))
            .withColumn("first_fence", first_fence)
            .filter("first_fence IS NULL OR pos <= first_fence")
            .drop("first_fence")
        )

    def _write(self, run_dir: str, reserve_df: DataFrame) -> None:
        top_n_df = store(reserve_df, f"{run_dir}/{_RESERVE_PART}").filter(
            f"pos <= {self._n}"
        )
        columns = ["state", "pos", "place_id", "locality", "population"]
        top_n_df.select(*columns).write.parquet(f"{run_dir}/{MAIN_PART}")


def _select_candidates(places: DataFrame) -> DataFrame:
    return places.filter("population IS NOT NULL").selectExpr(
        "place_id", *RECORD, "false AS fence"
    )
