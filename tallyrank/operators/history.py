"""Place version history (SCD Type 2) and point-in-time snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tallyrank.operators.ordering import with_next_row
from tallyrank.operators.revisions import (
    REVISION_COLUMNS,
    REVISION_VERSION,
    to_baseline_revisions,
)
from tallyrank.records import RECORD


def build_place_history(places: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return every version of each place with its validity interval ``[valid_from, valid_to)``.

    A null bound is open-ended. If a place has several revisions with the same timestamp, the
    highest id is kept. A withdrawal closes the previous version without producing a row.
    """
    changelog = to_baseline_revisions(places).unionByName(
        revisions.select(*REVISION_COLUMNS)
    )
    return (
        with_next_row(changelog, ["place_id"], REVISION_VERSION, ["revised_at"])
        .filter("following IS NULL OR NOT following.revised_at <=> revised_at")
        .filter("NOT withdrawn")
        .selectExpr(
            "place_id",
            "revision_id",
            *RECORD,
            "revised_at AS valid_from",
            "following.revised_at AS valid_to",
        )
    )


def snapshot_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the register as of a UTC timestamp, so that past reports can be rebuilt."""
    as_of_ts = lit(as_of.isoformat()).cast("timestamp_ntz")
    has_started = coalesce(col("valid_from") <= as_of_ts, lit(True))
    has_ended = coalesce(col("valid_to") <= as_of_ts, lit(False))
    return history.filter(has_started & ~has_ended).drop("valid_from", "valid_to")
