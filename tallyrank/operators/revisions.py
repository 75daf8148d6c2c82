"""Deduplicate records to the latest version per key, regardless of arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc_nulls_last

from tallyrank.operators.skew import join_null_safe
from tallyrank.operators.top_n import first_per_group
from tallyrank.records import RECORD
from tallyrank.sources.scratch import materialize_with_size, may_fit_broadcast

# Ordering columns for a place's revisions; the highest values identify the latest revision.
REVISION_VERSION = ("revised_at", "revision_id")
REVISION_COLUMNS = ("place_id", *REVISION_VERSION, "withdrawn", *RECORD)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record per key by ``version_cols``, treating nulls as oldest."""
    return first_per_group(
        df, keys, [desc_nulls_last(column) for column in version_cols]
    )


def upsert_latest_records(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Upsert ``updates`` into ``target``, keeping the latest record per key.

    ``target`` must have one row per key. If the updates are small enough to broadcast, unmatched
    target rows skip the shuffle.
    """
    if not may_fit_broadcast(updates):
        return get_latest_records(target.unionByName(updates), keys, version_cols)
    latest_updates = materialize_with_size(
        get_latest_records(updates, keys, version_cols)
    )
    if not latest_updates.fits_broadcast:
        return get_latest_records(
            target.unionByName(latest_updates.frame), keys, version_cols
        )
    updated_keys = broadcast(latest_updates.frame.select(*keys))
    candidates = join_null_safe(target, updated_keys, keys, "left_semi").unionByName(
        latest_updates.frame
    )
    return join_null_safe(target, updated_keys, keys, "left_anti").unionByName(
        get_latest_records(candidates, keys, version_cols)
    )


def to_baseline_revisions(places: DataFrame) -> DataFrame:
    """Convert the register to baseline revisions that are older than any real revision."""
    return places.selectExpr(
        "place_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS revised_at",
        "CAST(NULL AS BIGINT) AS revision_id",
        "false AS withdrawn",
        *RECORD,
    )


def build_revised_register(places: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply all revisions and return the remaining places with their latest ``revision_id``."""
    updates = revisions.select(*REVISION_COLUMNS)
    return drop_withdrawn(
        upsert_latest_records(
            to_baseline_revisions(places), updates, ["place_id"], REVISION_VERSION
        )
    )


def drop_withdrawn(latest_revisions: DataFrame) -> DataFrame:
    """Filter out places whose latest revision marks them as withdrawn."""
    return latest_revisions.filter("NOT withdrawn").select(
        "place_id", *RECORD, "revision_id"
    )
