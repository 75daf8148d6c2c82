"""Upsert jobs that maintain the latest version of each row in a keyed table."""

from pyspark.sql import DataFrame, SparkSession

from tallyrank.operators.parsing import STRICT, parse
from tallyrank.operators.revisions import (
    REVISION_COLUMNS,
    REVISION_VERSION,
    to_baseline_revisions,
    drop_withdrawn,
)
from tallyrank.records import RECORD
from tallyrank.sources.keyed import KeyedTable

_LINE_VERSION = ("sent_at", "line_id")


def get_locality_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the target table for ``upsert_lines``."""
    # Put the higher-cardinality key first so sort comparisons short-circuit sooner.
    return KeyedTable(spark, root, ["locality", "state"], _LINE_VERSION)


def upsert_lines(table: KeyedTable, label: str, lines: DataFrame) -> bool:
    """Upsert the population of each state and locality from its most recently sent valid line."""
    return table.upsert(label, parse(lines, STRICT).select(*RECORD, *_LINE_VERSION))


def get_register_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the target table for ``apply_revisions``."""
    return KeyedTable(spark, root, ["place_id"], REVISION_VERSION)


def apply_revisions(
    register: KeyedTable, label: str, places: DataFrame, revisions: DataFrame
) -> bool:
    """Upsert revisions into the register table, seeding it from ``places`` on the first run.

    Withdrawn places are retained as tombstones so that a late-arriving older revision cannot
    restore them. ``read_register`` filters out the tombstones.
    """
    changes = revisions.select(*REVISION_COLUMNS)
    if register.history.latest() is None:
        changes = changes.unionByName(to_baseline_revisions(places))
    return register.upsert(label, changes)


def read_register(register: KeyedTable) -> DataFrame:
    """Read the active places in the register, each with its current ``revision_id``, if any."""
    return drop_withdrawn(register.read())
