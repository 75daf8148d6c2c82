from datetime import datetime

import pyarrow.parquet as pq

from tallyrank.operators.history import snapshot_as_of, build_place_history
from tallyrank.operators.ordering import with_next_row
from tallyrank.operators.revisions import build_revised_register
from tallyrank.sources.tables import read_table
from tests.support import to_multiset


def test_point_in_time_snapshot_matches_revised_register(spark, awkward_dir):
    places_df = read_table(spark, awkward_dir, "places")
    revisions_df = read_table(spark, awkward_dir, "place_revisions")
    history_df = build_place_history(places_df, revisions_df)
    for as_of in (datetime(2000, 1, 1), datetime(2024, 1, 31), datetime(2030, 1, 1)):
        effective_revisions_df = revisions_df.filter(
            f"revised_at IS NULL OR revised_at <= TIMESTAMP_NTZ '{as_of}'"
        )
        expected_df = build_revised_register(places_df, effective_revisions_df)
        assert to_multiset(
            snapshot_as_of(history_df, as_of).select(expected_df.columns)
        ) == to_multiset(expected_df)


def test_with_next_row_crosses_partition_boundaries_for_hot_key(spark):
    df = spark.range(20_000).selectExpr("id", "IF(id < 90, id DIV 3, NULL) AS k")
    result_df = with_next_row(df, ["k"], ["id"], ["id"])
    group_end_ids = {*range(2, 90, 3), 19_999}
    expected = [(n, None if n in group_end_ids else n + 1) for n in range(20_000)]
    assert to_multiset(result_df.select("id", "following.id")) == to_multiset(expected)
    assert (
        0
        < max(pq.read_table(part).num_rows for part in result_df.inputFiles())
        < 0.3 * 20_000
    )
