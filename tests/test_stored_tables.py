"""Check that incrementally built tables tolerate reruns, out-of-order data and crashes."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tallyrank.jobs import upsert
from tallyrank.jobs.top_n import merge_closed_months, archive_by_month
from tallyrank.plans import stored
from tallyrank.records import RECORD
from tallyrank.sources.daily import DailyTable
from tallyrank.sources.filesystem import HadoopPath
from tallyrank.sources.keyed import KeyedTable
from tallyrank.sources.tables import read_table
from tallyrank.sources.versions import VersionedTable
from tests.faults import InjectedFailure, crash_before_commit
from tests.support import to_multiset, run_sql, table


@pytest.fixture
def target(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"))


def test_read_raises_when_table_has_no_runs(target):
    assert target.runs() == {}
    with pytest.raises(FileNotFoundError):
        target.read()


def test_runs_are_listed_in_commit_order(spark, target):
    target.publish("z", spark.range(1))
    target.publish("a", spark.range(2))
    assert list(target.runs()) == ["z", "a"]
    assert (target.read().count(), target.read_all().count()) == (2, 3)


def test_uncommitted_run_is_not_visible_and_can_be_retried(spark, target):
    target.publish("first", spark.range(1))
    with crash_before_commit(), pytest.raises(InjectedFailure):
        target.publish("second", spark.range(5))
    assert target.read_all().count() == 1
    target.publish("second", spark.range(2))
    assert target.read_all().count() == 3


@pytest.mark.parametrize("label", ["first", "a.b", "../up", ""])
def test_publish_rejects_duplicate_or_invalid_label(spark, target, label):
    target.publish("first", spark.range(1))
    with pytest.raises(ValueError):
        target.publish(label, spark.range(1))


def test_commit_fails_on_concurrent_write(spark, target):
    with pytest.raises(RuntimeError, match="another writer"), target.new_run("slow"):
        target.publish("quick", spark.range(1))
    assert list(target.runs()) == ["quick"]


def test_commit_does_not_list_full_history(target):
    for number in range(1, 5000):
        name = f"{number:010d}.old-{number}.{'0' * 32}"
        marker = Path(target.root, "_commits", name[:5], name[5:8], name)
        marker.parent.mkdir(parents=True, exist_ok=True)
        marker.touch()
    # Simulate the empty directory left by a run that crashed just before writing its commit marker.
    Path(target.root, "_commits", "00000", "050").mkdir()
    original_names, listed = HadoopPath.names, []

    def spy_names(path, pattern):
        listed.extend(entries := original_names(path, pattern))
        return entries

    with mock.patch.object(HadoopPath, "names", spy_names), target.new_run("new"):
        pass
    assert len(listed) < 400
    assert target.latest() == target.find("new") and target.latest().number == 5000
    assert len(target.runs()) == 5000


def test_small_upsert_does_not_rewrite_base_files(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path / "keyed"), ["id"], ["version"])
    keyed_table.upsert("all", spark.range(1000).selectExpr("id", "1 AS version"))
    original_files = set(keyed_table.read().inputFiles())
    update_df = spark.range(7, 8).selectExpr("id", "2 AS version")
    with crash_before_commit(), pytest.raises(InjectedFailure):
        keyed_table.upsert("one", update_df)
    assert set(keyed_table.read().inputFiles()) == original_files

    assert keyed_table.upsert("one", update_df) and not keyed_table.upsert(
        "one", update_df
    )
    base_df, delta_df = keyed_table.layers()
    assert (set(base_df.inputFiles()), delta_df.count()) == (original_files, 1)
    assert to_multiset(keyed_table.read()) == to_multiset(
        [(n, 1 + (n == 7)) for n in range(1000)]
    )


def test_layers_are_compacted_and_support_bucket_pruning(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path / "keyed"), ["id"], ["version"], "id", bucket_rows=20
    )
    for run, size in enumerate([200, 30, 5, 5, 5]):
        keyed_table.upsert(
            f"run-{run}", spark.range(size).selectExpr("id", f"{run % 4} AS version")
        )
    assert [layer.count() for layer in keyed_table.layers()] == [200, 30, 5]
    assert to_multiset(keyed_table.read()) == to_multiset(
        [(n, 3 if n < 5 else int(n < 30)) for n in range(200)]
    )
    scanned_ids = [
        row.id for row in keyed_table.layers(spark.range(77, 78))[0].collect()
    ]
    assert 77 in scanned_ids and len(scanned_ids) < 40
    keyed_table.upsert("large", spark.range(100).selectExpr("id", "9 AS version"))
    assert [layer.count() for layer in keyed_table.layers()] == [200]


def test_daily_table_rewrites_only_affected_days(spark, tmp_path):
    totals = DailyTable(spark, str(tmp_path / "totals"), day="day")

    def merge_batch(label, rows):
        batch_df = table(spark, "day int, n bigint", rows)
        return totals.fold(
            label, batch_df, lambda df: df.groupBy("day").agg(F.sum("n").alias("n"))
        )

    merge_batch("a", [(1, 1), (2, 1), (2, 1)])
    merge_batch("b", [(2, 10), (3, 10)])
    merge_batch("c", [(4, 100)])
    merge_batch("nothing", [])
    assert not merge_batch("b", [(2, 10), (3, 10)])
    assert sorted(totals.read().collect()) == [(1, 1), (2, 12), (3, 10), (4, 100)]
    assert totals.read_all().count() == 5


def test_upsert_result_is_independent_of_batching(spark, awkward_dir, tmp_path):
    target = upsert.get_locality_table(spark, str(tmp_path / "table"))
    lines_df = read_table(spark, awkward_dir, "population_lines")
    newest_first = [
        "sent_at >= '2024-02-01'",
        "sent_at < '2024-02-01'",
        "sent_at IS NULL",
        "true",
    ]
    for run, predicate in enumerate(newest_first):
        assert upsert.upsert_lines(target, f"run-{run}", lines_df.filter(predicate))
    assert not upsert.upsert_lines(target, "run-0", lines_df)
    _, expected = run_sql(awkward_dir, stored.UPSERT_VALIDATED_LINES_SQL)
    assert to_multiset(target.read().select(*RECORD, "line_id")) == to_multiset(
        expected
    )


def test_apply_revisions_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    target = upsert.get_register_table(spark, str(tmp_path / "table"))
    places_df = read_table(spark, awkward_dir, "places")
    revisions_df = read_table(spark, awkward_dir, "place_revisions")
    _, expected = run_sql(awkward_dir, stored.APPLY_REVISIONS_SQL)

    upsert.apply_revisions(
        target, "withdrawals", places_df, revisions_df.filter("withdrawn")
    )
    upsert.apply_revisions(
        target, "others", places_df, revisions_df.filter("NOT withdrawn")
    )
    assert to_multiset(upsert.read_register(target)) == to_multiset(expected)
    upsert.apply_revisions(target, "again", places_df, revisions_df)
    assert to_multiset(upsert.read_register(target)) == to_multiset(expected)


def test_merge_closed_months_is_idempotent_and_resumable(spark, awkward_dir, target):
    lines_df = read_table(spark, awkward_dir, "population_lines")
    assert merge_closed_months(target, lines_df, date(2024, 2, 1)) == [date(2024, 1, 1)]
    january_snapshot = to_multiset(target.read())
    assert merge_closed_months(target, lines_df, date(2024, 2, 1)) == []
    with crash_before_commit(), pytest.raises(InjectedFailure):
        merge_closed_months(target, lines_df, date.max)
    assert to_multiset(target.read()) == january_snapshot

    assert merge_closed_months(target, lines_df, date.max) == [
        date(2024, 2, 1),
        date(2024, 4, 1),
    ]
    assert merge_closed_months(target, lines_df, date.max) == []
    assert to_multiset(target.read_all()) == to_multiset(
        run_sql(awkward_dir, stored.INCREMENTAL_TOP_N_SQL)[1]
    )


def test_mid_month_run_loses_no_data_and_skips_merged_partitions(
    spark, awkward_dir, target
):
    lines_df = read_table(spark, awkward_dir, "population_lines")
    archive = f"{target.root}-archive"
    start_date = date.min
    for today, closed_months in [
        (date(2024, 1, 31), []),
        (date(2024, 2, 2), [1]),
        (date.max, [2, 4]),
    ]:
        date_filter = (
            f"date(received_at) >= '{start_date}' AND date(received_at) < '{today}'"
        )
        archive_by_month(lines_df.filter(date_filter), archive)
        months = merge_closed_months(
            target, spark.read.schema(lines_df.schema).parquet(archive), today
        )
        assert [month.month for month in months] == closed_months
        start_date = today
        for month in months:
            for part_file in Path(archive).glob(f"received_month={month}/part-*"):
                part_file.write_text(
                    "deliberately corrupted for the test, so that reading it fails"
                )
    assert to_multiset(target.read_all()) == to_multiset(
        run_sql(awkward_dir, stored.INCREMENTAL_TOP_N_SQL)[1]
    )


def test_month_without_valid_records_still_commits_run(spark, target):
    rows = [(1, date(2024, 1, 5), "A,x,1"), (2, date(2024, 2, 5), "short")]
    lines_df = table(spark, "line_id int, received_at date, line string", rows)
    merge_closed_months(target, lines_df, date.max)
    assert to_multiset(target.read_all()) == to_multiset(
        [(date(2024, m, 1), "A", 1, 1, "x", 1) for m in (1, 2)]
    )
