import re
from types import SimpleNamespace

import pytest

from tallyrank.settings import get_broadcast_threshold, with_setting
from tallyrank.sources.filesystem import HadoopPath
from tallyrank.sources.scratch import (
    has_at_most_rows,
    materialize,
    materialize_with_size,
    may_fit_broadcast,
    measure_size,
    scratch_path,
    scratch_scope,
)
from tests.support import overridden, physical_plan

BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"


def test_size_uses_uncompressed_bytes_for_strings_and_arrays(spark):
    df = spark.range(100).selectExpr(
        "repeat('x', 1000) text", "array(repeat('y', 500)) list"
    )
    materialized = materialize_with_size(df)
    measured = measure_size(df)
    assert (materialized.rows, materialized.bytes) == (measured.rows, measured.bytes)
    assert materialized.rows == 100
    assert 150_000 < materialized.bytes < 160_000


def test_has_at_most_rows_avoids_full_scan(spark):
    df = spark.range(0, 100_000, numPartitions=100)
    assert not has_at_most_rows(
        df.filter("IF(id < 50000, true, raise_error('read too far'))"), 1500
    )


def test_may_fit_broadcast_rejects_large_tables(spark):
    with overridden(spark, BROADCAST_SETTING, "1600"):
        assert may_fit_broadcast(spark.range(100))
        assert not may_fit_broadcast(spark.range(101))
    with overridden(spark, BROADCAST_SETTING, "-1"):
        assert not may_fit_broadcast(spark.range(0))


@pytest.mark.parametrize(
    ("setting", "size"), [("64b", 64), ("2k", 2048), ("1GB", 2**30)]
)
def test_get_broadcast_threshold_parses_units(spark, setting, size):
    with overridden(spark, BROADCAST_SETTING, setting):
        assert get_broadcast_threshold(spark) == size


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    first = scratch_path(session, "x")
    second = scratch_path(session, "x")
    assert first != second
    assert first.startswith(str(tmp_path))


def test_local_session_does_not_require_or_set_checkpoint_dir(spark):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context,
        conf={},
        _jvm=spark._jvm,
        _jsparkSession=spark._jsparkSession,
    )
    assert scratch_path(session, "x").startswith("file:")


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "x")


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    before_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_df = materialize(spark.range(2))
        assert scoped_df.count() == 2
    after_df = materialize(spark.range(3))
    assert not HadoopPath(spark, scoped_df.inputFiles()[0]).exists()
    assert (before_df.count(), after_df.count()) == (1, 3)


def test_existing_dir_cannot_be_used_as_temp_dir(spark, tmp_path):
    existing_dir = HadoopPath(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        existing_dir.make_temporary_folder()
    with pytest.raises(FileExistsError), existing_dir.as_temporary_folder():
        pass
    assert tmp_path.exists()


def test_with_setting_does_not_leak_into_session_conf(spark):
    df = with_setting(
        spark.range(9).repartition("id"), "spark.sql.shuffle.partitions", "3"
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert re.search(r"hashpartitioning\(id#\d+L, 3\)", physical_plan(df))
