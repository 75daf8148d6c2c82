import pytest

from tallyrank.operators.skew import detect_hot_keys, join_lookup
from tallyrank.sources.scratch import materialize_with_size, measure_size
from tests.support import (
    to_multiset,
    largest_partition_fraction,
    overridden,
    physical_plan,
    input_rows_per_stage,
    table,
)

BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows have a null key."""
    df = spark.range(0, 40_000, numPartitions=32)
    return df.selectExpr("id", "IF(id % 2 = 0, NULL, id % 3000) AS key")


@pytest.fixture
def lookup(spark):
    entries = [(None, "none"), *[(key, f"label {key}") for key in range(2000)]]
    return measure_size(table(spark, "key bigint, label string", entries))


def test_detect_hot_keys_assigns_salt_buckets_by_key_frequency(skewed):
    ((key, num_salts),) = detect_hot_keys(skewed, ["key"]).frame.collect()
    assert key is None
    assert 12 <= num_salts <= 20


def test_detect_hot_keys_by_row_id_evaluates_keys_only_for_sampled_rows(skewed):
    key_expr = "explode(array(IF(xxhash64(id) % 100 = 0, key, raise_error('not sampled')))) AS key"
    ((key, num_salts),) = detect_hot_keys(
        skewed.selectExpr("id", key_expr), ["key"], "id"
    ).frame.collect()
    assert key is None
    assert 12 <= num_salts <= 20


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_null_safe_join(skewed, lookup, either_join, how):
    right_df = lookup.frame.withColumnRenamed("key", "other")
    expected_df = skewed.join(
        right_df, skewed.key.eqNullSafe(right_df.other), how
    ).drop("other")
    assert to_multiset(join_lookup(skewed, lookup, ["key"], how)) == to_multiset(
        expected_df
    )


def test_shuffle_join_salts_hot_key(spark, skewed, lookup, no_broadcasts):
    with overridden(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert (
            largest_partition_fraction(join_lookup(skewed, lookup, ["key"], "left"))
            < 0.3
        )


def test_precomputed_hot_keys_are_salted_without_extra_scan(
    spark, skewed, lookup, no_broadcasts
):
    hot_keys = detect_hot_keys(skewed, ["key"])
    baseline = input_rows_per_stage(spark)
    joined_df = join_lookup(skewed, lookup, ["key"], "left", hot=hot_keys)
    assert (input_rows_per_stage(spark) - baseline).total() == 0
    with overridden(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert largest_partition_fraction(joined_df) < 0.3


def test_lookup_is_broadcast_only_within_threshold(spark, lookup):
    df = spark.range(100_000).withColumnRenamed("id", "key")
    with overridden(spark, BROADCAST_SETTING, str(lookup.bytes)):
        assert "BroadcastHashJoin" in physical_plan(join_lookup(df, lookup, ["key"]))
    with overridden(spark, BROADCAST_SETTING, str(lookup.bytes - 1)):
        materialized = materialize_with_size(lookup.frame)
        assert "BroadcastHashJoin" not in physical_plan(
            join_lookup(df, materialized, ["key"])
        )
