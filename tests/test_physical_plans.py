"""Tests for the physical plan properties that determine how queries scale."""

import pytest

from tallyrank.operators.top_n import top_n
from tallyrank.plans import estimates, parsing, quality, ranking, reports
from tests.support import physical_plan


@pytest.mark.parametrize(
    "query",
    [
        parsing.parse_padded,
        parsing.parse_min_fields,
        parsing.recover_quoted_lines,
        quality.audit_bad_numbers,
        quality.compare_parse_policies,
        ranking.flatten_groups,
    ],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(spark, sample_dir, query):
    plan = physical_plan(query(spark, sample_dir))
    assert "Exchange" not in plan
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [
        ranking.top_n_per_group,
        ranking.top_n_custom_order,
        ranking.top_n_array,
        ranking.merge_top_lists,
    ],
)
def test_small_top_n_applies_group_limit_before_single_shuffle(
    spark, sample_dir, query
):
    _, pre_shuffle_plan = physical_plan(query(spark, sample_dir)).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_large_top_n_applies_partial_limit_before_both_shuffles(spark):
    df = spark.range(10_000).selectExpr("id", "id % 3 AS key")
    _, *pre_shuffle_stages = physical_plan(top_n(df, ["key"], ["id"], 100)).split(
        "Exchange"
    )
    assert [", Partial" in stage for stage in pre_shuffle_stages] == [True, True]


@pytest.mark.parametrize(
    "query",
    [
        quality.parse_metrics,
        quality.repeated_localities,
        quality.worst_batches_per_sender,
    ],
)
def test_line_is_split_once_regardless_of_filters(spark, sample_dir, query):
    assert physical_plan(query(spark, sample_dir)).count("split(") == 1


def test_filter_threshold_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = physical_plan(reports.filter_threshold(spark, sample_dir))
    assert "GreaterThan(population,999999)" in plan
    assert "ReadSchema: struct<state:string,locality:string,population:bigint>" in plan


def test_parse_metrics_scans_only_line_column(spark, sample_dir):
    plan = physical_plan(quality.parse_metrics(spark, sample_dir))
    assert "ReadSchema: struct<line:string>" in plan


@pytest.mark.parametrize(
    "query",
    [
        quality.unknown_states,
        estimates.approx_frequent_bad_numbers,
        reports.top_n_rollup,
    ],
)
def test_queries_avoid_nested_loop_and_cartesian_joins(spark, sample_dir, query):
    plan = physical_plan(query(spark, sample_dir))
    assert "NestedLoop" not in plan
    assert "Cartesian" not in plan
