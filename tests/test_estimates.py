"""Tests that sketches and samples stay within their error bounds."""

import bisect
import math
from collections import Counter

import pytest

from tallyrank.operators import sketches
from tallyrank.operators.quality import sample_rejected
from tallyrank.plans import estimates
from tallyrank.plans.line_sql import STRICT_LINES_SQL
from tallyrank.plans.quality import sample_rejected_lines
from tallyrank.sources.tables import read_table
from tests.support import LONG_MAX, to_multiset, group_rows, overridden, run_sql


def query_strict_lines(data_dir, query):
    return run_sql(data_dir, f"WITH {STRICT_LINES_SQL} {query}")[1]


def test_population_quantiles(spark, data_dir):
    records = query_strict_lines(
        data_dir, "SELECT state, population FROM valid ORDER BY population"
    )
    by_state = group_rows(records, lambda record: record[0])
    result = estimates.approx_population_quantiles(spark, data_dir).collect()
    assert to_multiset([row[:2] for row in result]) == to_multiset(
        [(s, p) for s in by_state for p in (50, 90, 99)]
    )
    for row in result:
        values = [population for _, population in by_state[row.state]]
        min_rank = values.index(row.population) + 1
        max_rank = bisect.bisect(values, row.population)
        tolerance = len(values) / 1000 + 1
        assert row.record_count == len(values)
        assert (
            min_rank - tolerance <= len(values) * row.pct / 100 <= max_rank + tolerance
        )


def test_large_group_percentiles_preserve_64_bit_precision(spark):
    row_count = 1_000_000
    df = spark.range(row_count).selectExpr(
        f"{LONG_MAX} - (id * 7919) % {row_count} AS n"
    )
    for row in sketches.approx_percentiles(df, [], "n", [1, 50, 99]).collect():
        rank = row_count - (LONG_MAX - row.n)
        assert abs(rank - row_count * row.pct / 100) <= row_count / 1000


def test_distinct_localities(spark, data_dir):
    query = "SELECT state, count(*), count(DISTINCT locality) FROM valid GROUP BY state"
    expected = sorted(query_strict_lines(data_dir, query))
    result = sorted(estimates.approx_distinct_localities(spark, data_dir).collect())
    for row, (state, record_count, locality_count) in zip(
        result, expected, strict=True
    ):
        assert (row.state, row.record_count) == (state, record_count)
        assert abs(row.localities - locality_count) <= max(2, 0.05 * locality_count)


def test_approx_distinct_counts_empty_strings_and_ignores_nulls(spark):
    df = spark.range(600_000).selectExpr(
        "id < 9 AS few",
        "IF(id < 9, get(array('', 'a'), int(id % 3)), string(id % 200000)) AS name",
    )
    actual = dict(
        sketches.approx_distinct(df, ["few"], "name", "n").select("few", "n").collect()
    )
    assert actual == {True: 2, False: pytest.approx(200_000, rel=0.03)}


def assert_frequency_estimates(result, exact_counts):
    total = exact_counts.total()
    assert {row[0] for row in result} >= {
        value for value, n in exact_counts.items() if n >= total / 100
    }
    assert len({row[0] for row in result}) == len(result)
    for value, estimate, reported_total in result:
        assert reported_total == total
        assert exact_counts[value] >= total / 200
        assert abs(estimate - exact_counts[value]) <= total / 400


def test_frequent_bad_numbers(spark, data_dir):
    errors = query_strict_lines(
        data_dir, "SELECT text FROM checked WHERE status = 'number_error'"
    )
    exact_counts = Counter(text.split(",", 2)[2] for (text,) in errors)
    with overridden(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert_frequency_estimates(
            estimates.approx_frequent_bad_numbers(spark, data_dir).collect(),
            exact_counts,
        )


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = """CASE WHEN id % 100 = 0 THEN 'spread out' WHEN id < 4100 THEN 'in one partition'
                    WHEN id % 210 = 1 THEN 'too rare' ELSE string(id) END AS v"""
    df = spark.range(0, 400_000, numPartitions=5).selectExpr(value_expr)
    exact_counts = Counter(df.toArrow()["v"].to_pylist())
    assert_frequency_estimates(
        sketches.approx_frequent_items(df, "v").collect(), exact_counts
    )


def test_rejected_line_sample_covers_all_groups_and_is_unbiased(spark, data_dir):
    query = (
        "SELECT sender, status, line_id, line FROM checked WHERE status LIKE '%error'"
    )
    groups = group_rows(
        query_strict_lines(data_dir, f"{query} ORDER BY line_id"), lambda row: row[:2]
    )
    samples = group_rows(
        sample_rejected_lines(spark, data_dir).collect(), lambda row: row[:2]
    )
    assert samples.keys() == groups.keys()

    centered_ranks = []
    for key, rows in samples.items():
        group = groups[key]
        ranks = {group.index((*key, row.line_id, row.line)) for row in rows}
        assert len(ranks) == min(20, len(group))
        assert sorted(row.pos for row in rows) == list(range(1, len(ranks) + 1))
        assert {row.rejected_lines for row in rows} == {len(group)}
        centered_ranks += [(rank + 0.5) / len(group) - 0.5 for rank in ranks]
    assert abs(sum(centered_ranks)) <= math.sqrt(len(centered_ranks))


def test_sample_depends_on_seed_but_not_partitioning(spark, awkward_dir):
    lines_df = read_table(spark, awkward_dir, "population_lines")
    sample = to_multiset(sample_rejected(lines_df, seed=1))
    assert to_multiset(sample_rejected(lines_df.repartition(3), seed=1)) == sample
    assert to_multiset(sample_rejected(lines_df, seed=2)) != sample
