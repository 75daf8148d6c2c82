"""Check that every query with reference SQL exactly matches the result of that SQL in DuckDB."""

import pytest

from tallyrank.plans import (
    estimates,
    files,
    parsing,
    quality,
    ranking,
    reports,
    stored,
    streams,
)
from tests.support import to_multiset, run_sql

REFERENCE_SQL = {
    query: getattr(module, f"{name.upper()}_SQL")
    for module in (
        estimates,
        files,
        parsing,
        quality,
        ranking,
        reports,
        stored,
        streams,
    )
    for name, query in vars(module).items()
    if callable(query) and hasattr(module, f"{name.upper()}_SQL")
}

QUERIES_WITH_LOOKUPS = [
    files.job_report,
    parsing.parse_other_delimiters,
    quality.batch_quality_gate,
    quality.resent_batches,
    ranking.top_ranks_per_group,
    reports.audit_merger_notices,
    reports.largest_places_to_half,
    reports.rank_after_mergers,
    reports.rank_size_fit,
    reports.state_summary,
    stored.apply_revisions,
    stored.upsert_validated_lines,
    streams.stream_current_top_n,
]


def assert_matches_sql(spark, query, data_dir):
    result_df = query(spark, data_dir)
    columns, expected = run_sql(data_dir, REFERENCE_SQL[query])
    assert result_df.columns == columns
    assert to_multiset(result_df) == to_multiset(expected)
    return expected


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_sample_tables(spark, sample_dir, query):
    assert assert_matches_sql(spark, query, sample_dir)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_edge_case_tables(spark, awkward_dir, query):
    assert assert_matches_sql(spark, query, awkward_dir)


@pytest.mark.parametrize("query", QUERIES_WITH_LOOKUPS)
def test_edge_case_tables_without_broadcasts(spark, awkward_dir, no_broadcasts, query):
    assert assert_matches_sql(spark, query, awkward_dir)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_empty_tables(spark, empty_dir, query):
    assert_matches_sql(spark, query, empty_dir)
