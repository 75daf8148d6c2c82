import pytest
from pyspark.sql.functions import col

from tallyrank.operators.tiers import size_tiers
from tallyrank.plans.reports import SIZE_TIERS_SQL
from tallyrank.sources.tables import read_table
from tests.support import LONG_MAX, to_multiset, run_sql, table


def test_combined_distributed_and_in_row_passes_match_sql(
    spark, sample_dir, either_join
):
    tiers_df = size_tiers(read_table(spark, sample_dir, "places"), max_sizes_in_row=20)
    assert to_multiset(tiers_df) == to_multiset(run_sql(sample_dir, SIZE_TIERS_SQL)[1])


@pytest.mark.parametrize("max_sizes_in_row", [0, 100])
def test_mean_and_share_comparisons_use_exact_arithmetic(spark, max_sizes_in_row):
    populations = {
        "two fifths": [LONG_MAX - 1] * 3 + [LONG_MAX] * 2,
        "just over": [1] * 59 + [9] * 41,
        None: [1, 2, 3],
    }
    rows = [
        (state, population)
        for state, values in populations.items()
        for population in values
    ]
    places_df = table(spark, "state string, population bigint", rows)
    assert to_multiset(
        size_tiers(places_df, max_sizes_in_row=max_sizes_in_row)
    ) == to_multiset(
        [
            ("two fifths", 1, 5, LONG_MAX - 1),
            ("two fifths", 2, 2, LONG_MAX),
            ("just over", 1, 100, 1),
            (None, 1, 3, 1),
            (None, 2, 1, 3),
        ]
    )


def test_tier_counts_are_scale_invariant(spark, sample_dir):
    places_df = read_table(spark, sample_dir, "places")
    scaled_df = places_df.withColumn("population", col("population") * 1009)
    assert to_multiset(size_tiers(scaled_df).drop("lowest")) == to_multiset(
        size_tiers(places_df).drop("lowest")
    )
