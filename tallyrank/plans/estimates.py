"""Estimation queries: sketches over the raw lines and model predictions for the register."""

from pyspark.sql import DataFrame, SparkSession

from tallyrank.models.population import estimate_populations, fill_unknown_populations
from tallyrank.models.revisions import score_revisions
from tallyrank.operators import sketches
from tallyrank.operators.parsing import STRICT, classify_lines, parse
from tallyrank.operators.top_n import largest_n
from tallyrank.records import NUMBER_ERROR, TOP_COUNT
from tallyrank.sources.tables import read_table


def approx_population_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each state's p50, p90 and p99 population, for use in choosing thresholds."""
    records = parse(read_table(spark, data_dir, "population_lines"), STRICT)
    percentiles = sketches.approx_percentiles(
        records, ["state"], "population", [50, 90, 99]
    )
    return percentiles.select("state", "pct", "record_count", "population")


def approx_distinct_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's approximate distinct locality count and exact record count."""
    records = parse(read_table(spark, data_dir, "population_lines"), STRICT)
    return sketches.approx_distinct(records, ["state"], "locality", "localities")


def approx_frequent_bad_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the placeholder values that each cause about 1% or more of all number parsing errors."""
    lines = classify_lines(read_table(spark, data_dir, "population_lines"))
    frequent_values = sketches.approx_frequent_items(
        lines.filter(f"status = '{NUMBER_ERROR}'"), "bad_value"
    )
    return frequent_values.withColumnRenamed("total", "total_errors")


def estimate_missing_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every place's population so that missing values need not be ranked as 0."""
    predictions = estimate_populations(read_table(spark, data_dir, "places"))
    return predictions.select("place_id", "population", "estimate")


def top_n_with_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest places per state after imputing missing populations."""
    imputed = fill_unknown_populations(read_table(spark, data_dir, "places"))
    top_places = largest_n(imputed, ["state"], "population", "place_id", n=TOP_COUNT)
    return top_places.select(
        "state", "pos", "place_id", "locality", "population", "estimated"
    )


def score_wrong_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on reviewed revisions and predict each revision's probability of a wrong population."""
    revisions = read_table(spark, data_dir, "place_revisions")
    return score_revisions(revisions, read_table(spark, data_dir, "places"))
