"""Estimate population from dwelling count or land area.

The model is ``ln(population) = intercept + slope * ln(predictor) + state offset``, fitted
separately for each *basis*: the best predictor available for a place. The offsets capture
differences in household size between states. They are shrunk towards 0, so a state with little
data stays close to the national fit.

Least squares is sensitive to outliers, so they are downweighted rather than dropped. A place's
weight decreases as its population-to-predictor ratio moves away from the median, relative to the
observed spread.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, when

from tallyrank.models.folds import assign_fold, out_of_fold_sums
from tallyrank.operators.skew import join_lookup
from tallyrank.sources.scratch import materialize, materialize_with_size

# Pseudo-count of places that shrinks each state's offset towards the national fit.
_PRIOR_PLACES = 1
# The natural logarithm of the largest 64-bit integer.
_MAX_LOG_POPULATION = 43.66

_BASIS_EXPR = """
    CASE WHEN dwellings > 0 THEN 'dwellings'
         WHEN land_km2 > 0 AND land_km2 < double('inf') THEN 'land'
         ELSE 'none' END AS basis
"""
_LOG_MEASURE_EXPR = """
    CASE basis WHEN 'dwellings' THEN ln(dwellings) WHEN 'land' THEN ln(land_km2) ELSE 0 END AS x
"""
# Aggregate places into narrow log-ratio bins so that the same pass also yields the weights.
_BINS_PER_UNIT = 32
# A place this many interquartile ranges from the median has half the weight.
_CAUCHY_SCALE = 2
_REGRESSION_SUMS = {"n": "1", "sx": "x", "sy": "y", "sxx": "x * x", "sxy": "x * y"}


def estimate_populations(places: DataFrame) -> DataFrame:
    """Add a finite ``estimate`` of at least 1 to every place.

    The model is trained on places with a positive population. Estimates are out-of-fold, so errors
    on known populations indicate the accuracy on unknown ones.
    """
    with_predictor = places.selectExpr("*", _BASIS_EXPR).selectExpr(
        "*", _LOG_MEASURE_EXPR
    )
    features = with_predictor.select("*", assign_fold("place_id"))
    log_estimate = f"least(greatest(intercept + slope * x, 0), {_MAX_LOG_POPULATION})"
    return (
        join_lookup(
            features,
            materialize_with_size(_fit_regression(features)),
            ["state", "basis", "fold"],
        )
        .withColumn("estimate", expr(f"exp({log_estimate})"))
        .drop("fold", "basis", "x", "intercept", "slope")
    )


def fill_unknown_populations(places: DataFrame) -> DataFrame:
    """Impute each null ``population`` with its estimate and flag those rows as ``estimated``."""
    imputed_cols = {
        "estimated": expr("population IS NULL"),
        "population": expr("coalesce(population, bigint(rint(estimate)))"),
    }
    return estimate_populations(places).withColumns(imputed_cols).drop("estimate")


def _fit_regression(features: DataFrame) -> DataFrame:
    """Fit an ``intercept`` and ``slope`` for each state, basis and held-out fold."""
    agg_exprs = [
        expr(f"sum(IF(y IS NULL, 0, {term})) AS {name}")
        for name, term in _REGRESSION_SUMS.items()
    ]
    fold_stats = (
        features.selectExpr("*", "IF(population > 0, ln(population), NULL) AS y")
        .groupBy(
            "state", "basis", "fold", expr(f"floor((y - x) * {_BINS_PER_UNIT}) AS band")
        )
        .agg(*agg_exprs)
    )
    bin_stats = materialize(
        out_of_fold_sums(fold_stats, ["state", "basis", "band"], _REGRESSION_SUMS)
    )
    # Safe to broadcast: the range of a double's logarithm bounds the bins per basis and fold.
    state_stats = materialize(
        bin_stats.join(
            broadcast(_compute_cauchy_weights(bin_stats)),
            ["basis", "fold", "band"],
            "left",
        )
        .groupBy("state", "basis", "fold")
        .agg(
            *[
                expr(f"sum(coalesce(weight, 0) * {name}) AS {name}")
                for name in _REGRESSION_SUMS
            ]
        )
    )

    # Adding 1 to the numerator and denominator regularizes the slope towards 1 when data is sparse.
    national_fit = (
        state_stats.groupBy("basis", "fold")
        .agg(*[expr(f"sum({name}) AS {name}") for name in _REGRESSION_SUMS])
        .selectExpr(
            "*", "sx / greatest(n, 1) AS mean_x", "sy / greatest(n, 1) AS mean_y"
        )
        .selectExpr(
            "*", "(sxy - sx * mean_y + 1) / (abs(sxx - sx * mean_x) + 1) AS slope"
        )
        .selectExpr("basis", "fold", "slope", "mean_y - slope * mean_x AS level")
    )
    state_offset = f"(sy - n * level - slope * sx) / (n + {_PRIOR_PLACES})"
    # Safe to broadcast: the national fit has at most three rows per fold, one for each basis.
    return state_stats.join(broadcast(national_fit), ["basis", "fold"]).selectExpr(
        "state", "basis", "fold", "slope", f"level + {state_offset} AS intercept"
    )


def _compute_cauchy_weights(bin_stats: DataFrame) -> DataFrame:
    """Compute each bin's Cauchy ``weight``, centered on the out-of-fold median bin."""
    window = Window.partitionBy("basis", "fold")

    def quantile(probability: float) -> Column:
        return F.min(when(col("reached") >= probability, col("band"))).over(window)

    scale = _CAUCHY_SCALE * (quantile(0.75) - quantile(0.25) + 1)
    weight = 1 / (1 + ((col("band") - quantile(0.5)) / scale) ** 2)
    return (
        bin_stats.filter("n > 0")
        .groupBy("basis", "fold", "band")
        .agg(expr("sum(n) AS n"))
        .withColumn(
            "reached", F.sum("n").over(window.orderBy("band")) / F.sum("n").over(window)
        )
        .select("basis", "fold", "band", weight.alias("weight"))
    )
