"""Analysis of particulate data availability by temperature, supporting the thermal limit."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    floor,
    greatest,
    isnotnull,
    lit,
    log1p,
    stddev_pop,
    try_divide,
    when,
)

from hazeline.functions.times import date_of
from hazeline.schemas import LONG, double_columns, schema
from hazeline.session import freeze, create_small_dataframe

CUTOFF_CURVE = schema(
    n_rows=LONG, n_pm25=LONG, **double_columns("b0", "b1", "temp_at_50", "temp_at_90")
)

# Newton's method converges quadratically near the maximum, so it can stop at a step this small.
_STEP_TOLERANCE = 1e-6
_NOISE_TOLERANCE = 1e-11
_MAX_ITERATIONS = 200


def compute_availability_by_temp(readings: DataFrame) -> DataFrame:
    """Compute the fraction of readings with PM2.5 per one-degree bin, for all and live counters.

    A particle counter is live on a UTC date if it reported any PM2.5 value on that date.
    """
    return (
        _count_by_day_and_bin(readings, floor("temp").alias("temp_bin"))
        .withColumn("n_live_rows", when(col("live"), col("n_rows")).otherwise(0))
        .filter(isnotnull("temp_bin"))
        .groupBy("temp_bin")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_pm25").alias("n_pm25"),
            (F.sum("n_pm25") / F.sum("n_rows")).alias("availability"),
            F.sum("n_live_rows").alias("n_live_rows"),
            try_divide(F.sum("n_pm25"), F.sum("n_live_rows")).alias(
                "live_availability"
            ),
        )
    )


def count_warm_readings(readings: DataFrame, min_temp: float) -> DataFrame:
    """Count total and PM2.5 readings of live counters per temperature at or above `min_temp`."""
    warm_temp = when(col("temp") >= min_temp, col("temp")).alias("temp")
    return (
        _count_by_day_and_bin(readings, warm_temp)
        .filter("live AND temp IS NOT NULL")
        .groupBy("temp")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_pm25").alias("n_pm25"))
    )


def fit_cutoff_curve(readings: DataFrame, min_temp: float = 45.0) -> DataFrame:
    """Fit a logistic regression for the probability that a live counter reports PM2.5.

    Readings at or above `min_temp` are reduced once to counts per temperature, which each Newton
    step then aggregates. The estimates are null if the likelihood has no unique finite maximum.
    """
    counts = freeze(count_warm_readings(readings, min_temp))
    stats = _summarise_counts(counts)
    result = {"n_rows": stats.n_rows or 0, "n_pm25": stats.n_pm25 or 0}
    if stats.outcomes_overlap:
        intercept, slope = _maximise_likelihood(
            counts,
            (col("temp") - stats.centre) / stats.width,
            start=_logit(stats.n_pm25 / stats.n_rows),
        )
        b1 = slope / stats.width if abs(slope) > _NOISE_TOLERANCE else 0.0
        b0 = intercept - b1 * stats.centre
        result |= {"b0": b0, "b1": b1}
        if b1:
            result |= {"temp_at_50": -b0 / b1, "temp_at_90": (_logit(0.9) - b0) / b1}
    return create_small_dataframe(readings.sparkSession, [result], CUTOFF_CURVE)


def _count_by_day_and_bin(readings: DataFrame, bin_col: Column) -> DataFrame:
    """Count readings per sensor, date and bin with map-side aggregation, and flag `live` days."""
    counts = readings.groupBy("sn", date_of(), bin_col).agg(
        count("*").alias("n_rows"), count("pm25").alias("n_pm25")
    )
    return counts.withColumn(
        "live", F.sum("n_pm25").over(Window.partitionBy("sn", "obs_date")) > 0
    )


def _summarise_counts(counts: DataFrame) -> Row:
    temp = col("temp")
    success_temp = when(col("n_pm25") > 0, temp)
    failure_temp = when(col("n_pm25") < col("n_rows"), temp)
    overlap = (F.min(success_temp) < F.max(failure_temp)) & (
        F.min(failure_temp) < F.max(success_temp)
    )
    return counts.agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_pm25").alias("n_pm25"),
        (F.sum(temp * col("n_rows")) / F.sum("n_rows")).alias("centre"),
        stddev_pop(temp).alias("width"),
        overlap.alias("outcomes_overlap"),
    ).first()


def _maximise_likelihood(counts: DataFrame, x: Column, start: float) -> list[float]:
    """Estimate the intercept and slope on `x` using Newton's method with step halving."""
    coeffs = np.array([start, 0.0])
    best_log_likelihood = -math.inf
    step = np.zeros(2)
    for _ in range(_MAX_ITERATIONS):
        log_likelihood, gradient, neg_hessian = _evaluate_likelihood(
            counts, x, *(coeffs + step).tolist()
        )
        # Log-likelihoods are negative, so this tolerates a decrease due to floating-point error.
        if log_likelihood < best_log_likelihood * (1 + _NOISE_TOLERANCE):
            step /= 2
            continue
        coeffs = coeffs + step
        best_log_likelihood = log_likelihood
        step = np.linalg.solve(neg_hessian, gradient)
        if np.abs(step).max() <= _STEP_TOLERANCE * max(1.0, np.abs(coeffs).max()):
            return (coeffs + step).tolist()
    raise ArithmeticError(
        f"the cut-off curve did not converge in {_MAX_ITERATIONS} passes"
    )


def _evaluate_likelihood(
    counts: DataFrame, x: Column, intercept: float, slope: float
) -> Row:
    """Compute the log-likelihood, its gradient and its negative Hessian."""
    trials = col("n_rows")
    successes = col("n_pm25")
    log_odds = intercept + slope * x
    prob = 1 / (1 + exp(-log_odds))
    softplus = greatest(log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds)))
    residual = successes - trials * prob
    weight = trials * prob * (1 - prob)
    basis = (lit(1.0), x)
    return counts.agg(
        F.sum(successes * log_odds - trials * softplus),
        array(*[F.sum(residual * a) for a in basis]),
        array(*[array(*[F.sum(weight * a * b) for b in basis]) for a in basis]),
    ).first()


def _logit(prob: float) -> float:
    return math.log(prob / (1 - prob))
