"""Grouped ordinary least squares (OLS) regression from moments aggregated in Spark.

The count, means and covariances are sufficient statistics for a fit and its metrics. They are
partially aggregated before the shuffle, so a group's rows are never collected and Python receives
one small row per group.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    first,
    flatten,
    lit,
    pandas_udf,
    posexplode,
    size,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from hazeline.functions.stats import has_variance
from hazeline.schemas import DOUBLE, double_columns, schema

FIT_SCHEMA = schema(
    coefficients=ArrayType(DOUBLE), **double_columns("train_r2", "test_r2", "test_rmse")
)

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_RANK_TOLERANCE = 1e-12


def group_moments(
    df: DataFrame, keys: Sequence[str], label: Column, features: Sequence[Column]
) -> DataFrame:
    """Compute a `moments` struct per group: `n`, `means` and the flattened `covariances` matrix.

    Rows must have no missing values. The label is the first variable. Covariances are centred for
    numerical stability on channels far from zero, and are exactly 0 for a constant variable.
    """
    variables = [label, *features]
    names = [f"variable_{index}" for index in range(len(variables))]
    row = [
        when(has_variance("value"), covar_pop("value", name)).otherwise(0)
        for name in names
    ]
    mean = when(has_variance("value"), avg("value")).otherwise(F.min("value"))
    # Aggregate each matrix row as a separate group. A single aggregate for the full matrix would
    # be too wide for whole-stage codegen, and many times slower.
    matrix_rows = (
        df.select(*keys, *[value.alias(name) for value, name in zip(variables, names)])
        .select("*", posexplode(array(*names)).alias("place", "value"))
        .groupBy(*keys, "place")
        .agg(count("*").alias("n"), mean.alias("mean"), array(row).alias("row"))
    )
    # The collected list is bounded at one entry per variable.
    matrix = array_sort(collect_list(struct("place", "mean", "row")))
    moments = struct(
        coalesce(F.max("n"), lit(0)).alias("n"),
        matrix["mean"].alias("means"),
        flatten(matrix["row"]).alias("covariances"),
    )
    return matrix_rows.groupBy(*keys).agg(moments.alias("moments"))


def pool_moments(groups: DataFrame) -> DataFrame:
    """Combine per-group `moments` into a single row of moments for the full dataset.

    Means are shifted by those of one reference group to avoid catastrophic cancellation.
    """
    reference_means = groups.agg(F.min("moments.means")).scalar()
    n_variables = size("origin")
    n = col("moments.n")
    row = (col("cell") / n_variables).cast("int")
    column = col("cell") % n_variables
    dx, dy = (
        col("moments.means")[index] - col("origin")[index] for index in (row, column)
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(n * value) / F.sum(n)

    cells = (
        groups.withColumn("origin", reference_means)
        .select("*", posexplode("moments.covariances").alias("cell", "within"))
        .groupBy("cell")
        .agg(
            F.sum(n).alias("n"),
            (first(when(row == 0, col("origin")[column])) + weighted_mean(dy)).alias(
                "mean"
            ),
            (
                weighted_mean(col("within") + dx * dy)
                - weighted_mean(dx) * weighted_mean(dy)
            ).alias("covariance"),
        )
    )
    matrix = array_sort(collect_list(struct("cell", "mean", "covariance")))
    moments = struct(
        coalesce(F.max("n"), lit(0)).alias("n"),
        array_compact(matrix["mean"]).alias("means"),
        matrix["covariance"].alias("covariances"),
    )
    return cells.agg(moments.alias("moments"))


def least_squares(train: Column, n_features: int, test: Column | None = None) -> Column:
    """Fit an OLS model with an intercept on the `train` moments and score it on the `test` moments.

    Only the first `n_features` features are used, so nested models share one pass over the data.
    The first coefficient is the intercept. All fields are null if there is no unique solution, and
    R-squared is null if the corresponding labels are constant.
    """

    @pandas_udf(FIT_SCHEMA)
    def fit_and_score(
        train_moments: pd.DataFrame, test_moments: pd.DataFrame
    ) -> pd.DataFrame:
        means, covariances = _unpack_moments(train_moments, n_features + 1)
        slopes = _solve_slopes(
            covariances, (train_moments["n"] > n_features).to_numpy()
        )
        intercepts = means[:, 0] - (slopes * means[:, 1:]).sum(axis=1)
        train_r2, _ = _score(intercepts, slopes, means, covariances)
        test_r2, test_rmse = _score(
            intercepts, slopes, *_unpack_moments(test_moments, n_features + 1)
        )
        coefficient_matrix = np.column_stack([intercepts, slopes])
        coefficients = [None if np.isnan(row[0]) else row for row in coefficient_matrix]
        scores = {"train_r2": train_r2, "test_r2": test_r2, "test_rmse": test_rmse}
        return pd.DataFrame({"coefficients": coefficients, **scores})

    return fit_and_score(train, train if test is None else test)


def _unpack_moments(
    moments: pd.DataFrame, n_vars: int
) -> tuple[np.ndarray, np.ndarray]:
    """Stack the means and covariances of the first `n_vars` variables. Empty groups get NaN."""
    means = np.full((len(moments), n_vars), np.nan)
    covariances = np.full((len(moments), n_vars, n_vars), np.nan)
    has_rows = (moments["n"] > 0).to_numpy()
    if has_rows.any():
        vectors = np.stack(moments["means"][has_rows].tolist())
        matrices = np.stack(moments["covariances"][has_rows].tolist()).reshape(
            *vectors.shape, -1
        )
        means[has_rows], covariances[has_rows] = (
            vectors[:, :n_vars],
            matrices[:, :n_vars, :n_vars],
        )
    return means, covariances


def _solve_slopes(covariances: np.ndarray, has_enough_rows: np.ndarray) -> np.ndarray:
    """Solve the normal equations on standardised features. Non-unique solutions are NaN."""
    stddevs = np.sqrt(np.diagonal(covariances, axis1=1, axis2=2)[:, 1:])
    slopes = np.full(stddevs.shape, np.nan)
    group_indices = np.flatnonzero(has_enough_rows & (stddevs > 0).all(axis=1))
    scale = stddevs[group_indices]
    correlations = covariances[group_indices, 1:, 1:] / (
        scale[:, :, None] * scale[:, None, :]
    )
    is_full_rank = (
        np.linalg.eigvalsh(np.nan_to_num(correlations))[:, 0] > _RANK_TOLERANCE
    )
    group_indices = group_indices[is_full_rank]
    scale = scale[is_full_rank]
    rhs = (covariances[group_indices, 0, 1:] / scale)[:, :, None]
    slopes[group_indices] = (
        np.linalg.solve(correlations[is_full_rank], rhs)[:, :, 0] / scale
    )
    return slopes


def _score(
    intercepts: np.ndarray,
    slopes: np.ndarray,
    means: np.ndarray,
    covariances: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return R-squared and RMSE, computing MSE as residual variance plus squared residual mean."""
    residual_weights = np.column_stack([np.ones(len(slopes)), -slopes])
    variance = np.einsum(
        "gi,gij,gj->g", residual_weights, covariances, residual_weights
    )
    mse = (
        np.maximum(variance, 0)
        + ((residual_weights * means).sum(axis=1) - intercepts) ** 2
    )
    label_variance = np.where(covariances[:, 0, 0] > 0, covariances[:, 0, 0], np.nan)
    return 1 - mse / label_variance, np.sqrt(mse)
