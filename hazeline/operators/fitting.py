"""Fit and validate calibration curves on sensor-hours paired with a regulatory monitor."""

from collections.abc import Mapping, Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    first,
    inline,
    isnotnull,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    when,
)

from hazeline.config import DEFAULTS, Settings
from hazeline.functions.stats import all_of, has_variance
from hazeline.operators.calibration import MODELS, O3, PM25, POOL_ID, CurveModel
from hazeline.operators.colocation import split_chronologically
from hazeline.operators.least_squares import group_moments, least_squares, pool_moments
from hazeline.session import freeze

# Nested models: each step lists the features that it adds to the previous step.
PM25_FEATURE_STEPS = {
    "met": ["pm25", "rh", "temp"],
    "plus_pm10": ["pm10"],
    "size_bins": ["pm1"],
    "plus_co": ["co"],
    "all_gases": ["no", "no2", "o3"],
}
O3_FEATURE_STEPS = {
    "baseline": ["o3"],
    "met": ["rh", "temp"],
    "all_gases": ["co", "no", "no2"],
}


def fit_curves(
    pairs: DataFrame, model: CurveModel, by: Sequence[str] = ("sn",)
) -> DataFrame:
    """Fit one curve per sensor, or one overall if `by` is empty. Rank-deficient fits are null."""
    valid_pairs = _drop_incomplete_rows(pairs, model.monitor, *model.weights.values())
    if len(model.weights) == 1:
        return _fit_simple_regression(valid_pairs, model, by)
    return _solve_coefficients(
        group_moments(valid_pairs, by, col(model.monitor), model.inputs()), model, by
    )


def fit_sensor_and_pooled_curves(
    pairs: DataFrame, devices: DataFrame, settings: Settings = DEFAULTS
) -> tuple[DataFrame, DataFrame]:
    """Return each registered sensor's PM2.5 fit with its `decision`, and the pooled fit.

    The pooled fit weights all pairs from non-excluded sensors equally. It is derived from the
    per-sensor moments, so the pairs are scanned only once.
    """
    valid_pairs = _drop_incomplete_rows(pairs, PM25.monitor, *PM25.weights.values())
    moments = freeze(
        group_moments(valid_pairs, ["sn"], col(PM25.monitor), PM25.inputs())
    )
    pooled_moments = pool_moments(
        moments.join(devices.filter("excluded"), "sn", "left_anti")
    )
    decision = (
        when(col("excluded"), "excluded")
        .when(col("force_pool"), "pool_forced")
        .when(col("n_coloc_hours") < settings.min_coloc_hours, "pool_few_hours")
        .when(col("insample_r2") >= settings.min_own_r2, "own")
        .otherwise("pool_weak_fit")
    )
    sensor_fits = devices.join(
        _solve_coefficients(moments, PM25, ["sn"]), "sn", "left"
    ).fillna({"n_coloc_hours": 0})
    return sensor_fits.withColumn("decision", decision), _solve_coefficients(
        pooled_moments, PM25, []
    )


def pooled_fallback(
    pairs: DataFrame, devices: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select each registered sensor's PM2.5 coefficients: its own, pooled, or null if excluded."""
    decision = col("decision")
    curve = struct(*PM25.coefficients)
    sensor_fits, pooled_fit = fit_sensor_and_pooled_curves(pairs, devices, settings)
    pooled_curve = pooled_fit.select(curve).scalar()
    selected_curve = when(decision == "own", curve).when(
        decision != "excluded", pooled_curve
    )
    return sensor_fits.withColumn("curve", selected_curve).select(
        "sn", "n_coloc_hours", col("insample_r2").alias("own_r2"), decision, "curve.*"
    )


def build_deployable_curves(
    pairs: DataFrame, devices: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build coefficient file rows for the accepted per-sensor PM2.5, pooled and ozone curves."""

    def format_rows(
        fits: DataFrame, model: CurveModel, sensor_id: Column, scope: str
    ) -> DataFrame:
        return fits.select(
            sensor_id.alias("sensor_id"),
            lit(model.pollutant).alias("pollutant"),
            lit(f"least squares, {scope}").alias("model"),
            "n_coloc_hours",
            "insample_r2",
            *model.coefficients,
            lit(model.units).alias("output_units"),
        )

    sensor_fits, pooled_fit = fit_sensor_and_pooled_curves(pairs, devices, settings)
    o3_fits = fit_curves(pairs, O3).filter(isnotnull("b_intercept"))
    return (
        format_rows(
            sensor_fits.filter(col("decision") == "own"), PM25, col("sn"), "per sensor"
        )
        .unionByName(format_rows(pooled_fit, PM25, lit(POOL_ID), "whole fleet"))
        .unionByName(
            format_rows(o3_fits, O3, col("sn"), "per sensor"), allowMissingColumns=True
        )
    )


def holdout_scores(
    pairs: DataFrame,
    models: Sequence[CurveModel] = MODELS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit curves on each sensor's earlier hours and score them on its later, held-out hours.

    The pairs are materialized once, with one row per model, so all models share each later pass.
    Models with fewer features are padded with zeros, which are ignored during fitting.
    """
    feature_cols = [
        f"input_{i}" for i in range(max(len(model.weights) for model in models))
    ]

    def build_sample(model: CurveModel) -> Column:
        padded_features = zip_longest(model.inputs(), feature_cols, fillvalue=lit(0.0))
        return struct(
            lit(model.pollutant).alias("pollutant"),
            col(model.monitor).alias("label"),
            *[value.alias(name) for value, name in padded_features],
        )

    def fit_and_score(model: CurveModel) -> Column:
        scores = least_squares(col("train"), len(model.weights), col("test"))
        return when(col("pollutant") == model.pollutant, scores)

    samples = freeze(
        pairs.select(
            "sn", "hour_utc", inline(array(*map(build_sample, models)))
        ).dropna()
    )
    by = ["sn", "pollutant"]
    return (
        _holdout_moments(
            samples, col("label"), list(map(col, feature_cols)), settings, by
        )
        .withColumn("fit", coalesce(*map(fit_and_score, models)))
        .select(
            *by,
            coalesce("train.n", lit(0)).alias("n_train"),
            coalesce("test.n", lit(0)).alias("n_test"),
            "fit.test_r2",
            "fit.test_rmse",
        )
    )


def compare_nested_models(
    pairs: DataFrame,
    label_col: str,
    feature_steps: Mapping[str, Sequence[str]],
    metrics: Sequence[str] = ("test_r2",),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Average each nested model's `metrics` across the fleet to guide feature selection.

    For a fair comparison, all models use the same hours and the same sensors. A sensor is included
    only if every metric is non-null for every model.
    """
    features, fits = [], {}
    for step, added_features in feature_steps.items():
        features += added_features
        fits[step] = least_squares(col("train"), len(features), col("test"))
    valid_pairs = _drop_incomplete_rows(pairs, label_col, *features)
    moments = _holdout_moments(
        valid_pairs, col(label_col), [col(name) for name in features], settings
    )
    has_metrics = all_of(
        isnotnull(f"{step}.{metric}") for step in feature_steps for metric in metrics
    )

    def summarize_step(step: str) -> Column:
        means = [
            avg(when(has_metrics, col(step)[name])).alias(f"mean_{name}")
            for name in metrics
        ]
        return struct(
            lit(step).alias("model"), count_if(has_metrics).alias("n_sensors"), *means
        )

    summary = moments.withColumns(fits).agg(
        array(*map(summarize_step, feature_steps)).alias("rungs")
    )
    return summary.select(inline("rungs"))


def _drop_incomplete_rows(pairs: DataFrame, *columns: str) -> DataFrame:
    return pairs.filter(all_of(map(isnotnull, columns)))


def _solve_coefficients(
    moments: DataFrame, model: CurveModel, by: Sequence[str]
) -> DataFrame:
    coefficients = col("fit.coefficients")
    return moments.withColumn(
        "fit", least_squares(col("moments"), len(model.weights))
    ).select(
        *by,
        col("moments.n").alias("n_coloc_hours"),
        *[coefficients[i].alias(name) for i, name in enumerate(model.coefficients)],
        col("fit.train_r2").alias("insample_r2"),
    )


def _fit_simple_regression(
    pairs: DataFrame, model: CurveModel, by: Sequence[str]
) -> DataFrame:
    """Fit a single-feature model with Spark's built-in regression aggregates to avoid a Python UDF."""
    label, (feature,) = col(model.monitor), model.inputs()
    aggregates = zip((regr_intercept, regr_slope), model.coefficients)
    return pairs.groupBy(*by).agg(
        count("*").alias("n_coloc_hours"),
        *[
            when(has_variance(feature), agg(label, feature)).alias(name)
            for agg, name in aggregates
        ],
        when(
            has_variance(feature) & has_variance(label), regr_r2(label, feature)
        ).alias("insample_r2"),
    )


def _holdout_moments(
    pairs: DataFrame,
    label: Column,
    features: Sequence[Column],
    settings: Settings,
    by: Sequence[str] = ("sn",),
) -> DataFrame:
    """Return one row per group with the moments of its `train` and `test` splits."""
    is_train = col("is_train")
    moments = col("moments")
    split_pairs = split_chronologically(pairs, settings, by=by)
    split_moments = group_moments(split_pairs, [*by, "is_train"], label, features)
    return split_moments.groupBy(*by).agg(
        first(when(is_train, moments), ignorenulls=True).alias("train"),
        first(when(~is_train, moments), ignorenulls=True).alias("test"),
    )
