"""Tests for curve fitting against a row-level NumPy least-squares reference."""

from datetime import timedelta

import numpy as np
import pytest

from hazeline.operators import fitting
from hazeline.operators.calibration import MODELS, O3, PM25
from hazeline.operators.colocation import (
    agreement_around,
    pair_with_monitors,
    score_curves,
)
from hazeline.queries import study
from hazeline.queries.calibration_sql import CALIBRATE_HOURLY
from hazeline.queries.study_sql import MONITOR_PAIRS
from hazeline.schemas import CHANNELS
from hazeline.sources.snapshot import Snapshot
from tests.builders import at, o3_curve
from tests.compare import assert_close, collect_sorted_rows, run_sql

TOLERANCE = 1e-6


def build_design_matrix(pdf, channels, divisor=1.0):
    return np.column_stack([np.ones(len(pdf)), pdf[list(channels)] / divisor])


def fit(pdf, label, channels, divisor=1.0):
    x = build_design_matrix(pdf, channels, divisor)
    if len(pdf) == 0 or np.linalg.matrix_rank(x) < x.shape[1]:
        return None
    return np.linalg.lstsq(x, pdf[label].to_numpy(), rcond=None)[0].tolist()


def score(coefficients, pdf, label, channels, divisor=1.0):
    """Return R-squared and RMSE for the coefficients on the given data."""
    if coefficients is None:
        return None, None
    labels = pdf[label].to_numpy()
    mse = np.mean(
        (labels - build_design_matrix(pdf, channels, divisor) @ coefficients) ** 2
    )
    r2 = float(1 - mse / labels.var()) if len(set(labels)) > 1 else None
    return r2, float(np.sqrt(mse))


def get_model_terms(model):
    return model.monitor, list(model.weights.values()), model.input_divisor


def group_pairs_by_sensor(pairs, label, channels, _divisor=None):
    return pairs.dropna(subset=[label, *channels]).sort_values("hour_utc").groupby("sn")


def split(pdf):
    n_train = 7 * len(pdf) // 10
    return pdf.iloc[:n_train], pdf.iloc[n_train:]


def fit_per_sensor_curves(pairs, model):
    """Return the pair count, fitted coefficients and R-squared for each sensor."""
    curves = {}
    for sn, pdf in group_pairs_by_sensor(pairs, *get_model_terms(model)):
        coefficients = fit(pdf, *get_model_terms(model))
        curves[sn] = (
            len(pdf),
            coefficients,
            score(coefficients, pdf, *get_model_terms(model))[0],
        )
    return curves


def compute_expected_fallback(pairs, devices):
    """Return the pooled curve and (count, r2, decision, coefficients) per registered sensor."""
    label, channels, _ = get_model_terms(PM25)
    valid_pairs = pairs[~pairs.sn.isin(devices.sn[devices.excluded])].dropna(
        subset=[label, *channels]
    )
    pooled_curve = fit(valid_pairs, label, channels)
    sensor_fits = fit_per_sensor_curves(pairs, PM25)
    assignments = {}
    for device in devices.itertuples():
        count, coefficients, r2 = sensor_fits.get(device.sn, (0, None, None))
        reasons = {
            "excluded": device.excluded,
            "pool_forced": device.force_pool,
            "pool_few_hours": count < 500,
            "pool_weak_fit": r2 is None or r2 < 0.3,
        }
        decision = next((name for name, applies in reasons.items() if applies), "own")
        curve = {"own": coefficients, "excluded": None}.get(decision, pooled_curve)
        assignments[device.sn] = count, r2, decision, curve
    return pooled_curve, assignments


@pytest.fixture(scope="module")
def awkward_pairs(make):
    """Build sensor-monitor pairs covering exact, rank-deficient and ill-conditioned fits."""
    rng = np.random.default_rng(3)
    sensor_hours = []
    monitor_hours = []
    scenarios = {
        "exact": (40, lambda row: {"noise": 0.0}),
        "noisy": (700, lambda row: {}),
        "holes": (60, lambda row: {"co": None} if row["rh"] > 40 else {}),
        "one hour": (1, lambda row: {}),
        "five hours": (5, lambda row: {}),
        "six hours": (6, lambda row: {}),
        "stuck": (50, lambda row: {"rh": 33.3, "o3": 41.7}),
        "dependent": (
            50,
            lambda row: {"pm10": 0.1 * row["pm1"] + 3 * row["pm25"] + 0.7},
        ),
        "far from zero": (50, lambda row: {"temp": row["temp"] + 1e5}),
        "flat monitor": (50, lambda row: {"flat": True}),
    }
    for monitor_id, (sn, (count, get_overrides)) in enumerate(scenarios.items()):
        for hour in range(count):
            row = dict(zip(CHANNELS, rng.uniform(1, 50, len(CHANNELS)).tolist()))
            row |= {"noise": rng.normal(), "flat": False} | get_overrides(row)
            pm25 = (
                2
                + 1.5 * row["pm25"]
                - 0.5 * row["pm1"]
                + 0.25 * row["rh"]
                + row["noise"]
            )
            o3 = (row["o3"] + row["noise"]) / 900
            label_overrides = {"pm25_ref": 7.3, "o3_ref": 0.1} if row["flat"] else {}
            join_key = {
                "monitor_id": monitor_id,
                "hour_utc": at(1) + timedelta(hours=hour),
            }
            sensor_hours.append({**join_key, **row, "sn": sn, "n_obs": 45})
            monitor_hours += [
                {**join_key, "pm25_ref": pm25, "o3_ref": o3, **label_overrides}
            ] * 2
    sensor_df = make.table("coloc_hours", *sensor_hours).repartition(5)
    return pair_with_monitors(sensor_df, make.table("monitor_hours", *monitor_hours))


@pytest.fixture(scope="module", params=["awkward", "sample", "hostile"])
def pairs(request, spark):
    """Return the same sensor-monitor pairs as Spark and pandas DataFrames."""
    if request.param == "awkward":
        df = request.getfixturevalue("awkward_pairs")
        return df, df.toArrow().to_pandas()
    folder = request.getfixturevalue(request.param)
    tables = Snapshot(spark, folder)
    df = pair_with_monitors(tables["coloc_hours"], tables["monitor_hours"])
    return df, run_sql(folder, MONITOR_PAIRS).to_pandas()


def test_fit_recovers_known_coefficients_and_returns_null_when_rank_deficient(
    awkward_pairs,
):
    fits = collect_sorted_rows(fitting.fit_curves(awkward_pairs, PM25))
    exact_fits = [row for row in fits if row[0] == "exact"]
    assert_close(exact_fits, [("exact", 40, 2.0, 1.5, -0.5, 0.0, 0.25, 0.0, 1.0)])
    unfitted_sensors = {row[0] for row in fits if row[2] is None}
    assert unfitted_sensors == {"one hour", "five hours", "stuck", "dependent"}


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.pollutant)
def test_fitted_curves_match_numpy_least_squares(pairs, model):
    null_coefficients = [None] * len(model.coefficients)
    expected = [
        (sn, count, *(coefficients or null_coefficients), r2)
        for sn, (count, coefficients, r2) in fit_per_sensor_curves(
            pairs[1], model
        ).items()
    ]
    assert_close(
        collect_sorted_rows(fitting.fit_curves(pairs[0], model)), expected, TOLERANCE
    )


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.pollutant)
def test_holdout_scores_match_numpy_test_set_scores(pairs, model):
    expected = []
    for sn, pdf in group_pairs_by_sensor(pairs[1], *get_model_terms(model)):
        train, test = split(pdf)
        scores = score(
            fit(train, *get_model_terms(model)), test, *get_model_terms(model)
        )
        expected.append((sn, model.pollutant, len(train), len(test), *scores))
    assert_close(
        collect_sorted_rows(fitting.holdout_scores(pairs[0], [model])),
        expected,
        TOLERANCE,
    )


@pytest.mark.parametrize(
    ("label", "ladder"),
    [
        (PM25.monitor, fitting.PM25_FEATURE_STEPS),
        (O3.monitor, fitting.O3_FEATURE_STEPS),
    ],
)
def test_nested_model_comparison_averages_only_sensors_scored_by_all_models(
    pairs, label, ladder
):
    feature_sets = [
        sum(list(ladder.values())[: step + 1], []) for step in range(len(ladder))
    ]
    sensor_scores = []
    for _, pdf in group_pairs_by_sensor(pairs[1], label, feature_sets[-1]):
        splits = split(pdf)
        scores = [
            [
                score(fit(splits[0], label, features), subset, label, features)[0]
                for subset in splits
            ]
            for features in feature_sets
        ]
        if not any(None in model_scores for model_scores in scores):
            sensor_scores.append(scores)
    means = (
        np.mean(sensor_scores, axis=0).tolist()
        if sensor_scores
        else [(None, None)] * len(ladder)
    )
    expected = [(name, len(sensor_scores), *mean) for name, mean in zip(ladder, means)]
    actual = fitting.compare_nested_models(
        pairs[0], label, ladder, ["train_r2", "test_r2"]
    )
    assert_close(collect_sorted_rows(actual), expected, TOLERANCE)


def test_pooled_fallback_matches_reference_implementation(make, pairs):
    serials = sorted(pairs[1].sn.unique())
    devices = make.devices(
        *serials[1:], "no pairs", force_pool=serials[1:2], excluded=serials[2:3]
    )
    _, assignments = compute_expected_fallback(pairs[1], devices.toArrow().to_pandas())
    expected = [
        (sn, *metadata, *(curve or [None] * 6))
        for sn, (*metadata, curve) in assignments.items()
    ]
    assert_close(
        collect_sorted_rows(fitting.pooled_fallback(pairs[0], devices)),
        expected,
        TOLERANCE,
    )


def test_refit_recalibrates_every_hour_with_the_new_curves(spark, sample):
    pairs = run_sql(sample, MONITOR_PAIRS).to_pandas()
    pooled_curve, assignments = compute_expected_fallback(
        pairs, run_sql(sample, "FROM devices").to_pandas()
    )
    o3_fits = fit_per_sensor_curves(pairs, O3)
    expected = []

    def predict(pdf, curve, model):
        values = build_design_matrix(pdf, *get_model_terms(model)[1:]) @ (
            curve or [np.nan] * len(model.coefficients)
        )
        floored = np.maximum(values, 0) if model is PM25 else values
        return [None if np.isnan(value) else value for value in floored.tolist()]

    for sn, pdf in run_sql(sample, CALIBRATE_HOURLY).to_pandas().groupby("sn"):
        _, _, decision, pm_coefficients = assignments.get(
            sn, (0, None, "unregistered", pooled_curve)
        )
        skip_o3 = decision in ("excluded", "pool_forced")
        o3_coefficients = o3_fits[sn][1] if sn in o3_fits and not skip_o3 else None
        hours = pdf.hour_utc.dt.tz_localize(None)
        calibrated = predict(pdf, pm_coefficients, PM25), predict(
            pdf, o3_coefficients, O3
        )
        expected += zip(pdf.sn, hours, *calibrated)
    actual = study.refit_and_recalibrate(spark, sample)
    assert_close(
        collect_sorted_rows(actual, "sn", "hour_utc", "pm25_cal", "o3_cal"),
        expected,
        TOLERANCE,
    )


def test_metrics_ignore_incomplete_hours_and_duplicates_and_r_is_null_for_constants(
    make,
):
    join_keys = [{"monitor_id": 1, "hour_utc": at(1, hour)} for hour in range(4)]
    sensor_hours = [
        {**key, "sn": "A", "n_obs": 44 + hour, "no": float(hour), "o3": 100.0 * hour}
        for hour, key in enumerate(join_keys)
    ]
    monitor_hours = [{**key, "no_ref": 0.1, "o3_ref": 0.1} for key in join_keys * 2]
    paired = pair_with_monitors(
        make.table("coloc_hours", *sensor_hours),
        make.table("monitor_hours", *monitor_hours),
    )
    agreement = agreement_around(paired, make.devices("A"), at(2), ["no"])
    assert_close(
        collect_sorted_rows(agreement, "phase", "n_pairs", "bias", "r"),
        [("before", 3, 1.9, None), ("after", 0, None, None)],
    )
    scores = score_curves(paired, make.curves(o3_curve("A")), make.devices())
    assert_close(
        collect_sorted_rows(scores, "pollutant", "n_pairs", "bias", "r2"),
        [("O3", 3, 0.1, None)],
    )
