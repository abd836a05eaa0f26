"""Tests for holdout accuracy and data leakage in the random forest gas models."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, least, lit, unix_seconds, when

from hazeline.operators.colocation import pair_with_monitors
from hazeline.operators.gas_models import compare_models, forest_calibration
from hazeline.queries import study
from hazeline.queries.study_sql import MONITOR_PAIRS
from tests.builders import at
from tests.compare import collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def pairs(make):
    """Build sensor-monitor pairs with a U-shaped CO response and pure noise for NO2."""
    rng = np.random.default_rng(8)
    sensor_hours = []
    monitor_hours = []
    for hour in range(900):
        co, no2, rh, noise = rng.uniform(0, 100, 4).tolist()
        join_key = {"monitor_id": 1, "hour_utc": at(1) + timedelta(hours=hour)}
        temp = 30.8 if hour % 9 == 0 else 30.7 - hour % 9 // 2
        weather = {"rh": rh if hour else None, "temp": temp}
        sensor_hours.append(
            {**join_key, **weather, "sn": "A", "n_obs": 60, "co": co, "no2": no2}
        )
        monitor_hours.append({**join_key, "co_ref": (co - 50) ** 2, "no2_ref": noise})
    return pair_with_monitors(
        make.table("coloc_hours", *sensor_hours),
        make.table("monitor_hours", *monitor_hours),
    )


def test_co_forest_outperforms_training_mean_baseline(spark, sample):
    predictions = study.fit_co_forest(spark, sample).toArrow().to_pandas()
    pairs_pdf = run_sql(sample, MONITOR_PAIRS).to_pandas()
    pairs_pdf = pairs_pdf.dropna(subset=["co", "rh", "temp", "co_ref"])
    train, test, hot = (
        predictions[predictions.subset == name] for name in ("train", "test", "hot")
    )

    assert (len(predictions), len(hot)) == (
        len(pairs_pdf),
        (pairs_pdf.temp > 30.7).sum(),
    )
    for _, sensor_pdf in (
        predictions[predictions.subset != "hot"].sort_values("hour_utc").groupby("sn")
    ):
        n_train = 7 * len(sensor_pdf) // 10
        assert list(sensor_pdf.subset) == ["train"] * n_train + ["test"] * (
            len(sensor_pdf) - n_train
        )
        assert sensor_pdf.co_cal.between(train.co_ref.min(), train.co_ref.max()).all()
    assert hot.co_cal.isna().all()
    baseline_error = np.linalg.norm(test.co_ref - train.co_ref.mean())
    assert np.linalg.norm(test.co_ref - test.co_cal) <= 0.75 * baseline_error


def test_predictions_are_independent_of_holdout_labels_and_partitioning(pairs):
    predictions = forest_calibration(pairs, "co")
    assert dict(predictions.groupBy("subset").count().collect()) == {
        "train": 560,
        "test": 240,
        "hot": 99,
    }
    subsets = predictions.select("hour_utc", "subset")
    corrupted_label = when(col("subset") == "train", col("co_ref")).otherwise(-1e6)
    corrupted_pairs = (
        pairs.join(subsets, "hour_utc")
        .withColumn("co_ref", corrupted_label)
        .repartition(3)
    )
    refit_predictions = forest_calibration(corrupted_pairs, "co")
    assert collect_sorted_rows(
        refit_predictions, "hour_utc", "co_cal"
    ) == collect_sorted_rows(predictions, "hour_utc", "co_cal")


def test_forest_predictions_stay_within_training_label_range(pairs):
    predictions = forest_calibration(pairs.withColumn("co_ref", lit(0.1)), "co")
    assert set(collect_sorted_rows(predictions, "co_cal")) == {(0.1,), (None,)}


def test_gas_is_deployed_only_if_best_model_meets_threshold(pairs):
    comparison = compare_models(pairs, "co").unionByName(compare_models(pairs, "no2"))
    assert collect_sorted_rows(
        comparison.where("gas = 'co'"), "model", "best", "decision"
    ) == [
        ("linear", False, "deploy"),
        ("random_forest", True, "deploy"),
    ]
    assert (
        collect_sorted_rows(comparison.where("gas = 'no2'"), "n_train", "decision")
        == [(629, "drop")] * 2
    )


def test_linear_model_is_scored_without_clipping_to_training_label_range(pairs):
    elapsed_hours = unix_seconds("hour_utc") / 3600 - at(1).timestamp() / 3600
    drifting_pairs = pairs.withColumn("no2", elapsed_hours).withColumn(
        "no2_ref", least("no2", lit(650))
    )
    df = (
        drifting_pairs.orderBy("hour_utc")
        .select(lit(1), "no2", "rh", "temp", "no2_ref")
        .dropna()
    )
    train, test = np.split(np.array(df.collect()), [629])
    coefficients = np.linalg.lstsq(train[:, :-1], train[:, -1])[0]
    expected_rmse = np.sqrt(np.mean((test[:, :-1] @ coefficients - test[:, -1]) ** 2))
    linear_metrics = (
        compare_models(drifting_pairs, "no2").where("model = 'linear'").first()
    )
    assert linear_metrics.test_rmse == pytest.approx(expected_rmse, rel=1e-6)
