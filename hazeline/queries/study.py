"""Co-location study queries: agreement with regulatory monitors and calibration model fitting."""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators import colocation, fitting, gas_models
from hazeline.operators.calibration import O3, PM25, calibrate
from hazeline.operators.hourly import hourly_qc
from hazeline.plans.refit import refit_curves
from hazeline.session import run_in_parallel
from hazeline.sources.snapshot import Snapshot
from hazeline.sources.workspace import Workspace

# Date the manufacturer changed how the NO and NO2 channels are computed.
NITROGEN_FIX = datetime(2025, 9, 4, tzinfo=timezone.utc)


def monthly_monitor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly bias, RMSE and correlation of each raw channel against the monitor."""
    return colocation.monthly_agreement(_load_monitor_pairs(Snapshot(spark, data_dir)))


def gas_agreement_around_fix(
    spark: SparkSession, data_dir: str, fixed_at: datetime = NITROGEN_FIX
) -> DataFrame:
    """Compare NO and NO2 agreement before and after the fix for permanently co-located sensors."""
    snapshot = Snapshot(spark, data_dir)
    colocated_df = snapshot["devices"].filter("colocated")
    return colocation.agreement_around(
        _load_monitor_pairs(snapshot), colocated_df, fixed_at, ["no", "no2"]
    )


def score_deployed_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the deployed curves against the monitors, alongside their expected field R-squared."""
    snapshot = Snapshot(spark, data_dir)
    return colocation.score_curves(
        _load_monitor_pairs(snapshot),
        snapshot["calibration_curves"],
        snapshot["devices"],
    )


def fit_pm25_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each sensor's PM2.5 curve on three particle sizes, humidity and temperature."""
    return fitting.fit_curves(_load_monitor_pairs(Snapshot(spark, data_dir)), PM25)


def fit_o3_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-sensor linear regression of monitor ozone on sensor ozone."""
    return fitting.fit_curves(_load_monitor_pairs(Snapshot(spark, data_dir)), O3)


def fit_pooled_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the per-sensor or pooled PM2.5 curve for each registered sensor, with the reason."""
    snapshot = Snapshot(spark, data_dir)
    return fitting.pooled_fallback(_load_monitor_pairs(snapshot), snapshot["devices"])


def holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sensor's PM2.5 and ozone models on a holdout of the last 30% of its hours."""
    return fitting.holdout_scores(_load_monitor_pairs(Snapshot(spark, data_dir)))


def pm25_model_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fleet-mean holdout R-squared across nested PM2.5 models as features are added."""
    pairs_df = _load_monitor_pairs(Snapshot(spark, data_dir))
    return fitting.compare_nested_models(
        pairs_df, PM25.monitor, fitting.PM25_FEATURE_STEPS
    )


def o3_model_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fleet-mean training and holdout R-squared of ozone models to detect overfitting."""
    pairs_df = _load_monitor_pairs(Snapshot(spark, data_dir))
    return fitting.compare_nested_models(
        pairs_df, O3.monitor, fitting.O3_FEATURE_STEPS, ["train_r2", "test_r2"]
    )


def fit_co_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate CO with one fleet-wide random forest. High-temperature hours get no value."""
    return gas_models.forest_calibration(
        _load_monitor_pairs(Snapshot(spark, data_dir)), "co"
    )


def gas_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare linear and random forest holdout scores and decide whether to deploy CO and NO2."""
    pairs_df = _load_monitor_pairs(Snapshot(spark, data_dir))
    comparisons = [
        partial(gas_models.compare_models, pairs_df, gas) for gas in ("co", "no2")
    ]
    co_df, no2_df = run_in_parallel(spark, *comparisons)
    return co_df.unionByName(no2_df)


def refit_and_recalibrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the curves into a new coefficient file and recalibrate every stored hour with it."""
    snapshot = Snapshot(spark, data_dir)
    workspace = Workspace.scratch(spark)
    devices_df = snapshot["devices"]
    curves_df = refit_curves(
        _load_monitor_pairs(snapshot), devices_df, (workspace.root / "curves.csv").path
    )
    workspace.hourly.overwrite(
        calibrate(hourly_qc(snapshot["sensor_data"]), curves_df, devices_df)
    )
    return workspace.hourly.read().select(
        "sn", "hour_utc", "pm25", "o3", "pm25_cal", "o3_cal"
    )


def _load_monitor_pairs(snapshot: Snapshot) -> DataFrame:
    return colocation.pair_with_monitors(
        snapshot["coloc_hours"], snapshot["monitor_hours"]
    )
