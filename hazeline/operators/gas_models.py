"""Fleet-wide calibration models for the gas channels, which respond nonlinearly to weather."""

from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    first,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)

from hazeline.config import DEFAULTS, Settings
from hazeline.functions.stats import r_squared, rmse
from hazeline.operators.colocation import split_chronologically
from hazeline.session import freeze

WEATHER_FEATURES = ["rh", "temp"]


def forest_calibration(
    pairs: DataFrame, gas: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Calibrate each pair with a random forest trained only on the sensors' earlier hours.

    The CO cell is unreliable at high temperatures, so those hours are excluded from CO training
    and prediction. A forest averages training labels, so clipping predictions to the label range
    only corrects floating-point error.
    """
    predictions = _fit_and_predict(
        pairs, gas, {f"{gas}_cal": _build_random_forest()}, settings
    )
    label = col(f"{gas}_ref")
    pred = col(f"{gas}_cal")
    min_label, max_label = (
        predictions.filter("is_train").agg(F.min(label), F.max(label)).first()
    )
    clipped = (
        when(pred < min_label, min_label)
        .when(pred > max_label, max_label)
        .otherwise(pred)
    )
    return predictions.select(
        "sn", "hour_utc", "subset", gas, label, clipped.alias(f"{gas}_cal")
    )


def compare_models(
    pairs: DataFrame, gas: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score linear and random forest models on held-out data and decide whether to deploy the best."""
    estimators = {
        "linear": LinearRegression(solver="normal"),
        "random_forest": _build_random_forest(),
    }

    def mask_to_holdout(name: str) -> Column:
        return when(col("subset") == "test", col(name))

    test_label = mask_to_holdout(f"{gas}_ref")
    scores = [
        struct(
            lit(gas).alias("gas"),
            lit(name).alias("model"),
            count_if(col("subset") == "train").alias("n_train"),
            count(test_label).alias("n_test"),
            rmse(mask_to_holdout(gas), test_label).alias("uncalibrated_rmse"),
            rmse(mask_to_holdout(name), test_label).alias("test_rmse"),
            r_squared(mask_to_holdout(name), test_label).alias("test_r2"),
        )
        for name in estimators
    ]
    rank_window = Window.partitionBy("gas").orderBy(
        asc_nulls_last("test_rmse"), "model"
    )
    meets_min_r2 = first("test_r2").over(rank_window) >= settings.min_gas_r2
    return (
        _fit_and_predict(pairs, gas, estimators, settings)
        .agg(array(*scores).alias("scores"))
        .select(inline("scores"))
        .withColumn("best", row_number().over(rank_window) == 1)
        .withColumn("decision", when(meets_min_r2, "deploy").otherwise("drop"))
    )


def _build_random_forest() -> RandomForestRegressor:
    return RandomForestRegressor(
        numTrees=20,
        maxDepth=7,
        minInstancesPerNode=3,
        featureSubsetStrategy="2",
        seed=1,
    )


def _fit_and_predict(
    pairs: DataFrame, gas: str, estimators: Mapping[str, Estimator], settings: Settings
) -> DataFrame:
    """Add `subset` and one prediction column per estimator (null if the training set is empty)."""
    label_col = f"{gas}_ref"
    feature_cols = [gas, *WEATHER_FEATURES]
    is_usable = col("temp") <= settings.co_usable_max_c if gas == "co" else None
    subset = (
        when(col("is_train"), "train").when(~col("is_train"), "test").otherwise("hot")
    )
    valid_pairs = pairs.select("sn", "hour_utc", *feature_cols, label_col).dropna()
    df = freeze(
        split_chronologically(valid_pairs, settings, is_usable).withColumn(
            "subset", subset
        )
    )
    df = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(df)

    train = df.filter("is_train")
    if train.isEmpty():
        return df.withColumns({name: lit(None).cast("double") for name in estimators})
    # Bootstrap sampling depends on row order, so repartition and sort by key for reproducible fits.
    key_cols = ["sn", "hour_utc"]
    train = train.repartition(settings.forest_tasks, *key_cols).sortWithinPartitions(
        key_cols
    )
    for name, estimator in estimators.items():
        model = estimator.setParams(labelCol=label_col, predictionCol=name).fit(train)
        df = model.transform(df).withColumn(
            name, when(isnotnull("is_train"), col(name))
        )
    return df
