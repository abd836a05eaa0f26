"""Apply per-sensor calibration curves to hourly means.

In coefficient names, "raw" means before this calibration. The inputs come from the processed feed,
not directly from the particle counter.

The curve and device flag tables grow with the fleet, so these joins use no broadcast hints. Spark
broadcasts the tables while they are below its size threshold and otherwise shuffles the hourly rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    greatest,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)

from hazeline.functions.stats import parity

# The `sensor_id` of the pooled (fleet-wide) curve in a coefficient file.
POOL_ID = "NETWORK_POOL"
REQUIRED_CURVE_COLUMNS = ["sensor_id", "pollutant", "b_intercept"]


@dataclass(frozen=True)
class CurveModel:
    """A linear calibration model. `weights` maps each coefficient name to its input channel."""

    pollutant: str
    weights: Mapping[str, str]
    output: str
    monitor: str
    units: str
    input_divisor: float = 1.0

    @property
    def coefficients(self) -> list[str]:
        """The coefficient column names, starting with the intercept."""
        return ["b_intercept", *self.weights]

    def inputs(self) -> list[Column]:
        """Return the input channels converted to the units that the curve expects."""
        return [col(channel) / self.input_divisor for channel in self.weights.values()]

    def predict(self, curve: Column) -> Column:
        """Evaluate the curve, returning null if the curve, a coefficient or an input is null."""
        terms = (
            curve[name] * value for name, value in zip(self.weights, self.inputs())
        )
        return sum(terms, curve["b_intercept"])


PM25 = CurveModel(
    "PM2.5",
    {
        "b_pm25_raw": "pm25",
        "b_pm1_raw": "pm1",
        "b_pm10_raw": "pm10",
        "b_met_rh": "rh",
        "b_met_temp": "temp",
    },
    output="pm25_cal",
    monitor="pm25_ref",
    units="ug/m3",
)

# Sensors report ozone in ppb; monitors and curves use ppm.
O3 = CurveModel(
    "O3",
    {"b_o3_ppm": "o3"},
    output="o3_cal",
    monitor="o3_ref",
    units="ppm",
    input_divisor=1000.0,
)

MODELS = (PM25, O3)


def validate_curve_columns(columns: list[str]) -> None:
    """Raise ValueError if any required coefficient file column is missing."""
    missing = [name for name in REQUIRED_CURVE_COLUMNS if name not in columns]
    if missing:
        raise ValueError(f"calibration curves lack the columns: {', '.join(missing)}")


def assign_curves(df: DataFrame, curves: DataFrame, devices: DataFrame) -> DataFrame:
    """Add `pm_source` and the `pm_curve` and `o3_curve` structs by joining on `sn`.

    The first line for each sensor and pollutant is the active curve. A sensor with no PM2.5 curve,
    or with `force_pool` set, takes all its coefficients from the pooled curve. Ozone has no
    fallback. Excluded sensors get no curve, and both flags count as false for unregistered sensors.
    """
    curves = _with_optional_columns(curves)
    sensor_curves = curves.groupBy(col("sensor_id").alias("sn")).agg(
        _first_curve(PM25).alias("own_pm"), _first_curve(O3).alias("own_o3")
    )
    pooled_curve = (
        curves.filter(col("sensor_id") == POOL_ID).agg(_first_curve(PM25)).scalar()
    )
    joined = (
        df.join(devices.select("sn", "force_pool", "excluded"), "sn", "left")
        .join(sensor_curves, "sn", "left")
        .withColumn("pool_pm", pooled_curve)
    )
    is_excluded = col("excluded").eqNullSafe(True)
    own_curve_allowed = ~is_excluded & ~col("force_pool").eqNullSafe(True)
    use_own_pm = own_curve_allowed & isnotnull("own_pm")
    pm_source = (
        when(is_excluded, "excluded")
        .when(use_own_pm, "own")
        .when(isnotnull("pool_pm"), "pool")
        .otherwise("none")
    )
    return joined.select(
        *df.columns,
        pm_source.alias("pm_source"),
        when(use_own_pm, col("own_pm"))
        .when(~is_excluded, col("pool_pm"))
        .alias("pm_curve"),
        when(own_curve_allowed, col("own_o3")).alias("o3_curve"),
    )


def apply_curves(with_curves: DataFrame) -> DataFrame:
    """Add `pm25_cal` and `o3_cal` to the hourly rows returned by `assign_curves`.

    A linear fit can go negative in clean air, so PM2.5 is clipped at zero. Ozone is not clipped.
    """
    pm25 = PM25.predict(col("pm_curve"))
    # Avoid `greatest`: it skips nulls, so a missing value would be published as zero.
    clipped_pm25 = when(pm25 < 0, 0.0).otherwise(pm25)
    return with_curves.select(
        "*",
        clipped_pm25.alias(PM25.output, metadata={"units": PM25.units}),
        O3.predict(col("o3_curve")).alias(O3.output, metadata={"units": O3.units}),
    )


def calibrate(hourly: DataFrame, curves: DataFrame, devices: DataFrame) -> DataFrame:
    """Add calibrated columns to the raw hourly means without adding or dropping rows."""
    with_curves = assign_curves(hourly.drop(PM25.output, O3.output), curves, devices)
    return apply_curves(with_curves).drop("pm_source", "pm_curve", "o3_curve")


def calibration_coverage(
    hourly: DataFrame, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the count and percentage of hours with each calibrated value, overall or per group."""
    total = F.count("*")
    counts = {model.output: F.count(model.output) for model in MODELS}
    return hourly.groupBy(*by).agg(
        total.alias("n_hours"),
        *[count.alias(f"{name}_hours") for name, count in counts.items()],
        *[
            (100 * count / greatest(total, lit(1))).alias(f"{name}_pct")
            for name, count in counts.items()
        ],
    )


def get_latest_revisions(curves: DataFrame) -> DataFrame:
    """Keep the last line for each sensor and pollutant, so that refits become the active curves."""
    last_line = max_by(struct(*curves.columns), "line_no")
    return (
        curves.groupBy("sensor_id", "pollutant")
        .agg(last_line.alias("line"))
        .select("line.*")
    )


def compare_calibrations(
    hourly: DataFrame, old_curves: DataFrame, new_curves: DataFrame, devices: DataFrame
) -> DataFrame:
    """Compare hourly values calibrated with the old and new curves, per sensor and pollutant."""
    old_names = {model.output: f"old_{model.output}" for model in MODELS}
    baseline = calibrate(hourly, old_curves, devices).withColumnsRenamed(old_names)
    pollutant_structs = [
        struct(
            lit(model.pollutant).alias("pollutant"),
            col(old_names[model.output]).alias("old"),
            col(model.output).alias("new"),
        )
        for model in MODELS
    ]
    return (
        calibrate(baseline, new_curves, devices)
        .select("sn", inline(array(*pollutant_structs)))
        .groupBy("sn", "pollutant")
        .agg(
            F.count("*").alias("n_hours"),
            parity(col("old"), col("new")).alias("parity"),
        )
        .select("sn", "pollutant", "n_hours", "parity.*")
        .withColumnsRenamed({"only_left": "only_old", "only_right": "only_new"})
    )


def calibration_version(curves: DataFrame, devices: DataFrame) -> str:
    """Return a version label hashed from only the active coefficients and the device flags."""
    curve_aggs = [
        _first_curve(m).dropFields("line_no", "expected_field_r2") for m in MODELS
    ]
    coefficients = _with_optional_columns(curves).groupBy("sensor_id").agg(*curve_aggs)
    active = coefficients.toDF("sn", "pm", "o3").dropna(how="all", subset=["pm", "o3"])
    flagged = devices.filter("force_pool OR excluded").select(
        "sn", "force_pool", "excluded"
    )
    row_hash = xxhash64(to_json(struct("*"))).alias("hash")
    digest = (
        active.select(row_hash)
        .union(flagged.select(row_hash))
        .agg(bit_xor("hash"))
        .first()
    )
    return f"PM2.5 and O3 curves {(digest[0] or 0) % 2**64:016x}"


def _with_optional_columns(curves: DataFrame) -> DataFrame:
    validate_curve_columns(curves.columns)
    optional_cols = ["expected_field_r2", *PM25.weights, *O3.weights]
    missing = [name for name in optional_cols if name not in curves.columns]
    return curves.withColumns({name: lit(None).cast("double") for name in missing})


def _first_curve(model: CurveModel) -> Column:
    curve = struct("line_no", "expected_field_r2", *model.coefficients)
    return min_by(curve, when(col("pollutant") == model.pollutant, col("line_no")))
