"""Coefficient file I/O. The CSV is edited by hand, so it is parsed strictly and by column name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from hazeline.operators.calibration import validate_curve_columns
from hazeline.schemas import CURVES
from hazeline.sources.csv_files import read_csv_by_name, write_csv
from hazeline.sources.tables import conform_to_schema


def read_curves(spark: SparkSession, path: str) -> DataFrame:
    """Load and validate a coefficient file. Empty cells become null, and no rows are dropped.

    If the `line_no` column is missing, rows are numbered in file order.
    """
    curves_df = read_csv_by_name(spark, path, CURVES)
    validate_curve_columns(curves_df.columns)
    return conform_to_schema(_numbered(curves_df), CURVES)


def write_curves(curves: DataFrame, path: str) -> None:
    """Write a new coefficient file at full precision. An existing file is never overwritten."""
    validate_curve_columns(curves.columns)
    sort_columns = (
        ["line_no"] if "line_no" in curves.columns else ["pollutant", "sensor_id"]
    )
    write_csv(
        conform_to_schema(_numbered(curves.orderBy(sort_columns)), CURVES).write, path
    )


def _numbered(df: DataFrame) -> DataFrame:
    if "line_no" in df.columns:
        return df
    return df.withColumn("line_no", monotonically_increasing_id() + 1)
