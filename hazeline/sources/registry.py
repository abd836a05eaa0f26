"""Reader for the device registry, which lists the fleet's sensors and their exception flags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, isnotnull

from hazeline.schemas import DEVICES
from hazeline.sources.csv_files import read_csv_by_name
from hazeline.sources.tables import conform_to_schema


def read_devices(spark: SparkSession, path: str) -> DataFrame:
    """Read the registry from CSV or Parquet, deduplicated to one row per sensor.

    A flag is true if it is true in any of the sensor's rows.
    """
    is_csv = path.rstrip("/").endswith(".csv")
    raw_df = (
        read_csv_by_name(spark, path, DEVICES) if is_csv else spark.read.parquet(path)
    )
    if "sn" not in raw_df.columns:
        raise ValueError(f"the device registry {path} lacks the column sn")
    flags = [
        bool_or(col(name).eqNullSafe(True)).alias(name) for name in DEVICES.names[1:]
    ]
    return (
        conform_to_schema(raw_df, DEVICES)
        .filter(isnotnull("sn"))
        .groupBy("sn")
        .agg(*flags)
    )
