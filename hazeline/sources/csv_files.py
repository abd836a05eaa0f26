"""Spreadsheet-compatible CSV I/O: UTF-8, a header row, doubled quotes and untrimmed whitespace."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from hazeline.schemas import STRING, schema

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    writer: DataFrameWriter, path: str, null_value: str = "", gzip: bool = False
) -> None:
    """Write a directory of CSV part files, gzipped if `gzip` is set or `path` ends in `.gz`."""
    compression = "gzip" if gzip or path.endswith(".gz") else "none"
    writer.csv(path, nullValue=null_value, compression=compression, **_CSV_OPTIONS)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    read_schema: StructType | None,
    null_value: str = "",
) -> DataFrame:
    """Read CSV files or a directory of part files, failing on values that don't match the schema."""
    reader = spark.read.options(
        nullValue=null_value, multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
    )
    return reader.csv(path, read_schema)


def read_csv_by_name(
    spark: SparkSession, path: str, declared_schema: StructType
) -> DataFrame:
    """Read a CSV, matching columns to declared types by header name, ignoring order and case."""
    column_names = [
        name.strip().lower() for name in read_csv(spark, path, None).columns
    ]
    column_types = {field.name: field.dataType for field in declared_schema}
    return read_csv(
        spark,
        path,
        schema(**{name: column_types.get(name, STRING) for name in column_names}),
    )
