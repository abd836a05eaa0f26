"""Parse and validate JSON payloads, and report failed pulls and rejected data."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from hazeline.config import DEFAULTS, Settings
from hazeline.functions.parsing import (
    parse_finite_number,
    parse_json_records,
    parse_record_timestamp,
)
from hazeline.schemas import STRING, schema

KeyPaths = Mapping[str, tuple[str, ...]]

PULL_ORDER = ["pull_id", "record_pos"]
UNANSWERED = "unanswered"
UNREADABLE = "unreadable"
PASS = "pass"
DEGRADED = "degraded"
FATAL = "fatal"
NOT_GATED = "not_gated"


@dataclass(frozen=True)
class Feed:
    """A source endpoint, the JSON paths of its numeric fields, and whether health checks apply."""

    name: str
    fields: KeyPaths
    gated: bool


PROCESSED = Feed(
    "processed",
    {
        "geo_lat": ("geo", "lat"),
        "geo_lon": ("geo", "lon"),
        **{name: (name,) for name in ("pm1", "pm25", "pm10", "co", "no", "no2", "o3")},
        "rh": ("met", "rh"),
        "temp": ("met", "temp"),
    },
    gated=True,
)

# Only the raw feed has wind data. Its keys are flat and contain literal dots.
RAW = Feed("raw", {"ws": ("met.ws",), "wd": ("met.wd",)}, gated=False)


def parse_pulls(pulls: DataFrame, fields: KeyPaths) -> DataFrame:
    """Parse pulls into one row per record. A failed or empty pull gets one with null `record_pos`.

    This lets records, failures and counts share a single parse. Numeric fields not in `fields` are
    skipped, so pass an empty mapping when only sensors and timestamps are needed.
    """
    paths = [("sn",), ("timestamp",), *fields.values()]
    records = parse_json_records(col("payload"), _build_record_schema(paths))
    failure = when(isnull("payload"), UNANSWERED).when(isnull("records"), UNREADABLE)
    last_error = when(
        isnull("records"), try_element_at(array_compact("errors"), lit(-1))
    )
    metadata_cols = ["pull_id", "run_at", "pull_date", "failure", "last_error"]
    return (
        pulls.withColumn("records", records)
        .withColumns({"failure": failure, "last_error": last_error})
        .select(
            *metadata_cols,
            "sn",
            posexplode_outer("records").alias("record_pos", "record"),
        )
        .select(
            *metadata_cols,
            "record_pos",
            coalesce("record.sn", "sn").alias("sn"),
            parse_record_timestamp(col("record.timestamp")).alias("timestamp"),
            *[
                parse_finite_number(_get_record_field(path)).alias(name)
                for name, path in fields.items()
            ],
        )
    )


def flatten_records(pulls: DataFrame, fields: KeyPaths) -> DataFrame:
    """Return every record as a typed row, without filtering, deduplication or range checks."""
    parsed = parse_pulls(pulls, fields).filter(isnotnull("record_pos"))
    return parsed.select(*PULL_ORDER, "sn", "timestamp", *fields)


def failed_pulls(parsed: DataFrame) -> DataFrame:
    """Return pulls without a usable payload, with their failure reason and last error."""
    failed = parsed.filter(isnotnull("failure"))
    return failed.select(
        "pull_id", "run_at", "sn", "pull_date", "failure", "last_error"
    )


def clean_records(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Drop rows without a timestamp and set out-of-range values to null, keeping their rows."""
    checks = _plausibility_checks(df, settings)
    cleaned_cols = {
        name: when(in_range, col(name)) for name, in_range in checks.items()
    }
    return df.filter(isnotnull("timestamp")).withColumns(cleaned_cols)


def extract_rejects(parsed: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per malformed payload, missing timestamp or value nulled by `clean_records`."""
    has_timestamp = isnotnull("timestamp")
    null_value = lit(None).cast("double")

    def reject_when(condition: Column, name: str, value: Column) -> Column:
        return when(
            condition, struct(lit(name).alias("field"), value.alias("bad_value"))
        )

    rejects = [
        reject_when(col("failure") == UNREADABLE, "payload", null_value),
        reject_when(isnotnull("record_pos") & ~has_timestamp, "timestamp", null_value),
        *[
            reject_when(has_timestamp & ~in_range, name, col(name))
            for name, in_range in _plausibility_checks(parsed, settings).items()
        ],
    ]
    record_pos = coalesce("record_pos", lit(-1)).alias("record_pos")
    exploded = parsed.select("pull_id", record_pos, inline(array(*rejects)))
    return exploded.filter(isnotnull("field"))


def health_aggregates(feed: Feed) -> list[Column]:
    """Return aggregates over parsed pulls: attempts, failures, staged records and health status.

    A run that ingested nothing due to failures must not pass, or the dashboard would silently go
    stale. An empty array response for a day does not count as a failure.
    """
    n_attempted = count_if(coalesce("record_pos", lit(0)) == 0)
    n_failed = count("failure")
    n_staged = count("timestamp")
    status = (
        when((n_staged == 0) & (n_failed > 0), FATAL)
        .when(n_failed * 2 > n_attempted, DEGRADED)
        .otherwise(PASS)
    )
    return [
        n_attempted.alias("attempted"),
        n_failed.alias("failures"),
        n_staged.alias("staged_rows"),
        (status if feed.gated else lit(NOT_GATED)).alias("verdict"),
    ]


def ingest_health(pulls: DataFrame, feed: Feed) -> DataFrame:
    """Compute ingestion health metrics for each run."""
    return parse_pulls(pulls, {}).groupBy("run_at").agg(*health_aggregates(feed))


def _plausibility_checks(df: DataFrame, settings: Settings) -> dict[str, Column]:
    return {
        name: col(name).between(*limits)
        for name, limits in settings.plausible.items()
        if name in df.columns
    }


def _build_record_schema(paths: list[tuple[str, ...]]) -> StructType:
    """Build a nested schema from key paths. Leaves are strings because numbers may be quoted."""
    subpaths: dict[str, list[tuple[str, ...]]] = {}
    for path in paths:
        subpaths.setdefault(path[0], []).append(path[1:])
    field_types = {
        key: _build_record_schema(rest) if all(rest) else STRING
        for key, rest in subpaths.items()
    }
    return schema(**field_types)


def _get_record_field(path: tuple[str, ...]) -> Column:
    return col(".".join(f"`{key}`" for key in ("record", *path)))
