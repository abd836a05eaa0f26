"""Tests for published exports from the perspective of non-Spark clients."""

import gzip
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, timestamp_micros

from hazeline.operators.extracts import minute_feed
from hazeline.plans.publish import publish_wind
from hazeline.schemas import MINUTE_FEED
from hazeline.sources import exports
from hazeline.sources.exports import FEED, FEED_CSV, LATEST, WIND_FEED
from hazeline.sources.files import Location
from hazeline.sources.tables import conform_to_schema
from tests.builders import NOW, ago, at, reading
from tests.compare import collect_sorted_rows
from tests.files import get_compression_codecs, list_data_files


def test_csv_feed_is_gzipped_with_header_na_nulls_and_full_midnight_timestamps(
    make, workspace
):
    readings = make.readings(reading(at(9, microsecond=5), pm25=1.5), reading(at(9)))
    assert workspace.exports.publish(FEED_CSV, readings, NOW) == 2
    (file,) = list_data_files(workspace.exports.folder, "*.gz")
    assert gzip.decompress(file.read_bytes()).decode().splitlines() == [
        "sn,timestamp,geo_lat,geo_lon,co,no,no2,o3,pm1,pm10,pm25,rh,temp",
        "A,2030-03-09 00:00:00,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA",
        "A,2030-03-09 00:00:00,NA,NA,NA,NA,NA,NA,NA,NA,1.5,NA,NA",
    ]


def test_parquet_feed_is_typed_and_sorted_across_part_files(
    spark, spark_conf, workspace
):
    spark_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(2000).select(
        (col("id") % 3).cast("string").alias("sn"),
        timestamp_micros(-col("id")).alias("timestamp"),
    )
    assert (
        workspace.exports.publish(FEED, conform_to_schema(df, MINUTE_FEED), NOW) == 2000
    )
    files = list_data_files(workspace.exports.folder)
    feed = pa.concat_tables(map(pq.read_table, files))
    assert len(files) == 8
    assert get_compression_codecs(files) == {"ZSTD"}
    assert feed.schema.field("timestamp").type == pa.timestamp("us", "UTC")
    assert feed.equals(feed.sort_by([("sn", "ascending"), ("timestamp", "ascending")]))


def test_export_round_trip_preserves_edge_case_serials(make, workspace):
    serials = sorted(["NA", "", " a ", 'x,"y"', "two\nlines", "#1", "back\\"])
    workspace.exports.publish(
        LATEST, make.readings(*[reading(NOW, sn) for sn in serials]), NOW
    )
    assert [
        sn for (sn,) in collect_sorted_rows(workspace.exports.read(LATEST), "sn")
    ] == serials


def test_republishing_drops_rows_outside_feed_window(make, workspace):
    readings = make.readings(reading(ago(days=8)), reading(ago(hours=-1)))
    assert workspace.exports.publish(FEED, minute_feed(readings, NOW), NOW) == 2
    assert (
        workspace.exports.publish(
            FEED, minute_feed(readings, ago(microseconds=-1)), NOW
        )
        == 1
    )
    assert collect_sorted_rows(workspace.exports.read(FEED), "timestamp") == [
        (ago(hours=-1),)
    ]
    assert workspace.exports.publish(FEED, minute_feed(readings, at(30)), NOW) == 0
    assert workspace.exports.read(FEED).isEmpty()


def test_publish_wind_keeps_zero_speed_readings_and_preserves_other_exports(
    make, workspace
):
    workspace.exports.publish(FEED, make.readings(reading(NOW)), NOW)
    existing_files = list_data_files(workspace.exports.folder)
    wind = make.wind(reading(at(8), ws=0.0, wd=0.0), reading(at(9), ws=3.0))
    assert publish_wind(workspace.exports, wind, NOW) == 1
    assert collect_sorted_rows(workspace.exports.read(WIND_FEED)) == [
        ("A", at(8), 0.0, 0.0)
    ]
    assert all(file.exists() for file in existing_files)


def read_speeds_from_wind_index(workspace):
    """Read wind speeds from the part files listed in index.json, as a client would."""
    folder = Path(workspace.exports.folder.path, "wind_30d.parquet")
    parts = json.loads((folder / "index.json").read_text())["parts"][folder.name]
    return [
        ws for part in parts for ws in pq.read_table(folder / part)["ws"].to_pylist()
    ]


@pytest.fixture
def publish_speed(make, workspace):
    return lambda ws: publish_wind(
        workspace.exports, make.wind(reading(NOW, ws=ws, wd=0.0)), NOW
    )


@pytest.mark.parametrize(
    ("owner", "step"), [(exports, "_write"), (Location, "install_as")]
)
def test_interrupted_publish_preserves_previous_version(
    workspace, publish_speed, monkeypatch, owner, step
):
    def raise_interrupted(*args):
        raise InterruptedError

    publish_speed(1.0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, step, raise_interrupted)
        publish_speed(2.0)
    assert read_speeds_from_wind_index(workspace) == [1.0]
    publish_speed(3.0)
    assert read_speeds_from_wind_index(workspace) == [3.0]
    assert len(list_data_files(workspace.exports.folder)) == 1


def test_separate_runs_retain_at_most_two_versions(
    workspace, publish_speed, monkeypatch
):
    for speed in (1.0, 2.0, 3.0, 4.0):
        monkeypatch.setattr(exports, "_own_editions", {})
        publish_speed(speed)
        assert read_speeds_from_wind_index(workspace) == [speed]
    assert len(list_data_files(workspace.exports.folder)) == 2
