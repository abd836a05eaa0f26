"""Tests that compare each snapshot query with its reference SQL."""

import random
from importlib import import_module

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hazeline.queries import ingest, ingest_sql, publish, publish_sql
from hazeline.queries.catalogue import discover_snapshot_queries
from hazeline.sources.snapshot import TABLES
from tests.compare import assert_same_rows, run_sql

QUERIES = discover_snapshot_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def patchy(snapshots, tmp_path_factory):
    """Copy the smallest snapshot with about 10% of its measurements and coefficients set to null.

    The RNG is seeded with each row's content, so duplicate rows remain identical.
    """

    def inject_nulls(row):
        rng = random.Random(repr(row))
        null_columns = [
            name for name in row if isinstance(row[name], float) and rng.random() < 0.1
        ]
        return row | dict.fromkeys(null_columns)

    folder = tmp_path_factory.mktemp("patchy")
    for name in TABLES:
        table = pq.read_table(snapshots / "sf0.001" / f"{name}.parquet")
        rows = list(map(inject_nulls, table.to_pylist()))
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def empty(snapshots, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        schema = pq.read_schema(snapshots / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, sample, name):
    expected = run_sql(sample, SQL_STATEMENTS[name])
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, sample), expected)


@pytest.mark.parametrize(
    "name", [name for name in SQL_STATEMENTS if not name.startswith("stream_")]
)
def test_batch_query_matches_reference_sql_with_nulls(spark, patchy, name):
    assert_same_rows(
        QUERIES[name](spark, patchy), run_sql(patchy, SQL_STATEMENTS[name])
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql_on_edge_cases(spark, hostile, name):
    assert_same_rows(
        QUERIES[name](spark, hostile), run_sql(hostile, SQL_STATEMENTS[name])
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty, name):
    result = QUERIES[name](spark, empty).toArrow()
    if name in SQL_STATEMENTS:
        assert_same_rows(result, run_sql(empty, SQL_STATEMENTS[name]))


def test_ledger_counts_match_reference_sql(spark, snapshot):
    ledger = ingest.append_run_ledger(spark, snapshot)
    assert_same_rows(
        ledger.drop("elapsed_min"), run_sql(snapshot, ingest_sql.LEDGER_COUNTS)
    )
    assert all(
        0 <= run.elapsed_min == round(run.elapsed_min, 1) for run in ledger.collect()
    )


def test_manifest_metrics_match_reference_sql(spark, snapshot):
    manifest = publish.publish_dashboard_bundle(spark, snapshot)
    metrics = manifest.drop("calibration", "artifacts")
    assert_same_rows(metrics, run_sql(snapshot, publish_sql.MANIFEST_FIGURES))
    assert manifest.first().calibration
    assert manifest.first().artifacts == [
        "latest.csv",
        "status.csv",
        "hourly_30d.csv",
        "app_feed.parquet",
        "app_feed.csv.gz",
    ]
