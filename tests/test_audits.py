"""Test delivery lag audits, provenance matching and the run ledger."""

import random
from collections import Counter
from datetime import timedelta

from hazeline.operators.audits import (
    SLICE_BITS,
    delivery_lags,
    match_provenance,
    extract_source_values,
)
from hazeline.plans.ledger import record_landed_runs
from tests.builders import NOW, ago, at, pull, reading, record
from tests.compare import collect_sorted_rows
from tests.files import list_data_files


def test_deliveries_are_compared_across_id_ranges(make):
    rng = random.Random(4)
    rows = []
    last_pm25 = {}
    expected = Counter()
    for delivery_id in sorted(
        rng.sample(range(-10 << SLICE_BITS, 30 << SLICE_BITS), 300)
    ):
        sn, pm25, lag = (
            rng.choice("AAAB"),
            rng.choice([None, 1.0, 2.0]),
            rng.randrange(-1, 4),
        )
        delivery_metadata = {"delivery_id": delivery_id, "delivered_at": at(5 + lag)}
        rows.append(
            reading(at(5, 23), sn, pm25=pm25, geo_lat=rng.random(), **delivery_metadata)
        )
        kind = (
            "new"
            if sn not in last_pm25
            else "repeat" if last_pm25[sn] == pm25 else "revision"
        )
        expected[lag, kind] += 1
        expected[lag, "erased"] += kind == "revision" and pm25 is None
        last_pm25[sn] = pm25
    rng.shuffle(rows)
    assert collect_sorted_rows(
        delivery_lags(make.deliveries(*rows, reading(None)))
    ) == [
        (
            lag,
            *[expected[lag, kind] for kind in ("new", "repeat", "revision", "erased")],
            lag <= 2,
        )
        for lag in range(-1, 4)
    ]


def test_provenance_uses_latest_record_per_key_and_breaks_ties_by_name(make):
    superseded_values = {"b.x": 9, "a.x": 9}
    tied_values = {"b.x": 4, "a.x": 6.0000001}
    first_pull = pull(
        [record(at(8), **superseded_values), record(at(9), **tied_values)]
    )
    pulls = make.pulls(first_pull, pull([record(at(8))]))
    readings = make.readings(reading(at(8), pm25=1.0), reading(at(9), pm25=5.0))
    matches = match_provenance(
        readings, "pm25", extract_source_values(pulls, ["b.x", "a.x"])
    )
    assert collect_sorted_rows(matches, "candidate", "n_compared", "best") == [
        ("a.x", 1, True),
        ("b.x", 1, False),
    ]


def test_ledger_appends_completed_runs_and_preserves_existing_records(make, workspace):
    next_run_at = NOW + timedelta(microseconds=1)
    stored = make.readings(reading(ago(days=30)), reading(ago(days=31)), reading(at(9)))
    pulls = [
        pull(None, run_at=ago(minutes=1)),
        pull([record(at(9)), record(at(9)), record(at(8)), record(ago(days=40))]),
        pull("<html>"),
        pull([record(at(8)), record(at(20)), record(at(21))], run_at=next_run_at),
    ]
    assert record_landed_runs(workspace.ledger, make.pulls(*pulls[:3]), stored) == 1
    initial_files = list_data_files(workspace.ledger.folder)
    assert record_landed_runs(workspace.ledger, make.pulls(*pulls), stored) == 1
    ledger = workspace.ledger.read().drop("elapsed_min")
    assert collect_sorted_rows(ledger) == [(NOW, 4, 1, 3), (next_run_at, 3, 0, 4)]
    assert all(file.exists() for file in initial_files)
