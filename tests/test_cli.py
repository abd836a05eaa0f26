"""End-to-end CLI tests using a local directory of payloads."""

import json

import pytest

from hazeline.cli import main
from hazeline.sources.curve_file import read_curves
from hazeline.sources.workspace import Workspace
from tests.builders import NOW, at, reading, record
from tests.compare import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run_arguments(tmp_path):
    (tmp_path / "devices.csv").write_text("sn\nA\n")
    (tmp_path / "curves.csv").write_text(
        "sensor_id,pollutant,b_intercept,b_o3_ppm\nA,O3,0,2\n"
    )
    (tmp_path / "settings.toml").write_text("retry_wait = { seconds = 0 }")
    return [
        "run",
        f"--root={tmp_path / 'fleet'}",
        f"--devices={tmp_path / 'devices.csv'}",
        f"--curves={tmp_path / 'curves.csv'}",
        f"--readings-url={tmp_path.as_uri()}/{{sn}}-{{date}}.json",
        f"--wind-url={tmp_path.as_uri()}/raw-{{sn}}-{{date}}.json",
        f"--as-of={NOW.isoformat()}",
        f"--settings={tmp_path / 'settings.toml'}",
    ]


def test_run_archive_audit_and_restore_to_new_workspace(
    spark, run_arguments, tmp_path, capsys
):
    (tmp_path / "A-2030-03-05.json").write_text(json.dumps([record(at(5, 23), o3=30)]))
    assert main([*run_arguments, "--days=6"]) == 0
    summary = json.loads(capsys.readouterr().out)
    assert (
        summary["store_rows"],
        summary["o3_cal_hours"],
        summary["days_written"],
    ) == (1, 1, 1)

    assert main(["archive", f"--root={tmp_path / 'fleet'}", "--revisions"]) == 0
    assert main(["audit", f"--root={tmp_path / 'fleet'}"]) == 0
    assert json.loads(capsys.readouterr().out)["file_state"] == "readable"

    main(
        [
            "restore",
            f"--root={tmp_path / 'new'}",
            f"--archive-dir={tmp_path / 'fleet/archive'}",
        ]
    )
    assert collect_sorted_rows(
        Workspace(spark, tmp_path / "new").readings.read(), "o3"
    ) == [(30.0,)]


def test_run_exits_with_error_when_all_pulls_fail(run_arguments, caplog):
    assert main(run_arguments) == 1
    assert "3 of 3 pulls failed" in caplog.text
    assert "No such file" in caplog.text


def test_rejects_url_template_with_invalid_placeholder(run_arguments, capsys):
    with pytest.raises(SystemExit, match="2"):
        main([*run_arguments, "--wind-url=file:///{serial}/{date}"])
    assert "must have the fields {sn} and {date}" in capsys.readouterr().err


def test_stream_processes_available_inbox_files(make, workspace, tmp_path):
    make.deliveries(reading(at(9), pm25=1.0)).write.parquet(str(tmp_path / "inbox"))
    main(
        [
            "stream",
            "labelled-hours",
            f"--root={tmp_path}",
            f"--inbox={tmp_path / 'inbox'}",
        ]
    )
    assert collect_sorted_rows(workspace.hourly.read(), "pm_status") == [("ok",)]


def test_refit_writes_a_loadable_coefficient_file(spark, sample, tmp_path):
    tables = {
        "sensor-hours": "coloc_hours",
        "monitor-hours": "monitor_hours",
        "devices": "devices",
    }
    input_args = [
        f"--{option}={sample}/{name}.parquet" for option, name in tables.items()
    ]
    main(["refit", *input_args, f"--output={tmp_path / 'curves.csv'}"])
    curves = read_curves(spark, str(tmp_path / "curves.csv"))
    assert ("NETWORK_POOL", "PM2.5") in collect_sorted_rows(
        curves, "sensor_id", "pollutant"
    )


def test_queries_are_listed_and_run_by_name(sample, capsys):
    main(["list"])
    assert "pm_status_histogram" in capsys.readouterr().out
    main(["query", "pm_status_histogram", sample])
    assert "thermal_cutoff" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        ["query", "no_such_query", "."],
        ["query", "channel_coverage", ".", "--as-of=2030-01-01"],
        ["stream", "history", "--root=.", "--inbox=."],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
