"""Parsing and screening. The broken payloads here are made up for the tests."""

import pytest

from hazeline.operators.payloads import (
    PROCESSED,
    RAW,
    failed_pulls,
    flatten_records,
    ingest_health,
    parse_pulls,
    extract_rejects,
    clean_records,
)
from tests.builders import at, pull, reading, record
from tests.compare import collect_sorted_rows


def parse_column_values(make, feed, records, column):
    parsed_df = flatten_records(make.pulls(pull(records)), feed.fields)
    return [value for _, value in collect_sorted_rows(parsed_df, "record_pos", column)]


def test_flattens_nested_record_into_row(make):
    nested_record = record(
        at(9, 1), sn="b", geo={"lat": 32.5}, pm25="12.5", met={"temp": 40}, extra=[1]
    )
    parsed_df = flatten_records(
        make.pulls(pull([nested_record, record(at(9, 2), sn=None)])), PROCESSED.fields
    )
    assert collect_sorted_rows(
        parsed_df, "record_pos", "sn", "timestamp", "geo_lat", "geo_lon", "pm25", "temp"
    ) == [
        (0, "b", at(9, 1), 32.5, None, 12.5, 40.0),
        (1, "A", at(9, 2), None, None, None, None),
    ]


def test_parses_only_finite_decimal_numbers(make):
    valid = {
        3: 3.0,
        "-1.5e2": -150.0,
        " 7 ": 7.0,
        ".5": 0.5,
        0.1 + 0.2: 0.1 + 0.2,
        1e-7: 1e-7,
    }
    invalid = [
        None,
        "",
        "n/a",
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "12f",
        "0x1p3",
        True,
        [1],
        {"v": 1},
    ]
    records = [{"pm25": value, "co": 1} for value in [*valid, *invalid]]
    assert parse_column_values(make, PROCESSED, records, "pm25") == [
        *valid.values(),
        *[None] * len(invalid),
    ]
    assert set(parse_column_values(make, PROCESSED, records, "co")) == {1.0}


def test_timestamp_parsing_truncates_to_seconds_and_ignores_suffix(make):
    valid = [
        "2030-03-09T01:02:03",
        "2030-03-09T01:02:03.999Z",
        "2030-03-09T01:02:03+05:00",
    ]
    invalid = [None, "", 5, "2030-03-09", "2030-03-09 01:02:03", "2030-03-09t01:02:03"]
    invalid += [
        "2030-02-30T00:00:00",
        "2030-03-09T24:00:00",
        "0000-01-01T00:00:00",
        "2030-3-9T1:2:3",
    ]
    timestamps = parse_column_values(
        make, RAW, [{"timestamp": text} for text in valid + invalid], "timestamp"
    )
    assert timestamps == [at(9, 1, 2, 3)] * len(valid) + [None] * len(invalid)


def test_wind_is_parsed_only_from_dotted_keys(make):
    assert parse_column_values(
        make, RAW, [{"met.ws": 3}, {"met": {"ws": 3}}], "ws"
    ) == [3.0, None]


def test_non_object_elements_and_malformed_fields_do_not_affect_valid_values(make):
    records = [
        7,
        {"pm25": 1, "geo": "here"},
        None,
        "text",
        [{"pm25": 9}],
        {"met": [], "pm25": 2},
    ]
    assert parse_column_values(make, PROCESSED, records, "pm25") == [
        None,
        1.0,
        None,
        None,
        None,
        2.0,
    ]


def test_json_encoded_string_is_not_parsed_as_record(make):
    assert parse_column_values(
        make, PROCESSED, ['{"pm25": 9}', {"pm25": 1}], "pm25"
    ) == [None, 1.0]


def test_pull_fails_unless_payload_is_single_json_array(make):
    malformed = [
        "",
        "[",
        '[{"pm25": 1}, {"pm',
        "<html>",
        '{"pm25": 1}',
        "null",
        "5",
        "[] trailing",
    ]
    malformed += ["[][]", "[]]", "[],[]", "[{'pm25': 1}]", '[{"pm25": NaN}]', "[{},]"]
    malformed += ['[{"pm25": 1}],[]]<html>', "[7],[]] tail"]
    unanswered_pull = pull(None, errors=["a", "b"])
    pulls = make.pulls(
        pull("[]"), pull(" [{}]\n"), unanswered_pull, *map(pull, malformed)
    )
    failures = failed_pulls(parse_pulls(pulls, PROCESSED.fields))
    assert collect_sorted_rows(failures, "pull_id", "failure", "last_error") == [
        (3, "unanswered", "b"),
        *[(4 + index, "unreadable", None) for index in range(len(malformed))],
    ]
    assert collect_sorted_rows(flatten_records(pulls, PROCESSED.fields), "pull_id") == [
        (2,)
    ]


def test_multi_megabyte_payload_is_fully_parsed(make):
    records = [record(at(9), pm25=index, note="x" * 50) for index in range(40_000)]
    assert parse_column_values(make, PROCESSED, records, "pm25") == list(range(40_000))


def test_cleaning_nulls_out_of_range_values_and_keeps_their_rows(make):
    values = [-0.1, 0.0, 1000.0, 1000.1]
    rows = [
        reading(at(9, hour), pm25=value, co=-5.0) for hour, value in enumerate(values)
    ]
    cleaned_df = clean_records(make.readings(*rows, reading(None, pm25=1.0)))
    assert [
        row[1:] for row in collect_sorted_rows(cleaned_df, "timestamp", "pm25", "co")
    ] == [
        (None, -5.0),
        (0.0, -5.0),
        (1000.0, -5.0),
        (None, -5.0),
    ]


def test_wind_speed_and_direction_are_validated_independently(make):
    pairs = [(50.0, 361.0), (50.1, 360.0), (0.0, -1.0)]
    wind = make.wind(
        *[reading(at(9, hour), ws=ws, wd=wd) for hour, (ws, wd) in enumerate(pairs)]
    )
    cleaned_pairs = [
        row[1:]
        for row in collect_sorted_rows(clean_records(wind), "timestamp", "ws", "wd")
    ]
    assert cleaned_pairs == [(50.0, None), (None, 360.0), (0.0, None)]


def test_missing_timestamp_suppresses_other_reject_reasons(make):
    records = [{"pm1": -1}, record(at(9), pm1=-1, pm25=1000, pm10=1001)]
    pulls = make.pulls(pull(records), pull("["), pull(None), pull("[]"))
    assert collect_sorted_rows(
        extract_rejects(parse_pulls(pulls, PROCESSED.fields))
    ) == [
        (1, 0, "timestamp", None),
        (1, 1, "pm1", -1.0),
        (1, 1, "pm10", 1001.0),
        (2, -1, "payload", None),
    ]


@pytest.mark.parametrize(
    ("with_rows", "empty", "failed", "verdict"),
    [(0, 6, 0, "pass"), (0, 5, 1, "fatal"), (1, 2, 3, "pass"), (1, 1, 4, "degraded")],
)
def test_health_verdict(make, with_rows, empty, failed, verdict):
    payload = [record(at(9)), record(at(9)), {"timestamp": "pending"}]
    pulls = make.pulls(
        *[pull(payload)] * with_rows, *[pull("[]")] * empty, *[pull(None)] * failed
    )
    expected_counts = (6, failed, 2 * with_rows)
    assert collect_sorted_rows(ingest_health(pulls, PROCESSED).drop("run_at")) == [
        (*expected_counts, verdict)
    ]
    assert collect_sorted_rows(ingest_health(pulls, RAW).drop("run_at")) == [
        (*expected_counts, "not_gated")
    ]
