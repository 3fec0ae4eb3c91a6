"""Tests for ingesting provider responses and landing files. All data is synthetic, and much is deliberately corrupt."""

from __future__ import annotations

import json
import math
import random
from datetime import date

import pytest

from skyledger import schemas
from skyledger.operators import bronze, landing, payloads
from tests.building import (
    time_at,
    make_city,
    make_document,
    make_df,
    landed_file,
    make_landed_df,
    make_reading,
    collect_records,
    request,
    make_response,
    values,
)


def parse_requests(spark, requests):
    return payloads.parse_requests(
        make_df(spark, requests, schemas.REQUESTS),
        make_df(spark, [make_city()], schemas.CITIES),
    )


def parse_bodies(spark, bodies, **options):
    return bronze.parse_files(
        make_landed_df(
            spark, [landed_file(make_reading(), body=body) for body in bodies]
        ),
        **options,
    )


def test_request_is_rejected_with_first_failure_reason(spark):
    main = make_response()["main"]
    cases = [
        (request(None, city_id="404", http_status=None), "unknown_city"),
        (request(make_response(), http_status=400), "failed_request"),
        (request(None, http_status=None), "failed_request"),
        (request(None), "malformed"),
        (request(json.dumps(make_response())[:-1]), "malformed"),
        (request(json.dumps(make_response()) * 2), "malformed"),
        (request(json.dumps([make_response()])), "malformed"),
        (request(make_response(main=main | {"temp": float("nan")})), "malformed"),
        (request({}), "bad_field"),
        (request(make_response(weather=[])), "bad_field"),
        (request(make_response(weather=make_response()["weather"][0])), "bad_field"),
        (
            request(
                make_response(weather=[{"main": "Cloud", "description": "", "icon": 4}])
            ),
            "bad_field",
        ),
        (request(make_response(main=main | {"temp": None})), "bad_field"),
        (request(make_response(main=main | {"temp": "15.5"})), "bad_field"),
        (request(make_response(main=[main])), "bad_field"),
        (request(make_response(visibility=True)), "bad_field"),
        (request(make_response(visibility=2**31)), "bad_field"),
        (request(make_response(dt=1e30)), "bad_field"),
        (request(make_response(rain={"1h": {}})), "bad_field"),
        (request(make_response(clouds={"All": 40})), "bad_field"),
        (request(make_response(), http_status=399), None),
        (request(make_response(main=main | {"temp": 288.15, "humidity": -5})), None),
        (
            request(
                make_response(
                    weather=[{"main": "", "description": "", "icon": ""}, 5],
                    extra=[[{}]],
                )
            ),
            None,
        ),
        (request(make_response(rain=None, snow={"3h": "much"})), None),
        (request(make_response(rain=[1], snow="none")), None),
    ]
    parsed_df = parse_requests(spark, [row for row, _ in cases] * 2)
    assert values(parsed_df, "reason", "request_id") == [reason for _, reason in cases]
    expected_rejects = [row | {"reason": reason} for row, reason in cases if reason]
    assert (
        collect_records(payloads.rejected_requests(parsed_df), "request_id")
        == expected_rejects
    )


def test_response_is_flattened_into_reading(spark):
    sparse_response = make_response(
        wind={"speed": 3, "gust": None},
        clouds={"all": -40.9},
        snow={"1h": 0.25},
        dt=1738360800.5,
    )
    del sparse_response["visibility"]
    parsed_df = parse_requests(
        spark,
        [
            request(make_response()),
            request(sparse_response, fetched_at=time_at(microseconds=120)),
        ],
    )
    full_reading, sparse_reading = collect_records(
        payloads.get_accepted_readings(parsed_df), "event_timestamp"
    )

    expected = json.loads(make_document(make_reading(temperature_celsius=15.5)))
    assert full_reading == expected | {"ingestion_id": full_reading["ingestion_id"]}
    assert sparse_reading == expected | {
        "ingestion_id": sparse_reading["ingestion_id"],
        "visibility_meters": 0,
        "wind_direction_deg": 0,
        "wind_gust_mps": 0.0,
        "cloud_cover_pct": -40,
        "snow_1h_mm": 0.25,
        "event_timestamp": "2025-01-31T22:00:00.000120+00:00",
        "api_dt": "2025-01-31T22:00:00.500000+00:00",
    }
    assert "" != full_reading["ingestion_id"] != sparse_reading["ingestion_id"]


def test_reading_round_trips_through_landing_file(spark):
    row = make_reading(
        time_at(microseconds=7),
        weather_description='a "quoted"\tline\n細かい霧',
        city_name=" Aldby ",
    )
    file = landed_file(
        row, body=make_document(row, source_file="elsewhere", Humidity_Pct=1)
    )
    (loaded,) = collect_records(
        bronze.select_valid_rows(bronze.parse_files(make_landed_df(spark, [file])))
    )
    del row["landed_at"]
    assert loaded == row | {"ingest_date": date(2025, 1, 31), "ingest_hour": 22}


@pytest.mark.parametrize(
    ("field", "cases"),
    [
        (
            "temp_min",
            {
                "null": 0.0,
                "false": 0.0,
                '""': 0.0,
                "[ ]": 0.0,
                "{}": 0.0,
                "true": 1.0,
                "7": 7.0,
                '" -1.5e1 "': -15.0,
            }
            | {
                "-Infinity": -math.inf,
                '"inf"': math.inf,
                "1e999": math.inf,
                '1, "temp_min": 2': 2.0,
            },
        ),
        (
            "humidity_pct",
            {
                "73.9": 73,
                "-73.9": -73,
                '"73.9"': 73,
                "true": 1,
                "2147483647.5": 2**31 - 1,
                "1e2": 100,
            },
        ),
        ("city_id", {"2643": "2643", "0": "0", "1.5": "1.5"}),
        ("country", {"null": "", "false": "", '"false"': "false", '"[]"': "[]"}),
        ("city_name", {'""': None, "null": None, "false": None, '" "': " "}),
        (
            "api_dt",
            {
                '"pending"': None,
                "1738360800": None,
                "{}": None,
                '"2025-01-31T23:00:00+01:00"': time_at(),
            },
        ),
    ],
)
def test_values_are_coerced_to_schema_types(spark, field, cases):
    parsed_df = parse_bodies(spark, [f'{{"{field}": {text}}}' for text in cases])
    assert values(bronze.select_valid_rows(parsed_df), field, "source_file") == list(
        cases.values()
    )


def test_unparseable_files_are_rejected_with_raw_body(spark):
    non_numeric = [
        '"n/a"',
        '"71%"',
        '"72F"',
        '"0x1p3"',
        '" "',
        '"true"',
        '"false"',
        '"[]"',
        "[1]",
        '{"value": 1}',
    ]
    cases = {f'{{"temp_min": {text}}}': "bad_number" for text in non_numeric}
    cases |= {
        f'{{"pressure_hpa": {text}}}': "bad_number"
        for text in ("2147483648", "-2147483649", "NaN", '"inf"')
    }
    cases |= dict.fromkeys(
        [None, "", "null", "[{}]", "{}\n{}", '{"temp_min": "n/a"', "<p>gone</p>"],
        "malformed",
    )
    parsed_df = parse_bodies(spark, [*cases, '{"unknown": "n/a"}'])
    assert {
        row["body"]: row["reason"]
        for row in collect_records(bronze.rejected_files(parsed_df))
    } == cases
    assert bronze.select_valid_rows(parsed_df).count() == 1


def make_corrupted_copies(text: str, count: int) -> list[str]:
    """Return ``count`` copies of ``text`` with a few characters randomly deleted, replaced or inserted."""
    rng = random.Random(8)
    tokens = ["", *"{}[]\",:\\'\n\t -+.0eE/x", "null", "true", '":', "}{", "[]"]

    def mutate(body: str) -> str:
        index = rng.randrange(len(body) + 1)
        return (
            body[:index]
            + rng.choice(tokens)
            + body[index + rng.choice([0, 0, 1, 1, 4]) :]
        )

    return [mutate(mutate(text) if rng.random() < 0.3 else text) for _ in range(count)]


def parse_json_object(text: str) -> dict | None:
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_fuzzed_document_parsing_matches_python_reference(spark):
    def get_expected_result(body):
        if (fields := parse_json_object(body)) is None:
            return "malformed"
        try:
            return float(fields.get("temp_min") or 0), int(
                float(fields.get("humidity_pct") or 0)
            )
        except (TypeError, ValueError):
            return "bad_number"

    bodies = make_corrupted_copies(
        '{"temp_min": -1.5, "humidity_pct": "73", "country": "X", "a": [1, {"b": null}]}',
        5000,
    )
    rows = collect_records(parse_bodies(spark, bodies), "source_file")
    actual = [row["reason"] or (row["temp_min"], row["humidity_pct"]) for row in rows]
    assert dict(zip(bodies, actual, strict=True)) == {
        body: get_expected_result(body) for body in bodies
    }


def test_fuzzed_response_validation_matches_python_reference(spark):
    valid_response = make_response(rain={"1h": 1}, snow={"1h": 1})
    del valid_response["name"]
    optional_paths = ("/visibility", "/wind/deg", "/wind/gust", "/rain/1h", "/snow/1h")
    int_paths = (
        "/visibility",
        "/wind/deg",
        "/clouds/all",
        "/main/pressure",
        "/main/humidity",
    )
    limits = dict.fromkeys(int_paths, 2**31) | dict.fromkeys(
        ("/dt", "/sys/sunrise", "/sys/sunset"), 253_402_300_800
    )

    def infer_types(value, path=""):
        if isinstance(value, dict | list):
            members = value.items() if isinstance(value, dict) else enumerate(value)
            return {path: "nested"} | {
                p: t
                for key, item in members
                for p, t in infer_types(item, f"{path}/{key}").items()
            }
        if type(value) in (int, float):
            return {
                path: (
                    "too large"
                    if path in limits and abs(value) >= limits[path]
                    else "number"
                )
            }
        return {} if value is None else {path: type(value).__name__}

    def get_expected_reason(body):
        if (fields := parse_json_object(body)) is None:
            return "malformed"
        actual_types = dict.fromkeys(optional_paths, "number") | infer_types(fields)
        matches_schema = all(
            actual_types.get(path) == dtype
            for path, dtype in infer_types(valid_response).items()
            if dtype != "nested"
        )
        return None if matches_schema else "bad_field"

    bodies = make_corrupted_copies(json.dumps(valid_response), 5000)
    reasons = values(
        parse_requests(spark, [*map(request, bodies)]), "reason", "request_id"
    )
    assert dict(zip(bodies, reasons, strict=True)) == {
        body: get_expected_reason(body) for body in bodies
    }


def test_missing_values_stay_null_when_fill_is_disabled(spark):
    parsed_df = parse_bodies(
        spark, ['{"temp_min": 0, "temp_max": false, "country": ""}'], fill_missing=False
    )
    (row,) = collect_records(bronze.select_valid_rows(parsed_df))
    assert [
        row[name] for name in ("temp_min", "temp_max", "humidity_pct", "country")
    ] == [0.0, None, None, None]


def test_schema_drift_uses_last_value_of_duplicate_key(spark):
    bodies = [
        '{"country": 1, "country": null, "x": {"y": 1, "y": 2}}',
        '{"Country": "5", "x": [], "": true}',
        "[]",
    ]
    drift_df = landing.detect_schema_drift(
        make_landed_df(
            spark, [landed_file(make_reading(), body=body) for body in bodies]
        )
    )
    actual = {
        (row["field_name"], row["json_type"], row["is_known"], row["file_count"])
        for row in collect_records(drift_df)
    }
    assert actual == {
        (name, "absent", True, 2) for name in schemas.READING.names if name != "country"
    } | {
        ("country", "null", True, 1),
        ("country", "absent", True, 1),
        ("Country", "string", False, 1),
        ("x", "object", False, 1),
        ("x", "array", False, 1),
        ("", "boolean", False, 1),
    }


def test_retention_counts_calendar_days(spark):
    timestamps = [
        time_at(hours=2),
        time_at(hours=2, microseconds=-1),
        time_at(days=-29),
        time_at(days=-30),
    ]
    files_df = make_landed_df(
        spark,
        [landed_file(make_reading(), landed_at=timestamp) for timestamp in timestamps],
    )
    assert values(landing.filter_retained_files(files_df), "age_days", "age_days") == [
        0,
        1,
        30,
    ]
    assert values(
        landing.filter_retained_files(files_df, date(2025, 1, 31), days=0),
        "age_days",
        "age_days",
    ) == [-1, 0]
