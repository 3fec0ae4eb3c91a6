"""Small synthetic input tables with a high concentration of edge cases."""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta

from tests.building import (
    time_at,
    make_city,
    make_document,
    landed_file,
    make_reading,
    request,
    make_response,
)

CITIES = [
    make_city("1", "Aldby", 50.0, 10.0),
    make_city("2", "Aldby", 50.0, 10.0),
    make_city("3", "St. Anne's/Upper =50% #1 ", 50.9, 10.5),
    make_city("10", "Åkerö ヴェル", 51.9, 10.5),
    make_city("4", "007", -17.0, 179.8),
    make_city("5", "Datum West", -17.2, -179.7),
    make_city("6", "Datum East", -16.5, 179.5),
    make_city("7", "Pole A", 89.7, 0.0),
    make_city("8", "Pole B", 89.7, 120.0),
    make_city("9", "Pole C", 89.7, -120.0),
    make_city("99", "Silent", 0.0, 0.0),
]

_INVALID_OVERRIDES = [
    {"temperature_celsius": 288.15},
    {"temperature_celsius": math.nan},
    {"humidity_pct": 101},
    {"pressure_hpa": 0, "wind_speed_mps": -1.0},
    {"city_name": None},
    {"city_name": ""},
    {"city_name": None, "humidity_pct": -1},
    {"event_timestamp": None},
]
_EDGE_CASE_OVERRIDES = [
    {"temperature_celsius": 60.0},
    {"temperature_celsius": -90.0},
    {"wind_speed_mps": math.nan},
    {"rain_1h_mm": 50.0, "wind_speed_mps": 20.0},
    {"rain_1h_mm": 61.5},
    {"feels_like_celsius": math.nan, "wind_gust_mps": math.inf},
    {"wind_direction_deg": -1},
    {"sunrise_utc": None},
    {"sunrise_utc": None, "sunset_utc": None, "api_dt": None},
    {"city_name": "ALDBY", "country": ""},
    {"ingestion_id": ""},
    {"weather_description": 'a "quoted"\tline\nbreak'},
]


def readings(seed: int = 1) -> list[dict]:
    """Generate dense, sparse, stale and stormy series with retries, duplicates and invalid rows, in random order."""
    rng = random.Random(seed)

    def generate_reading(city: dict, event_time: datetime) -> dict:
        hours = (event_time - time_at()).total_seconds() / 3600
        is_stormy = 1 <= hours <= 3.5
        row = make_reading(
            event_time + timedelta(microseconds=rng.choice([0, 0, 1, 17_000_250])),
            city_id=city["city_id"],
            city_name=city["city_name"],
            latitude=city["lat"],
            longitude=city["lon"],
            temperature_celsius=round(
                24 - city["lat"] / 3 + 5 * math.sin(hours / 3.82) + rng.gauss(0, 1), 3
            ),
            humidity_pct=rng.randint(25, 100),
            pressure_hpa=rng.randint(990, 1030),
            cloud_cover_pct=rng.randint(0, 100),
            wind_speed_mps=round(rng.uniform(0, 9) + 18 * is_stormy, 2),
            wind_direction_deg=rng.randint(0, 360),
            rain_1h_mm=rng.choice([0.0, 0.0, 0.005, 1.25]),
            landed_at=event_time
            + timedelta(seconds=rng.choice([-5, 20, 20, 300, 7000])),
        )
        if city["city_id"] == "1" and 0.5 <= hours <= 2.5:
            row |= {"api_dt": time_at(minutes=30), "temperature_celsius": 7.1}
        return row

    times_by_city = {
        city["city_id"]: [time_at(minutes=30 * step) for step in range(-70, 40)]
        for city in CITIES[:-1]
    }
    times_by_city["1"] = [time_at(minutes=minute) for minute in range(-1400, 400)]
    times_by_city["1"] += [time_at(days=-day) for day in (3, 40, 41, 100)] + [
        time_at(days=day) for day in (2, 3)
    ]
    times_by_city["4"] += [
        time_at(days=-day, hours=hour) for day in (31, 62) for hour in range(4)
    ]
    rows = [
        generate_reading(city, event_time)
        for city in CITIES[:-1]
        for event_time in times_by_city[city["city_id"]]
    ]
    for unknown_city in (make_city("", "No id"), make_city("77", "Retired")):
        rows += [
            generate_reading(unknown_city, time_at(minutes=minute))
            for minute in (0, 2, 12, 23, 118, 124)
        ]
    rows += [
        make_reading(datetime(1969, 12, 31, 23, 59, 59, 5, UTC), city_id="60"),
        make_reading(city_id="61", pressure_hpa=0),
    ]

    rows = [
        (
            row | rng.choice(_INVALID_OVERRIDES + _EDGE_CASE_OVERRIDES)
            if rng.random() < 0.06
            else row
        )
        for row in rows
    ]
    for row in rng.sample(rows, 200):
        retry = {
            "source_file": f"{rng.choice(['again', 'replay'])}/{row['source_file']}"
        }
        if rng.random() < 0.7:
            retry["ingestion_id"] = rng.choice(["a", "z"]) + row["ingestion_id"]
        rows.append(row | retry | rng.choice(_INVALID_OVERRIDES + _EDGE_CASE_OVERRIDES))
    rows += rng.sample(rows, 50) + rows[:1] * 100
    rng.shuffle(rows)
    return rows


def landing_files(history: list[dict], seed: int = 2) -> list[dict]:
    """Generate landing files: new readings, rewrites of existing files and deliberately malformed files."""
    rng = random.Random(seed)
    existing_rows = list({row["source_file"]: row for row in history}.values())
    valid_overrides = [
        {"event_timestamp": time_at(days=-50)},
        {"city_id": "5"},
        {"city_name": "Renamed"},
        {"humidity_pct": 50},
    ]
    rewrites = {
        row["source_file"]: row | rng.choice(_INVALID_OVERRIDES + valid_overrides * 2)
        for row in rng.sample(existing_rows, 120)
    }
    rewrites |= {
        row["source_file"]: row | {"pressure_hpa": 0}
        for row in existing_rows
        if row["city_id"] == "60"
    }
    rewrites |= {
        row["source_file"]: row | {"pressure_hpa": 1000}
        for row in existing_rows
        if row["city_id"] == "61"
    }
    new_rows = [
        make_reading(
            time_at(minutes=rng.randint(-1500, 600), seconds=40),
            city_id=rng.choice(["1", "1", "2", "88"]),
        )
        | rng.choice(_INVALID_OVERRIDES + _EDGE_CASE_OVERRIDES)
        for _ in range(150)
    ]
    files = [landed_file(row) for row in [*rewrites.values(), *new_rows]]

    valid_json = make_document(make_reading())
    bodies = [
        None,
        "",
        "null",
        "<p>gone</p>",
        valid_json[:-9],
        f"[{valid_json}]",
        valid_json + valid_json,
        f"\n {valid_json}\n",
        "{}",
    ]
    schema_mismatches = [
        {"humidity_pct": "71%"},
        {"humidity_pct": 73.9},
        {"temp_min": "4.5"},
        {"city_id": 3},
        {"uv": [1]},
    ]
    bodies += [
        make_document(make_reading(time_at(minutes=minute)), **overrides)
        for minute, overrides in enumerate(schema_mismatches)
    ]
    return files + [
        landed_file(
            make_reading(time_at(days=-5 * index)),
            body=body,
            source_file=f"odd-{index}",
        )
        for index, body in enumerate(bodies)
    ]


def provider_payloads() -> list[dict]:
    """Generate successful and failed requests, including duplicates."""
    responses = [
        make_response(),
        make_response(rain={"1h": 0.4}, visibility=None),
        make_response(weather=[]),
        "<p>busy</p>",
        None,
    ]
    rows = [
        request(
            responses[(index + minute) % len(responses)],
            city_id=city_id,
            fetched_at=time_at(minutes=117 + minute),
        )
        for index, city_id in enumerate(["1", "2", "3", "4", "10", "77"])
        for minute in range(6)
    ]
    rows += [
        request(
            make_response(), http_status=status, fetched_at=time_at(microseconds=120)
        )
        for status in (None, 429, 200)
    ]
    return rows + rows[::4]


def make_input_tables() -> dict[str, list[dict]]:
    """Generate all four input tables, keyed by name."""
    history = readings()
    return {
        "cities": CITIES,
        "readings": history,
        "landing_files": landing_files(history),
        "provider_payloads": provider_payloads(),
    }
