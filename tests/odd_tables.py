"""Generate small tables with real-world data quality issues: ties, duplicates, hot keys, nulls and malformed documents.

All content, including the deliberately corrupted text, is synthetic test data.
"""

import json
import random
from datetime import UTC, datetime

from tests.support import (
    T0,
    discovery_body,
    make_payload_row,
    stations_body,
    station,
    status,
    weather_body,
)

NAN, INF = float("nan"), float("inf")

STATION_IDS = [
    "hub",
    "a",
    "A",
    " a",
    "b",
    "c",
    "d",
    "e",
    "f",
    "7",
    "0",
    "é",
    "😀",
    "�",
    "g",
    "h",
    "i",
    "j",
]
LOCATIONS = [
    *(
        (48.2 + row * 0.0021 + row**2 * 1e-5, 16.4 + column * 0.0047)
        for row in range(4)
        for column in range(3)
    ),
    (0.0, 1.0),
    (0.0, -1.0),
    (-16.8, 179.999),
    (-16.8, -179.998),
    (89.9, 10.0),
    (-33.0, -0.004),
    (-33.0, 0.0),
]
POINTS = [
    *[("48.2003", "16.4001")] * 8,
    *((f"{lat + 0.0004:.4f}", f"{lon - 0.0007:.4f}") for lat, lon in LOCATIONS[::2]),
    ("48.20030", "16.4001"),
    (" 48.2003 ", "+1.64001e1"),
    ("0", "0"),
    ("-0", "0.0"),
    ("90", "-180"),
    ("-16.8", "180"),
    ("+.5", "5."),
    ("-60", "-100"),
    ("90.0001", "0"),
    ("0", "1e999"),
    ("NaN", "0"),
    ("0", "-Infinity"),
    ("12,75", "3"),
    ("1d", "3"),
    (" ", "3"),
    ("", "abc"),
    (None, "3"),
]
MALFORMED_BODIES = [
    None,
    "",
    "<html>502</html>",
    '{"data": {"stations": [{"station_id": "a"',
    stations_body(station("a") | status("a")) + " trailing",
    stations_body(station("a") | status("a")) + "]",
    "null",
    "[1, 2]",
    '{"data": {"stations": []}}',
    '{"data": {"stations": {"station_id": "a"}}}',
    '{"data": {"stations": "[]"}}',
    '{"Data": {"stations": [{}]}}',
    '{"data": null}',
]
EDGE_CASE_VALUES = [
    None,
    True,
    0,
    -1,
    5.0,
    "5",
    "",
    " ",
    91,
    -180.5,
    1e22,
    [5],
    {"n": 5},
    " 48.25 ",
    "nan",
]


def generate_tables(seed=11):
    rng = random.Random(seed)
    logs = {
        "feed_payloads": _make_feed_payloads(rng),
        "weather_calls": _make_weather_calls(rng),
        "station_info_log": _make_station_log(rng),
        "status_log": _make_status_log(rng),
        "weather_readings": _make_weather_readings(rng),
        "topic_messages": _make_topic_messages(rng),
    }
    return _make_stored_tables(rng) | {
        name: _with_duplicates(rng, rows) for name, rows in logs.items()
    }


def _with_duplicates(rng, rows):
    """Duplicate 10% of the rows, repeat one row until it is about 25% of the table, and randomize the order."""
    duplicated_rows = (
        rows
        + rng.sample(rows, len(rows) // 10)
        + [rows[len(rows) // 2]] * (len(rows) // 3)
    )
    return rng.sample(duplicated_rows, len(duplicated_rows))


def _maybe_replace(rng, probability, default, replacements):
    return rng.choice(replacements) if rng.random() < probability else default


def _random_timestamp(rng, step):
    """Return a timestamp on a coarse grid, so ties and boundary values are common; about 5% are backdated by 36 hours."""
    return (
        T0
        + step * 150
        + rng.choice([0, 0, 0, 0.25, -150, 299.75])
        - _maybe_replace(rng, 0.05, 0, [129600])
    )


def _random_metrics(rng, invalid_rate):
    valid_metrics = {
        "temperature": rng.choice([-3.5, 9.9, 10, 15, 20, 25.1, 30, 31]),
        "precipitation": rng.choice([0, 0, 0, 0, 0, 0, 0.1, 2.5, 7.6, 9]),
        "wind_speed": rng.randint(0, 40) / 4,
        "clouds": rng.randint(0, 100),
    }
    return {
        name: _maybe_replace(rng, invalid_rate, value, [None, NAN, INF, -101, 1001])
        for name, value in valid_metrics.items()
    }


def _corrupt_record(rng, record, probability):
    if rng.random() >= probability:
        return record
    key = rng.choice(list(record))
    without_key = {name: value for name, value in record.items() if name != key}
    with_edge_value = record | {key: rng.choice(EDGE_CASE_VALUES)}
    return rng.choice(
        [
            with_edge_value,
            with_edge_value,
            with_edge_value,
            without_key,
            without_key | {key.upper(): 1},
            None,
            5,
            [record],
        ]
    )


def _make_stored_tables(rng):
    timezones = ["Europe/Vienna", "America/St_Johns", None, "+02:00", "europe/vienna"]
    station_locations = zip([*STATION_IDS[:15], "a", "hub"], LOCATIONS[2:])
    stations = [
        {
            "row_id": 100 - i,
            "system_id": i % 3 + 1,
            **station(station_id, *location, capacity=(i + 2) % 7 * 3),
        }
        for i, (station_id, location) in enumerate(station_locations)
    ]
    return {
        "bike_systems": [
            (
                system_id,
                f"System {system_id % 2}",
                timezone,
                "https://feeds.example/discovery",
            )
            for system_id, timezone in enumerate(timezones, 1)
        ],
        "stations_info": stations,
        "stations_status": [
            status(
                station_id,
                rng.randint(0, 12),
                rng.randint(0, 14),
                last_reported=rng.choice([T0, 0, None]),
            )
            for station_id in [
                *STATION_IDS[:12],
                *STATION_IDS[14:],
                "hub",
                "hub",
                "a",
                "unlisted",
                "unlisted",
            ]
        ],
        "weather_data": [
            _random_metrics(rng, 0)
            | {"timestamp": T0 + rng.randint(-3, 3) * 3599.75, "lat": lat, "lon": lon}
            | _maybe_replace(
                rng, 0.3, {}, [{"temperature": None}, {"precipitation": None}]
            )
            for lat, lon in LOCATIONS[:-3]
        ],
    }


def _make_polled_stations(rng):
    """Generate one poll's stations, reusing other stations' locations often enough to cause cascading evictions."""
    indices = rng.choices(range(len(STATION_IDS)), k=rng.randint(1, 7))
    return [
        station(
            STATION_IDS[index],
            *_maybe_replace(rng, 0.25, LOCATIONS[index], LOCATIONS[:6]),
            rng.choice([0, 12, 12, 12, 20]),
        )
        for index in indices
    ]


def _make_weather_payload(rng):
    overrides = [
        {"rain": {"1h": 2.5}},
        {"rain": {}},
        {"rain": {"3h": 1}},
        {"snow": {"1h": 3}},
        {"rain": None},
    ]
    overrides += [
        {"rain": {"1h": None}},
        {"rain": [1]},
        {"wind": {}},
        {"clouds": 5},
        {"clouds": {"all": 100.5}},
    ]
    temperature = _maybe_replace(
        rng, 0.12, rng.randint(-10, 70) / 2, [None, "20", True, 100, 288.15, {"c": 1}]
    )
    body = weather_body(temperature, **_maybe_replace(rng, 0.35, {}, overrides))
    return _maybe_replace(rng, 0.1, body, MALFORMED_BODIES)


def _make_feed_payloads(rng):
    duplicate_feeds = [
        None,
        {"name": "station_status", "url": 5},
        {"name": "station_status", "url": "https://late.example"},
    ]
    edge_case_discovery_bodies = [
        json.dumps({"data": {"en": {"feeds": duplicate_feeds}}}),
        discovery_body("moved.example"),
    ]
    edge_case_discovery_bodies += [discovery_body().replace('"en"', '"de"'), None, "{"]
    rows = []
    for batch_id in range(90):
        stations = _make_polled_stations(rng)
        statuses = [
            status(record["station_id"], rng.randint(0, 9), rng.randint(0, 14))
            for record in stations
        ]
        for record in stations + statuses:
            if record["station_id"] in ("7", "0") and rng.random() < 0.4:
                record["station_id"] = int(record["station_id"])
        bodies = {
            "discovery": _maybe_replace(
                rng, 0.2, discovery_body(), edge_case_discovery_bodies
            ),
            "weather": _make_weather_payload(rng),
        }
        for feed, records in (
            ("station_information", stations),
            ("station_status", statuses),
        ):
            body = stations_body(
                *(_corrupt_record(rng, record, 0.1) for record in records)
            )
            bodies[feed] = _maybe_replace(
                rng, 0.17, body, [*MALFORMED_BODIES, None, None]
            )
        request_fields = {
            "system_id": rng.choice([1, 1, 1, 2, 3]),
            "fetched_at": _random_timestamp(rng, batch_id * 9),
        }
        for feed, body in rng.sample(
            sorted(bodies.items()), _maybe_replace(rng, 0.15, 4, [3])
        ):
            failures = [
                (None, "timeout"),
                (None, "connection"),
                (302, "redirects"),
                (None, None),
                (401, None),
            ]
            http_status, failure = (
                (200, None)
                if body is not None
                else rng.choice([*failures, (404, None), (503, None)])
            )
            response_fields = {
                "received_at": request_fields["fetched_at"]
                + _maybe_replace(rng, 0.2, 2, [3600, -3600, 3600.25]),
                "elapsed_s": _maybe_replace(
                    rng, 0.1, rng.randint(1, 500) / 100, [None, -1]
                ),
                "http_status": http_status,
                "failure": failure,
            }
            rows.append(
                make_payload_row(
                    batch_id, feed, body, **request_fields, **response_fields
                )
            )
    return rows


def _make_weather_calls(rng):
    return [
        (
            call_id,
            _random_timestamp(rng, call_id // 12),
            *rng.choice(POINTS),
            _make_weather_payload(rng),
        )
        for call_id in range(-5, 400)
    ]


def _make_station_log(rng):
    invalid_overrides = [
        {"station_id": None},
        {"station_id": ""},
        {"name": None},
        {"name": ""},
        {"lat": NAN},
        {"lon": -INF},
    ]
    invalid_overrides += [
        {"lat": None},
        {"lon": 180.5},
        {"capacity": -1},
        {"capacity": None},
    ]
    name_overrides = [{"name": ' "Quay"\n\\ é😀 '}, {"name": " "}]
    rows = []
    for batch_id in range(80):
        system_id = rng.choice([1, 1, 2, 4])
        poll = {
            "batch_id": batch_id,
            "system_id": system_id,
            "fetched_at": _random_timestamp(rng, batch_id * 12),
        }
        for pos, record in enumerate(
            [station("hub", *LOCATIONS[0]), *_make_polled_stations(rng)]
        ):
            overrides = _maybe_replace(rng, 0.1, {}, name_overrides) | _maybe_replace(
                rng, 0.05, {}, invalid_overrides
            )
            rows.append(
                poll
                | record
                | {"pos": pos, "region_id": rng.choice([None, "north"])}
                | overrides
            )
    return rows


def _make_status_log(rng):
    invalid_overrides = [
        {"station_id": None},
        {"station_id": ""},
        {"num_bikes_available": -1},
        {"num_bikes_available": None},
    ]
    invalid_overrides += [
        {"num_docks_available": None},
        {"num_docks_available": 255},
        {"num_docks_available": 10**12},
    ]
    rows = []
    for batch_id in range(600):
        # Simulate a feed outage of almost a day halfway through the log.
        fetched_at = _random_timestamp(
            rng, batch_id * 2 + (500 if batch_id > 300 else 0)
        )
        poll = {
            "batch_id": batch_id,
            "system_id": rng.choice([1, 1, 1, 2, 3, 4, 5, 6]),
            "fetched_at": fetched_at,
        }
        for pos, station_id in enumerate(
            ["hub", *rng.choices(STATION_IDS, k=rng.randint(0, 4))]
        ):
            interval_start = int(fetched_at) // 900 * 900
            last_reported = _maybe_replace(
                rng,
                0.2,
                interval_start,
                [None, 0, interval_start * 1000, int(fetched_at) - 3600, -(2**63)],
            )
            record = status(
                station_id,
                rng.choice([0, 0, 2, 2, 5]),
                rng.choice([0, 4, 4, 4, 9]),
                last_reported=last_reported,
            )
            rows.append(
                poll
                | record
                | {"pos": pos}
                | _maybe_replace(rng, 0.06, {}, invalid_overrides)
            )
    return rows


def _make_weather_readings(rng):
    rows = []
    for reading_id in range(700):
        lat, lon = rng.choice([LOCATIONS[-1]] * 10 + LOCATIONS)
        timestamp = _random_timestamp(rng, reading_id // 2 * 5)
        received_at = timestamp + _maybe_replace(
            rng, 0.15, 3, [3600, -3600, 3600.25, -7200]
        )
        metadata = {
            "reading_id": reading_id,
            "system_id": rng.choice([1, 1, 2, 3]),
            "received_at": received_at,
        }
        rows.append(
            metadata
            | _random_metrics(rng, 0.03)
            | {"timestamp": timestamp, "lat": lat, "lon": lon}
        )
    return rows


def _make_topic_messages(rng):
    def make_record(topic):
        if topic == "weather_data":
            return _corrupt_record(
                rng, _random_metrics(rng, 0) | {"timestamp": T0 + 0.5}, 0.3
            )
        factory = station if topic == "station_information" else status
        return _corrupt_record(
            rng, factory(rng.choice([*STATION_IDS, 7, 0]), rng.randint(0, 9)), 0.3
        )

    rows = []
    for message_id in range(300):
        topic = rng.choice(
            ["station_information", "station_status", "station_status", "weather_data"]
        )
        value = json.dumps(
            _maybe_replace(
                rng,
                0.2,
                make_record(topic),
                [[], [make_record(topic) for _ in range(3)]],
            )
        )
        rows.append(
            (
                message_id,
                topic,
                datetime.fromtimestamp(T0, UTC),
                _maybe_replace(rng, 0.1, value, MALFORMED_BODIES),
            )
        )
    return rows
