"""Test small inputs against hand-calculated results."""

import math
from datetime import date

from dockside.plans import history, maintenance, quality
from tests.support import (
    T0,
    assert_same_rows,
    make_poll_rows,
    station,
    status,
    write_tables,
)

HOUR, DAY = 3600, 86400


def make_status_log(*readings, station_id="a"):
    """Build one poll per (offset in seconds, bikes, free docks) reading, plus a duplicate of the first row."""
    rows = [
        row
        for batch_id, (offset, bikes, docks) in enumerate(readings)
        for row in make_poll_rows(
            batch_id, status(station_id, bikes, docks), fetched_at=T0 + offset
        )
    ]
    return rows + rows[:1]


def test_rain_effect_compares_wet_and_dry_hours_at_same_hour_of_day(spark, tmp_path):
    # 08:00 has utilization 0.2 and 0.4 when dry, and 0.9 and 0.7 when wet. 09:00 is wet but has no dry baseline.
    observations = [
        (8 * HOUR, 8, 0),
        (DAY + 8 * HOUR, 6, 0),
        (2 * DAY + 8 * HOUR, 1, 0),
        (2 * DAY + 8 * HOUR + 60, 3, 2),
    ]
    observations.append((9 * HOUR, 0, 5))
    base_reading = {
        "system_id": 1,
        "temperature": 9,
        "wind_speed": 1,
        "clouds": 0,
        "lat": 1,
        "lon": 1,
    }
    readings = [
        base_reading
        | {
            "reading_id": offset,
            "precipitation": rain,
            "timestamp": T0 + offset,
            "received_at": T0 + offset,
        }
        for offset, _, rain in observations
    ]
    log = make_status_log(*((offset, 0, docks) for offset, docks, _ in observations))
    input_dir = write_tables(
        tmp_path,
        status_log=log,
        weather_readings=readings,
        stations_info=[station("a", row_id=1)],
    )
    assert_same_rows(history.rain_effect(spark, input_dir), [(1, 1, 0.8, 0.3)])


def test_reading_duration_is_capped_at_one_hour_and_split_at_midnight(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        status_log=make_status_log((-600, 0, 5), (1200, 4, 0), (1200 + 2 * HOUR, 9, 9)),
    )
    assert_same_rows(
        history.station_availability(spark, input_dir),
        [
            ("a", date(2024, 3, 30), 600.0, 600.0, 0.0, 0.0),
            ("a", date(2024, 3, 31), 4800.0, 1200.0, 3600.0, 3.0),
        ],
    )


def test_hourly_resampling_forward_fills_last_reading(spark, tmp_path):
    log = make_status_log(
        (-10, 1, 9),
        (2 * HOUR, 2, 8),
        (2 * HOUR, 3, 7),
        (HOUR - 5, -1, 0),
        (3 * HOUR - 1, 4, 6),
    )
    assert_same_rows(
        history.resample_status(spark, write_tables(tmp_path, status_log=log)),
        [
            ("a", T0, 1, 9, 10.0),
            ("a", T0 + HOUR, 1, 9, 3610.0),
            ("a", T0 + 2 * HOUR, 3, 7, 0.0),
        ],
    )


def test_flags_values_more_than_five_mads_from_median(spark, tmp_path):
    # The median is 13 and the absolute deviations are 3, 2, 1, 1, 12 and 13, so the MAD is 2.5 and the threshold 12.5.
    log = make_status_log(
        *((day * DAY, 0, docks) for day, docks in enumerate([10, 11, 12, 14, 25, 26])),
        (HOUR, 0, 900)
    )
    anomalies_df = quality.dock_count_anomalies(
        spark, write_tables(tmp_path, status_log=log)
    )
    assert_same_rows(anomalies_df, [(5, 0, "a", 26, 13.0, 2.5)])


def test_tied_means_are_ordered_by_station_id_in_both_rankings(spark, tmp_path):
    # In floating point, 0.1 + 0.2 is greater than 0.3 + 0.0.
    log = make_poll_rows(
        1, status("a", docks=7), status("b", docks=9), status("c", docks=1)
    )
    log += make_poll_rows(2, status("a", docks=10), status("b", docks=8))
    stations = [
        station(station_id, row_id=row_id, system_id=1)
        for row_id, station_id in enumerate("abc")
    ]
    ranked_df = history.top_stations(
        spark, write_tables(tmp_path, status_log=log, stations_info=stations)
    )
    expected_stats = {"a": (2, 0.15), "b": (2, 0.15), "c": (1, 0.9)}
    expected_rankings = {"highest": "cab", "lowest": "abc"}
    assert_same_rows(
        ranked_df.select("side", "place", "station_id", "readings", "avg_utilization"),
        [
            (side, rank, station_id, *expected_stats[station_id])
            for side, order in expected_rankings.items()
            for rank, station_id in enumerate(order, 1)
        ],
    )


def test_reverting_to_previous_values_creates_new_version(spark, tmp_path):
    polls = [
        (1, 0, [10]),
        (2, 10, [10, 99]),
        (4, 20, [12]),
        (5, 25, [-1]),
        (3, 30, [10]),
    ]
    log = [
        row
        for batch_id, fetched_at, capacities in polls
        for row in make_poll_rows(
            batch_id,
            *(station("a", capacity=capacity) for capacity in capacities),
            fetched_at=fetched_at
        )
    ]
    versions_df = maintenance.station_version_history(
        spark, write_tables(tmp_path, station_info_log=log)
    )
    assert_same_rows(
        versions_df.select("version", "capacity", "valid_from", "valid_to", "polls"),
        [(1, 10, 0.0, 20.0, 2), (2, 12, 20.0, 30.0, 1), (3, 10, 30.0, None, 1)],
    )


def test_parse_coordinates_returns_numbers_or_error_for_every_input(spark, tmp_path):
    cases = [
        ((" +.5 ", "1e3"), (0.5, 1000.0, None)),
        (("-NaN", "+Infinity"), (math.nan, math.inf, None)),
        (("-inf ", "nan"), (-math.inf, math.nan, None)),
        (("infinite", "1"), (None, None, "not_numeric")),
        (("", "x"), (None, None, "missing")),
    ]
    calls = [
        (call_id, T0, *raw_coords, None)
        for call_id, (raw_coords, _) in enumerate(cases)
    ]
    parsed_df = quality.parse_coordinates(
        spark, write_tables(tmp_path, weather_calls=calls)
    )
    assert_same_rows(
        parsed_df, [(call_id, *expected) for call_id, (_, expected) in enumerate(cases)]
    )
